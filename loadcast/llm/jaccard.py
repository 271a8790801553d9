"""All documents whose sets of word n-grams overlap almost wholly.

Sets are joined in tiles of similar size. Within a tile a bitmap of each set, with
one bit per hash value that flips with every n-gram, bounds the overlap of two sets
from above by a bit count; only pairs that pass are intersected.

Which sets meet at all follows from their size too. Two linked sets of a size band
differ in a limited number of n-grams. If n-grams are dealt by hash into more parts
than that, some parts must be equal in both sets, and among these the fullest is
never one of the few thinnest parts that each set leaves out. So documents that
share the content of no part can't be linked, and the parts are full enough that
unrelated texts hardly ever share one.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.components import components
from loadcast.llm.neardup import remaining_pairs, shingle_sets
from loadcast.llm.storage import cut, small_side
from loadcast.llm.text import mix64, slices

BAND_GROWTH = 1.3
LARGEST = 1 << 40  # more n-grams than any text has
TILE_NGRAMS = 4_000_000
TILE_GROWTH = 2
BRIDGES = 8  # one member in so many of a block meets every block of its tile


def size_bands(percent: int) -> np.ndarray:
    """Upper ends of the size bands; linked sets within the first one are equal."""
    top = -(-(100 + percent) // (2 * (100 - percent))) - 1
    ends = [top]
    while ends[-1] < LARGEST:
        ends.append(max(ends[-1] + 1, int(ends[-1] * BAND_GROWTH)))
    return np.array(ends)


def part_keys(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts under which each set looks for similar ones, and the position of the set each belongs to.

    A set has keys for its own band, and for any higher one that holds larger
    sets it may be linked to.
    """
    ends = size_bands(percent)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    own, last = np.searchsorted(ends, sizes), np.searchsorted(ends, sizes * 100 // percent)
    keys, owners = [], []
    for step in range(int((last - own).max(initial=0)) + 1):
        members = np.flatnonzero((own + step <= last) & (own + step > 0) & (sizes > 0))
        if not len(members):
            continue
        bands = own[members] + step
        differing = 2 * ends[bands] * (100 - percent) // (100 + percent)
        spare = (differing + 1) // 3 + 1
        parts = differing + 1 + spare
        starts = np.append(0, np.cumsum(parts))
        ngrams = np.concatenate([sets[i] for i in members])
        of = np.repeat(np.arange(len(members)), sizes[members])
        at = ((ngrams >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + starts[of]
        content = np.zeros(starts[-1], dtype=np.uint64)
        np.add.at(content, at, mix64(ngrams))
        full = np.bincount(at, minlength=starts[-1])
        of = np.repeat(np.arange(len(members)), parts)
        place = np.arange(starts[-1]) - starts[of]
        thinnest_first = np.lexsort((full, of))
        kept = thinnest_first[place >= spare[of]]
        label = mix64(place[kept].astype(np.uint64) + (bands[of[kept]].astype(np.uint64) << np.uint64(40)))
        keys.append(mix64(content[kept] + label))
        owners.append(members[of[kept]])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def described_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Id, set size and set identity (two hashes) of every document, and how it meets others.

    Of all sets of a slice of rows that share a key, the first keeps it in ``keys``
    and the others name that set's identity in ``near``. A key that very many
    documents share is so reduced before the shuffle.
    """
    def lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.Array:
        order = np.argsort(owners, kind="stable")
        offsets = np.append(0, np.cumsum(np.bincount(owners, minlength=rows)))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[order].view(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            sets = shingle_sets(part.column("text"), words)
            identity = np.array([[mix64(s).sum(dtype=np.uint64), mix64(~s).sum(dtype=np.uint64)] for s in sets], dtype=np.uint64).reshape(-1, 2)
            keys, owners = part_keys(sets, percent)
            _, first, group = np.unique(keys, return_index=True, return_inverse=True)
            leader = owners[first[group]]
            alone = first[group] == np.arange(len(keys))
            pairs = np.unique(np.stack([owners, leader], axis=1)[identity[owners, 0] != identity[leader, 0]], axis=0)
            yield pa.record_batch([
                part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(identity[:, 0].view(np.int64)), pa.array(identity[:, 1].view(np.int64)),
                lists(keys[alone], owners[alone], len(sets)), lists(identity[pairs[:, 1], 0], pairs[:, 0], len(sets)),
            ], names=["doc_id", "n_shingles", "key_a", "key_b", "keys", "near"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, key_a long, key_b long, keys array<long>, near array<long>")


def overlap_bound(sizes: np.ndarray, size: int, flipped: np.ndarray) -> np.ndarray:
    """Most elements that two sets can share if their bitmaps differ in ``flipped`` places."""
    return (sizes + size - flipped) // 2


def linked_in_tile(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of one set it is linked to, directly or through others; itself if none.

    Every set is visited once and compared with those not yet reached.
    """
    sizes = np.array([len(s) for s in sets])
    width = max(64, 1 << int(2 * sizes.max() - 1).bit_length())
    bitmaps = np.stack([np.packbits((np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).astype(bool)).view(np.uint64) for s in sets])
    leader, waiting = np.arange(len(sets)), np.arange(len(sets))
    while len(waiting):
        queue, waiting = [int(waiting[0])], waiting[1:]
        while queue and len(waiting):
            at = queue.pop()
            near = waiting[(100 * np.minimum(sizes[waiting], sizes[at]) >= percent * np.maximum(sizes[waiting], sizes[at]))]
            flipped = np.bitwise_count(bitmaps[near] ^ bitmaps[at]).sum(axis=1, dtype=np.int64)
            near = near[(100 + percent) * overlap_bound(sizes[near], sizes[at], flipped) >= percent * (sizes[near] + sizes[at])]
            found = []
            for other in near.tolist():
                small, large = sorted((sets[at], sets[other]), key=len)
                shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                if 100 * shared >= percent * (len(small) + len(large) - shared):
                    found.append(other)
            if found:
                leader[found] = at
                waiting = np.setdiff1d(waiting, found, assume_unique=True)
                queue += found
    return leader


def tile_links(documents: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each group; ``groups`` maps doc_id to its ``group``.

    A tile holds the members of one size class of a group, and those smaller ones
    that can be linked to them. A tile with more than ``TILE_NGRAMS`` is compared
    block by block, with some members in every block; then only members outside
    the largest class found so far still have to meet the other blocks.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            sets = shingle_sets(part.column("text"), words)
            yield pa.record_batch([part.column("group"), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([s.tobytes() for s in sets], pa.binary())], names=["group", "doc_id", "n", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        leader = linked_in_tile([np.frombuffer(s.as_py(), dtype=np.uint64) for s in table.column("shingles")], percent)
        linked = np.flatnonzero(leader != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[leader[linked]]})

    size_class = lambda n: F.floor(F.log(n) / F.log(F.lit(float(TILE_GROWTH)))).cast("int")
    reach = F.sequence(size_class(F.col("n")), size_class(F.col("n") * 100 / percent + 1))
    members = cut(
        documents.select("doc_id", "text").join(groups, "doc_id").select("group", "doc_id", "text")
        .mapInArrow(shingle, "group long, doc_id long, n long, shingles binary").where("n > 0")
        .select("doc_id", "n", "shingles", F.explode(F.transform(reach, lambda c: F.struct("group", c.alias("size_class")))).alias("root")))
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / TILE_NGRAMS).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (
        members.join(small_side(cut(blocks)), "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    )
    bridge = F.pmod(F.xxhash64(F.lit("bridge"), "doc_id"), F.col("blocks") * BRIDGES) == 0
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = dealt.withColumn("block", F.explode(F.when(bridge, everywhere).otherwise(F.array("block"))))
    links = cut(first.select(F.struct("root", "block").alias("task"), "doc_id", "shingles").groupBy("task").applyInArrow(link, "a long, b long"))
    large = dealt.where("blocks > 1")
    return links if large.isEmpty() else links.unionByName(
        remaining_pairs(large, components(links)).groupBy("task").applyInArrow(link, "a long, b long"))


def ngram_jaccard_join(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under "the sets of ``words``-word shingles overlap by at least ``percent``".

    Returns doc_id, n_shingles (set size) and component_id (smallest id reachable,
    itself included). ``percent`` lies between 50 and 99. A null or blank text has
    an empty set and is linked with nothing. Rows that repeat an id are one
    document, linked by any of its texts, and appear as often as they came in. A
    row without an id has a null component.
    """
    described = cut(described_sets(documents, words, percent))
    usable = described.where("n_shingles > 0 and doc_id is not null")
    same = cut(usable.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id")))
    met = usable.select("key_a", F.explode("keys").alias("key")).select(
        F.col("key_a").alias("a"), F.min("key_a").over(Window.partitionBy("key")).alias("b")).where("a != b")
    groups = components(met.unionByName(usable.select(F.col("key_a").alias("a"), F.explode("near").alias("b"))))
    grouped = groups.unionByName(groups.select(F.col("root").alias("node"), "root")).distinct()
    members = same.join(grouped, F.col("key_a") == F.col("node")).select(F.col("first_id").alias("doc_id"), F.col("root").alias("group")).distinct()
    found = components(tile_links(documents, members, words, percent))
    classes = same.join(found, F.col("first_id") == F.col("node"), "left").select(
        F.col("key_a").alias("a"), F.col("key_b").alias("b"), F.coalesce("root", "first_id").alias("class"))
    full = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return (
        described.select("doc_id", "n_shingles", "key_a", "key_b")
        .join(classes, full & (F.col("key_a") == F.col("a")) & (F.col("key_b") == F.col("b")), "left")
        .select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id"))
    )
