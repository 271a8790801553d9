"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document is reduced to the set of its word shingles. Each tree of the
forest sorts all signatures in its own order; documents next to each other
with a long enough common prefix are candidates. How long depends on how dense
the region is, within limits that keep the chance of missing a similar pair
below one in a thousand. Candidates only decide which documents are compared:
a link needs the exact overlap of the full shingle sets.

Equal sets are collapsed first, so thousands of copies cost one row. Groups of
candidates are compared inside one task each, and only links of a spanning forest
leave the task. A group larger than a block is compared block by block together
with a few shared members, which joins most near copies; only members outside the
group's largest class then meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.components import components
from loadcast.llm.storage import cut, small_side
from loadcast.llm.text import mix64, slices, text_view, word_hashes

TREES = 20
MIN_DEPTH, MAX_DEPTH = 3, 5
DENSE_REGION = 1000
BLOCK_SHINGLES = 4_000_000
HUBS = 8  # one member in so many of a block meets every block of its group


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; a shorter text is one shingle, a blank one none."""
    hashes, rows = word_hashes(*text_view(texts))
    factors = mix64(np.arange(101, 101 + words, dtype=np.uint64)) | np.uint64(1)
    runs = sum((hashes[i : len(hashes) - words + 1 + i] * factors[i] for i in range(words)), np.zeros(1, np.uint64)) if len(hashes) >= words else hashes[:0]
    runs = mix64(runs)
    out = []
    for start, stop in zip(rows[:-1], rows[1:]):
        if stop - start >= words:
            out.append(np.unique(runs[start : stop - words + 1]))
        elif stop > start:
            short = (hashes[start:stop] * factors[: stop - start]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix64(short + np.uint64(stop - start)))
        else:
            out.append(hashes[:0])
    return out


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """Id, set size, set identity (two hashes) and one label of ``MAX_DEPTH`` values per tree."""
    seeds = mix64(np.arange(1, TREES * MAX_DEPTH + 1, dtype=np.uint64) + np.uint64(7919)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            sets = shingle_sets(part.column("text"), words)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            labels = np.zeros((len(sets), len(seeds)), dtype=np.int32)
            key = np.zeros((2, len(sets)), dtype=np.int64)
            if len(full):
                together = np.concatenate([sets[i] for i in full])
                starts = np.append(0, np.cumsum(sizes[full])[:-1])
                for k, seed in enumerate(seeds):
                    labels[full, k] = np.minimum.reduceat((together * seed) >> np.uint64(32), starts).astype(np.uint32).view(np.int32)
                key[0, full] = np.add.reduceat(mix64(together), starts).view(np.int64)
                key[1, full] = np.add.reduceat(mix64(together ^ seeds[0]), starts).view(np.int64)
            flat = pa.array(labels.reshape(-1))
            yield pa.record_batch([
                part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(key[0]), pa.array(key[1]),
                pa.FixedSizeListArray.from_arrays(flat, len(seeds)).cast(pa.list_(pa.int32())),
            ], names=["doc_id", "n_shingles", "key_a", "key_b", "labels"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, key_a long, key_b long, labels array<int>")


def candidate_links(labelled: DataFrame) -> DataFrame:
    """Star links (a, b) between documents that are neighbours in some tree.

    In each tree, a region is a run of sorted labels with a common prefix of at
    least ``MIN_DEPTH`` values. Regions of more than ``DENSE_REGION`` documents
    need one value more, up to ``MAX_DEPTH``.
    """
    trees = labelled.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("labels", t * MAX_DEPTH + 1, MAX_DEPTH))).alias("tree", "label"))
    prefix = lambda depth: F.xxhash64("tree", F.slice("label", 1, depth))
    regions = trees.select("doc_id", "label", "tree", prefix(MIN_DEPTH).alias("region"))
    for depth in range(MIN_DEPTH + 1, MAX_DEPTH + 1):
        crowd = F.count(F.lit(1)).over(Window.partitionBy("region"))
        regions = regions.withColumn("crowd", crowd).where("crowd > 1").select(
            "doc_id", "label", "tree", F.when(F.col("crowd") > DENSE_REGION, prefix(depth)).otherwise(F.col("region")).alias("region"))
    order = Window.partitionBy("region").orderBy("label", "doc_id")
    return regions.select(F.col("doc_id").alias("a"), F.first("doc_id").over(order).alias("b")).where("a != b").distinct()


def linked_in_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the position of one set it is linked to, directly or through others; itself if none.

    A search through the group visits each set once. It counts the overlaps of
    a visited set with all sets not yet reached, from an index of their
    shingles, so members that were reached are never compared again.
    """
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.append(0, np.cumsum(sizes))
    order = np.argsort(tokens, kind="stable")
    width = int(tokens.max()) + 1

    def index(keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = order[keep[owners[order]]]
        return owners[kept], np.append(0, np.cumsum(np.bincount(tokens[kept], minlength=width)))

    leader, waiting = np.full(len(sets), -1), np.ones(len(sets), dtype=bool)
    members, begins = index(waiting)
    indexed = left = len(sets)
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first], leader[first], left = False, first, left - 1
        queue = [first]
        while queue and left:
            if left < 0.7 * indexed:
                (members, begins), indexed = index(waiting), left
            at = queue.pop()
            own = tokens[bounds[at] : bounds[at + 1]]
            starts, counts = begins[own], begins[own + 1] - begins[own]
            if not counts.any():
                continue
            places = np.repeat(starts - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
            shared = np.bincount(members[places], minlength=len(sets))
            found = np.flatnonzero(waiting & (100 * shared >= percent * (sizes[at] + sizes - shared)))
            waiting[found], leader[found], left = False, first, left - len(found)
            queue.extend(found.tolist())
    return leader


def confirmed_links(documents: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents within each candidate group.

    ``groups`` maps doc_id to its group.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            sets = shingle_sets(part.column("text"), words)
            yield pa.record_batch([part.column("root"), part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([s.tobytes() for s in sets], pa.binary())], names=["root", "doc_id", "n", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        leader = linked_in_group([np.frombuffer(s.as_py(), dtype=np.uint64) for s in table.column("shingles")], percent)
        linked = np.flatnonzero(leader != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[leader[linked]]})

    members = cut(documents.select("doc_id", "text").join(groups, "doc_id").select("root", "doc_id", "text")
                  .mapInArrow(shingle, "root long, doc_id long, n long, shingles binary").where("n > 0"))
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")).where("blocks > 1")
    dealt = (
        members.join(small_side(cut(blocks)), "root", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    )
    hub = F.pmod(F.xxhash64(F.lit("hub"), "doc_id"), F.col("blocks") * HUBS) == 0
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = dealt.withColumn("block", F.explode(F.when(hub, every_block).otherwise(F.array("block"))))
    # One key of both parts, so that the blocks of a group spread over tasks even where rows already lie together by root.
    task = F.struct("root", "block").alias("task")
    links = cut(first.select(task, "doc_id", "shingles").groupBy("task").applyInArrow(link, "a long, b long"))
    large = dealt.where("blocks > 1")
    return links if large.isEmpty() else links.unionByName(
        remaining_pairs(large, components(links)).groupBy("task").applyInArrow(link, "a long, b long"))


def remaining_pairs(large: DataFrame, found: DataFrame) -> DataFrame:
    """Members of large groups, dealt so that all pairs outside the group's largest class meet in some task.

    Each member goes to its own block, once for every block of outsiders; each
    outsider also goes to all blocks. A group without outsiders is done.
    """
    known = large.join(found.withColumnRenamed("root", "class"), F.col("doc_id") == F.col("node"), "left").withColumn("class", F.coalesce("class", "doc_id"))
    largest = known.groupBy("root", "class").agg(F.count(F.lit(1)).alias("size")).groupBy("root").agg(F.max_by("class", F.struct("size", "class")).alias("main"))
    outside = F.col("class") != F.col("main")
    split = known.join(small_side(cut(largest)), "root").withColumn("outside", outside)
    others = split.where("outside").groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("others"))
    own = F.pmod(F.xxhash64(F.lit("other"), "doc_id"), F.col("others")).cast("int")
    pair = lambda block, other: F.struct(block.alias("block"), other.alias("other"))
    met = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda j: pair(F.col("block"), j))
    sent = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: pair(i, own))
    return split.join(small_side(cut(others)), "root").select(
        "root", "doc_id", "shingles", F.explode(F.when(F.col("outside"), F.array_union(met, sent)).otherwise(met)).alias("at")
    ).select(F.struct("root", "at").alias("task"), "doc_id", "shingles")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document under "similarity of shingle sets is at least ``percent``".

    Returns doc_id, n_shingles, component_id (smallest id reachable, itself
    included) and kept (whether it is that smallest one). A null or blank text
    has an empty set and is linked with nothing. A row without an id stays
    alone, with a null component, and is kept. Rows that repeat an id appear as
    often as they came in.
    """
    described = cut(signatures(documents, words))
    usable = described.where("n_shingles > 0 and doc_id is not null")
    same = cut(usable.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id")))
    first = described.join(same, (F.col("doc_id") == F.col("first_id")) & (described.key_a == same.key_a) & (described.key_b == same.key_b), "left_semi")
    groups = components(candidate_links(first.select("doc_id", "labels")))
    grouped = groups.unionByName(groups.select(F.col("root").alias("node"), "root")).distinct()
    found = components(confirmed_links(documents, grouped.withColumnRenamed("node", "doc_id"), words, percent))
    classes = same.join(found, F.col("first_id") == F.col("node"), "left").select(
        F.col("key_a").alias("a"), F.col("key_b").alias("b"), F.coalesce("root", "first_id").alias("class"))
    full = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return (
        described.select("doc_id", "n_shingles", "key_a", "key_b")
        .join(classes, full & (F.col("key_a") == F.col("a")) & (F.col("key_b") == F.col("b")), "left")
        .select("doc_id", "n_shingles", F.coalesce("class", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate component, the one with the smallest id, with all its columns.

    Rows that share an id count as one document and stay or go together.
    """
    dropped = near_duplicates(documents, words, percent).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")
