"""Search for benchmark passages in documents, with a bounded number of edits.

A passage of ``m`` characters that appears with at most ``e`` edits keeps at
least ``m - q + 1 - e * q`` of its q-grams, and they lie within ``e`` diagonals
of each other (a diagonal is text position minus passage position). The search
counts shared q-grams in overlapping diagonal bands, drops every band below
that bound, and confirms the rest with an alignment limited to the band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.text import mix64, slices

GRAM = 12
EDIT_RATE = 0.06
BLOCK_CHARS = 4_000_000
_FILTER_BITS = 22
_STEP = 1_000_000

_FOLD: list[np.ndarray] = []


def characters(text: str) -> np.ndarray:
    """Code points of a text, lower-cased one for one, with all white space as blanks."""
    if not _FOLD:
        table = np.arange(0x110000, dtype=np.uint32)
        for c in range(0x2FFFF):
            if len(low := chr(c).lower()) == 1:
                table[c] = 32 if chr(c).isspace() else ord(low)
        _FOLD.append(table)
    return _FOLD[0][np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` characters that start at each position."""
    a, b, c = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    x = codes.astype(np.uint64)
    two = x[:-1] * a + x[1:]
    four = two[:-2] * b + (two[2:] ^ two[2:] >> np.uint64(29))
    eight = four[:-4] * c + (four[4:] ^ four[4:] >> np.uint64(31))
    return (eight[:-4] * a + four[8:]) * b


@dataclass
class PassageIndex:
    """Passages of one block with the positions of their q-grams."""

    ids: list[int | None]
    codes: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    begins: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, passages: list[tuple[int | None, str]], edit_rate: float) -> PassageIndex:
        codes = [characters(t) for _, t in passages]
        sizes = np.array([len(c) for c in codes])
        kept = sizes - GRAM + 1
        edits = np.minimum(np.floor(sizes * edit_rate), (kept - 1) // GRAM).astype(np.int64)
        hashes = np.concatenate([gram_hashes(c) for c in codes])
        order = np.argsort(hashes, kind="stable")
        grams, begins = np.unique(hashes[order], return_index=True)
        present = np.zeros(1 << _FILTER_BITS, dtype=bool)
        present[grams >> np.uint64(64 - _FILTER_BITS)] = True
        return cls([i for i, _ in passages], codes, edits, kept - edits * GRAM, grams, np.append(begins, len(hashes)),
                   np.repeat(np.arange(len(codes)), kept)[order], np.concatenate([np.arange(n) for n in kept])[order], present)


def aligned(passage: np.ndarray, text: np.ndarray, low: int, high: int, limit: int) -> tuple[int, int, int] | None:
    """Best place of ``passage`` in ``text`` on the diagonals ``low .. high``: start, end and edits, or None above ``limit``."""
    for start in range(max(low, 0), min(high, len(text) - len(passage)) + 1):
        if text[start] == passage[0] and np.array_equal(text[start : start + len(passage)], passage):
            return start, start + len(passage), 0
    if not limit:
        return None
    width, far = high - low + 1, len(passage) + limit + 1
    lanes = np.arange(width)
    cost = np.where((lanes + low >= 0) & (lanes + low <= len(text)), 0, far)
    origin = lanes + low
    for i, char in enumerate(passage):
        at = lanes + low + i
        inside = (at >= 0) & (at < len(text))
        differs = np.where(inside, text[np.clip(at, 0, max(len(text) - 1, 0))] != char, far)
        step, start = cost + differs, origin.copy()
        dropped = np.append(cost[1:] + 1, far)
        better = dropped < step
        step[better], start[better] = dropped[better], np.append(origin[1:], 0)[better]
        key = (step - lanes) * width + lanes
        source = np.minimum.accumulate(key) % width
        cost, origin = step[source] + lanes - source, start[source]
        if cost.min() > limit:
            return None
    best = int(cost.argmin())
    return int(origin[best]), int(best + low + len(passage)), int(cost[best])


def passages_in(codes: np.ndarray, index: PassageIndex) -> list[tuple[int | None, int, int, int]]:
    """Passages found in one text: id, start, end and edits, the closest of overlapping places."""
    hits, keys = [], []
    for start in range(0, max(len(codes) - GRAM + 1, 0), _STEP):
        hashes = gram_hashes(codes[start : start + _STEP + GRAM - 1])
        near = np.flatnonzero(index.present[hashes >> np.uint64(64 - _FILTER_BITS)])
        slot = np.minimum(np.searchsorted(index.grams, hashes[near]), len(index.grams) - 1)
        same = index.grams[slot] == hashes[near]
        hits.append(near[same] + start)
        keys.append(slot[same])
    if not hits or sum(map(len, hits)) < index.needed.min():
        return []
    at, slot = np.concatenate(hits), np.concatenate(keys)
    counts = index.begins[slot + 1] - index.begins[slot]
    entry = np.repeat(index.begins[slot] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
    owner, diagonal = index.owners[entry], np.repeat(at, counts) - index.places[entry]
    step = index.edits[owner] + 1
    band = (diagonal + step * (1 << 20)) // step  # shifted to stay positive
    pairs = np.concatenate([owner << 40 | band, owner << 40 | band - 1])  # a band spans two steps
    found, shared = np.unique(pairs, return_counts=True)
    places: list[tuple[int, int, int, int]] = []
    for pair in found[shared >= index.needed[found >> 40]].tolist():
        item, place = pair >> 40, pair & (1 << 40) - 1
        width = int(index.edits[item]) + 1
        low = (place - (1 << 20)) * width
        if match := aligned(index.codes[item], codes, low, low + 2 * width - 1, width - 1):
            places.append((item, *match))
    out: list[tuple[int, int, int, int]] = []
    for place in sorted(places):  # neighbouring bands may find the same place
        if out and out[-1][0] == place[0] and place[1] < out[-1][2]:
            out[-1] = min(out[-1], place, key=lambda p: p[3])
        else:
            out.append(place)
    return [(index.ids[item], *match) for item, *match in out]


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark in blocks of about ``BLOCK_CHARS`` characters, few enough to send to every task.

    Null texts and passages shorter than a q-gram are left out: they are no
    evidence of a leak.
    """
    usable = benchmark.where(F.length("text") >= GRAM).select("item_id", "text")
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_CHARS)
    for k in range(blocks):
        block = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        if rows := sorted(set(map(tuple, block.collect())), key=lambda r: (r[1], r[0] is None, r[0])):
            yield rows


def find_passages(documents: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Every place where a document holds a benchmark passage.

    Returns doc_id, item_id, start_at, end_at (code points, end exclusive) and
    edits. At most ``edit_rate`` of a passage's characters may differ, and
    fewer for passages so short that the q-gram bound would admit anything.
    Letter case and the kind of white space don't count. A null or empty text
    holds nothing; repeated rows are reported once each.
    """
    schema = "doc_id long, item_id long, start_at long, end_at long, edits int"

    def search(index: PassageIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for b in batches for p in slices(b, "text")):
                rows = [(doc, *match) for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                        if text for match in passages_in(characters(text), index)]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.int32()])],
                                      names=["doc_id", "item_id", "start_at", "end_at", "edits"])
        return run

    found = documents.sparkSession.createDataFrame([], schema)
    for passages in passage_blocks(benchmark):
        index = PassageIndex.build(passages, edit_rate)
        found = found.unionByName(documents.select("doc_id", "text").mapInArrow(search(index), schema))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE) -> DataFrame:
    """Documents without any benchmark passage, with all their columns."""
    def holds(index: PassageIndex):
        @F.arrow_udf("boolean")
        def test(texts: pa.Array) -> pa.Array:
            return pa.array([bool(t.is_valid and passages_in(characters(t.as_py()), index)) for t in texts], pa.bool_())
        return test("text")

    out = documents
    for passages in passage_blocks(benchmark):
        out = out.where(~holds(PassageIndex.build(passages, edit_rate)))
    return out
