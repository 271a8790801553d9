"""What a chain of quality filters removes, and how that depends on their order.

Exact copies are found with compressed text tries. Texts are dealt to ranges whose
bounds are prefixes just long enough to tell neighbouring texts apart; within a
range they arrive in order, are inserted whole into a trie, and each terminal
holds the smallest id of its text. Every document then has a mask of the filters
it fails, and all orders of the filters follow from the counts per mask.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # too short, repetitive, too many capitals, odd signs, copy of an earlier document
COPY = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SIGNS = re.compile(rb"[#$%&*|]")

RANGE_BYTES = 8_000_000
MAX_RANGES = 20_000
SAMPLES_PER_RANGE = 10
PREFIX = 500  # characters of a sampled text that can enter a bound


class Node:
    """A trie node: the bytes on the edge to it, its children by first byte, and what is known of the text that ends here."""

    __slots__ = ("label", "children", "text", "rows", "least")

    def __init__(self, label: bytes):
        self.label, self.children = label, {}
        self.text: bytes | None = None
        self.rows: Counter[tuple] = Counter()
        self.least: int | None = None


def common_length(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def insert(root: Node, text: bytes, doc_id: int | None) -> Node:
    """The terminal node of ``text``, added if it is new; it holds the smallest id that came with the text."""
    node, at = root, 0
    while at < len(text):
        child = node.children.get(text[at])
        if child is None:
            child = node.children[text[at]] = Node(text[at:])
        elif not text.startswith(child.label, at):
            shared = common_length(child.label, text[at : at + len(child.label)])
            upper = Node(child.label[:shared])
            child.label = child.label[shared:]
            upper.children[child.label[0]] = child
            child = node.children[text[at]] = upper
        node, at = child, at + len(child.label)
    node.text = text
    if doc_id is not None and (node.least is None or doc_id < node.least):
        node.least = doc_id
    return node


def terminals(root: Node) -> Iterator[Node]:
    """All nodes at which a text ends."""
    waiting = [root]
    while waiting:
        node = waiting.pop()
        waiting.extend(node.children.values())
        if node.rows:
            yield node


def text_mask(text: bytes) -> int:
    """Bits of the filters that a text fails by itself."""
    words = text.split()
    characters = len(text) if text.isascii() else len(text.decode())
    capitals = len(text) - len(text.translate(None, CAPITALS))
    failed = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * characters, SIGNS.search(text) is not None)
    return sum(bit << i for i, bit in enumerate(failed))


def range_bounds(documents: DataFrame) -> list[bytes]:
    """Prefixes that split the texts into ranges of about ``RANGE_BYTES``.

    They come from a random sample of about ``SAMPLES_PER_RANGE`` text beginnings
    for each of at most ``MAX_RANGES`` ranges, and only decide which task gets a text.
    """
    rows, size = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = min(-(-size // RANGE_BYTES), MAX_RANGES)
    if ranges < 2:
        return []
    share = min(1.0, ranges * SAMPLES_PER_RANGE / rows)
    sample = documents.select(F.substring("text", 1, PREFIX).alias("text")).sample(share, seed=1).where("text is not null").distinct()
    texts = sorted(r["text"].encode() for r in sample.collect())
    picked = sorted({len(texts) * i // ranges for i in range(1, ranges)} - {0})
    return [texts[i][: common_length(texts[i - 1], texts[i]) + 1] for i in picked]


def failed_filters(documents: DataFrame) -> DataFrame:
    """The filters that each document fails as bits (columns doc_id, source, n, mask); ``n`` equal rows make one.

    Copies in one Arrow batch are settled before the shuffle: only the rows with
    the smallest id still have to meet the rest of their range. Ranges arrive in
    text order, so a finished batch leaves nothing behind but its last text, and
    a range may be larger than a task's memory. Rows without an id are no copies,
    and no other row is a copy of them.
    """
    bounds = range_bounds(documents)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            root = Node(b"")
            for doc_id, source, text in zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist(), batch.column("text").cast(pa.binary())):
                insert(root, text.as_py(), doc_id).rows[doc_id, source] += 1
            out = []
            for node in terminals(root):
                mask, at = text_mask(node.text), bisect_right(bounds, node.text)
                for (doc_id, source), n in node.rows.items():
                    if doc_id is not None and doc_id == node.least:
                        out.append((doc_id, source, n, mask, at, node.text))
                    else:
                        out.append((doc_id, source, n, mask if doc_id is None else mask | COPY, (doc_id or 0) % (len(bounds) + 1), None))
            yield columns(out, doc_id=pa.int64(), source=pa.string(), n=pa.int64(), mask=pa.int32(), range=pa.int32(), text=pa.binary())

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            root, out = Node(b""), []
            if last:
                insert(root, *last)
            for doc_id, source, n, mask, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source", "n", "mask", "text"))):
                if text is None:
                    out.append((doc_id, source, n, mask))
                else:
                    node = insert(root, text, doc_id)
                    node.rows[doc_id, source, mask] += n
                    last = node.text, node.least
            for node in terminals(root):
                out += [(doc_id, source, n, mask if doc_id == node.least else mask | COPY) for (doc_id, source, mask), n in node.rows.items()]
            yield columns(out, doc_id=pa.int64(), source=pa.string(), n=pa.int64(), mask=pa.int32())

    filled = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    return (
        filled.mapInArrow(describe, "doc_id long, source string, n long, mask int, range int, text binary")
        .repartition("range").sortWithinPartitions("text", "doc_id").drop("range")
        .mapInArrow(settle, "doc_id long, source string, n long, mask int")
    )


def columns(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    """An Arrow batch of row tuples."""
    parts = list(zip(*rows)) or [()] * len(types)
    return pa.record_batch([pa.array(part, kind) for part, kind in zip(parts, types.values())], names=list(types))


def outcomes(orders: list[str]) -> pa.Table:
    """What happens to a document with each mask at each step of each order, as numbers 0 or 1.

    ``shapley`` is in how many of all orders the step's filter is the one that removes the document.
    """
    rows = []
    for mask, order in itertools.product(range(1 << len(FILTERS)), orders):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            fails, gone = bool(mask & own), bool(mask & before)
            first = len(orders) // mask.bit_count() if fails else 0
            rows.append((mask, order, step, int(not fails and not gone), int(fails and not gone), int(fails and gone), int(mask == own), first))
            before |= own
    names = ["mask", "filter_order", "step", "stays", "goes", "repeats", "alone", "first"]
    return pa.Table.from_batches([columns(rows, **{n: pa.string() if n == "filter_order" else pa.int32() for n in names})])


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for every source, order of the five filters, and step.

    Columns: part (the source; null counts as empty), filter_order, step, kept,
    removed, redundant (fails the step's filter but went earlier), unique_fails
    (fails this filter only), good_lost and toxic_lost (removed documents so
    labelled), shapley (removed by this filter, summed over all orders).

    A null text is empty. Repeated rows count each; two rows of one id are no
    copies of each other. An id with several labels has every one of them. A source
    with documents has all its rows, zeros included; no documents give no rows.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    count = lambda c: F.coalesce(F.sum(F.col("n") * F.coalesce(c, F.lit(0))), F.lit(0))
    masks = (
        failed_filters(documents).join(marks, "doc_id", "left").groupBy(F.coalesce("source", F.lit("")).alias("part"), "mask")
        .agg(F.sum("n").alias("n"), count("good").alias("good"), count("toxic").alias("toxic"))
    )
    orders = ["".join(p) for p in itertools.permutations(FILTERS)]
    table = documents.sparkSession.createDataFrame(outcomes(orders))
    total = lambda what, of="n": F.sum(F.col(what) * F.col(of))
    return masks.join(F.broadcast(table), "mask").groupBy("part", "filter_order", "step").agg(
        total("stays").alias("kept"), total("goes").alias("removed"), total("repeats").alias("redundant"), total("alone").alias("unique_fails"),
        total("goes", "good").alias("good_lost"), total("goes", "toxic").alias("toxic_lost"), total("first").alias("shapley"))
