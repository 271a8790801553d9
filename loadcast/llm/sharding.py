"""Reproducible shuffling of rows into shards by a keyed permutation of row numbers.

Every row gets a global row number in the order of its id. A Feistel network
permutes the numbers ``0 .. n-1``; values that fall outside that range walk
through the network again until they are inside. The shard and the slot of a
row follow from its permuted number by division, so anyone who knows the
number of rows and the seed can compute where a row is without reading data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.llm.text import mix64

NUMBERING_BUCKETS = 4096
ROUNDS = 6


def permute(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Map each of ``0 .. size-1`` to a different number of the same range."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix64(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed) * np.uint64(ROUNDS + 1))

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        return left << half | right

    out = network(numbers.astype(np.uint64))
    outside = np.flatnonzero(out >= size)
    while len(outside):
        out[outside] = network(out[outside])
        outside = outside[out[outside] >= size]
    return out.astype(np.int64)


def permuted(number: Column, size: Column, seed: int) -> Column:
    """``permute`` as a column expression; ``size`` has the same value in every row."""

    @F.arrow_udf("long")
    def apply(numbers: pa.Array, sizes: pa.Array) -> pa.Array:
        if not len(numbers):
            return pa.array([], pa.int64())
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), sizes[0].as_py(), seed))

    return apply(number, size)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shards differ by at most one row. The result depends on the rows, the seed
    and the number of shards, not on files or partitions. Rows are numbered by
    id, null first; rows that share an id are numbered by a hash of all their
    columns, and equal rows are interchangeable. Existing columns named
    ``shard`` or ``slot`` are replaced. An empty table stays empty.

    Row numbers come from counts per hash bucket of the id plus a numbering
    inside each bucket, so no task sorts the whole table.
    """
    bucket = F.pmod(F.xxhash64(id_column), F.lit(NUMBERING_BUCKETS))
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(everything), F.lit(0)).alias("before"),
                F.sum("n").over(Window.partitionBy()).alias("total"))
    )
    packed = rows.select(F.struct("*").alias("row"), bucket.alias("bucket"), F.col(id_column).alias("id"))
    inside = Window.partitionBy("bucket").orderBy(F.col("id").asc_nulls_first(), F.xxhash64("row"))
    place = permuted(F.col("before") + F.col("number") - 1, F.col("total"), seed)
    kept = [f"row.`{c}`" for c in rows.columns if c.lower() not in ("shard", "slot")]
    return (
        packed.withColumn("number", F.row_number().over(inside))
        .join(F.broadcast(starts), "bucket")  # never more rows than there are buckets
        .withColumn("place", place)
        .select(*kept, (F.col("place") % shards).cast("int").alias("shard"),
                F.floor(F.col("place") / shards).cast("long").alias("slot"))
    )


def sharded_digest(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Where each document goes, with its size and the checksum of its text.

    ``size`` is the text's UTF-8 length plus 16 bytes of framing; a null text
    has no bytes. ``law`` names what holds between shards: their row counts
    differ by at most one. ``grown_shard`` is null, since one more shard deals
    all rows anew.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    digest = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"))
    return shard_rows(digest, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
