"""Mixing of sources to target weights, without sorting documents.

Each document has a fixed point on a hash line. A histogram of word counts by
source and hash bucket shows in which bucket a source's word budget runs out;
only that bucket is refined, level by level, until it holds about one document.
The result is one threshold per source, and taking the mix is a filter on the
point. A larger budget moves the threshold up, so it keeps every document of a
smaller one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadcast.llm.storage import cut, small_side
from loadcast.llm.text import slices, word_counts

LEVEL_BITS = 12
LEVELS = 5
MAX_REPEATS = 3


@F.arrow_udf(LongType())
def words_in(texts: pa.Array) -> pa.Array:
    """Number of words in each text; null has none."""
    batch = pa.record_batch([texts], names=["text"])
    counts = [pa.array(word_counts(part.column("text"))) for part in slices(batch, "text")]
    return pa.concat_arrays(counts) if counts else pa.array([], pa.int64())


def hash_point(id_column: str = "doc_id") -> Column:
    """The document's fixed place on the hash line, 60 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_column)), 64 - LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Word budget of every source: a weighted share of all words, at most three times the source.

    Sources in code-point order, null last, take the weights in turn. What a
    source cannot take is shared among the others by weight. That makes each
    target the smaller of its limit and ``weight x level`` for one common
    level, found from running sums over sources ordered by limit per weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    totals = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", weight).withColumn("limit", MAX_REPEATS * F.col("source_size"))
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    fits = F.col("limit") / F.col("weight") >= F.col("level")
    common = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), "place", "level"))).over(all_rows)["level"]
    return (
        totals.withColumn("level", level).withColumn("common", common)
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("common")).alias("target"))
    )


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source: its target, the copies that every document gets, and the threshold of one more copy.

    ``sizes`` holds source, size and point of every document.
    """
    budget = (
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    state = source_targets(sizes, weights).withColumn("copies", budget.cast("int")).withColumn(
        "rest", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("prefix", F.lit(0).cast("long"))
    for depth in range(1, LEVELS + 1):
        state = small_side(cut(state))
        shift = LEVEL_BITS * (LEVELS - depth)
        bucket = F.shiftrightunsigned("point", shift)
        histogram = (
            sizes.alias("d").join(state.select(F.col("source").alias("of"), "prefix"),
                                  F.col("of").eqNullSafe(F.col("d.source")) & (F.shiftrightunsigned("point", shift + LEVEL_BITS) == F.col("prefix")))
            .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        )
        running = Window.partitionBy("source").orderBy("bucket")
        reached = F.sum("words").over(running)
        cells = histogram.select(F.col("source").alias("of"), "bucket", "words", reached.alias("reached"))
        boundary = (
            cells.join(state.select("source", "rest"), F.col("of").eqNullSafe(F.col("source")))
            .where(F.col("reached") > F.col("rest"))
            .groupBy("of").agg(F.min(F.struct("bucket", (F.col("reached") - F.col("words")).alias("before"), "words")).alias("cell"))
        )
        state = state.join(boundary, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "source", "source_size", "target", "copies",
            (F.col("rest") - F.coalesce("cell.before", F.lit(0))).alias("rest"),
            F.coalesce("cell.bucket", F.shiftleft("prefix", LEVEL_BITS)).alias("prefix"), F.col("cell.words").alias("last"))
    nearer = F.coalesce(F.col("rest") * 2 > F.col("last"), F.lit(False)).cast("long")
    return cut(state.select("source", "source_size", "target", "copies", (F.col("prefix") + nearer).alias("threshold")))


def copies_taken() -> Column:
    """How often the mix takes a document: the source's copies, and one more below its threshold."""
    return F.col("copies") + (F.col("point") < F.col("threshold")).cast("int")


def document_sizes(documents: DataFrame) -> DataFrame:
    """Stored id, source, word count and hash point of every document."""
    return cut(documents.select("doc_id", "source", words_in("text").alias("size"), hash_point().alias("point")))


def mix_report(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """What the mix takes of every document, in words with repeats counted.

    A null or blank text has no words and adds nothing. Rows that share an id
    share a point and are taken alike. A source without words has target 0.
    """
    sizes = document_sizes(documents)
    plan = small_side(plan_mix(sizes, weights)).withColumnRenamed("source", "of")
    return sizes.join(plan, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken()).cast("long").alias("taken"))


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, with its own columns."""
    plan = small_side(plan_mix(document_sizes(documents), weights)).select(
        F.col("source").alias("of"), "copies", "threshold")
    packed = documents.select(F.struct("*").alias("row"), F.col("source").alias("from"), hash_point().alias("point"))
    return (
        packed.join(plan, F.col("of").eqNullSafe(F.col("from")))
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), copies_taken())))
        .select("row.*")
    )
