"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.llm.storage import cut

BROADCAST_LINKS = 500_000


def components(links: DataFrame) -> DataFrame:
    """Smallest member (``root``) of the component of every ``node`` in ``links`` (columns a, b).

    Each pass links all neighbours of a node to the smallest node among them,
    first for larger neighbours, then for smaller ones, until only stars around
    the smallest members remain. The number of passes grows with the logarithm
    of a component's length. Links with a null end and self-links are ignored.
    A node that many links name is pre-aggregated before each shuffle. Up to
    ``BROADCAST_LINKS`` links, the one row per node that the links are joined with
    goes to all tasks, so that the links of such a node stay spread.
    """
    edges = cut(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state, previous = _state(edges), None
    while state != previous:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        few = F.broadcast if state[0] <= BROADCAST_LINKS else lambda df: df
        lowest = few(both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root")))
        outer = (
            both.where(F.col("low") > F.col("high")).join(lowest, "high")
            .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        )
        nearest = few(outer.groupBy("high").agg(F.min("low").alias("root")))
        inner = (
            outer.join(nearest, "high").where(F.col("low") > F.col("root"))
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .unionByName(nearest.select("high", F.col("root").alias("low"))).distinct()
        )
        edges = cut(inner)
        state, previous = _state(edges), state
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a link table."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
