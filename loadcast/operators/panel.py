"""From raw meter deliveries to the hourly consumption panel.

The panel is the core table: one row per ``(group_id, measured_at)`` with the
sum of each feed's latest delivered value. Deliveries arrive out of order, are
re-sent and corrected, so a feed-hour keeps only its latest ``loaded_at``.

Plan: the raw rows are hash-partitioned once on ``measured_at``. That one
exchange satisfies both the per-feed de-duplication (keyed on ``feed_id,
measured_at``) and the per-group hourly sum, so the raw table crosses the
network once. A large aggregate group delivered by many feeds spreads over its
hours rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.parsing import is_unparseable, parse_decimal


def feed_values(readings: DataFrame, *by: str) -> DataFrame:
    """Every delivered reading with its consumption text as a number."""
    return readings.select(
        "group_id", "feed_id", "measured_at", *by, "loaded_at",
        parse_decimal(F.col("consumption")).alias("value"),
    )


def latest_feed_values(readings: DataFrame, *by: str) -> DataFrame:
    """One row per feed-hour (and value of ``by``): the group and value of its latest delivery.

    A feed that a correction moves to another group counts there only. Rows equal
    in ``(feed_id, measured_at, loaded_at)`` are copies; should they differ, the
    largest value wins, whatever the row order.
    """
    delivery = F.struct("loaded_at", "value", "group_id")
    return (
        feed_values(readings, *by).repartition("measured_at")
        .groupBy("feed_id", "measured_at", *by)
        .agg(F.max_by(delivery, delivery).alias("kept"))
        .select("kept.group_id", "feed_id", "measured_at", *by, "kept.loaded_at", "kept.value")
    )


def consumption_panel(readings: DataFrame, with_last_loaded: bool = False) -> DataFrame:
    """Hourly consumption per group: sum of the kept feed values and the feed count.

    ``consumption`` is NULL when every kept feed value is NULL; hours without a
    delivery get no row. Negative values are kept.
    """
    cols = [
        F.sum("value").alias("consumption"),
        F.count(F.lit(1)).cast("int").alias("n_feeds"),
    ]
    if with_last_loaded:
        cols.append(F.max("loaded_at").alias("last_loaded_at"))
    return latest_feed_values(readings).groupBy("group_id", "measured_at").agg(*cols)


def bad_readings(readings: DataFrame) -> DataFrame:
    """Distinct raw rows whose consumption text is present but not a number."""
    return readings.filter(is_unparseable(F.col("consumption"))).dropDuplicates()
