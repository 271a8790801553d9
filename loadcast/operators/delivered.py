"""What was known at the start of each month, given when readings were delivered.

A reading counts from the first month start after both its hour and its
delivery, until a correction of it counts. Hours are first summed over equal
spans of months and only then laid out per month, so the work grows with the
readings and not with readings times months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.operators.backtest import regression_metrics
from loadcast.operators.panel import latest_feed_values


def next_month(time: str) -> F.Column:
    return F.add_months(F.trunc(time, "month"), 1)


def known_hours(readings: DataFrame) -> DataFrame:
    """Consumption per group and hour as known from month start ``since`` to before ``until`` (NULL: to the end)."""
    arrived = readings.withColumn("since", F.greatest(next_month("loaded_at"), next_month("measured_at")))
    feed = Window.partitionBy("feed_id", "measured_at").orderBy("since")
    hour = Window.partitionBy("group_id", "measured_at")
    values = latest_feed_values(arrived, "since").withColumn("until", F.lead("since").over(feed))
    # A feed may leave its group with a correction, so an hour also changes where a value ends.
    values = values.withColumn("changes", F.array_union(F.collect_set("since").over(hour), F.collect_set("until").over(hour)))
    at = F.col("at")
    holds = (at >= F.col("since")) & (F.col("until").isNull() | (at < F.col("until")))
    sums = values.select("*", F.explode("changes").alias("at")).where(holds | (at == F.col("until"))).groupBy(
        "group_id", "measured_at", F.col("at").alias("since")).agg(F.sum(F.when(holds, F.col("value"))).alias("consumption"))
    return sums.withColumn("until", F.lead("since").over(hour.orderBy("since"))).where("consumption is not null")


def backtest_as_delivered(readings: DataFrame, panel: DataFrame, min_hours: int = 100) -> DataFrame:
    """Error of the hour-of-day profile over the first 48 hours of each month, from what was known at its start."""
    month = F.trunc("measured_at", "month")
    last = panel.agg(F.max(month).alias("last"))
    spans = known_hours(readings).groupBy("group_id", F.hour("measured_at").alias("hour"), "since", "until").agg(
        F.sum("consumption").alias("total"), F.count(F.lit(1)).alias("n"), F.max("measured_at").alias("latest"))
    end = F.least(F.add_months("until", -1), F.col("last"))
    cells = spans.join(F.broadcast(last)).where(F.col("since") <= end).withColumn(
        "origin", F.explode(F.sequence("since", end, F.expr("interval 1 month")))
    ).groupBy("origin", "group_id", "hour").agg(F.sum("total").alias("total"), F.sum("n").alias("n"), F.max("latest").alias("latest"))
    known = cells.groupBy("origin", "group_id").agg(
        F.sum("n").alias("known_hours"), F.max("latest").alias("last_known"), (F.sum("total") / F.sum("n")).alias("level")
    ).where(F.col("known_hours") >= min_hours)
    actual = panel.where(F.col("consumption").isNotNull() & (F.dayofmonth("measured_at") <= 2)).select(
        "group_id", month.alias("origin"), F.hour("measured_at").alias("hour"), "consumption")
    scored = actual.join(known, ["origin", "group_id"]).join(
        cells.select("origin", "group_id", "hour", (F.col("total") / F.col("n")).alias("cell")), ["origin", "group_id", "hour"], "left"
    ).withColumn("forecast", F.coalesce("cell", "level"))
    return regression_metrics(scored, "consumption", "forecast", ["origin", "group_id", "known_hours", "last_known"]).select(
        F.col("origin").cast("timestamp").alias("origin"), "group_id", "known_hours", "last_known", F.col("n_valid").alias("n_hours"), "mae", "rmse", "mape")
