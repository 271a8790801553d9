"""Enrichment joins onto the hourly panel and the daily reshapes built from it.

Join strategy: tables bounded by the calendar (one row per hour or per day of
history, such as the spot series or the daily grid balance) are broadcast; that
bound does not grow with the number of series. The group dimension and the
weather grow with the data, so those joins are left to adaptive execution,
which broadcasts them only when their measured size is under the threshold
and otherwise runs a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.dimension import ATTRIBUTES

WEATHER_COLUMNS = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "coco"]


def attach_dimension(panel: DataFrame, dimension: DataFrame, columns: list[str] = ATTRIBUTES) -> DataFrame:
    """Left equi-join of the six group attributes on ``group_id``."""
    return panel.join(dimension.select("group_id", *columns), "group_id", "left")


def attach_hourly(panel: DataFrame, series: DataFrame, time_col: str = "measured_at") -> DataFrame:
    """Left join of a one-row-per-hour series on the exact timestamp (broadcast: calendar-bounded)."""
    return panel.join(F.broadcast(series), time_col, "left")


def attach_weather(panel: DataFrame, dimension: DataFrame, weather: DataFrame) -> DataFrame:
    """Each panel row gets its group's ``city_key`` and the weather of that location and hour."""
    keyed = panel.join(dimension.select("group_id", "city_key"), "group_id", "left").withColumn(
        "_hour", F.date_trunc("hour", "measured_at")
    )
    w = weather.select(
        F.col("location").alias("_loc"), F.col("time").alias("_hour"), *WEATHER_COLUMNS
    )
    joined = keyed.join(w, (keyed["city_key"] == w["_loc"]) & (keyed["_hour"] == w["_hour"]), "left")
    return joined.select(*[keyed[c] for c in panel.columns], keyed["city_key"], *[w[c] for c in WEATHER_COLUMNS])


def attach_daily(panel: DataFrame, daily: DataFrame, date_col: str = "date", time_col: str = "measured_at") -> DataFrame:
    """Left join of a one-row-per-date table on the calendar date (broadcast: calendar-bounded)."""
    d = daily.withColumnRenamed(date_col, "_date")
    out = panel.withColumn("_date", F.to_date(time_col)).join(F.broadcast(d), "_date", "left")
    return out.drop("_date")


def daily_with_hours(panel: DataFrame) -> DataFrame:
    """Per group and date: the daily sum, the hour count and the hourly values as a map.

    One aggregation on ``(group_id, date)``; a key holds at most 24 hours, so
    the map is bounded. Both the daily panel and the 24-hour expansion read it,
    which saves a join of the expansion back to the panel.
    """
    return panel.groupBy("group_id", F.to_date("measured_at").alias("date")).agg(
        F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("daily_consumption"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.map_from_entries(
            F.collect_list(F.struct(F.hour("measured_at"), F.col("consumption")))
        ).alias("_by_hour"),
    )


def daily_totals(panel: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily consumption per group carrying the group's attributes."""
    daily = panel.groupBy("group_id", F.to_date("measured_at").alias("date")).agg(
        F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("daily_consumption"),
        F.count(F.lit(1)).cast("int").alias("hours"),
    )
    out = attach_dimension(daily, dimension)
    return out.select("group_id", "date", *ATTRIBUTES, "daily_consumption", "hours")


def expand_to_hours(panel: DataFrame) -> DataFrame:
    """Each daily group row crossed with hours 0-23, with the hourly value where present."""
    daily = daily_with_hours(panel)
    hours = daily.select("group_id", "date", "daily_consumption", "_by_hour",
                         F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.select(
        "group_id", "date", "hour",
        (F.col("date").cast("timestamp") + F.make_dt_interval(hours=F.col("hour"))).alias("measured_at"),
        "daily_consumption",
        F.element_at(F.col("_by_hour"), F.col("hour")).alias("hourly_consumption"),
    )
