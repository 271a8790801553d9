"""Weather preparation: de-duplicated observations and daily weather features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions import calendar as cal
from loadcast.operators.enrich import WEATHER_COLUMNS


def weather_series(obs: DataFrame, start=None, end=None) -> DataFrame:
    """One row per ``(location, time)`` in an inclusive range; repeats of a download count once.

    Rows equal in ``(location, time)`` are identical copies, so keeping any one
    of them is exact. The range filter reaches the Parquet scan.
    """
    w = obs
    if start is not None:
        w = w.filter(F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        w = w.filter(F.col("time") <= F.lit(end).cast("timestamp"))
    return w.select("location", "time", *WEATHER_COLUMNS).dropDuplicates(["location", "time"])


def daily_temperature_degree_days(weather: DataFrame) -> DataFrame:
    """Daily mean temperature per location with heating and cooling degrees."""
    daily = weather.groupBy("location", F.to_date("time").alias("date")).agg(F.avg("temp").alias("temp_mean"))
    return daily.withColumns(cal.degree_days(F.col("temp_mean")))


def rolling_wet_days(weather: DataFrame, n: int = 7) -> DataFrame:
    """Daily precipitation per location and the count of wet days over the last ``n`` rows.

    The window is partitioned by location and holds one row per day, so a
    location's partition is bounded by the length of the history.
    """
    daily = weather.groupBy("location", F.to_date("time").alias("date")).agg(F.sum("prcp").alias("precipitation"))
    w = Window.partitionBy("location").orderBy("date").rowsBetween(-(n - 1), 0)
    return daily.withColumn("wet_days_7", F.count_if(F.col("precipitation") > 0).over(w).cast("int"))


def daylight_by_location(dates: DataFrame, places: DataFrame, polar_below: float = 3.0, sun_above: float = 20.0) -> DataFrame:
    """Daylight hours per location and date with polar-night and midnight-sun flags.

    ``dates`` holds distinct ``date`` values and ``places`` ``(location, lat)``.
    Each place expands over the date range (two scalars taken from ``dates``)
    and is then semi-joined to the dates present, an equi-join whose output is
    bounded by places times days of history.
    """
    lo, hi = dates.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        days = places.select("location", "lat", F.lit(None).cast("date").alias("date")).limit(0)
    else:
        days = places.select(
            "location", "lat",
            F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("date"),
        ).join(dates.select("date").distinct(), "date", "left_semi")
    hours = cal.daylight_hours(F.col("date"), F.col("lat"))
    out = days.select("location", "date", hours.alias("daylight_hours"))
    w = Window.partitionBy("location").orderBy("date")
    return out.select(
        "location", "date", "daylight_hours",
        (F.col("daylight_hours") < polar_below).cast("int").alias("is_polar_night"),
        (F.col("daylight_hours") > sun_above).cast("int").alias("is_midnight_sun"),
        (F.col("daylight_hours") - F.lag("daylight_hours").over(w)).alias("daylight_change"),
    )
