"""Aggregations over the panel, the enriched panel and the dimension.

Each profile is one aggregation job over all columns at once (never a job per
column); the per-column rows come from ``inline`` over an array of structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.calendar import season
from loadcast.functions.quantiles import column_quantiles, group_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def daily_summary(enriched: DataFrame, spot: DataFrame) -> DataFrame:
    """One row per date over all groups: totals, the day's first price and weather statistics.

    ``spot`` is the parsed hourly spot series; the first non-null price of a day
    is a one-row-per-day aggregate, broadcast onto the per-day summary.
    """
    per_day = enriched.groupBy(F.to_date("measured_at").alias("date")).agg(
        F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("consumption_daily"),
        F.avg("temp").alias("temperature_mean_daily"),
        F.min("temp").alias("temperature_min_daily"),
        F.max("temp").alias("temperature_max_daily"),
        F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("precipitation_total_daily"),
        F.avg("wspd").alias("wind_speed_mean_daily"),
        F.max("wspd").alias("wind_speed_max_daily"),
    )
    first_price = spot.filter(F.col("eur_per_mwh").isNotNull()).groupBy(
        F.to_date("measured_at").alias("date")
    ).agg(F.min_by("eur_per_mwh", "measured_at").alias("price_finland_daily"))
    out = per_day.join(F.broadcast(first_price), "date", "left")
    return out.select(
        "date", "consumption_daily", "price_finland_daily",
        "temperature_mean_daily", "temperature_min_daily", "temperature_max_daily",
        "precipitation_total_daily", "wind_speed_mean_daily", "wind_speed_max_daily",
    )


def monthly_dataset(enriched: DataFrame) -> DataFrame:
    """Per group and month: consumption sum, mean temperature and row count."""
    return enriched.groupBy("group_id", F.trunc("measured_at", "month").alias("month")).agg(
        F.coalesce(F.sum("consumption"), F.lit(0.0)).alias("monthly_consumption"),
        F.avg("temp").alias("temperature_mean"),
        F.count(F.lit(1)).alias("hours"),
    )


def region_hourly_load(with_attributes: DataFrame) -> DataFrame:
    """Total load per region, customer type and hour, with the number of groups.

    The panel is unique on ``(group_id, measured_at)``, so the row count of an
    hour is its number of distinct groups, computed without a distinct shuffle.
    Partial aggregation keeps a large region cheap to combine.
    """
    return with_attributes.groupBy("region", "customer_type", "measured_at").agg(
        F.sum("consumption").alias("total_consumption"),
        F.count(F.lit(1)).alias("n_groups"),
    )


def series_profile(enriched: DataFrame, cols=("temp", "rhum", "prcp", "wspd", "pres"), keys=("group_id",)) -> DataFrame:
    """Per-series mean of each measure, standing in for unknown future values."""
    return enriched.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])


def largest_series(panel: DataFrame, k: int = 1, key: str = "group_id") -> DataFrame:
    """The ``k`` series with most rows, ties by smaller key (a top-k report)."""
    counts = panel.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc(key)).limit(k)


def describe_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    quartiles = column_quantiles(df, cols, QUARTILES)
    return df.agg(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"),
            F.min(c).cast("double").alias("min"),
            *[F.lit(q).cast("double").alias(name) for name, q in zip(("p25", "p50", "p75"), quartiles[c])],
            F.max(c).cast("double").alias("max"),
        ) for c in cols
    ]).alias("s")).select(F.inline("s"))


def describe_approx(panel: DataFrame, value: str = "consumption", key: str = "group_id",
                    time_col: str = "measured_at", accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min, max with sketch-based quartiles and distinct counts per series.

    ``percentile_approx`` with accuracy 10,000 bounds the rank error by 1/10,000
    of the count, and ``approx_count_distinct`` (HyperLogLog++) at 1% target
    error stays well inside a 5% tolerance; both merge partial sketches, so no
    series' values are ever buffered whole.
    """
    v = F.col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return panel.groupBy(key).agg(
        F.count(v).alias("rows"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        q.alias("_q"), F.approx_count_distinct(F.when(v.isNotNull(), F.col(time_col)), 0.01).alias("distinct_hours_approx"),
    ).select(key, "rows", "mean", "min", "max",
             F.get("_q", 0).alias("p25"), F.get("_q", 1).alias("p50"), F.get("_q", 2).alias("p75"),
             "distinct_hours_approx")


def distribution_by_season(weather: DataFrame, value: str = "temp", time_col: str = "time") -> DataFrame:
    """Box-plot numbers per season: exact quartiles, 1.5 IQR whiskers and outlier count.

    The whiskers need the quartiles, so the four-row quartile table is broadcast back onto the values.
    """
    vals = weather.filter(F.col(value).isNotNull()).select(season(F.col(time_col)).alias("season"), F.col(value).alias("v"))
    quartiles = [(k, *found) for k, found in group_quantiles(vals, "season", "v", QUARTILES).items()]
    kind = vals.schema["season"].dataType.simpleString()
    q = weather.sparkSession.createDataFrame(quartiles, f"season {kind}, q1 double, median double, q3 double")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = vals.join(F.broadcast(q), "season")
    return joined.groupBy("season", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("n_outliers"),
    ).select("season", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def cardinalities(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact number of distinct non-null values per column, in one job."""
    return df.agg(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.count_distinct(c).alias("distinct_count")) for c in cols
    ]).alias("s")).select(F.inline("s"))
