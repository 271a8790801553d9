"""Spot and country price preparation.

All outputs here have one row per hour or per day of history. Gap filling over
time uses an unpartitioned window on such a calendar-bounded table, never on a
table that grows with the number of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.parsing import parse_decimal

# The countries whose day-ahead prices become features, in column order.
PRICE_COUNTRIES = [
    "Finland", "Sweden", "Norway", "Denmark", "Estonia", "Germany",
    "Poland", "Lithuania", "Latvia", "France", "Netherlands", "Belgium",
]
# Basket membership for the mean price features.
NORDIC = ["Finland", "Sweden", "Norway", "Denmark", "Estonia"]
BALTIC = ["Estonia", "Lithuania", "Latvia"]
HOME = "Finland"


def price_column(country: str, prefix: str = "elec_price_") -> str:
    return prefix + country.lower().replace(" ", "_")


def spot_series(spot: DataFrame) -> DataFrame:
    """One parsed price per hour; repeated hours average their non-null values."""
    return spot.groupBy("measured_at").agg(F.avg(parse_decimal(F.col("eur_per_mwh"))).alias("eur_per_mwh"))


def null_skipping_mean(cols: list[F.Column]) -> F.Column:
    """Row-wise mean of the non-null values; NULL when all are NULL."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    count = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.try_divide(total, count)


def fill_forward_backward(df: DataFrame, cols: list[str], order: str, keys: list[str] | None = None) -> DataFrame:
    """Carry the last non-null value forward, then fill leading NULLs backward.

    Both directions are running ``last(ignorenulls)`` frames, so each row is
    computed once rather than re-scanning a frame to the end.
    """
    base = Window.partitionBy(*keys) if keys else Window.partitionBy()
    fwd = base.orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = base.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(bwd))
        for c in cols
    })


def basket_features(df: DataFrame) -> DataFrame:
    """Nordic, all-country and Baltic means and the home-price spreads."""
    def col(country: str) -> F.Column:
        return F.col(price_column(country))

    df = df.withColumns({
        "elec_price_nordic_avg": null_skipping_mean([col(c) for c in NORDIC]),
        "elec_price_eu_relevant_avg": null_skipping_mean([col(c) for c in PRICE_COUNTRIES]),
        "elec_price_baltic_avg": null_skipping_mean([col(c) for c in BALTIC]),
    })
    return df.withColumns({
        "price_fi_vs_nordic": col(HOME) - F.col("elec_price_nordic_avg"),
        "price_fi_vs_germany": col(HOME) - col("Germany"),
        "price_fi_vs_sweden": col(HOME) - col("Sweden"),
    })


def zone_price_features(zone: DataFrame, start=None, end=None) -> DataFrame:
    """One row per date with gap-filled country columns, basket means and spreads.

    The pivot is a single conditional aggregation over a fixed country list, so
    no discovery job runs and the width is bounded.
    """
    z = zone.filter(F.col("country").isin(PRICE_COUNTRIES))
    if start is not None:
        z = z.filter(F.col("price_date") >= F.lit(start).cast("date"))
    if end is not None:
        z = z.filter(F.col("price_date") <= F.lit(end).cast("date"))
    wide = z.groupBy("price_date").agg(*[
        F.avg(F.when(F.col("country") == c, F.col("price_eur_mwh"))).alias(price_column(c))
        for c in PRICE_COUNTRIES
    ])
    filled = fill_forward_backward(wide, [price_column(c) for c in PRICE_COUNTRIES], "price_date")
    return basket_features(filled)


def date_spine(df: DataFrame, col: str, out: str = "date") -> DataFrame:
    """Every date from the earliest to the latest date of ``col``."""
    bounds = df.agg(F.min(F.to_date(col)).alias("lo"), F.max(F.to_date(col)).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(out))


def hour_spine(df: DataFrame, col: str, out: str = "measured_at") -> DataFrame:
    """Every hour from the earliest to the latest value of ``col``."""
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias(out))


def resample_daily_mean(series: DataFrame, time_col: str, value_col: str, dense: bool = True) -> DataFrame:
    """Daily mean of a timed series and its non-null count; optionally every date in range."""
    daily = series.groupBy(F.to_date(time_col).alias("date")).agg(
        F.avg(value_col).alias("price_mean"), F.count(value_col).cast("int").alias("n_hours")
    )
    if not dense:
        return daily.filter(F.col("n_hours") > 0)
    spine = date_spine(series, time_col)
    return spine.join(F.broadcast(daily), "date", "left").select(
        "date", "price_mean", F.coalesce("n_hours", F.lit(0)).alias("n_hours")
    )


def complete_hourly_price(series: DataFrame) -> DataFrame:
    """Every hour between the first and last, with gaps filled forward then backward."""
    spine = hour_spine(series, "measured_at")
    joined = spine.join(F.broadcast(series), "measured_at", "left").withColumn("price", F.col("eur_per_mwh"))
    filled = fill_forward_backward(joined, ["price"], "measured_at")
    return filled.select("measured_at", "price", F.col("eur_per_mwh").isNull().alias("filled"))


def intraday_volatility(series: DataFrame, trailing: int = 7) -> DataFrame:
    """Sample deviation of hourly prices within each date and its trailing mean over dates."""
    daily = series.groupBy(F.to_date("measured_at").alias("date")).agg(
        F.stddev_samp("eur_per_mwh").alias("volatility")
    )
    w = Window.orderBy("date").rowsBetween(-(trailing - 1), 0)
    return daily.withColumn("volatility_7d", F.avg("volatility").over(w))


def align_home_price(daily_price: DataFrame, zone_features: DataFrame) -> DataFrame:
    """Replace the home country price by the daily spot mean and recompute its baskets and spreads."""
    observed = daily_price.filter(F.col("n_hours") > 0).select("date", F.col("price_mean").alias("_spot"))
    z = zone_features.withColumnRenamed("price_date", "date")
    joined = z.join(observed, "date", "inner").withColumn(price_column(HOME), F.col("_spot")).drop("_spot")
    out = basket_features(joined)
    return out.select(
        "date", "elec_price_finland", "elec_price_sweden", "elec_price_germany",
        "elec_price_nordic_avg", "elec_price_eu_relevant_avg",
        "price_fi_vs_nordic", "price_fi_vs_germany", "price_fi_vs_sweden",
    )
