"""What consumption costs at spot prices, when the load peaks, and daily market inputs for the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAME_LOAD = 1e-9  # totals closer than this share of the peak differ only by rounding


def monthly_spot_cost(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Cost of each group's consumption per month, and what its load profile adds to the average price.

    ``prices`` has one row per hour (measured_at, price), so it is broadcast.
    Hours without a price are counted and otherwise left out.
    """
    month = F.trunc("measured_at", "month").alias("month")
    base = prices.groupBy(month).agg(F.avg("price").alias("base_price"))
    hourly = prices.select(F.col("measured_at").alias("hour"), "price")
    rows = panel.where("consumption is not null").withColumn("hour", F.date_trunc("hour", "measured_at"))
    priced = F.col("price").isNotNull()
    total = lambda value: F.coalesce(F.sum(F.when(priced, value)), F.lit(0.0))
    out = rows.join(F.broadcast(hourly), "hour", "left").groupBy("group_id", month).agg(
        total(F.col("consumption")).alias("consumption"),
        total(F.col("consumption") * F.col("price") / 1000).alias("cost_eur"),
        F.count_if(~priced).alias("unpriced_hours"),
    ).withColumn("paid_price", F.try_divide(1000 * F.col("cost_eur"), F.col("consumption")))
    return out.join(F.broadcast(base), "month", "left").select(
        "group_id", "month", "consumption", "cost_eur", "unpriced_hours", "paid_price", "base_price",
        (F.col("paid_price") - F.col("base_price")).alias("profile_premium"))


def monthly_peak_demand(panel: DataFrame) -> DataFrame:
    """The hour of highest total load in each month, each group's part in it, and the group's own peak.

    The earliest of equal peaks counts. The table of peaks has one row per month and is broadcast.
    """
    rows = panel.where("consumption is not null").select("group_id", "measured_at", "consumption", F.trunc("measured_at", "month").alias("month"))
    totals = rows.groupBy("month", "measured_at").agg(F.sum("consumption").alias("total"))
    highest = F.max("total").over(Window.partitionBy("month"))
    peaks = (
        totals.withColumn("highest", highest).where(F.col("total") >= F.col("highest") - SAME_LOAD * F.abs("highest"))
        .groupBy("month").agg(F.min("measured_at").alias("peak_at"), F.min_by("total", "measured_at").alias("total_peak"))
    )
    own = F.max(F.struct("consumption", (-F.unix_micros("measured_at")).alias("early"), "measured_at"))
    at_peak = F.sum(F.when(F.col("measured_at") == F.col("peak_at"), F.col("consumption")))
    return rows.join(F.broadcast(peaks), "month").groupBy("month", "group_id", "peak_at", "total_peak").agg(
        F.coalesce(at_peak, F.lit(0.0)).alias("load_at_peak"), own.alias("own"),
    ).select(
        "month", "group_id", "peak_at", "total_peak", "load_at_peak", F.try_divide("load_at_peak", "total_peak").alias("share"),
        F.col("own.consumption").alias("own_peak"), F.col("own.measured_at").alias("own_peak_at"),
        F.try_divide("load_at_peak", "own.consumption").alias("coincidence"))


def market_features(spot: DataFrame, daily_price: DataFrame, balance: DataFrame, zone: DataFrame, days: int = 7) -> DataFrame:
    """Per date: spot price, net import, spread to the Swedish price, and volatility within the day and over ``days`` dates.

    All inputs have one row per hour or date of the history.
    """
    within = spot.groupBy(F.to_date("measured_at").alias("date")).agg(F.stddev_samp("eur_per_mwh").alias("price_volatility_daily"))
    net = balance.select("date", F.col("elec_net_import_export").alias("net_import_position"))
    sweden = zone.select(F.col("price_date").alias("date"), "elec_price_sweden")
    joined = daily_price.select("date", F.col("price_mean").alias("daily_price"))
    for other in (net, sweden, within):
        joined = joined.join(F.broadcast(other), "date", "left")
    recent = Window.orderBy("date").rowsBetween(1 - days, 0)
    return joined.select(
        "date", "daily_price", "net_import_position", (F.col("daily_price") - F.col("elec_price_sweden")).alias("price_fi_vs_se_spread"),
        "price_volatility_daily", F.stddev_samp("daily_price").over(recent).alias(f"price_volatility_{days}d"))
