"""Backtesting: holdout splits, eligibility, fold tables and error metrics.

Splits number rows within each series (a window partitioned by series, whose
length is bounded by the history span). Fold tables are computed over the
distinct timestamps, which are bounded by the calendar, and carry positions
so that any panel can be joined to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAPE_EPS = 2.220446049250313e-16


def holdout_split(df: DataFrame, keys: list[str], order: str, fraction: float = 0.8) -> DataFrame:
    """Per series in time order: the first ``floor(fraction * n)`` rows train, the rest validate."""
    w = Window.partitionBy(*keys).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    return df.withColumn("row_number", rn.cast("int")).withColumn(
        "split", F.when(F.col("row_number") <= F.floor(F.lit(fraction) * n), "train").otherwise("valid")
    )


def eligible_series(hourly: DataFrame, daily: DataFrame, key: str = "group_id",
                    min_hourly: int = 100, min_daily: int = 60) -> DataFrame:
    """Row counts per series and whether each grain has enough history for a model."""
    h = hourly.groupBy(key).agg(F.count("consumption").alias("hourly_rows"))
    d = daily.groupBy(key).agg(F.count(F.lit(1)).alias("daily_rows"))
    out = h.join(d, key, "left").fillna(0, subset=["daily_rows"])
    return out.select(
        key, "hourly_rows", "daily_rows",
        (F.col("hourly_rows") >= min_hourly).alias("hourly_eligible"),
        (F.col("daily_rows") >= min_daily).alias("daily_eligible"),
    )


def hourly_eligible(hourly: DataFrame, key: str = "group_id", min_hourly: int = 100) -> DataFrame:
    """Whether each series has enough hourly history for a model."""
    return hourly.groupBy(key).agg((F.count("consumption") >= min_hourly).alias("hourly_eligible"))


def positions(times: DataFrame, col: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0.. in order (one row per calendar step)."""
    d = times.select(col).distinct()
    return d.withColumn("pos", (F.row_number().over(Window.orderBy(col)) - 1).cast("int"))


def expanding_fold_bounds(n: int, k: int = 5, min_train: int = 0) -> list[tuple[int, int, int]]:
    """``(fold, test_start, test_end_inclusive)`` positions of expanding-window folds."""
    s = n // (k + 1)
    if s == 0:
        return []
    out = []
    for i in range(k):
        start = n - (k - i) * s
        if start >= min_train:
            out.append((i, start, start + s - 1))
    return out


def gapped_fold_bounds(n: int, k: int = 5, test_days: int = 14, gap_days: int = 1,
                       min_train_share: float = 0.3) -> list[tuple[int, int, int]]:
    """``(train_end, test_start, test_end)`` exclusive-end positions of gapped folds, oldest first."""
    folds = []
    for i in range(k):
        end = n - 24 * i * (test_days // 2) - 1
        test_start = max(0, end - 24 * test_days)
        train_end = test_start - 24 * gap_days
        if train_end > min_train_share * n:
            folds.append((train_end, test_start, end))
    return sorted(folds, key=lambda f: f[1])


def expanding_folds(spark: SparkSession, times: DataFrame, col: str, k: int = 5, min_train: int = 0) -> DataFrame:
    """Fold table with the first and last training and test value of each fold."""
    pos = positions(times, col)
    n = pos.count()
    bounds = expanding_fold_bounds(n, k, min_train)
    schema = "fold int, p_train_start int, p_train_end int, p_test_start int, p_test_end int"
    folds = spark.createDataFrame([(f, 0, s - 1, s, e) for f, s, e in bounds], schema)
    at = {name: pos.select(F.col("pos").alias(f"p_{name}"), F.col(col).alias(name))
          for name in ("train_start", "train_end", "test_start", "test_end")}
    out = folds
    for name, t in at.items():
        out = out.join(F.broadcast(t), f"p_{name}", "left")
    return out.select("fold", "train_start", "train_end", "test_start", "test_end")


def gapped_folds(spark: SparkSession, times: DataFrame, col: str, k: int = 5, test_days: int = 14,
                 gap_days: int = 1) -> DataFrame:
    """Fold table with positions and the first and last test timestamps."""
    pos = positions(times, col)
    n = pos.count()
    rows = [(i, a, b, c) for i, (a, b, c) in enumerate(gapped_fold_bounds(n, k, test_days, gap_days))]
    folds = spark.createDataFrame(rows, "fold int, train_end int, test_start int, test_end int")
    first = pos.select(F.col("pos").alias("test_start"), F.col(col).alias("test_first_hour"))
    last = pos.select((F.col("pos") + 1).alias("test_end"), F.col(col).alias("test_last_hour"))
    return folds.join(F.broadcast(first), "test_start", "left").join(F.broadcast(last), "test_end", "left").select(
        "fold", "train_end", "test_start", "test_end", "test_first_hour", "test_last_hour"
    )


def regression_metrics(df: DataFrame, y: str, pred: str, by: list[str]) -> DataFrame:
    """MAE, RMSE, MAPE (percent, floored denominator) and R squared per group.

    R squared is ``1 - SSE/SST``; for a constant actual it is 1 when every
    prediction is exact, else 0. All sums combine before the shuffle, so a
    large group costs no single task its rows.
    """
    err = F.col(y) - F.col(pred)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(MAPE_EPS)))).alias("mape"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        (F.min(y) == F.max(y)).alias("_const"),
    )
    r2 = (F.when(F.col("_const"), F.when(F.col("_sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("_sse") / F.col("_sst")))
    return agg.select(*by, "n_valid", "mae", "rmse", "mape", r2.alias("r2"))
