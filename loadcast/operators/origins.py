"""Backtests of the monthly forecast from every past month start."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators.learners import TOGETHER_ROWS, HistogramBooster, fit_together

HORIZON = 12  # months
TRAIN_SHARE = 0.8  # first part of a group's days, as for its current model
RESULT_SCHEMA = ("origin date, group_id bigint, month date, horizon int, days bigint, "
                 "actual double, forecast double, naive double")


def backtest_months(rows: DataFrame, min_days: int = 60, params: dict | None = None) -> DataFrame:
    """Monthly sums of what a group's daily model would have predicted at each past month start.

    ``rows`` has group_id, date, x and y. A model knows only days before its
    origin, and at least ``min_days`` of them. The naive forecast is the mean of those days.
    A group's days are shuffled once; the models of its origins grow side by side.
    """
    def backtest(days: pd.DataFrame) -> pd.DataFrame:
        low, high = (np.datetime64(days[c].iloc[0], "D") for c in ("low", "high"))
        days = days.sort_values("date", kind="stable")
        date, y, x = days["date"].to_numpy().astype("datetime64[D]"), days["y"].to_numpy(float), np.array(days["x"].tolist(), dtype=float)
        month = date.astype("datetime64[M]")
        waiting, out = [], []

        def forecasts() -> None:
            sizes = [int(TRAIN_SHARE * before) for _, before, _ in waiting]
            models = [HistogramBooster(params=dict(params or {})) for _ in waiting]
            fit_together(models, [x[:n] for n in sizes], [y[:n] for n in sizes])
            for model, (origin, before, end) in zip(models, waiting):
                months, at = np.unique(month[before:end], return_inverse=True)
                count = np.bincount(at)
                out.append(pd.DataFrame({
                    "origin": origin.astype("datetime64[D]").item(), "group_id": days["group_id"].iloc[0], "month": months.astype("datetime64[D]").tolist(),
                    "horizon": (months - origin).astype(int) + 1, "days": count, "actual": np.bincount(at, y[before:end]),
                    "forecast": np.bincount(at, model.predict(x[before:end])), "naive": count * y[:before].mean()}))
            waiting.clear()

        for origin in np.arange(low.astype("datetime64[M]"), high.astype("datetime64[M]") + 1):
            before, end = np.searchsorted(date, origin.astype("datetime64[D]")), np.searchsorted(month, origin + HORIZON)
            if origin.astype("datetime64[D]") >= low and before >= min_days and end > before:
                waiting.append((origin, before, end))
                if sum(n for _, n, _ in waiting) >= TOGETHER_ROWS:
                    forecasts()
        if waiting:
            forecasts()
        return pd.concat(out) if out else pd.DataFrame(columns=[field.split()[0] for field in RESULT_SCHEMA.split(", ")])

    spark = rows.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = rows.agg(F.min("date").alias("low"), F.max("date").alias("high"))
    return rows.join(F.broadcast(bounds)).repartition(n, "group_id").groupBy("group_id").applyInPandas(backtest, RESULT_SCHEMA)
