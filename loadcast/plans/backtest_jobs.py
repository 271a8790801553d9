"""Backtesting and profile-forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import backtest, delivered, forecast
from loadcast.plans import inputs


def eligible_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which groups have enough hourly and daily history for their own models."""
    return backtest.eligible_series(inputs.consumption_panel(spark, source_dir), inputs.daily_panel(spark, source_dir))


def future_grid(spark: SparkSession, source_dir: str, start=None, steps: int = 48) -> DataFrame:
    """Every panel group crossed with the next ``steps`` hours and their calendar features."""
    panel = inputs.consumption_panel(spark, source_dir)
    start = start or forecast.next_hour_after(panel)
    return forecast.future_grid(panel, start, steps)


def profile_forecast_48h(spark: SparkSession, source_dir: str) -> DataFrame:
    """48-hour forecast per group from its mean consumption at each hour of day.

    Runs end to end from the raw tables and writes the forecast table.
    """
    def build() -> DataFrame:
        panel = inputs.consumption_panel(spark, source_dir)
        grid = forecast.future_grid(panel, forecast.next_hour_after(panel), 48)
        return forecast.profile_forecast(panel, grid, backtest.hourly_eligible(panel))

    return inputs.stored(spark, "profile_forecast_48h", source_dir, ["meter_readings"], build)


def holdout_split(spark: SparkSession, source_dir: str, fraction: float = 0.8) -> DataFrame:
    """Each group's non-null hourly history split in time order into train and valid."""
    p = inputs.consumption_panel(spark, source_dir).filter(F.col("consumption").isNotNull())
    return backtest.holdout_split(p.select("group_id", "measured_at"), ["group_id"], "measured_at", fraction)


def profile_backtest_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout error per group of the hour-and-weekday profile predictor."""
    p = inputs.consumption_panel(spark, source_dir).filter(F.col("consumption").isNotNull())
    split = backtest.holdout_split(
        p.select("group_id", "measured_at", "consumption"), ["group_id"], "measured_at"
    ).withColumns({"hour": F.hour("measured_at"), "dow": F.weekday("measured_at")})
    train = split.filter(F.col("split") == "train")
    valid = split.filter(F.col("split") == "valid")
    model = forecast.profile_model(train, "consumption", ["hour", "dow"])
    scored = forecast.profile_predict(valid, model, ["hour", "dow"])
    return backtest.regression_metrics(scored, "consumption", "prediction", ["group_id"])


def backtest_as_delivered(spark: SparkSession, source_dir: str) -> DataFrame:
    """How accurate the hour-of-day profile would have been at each month start, given only what had landed by then."""
    return delivered.backtest_as_delivered(inputs.readings(spark, source_dir), inputs.consumption_panel(spark, source_dir))


def expanding_folds(spark: SparkSession, source_dir: str, k: int = 5, min_train: int = 0) -> DataFrame:
    """Expanding-window folds over the distinct dates of the daily panel."""
    return backtest.expanding_folds(spark, inputs.daily_panel(spark, source_dir), "date", k, min_train)


def gapped_folds(spark: SparkSession, source_dir: str, k: int = 5, test_days: int = 14, gap_days: int = 1) -> DataFrame:
    """Overlapping folds with a gap over the distinct hours of the panel."""
    return backtest.gapped_folds(spark, inputs.consumption_panel(spark, source_dir), "measured_at", k, test_days, gap_days)


# Reference SQL (DuckDB) of the backtest queries.
ELIGIBLE_SERIES_SQL = "WITH " + inputs.DAILY_CTE + """
SELECT h.group_id, h.hourly_rows, coalesce(d.daily_rows, 0) AS daily_rows, h.hourly_rows >= 100 AS hourly_eligible,
       coalesce(d.daily_rows, 0) >= 60 AS daily_eligible
FROM (SELECT group_id, count(consumption) AS hourly_rows FROM panel GROUP BY 1) h
LEFT JOIN (SELECT group_id, count(*) AS daily_rows FROM daily GROUP BY 1) d USING (group_id)
"""

HOLDOUT_SPLIT_SQL = "WITH " + inputs.PANEL_CTE + """,
r AS (SELECT group_id, measured_at, row_number() OVER (PARTITION BY group_id ORDER BY measured_at) AS rn,
             count(*) OVER (PARTITION BY group_id) AS n
      FROM panel WHERE consumption IS NOT NULL)
SELECT group_id, measured_at, CAST(rn AS INTEGER) AS row_number,
       CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split
FROM r
"""

PROFILE_FORECAST_48H_SQL = "WITH " + inputs.DAILY_CTE + """,
start AS (SELECT date_trunc('hour', max(measured_at)) + INTERVAL 1 HOUR AS s FROM panel),
grid AS (
  SELECT g.group_id, s.s + i * INTERVAL 1 HOUR AS measured_at
  FROM (SELECT DISTINCT group_id FROM panel) g CROSS JOIN start s CROSS JOIN range(48) t(i)
),
cell AS (SELECT group_id, hour(measured_at) AS hour, avg(consumption) AS m FROM panel GROUP BY 1, 2),
overall AS (SELECT group_id, avg(consumption) AS m FROM panel GROUP BY 1),
elig AS (SELECT group_id, count(consumption) >= 100 AS ok FROM panel GROUP BY 1)
SELECT g.group_id, g.measured_at,
       CASE WHEN e.ok THEN coalesce(c.m, o.m) ELSE 0.0 END AS forecast, coalesce(e.ok, false) AS has_model
FROM grid g LEFT JOIN cell c ON c.group_id = g.group_id AND c.hour = hour(g.measured_at)
LEFT JOIN overall o ON o.group_id = g.group_id LEFT JOIN elig e ON e.group_id = g.group_id
"""

PROFILE_BACKTEST_METRICS_SQL = "WITH " + inputs.PANEL_CTE + """,
r AS (SELECT group_id, measured_at, consumption AS y, hour(measured_at) AS h, isodow(measured_at) - 1 AS d,
             row_number() OVER (PARTITION BY group_id ORDER BY measured_at) AS rn,
             count(*) OVER (PARTITION BY group_id) AS n
      FROM panel WHERE consumption IS NOT NULL),
tr AS (SELECT * FROM r WHERE rn <= floor(0.8 * n)),
va AS (SELECT * FROM r WHERE rn > floor(0.8 * n)),
cell AS (SELECT group_id, h, d, avg(y) AS m FROM tr GROUP BY 1, 2, 3),
allm AS (SELECT group_id, avg(y) AS m FROM tr GROUP BY 1),
p AS (SELECT va.group_id, va.y, coalesce(c.m, a.m) AS p FROM va
      LEFT JOIN cell c ON c.group_id = va.group_id AND c.h = va.h AND c.d = va.d
      LEFT JOIN allm a ON a.group_id = va.group_id),
pm AS (SELECT *, avg(y) OVER (PARTITION BY group_id) AS ym FROM p)
SELECT group_id, count(*) AS n_valid, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       100 * avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       CASE WHEN min(y) = max(y) THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((y - p) * (y - p)) / sum((y - ym) * (y - ym)) END AS r2
FROM pm GROUP BY group_id
"""
