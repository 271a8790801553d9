"""Window-feature jobs over the daily panel and daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import weather, windows
from loadcast.plans import inputs

KEYS = ["group_id"]


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.daily_panel(spark, source_dir).select("group_id", "date", "daily_consumption")


def lag_features(spark: SparkSession, source_dir: str, periods=(1, 7, 14, 30, 365)) -> DataFrame:
    """Daily consumption of the same group 1, 7, 14, 30 and 365 rows earlier."""
    d = _daily(spark, source_dir)
    return d.withColumns(windows.lag_columns("daily_consumption", list(periods), KEYS, "date"))


def rolling_stats(spark: SparkSession, source_dir: str, sizes=(7, 14, 30)) -> DataFrame:
    """Trailing mean, sample deviation, min and max of daily consumption per group."""
    d = _daily(spark, source_dir)
    out = d.withColumns(windows.rolling_columns("daily_consumption", list(sizes), KEYS, "date"))
    return out.drop("daily_consumption")


def rolling_trend_slope(spark: SparkSession, source_dir: str, n: int = 30, min_periods: int = 15) -> DataFrame:
    """Least-squares slope of daily consumption over the last 30 rows of each group."""
    d = _daily(spark, source_dir)
    return windows.add_rolling_slope(d, "daily_consumption", "trend_30", KEYS, "date", n, min_periods).select(
        "group_id", "date", "trend_30"
    )


def deviation_from_year_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily consumption minus the group's mean for its whole calendar year."""
    d = _daily(spark, source_dir)
    return d.withColumns(windows.deviation_from_period_mean("daily_consumption", KEYS, F.year("date"))).select(
        "group_id", "date", "year_mean", "deviation"
    )


def days_since_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from the earliest date of the daily panel (all groups) to each row's date."""
    d = _daily(spark, source_dir)
    first = d.agg(F.min("date")).first()[0]
    return d.select("group_id", "date", F.datediff("date", F.lit(first)).cast("int").alias("days_since_start"))


def centered_median(spark: SparkSession, source_dir: str, n: int = 11) -> DataFrame:
    """Centred n-row median of daily consumption per group."""
    d = _daily(spark, source_dir)
    return d.select("group_id", "date", windows.centered_median("daily_consumption", KEYS, "date", n).alias("median_n"))


def degree_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heating and cooling degrees per location and date from the daily mean temperature."""
    return weather.daily_temperature_degree_days(inputs.weather_table(spark, source_dir))


def rolling_wet_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with precipitation among the last seven daily rows of each location."""
    return weather.rolling_wet_days(inputs.weather_table(spark, source_dir))


# Reference SQL (DuckDB) of the window queries over the daily panel.
_DAILY = "WITH " + inputs.DAILY_CTE

LAG_FEATURES_SQL = _DAILY + """
SELECT group_id, date, daily_consumption,
       lag(daily_consumption, 1) OVER w AS lag_1, lag(daily_consumption, 7) OVER w AS lag_7,
       lag(daily_consumption, 14) OVER w AS lag_14, lag(daily_consumption, 30) OVER w AS lag_30,
       lag(daily_consumption, 365) OVER w AS lag_365
FROM daily WINDOW w AS (PARTITION BY group_id ORDER BY date)
"""

ROLLING_STATS_SQL = _DAILY + """
SELECT group_id, date,
       avg(daily_consumption) OVER w7 AS mean_7, stddev_samp(daily_consumption) OVER w7 AS std_7,
       min(daily_consumption) OVER w7 AS min_7, max(daily_consumption) OVER w7 AS max_7,
       avg(daily_consumption) OVER w14 AS mean_14, stddev_samp(daily_consumption) OVER w14 AS std_14,
       min(daily_consumption) OVER w14 AS min_14, max(daily_consumption) OVER w14 AS max_14,
       avg(daily_consumption) OVER w30 AS mean_30, stddev_samp(daily_consumption) OVER w30 AS std_30,
       min(daily_consumption) OVER w30 AS min_30, max(daily_consumption) OVER w30 AS max_30
FROM daily
WINDOW w7 AS (PARTITION BY group_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w14 AS (PARTITION BY group_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY group_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

ROLLING_TREND_SLOPE_SQL = _DAILY + """,
pos AS (SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY date) AS p FROM daily)
SELECT group_id, date,
       CASE WHEN count(daily_consumption) OVER w >= 15 THEN regr_slope(daily_consumption, p) OVER w END AS trend_30
FROM pos WINDOW w AS (PARTITION BY group_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

DEVIATION_FROM_YEAR_MEAN_SQL = _DAILY + """
SELECT group_id, date, avg(daily_consumption) OVER (PARTITION BY group_id, year(date)) AS year_mean,
       daily_consumption - avg(daily_consumption) OVER (PARTITION BY group_id, year(date)) AS deviation
FROM daily
"""

DAYS_SINCE_START_SQL = _DAILY + """
SELECT group_id, date, CAST(date - min(date) OVER () AS INTEGER) AS days_since_start FROM daily
"""

CENTERED_MEDIAN_SQL = _DAILY + """
SELECT group_id, date,
       quantile_cont(daily_consumption, 0.5) OVER (PARTITION BY group_id ORDER BY date
                                                   ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS median_n
FROM daily
"""

DEGREE_DAYS_SQL = "WITH " + inputs.WEATHER_CTE + """,
d AS (SELECT location, CAST(time AS DATE) AS date, avg(temp) AS temp_mean FROM weather GROUP BY 1, 2)
SELECT location, date, temp_mean,
       CASE WHEN temp_mean IS NOT NULL THEN greatest(0, 18 - temp_mean) END AS heating_degree,
       CASE WHEN temp_mean IS NOT NULL THEN greatest(0, temp_mean - 22) END AS cooling_degree
FROM d
"""

ROLLING_WET_DAYS_SQL = "WITH " + inputs.WEATHER_CTE + """,
d AS (SELECT location, CAST(time AS DATE) AS date, sum(prcp) AS precipitation FROM weather GROUP BY 1, 2)
SELECT location, date, precipitation,
       CAST(count(*) FILTER (WHERE precipitation > 0) OVER (PARTITION BY location ORDER BY date
                                                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS INTEGER)
         AS wet_days_7
FROM d
"""
