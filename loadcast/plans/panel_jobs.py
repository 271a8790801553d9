"""Enrichment, aggregation and reshaping jobs over the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import aggregate, enrich, grid, prices
from loadcast.operators.dimension import ATTRIBUTES
from loadcast.plans import inputs
from loadcast.sources import read_table


def _panel3(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.consumption_panel(spark, source_dir).select("group_id", "measured_at", "consumption")


def attach_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with the six group attributes."""
    return enrich.attach_dimension(_panel3(spark, source_dir), inputs.group_dimension(spark, source_dir))


def attach_spot_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with the spot price of the same hour."""
    return enrich.attach_hourly(_panel3(spark, source_dir), inputs.spot(spark, source_dir))


def attach_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched panel: panel rows with the weather of their group's city and hour."""
    return inputs.enriched_panel(spark, source_dir)


def attach_daily_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with the day's grid balance and country-price features."""
    balance = grid.grid_daily_balance(read_table(spark, source_dir, "grid_flows"))
    zone = prices.zone_price_features(read_table(spark, source_dir, "zone_prices")).select(
        F.col("price_date").alias("date"), "elec_price_finland", "elec_price_nordic_avg", "price_fi_vs_nordic"
    )
    out = enrich.attach_daily(_panel3(spark, source_dir), balance)
    return enrich.attach_daily(out, zone)


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily panel: consumption per group and date with its attributes."""
    return inputs.daily_panel(spark, source_dir)


def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date over all groups: consumption, first spot price and weather statistics."""
    return aggregate.daily_summary(inputs.enriched_panel(spark, source_dir), inputs.spot(spark, source_dir))


def expand_to_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """24 rows per daily group row, with the hourly reading where present."""
    return enrich.expand_to_hours(_panel3(spark, source_dir))


def align_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily country prices with the home price replaced by the daily spot mean."""
    daily = prices.resample_daily_mean(inputs.spot(spark, source_dir), "measured_at", "eur_per_mwh", dense=False)
    zone = prices.zone_price_features(read_table(spark, source_dir, "zone_prices"))
    return prices.align_home_price(daily, zone)


def monthly_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly consumption per group with the month's mean temperature."""
    return aggregate.monthly_dataset(inputs.enriched_panel(spark, source_dir))


def region_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly load per region and customer type with the number of groups."""
    return aggregate.region_hourly_load(attach_dimension(spark, source_dir))


def series_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-group mean of the weather measures used when scoring future hours."""
    return aggregate.series_profile(inputs.enriched_panel(spark, source_dir))


def largest_series(spark: SparkSession, source_dir: str, k: int = 1) -> DataFrame:
    """The group with the most panel rows (ties by smaller id)."""
    return aggregate.largest_series(inputs.consumption_panel(spark, source_dir), k)


def describe_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of every weather measure."""
    return aggregate.describe_columns(inputs.weather_table(spark, source_dir), enrich.WEATHER_COLUMNS)


def describe_consumption_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles and distinct-hour counts of consumption per group."""
    return aggregate.describe_approx(inputs.consumption_panel(spark, source_dir))


def temperature_by_season_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Box-plot numbers of temperature by season."""
    return aggregate.distribution_by_season(inputs.weather_table(spark, source_dir))


def group_attribute_cardinalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of each group attribute."""
    return aggregate.cardinalities(inputs.group_dimension(spark, source_dir), ATTRIBUTES + ["city_key"])


def latest_hours_preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent panel rows (a top-k report), ties by group id."""
    p = _panel3(spark, source_dir)
    return p.orderBy(F.desc("measured_at"), F.asc("group_id")).limit(n)


def resample_daily_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean spot price with every date in range."""
    return prices.resample_daily_mean(inputs.spot(spark, source_dir), "measured_at", "eur_per_mwh")


def fill_forward_backward(spark: SparkSession, source_dir: str) -> DataFrame:
    """A complete hourly spot-price series with gaps filled."""
    return prices.complete_hourly_price(inputs.spot(spark, source_dir))


def intraday_price_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Within-day spread of spot prices and its 7-day trailing mean."""
    return prices.intraday_volatility(inputs.spot(spark, source_dir))


# Reference SQL (DuckDB) of the panel queries.
ATTACH_DIMENSION_SQL = "WITH " + inputs.PANEL_CTE + "," + inputs.DIMENSION_CTE + """
SELECT p.group_id, p.measured_at, p.consumption, d.region, d.province, d.city, d.customer_type,
       d.pricing_type, d.pricing_level
FROM panel p LEFT JOIN dim d ON p.group_id = d.group_id
"""

ATTACH_SPOT_PRICE_SQL = "WITH " + inputs.PANEL_CTE + "," + inputs.SPOT_CTE + """
SELECT p.group_id, p.measured_at, p.consumption, s.eur_per_mwh
FROM panel p LEFT JOIN spot s ON p.measured_at = s.measured_at
"""

ENRICHED_PANEL_SQL = "WITH " + inputs.ENRICHED_CTE + "\nSELECT * FROM enriched"

DAILY_TOTALS_SQL = "WITH " + inputs.DAILY_CTE + "\nSELECT * FROM daily"

DAILY_SUMMARY_SQL = "WITH " + inputs.ENRICHED_CTE + "," + inputs.SPOT_CTE + """,
first_price AS (
  SELECT CAST(measured_at AS DATE) AS date, arg_min(eur_per_mwh, measured_at) AS price_finland_daily
  FROM spot WHERE eur_per_mwh IS NOT NULL GROUP BY 1
)
SELECT e.date, e.consumption_daily, f.price_finland_daily, e.temperature_mean_daily, e.temperature_min_daily,
       e.temperature_max_daily, e.precipitation_total_daily, e.wind_speed_mean_daily, e.wind_speed_max_daily
FROM (
  SELECT CAST(measured_at AS DATE) AS date, coalesce(sum(consumption), 0.0) AS consumption_daily,
         avg(temp) AS temperature_mean_daily, min(temp) AS temperature_min_daily, max(temp) AS temperature_max_daily,
         coalesce(sum(prcp), 0.0) AS precipitation_total_daily, avg(wspd) AS wind_speed_mean_daily,
         max(wspd) AS wind_speed_max_daily
  FROM enriched GROUP BY 1
) e LEFT JOIN first_price f ON e.date = f.date
"""

EXPAND_TO_HOURS_SQL = "WITH " + inputs.DAILY_CTE + """
SELECT d.group_id, d.date, CAST(h.hour AS INTEGER) AS hour, d.date + h.hour * INTERVAL 1 HOUR AS measured_at,
       d.daily_consumption, p.consumption AS hourly_consumption
FROM daily d CROSS JOIN (SELECT unnest(range(24)) AS hour) h
LEFT JOIN panel p ON p.group_id = d.group_id AND p.measured_at = d.date + h.hour * INTERVAL 1 HOUR
"""

MONTHLY_DATASET_SQL = "WITH " + inputs.ENRICHED_CTE + """
SELECT group_id, CAST(date_trunc('month', measured_at) AS DATE) AS month,
       coalesce(sum(consumption), 0.0) AS monthly_consumption, avg(temp) AS temperature_mean, count(*) AS hours
FROM enriched GROUP BY 1, 2
"""

REGION_HOURLY_LOAD_SQL = "WITH " + inputs.PANEL_CTE + "," + inputs.DIMENSION_CTE + """
SELECT d.region, d.customer_type, p.measured_at, sum(p.consumption) AS total_consumption,
       count(DISTINCT p.group_id) AS n_groups
FROM panel p LEFT JOIN dim d ON p.group_id = d.group_id
GROUP BY 1, 2, 3
"""

SERIES_PROFILE_SQL = "WITH " + inputs.ENRICHED_CTE + """
SELECT group_id, avg(temp) AS temp, avg(rhum) AS rhum, avg(prcp) AS prcp, avg(wspd) AS wspd, avg(pres) AS pres
FROM enriched GROUP BY 1
"""

LARGEST_SERIES_SQL = "WITH " + inputs.PANEL_CTE + """
SELECT group_id, count(*) AS rows FROM panel GROUP BY 1 ORDER BY rows DESC, group_id LIMIT 1
"""

DESCRIBE_COLUMNS_SQL = "WITH " + inputs.WEATHER_CTE + """,
long AS (UNPIVOT weather ON temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, coco INTO NAME column_name VALUE v),
names AS (SELECT unnest(['temp', 'dwpt', 'rhum', 'prcp', 'snow', 'wdir', 'wspd', 'wpgt', 'pres', 'coco']) AS column_name)
SELECT n.column_name, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM names n LEFT JOIN (
  SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
         quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
  FROM long GROUP BY 1
) s ON n.column_name = s.column_name
"""

TEMPERATURE_BY_SEASON_SQL = "WITH " + inputs.WEATHER_CTE + """,
v AS (SELECT CAST(floor((month(time) % 12) / 3) AS INTEGER) AS season, temp FROM weather WHERE temp IS NOT NULL),
q AS (SELECT season, quantile_cont(temp, 0.25) AS q1, quantile_cont(temp, 0.5) AS median,
             quantile_cont(temp, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.season, q.q1, q.median, q.q3,
       min(CASE WHEN v.temp >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.temp END) AS whisker_low,
       max(CASE WHEN v.temp <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.temp END) AS whisker_high,
       count(*) FILTER (WHERE v.temp < q.q1 - 1.5 * (q.q3 - q.q1) OR v.temp > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM v JOIN q USING (season) GROUP BY 1, 2, 3, 4
"""

GROUP_ATTRIBUTE_CARDINALITIES_SQL = "WITH " + inputs.DIMENSION_CTE + """
SELECT 'region' AS attribute, count(DISTINCT region) AS distinct_count FROM dim
UNION ALL SELECT 'province', count(DISTINCT province) FROM dim
UNION ALL SELECT 'city', count(DISTINCT city) FROM dim
UNION ALL SELECT 'customer_type', count(DISTINCT customer_type) FROM dim
UNION ALL SELECT 'pricing_type', count(DISTINCT pricing_type) FROM dim
UNION ALL SELECT 'pricing_level', count(DISTINCT pricing_level) FROM dim
UNION ALL SELECT 'city_key', count(DISTINCT city_key) FROM dim
"""

LATEST_HOURS_PREVIEW_SQL = "WITH " + inputs.PANEL_CTE + """
SELECT group_id, measured_at, consumption FROM panel ORDER BY measured_at DESC, group_id LIMIT 10
"""

RESAMPLE_DAILY_PRICE_SQL = "WITH " + inputs.SPOT_CTE + """,
days AS (SELECT CAST(unnest(generate_series(min(measured_at)::DATE, max(measured_at)::DATE, INTERVAL 1 DAY)) AS DATE)
         AS date FROM spot)
SELECT d.date, avg(s.eur_per_mwh) AS price_mean, CAST(count(s.eur_per_mwh) AS INTEGER) AS n_hours
FROM days d LEFT JOIN spot s ON CAST(s.measured_at AS DATE) = d.date GROUP BY 1
"""

FILL_FORWARD_BACKWARD_SQL = "WITH " + inputs.SPOT_CTE + """,
hrs AS (SELECT unnest(generate_series(min(measured_at), max(measured_at), INTERVAL 1 HOUR)) AS measured_at FROM spot),
j AS (SELECT h.measured_at, s.eur_per_mwh FROM hrs h LEFT JOIN spot s USING (measured_at))
SELECT measured_at,
       coalesce(eur_per_mwh,
                last_value(eur_per_mwh IGNORE NULLS) OVER (ORDER BY measured_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(eur_per_mwh IGNORE NULLS) OVER (ORDER BY measured_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
         AS price,
       eur_per_mwh IS NULL AS filled
FROM j
"""

INTRADAY_PRICE_VOLATILITY_SQL = "WITH " + inputs.SPOT_CTE + """,
d AS (SELECT CAST(measured_at AS DATE) AS date, stddev_samp(eur_per_mwh) AS volatility FROM spot GROUP BY 1)
SELECT date, volatility,
       avg(volatility) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS volatility_7d
FROM d
"""
