"""Jobs on spot cost, peak load and daily market inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import grid, market, prices
from loadcast.plans import inputs
from loadcast.plans.ingest import GRID_DAILY_BALANCE_SQL
from loadcast.plans.panel_jobs import FILL_FORWARD_BACKWARD_SQL, RESAMPLE_DAILY_PRICE_SQL
from loadcast.sources import read_table


def monthly_spot_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each group's consumption cost at hourly spot prices per month, next to the month's average price."""
    return market.monthly_spot_cost(inputs.consumption_panel(spark, source_dir), prices.complete_hourly_price(inputs.spot(spark, source_dir)))


def monthly_peak_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hour of highest total load in each month and what every group contributes to it."""
    return market.monthly_peak_demand(inputs.consumption_panel(spark, source_dir))


def energy_market_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net import position, price spread to Sweden, and price volatility within the day and over a week."""
    spot = inputs.spot(spark, source_dir)
    return market.market_features(
        spot, prices.resample_daily_mean(spot, "measured_at", "eur_per_mwh"),
        grid.grid_daily_balance(read_table(spark, source_dir, "grid_flows")), prices.zone_price_features(read_table(spark, source_dir, "zone_prices")))


# Reference SQL (DuckDB) of these queries.
MONTHLY_SPOT_COST_SQL = "WITH " + inputs.PANEL_CTE + f""",
series AS ({FILL_FORWARD_BACKWARD_SQL}),
base AS (SELECT CAST(date_trunc('month', measured_at) AS DATE) AS month, avg(price) AS base_price FROM series GROUP BY 1),
cost AS (
  SELECT p.group_id, CAST(date_trunc('month', p.measured_at) AS DATE) AS month,
         coalesce(sum(CASE WHEN s.price IS NOT NULL THEN p.consumption END), 0.0) AS consumption,
         coalesce(sum(p.consumption * s.price / 1000), 0.0) AS cost_eur,
         count(*) FILTER (s.price IS NULL) AS unpriced_hours
  FROM panel p LEFT JOIN series s ON s.measured_at = date_trunc('hour', p.measured_at)
  WHERE p.consumption IS NOT NULL GROUP BY 1, 2
)
SELECT c.*, 1000 * cost_eur / nullif(consumption, 0) AS paid_price, base_price,
       1000 * cost_eur / nullif(consumption, 0) - base_price AS profile_premium
FROM cost c LEFT JOIN base USING (month)
"""

MONTHLY_PEAK_DEMAND_SQL = "WITH " + inputs.PANEL_CTE + """,
r AS (SELECT *, CAST(date_trunc('month', measured_at) AS DATE) AS month FROM panel WHERE consumption IS NOT NULL),
total AS (SELECT month, measured_at AS peak_at, sum(consumption) AS total_peak FROM r GROUP BY 1, 2),
peak AS (SELECT * FROM total QUALIFY row_number() OVER (PARTITION BY month ORDER BY round(total_peak, 6) DESC, peak_at) = 1),
own AS (SELECT month, group_id, consumption AS own_peak, measured_at AS own_peak_at FROM r
        QUALIFY row_number() OVER (PARTITION BY month, group_id ORDER BY consumption DESC, measured_at) = 1)
SELECT o.month, o.group_id, p.peak_at, p.total_peak, coalesce(r.consumption, 0.0) AS load_at_peak,
       coalesce(r.consumption, 0.0) / nullif(p.total_peak, 0) AS share, o.own_peak, o.own_peak_at,
       coalesce(r.consumption, 0.0) / nullif(o.own_peak, 0) AS coincidence
FROM own o JOIN peak p USING (month) LEFT JOIN r ON r.group_id = o.group_id AND r.measured_at = p.peak_at
"""

ENERGY_MARKET_FEATURES_SQL = "WITH " + inputs.SPOT_CTE + f""",
daily AS ({RESAMPLE_DAILY_PRICE_SQL}),
balance AS ({GRID_DAILY_BALANCE_SQL}),
within AS (SELECT CAST(measured_at AS DATE) AS date, stddev_samp(eur_per_mwh) AS sd FROM spot GROUP BY 1),
listed AS (SELECT price_date AS date, avg(price_eur_mwh) FILTER (country = 'Sweden') AS p FROM zone_prices
           WHERE country IN ('Finland', 'Sweden', 'Norway', 'Denmark', 'Estonia', 'Germany', 'Poland', 'Lithuania', 'Latvia', 'France', 'Netherlands', 'Belgium')
           GROUP BY 1),
sweden AS (SELECT date, coalesce(last_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                                 first_value(p IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price FROM listed)
SELECT d.date, d.price_mean AS daily_price, b.elec_net_import_export AS net_import_position, d.price_mean - s.price AS price_fi_vs_se_spread,
       w.sd AS price_volatility_daily, stddev_samp(d.price_mean) OVER (ORDER BY d.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS price_volatility_7d
FROM daily d LEFT JOIN balance b USING (date) LEFT JOIN sweden s USING (date) LEFT JOIN within w USING (date)
"""
