"""Quality, imputation, scaling and feature-selection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import enrich, quality, selection
from loadcast.plans import inputs
from loadcast.sources import read_table, write_table

MEASURES = enrich.WEATHER_COLUMNS
SCALED = ["temp", "dwpt", "rhum", "prcp", "wspd", "pres"]


def missing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count, share, type and severity per column of the enriched panel."""
    return quality.missing_report(inputs.enriched_panel(spark, source_dir))


def drop_sparse_columns(spark: SparkSession, source_dir: str, max_pct: float = 50.0) -> DataFrame:
    """Per country: share of dates without a price, and whether its column is kept."""
    inputs.prepare(spark)
    zone = read_table(spark, source_dir, "zone_prices")
    return quality.drop_sparse_columns_long(zone, "price_date", "country", "price_eur_mwh", max_pct)


def drop_worst_columns(spark: SparkSession, source_dir: str, k: int = 2) -> DataFrame:
    """The two weather measures with most NULLs, dropped when at least two have any."""
    return quality.drop_worst_columns(inputs.enriched_panel(spark, source_dir), MEASURES, k)


def infer_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most common step and frequency name of each time-stamped source."""
    inputs.prepare(spark)
    sources = [
        ("meter_readings", "measured_at"), ("spot_prices", "measured_at"), ("weather_obs", "time"),
        ("grid_flows", "start_time"), ("zone_prices", "price_date"),
    ]
    parts = []
    for name, col in sources:
        times = read_table(spark, source_dir, name).select(F.col(col).cast("timestamp").alias("t"))
        step = quality.most_common_step(times, "t")
        parts.append(step.select(F.lit(name).alias("source"), F.col("step_seconds").cast("bigint"),
                                 quality.frequency_name(F.col("step_seconds")).alias("frequency")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def find_gaps(spark: SparkSession, source_dir: str, step_seconds: int = 3600) -> DataFrame:
    """Every gap in each group's hourly series with its bounds and missing hours."""
    return quality.find_gaps(inputs.consumption_panel(spark, source_dir), step_seconds=step_seconds)


def impute_global_median(spark: SparkSession, source_dir: str, strategy: str = "median") -> DataFrame:
    """Weather with NULL measures filled by each measure's overall median."""
    return quality.impute_global(inputs.weather_table(spark, source_dir), MEASURES, strategy)


def impute_daily_median_weather(spark: SparkSession, source_dir: str, days: int = 5) -> DataFrame:
    """Weather with NULLs filled from smoothed daily medians, else the measure's mean."""
    w = inputs.weather_table(spark, source_dir).select("location", "time", *SCALED)
    return quality.impute_daily_median(w, SCALED, "time", days)


def impute_row_median(spark: SparkSession, source_dir: str, n: int = 11) -> DataFrame:
    """Hourly consumption of the 24-hour expansion filled per group, with a flag."""
    from loadcast.plans import panel_jobs

    e = panel_jobs.expand_to_hours(spark, source_dir).select("group_id", "measured_at", "hourly_consumption")
    return quality.impute_row_median(
        e, "hourly_consumption", ["group_id"], "measured_at", n,
        store=lambda first: inputs.stored(spark, "row_median", source_dir, ["meter_readings", "customer_groups"], lambda: first, params=n))


def consumption_anomalies(spark: SparkSession, source_dir: str, threshold: float = 6.0) -> DataFrame:
    """Hours far outside a group's usual level for that hour and weekday, for checking meters and deliveries."""
    return quality.anomalies(inputs.consumption_panel(spark, source_dir), threshold)


def drop_sparse_rows(spark: SparkSession, source_dir: str, max_null: float = 0.5) -> DataFrame:
    """Enriched rows with a target and mostly filled cells, remaining numeric NULLs as 0."""
    return quality.drop_sparse_rows(inputs.enriched_panel(spark, source_dir), "consumption", max_null)


def clean_missing_with_audit(spark: SparkSession, source_dir: str, days: int = 5) -> DataFrame:
    """Clean the enriched panel (written as a table) and return the per-column audit."""
    enriched = inputs.enriched_panel(spark, source_dir)
    cleaned, audit = quality.clean_missing(
        enriched, MEASURES, ["city_key"], ["group_id"], "measured_at", days, protected=["consumption"]
    )
    path = inputs.output_path(spark, "clean_enriched_panel",
                              inputs.fingerprint(spark, source_dir, "meter_readings", "customer_groups", "weather_obs"))
    write_table(cleaned, path)
    return audit


def variance_filter(spark: SparkSession, source_dir: str, threshold: float = 0.01) -> DataFrame:
    """Population variance of each weather measure on the enriched panel, and whether it is kept."""
    return selection.variance_filter(inputs.enriched_panel(spark, source_dir), MEASURES, threshold)


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather measures scaled to 0..1 after NULLs become 0."""
    w = inputs.weather_table(spark, source_dir).select("location", "time", *SCALED)
    return selection.minmax_apply(w, selection.minmax_fit(w, SCALED))


def standardize(spark: SparkSession, source_dir: str, fit_end=None) -> DataFrame:
    """Weather measures centred and scaled with statistics from rows before ``fit_end``."""
    w = inputs.weather_table(spark, source_dir).select("location", "time", *SCALED)
    fit_rows = w if fit_end is None else w.filter(F.col("time") < F.lit(fit_end).cast("timestamp"))
    return selection.standardize_apply(w, selection.standardize_fit(fit_rows, SCALED))


def quantile_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decile bin of each hourly consumption value."""
    p = inputs.consumption_panel(spark, source_dir).select("group_id", "measured_at", "consumption")
    edges = selection.quantile_edges(p, "consumption")
    return p.withColumn("bin", selection.bin_column(F.col("consumption"), edges))


def chi2_feature_scores(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """Chi-squared scores of weather features against consumption deciles."""
    return selection.chi2_scores(inputs.enriched_panel(spark, source_dir), "consumption", MEASURES, k)


def correlation_ranking(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Weather measures ranked by absolute correlation with hourly consumption."""
    return selection.correlation_ranking(inputs.enriched_panel(spark, source_dir), "consumption", MEASURES, k)


def sample_rows(spark: SparkSession, source_dir: str, ratio: float = 0.1, cap: int = 500000, seed: int = 42,
                skip_before=None) -> DataFrame:
    """A reproducible uniform sample of the enriched panel."""
    e = inputs.enriched_panel(spark, source_dir).select("group_id", "measured_at", "consumption", "temp")
    return selection.sample_rows(e, ["group_id", "measured_at"], ratio, cap, seed, "measured_at", skip_before)


# Reference SQL (DuckDB) of the quality and selection queries.
FIND_GAPS_SQL = "WITH " + inputs.PANEL_CTE + """,
l AS (SELECT group_id, lag(measured_at) OVER (PARTITION BY group_id ORDER BY measured_at) AS last_present,
             measured_at AS next_present FROM panel)
SELECT group_id, last_present, next_present,
       CAST(epoch(next_present) - epoch(last_present) AS BIGINT) // 3600 - 1 AS missing_hours
FROM l WHERE last_present IS NOT NULL AND epoch(next_present) - epoch(last_present) > 3600
"""

DROP_SPARSE_COLUMNS_SQL = """
WITH cells AS (SELECT country, price_date, count(price_eur_mwh) > 0 AS present FROM zone_prices GROUP BY 1, 2),
n AS (SELECT count(DISTINCT price_date) AS n FROM zone_prices)
SELECT country, 100.0 * (n.n - count(*) FILTER (WHERE present)) / n.n AS null_percent,
       100.0 * (n.n - count(*) FILTER (WHERE present)) / n.n < 50 AS kept
FROM cells CROSS JOIN n GROUP BY country, n.n
"""

IMPUTE_GLOBAL_MEDIAN_SQL = "WITH " + inputs.WEATHER_CTE + """,
m AS (SELECT median(temp) AS temp, median(dwpt) AS dwpt, median(rhum) AS rhum, median(prcp) AS prcp,
             median(snow) AS snow, median(wdir) AS wdir, median(wspd) AS wspd, median(wpgt) AS wpgt,
             median(pres) AS pres, median(coco) AS coco FROM weather)
SELECT w.location, w.time, coalesce(w.temp, m.temp) AS temp, coalesce(w.dwpt, m.dwpt) AS dwpt,
       coalesce(w.rhum, m.rhum) AS rhum, coalesce(w.prcp, m.prcp) AS prcp, coalesce(w.snow, m.snow) AS snow,
       coalesce(w.wdir, m.wdir) AS wdir, coalesce(w.wspd, m.wspd) AS wspd, coalesce(w.wpgt, m.wpgt) AS wpgt,
       coalesce(w.pres, m.pres) AS pres, coalesce(w.coco, m.coco) AS coco
FROM weather w CROSS JOIN m
"""

VARIANCE_FILTER_SQL = "WITH " + inputs.ENRICHED_CTE + """,
v AS (UNPIVOT (SELECT temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, coco FROM enriched)
      ON temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, coco INTO NAME column_name VALUE x),
names AS (SELECT unnest(['temp', 'dwpt', 'rhum', 'prcp', 'snow', 'wdir', 'wspd', 'wpgt', 'pres', 'coco']) AS column_name)
SELECT n.column_name, s.var_pop, coalesce(s.var_pop > 0.01, false) AS kept
FROM names n LEFT JOIN (SELECT column_name, var_pop(x) AS var_pop FROM v GROUP BY 1) s USING (column_name)
"""

QUANTILE_BINS_SQL = "WITH " + inputs.PANEL_CTE + """,
q AS (SELECT list_distinct(quantile_cont(consumption, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))
             AS e FROM panel),
inner_edges AS (SELECT list_slice(list_sort(e), 2, len(e) - 1) AS e FROM q)
SELECT p.group_id, p.measured_at, p.consumption,
       CASE WHEN p.consumption IS NOT NULL THEN CAST(len(list_filter(i.e, lambda x: x < p.consumption)) AS INTEGER) END AS bin
FROM panel p CROSS JOIN inner_edges i
"""

MINMAX_SCALE_SQL = "WITH " + inputs.WEATHER_CTE + """,
f AS (SELECT location, time, coalesce(temp, 0) AS temp, coalesce(dwpt, 0) AS dwpt, coalesce(rhum, 0) AS rhum,
             coalesce(prcp, 0) AS prcp, coalesce(wspd, 0) AS wspd, coalesce(pres, 0) AS pres FROM weather),
s AS (SELECT min(temp) AS a1, max(temp) AS b1, min(dwpt) AS a2, max(dwpt) AS b2, min(rhum) AS a3, max(rhum) AS b3,
             min(prcp) AS a4, max(prcp) AS b4, min(wspd) AS a5, max(wspd) AS b5, min(pres) AS a6, max(pres) AS b6 FROM f)
SELECT location, time,
       CASE WHEN b1 = a1 THEN 0.0 ELSE (temp - a1) / (b1 - a1) END AS temp,
       CASE WHEN b2 = a2 THEN 0.0 ELSE (dwpt - a2) / (b2 - a2) END AS dwpt,
       CASE WHEN b3 = a3 THEN 0.0 ELSE (rhum - a3) / (b3 - a3) END AS rhum,
       CASE WHEN b4 = a4 THEN 0.0 ELSE (prcp - a4) / (b4 - a4) END AS prcp,
       CASE WHEN b5 = a5 THEN 0.0 ELSE (wspd - a5) / (b5 - a5) END AS wspd,
       CASE WHEN b6 = a6 THEN 0.0 ELSE (pres - a6) / (b6 - a6) END AS pres
FROM f CROSS JOIN s
"""

STANDARDIZE_SQL = "WITH " + inputs.WEATHER_CTE + """,
s AS (SELECT avg(temp) AS m1, stddev_pop(temp) AS s1, avg(dwpt) AS m2, stddev_pop(dwpt) AS s2,
             avg(rhum) AS m3, stddev_pop(rhum) AS s3, avg(prcp) AS m4, stddev_pop(prcp) AS s4,
             avg(wspd) AS m5, stddev_pop(wspd) AS s5, avg(pres) AS m6, stddev_pop(pres) AS s6 FROM weather)
SELECT location, time,
       CASE WHEN s1 = 0 THEN temp * 0 ELSE (temp - m1) / s1 END AS temp,
       CASE WHEN s2 = 0 THEN dwpt * 0 ELSE (dwpt - m2) / s2 END AS dwpt,
       CASE WHEN s3 = 0 THEN rhum * 0 ELSE (rhum - m3) / s3 END AS rhum,
       CASE WHEN s4 = 0 THEN prcp * 0 ELSE (prcp - m4) / s4 END AS prcp,
       CASE WHEN s5 = 0 THEN wspd * 0 ELSE (wspd - m5) / s5 END AS wspd,
       CASE WHEN s6 = 0 THEN pres * 0 ELSE (pres - m6) / s6 END AS pres
FROM weather CROSS JOIN s
"""
