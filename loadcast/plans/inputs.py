"""Shared, materialized inputs of the jobs: the panel, the dimension and the clean sources.

Each is written once per set of raw files (the folder is keyed by the files'
paths, sizes and modification times) and read back by every job that needs
it. Later jobs therefore start from compact, partitioned tables instead of
re-deduplicating raw deliveries, and their lineage stops at the stored files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import dimension as dim
from loadcast.operators import enrich, panel, prices, weather
from loadcast.session import prepare, spread
from loadcast.sources import materialize, output_path, read_table, write_table
from loadcast.sources.sinks import Rule, exists, is_complete, violations
from loadcast.sources.tables import table_path

log = logging.getLogger("loadcast")

PANEL_COLUMNS = ["group_id", "measured_at", "consumption", "n_feeds"]
PANEL_RULES = [Rule("no_nulls", "consumption", "consumption is null")]
DIMENSION_RULES = [
    Rule("suffix_before_cleaning", "city", "endswith(city, '_Others')"),
    Rule("suffix_after_cleaning", "city_key", "endswith(city_key, '_Others')"),
]


def fingerprint(spark: SparkSession, source_dir: str, *tables: str) -> str:
    """Identity of raw inputs: a checksum over every data file's path, size and modification time.

    One listing covers all tables; Spark prunes the files' contents from it. Later
    shuffles get partitions by the size of these inputs.
    """
    present = [t for t in sorted(tables) if exists(spark, table_path(source_dir, t))]
    if not present:
        return "absent"
    return "|".join((*present, listing(spark, [table_path(source_dir, t) for t in present])))


def listing(spark: SparkSession, paths: list[str]) -> str:
    """Number of data files under ``paths`` and a checksum over their names, sizes and modification times."""
    n, checksum, n_bytes = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        .agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")), F.sum("length"))
    ).first()
    spread(spark, n_bytes or 0)
    return f"{n}|{checksum}"


def stored(spark: SparkSession, job: str, source_dir: str, tables: list[str], build, partition_by=None,
           params: object = "", refresh: bool = False, rules: Sequence[Rule] = ()) -> DataFrame:
    """Materialize ``build()`` under a folder keyed by job, inputs and parameters."""
    prepare(spark)
    path = output_path(spark, job, fingerprint(spark, source_dir, *tables), params)
    return materialize(spark, path, build, partition_by=partition_by, refresh=refresh, rules=rules)


def readings(spark: SparkSession, source_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, source_dir, "meter_readings")


def consumption_panel(spark: SparkSession, source_dir: str, refresh: bool = False) -> DataFrame:
    """The clean hourly panel, written partitioned by month and read back."""
    def build() -> DataFrame:
        quarantine(spark, source_dir)
        p = panel.consumption_panel(readings(spark, source_dir))
        return p.withColumn("month", F.trunc("measured_at", "month"))

    out = stored(spark, "consumption_panel", source_dir, ["meter_readings"], build,
                 partition_by=["month"], refresh=refresh, rules=PANEL_RULES)
    return out.select(*PANEL_COLUMNS)


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected readings, written to their own folder for return to the sender."""
    return stored(spark, "quarantine", source_dir, ["meter_readings"],
                  lambda: panel.bad_readings(readings(spark, source_dir)))


def group_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dimension table; the count of rejected sheet lines is written beside it."""
    def build() -> DataFrame:
        raw = read_table(spark, source_dir, "customer_groups")
        rejected = dim.dropped_group_lines(raw).agg(F.count(F.lit(1)).alias("dropped_lines"))
        reject_path = output_path(spark, "group_dimension_rejects", fingerprint(spark, source_dir, "customer_groups"))
        if not is_complete(spark, reject_path):
            write_table(rejected, reject_path)
        n = spark.read.parquet(reject_path).first()["dropped_lines"]
        log.info("group sheet: %d lines dropped for an invalid id", n)
        return dim.group_dimension(raw)

    return stored(spark, "group_dimension", source_dir, ["customer_groups"], build, rules=DIMENSION_RULES)


def rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the rules of the panel and the dimension found while these tables were written."""
    consumption_panel(spark, source_dir)
    group_dimension(spark, source_dir)
    found = [violations(spark, output_path(spark, job, fingerprint(spark, source_dir, table), ""))
             for job, table in (("group_dimension", "customer_groups"), ("consumption_panel", "meter_readings"))]
    return found[0].unionByName(found[1])


def spot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The parsed hourly spot series."""
    return stored(spark, "spot_series", source_dir, ["spot_prices"],
                  lambda: prices.spot_series(read_table(spark, source_dir, "spot_prices")))


def weather_table(spark: SparkSession, source_dir: str, start=None, end=None) -> DataFrame:
    """De-duplicated weather, written partitioned by location."""
    def build() -> DataFrame:
        return weather.weather_series(read_table(spark, source_dir, "weather_obs"), start, end)

    out = stored(spark, "weather", source_dir, ["weather_obs"], build, partition_by=["location"],
                 params=(start, end))
    return out.select("location", "time", *enrich.WEATHER_COLUMNS)


def enriched_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows with their city key and that location's weather for the hour."""
    def build() -> DataFrame:
        return enrich.attach_weather(
            consumption_panel(spark, source_dir).select("group_id", "measured_at", "consumption"),
            group_dimension(spark, source_dir),
            weather_table(spark, source_dir),
        )

    return stored(spark, "enriched_panel", source_dir, ["meter_readings", "customer_groups", "weather_obs"], build)


def daily_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily consumption per group with the group attributes."""
    return stored(spark, "daily_panel", source_dir, ["meter_readings", "customer_groups"],
                  lambda: enrich.daily_totals(consumption_panel(spark, source_dir), group_dimension(spark, source_dir)))


# Reference SQL (DuckDB) restating the shared inputs, composed into each
# query's own reference SQL as common table expressions.
PARSE_SQL = (
    "CASE WHEN regexp_full_match(replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ',', '.'), "
    "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END"
)

PANEL_CTE = f"""
latest AS (
  SELECT group_id, feed_id, timezone('UTC', measured_at) AS measured_at,
         timezone('UTC', loaded_at) AS loaded_at, {PARSE_SQL.format(x='consumption')} AS value
  FROM meter_readings
  QUALIFY row_number() OVER (PARTITION BY feed_id, measured_at ORDER BY loaded_at DESC) = 1
),
panel AS (
  SELECT group_id, measured_at, sum(value) AS consumption, CAST(count(*) AS INTEGER) AS n_feeds,
         max(loaded_at) AS last_loaded_at
  FROM latest GROUP BY group_id, measured_at
)"""

DIMENSION_CTE = """
dim_ids AS (
  SELECT regexp_replace(group_id, '^\\s+|\\s+$', '', 'g') AS gid, group_label FROM customer_groups
),
dim_one AS (
  SELECT CAST(regexp_replace(gid, '[.]0*$', '') AS BIGINT) AS group_id, min(group_label) AS group_label
  FROM dim_ids WHERE regexp_full_match(gid, '[+-]?[0-9]+([.]0*)?') GROUP BY 1
),
dim_parts AS (
  SELECT group_id, string_split(group_label, '|') AS p FROM dim_one
),
dim AS (
  SELECT group_id,
         nullif(regexp_replace(p[1], '^\\s+|\\s+$', '', 'g'), '') AS region,
         nullif(regexp_replace(p[2], '^\\s+|\\s+$', '', 'g'), '') AS province,
         nullif(regexp_replace(p[3], '^\\s+|\\s+$', '', 'g'), '') AS city,
         nullif(regexp_replace(p[4], '^\\s+|\\s+$', '', 'g'), '') AS customer_type,
         nullif(regexp_replace(p[5], '^\\s+|\\s+$', '', 'g'), '') AS pricing_type,
         nullif(regexp_replace(p[6], '^\\s+|\\s+$', '', 'g'), '') AS pricing_level,
         replace(nullif(regexp_replace(p[3], '^\\s+|\\s+$', '', 'g'), ''), '_Others', '') AS city_key
  FROM dim_parts
)"""

SPOT_CTE = f"""
spot AS (
  SELECT timezone('UTC', measured_at) AS measured_at, avg({PARSE_SQL.format(x='eur_per_mwh')}) AS eur_per_mwh
  FROM spot_prices GROUP BY 1
)"""

WEATHER_CTE = """
weather AS (
  SELECT DISTINCT location, timezone('UTC', time) AS time, temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, coco
  FROM weather_obs
)"""

ENRICHED_CTE = PANEL_CTE + "," + DIMENSION_CTE + "," + WEATHER_CTE + """,
enriched AS (
  SELECT p.group_id, p.measured_at, p.consumption, d.city_key,
         w.temp, w.dwpt, w.rhum, w.prcp, w.snow, w.wdir, w.wspd, w.wpgt, w.pres, w.coco
  FROM panel p LEFT JOIN dim d ON p.group_id = d.group_id
  LEFT JOIN weather w ON w.location = d.city_key AND w.time = date_trunc('hour', p.measured_at)
)"""

DAILY_CTE = PANEL_CTE + "," + DIMENSION_CTE + """,
daily AS (
  SELECT x.group_id, x.date, d.region, d.province, d.city, d.customer_type, d.pricing_type, d.pricing_level,
         x.daily_consumption, x.hours
  FROM (SELECT group_id, CAST(measured_at AS DATE) AS date, coalesce(sum(consumption), 0.0) AS daily_consumption,
               CAST(count(*) AS INTEGER) AS hours
        FROM panel GROUP BY 1, 2) x
  LEFT JOIN dim d ON x.group_id = d.group_id
)"""
