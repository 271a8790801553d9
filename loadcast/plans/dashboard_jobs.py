"""Dashboard jobs: published forecasts, headlines, filters, facets and map positions.

A selection is a dict of up to six attribute filters (``region``,
``province``, ``city``, ``customer_type``, ``pricing_type``,
``pricing_level``); an empty value or ``'all'`` disables a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import dimension, explore
from loadcast.plans import inputs
from loadcast.sources import read_table, write_table
from loadcast.sources.text_files import numbered_lines, read_forecast_files, read_group_sheet, write_text_file


def read_published_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published wide forecast cells as long rows of group, period and value."""
    inputs.prepare(spark)
    return explore.read_published_forecast(read_table(spark, source_dir, "forecast_cells"))


def forecast_series(spark: SparkSession, source_dir: str, ids: list[int] | None = None, grain: str | None = None) -> DataFrame:
    """Chart points of published forecasts, rounded to cents and labelled."""
    return explore.forecast_series(read_published_forecast(spark, source_dir), ids, grain)


def headline_forecast(spark: SparkSession, source_dir: str, grain: str = "hourly") -> DataFrame:
    """One headline value per dimension group: first published value or a level default."""
    return explore.headline_forecast(inputs.group_dimension(spark, source_dir),
                                     read_published_forecast(spark, source_dir), grain)


def band_vs_mean(spark: SparkSession, source_dir: str, selection: dict | None = None, grain: str = "hourly") -> DataFrame:
    """Colour band of each selected group's headline relative to the selection mean."""
    dim = inputs.group_dimension(spark, source_dir)
    return explore.band_vs_mean(headline_forecast(spark, source_dir, grain), explore.filter_groups(dim, selection))


def filter_groups(spark: SparkSession, source_dir: str, selection: dict | None = None) -> DataFrame:
    """Whether each group matches the attribute filters."""
    return explore.filter_groups(inputs.group_dimension(spark, source_dir), selection)


def facet_options(spark: SparkSession, source_dir: str, selection: dict | None = None) -> DataFrame:
    """Options per filter facet and whether the current choice is still valid."""
    return explore.facet_options(inputs.group_dimension(spark, source_dir), selection)


def location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region, province and city levels with their children and group counts."""
    return explore.location_hierarchy(inputs.group_dimension(spark, source_dir))


def resolve_group(spark: SparkSession, source_dir: str, selection: dict | None = None) -> DataFrame:
    """The group a click on each city selects."""
    return explore.resolve_group(inputs.group_dimension(spark, source_dir), selection)


def normalize_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map markers with coordinates taken from their alias columns."""
    inputs.prepare(spark)
    return explore.normalize_markers(read_table(spark, source_dir, "map_markers"))


def marker_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map position and region of every group."""
    places = read_table(spark, source_dir, "locations").filter(F.col("kind") == "map")
    return explore.marker_positions(inputs.group_dimension(spark, source_dir), places)


def export_lines(spark: SparkSession, forecast: DataFrame, path: str, time_col: str = "measured_at", value_col: str = "forecast") -> DataFrame:
    """Write a long forecast as one semicolon text file at ``path`` and return the lines of that file."""
    write_text_file(explore.forecast_lines(forecast, time_col, value_col), path)
    at = F.split("line", ";")[0]
    return numbered_lines(spark, path).select(F.col("line_no").cast("int").alias("line_no"), F.when(F.col("line_no") > 0, at).alias("measured_at"), "line")


def export_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 48-hour profile forecast as the dashboard's wide semicolon file."""
    from loadcast.plans import backtest_jobs

    fc = backtest_jobs.profile_forecast_48h(spark, source_dir)
    folder = inputs.output_path(spark, "profile_forecast_files", inputs.fingerprint(spark, source_dir, "meter_readings"))
    return export_lines(spark, fc, f"{folder}/forecast_48h.csv")


def load_dashboard_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of the sheet, with its first values in both published forecast files of ``folder``.

    Reads groups-Table.csv, forecast_48h.csv and forecast_12m.csv. Lines of the
    sheet without a label, and forecast lines without a readable time, are left
    out; their numbers per file are written to ``folder``/dropped_lines.
    """
    inputs.prepare(spark)
    sheet, broken = read_group_sheet(spark, f"{folder}/groups-Table.csv")
    cells = read_forecast_files(spark, *[f"{folder}/{name}" for name in explore.FILE_GRAINS])
    undated = cells.select("file_name", "row_no", "measured_at").distinct().where(~F.coalesce(F.col("measured_at").rlike(explore.ISO_MILLIS_Z), F.lit(False)))
    dropped = broken.select(F.lit("groups-Table.csv").alias("file_name")).unionByName(undated.select("file_name"))
    write_table(dropped.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines")), f"{folder}/dropped_lines")
    values = []
    for grain in explore.FILE_GRAINS.values():
        own = F.col("grain") == grain
        values += [F.min_by(F.when(own, F.col("value")), F.when(own, F.struct("measured_at", "row_no"))).alias(grain), F.count_if(own).alias(f"n_{grain}")]
    found = explore.read_published_forecast(cells).groupBy("group_id").agg(*values)
    return dimension.group_dimension(sheet).join(found, "group_id", "left").fillna(0, ["n_hourly", "n_monthly"]).select(
        "group_id", *dimension.ATTRIBUTES, "hourly", "monthly", "n_hourly", "n_monthly")


# Reference SQL (DuckDB) of the dashboard queries.
PUBLISHED_CTE = """
published AS (
  SELECT CASE file_name WHEN 'forecast_48h.csv' THEN 'hourly' WHEN 'forecast_12m.csv' THEN 'monthly' END AS grain,
         CAST(regexp_replace(regexp_replace(group_ref, '^\\s+|\\s+$', '', 'g'), '[.]0*$', '') AS BIGINT) AS group_id,
         CAST(strptime(measured_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS TIMESTAMP) AS measured_at,
         CAST(row_no AS INTEGER) AS row_no,
         CAST(replace(coalesce(nullif(regexp_replace(cell, '^\\s+|\\s+$', '', 'g'), ''), '0'), ',', '.') AS DOUBLE)
           AS value
  FROM forecast_cells
  WHERE file_name IN ('forecast_48h.csv', 'forecast_12m.csv')
    AND regexp_full_match(regexp_replace(group_ref, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+([.]0*)?')
    AND regexp_full_match(measured_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}Z')
    AND try_strptime(measured_at, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
    AND regexp_full_match(replace(coalesce(nullif(regexp_replace(cell, '^\\s+|\\s+$', '', 'g'), ''), '0'), ',', '.'),
                          '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
)"""

READ_PUBLISHED_FORECAST_SQL = "WITH " + PUBLISHED_CTE + "\nSELECT * FROM published"

FORECAST_SERIES_SQL = "WITH " + PUBLISHED_CTE + """
SELECT group_id, grain, measured_at,
       CASE WHEN grain = 'hourly' THEN CAST((row_no - 1) // 24 + 1 AS INTEGER) END AS day,
       CASE WHEN grain = 'hourly' THEN CAST((row_no - 1) % 24 AS INTEGER) END AS hour,
       CASE WHEN grain = 'hourly' THEN lpad(CAST((row_no - 1) % 24 AS VARCHAR), 2, '0') || ':00'
            ELSE strftime(measured_at, '%b %Y') END AS label,
       floor(value * 100 + 0.5) / 100 AS value
FROM published
"""

HEADLINE_FORECAST_SQL = "WITH " + inputs.DIMENSION_CTE + "," + PUBLISHED_CTE + """,
first AS (SELECT group_id, arg_min(value, measured_at) AS v FROM published WHERE grain = 'hourly' GROUP BY 1)
SELECT d.group_id, 'hourly' AS grain,
       coalesce(f.v, CASE d.pricing_level WHEN 'Low' THEN 500.0 WHEN 'Medium' THEN 750.0 WHEN 'High' THEN 1200.0
                                          ELSE 700.0 END) AS value,
       f.v IS NULL AS is_estimate
FROM dim d LEFT JOIN first f USING (group_id)
"""

FILTER_GROUPS_SQL = "WITH " + inputs.DIMENSION_CTE + "\nSELECT group_id, true AS matches FROM dim"

RESOLVE_GROUP_SQL = "WITH " + inputs.DIMENSION_CTE + """
SELECT city, min(group_id) AS group_id, true AS matched FROM dim WHERE city IS NOT NULL GROUP BY city
"""

NORMALIZE_MARKERS_SQL = """
SELECT id, name, city, group_id,
       coalesce(nullif(lng, 0), nullif(longitude, 0), nullif(lon, 0), 25.0) AS lng,
       coalesce(nullif(lat, 0), nullif(latitude, 0), 62.5) AS lat,
       predicted_consumption, trend
FROM map_markers
"""

MARKER_POSITIONS_SQL = "WITH " + inputs.DIMENSION_CTE + """,
places AS (SELECT name, lat, lon FROM locations WHERE kind = 'map'),
preg AS (SELECT province, min(region) AS r FROM dim WHERE region IS NOT NULL AND province IS NOT NULL GROUP BY 1)
SELECT d.group_id, coalesce(c.lat, p.lat, 62.5) AS lat, coalesce(c.lon, p.lon, 25.0) AS lon,
       CASE WHEN c.lat IS NOT NULL THEN 'city' WHEN p.lat IS NOT NULL THEN 'province' ELSE 'default' END AS source,
       coalesce(d.region, preg.r, 'Unknown') AS region
FROM dim d LEFT JOIN places c ON c.name = d.city LEFT JOIN places p ON p.name = d.province
LEFT JOIN preg ON preg.province = d.province
"""

LOCATION_HIERARCHY_SQL = "WITH " + inputs.DIMENSION_CTE + """
SELECT 'region' AS level, region AS name, list_sort(list_distinct(list(province))) AS children, count(*) AS n_groups
FROM dim WHERE region IS NOT NULL GROUP BY region
UNION ALL
SELECT 'province', province, list_sort(list_distinct(list(city))), count(*) FROM dim WHERE province IS NOT NULL
GROUP BY province
UNION ALL
SELECT 'city', city, list_transform(list_sort(list(group_id)), lambda x: CAST(x AS VARCHAR)), count(*) FROM dim
WHERE city IS NOT NULL GROUP BY city
"""
