"""Declared schemas of the raw inputs and typed readers.

Every source is read with its declared ``StructType`` rather than inferred, so
a changed upstream file fails loudly instead of silently changing types, and
the Parquet scan only decodes the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WEATHER_MEASURES = ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "coco"]

SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": T.StructType([
        T.StructField("group_id", T.LongType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("consumption", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "customer_groups": T.StructType([
        T.StructField("group_id", T.StringType()),
        T.StructField("group_label", T.StringType()),
    ]),
    "spot_prices": T.StructType([
        T.StructField("measured_at", T.TimestampType()),
        T.StructField("eur_per_mwh", T.StringType()),
    ]),
    "weather_obs": T.StructType(
        [T.StructField("time", T.TimestampType()), T.StructField("location", T.StringType())]
        + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES[:9]]
        + [T.StructField("tsun", T.DoubleType()), T.StructField("coco", T.DoubleType())]
    ),
    "grid_flows": T.StructType([
        T.StructField("source_file", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("production_surplus_deficit_mwh", T.DoubleType()),
        T.StructField("net_import_export_mwh", T.DoubleType()),
    ]),
    "zone_prices": T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("price_date", T.DateType()),
        T.StructField("price_eur_mwh", T.DoubleType()),
    ]),
    "locations": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("kind", T.StringType()),
    ]),
    "forecast_cells": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("measured_at", T.StringType()),
        T.StructField("group_ref", T.StringType()),
        T.StructField("cell", T.StringType()),
    ]),
    "map_markers": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("subregion", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("predicted_consumption", T.DoubleType()),
        T.StructField("trend", T.StringType()),
    ]),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table of ``source_dir`` with its declared schema; raises if the stored files lack a column."""
    if name not in SCHEMAS:
        raise KeyError(f"no declared schema for table {name!r}")
    path = table_path(source_dir, name)
    require_columns(spark.read.parquet(path), SCHEMAS[name].names, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def require_columns(df: DataFrame, required: list[str], table: str = "input") -> None:
    """Raise when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} is missing required columns: {missing}")
