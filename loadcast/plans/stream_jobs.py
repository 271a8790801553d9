"""Jobs that keep the panel current: batch upserts by landing time and a stream.

Both keep their state in a folder that belongs to the location of the readings,
not to its present files, so the next run continues with what has landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.plans import inputs
from loadcast.sources.tables import SCHEMAS, table_path
from loadcast.streaming import upkeep


def incremental_readings_upsert(spark: SparkSession, source_dir: str, batch_days: int = 30) -> DataFrame:
    """Merge newly landed readings batch by batch into the stored panel; corrections replace earlier values."""
    root = inputs.output_path(spark, "incremental_panel", table_path(source_dir, "meter_readings"))
    return upkeep.upsert_in_batches(spark, inputs.readings(spark, source_dir), root, batch_days)


def streaming_hourly_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the readings in landing order and keep hourly consumption per group up to date."""
    inputs.prepare(spark)
    path = table_path(source_dir, "meter_readings")
    return upkeep.stream_into_panel(spark, path, SCHEMAS["meter_readings"], inputs.output_path(spark, "streaming_panel", path))
