"""Shared intermediate results and checked broadcasts of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.session import warehouse_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and return the stored rows.

    Later stages start from the stored files, also after a lost executor. The
    folder is the cluster's ``spark.checkpoint.dir``; only a session without
    one gets a folder below its table warehouse.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(shared or warehouse_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint()


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``max_rows`` rows.

    A larger one is returned as it is, so Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def stored_stage(name: str, df: DataFrame) -> DataFrame:
    """Write one run's result of a stage as Parquet to a new shared folder and read it back."""
    path = f"{warehouse_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
