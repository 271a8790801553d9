"""Session settings and shared storage locations.

All jobs compute in UTC, so the session time zone is pinned before any
timestamp is read. Intermediate and output tables go to a shared folder: the
``spark.loadcast.warehouse`` setting when given, else a subfolder of the
cluster's ``spark.checkpoint.dir``, else a subfolder of the session's own
table warehouse (``spark.sql.warehouse.dir``). The library never picks a
machine-local temporary folder by itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.loadcast.warehouse"
TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_BYTES = 4_000_000  # of stored input; shuffled, it takes up to twice as much

# Settings that suit every job of the library; AQE re-plans joins, coalesces
# small shuffle partitions and splits skewed ones at run time. Readings compress
# well: sorting 16 MB of them as shuffled takes some 300 MB of a task's memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    TASK_SIZE: "16m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "loadcast", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings every job relies on: the UTC time zone and, unless the session has its own, small tasks."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(TASK_SIZE, None) is None:
        spark.conf.set(TASK_SIZE, RECOMMENDED_CONF[TASK_SIZE])
    return spark


def spread(spark: SparkSession, n_bytes: int) -> None:
    """See to it that shuffles over ``n_bytes`` of input start with enough partitions, whatever the session's own number.

    More data then gives more tasks, not larger ones; Spark joins partitions that turn out small.
    """
    start = int(spark.conf.get(PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    needed = -(-n_bytes // PARTITION_BYTES)
    if needed > start:
        spark.conf.set(PARTITIONS, needed)


def warehouse_dir(spark: SparkSession) -> str:
    """Folder for written tables: the library setting, the checkpoint folder, or the SQL warehouse."""
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/") + "/loadcast-tables"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/loadcast-tables"
