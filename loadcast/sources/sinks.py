"""Writers: tables, reusable materializations and the wide forecast file.

``materialize`` is the library's result reuse: a job's output folder carries a
``_SUCCESS`` marker once complete, and a later run with the same inputs reads
it instead of recomputing. A rebuild always overwrites, never appends.
"""

from __future__ import annotations

import functools
import hashlib
import importlib.resources
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadcast.session import warehouse_dir


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (a ``_SUCCESS`` marker)."""
    fs, hpath = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


@functools.cache
def code_version() -> str:
    """Checksum over the library's source files, so that no changed operator finds its earlier result."""
    digest = hashlib.sha1()
    folders = [importlib.resources.files("loadcast")]
    while folders:
        for entry in sorted(folders.pop().iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                folders.append(entry)
            elif entry.name.endswith(".py"):
                digest.update(entry.name.encode() + entry.read_bytes())
    return digest.hexdigest()


def output_path(spark: SparkSession, job: str, *inputs: object) -> str:
    """Stable folder for ``job``'s output given the inputs it was built from and the library's code."""
    digest = hashlib.sha1("|".join(map(str, (code_version(), *inputs))).encode()).hexdigest()[:16]
    return f"{warehouse_dir(spark)}/{job}/{digest}"


@dataclass(frozen=True)
class Rule:
    """A check of one column: ``broken`` is an SQL condition that holds for rows that violate it."""

    name: str
    column: str
    broken: str
    required: bool = False


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
                observation: Observation | None = None, metrics: list[Column] | None = None) -> None:
    """Write ``df`` to ``path``, replacing any earlier content.

    Rows are rebalanced on the partition columns first, so the number of files
    per partition follows its size and not the number of tasks. ``metrics`` are
    observed in the tasks that write: each counts once, however often it is run.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    if observation is not None:
        df = df.observe(observation, *metrics)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
    refresh: bool = False,
    rules: Sequence[Rule] = (),
) -> DataFrame:
    """Reuse the complete table at ``path``, or build, write and read it back.

    Reading the written table back cuts the lineage, so later stages and a
    lost executor restart from the stored files, not from the raw inputs.
    With ``rules``, their violations are counted while the table is written,
    see ``violations``. A table that breaks a required rule is never reused.
    Runs that build the same table at once write apart from each other: the
    first to finish provides it, and the others read that one.
    """
    def write(target: str) -> None:
        if rules:
            write_checked(build(), target, rules, partition_by)
        else:
            write_table(build(), target, partition_by)

    parts = ("_checks", "") if rules else ("",)
    if refresh:
        write(path)
    elif not all(is_complete(spark, path + part) for part in parts):
        own = f"{path}_{uuid.uuid4().hex}"
        write(own)
        for part in parts:
            provide(spark, own + part, path + part)
    return spark.read.parquet(path)


def provide(spark: SparkSession, written: str, path: str) -> None:
    """Give the finished table at ``written``, made by this run, its place at ``path``, unless another run was first.

    The remains of a stopped rebuild at ``path`` are moved aside, not deleted.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.Path(written), hadoop.Path(path)
    files = hadoop.FileContext.getFileContext(target.toUri(), conf)
    keep_existing = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    if exists(spark, path) and not is_complete(spark, path):
        files.rename(target, hadoop.Path(f"{written}_replaced"), keep_existing)
    try:
        files.rename(source, target, keep_existing)
    except Py4JJavaError:
        if not is_complete(spark, path):
            raise
        files.delete(source, True)


def write_checked(df: DataFrame, path: str, rules: Sequence[Rule], partition_by: list[str] | None = None) -> None:
    """Write ``df`` and, beside it, how many rows break each rule; both come from one pass.

    Raises ``ValueError`` if a required rule is broken, and then leaves no finished report.
    """
    seen = Observation()
    write_table(df, path, partition_by, observation=seen,
                metrics=[F.count_if(F.expr(rule.broken)).alias(f"rule_{i}") for i, rule in enumerate(rules)])
    counts = [(rule.name, rule.column, seen.get.get(f"rule_{i}") or 0) for i, rule in enumerate(rules)]
    failed = [f"{name} on {column}: {n} rows" for (name, column, n), rule in zip(counts, rules) if rule.required and n]
    if failed:
        raise ValueError(f"{path} breaks required rules: {'; '.join(failed)}")
    write_table(df.sparkSession.createDataFrame(counts, "rule string, column_name string, violations bigint"), path + "_checks")


def violations(spark: SparkSession, path: str) -> DataFrame:
    """How many rows of the table at ``path`` break each of its rules (rule, column_name, violations)."""
    return spark.read.parquet(path + "_checks")
