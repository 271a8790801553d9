"""Rules counted while a table is written, samples that end inside a bucket, and quantiles by group."""

from multiprocessing.pool import ThreadPool
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F
from loadcast.sources.sinks import Rule, materialize, violations


def test_rules_are_counted_in_the_pass_that_writes(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def rows(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    df = spark.range(1000).mapInPandas(rows, "id long").withColumn("part", F.col("id") % 3)
    rules = [Rule("small", "id", "id >= 990"), Rule("even", "id", "id % 2 = 1"), Rule("known", "id", "id is null", required=True)]
    path = str(tmp_path / "table")
    for partition_by in (None, ["part"]):
        assert materialize(spark, path, lambda: df, partition_by, refresh=True, rules=rules).count() == 1000
        assert {r.rule: r.violations for r in violations(spark, path).collect()} == {"small": 10, "even": 500, "known": 0}
    assert reads.value == 2000


def test_a_broken_required_rule_stops_every_run(spark, tmp_path):
    rules = [Rule("positive", "id", "id < 1", required=True)]
    for _ in range(2):
        with pytest.raises(ValueError, match="positive on id: 1 rows"):
            materialize(spark, str(tmp_path / "bad"), lambda: spark.range(5), rules=rules)
    empty = str(tmp_path / "empty")
    assert materialize(spark, empty, lambda: spark.range(5).where("id > 9"), rules=rules).count() == 0
    assert violations(spark, empty).first().violations == 0


def test_runs_that_build_one_table_at_once_agree(spark, tmp_path):
    path, started = str(tmp_path / "shared"), Barrier(3)

    def run(i):
        def build():
            started.wait()  # all runs have found the table missing
            return spark.range(100).select("id", F.lit(i).alias("run"))
        return materialize(spark, path, build, rules=[Rule("odd", "id", "id % 2 = 1")]).toPandas()

    with ThreadPool(3) as pool:
        got = pool.map(run, range(3), chunksize=1)
    assert all(len(rows) == 100 and set(rows["run"]) == set(got[0]["run"]) for rows in got) and got[0]["run"].nunique() == 1
    assert violations(spark, path).first().violations == 50
    assert sorted(p.name for p in tmp_path.iterdir()) == ["shared", "shared_checks"]


def test_a_stopped_rebuild_is_replaced(spark, tmp_path):
    path = tmp_path / "stopped"
    spark.range(3).write.parquet(str(path))
    (path / "_SUCCESS").unlink()
    assert materialize(spark, str(path), lambda: spark.range(7)).count() == 7
