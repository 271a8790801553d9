"""Edge cases with known answers, on small frames built here."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from loadcast import session
from loadcast.functions import calendar as cal
from loadcast.functions.parsing import parse_decimal, parse_integral_id
from loadcast.operators import backtest, explore, prices
from loadcast.operators.dimension import split_label
from loadcast.plans import inputs
from loadcast.plans.calendar_jobs import days_to_next_event
from loadcast.session import TASK_SIZE, prepare

# Series S: 1, 2, NULL, 4, 10, NULL, 7
S = [1.0, 2.0, None, 4.0, 10.0, None, 7.0]


def series(spark, values):
    rows = [(1, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k long, t int, v double")


def column(df, name, order="t"):
    return [r[name] for r in df.orderBy(order).collect()]


def approx(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=1e-4))
               for x, y in zip(a, b)) and len(a) == len(b)


def test_parse_decimal_and_ids(spark):
    df = spark.createDataFrame([("1,5",), ("2.5",), ("nan",), ("x",), (" -3,25 ",), ("1 234,5",), (None,), ("1e3",)],
                               "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [1.5, 2.5, None, None, -3.25, None, None, 1000.0]
    ids = spark.createDataFrame([("28",), (" 28 ",), ("28.0",), ("n/a",), ("",), (None,), ("total",)], "s string")
    assert [r[0] for r in ids.select(parse_integral_id(F.col("s"))).collect()] == [28, 28, 28, None, None, None, None]


def test_split_label_short_label(spark):
    df = spark.createDataFrame([(" North | Lake\t",)], "l string")
    parts = split_label(F.col("l"))
    row = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (row["region"], row["province"]) == ("North", "Lake")
    assert all(row[n] is None for n in ("city", "customer_type", "pricing_type", "pricing_level"))


def test_fill_forward_backward(spark):
    df = series(spark, [None, 2.0, None, 4.0, None])
    assert column(prices.fill_forward_backward(df, ["v"], "t", ["k"]), "v") == [2, 2, 2, 4, 4]


def test_days_to_next_holiday_example(spark):
    rows = [(date(2024, 1, 1 + i), int(i in (2, 5))) for i in range(7)]
    df = spark.createDataFrame(rows, "date date, is_holiday int")
    out = days_to_next_event(df, "is_holiday")
    assert column(out, "days_to_next_holiday", "date") == [2, 1, 3, 2, 1, 365, 365]


def test_daylight_and_week_of_season(spark):
    df = spark.createDataFrame([(date(2023, 3, 22), 60.1695), (date(2023, 6, 21), 60.1695),
                                (date(2023, 12, 21), 60.1695), (date(2023, 6, 21), 70.0), (date(2023, 12, 21), 70.0)],
                               "d date, lat double")
    got = [r[0] for r in df.select(cal.daylight_hours(F.col("d"), F.col("lat"))).collect()]
    assert approx(got, [12.0, 18.5497, 5.4503, 24.0, 0.0])
    w = spark.createDataFrame([(date(2024, 10, 1),), (date(2024, 9, 30),), (date(2021, 1, 1),)], "d date")
    assert [r[0] for r in w.select(cal.week_of_season(F.col("d"))).collect()] == [1, 53, 14]


def test_degree_days_keep_null(spark):
    df = spark.createDataFrame([(-5.0,), (20.0,), (25.0,), (None,)], "t double")
    got = df.select(*[c.alias(n) for n, c in cal.degree_days(F.col("t")).items()]).collect()
    assert [tuple(r) for r in got] == [(23.0, 0.0), (0.0, 0.0), (0.0, 3.0), (None, None)]


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 2.0, 2.0), (1, 4.0, 2.0), (2, 3.0, 3.0), (2, 3.0, 3.0)],
                               "g int, y double, p double")
    rows = {r["g"]: r for r in backtest.regression_metrics(df, "y", "p", ["g"]).collect()}
    a = rows[1]
    assert (a["n_valid"], round(a["mae"], 4), round(a["rmse"], 4), round(a["mape"], 4), round(a["r2"], 4)) == (
        3, 1.0, 1.291, 50.0, -0.0714)
    assert rows[2]["r2"] == 1.0


def test_fold_bounds_examples():
    folds = backtest.gapped_fold_bounds(2000)
    assert folds[0] == (967, 991, 1327) and folds[-1] == (1639, 1663, 1999) and len(folds) == 5
    assert [s for _, s, _ in backtest.expanding_fold_bounds(12, 5)] == [2, 4, 6, 8, 10]
    assert backtest.expanding_fold_bounds(3, 5) == []


def test_band_vs_mean_example(spark):
    head = spark.createDataFrame([(i, float(v), False) for i, v in enumerate([0, 50, 80, 120, 150, 200, 100])],
                                 "group_id long, value double, is_estimate boolean")
    matches = head.select("group_id", F.lit(True).alias("matches"))
    got = {r["group_id"]: r["band"] for r in explore.band_vs_mean(head, matches).collect()}
    assert [got[i] for i in range(6)] == [2, 2, 3, 3, 4, 5]


def test_a_session_without_a_task_size_gets_small_tasks(spark):
    before = spark.conf.get(TASK_SIZE, None)
    try:
        spark.conf.unset(TASK_SIZE)
        prepare(spark)
        assert spark.conf.get(TASK_SIZE) == "16m"
        spark.conf.set(TASK_SIZE, "48m")
        prepare(spark)
        assert spark.conf.get(TASK_SIZE) == "48m"
    finally:
        spark.conf.set(TASK_SIZE, before or "16m")


def test_more_input_gives_more_partitions_than_the_session_has(spark, tmp_path, monkeypatch):
    before, path = spark.conf.get(session.PARTITIONS, None), str(tmp_path / "rows")
    spark.range(20_000).write.parquet(path)
    try:
        monkeypatch.setattr(session, "PARTITION_BYTES", 1_000)
        inputs.listing(spark, [path])
        many = int(spark.conf.get(session.PARTITIONS))
        assert many > int(spark.conf.get("spark.sql.shuffle.partitions"))
        monkeypatch.setattr(session, "PARTITION_BYTES", 10**9)
        inputs.listing(spark, [path])
        assert int(spark.conf.get(session.PARTITIONS)) == many
    finally:
        spark.conf.set(session.PARTITIONS, before) if before else spark.conf.unset(session.PARTITIONS)
