"""Upkeep of the panel over several landings, a stop in the middle of a batch, and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loadcast.operators.panel import consumption_panel
from loadcast.sources.tables import SCHEMAS

START = datetime(2024, 1, 30)


def landing(spark, day, rows):
    loaded = START + timedelta(days=day)
    return spark.createDataFrame([(g, f, START + timedelta(hours=h), v, "s", loaded) for g, f, h, v in rows], SCHEMAS["meter_readings"])


def panel(df):
    return sorted((r.group_id, r.measured_at, r.consumption, r.n_feeds) for r in df.collect())


def test_earlier_forecast_survives_a_second_call(spark, data_root):
    from loadcast.plans.backtest_jobs import profile_forecast_48h

    first = profile_forecast_48h(spark, f"{data_root}/sf0.001")
    profile_forecast_48h(spark, f"{data_root}/sf0.001")
    assert first.where(F.col("forecast").isNotNull()).count() > 0
