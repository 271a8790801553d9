"""Wide text deliveries, and the backtest of what was known at each month start."""

from datetime import datetime, timedelta

import pytest

from loadcast.operators.delivered import backtest_as_delivered
from loadcast.operators.panel import consumption_panel
from loadcast.sources.tables import SCHEMAS


def test_as_delivered_backtest_equals_a_rebuild_per_month(spark):
    start = datetime(2024, 1, 20)
    rows = []
    for h in range(24 * 45):
        at = start + timedelta(hours=h)
        for feed in (1, 2):
            rows.append((feed % 2, feed, at, str(h % 24 + feed), "s", at + timedelta(days=h % 9)))
        if h % 7 == 0:  # late corrections, and a second feed of group 1
            rows.append((1, 1, at, str(h % 5), "s", at + timedelta(days=20 + h % 20)))
            rows.append((1, 3, at, None if h % 2 else "4", "s", at + timedelta(days=15)))
    readings = spark.createDataFrame(rows, SCHEMAS["meter_readings"]).cache()
    panel = consumption_panel(readings)
    got = {(r.origin, r.group_id): r for r in backtest_as_delivered(readings, panel).collect()}
    full = [r for r in panel.collect() if r.consumption is not None]
    expected = 0
    for origin in (datetime(2024, 2, 1), datetime(2024, 3, 1)):
        known = consumption_panel(readings.where(f"loaded_at < '{origin}' and measured_at < '{origin}'")).where("consumption is not null").collect()
        for group in (0, 1):
            own = [r for r in known if r.group_id == group]
            tested = [r for r in full if r.group_id == group and origin <= r.measured_at < origin + timedelta(hours=48)]
            if len(own) < 100 or not tested:
                assert (origin, group) not in got
                continue
            mean = lambda rs: sum(r.consumption for r in rs) / len(rs)
            off = [abs(r.consumption - mean([k for k in own if k.measured_at.hour == r.measured_at.hour] or own)) for r in tested]
            row = got[origin, group]
            assert (row.known_hours, row.last_known, row.n_hours) == (len(own), max(r.measured_at for r in own), len(tested))
            assert row.mae == pytest.approx(sum(off) / len(off))
            expected += 1
    assert len(got) == expected > 0
