"""Contributions of inputs against a direct average over all orders, and month-start backtests on a made-up series."""

import math
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from loadcast.operators import origins
from loadcast.operators.origins import backtest_months


def split_shares(tree, known):
    """Share of the rows at each node that go left, whatever is known about a row."""
    feature, threshold, left, right, _ = tree
    shares, open_nodes = {}, [(0, known)]
    while open_nodes:
        node, here = open_nodes.pop()
        if feature[node] >= 0:
            down = here[:, feature[node]] <= threshold[node]
            shares[node] = down.mean()
            open_nodes += [(left[node], here[down]), (right[node], here[~down])]
    return shares


def tree_game(tree, shares, row, inputs, node=0):
    feature, threshold, left, right, value = tree
    j = feature[node]
    if j < 0:
        return value[node]
    share = float(row[j] <= threshold[node]) if j in inputs else shares[node]
    return share * tree_game(tree, shares, row, inputs, left[node]) + (1 - share) * tree_game(tree, shares, row, inputs, right[node])


def test_backtests_know_only_days_before_their_origin(spark):
    first = date(2023, 1, 15)
    days = [(g, first + timedelta(i), [float(i % 7)], float(i % 7 + g)) for g in (1, 2) for i in range(500) if g == 1 or i > 440]
    schema = "group_id long, date date, x array<double>, y double"
    out = backtest_months(spark.createDataFrame(days, schema), 60).collect()
    assert {r.group_id for r in out} == {1}
    assert min(r.origin for r in out) == date(2023, 4, 1) and max(r.origin for r in out) == date(2024, 5, 1)
    assert {r.horizon for r in out if r.origin == date(2023, 4, 1)} == set(range(1, 13))
    assert all((r.month.year - r.origin.year) * 12 + r.month.month - r.origin.month + 1 == r.horizon for r in out)
    assert len({(r.month, r.actual) for r in out}) == len({r.month for r in out})
    assert all(r.days == 30 and abs(r.forecast - r.actual) < 0.15 * r.actual for r in out if r.month == date(2023, 6, 1))
    origin = date(2023, 9, 1)
    changed = backtest_months(spark.createDataFrame([(g, d, x, y if d < origin else 1000.0) for g, d, x, y in days], schema), 60).collect()
    pick = lambda rows: {r.month: (r.forecast, r.naive) for r in rows if r.origin == origin}
    assert pick(out) == pick(changed)
    assert backtest_months(spark.createDataFrame([], schema)).count() == 0


def test_backtests_shuffle_every_day_once(spark, monkeypatch):
    monkeypatch.setattr(origins, "TOGETHER_ROWS", 500)  # several rounds per group
    first = date(2023, 1, 1)
    days = [(1, first + timedelta(i), [float(i % 7)], float(i % 7)) for i in range(400)]
    out = backtest_months(spark.createDataFrame(days, "group_id long, date date, x array<double>, y double"), 60)
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()
    assert len({r.origin for r in out.collect()}) == 11  # April, the first with 60 days before it, to February
