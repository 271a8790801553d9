"""What the feature tables cost: windows move the panel's few columns, and the features are not copied."""

import os

from loadcast.plans import feature_jobs, inputs


def windows_of(df):
    """Number of columns that each window of a query reads."""
    found, left = [], [df._jdf.queryExecution().optimizedPlan()]
    while left:
        node = left.pop()
        inner = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Window":
            found.append(inner[0].output().size())
        left += inner
    return found


def test_windows_read_few_columns(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    panel = inputs.enriched_panel(spark, source)
    table = feature_jobs._hourly_build(spark, source, panel)
    found = windows_of(table)
    assert found and max(found) <= len(panel.columns) + 20 < len(table.columns)


def test_split_needs_no_window_over_the_features(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    table = feature_jobs.hourly_feature_table(spark, source)
    split = feature_jobs.with_split(spark, source, table)
    assert windows_of(split) == [] and split.count() == table.count()
    for group in split.where("consumption is not null").select("group_id", "measured_at", "split").toPandas().groupby("group_id"):
        hours = group[1].sort_values("measured_at")["split"].tolist()
        n = int(0.8 * len(hours))
        assert hours == ["train"] * n + ["valid"] * (len(hours) - n)
