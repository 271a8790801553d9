"""A forecast trains only the models that it reads."""

import os

from loadcast.plans import inputs, model_jobs


def test_monthly_forecast_trains_no_hourly_models(spark, data_root, monkeypatch):
    trained, train = [], model_jobs.models.train_per_series

    def noted(rows, params=None):
        trained.extend(r.grain for r in rows.select("grain").distinct().collect())
        return train(rows, params)

    monkeypatch.setattr(model_jobs.models, "train_per_series", noted)
    # Settings of the test's own, so that no stored models are found.
    params = {"daily": {"n_trees": 3}, "hourly": {"n_trees": 2}}
    source = os.path.join(data_root, "sf0.01")
    got = model_jobs.forecast_12m(spark, source, params=params)
    groups = inputs.consumption_panel(spark, source).select("group_id").distinct().count()
    assert got.count() == 12 * groups and got.where("has_model").count() > 0
    assert trained == ["daily"]
    both = model_jobs.train_group_models(spark, source, params)
    assert sorted(trained) == ["daily", "hourly"]
    assert {r.grain for r in both.collect()} == {"daily", "hourly"}
