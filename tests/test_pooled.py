"""Cross-validation, inputs of the pooled monthly models, and usual levels, against answers worked out by hand."""

from datetime import date

import pytest


def test_later_consumption_is_never_an_input(spark, data_root):
    from loadcast.plans.feature_jobs import feature_leak_audit

    found = {r.column_name: r for r in feature_leak_audit(spark, f"{data_root}/sf0.001").collect()}
    assert found["consumption"].changed_rows > 0 and not found["consumption"].is_input
    assert found["lag_1"].is_input and found["mean_7"].is_input and not found["measured_at"].is_input
