"""Named text files, line numbers across tasks, and the jobs that read such files. All file contents are made up."""

from datetime import datetime

import pytest

from loadcast.operators.panel import consumption_panel
from loadcast.plans import dashboard_jobs
from loadcast.sources.tables import SCHEMAS


def test_dashboard_files(spark, tmp_path):
    (tmp_path / "groups-Table.csv").write_text("group_id;group_label\n7;North | Lake | Town | Private | Spot | High\n8 ; South\n9\n\nx;junk\n12.0;East|P_Others|C_Others\n")
    (tmp_path / "forecast_48h.csv").write_text(
        "measured_at;7;8;7.0;zz\n2024-10-01T01:00:00.000Z;2,5;;9;1\nbroken;4;4;4;4\n2024-10-01T00:00:00.000Z;1,5;x;9;1\n2024-10-01T02:00:00.000Z;3\n")
    (tmp_path / "forecast_12m.csv").write_text("measured_at;8\n2024-10-01T00:00:00.000Z;1e2\n")
    found = {r.group_id: r for r in dashboard_jobs.load_dashboard_files(spark, str(tmp_path)).collect()}
    assert set(found) == {7, 8, 12}
    assert (found[7].province, found[7].hourly, found[7].n_hourly, found[7].monthly, found[7].n_monthly) == ("Lake", 1.5, 3, None, 0)
    assert (found[8].region, found[8].hourly, found[8].n_hourly, found[8].monthly) == ("South", 0.0, 1, 100.0)
    assert (found[12].city, found[12].n_hourly) == ("C_Others", 0)
    dropped = spark.read.parquet(str(tmp_path / "dropped_lines")).collect()
    assert {r.file_name: r.lines for r in dropped} == {"groups-Table.csv": 2, "forecast_48h.csv": 1}
    text = (tmp_path / "forecast_48h.csv").read_text()
    (tmp_path / "forecast_48h.csv").write_text(text.replace("1,5", "4,75"))
    assert {r.hourly for r in dashboard_jobs.load_dashboard_files(spark, str(tmp_path)).where("group_id = 7").collect()} == {4.75}


def test_a_feed_corrected_into_another_group_counts_once(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, 10, at, "5", "s", datetime(2024, 1, 2)), (2, 10, at, "6", "corrections_1", datetime(2024, 1, 3)), (1, 11, at, "1", "s", datetime(2024, 1, 2))]
    panel = consumption_panel(spark.createDataFrame(rows, SCHEMAS["meter_readings"]))
    assert sorted((r.group_id, r.consumption, r.n_feeds) for r in panel.collect()) == [(1, 1.0, 1), (2, 6.0, 1)]
