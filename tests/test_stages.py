"""Stage behaviour: step validation and failure, missing tables, appends."""

import datetime as dt
from decimal import Decimal

import pytest

from commentlens import jobs
from commentlens.operators import daily as D
from commentlens.plans import daily as DP
from commentlens.plans import run as R
from commentlens.schemas import LOG
from commentlens.sources import tables as TB

AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def test_unknown_steps_rejected_before_running(spark, tmp_path):
    log = spark.createDataFrame([], LOG)
    with pytest.raises(ValueError):
        R.full_run(spark, str(tmp_path / "w"), log=log, steps=["setup", "publish"])
    assert not TB.path_exists(spark, str(tmp_path / "w"))


def test_run_stops_at_first_failure(spark, small, tmp_path):
    warehouse = str(tmp_path / "w")
    broken_scores = spark.createDataFrame([("x",)], "comment_id string")
    result = R.full_run(spark, warehouse, log=jobs.log_scan(spark, small), scores=broken_scores,
                        steps=["bronze", "silver", "gold"], as_of=AS_OF)
    assert result.status == "failed" and result.failed_step == "silver"
    assert [r.stage for r in result.reports] == ["bronze"]
    counts = {r.table_name: r.row_count for r in R.table_counts(spark, warehouse).collect()}
    assert counts["bronze"] > 0 and counts["fact_sentiment"] == 0 and counts["silver_comments"] == 0


def test_steps_run_in_callers_order(spark, small, tmp_path):
    warehouse = str(tmp_path / "w")
    result = R.full_run(spark, warehouse, log=jobs.log_scan(spark, small), steps=["bronze", "setup"], as_of=AS_OF)
    assert result.status == "completed" and [r.stage for r in result.reports] == ["bronze", "setup"]
    assert "bronze" not in result.reports[1].message.split(", ")


def test_append_without_clash(spark, tmp_path):
    path = str(tmp_path / "daily")
    old = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame([("vA", dt.date(2026, 1, 3), 9, Decimal(1), Decimal(1), 0, old)],
                                   "video_id string, comment_date date, total_comments long, "
                                   "avg_likes decimal(18,2), avg_length decimal(18,2), url_count long, "
                                   "created_at timestamp")
    DP.write_by_date(stored, path)
    new = spark.createDataFrame([("vB", dt.date(2026, 1, 3), 2, Decimal("1.50"), Decimal(3), 1),
                                 (None, dt.date(2026, 1, 3), 1, None, Decimal(2), 0)],
                                "video_id string, comment_date date, total_comments long, "
                                "avg_likes decimal(18,2), avg_length decimal(18,2), url_count long")
    report = DP.append_daily(spark, new, path, AS_OF)
    assert report.counts["null_key_groups"] == 1
    rows = {r.video_id: r for r in DP.read_daily(spark, path).collect()}
    assert sorted(rows) == ["vA", "vB"] and rows["vB"].created_at == AS_OF.replace(tzinfo=None)
    with pytest.raises(DP.DailyKeyClash):
        DP.append_daily(spark, new, path, AS_OF)
    assert DP.read_daily(spark, path).count() == 2
    assert D.STORED_COLUMNS == DP.read_daily(spark, path).columns
