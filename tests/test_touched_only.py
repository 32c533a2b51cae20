"""Merges into stored tables and looks at the log touch what they need and no more."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from commentlens.operators import feeds
from commentlens.plans import daily as DP
from commentlens.plans.silver import SilverState
from commentlens.schemas import BRONZE, LOG

STAMP = dt.datetime(2026, 1, 5)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bronze(spark, *rows):
    """Bronze rows of made-up comments: id, likes and day of the fetch."""
    return spark.createDataFrame(
        [(cid, "v", "a", f"text {likes}", "2026-01-01T00:00:00Z", likes, f"2026-01-{day:02d}T00:00:00Z", STAMP) for cid, likes, day in rows], BRONZE)


def test_silver_merge_writes_its_batch(spark, tmp_path):
    path = str(tmp_path / "state")
    state = SilverState(spark, path, fan=3)
    assert state.rows() is None and not state.merge(bronze(spark), None, None, F.lit(STAMP))
    state.merge(bronze(spark, *[(f"c{i}", i, 2) for i in range(50)], (None, 7, 2)), None, None, F.lit(STAMP))
    # Another session goes on from the folder; an older fetch that arrives late changes nothing.
    state = SilverState(spark, path, fan=3)
    assert state.merge(bronze(spark, ("c3", 99, 3), ("c3", 98, 1), ("c4", 1000, 1)), None, None, F.lit(STAMP))
    assert [spark.read.parquet(f"{p}/silver").count() for p in state.merged.current()] == [51, 2]
    wanted = {**{f"c{i}": i for i in range(50)}, "c3": 99, None: 7}
    assert {r.comment_id: r.like_count for r in state.rows().collect()} == wanted
    for likes in range(200, 207):
        state.merge(bronze(spark, ("c5", likes, 4)), None, None, F.lit(STAMP))
        wanted["c5"] = likes
        assert {r.comment_id: r.like_count for r in state.rows().collect()} == wanted
    assert len(state.merged.current()) == 1 and len(state.merged.outdated()) <= 4


def test_failed_merge_changes_nothing(spark, tmp_path):
    state = SilverState(spark, str(tmp_path / "state"))
    state.merge(bronze(spark, ("a", 1, 2)), None, None, F.lit(STAMP))
    broken = bronze(spark, ("a", 5, 3)).withColumn("text", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        state.merge(broken, None, None, F.lit(STAMP))
    assert [r.like_count for r in state.rows().collect()] == [1]
    state.merge(bronze(spark, ("b", 2, 2)), None, None, F.lit(STAMP))
    assert sorted(r.like_count for r in state.rows().collect()) == [1, 2]


def test_daily_merge_reads_touched_months(spark, tmp_path):
    path = str(tmp_path / "daily")
    days = [dt.date(2025, 11, 30), dt.date(2025, 12, 1), dt.date(2025, 12, 31), dt.date(2026, 1, 1)]
    stored = spark.createDataFrame([("v", day, 1, Decimal(1), Decimal(1), 0, STAMP) for day in days],
                                   DP.DAILY)
    DP.write_by_date(stored, path)
    found = DP.read_months(spark, path, stored.where("comment_date = '2025-12-31'"))
    assert sorted(r.comment_date for r in found.collect()) == days[1:3]
    partition_filters = plan_of(found).split("PartitionFilters: [")[1].split("]")[0]
    assert "comment_month" in partition_filters
    assert DP.read_months(spark, path, stored.where("false")).count() == 0
    assert DP.read_months(spark, str(tmp_path / "missing"), stored).count() == 0


def test_high_caps_limit_before_the_shuffle(spark):
    pages = [("hot", page, STAMP, json.dumps({"items": [{"id": f"{page}-{i}"} for i in range(50)]})) for page in range(1, 61)]
    capped = feeds.cap_per_video(spark.createDataFrame(pages, "video_id string, page int, fetched_at timestamp, body string"), 2000)
    assert "WindowGroupLimit" in plan_of(capped)
    assert [r.comment_id for r in capped.orderBy("rank").collect()] == [f"{p}-{i}" for p in range(1, 41) for i in range(50)]


@pytest.mark.parametrize("first_readable", [0, 30, 2 * feeds.AUDIT_ROWS])
def test_audit_previews_the_first_readable_messages(spark, first_readable):
    total = first_readable + 5
    rows = [(i % 2, i // 2, STAMP, b"junk" if i < first_readable else json.dumps({"author": "a", "text": str(i)}).encode()) for i in range(total)]
    found = feeds.log_audit(spark.createDataFrame(rows, LOG).repartition(3)).orderBy("rank").collect()
    wanted = sorted((p, o, f"a: {2 * o + p}...") for p, o, _, value in rows if value != b"junk")[:3]
    assert [(r.partition, r.offset, r.preview) for r in found] == wanted
    assert {r.total_messages for r in found} == {total}


def test_audit_filters_the_scan(spark, tmp_path):
    rows = [(0, i, STAMP, b"{}") for i in range(100)]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "log"))
    start = feeds.log_start(spark.read.parquet(str(tmp_path / "log")), 10)
    assert sorted(r.offset for r in start.collect()) == list(range(10))
    assert "LessThan(offset,10)" in plan_of(start)
