"""Daily sentiment rows merged into stored ones, their trend, and author activity, worked out by hand."""

import datetime as dt
from decimal import Decimal

from commentlens.operators import daily as D
from commentlens.plans.daily import upsert_sentiment

DAY, NEXT = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
STORED = ("video_id string, comment_date date, total_comments long, avg_likes double, avg_length double, url_count long, "
          "positive_count long, negative_count long, neutral_count long, created_at timestamp")
SILVER = "video_id string, author string, published_at timestamp, like_count int, text_length int, has_url boolean, sentiment_label string"


def silver(spark):
    at = lambda hour, day=1: dt.datetime(2026, 1, day, hour, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([
        ("v", "Ann", at(1), 1, 10, True, "positive"), ("v", "Ann", at(23), 2, 20, False, "negative"), ("v", "ann", at(5, 2), None, 5, False, "neutral"),
        (None, None, at(5), 1, 1, False, "neutral"), ("w", "", None, 1, 1, False, "neutral")], SILVER)


def test_upsert_replaces_inserts_and_keeps(spark, tmp_path):
    old = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame([("v", DAY, 9, 9.0, 9.0, 9, 9, 0, 0, old), ("V", DAY, 3, 1.0, None, 0, 1, 1, 1, old)], STORED)
    counts = upsert_sentiment(spark, silver(spark), stored, str(tmp_path / "daily"), "2026-02-01T00:00:00Z").counts
    assert counts == {"daily_input": 2, "daily_output": 3, "null_key_groups": 2}
    rows = spark.read.parquet(str(tmp_path / "daily")).select("video_id", "comment_date", *D.SENTIMENT_COLUMNS[2:]).collect()
    assert sorted(map(tuple, rows)) == [
        ("V", DAY, 3, 1.0, None, 0, 1, 1, 1), ("v", DAY, 2, 1.5, 15.0, 1, 1, 1, 0), ("v", NEXT, 1, None, 5.0, 0, 0, 0, 1)]


def test_trend_rounds_half_away_from_zero(spark):
    stored = spark.createDataFrame([("v", DAY, 16, 0.0, 0.0, 0, 1, 15, 0, None), ("w", DAY, 0, 0.0, 0.0, 0, 0, 0, 0, None)], STORED)
    rows = {r.video_id: (r.positive_pct, r.negative_pct) for r in D.sentiment_trend(stored).collect()}
    assert rows == {"v": (Decimal("6.3"), Decimal("93.8")), "w": (None, None)}


def test_author_activity(spark):
    rows = {(r.author, r.comment_date): (r.total_comments, r.first_published and r.first_published != r.last_published) for r in D.author_activity(silver(spark)).collect()}
    assert rows == {("Ann", DAY): (2, True), ("ann", NEXT): (1, False), (None, DAY): (1, False), ("", None): (1, None)}
