"""A small chain, bronze to reports, with values derived by hand."""

import datetime as dt
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from commentlens.operators import daily as D
from commentlens.operators import reports, star
from commentlens.plans import daily as DP
from commentlens.plans.silver import build_silver
from commentlens.schemas import BRONZE, SCORES

AS_OF = dt.datetime(2026, 2, 1, 12, 0, tzinfo=dt.timezone.utc)
P = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

BRONZE_ROWS = [
    ("c1", "vA", "ann", "love it", "2026-01-03T23:30:00Z", 4, "2026-01-05T10:00:00Z", P),
    ("c1", "vA", "ann", "love it", "2026-01-03T23:30:00Z", 5, "2026-01-05T11:00:00Z", P),
    ("c2", "vA", "bob", "hate https://ex.org", "2026-01-03T23:45:00Z", 0, "2026-01-05T10:00:00Z", P),
    ("c3", "vA", "ann", "ok", "2026-01-04T00:10:00Z", 2, "2026-01-05T10:00:00Z", P),
    ("c4", "vB", None, "wow", "2027-01-01T12:00:00Z", None, "2027-01-02T10:00:00Z", P),
]
SCORE_ROWS = [("c1", "joy", 0.96875), ("c2", "anger", 0.75), ("c3", "neutral", 0.5), ("c4", "surprise", 0.625),
              ("zz", "fear", 0.9)]


@pytest.fixture(scope="module")
def silver(spark):
    bronze = spark.createDataFrame(BRONZE_ROWS, BRONZE)
    scores = spark.createDataFrame(SCORE_ROWS, SCORES)
    return build_silver(bronze, scores=scores, as_of=AS_OF).checkpoint()


@pytest.fixture(scope="module")
def gold(silver):
    return star.build_star(silver)


def test_silver(silver):
    rows = {r.comment_id: r for r in silver.collect()}
    assert sorted(rows) == ["c1", "c2", "c3", "c4"]
    assert rows["c1"].like_count == 5
    assert [rows[c].sentiment_score for c in ("c1", "c2", "c3", "c4")] == [0.96875, -0.75, 0.0, 0.625]
    assert rows["c2"].has_url and rows["c2"].text_cleaned == "hate"
    assert rows["c3"].emotion_score == 0.5 and rows["c3"].sentiment_label == "neutral"
    assert all(r.language == "en" and r.processed_at == AS_OF.replace(tzinfo=None) for r in rows.values())


def test_dimensions(gold):
    authors = [tuple(r) for r in gold["dim_author"].orderBy("author_sk").collect()]
    assert authors == [(0, "ann", 2, 3.5, 5), (1, "bob", 1, 0.0, 0), (2, None, 1, None, None)]
    times = gold["dim_time"].orderBy("time_sk").collect()
    assert [t.day_of_week for t in times] == [7, 7, 1, 6]
    assert (times[-1].year, times[-1].week_of_year, times[-1].is_weekend) == (2027, 53, False)
    videos = [(r.video_sk, r.video_id, r.title, r.category) for r in gold["dim_video"].orderBy("video_sk").collect()]
    assert videos == [(0, "vA", "Unknown", "General"), (1, "vB", "Unknown", "General")]
    fact = {r.comment_id: r for r in gold["fact_sentiment"].collect()}
    assert [fact[c].sentiment_sk for c in ("c1", "c2", "c3", "c4")] == [0, 1, 2, 3]
    assert fact["c4"].author_sk is None and fact["c4"].video_sk == 1
    assert fact["c1"].time_sk == int(dt.datetime(2026, 1, 3, 23, 30, tzinfo=dt.timezone.utc).timestamp()) * 10**6


def test_daily(silver):
    rows = {(r.video_id, str(r.comment_date)): r for r in D.daily_video_stats(silver).collect()}
    got = {k: (r.total_comments, r.avg_likes, r.avg_length, r.url_count) for k, r in rows.items()}
    assert got == {
        ("vA", "2026-01-03"): (2, Dec("2.50"), Dec("5.50"), 1),
        ("vA", "2026-01-04"): (1, Dec("2.00"), Dec("2.00"), 0),
        ("vB", "2027-01-01"): (1, None, Dec("3.00"), 0),
    }
    sentiment = D.daily_sentiment(silver).agg(F.sum("positive_count"), F.sum("negative_count"),
                                              F.sum("neutral_count")).first()
    assert tuple(sentiment) == (2, 1, 1)


def test_reports(gold, silver):
    frame = star.denormalize_star(gold, silver.select("comment_id", "text_cleaned"))
    assert frame.count() == 4
    tiles = reports.report_tiles(frame).first()
    assert (tiles.total_comments, str(tiles.positive_pct), str(tiles.negative_pct)) == (4, "50.0", "25.0")
    assert (tiles.dominant_emotion, tiles.dominant_label) == ("anger", "Anger")
    bins = sorted(r.bin for r in reports.confidence_histogram(frame).collect())
    assert bins == [10, 12, 15, 19]
    high = reports.high_confidence(frame).collect()
    assert [r.comment_id for r in high] == ["c1"]
    labels = {r.emotion: (r.label, r.share_text) for r in reports.display_labels(frame).collect()}
    assert labels["joy"] == ("Joy", "25.0%")
    joined = star.denormalize_star(gold, silver.select("comment_id", "text_cleaned"), time_from_key=False)
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, frame.collect()))


def test_empty_frame_reports(spark, gold):
    empty = star.denormalize_star(gold, gold["fact_sentiment"].select("comment_id").withColumn(
        "text_cleaned", F.lit("x"))).where(F.lit(False))
    tiles = reports.report_tiles(empty).first()
    assert (tiles.total_comments, tiles.positive_pct, tiles.dominant_emotion, tiles.dominant_label) == (
        0, None, "N/A", "N/a")


def test_upsert(spark, silver, tmp_path):
    path = str(tmp_path / "daily")
    old = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame(
        [("vA", dt.date(2026, 1, 3), 9, Dec(1), Dec(1), 0, old), ("vZ", dt.date(2026, 1, 3), 1, Dec(1), Dec(1), 1, old)],
        "video_id string, comment_date date, total_comments long, avg_likes decimal(18,2), "
        "avg_length decimal(18,2), url_count long, created_at timestamp")
    DP.write_by_date(stored, path)
    report = DP.upsert_daily(spark, silver, path, AS_OF)
    table = {(r.video_id, str(r.comment_date)): r for r in DP.read_daily(spark, path).collect()}
    assert len(table) == 4 and report.counts["daily_output"] == 4
    assert table[("vA", "2026-01-03")].total_comments == 2
    assert table[("vZ", "2026-01-03")].total_comments == 1
    again = DP.upsert_daily(spark, silver, path, AS_OF)
    assert again.counts["daily_output"] == 4
    assert sorted(map(tuple, DP.read_daily(spark, path).collect())) == sorted(map(tuple, table.values()))
    with pytest.raises(DP.DailyKeyClash):
        DP.append_daily(spark, D.daily_video_stats(silver), path, AS_OF)
