"""Laws that tie the stages together, checked over the small tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from commentlens import jobs
from commentlens.operators import star
from commentlens.plans.silver import build_silver
from commentlens.schemas import SILVER
from commentlens.sources import tables as TB
from commentlens.sources.log import decode_messages

AS_OF = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def multiset(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_silver_laws(spark, small):
    silver = jobs.silver_build(spark, small)
    bronze_ids = jobs.parquet_scan(spark, small).select("comment_id").distinct().count()
    assert silver.count() == bronze_ids == silver.select("comment_id").distinct().count()
    assert silver.schema == SILVER
    assert silver.where(F.col("text_length") != F.length("text_cleaned")).count() == 0


def test_incremental_equals_rebuild(spark, small):
    full = jobs.silver_build(spark, small)
    merged = jobs.silver_incremental(spark, small)
    assert multiset(merged, ["processed_at"]) == multiset(full, ["processed_at"])


def test_gold_laws(spark, small):
    fact = jobs.gold_build(spark, small)
    silver = jobs.silver_build(spark, small)
    assert fact.count() == silver.count()
    assert sorted(r.sentiment_sk for r in fact.collect()) == list(range(silver.count()))
    videos = jobs.dim_video(spark, small)
    assert fact.join(videos, "video_sk", "left_anti").where("video_sk is not null").count() == 0
    keys = jobs.surrogate_keys(spark, small)
    assert keys.groupBy("table_name", "sk").count().where("count > 1").count() == 0
    order = jobs.dimension_order(spark, small)
    for row in order.groupBy("table_name").agg(F.count("*").alias("n"), F.max("rank").alias("top"),
                                                F.countDistinct("rank").alias("d")).collect():
        assert row.n == row.top == row.d


def test_daily_laws(spark, small):
    silver_rows = jobs.silver_build(spark, small).count()
    stats = jobs.daily_video_stats(spark, small)
    assert stats.agg(F.sum("total_comments")).first()[0] == silver_rows
    assert stats.where("url_count > total_comments").count() == 0
    sentiment = jobs.daily_sentiment(spark, small)
    assert sentiment.where("positive_count + negative_count + neutral_count != total_comments").count() == 0
    assert multiset(jobs.regroup_daily(spark, small)) == multiset(sentiment)
    positions = sorted(r.position for r in jobs.sort_daily(spark, small).collect())
    assert positions == list(range(1, stats.count() + 1))


def test_upsert_laws(spark, small):
    stored = TB.read_table(spark, small, "daily_stats_stored")
    result = jobs.daily_upsert(spark, small)
    new_keys = jobs.daily_video_stats(spark, small).where("video_id is not null and comment_date is not null") \
        .select("video_id", "comment_date")
    keys = stored.select("video_id", "comment_date").union(new_keys).distinct()
    assert result.count() == keys.count() == result.select("video_id", "comment_date").distinct().count()
    latest = jobs.latest_daily(spark, small).collect()
    top = result.orderBy(F.col("comment_date").desc(), "video_id").limit(5).collect()
    assert [(r.video_id, r.comment_date) for r in latest] == [(r.video_id, r.comment_date) for r in top]


def test_log_to_daily_law(spark, small):
    total = jobs.log_to_daily(spark, small).agg(F.sum("total_comments")).first()[0]
    ids = jobs.drop_missing_ids(spark, small).select("comment_id").distinct().count()
    assert total == ids


def test_threads_round_trip(spark, small):
    flat = jobs.flatten_threads(spark, small)
    messages = jobs.encode_messages(spark, small)
    assert messages.count() == flat.count()
    decoded = decode_messages(messages.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)), keep=())
    expected = flat.select("comment_id", "video_id", "author", "text", "published_at", "like_count")
    assert multiset(decoded.drop("fetched_at")) == multiset(expected)
    assert multiset(jobs.threads_to_bronze(spark, small), ["processed_at"]) == multiset(decoded)
    assert multiset(jobs.thread_stream(spark, small)) == multiset(decoded)


def test_caps(spark, small):
    capped = jobs.cap_per_video(spark, small)
    assert capped.groupBy("video_id").count().where("count > 100").count() == 0
    ranks = capped.groupBy("video_id").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert ranks.where("m != n").count() == 0
    recent = jobs.recent_videos(spark, small)
    assert recent.where(F.col("published_ts") < F.lit("2026-01-01").cast("timestamp")).count() == 0
    assert recent.groupBy("search_id").count().where("count > 5").count() == 0
