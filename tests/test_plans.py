"""Checks on physical plans, and results that must not depend on partitioning."""

from pyspark.sql import functions as F

from commentlens import jobs
from commentlens.operators.scoring import lexicon_model
from commentlens.plans.silver import build_silver


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_no_row_python(spark, small):
    plan = plan_of(jobs.silver_columns(spark, small))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "Window" not in plan


def test_model_called_once_in_silver(spark, small):
    bronze = jobs.parquet_scan(spark, small)
    plan = plan_of(build_silver(bronze, model=lexicon_model))
    assert plan.count("ArrowEvalPython") == 2
    assert plan.count("score(") == 1


def test_dedup_reduces_before_shuffle(spark, small):
    plan = plan_of(jobs.dedup_comments(spark, small))
    assert "partial_min" in plan


def test_cap_limits_before_shuffle(spark, small):
    plan = plan_of(jobs.cap_per_video(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_prunes_columns(spark, small):
    plan = jobs.has_url(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<comment_id:string,text:string>" in plan


def test_gold_ignores_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            fact = jobs.fact_columns(spark, small)
            authors = jobs.dim_author(spark, small)
            results.append((sorted(map(tuple, fact.collect()), key=repr),
                            sorted(map(tuple, authors.collect()), key=repr)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_daily_ignores_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            daily = jobs.daily_sentiment(spark, small).withColumn("avg_likes", F.round("avg_likes", 9)) \
                .withColumn("avg_length", F.round("avg_length", 9))
            results.append(sorted(map(tuple, daily.collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_reports_and_dimensions_clean_no_text(spark, small):
    for job in (jobs.total_comments, jobs.sentiment_share, jobs.emotion_by_video, jobs.dim_video, jobs.dim_author):
        plan = plan_of(job(spark, small))
        assert "EvalPython" not in plan and "lower(" not in plan, job.__name__


def test_text_steps_do_not_shuffle(spark, small):
    assert "Exchange" not in plan_of(jobs.has_url(spark, small))


def test_json_parsed_once(spark, small):
    for job in (jobs.decode_messages, jobs.drop_missing_ids, jobs.flatten_threads, jobs.flatten_videos):
        assert plan_of(job(spark, small)).count("from_json(") == 1, job.__name__
    assert plan_of(jobs.bronze_ingest(spark, small)).count("from_json(") == 0


def test_no_single_partition_over_data(spark, small):
    for job in (jobs.silver_columns, jobs.dedup_comments, jobs.daily_video_stats, jobs.daily_sentiment,
                jobs.cap_per_video, jobs.recent_videos, jobs.log_to_daily, jobs.decode_messages,
                jobs.flatten_threads, jobs.dim_time, jobs.rounded_mean):
        assert "SinglePartition" not in plan_of(job(spark, small)), job.__name__
