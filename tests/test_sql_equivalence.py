"""Each job against SQL stating the same result, run by DuckDB over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from commentlens import jobs
from commentlens.functions import text, times
from commentlens.operators import daily, dedup, feeds, history, moments, reports, star
from commentlens.plans import silver
from commentlens.sources import log, pages

TABLES = ["comment_log", "bronze_comments", "thread_pages", "search_pages", "emotion_scores", "daily_stats_stored"]

CHECKS = {
    "log_scan": log.LOG_SCAN_SQL,
    "fill_defaults": text.FILL_DEFAULTS_SQL,
    "has_url": text.HAS_URL_SQL,
    "strip_tags": text.STRIP_TAGS_SQL,
    "strip_urls": text.STRIP_URLS_SQL,
    "strip_mentions": text.STRIP_MENTIONS_SQL,
    "squash_whitespace": text.SQUASH_WHITESPACE_SQL,
    "parse_timestamps": times.PARSE_TIMESTAMPS_SQL,
    "format_fetched_at": times.FORMAT_FETCHED_AT_SQL,
    "dedup_comments": dedup.DEDUP_COMMENTS_SQL,
    "attach_scores": silver.ATTACH_SCORES_SQL,
    "sentiment_label": silver.SENTIMENT_LABEL_SQL,
    "sentiment_score": silver.SENTIMENT_SCORE_SQL,
    "rounded_mean": daily.ROUNDED_MEAN_SQL,
    "comment_date": star.COMMENT_DATE_SQL,
    "calendar_parts": star.CALENDAR_PARTS_SQL,
    "is_weekend": star.IS_WEEKEND_SQL,
    "lookup_time_key": star.LOOKUP_TIME_KEY_SQL,
    "dim_time": star.DIM_TIME_SQL,
    "dim_video": star.DIM_VIDEO_SQL,
    "dim_author": star.DIM_AUTHOR_SQL,
    "total_comments": reports.TOTAL_COMMENTS_SQL,
    "sentiment_share": reports.SENTIMENT_SHARE_SQL,
    "dominant_emotion": reports.DOMINANT_EMOTION_SQL,
    "emotion_distribution": reports.EMOTION_DISTRIBUTION_SQL,
    "sentiment_by_hour": reports.SENTIMENT_BY_HOUR_SQL,
    "emotion_by_video": reports.EMOTION_BY_VIDEO_SQL,
    "confidence_histogram": reports.CONFIDENCE_HISTOGRAM_SQL,
    "confidence_stats": reports.CONFIDENCE_STATS_SQL,
    "flatten_videos": pages.FLATTEN_VIDEOS_SQL,
    "flatten_threads": pages.FLATTEN_THREADS_SQL,
    "recent_videos": feeds.RECENT_VIDEOS_SQL,
    "cap_per_video": feeds.CAP_PER_VIDEO_SQL,
    "dim_video_titles": star.DIM_VIDEO_TITLES_SQL,
    "lookup_video_key": star.LOOKUP_VIDEO_KEY_SQL,
    "lookup_author_key": star.LOOKUP_AUTHOR_KEY_SQL,
    "fact_columns": star.FACT_COLUMNS_SQL,
    "rename_author": star.RENAME_AUTHOR_SQL,
    "surrogate_keys": star.SURROGATE_KEYS_SQL,
    "dimension_order": star.DIMENSION_ORDER_SQL,
    "report_tiles": reports.REPORT_TILES_SQL,
    "display_labels": reports.DISPLAY_LABELS_SQL,
    "tag_language": silver.TAG_LANGUAGE_SQL,
    "log_gaps": log.LOG_GAPS_SQL,
    "title_when_commented": moments.TITLE_WHEN_COMMENTED_SQL,
    "comment_bursts": moments.COMMENT_BURSTS_SQL,
    "collect_comments": feeds.COLLECT_COMMENTS_SQL,
    "report_refresh": reports.REPORT_NUMBERS_SQL,
    "comment_history": history.COMMENT_HISTORY_SQL,
    "channel_sentiment": reports.CHANNEL_SENTIMENT_SQL,
}


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_equivalent_sql(spark, tables, name):
    folder, con = tables
    result = con.execute(CHECKS[name])
    columns = [d[0] for d in result.description]
    expected = rows_of(result.fetchall())
    got = rows_of(getattr(jobs, name)(spark, folder).select(*columns).collect())
    assert len(got) == len(expected)
    assert got == expected
