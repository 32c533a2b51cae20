"""Daily per-video statistics and their merge into a stored daily table.

Grouping is by ``video_id`` and UTC publication date.  Each aggregate is
partial (map-side) first, so a video holding a large share of comments costs no
more than any other in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.numbers import percent, rounded_mean
from commentlens.functions.times import comment_date
from commentlens.operators.keys import number_rows

KEYS = ["video_id", "comment_date"]
STATS_COLUMNS = ["video_id", "comment_date", "total_comments", "avg_likes", "avg_length", "url_count"]
SENTIMENT_COLUMNS = STATS_COLUMNS + ["positive_count", "negative_count", "neutral_count"]
STORED_COLUMNS = STATS_COLUMNS + ["created_at"]


def _by_video_day(silver: DataFrame):
    return silver.groupBy("video_id", comment_date("published_at").alias("comment_date"))


def daily_video_stats(silver: DataFrame) -> DataFrame:
    """Count, mean likes and mean cleaned length to 2 places, and link count per video and day."""
    return _by_video_day(silver).agg(
        F.count(F.lit(1)).alias("total_comments"),
        rounded_mean("like_count").alias("avg_likes"),
        rounded_mean("text_length").alias("avg_length"),
        F.count_if(F.col("has_url")).alias("url_count"),
    )


def daily_sentiment(silver: DataFrame) -> DataFrame:
    """Daily statistics with unrounded means and per-sentiment counts."""
    label = F.col("sentiment_label")
    return _by_video_day(silver).agg(
        F.count(F.lit(1)).alias("total_comments"),
        F.avg("like_count").alias("avg_likes"),
        F.avg("text_length").alias("avg_length"),
        F.count_if(F.col("has_url")).alias("url_count"),
        F.count_if(label == "positive").alias("positive_count"),
        F.count_if(label == "negative").alias("negative_count"),
        F.count_if(label == "neutral").alias("neutral_count"),
    )


def regroup_daily(daily: DataFrame) -> DataFrame:
    """Regroup daily rows: counts summed, averages averaged without weights."""
    counts = ["total_comments", "url_count", "positive_count", "negative_count", "neutral_count"]
    aggs = {c: F.sum(c).cast("long").alias(c) for c in counts}
    aggs["avg_likes"] = F.avg("avg_likes").alias("avg_likes")
    aggs["avg_length"] = F.avg("avg_length").alias("avg_length")
    return daily.groupBy(*KEYS).agg(*[aggs[c] for c in SENTIMENT_COLUMNS if c not in KEYS])


def case_blind_order() -> list[Column]:
    """Video id ignoring case, then date, then the id in binary order; nulls first."""
    return [F.lower("video_id").asc_nulls_first(), F.col("comment_date").asc_nulls_first(),
            F.col("video_id").asc_nulls_first()]


def sort_daily(daily: DataFrame) -> DataFrame:
    """Daily rows with their position from 1 in case-blind video order, then date."""
    return number_rows(daily, case_blind_order(), "position", start=1)


def as_stored(daily: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Daily rows in the stored table's columns and types."""
    created = F.col("created_at") if created_at is None else created_at
    return daily.select(
        F.col("video_id").cast("string"), F.col("comment_date").cast("date"),
        F.col("total_comments").cast("long"), F.col("avg_likes").cast("decimal(18,2)"),
        F.col("avg_length").cast("decimal(18,2)"), F.col("url_count").cast("long"),
        created.cast("timestamp").alias("created_at"),
    )


def has_key(df: DataFrame) -> Column:
    return F.col("video_id").isNotNull() & F.col("comment_date").isNotNull()


def merge_daily(stored: DataFrame, new: DataFrame, created_at: Column) -> DataFrame:
    """Stored rows without a new row, plus every new row stamped ``created_at``.

    New rows with a null key are left out (the caller counts them).  Matched
    rows are replaced, never summed; nothing is deleted.
    """
    fresh = as_stored(new.where(has_key(new)), created_at)
    kept = as_stored(stored).join(fresh.select(*KEYS), KEYS, "left_anti")
    return kept.unionByName(fresh)


def merge_sentiment(stored: DataFrame, new: DataFrame, created_at: Column) -> DataFrame:
    """As ``merge_daily``, for daily rows with sentiment counts and unrounded means."""
    columns = [*SENTIMENT_COLUMNS, "created_at"]
    fresh = new.where(has_key(new)).withColumn("created_at", created_at).select(*columns)
    return stored.join(fresh.select(*KEYS), KEYS, "left_anti").select(*columns).unionByName(fresh)


def daily_drift(stored: DataFrame, daily: DataFrame) -> DataFrame:
    """Keys at which stored daily rows and those of the comments disagree, with both counts of comments.

    ``status`` is 'missing' (not stored), 'unbacked' (stored without comments) or
    'outdated' (a count or mean differs).  Daily rows with a null key can't be stored and are left out.
    """
    measures = [c for c in STATS_COLUMNS if c not in KEYS]
    sides = [df.select(*KEYS, F.struct(*measures).alias(name)) for df, name in ((stored, "stored"), (daily.where(has_key(daily)), "actual"))]
    differs = F.lit(False)
    for name in measures:
        differs |= ~F.col("stored")[name].eqNullSafe(F.col("actual")[name])
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("actual").isNull(), "unbacked").when(differs, "outdated"))
    return sides[0].join(sides[1], KEYS, "full").withColumn("status", status).where("status is not null").select(
        *KEYS, "status", F.col("stored.total_comments").alias("stored_comments"), F.col("actual.total_comments").alias("actual_comments"))


def sentiment_trend(daily: DataFrame) -> DataFrame:
    """Share of positive and negative comments of each daily row, to 1 place; null for days without comments."""
    share = lambda count: F.when(F.col("total_comments") != 0, percent(count, "total_comments"))
    return daily.select(*KEYS, "total_comments", share("positive_count").alias("positive_pct"), share("negative_count").alias("negative_pct"))


def author_activity(silver: DataFrame) -> DataFrame:
    """Comments per exact author name and UTC day, with the first and last publication time."""
    return silver.groupBy("author", comment_date("published_at").alias("comment_date")).agg(
        F.count(F.lit(1)).alias("total_comments"), F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published"))


def latest_daily(daily: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the latest dates, ties by video id."""
    return daily.orderBy(F.col("comment_date").desc(), F.col("video_id").asc()).limit(n)


# Equivalent SQL (DuckDB): mean likes per video from integer sums, halves away from zero.
def _rounded_mean_sql() -> str:
    from commentlens.plans.silver import SCORED_COMMENTS_SQL

    return f"""
SELECT video_id, n,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100.0 AS DECIMAL(18,2)) END AS mean_likes
FROM (SELECT video_id, count(like_count) AS n, sum(like_count) AS s FROM ({SCORED_COMMENTS_SQL}) silver
      GROUP BY video_id) g
"""


ROUNDED_MEAN_SQL = _rounded_mean_sql()
