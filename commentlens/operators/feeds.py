"""Operators over the comment feed: page selection, caps, recent videos, log audit.

Per-group "first N" selections use ``row_number() <= N``.  Spark plans these
with a partial group limit before the shuffle, so a video with a huge number of
pages sends at most N rows per map task to the final ranking.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.times import epoch_micros, format_iso_utc, parse_timestamp
from commentlens.schemas import MESSAGE_FIELDS
from commentlens.sources.log import decode_messages, encode_message
from commentlens.sources.pages import flatten_threads

# Messages at the start of the log among which an audit first looks for readable ones.
AUDIT_ROWS = 1000
# Default earliest publication time of a "recent" video.
DEFAULT_CUTOFF = "2026-01-01T00:00:00Z"


def latest_page_copies(pages: DataFrame) -> DataFrame:
    """One stored copy per (video, page): the latest fetch, then the smallest body."""
    pick = F.struct(
        F.col("fetched_at").isNull().alias("m0"), (-epoch_micros("fetched_at")).alias("k0"),
        F.col("body").isNull().alias("m1"), F.col("body").alias("body"), F.col("fetched_at").alias("fetched_at"),
    )
    return pages.groupBy("video_id", "page").agg(F.min(pick).alias("best")).select(
        "video_id", "page", F.col("best.fetched_at").alias("fetched_at"), F.col("best.body").alias("body"))


def cap_per_video(pages: DataFrame, max_results: int = 100) -> DataFrame:
    """The first ``max_results`` comments per video across its pages, by page then position."""
    return first_comments(pages, max_results).drop("fetched_at")


def first_comments(pages: DataFrame, max_results: int) -> DataFrame:
    """The first ``max_results`` comments per video, with the fetch time of their page.

    Raises the session's limit for cutting groups before the shuffle to
    ``max_results`` where it is lower, so a hot video never moves as a whole.
    """
    conf, setting = pages.sparkSession.conf, "spark.sql.optimizer.windowGroupLimitThreshold"
    conf.set(setting, str(max(max_results, int(conf.get(setting)))))
    comments = flatten_threads(latest_page_copies(pages))
    order = Window.partitionBy("video_id").orderBy(F.col("page").asc(), F.col("position").asc())
    ranked = comments.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_results)
    return ranked.select("video_id", F.col("rank").cast("int"), "page", "position", "comment_id", "author", "text",
                         "published_at", "like_count", "fetched_at")


def recent_videos(hits: DataFrame, cutoff: str | _dt.datetime = DEFAULT_CUTOFF, max_results: int = 5) -> DataFrame:
    """Per search, the first ``max_results`` hits published at or after ``cutoff``, in result order."""
    if isinstance(cutoff, _dt.datetime):
        cutoff = cutoff.isoformat()
    published = parse_timestamp(F.col("published_at"))
    limit = parse_timestamp(F.lit(cutoff))
    kept = hits.withColumn("published_ts", published).where(F.col("published_ts") >= limit)
    order = Window.partitionBy("search_id").orderBy(F.col("position").asc())
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= max_results)
    return ranked.select("search_id", F.col("rank").cast("int"), "position", "video_id", "title", "channel",
                         "published_ts")


# Hits of one video that are paired with its comments in one task.
HITS_TOGETHER = 500


def collect_comments(hits: DataFrame, pages: DataFrame, cutoff: str | _dt.datetime = DEFAULT_CUTOFF, max_videos: int = 5,
                     max_comments: int = 100) -> DataFrame:
    """One collection round: each search's recent videos, each with its first comments.

    A video that is hit several times yields its comments each time.  One that very
    many searches find would make one task write all of that, so its hits are dealt into
    shares of about ``HITS_TOGETHER``, and every share gets the video's few comments.
    """
    found = recent_videos(hits, cutoff, max_videos).select("search_id", F.col("rank").alias("video_rank"), "video_id")
    shares = found.groupBy("video_id").agg(F.ceil(F.count(F.lit(1)) / HITS_TOGETHER).alias("shares"))
    wanted = pages.join(shares.select("video_id"), "video_id", "left_semi")
    comments = first_comments(wanted, max_comments).withColumnRenamed("rank", "comment_rank").join(shares, "video_id")
    dealt = found.join(shares, "video_id").withColumn("share", F.pmod(F.xxhash64("search_id", "video_rank"), F.col("shares"))).drop("shares")
    copies = comments.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).drop("shares")
    return dealt.join(copies, ["video_id", "share"]).select(
        "search_id", "video_rank", "comment_rank", "comment_id", "video_id", "author", "text", "published_at", "like_count",
        format_iso_utc("fetched_at").alias("fetched_at"))


def log_runs(log: DataFrame, together: int = 1_000_000) -> DataFrame:
    """Unbroken runs of offsets per partition, and how many offsets are missing before each.

    Runs are found among ``together`` neighbouring offsets at a time, so a long
    partition is many tasks; the pieces are then joined where they touch.  Copies of a message count once.
    """
    near = Window.partitionBy("partition", F.floor(F.col("offset") / together)).orderBy("offset")
    pieces = (log.select("partition", "offset", "timestamp", (F.col("offset") - F.dense_rank().over(near)).alias("run"),
                         F.floor(F.col("offset") / together).alias("part"))
              .groupBy("partition", "part", "run")
              .agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.min_by("timestamp", "offset").alias("first_time"),
                   F.max_by("timestamp", "offset").alias("last_time")))
    order = Window.partitionBy("partition").orderBy("low")
    missing = F.coalesce(F.col("low") - F.lag("high").over(order) - 1, F.lit(-1))
    runs = pieces.withColumn("missing", missing).withColumn("run", F.sum((F.col("missing") != 0).cast("int")).over(order))
    return runs.groupBy("partition", "run").agg(
        F.min("low").alias("first_offset"), F.max("high").alias("last_offset"),
        F.greatest(F.min_by("missing", "low"), F.lit(0)).cast("long").alias("missing_before"),
        F.min_by("first_time", "low").alias("first_time"), F.max_by("last_time", "low").alias("last_time"),
    ).select("partition", "first_offset", "last_offset", (F.col("last_offset") - F.col("first_offset") + 1).alias("messages"),
             "missing_before", "first_time", "last_time")


def thread_messages(pages: DataFrame) -> DataFrame:
    """The feed's messages for stored thread pages: one JSON value per comment.

    ``fetched_at`` is the page's fetch time as ISO-8601 UTC text.
    """
    comments = flatten_threads(pages).withColumn("fetched_at", format_iso_utc("fetched_at"))
    return comments.select("comment_id", encode_message({c: F.col(c) for c in MESSAGE_FIELDS}).alias("value"))


def log_start(log: DataFrame, rows: int) -> DataFrame:
    """The first ``rows`` messages by partition and offset, as a filter that the scan can skip data by."""
    place = ["partition", "offset"]
    end = log.select(*place).orderBy(*place).offset(rows).limit(1).first()
    if end is None or None in end:
        return log
    before = (F.col("partition") < end[0]) | ((F.col("partition") == end[0]) & (F.col("offset") < end[1]))
    return log.where(before | F.col("partition").isNull() | F.col("offset").isNull())


def log_audit(log: DataFrame, preview_rows: int = 3, preview_chars: int = 60) -> DataFrame:
    """Message count of the log and a preview of its first decodable messages.

    Preview: author, ': ', the first ``preview_chars`` characters of the text and
    '...'; a missing author or text shows as 'None'.  Only the start of the log is
    decoded, unless it holds too few readable messages.
    """
    total = log.agg(F.count(F.lit(1))).scalar()
    start = decode_messages(log_start(log, AUDIT_ROWS))
    if start.limit(preview_rows).count() < preview_rows:
        start = decode_messages(log)
    first = start.orderBy("partition", "offset").limit(preview_rows)
    order = Window.orderBy("partition", "offset")
    preview = F.concat(
        F.coalesce(F.col("author"), F.lit("None")), F.lit(": "),
        F.coalesce(F.substring("text", 1, preview_chars), F.lit("None")), F.lit("..."),
    )
    return first.select(F.row_number().over(order).cast("int").alias("rank"), "partition", "offset",
                        preview.alias("preview"), total.alias("total_messages"))


# Equivalent SQL (DuckDB): per search, the first five hits published from 2026 on.
def _recent_videos_sql() -> str:
    from commentlens.functions.times import sql_parse_timestamp
    from commentlens.sources.pages import FLATTEN_VIDEOS_SQL

    return f"""
SELECT search_id, CAST(rank AS INTEGER) AS rank, position, video_id, title, channel, published_ts
FROM (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY position) AS rank
      FROM (SELECT *, {sql_parse_timestamp('published_at')} AS published_ts FROM ({FLATTEN_VIDEOS_SQL}) hits) parsed
      WHERE published_ts >= TIMESTAMP '2026-01-01 00:00:00') ranked
WHERE rank <= 5
"""


RECENT_VIDEOS_SQL = _recent_videos_sql()


# Equivalent SQL (DuckDB): latest copy of each page, then the first 100 comments per video.
def _cap_per_video_sql() -> str:
    from commentlens.sources.pages import FLATTEN_THREADS_SQL

    latest = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, page
                                ORDER BY fetched_at DESC NULLS LAST, body NULLS LAST) AS copy
                               FROM thread_pages) c WHERE copy = 1)"""
    flat = FLATTEN_THREADS_SQL.replace("FROM thread_pages", f"FROM {latest} thread_pages")
    return f"""
SELECT video_id, CAST(rank AS INTEGER) AS rank, page, position, comment_id, author, text, published_at, like_count
FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY page, position) AS rank FROM ({flat}) f) ranked
WHERE rank <= 100
"""


CAP_PER_VIDEO_SQL = _cap_per_video_sql()


# Equivalent SQL (DuckDB): every recent hit with the first comments of its video.
def _collect_comments_sql() -> str:
    fetched = """strftime(p.fetched, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(p.fetched) % 1000000 <> 0
               THEN '.' || lpad(CAST(epoch_us(p.fetched) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z'"""
    return f"""
SELECT v.search_id, v.rank AS video_rank, c.rank AS comment_rank, c.comment_id, c.video_id, c.author, c.text,
       c.published_at, c.like_count, {fetched} AS fetched_at
FROM ({RECENT_VIDEOS_SQL}) v JOIN ({CAP_PER_VIDEO_SQL}) c ON c.video_id = v.video_id
JOIN (SELECT video_id, page, max(timezone('UTC', fetched_at)) AS fetched FROM thread_pages GROUP BY video_id, page) p
  ON p.video_id = c.video_id AND p.page = c.page
"""


COLLECT_COMMENTS_SQL = _collect_comments_sql()
