"""Stored API response pages: comment threads and video searches.

Pages are kept as JSON text, one row per fetched page.  Flattening them is a
``from_json`` plus an outer ``posexplode``; error bodies, anything but one JSON
object, and empty item lists give no rows.  The outer form, filtered on the position
afterwards, keeps Spark from inferring a filter on the item list and pushing
it under the parse, which would parse every body twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.json import parse_objects
from commentlens.schemas import SEARCH_PAGE_BODY, THREAD_PAGE_BODY


def flatten_threads(pages: DataFrame) -> DataFrame:
    """One row per top-level comment of each stored comment-thread page.

    A page stored twice yields its comments twice.  A missing or null like
    count becomes 0; the text stays as the API escaped it.
    """
    parsed = parse_objects(pages, F.col("body"), THREAD_PAGE_BODY, "bodies", ["video_id", "page", "fetched_at"])
    snippet = F.col("item.snippet.topLevelComment.snippet")
    return (
        parsed.select("video_id", "page", "fetched_at", F.get("bodies", 0)["items"].alias("items"))
        .select("video_id", "page", "fetched_at", F.posexplode_outer("items").alias("position", "item"))
        .where(F.col("position").isNotNull())
        .select(
            "video_id",
            F.col("page").cast("int").alias("page"),
            "fetched_at",
            F.col("position").cast("int").alias("position"),
            F.col("item.id").alias("comment_id"),
            snippet["authorDisplayName"].alias("author"),
            snippet["textDisplay"].alias("text"),
            snippet["publishedAt"].alias("published_at"),
            F.coalesce(snippet["likeCount"], F.lit(0)).alias("like_count"),
        )
    )


def flatten_videos(searches: DataFrame) -> DataFrame:
    """One row per video hit of each stored search page; channel and playlist hits are skipped."""
    parsed = parse_objects(searches, F.col("body"), SEARCH_PAGE_BODY, "bodies", ["search_id"])
    return (
        parsed.select("search_id", F.get("bodies", 0)["items"].alias("items"))
        .select("search_id", F.posexplode_outer("items").alias("position", "item"))
        .where(F.col("position").isNotNull() & F.col("item.id.videoId").isNotNull())
        .select(
            "search_id",
            F.col("position").cast("int").alias("position"),
            F.col("item.id.videoId").alias("video_id"),
            F.col("item.snippet.title").alias("title"),
            F.col("item.snippet.channelTitle").alias("channel"),
            F.col("item.snippet.publishedAt").alias("published_at"),
        )
    )


# Equivalent SQL (DuckDB) of the flattening: bodies that are not valid JSON,
# or have no item array, give no rows; like counts that are not 32-bit JSON
# integers count as missing.
def _item(path: str) -> str:
    return f"json_extract_string(j, '$.items[' || position || ']{path}')"


FLATTEN_VIDEOS_SQL = f"""
WITH pages AS (SELECT search_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM search_pages),
items AS (SELECT search_id, j, unnest(range(CAST(json_array_length(j, '$.items') AS BIGINT))) AS position
          FROM pages WHERE json_type(j, '$.items') = 'ARRAY')
SELECT search_id, CAST(position AS INTEGER) AS position, {_item('.id.videoId')} AS video_id,
       {_item('.snippet.title')} AS title, {_item('.snippet.channelTitle')} AS channel,
       {_item('.snippet.publishedAt')} AS published_at
FROM items WHERE {_item('.id.videoId')} IS NOT NULL
"""

_LIKES = "json_extract(j, '$.items[' || position || '].snippet.topLevelComment.snippet.likeCount')"
FLATTEN_THREADS_SQL = f"""
WITH pages AS (SELECT video_id, page, fetched_at, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
               FROM thread_pages),
items AS (SELECT video_id, page, fetched_at, j,
                 unnest(range(CAST(json_array_length(j, '$.items') AS BIGINT))) AS position
          FROM pages WHERE json_type(j, '$.items') = 'ARRAY')
SELECT video_id, page, timezone('UTC', fetched_at) AS fetched_at, CAST(position AS INTEGER) AS position,
       {_item('.id')} AS comment_id,
       {_item('.snippet.topLevelComment.snippet.authorDisplayName')} AS author,
       {_item('.snippet.topLevelComment.snippet.textDisplay')} AS text,
       {_item('.snippet.topLevelComment.snippet.publishedAt')} AS published_at,
       coalesce(CASE WHEN json_type({_LIKES}) IN ('UBIGINT', 'BIGINT')
                     THEN TRY_CAST(CAST({_LIKES} AS VARCHAR) AS INTEGER) END, 0) AS like_count
FROM items
"""
