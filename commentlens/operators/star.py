"""The star schema: time, video and author dimensions and the sentiment fact.

Keys:

* ``time_sk`` is the publication time in microseconds since the epoch, so a
  time lookup is a projection, not a join, and keys agree across builds.
* ``video_sk``, ``author_sk`` and ``sentiment_sk`` are dense from 0 in each
  table's order (videos by id, authors by comment count descending then name,
  facts by comment id; null members last), numbered by ``keys.number_rows``
  without a single-task window.

Key lookups are left equi-joins on the natural value, so a null video or author
gets a dimension row but a null key in the fact.  Dimension sizes are only known
at run time; adaptive execution broadcasts them when they are small and splits
skewed keys (one video can hold a large share of comments) when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.times import calendar_parts, epoch_micros, format_iso_utc
from commentlens.operators.keys import number_rows

# Placeholder title and channel of a video without search results, and its category.
UNKNOWN = "Unknown"
DEFAULT_CATEGORY = "General"

FACT_COLUMNS = ["sentiment_sk", "comment_id", "time_sk", "video_sk", "author_sk", "sentiment_label",
                "sentiment_score", "emotion_label", "confidence", "like_count"]

# Silver columns that the star schema is made of.
SOURCE_COLUMNS = ["comment_id", "published_at", "video_id", "author", "sentiment_label", "sentiment_score",
                  "emotion_label", "emotion_score", "like_count"]


def dim_time(silver: DataFrame) -> DataFrame:
    """One row per distinct non-null publication time with its calendar parts."""
    times = silver.select(F.col("published_at").alias("time_value")).where(F.col("time_value").isNotNull()).distinct()
    parts = calendar_parts("time_value")
    return times.select(epoch_micros("time_value").alias("time_sk"), "time_value",
                        *[col.alias(name) for name, col in parts.items()])


def video_order() -> list:
    return [F.col("video_id").asc_nulls_last()]


def dim_video(silver: DataFrame) -> DataFrame:
    """One row per distinct video id (null included) with placeholder descriptions."""
    videos = silver.select("video_id").distinct()
    return describe_videos(number_rows(videos, video_order(), "video_sk"))


def describe_videos(numbered: DataFrame) -> DataFrame:
    """Rows of the video dimension for numbered video ids."""
    return numbered.select(
        "video_sk", "video_id",
        F.lit(UNKNOWN).alias("title"), F.lit(UNKNOWN).alias("channel"), F.lit(DEFAULT_CATEGORY).alias("category"),
    )


def author_stats(silver: DataFrame) -> DataFrame:
    """Comment count, unrounded mean likes and maximum likes per exact author name."""
    return silver.groupBy("author").agg(
        F.count(F.lit(1)).alias("total_comments"),
        F.avg("like_count").alias("avg_likes"),
        F.max("like_count").alias("max_likes"),
    )


def author_order() -> list:
    return [F.col("author").isNull().asc(), F.col("total_comments").desc(), F.col("author").asc()]


def dim_author(silver: DataFrame) -> DataFrame:
    """Author dimension keyed by comment count descending, then name, null last."""
    numbered = number_rows(author_stats(silver), author_order(), "author_sk")
    return numbered.select("author_sk", F.col("author").alias("author_name"), "total_comments", "avg_likes",
                           "max_likes")


def lookup_time_key(silver: DataFrame) -> DataFrame:
    """Time key of each comment: its publication time in epoch microseconds."""
    return silver.select("comment_id", epoch_micros("published_at").alias("time_sk"))


def lookup_video_key(silver: DataFrame, videos: DataFrame) -> DataFrame:
    """Video key by exact video id; a null id finds no key."""
    return silver.select("comment_id", "video_id").join(videos.select("video_id", "video_sk"), "video_id", "left") \
        .select("comment_id", "video_sk")


def lookup_author_key(silver: DataFrame, authors: DataFrame) -> DataFrame:
    """Author key by exact name; a null author finds no key."""
    keys = authors.select(F.col("author_name").alias("author"), "author_sk")
    return silver.select("comment_id", "author").join(keys, "author", "left").select("comment_id", "author_sk")


def fact_columns(keyed: DataFrame) -> DataFrame:
    """The ten fact columns; the emotion score becomes the confidence."""
    return keyed.select(
        F.col("sentiment_sk").cast("long"), "comment_id", F.col("time_sk").cast("long"),
        F.col("video_sk").cast("long"), F.col("author_sk").cast("long"), "sentiment_label",
        F.col("sentiment_score").cast("double"), "emotion_label",
        F.col("emotion_score").cast("float").alias("confidence"), F.col("like_count").cast("int"),
    )


def build_fact(silver: DataFrame, videos: DataFrame, authors: DataFrame) -> DataFrame:
    """One fact row per silver row, keyed against the given dimensions."""
    numbered = number_rows(silver.select(*SOURCE_COLUMNS), [F.col("comment_id").asc_nulls_last()], "sentiment_sk")
    keyed = (
        numbered.withColumn("time_sk", epoch_micros("published_at"))
        .join(videos.select("video_id", "video_sk"), "video_id", "left")
        .join(authors.select(F.col("author_name").alias("author"), "author_sk"), "author", "left")
    )
    return fact_columns(keyed)


def build_star(silver: DataFrame) -> dict[str, DataFrame]:
    """All four gold tables from one silver frame; dimension keys are fixed once and shared."""
    videos = dim_video(silver)
    authors = dim_author(silver)
    return {
        "dim_time": dim_time(silver),
        "dim_video": videos,
        "dim_author": authors,
        "fact_sentiment": build_fact(silver, videos, authors),
    }


def named_fact(star: dict[str, DataFrame]) -> DataFrame:
    """The fact with the video id and author name that its keys stand for."""
    videos, authors = star["dim_video"].select("video_sk", "video_id"), star["dim_author"].select("author_sk", "author_name")
    named = star["fact_sentiment"].join(videos, "video_sk", "left").join(authors, "author_sk", "left")
    return named.select(*FACT_COLUMNS[:5], "video_id", "author_name", *FACT_COLUMNS[5:])


def dimension_order(silver: DataFrame) -> DataFrame:
    """Rank from 1 of each dimension member in its table's order."""
    times = silver.select(F.col("published_at").alias("time_value")).where(F.col("time_value").isNotNull()).distinct()
    time_ranks = number_rows(times, [F.col("time_value").asc()], "rank", start=1).select(
        F.lit("time").alias("table_name"), format_iso_utc("time_value").alias("natural_value"), "rank")
    video_ranks = number_rows(silver.select("video_id").distinct(), video_order(), "rank", start=1).select(
        F.lit("video").alias("table_name"), F.col("video_id").alias("natural_value"), "rank")
    author_ranks = number_rows(author_stats(silver), author_order(), "rank", start=1).select(
        F.lit("author").alias("table_name"), F.col("author").alias("natural_value"), "rank")
    return time_ranks.unionByName(video_ranks).unionByName(author_ranks)


def surrogate_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Every key assignment of a build, tagged by table, with its natural value."""
    t = star["dim_time"].select(F.lit("time").alias("table_name"), format_iso_utc("time_value").alias("natural_value"),
                                F.col("time_sk").alias("sk"))
    v = star["dim_video"].select(F.lit("video").alias("table_name"), F.col("video_id").alias("natural_value"),
                                 F.col("video_sk").alias("sk"))
    a = star["dim_author"].select(F.lit("author").alias("table_name"), F.col("author_name").alias("natural_value"),
                                  F.col("author_sk").alias("sk"))
    f = star["fact_sentiment"].select(F.lit("fact").alias("table_name"), F.col("comment_id").alias("natural_value"),
                                      F.col("sentiment_sk").alias("sk"))
    return t.unionByName(v).unionByName(a).unionByName(f)


def rename_author(df: DataFrame) -> DataFrame:
    """Report name of the author column: ``author_name`` becomes ``author`` unless ``author`` exists."""
    if "author_name" in df.columns and "author" not in df.columns:
        return df.withColumnRenamed("author_name", "author")
    return df


REPORT_COLUMNS = ["sentiment_sk", "comment_id", "sentiment_label", "sentiment_score", "emotion_label", "confidence",
                  "like_count", "time_value", "hour", "day_of_week", "is_weekend", "video_id", "author",
                  "text_cleaned"]


def attach_text(fact: DataFrame, silver_text: DataFrame) -> DataFrame:
    """Silver's cleaned text for each fact row by comment id."""
    return fact.join(silver_text.select("comment_id", "text_cleaned"), "comment_id", "left")


def denormalize_star(star: dict[str, DataFrame], silver_text: DataFrame | None = None,
                     columns: list[str] | None = None, time_from_key: bool = True) -> DataFrame:
    """The reporting frame: fact rows with their dimension attributes and cleaned text.

    Only the dimensions that ``columns`` needs are joined.  With
    ``time_from_key`` the time attributes are computed from ``time_sk`` (the
    epoch microseconds that key the time dimension), which replaces a
    fact-sized join by a projection; otherwise ``dim_time`` is joined.
    """
    wanted = REPORT_COLUMNS if columns is None else columns
    frame = star["fact_sentiment"]
    time_cols = {"time_value", "hour", "day_of_week", "is_weekend"} & set(wanted)
    if time_cols:
        if time_from_key:
            ts = F.timestamp_micros("time_sk")
            parts = calendar_parts(ts)
            frame = frame.withColumn("time_value", ts)
            for name in ("hour", "day_of_week"):
                frame = frame.withColumn(name, parts[name])
            frame = frame.withColumn("is_weekend", F.when(ts.isNotNull(), parts["is_weekend"]))
        else:
            frame = frame.join(star["dim_time"].select("time_sk", "time_value", "hour", "day_of_week", "is_weekend"),
                               "time_sk", "left")
    if "video_id" in wanted:
        frame = frame.join(star["dim_video"].select("video_sk", "video_id"), "video_sk", "left")
    if "author" in wanted:
        frame = frame.join(rename_author(star["dim_author"].select("author_sk", "author_name")), "author_sk", "left")
    if "text_cleaned" in wanted:
        frame = attach_text(frame, silver_text)
    return frame.select(*wanted)


def report_columns(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of the reporting frame straight from silver: all but ``sentiment_sk``, with no key to look up.

    As in the joined frame, a comment without an id has no text.
    """
    time = F.col("published_at")
    parts = calendar_parts(time)
    derived = {
        "confidence": F.col("emotion_score").cast("float"), "time_value": time, "hour": parts["hour"], "day_of_week": parts["day_of_week"],
        "is_weekend": F.when(time.isNotNull(), parts["is_weekend"]), "text_cleaned": F.when(F.col("comment_id").isNotNull(), F.col("text_cleaned")),
    }
    return silver.select(*[derived.get(c, F.col(c)).alias(c) for c in columns])


def best_video_hits(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """Per video id, the hit of the latest search (then smallest search id, then position)."""
    fetched = searches.select("search_id", F.col("fetched_at").alias("search_fetched_at"))
    ranked = hits.join(fetched, "search_id", "left")
    pick = F.struct(
        F.col("search_fetched_at").isNull().alias("m0"), (-epoch_micros("search_fetched_at")).alias("k0"),
        F.col("search_id").isNull().alias("m1"), F.col("search_id").alias("k1"), F.col("position").alias("k2"),
        F.col("title").alias("title"), F.col("channel").alias("channel"),
    )
    return ranked.groupBy("video_id").agg(F.min(pick).alias("best")).select(
        "video_id", F.col("best.title").alias("hit_title"), F.col("best.channel").alias("hit_channel"))


def dim_video_titles(videos: DataFrame, hits: DataFrame, searches: DataFrame) -> DataFrame:
    """The video dimension with titles and channels from stored search hits."""
    best = best_video_hits(hits, searches)
    return videos.join(best, "video_id", "left").select(
        "video_sk", "video_id",
        F.coalesce("hit_title", F.lit(UNKNOWN)).alias("title"),
        F.coalesce("hit_channel", F.lit(UNKNOWN)).alias("channel"),
        "category",
    )


# Equivalent SQL (DuckDB) over silver's kept and scored columns.
def _star_sql() -> dict[str, str]:
    from commentlens.plans.silver import SCORED_COMMENTS_SQL

    silver = f"({SCORED_COMMENTS_SQL}) silver"
    parts = """hour(published_at) AS hour, dayofweek(published_at) + 1 AS day_of_week,
       coalesce(dayofweek(published_at) IN (0, 6), false) AS is_weekend, month(published_at) AS month,
       year(published_at) AS year, week(published_at) AS week_of_year"""
    return {
        "calendar_parts": f"SELECT comment_id, published_at, {parts} FROM {silver}",
        "is_weekend": f"""SELECT comment_id, published_at,
       coalesce(dayofweek(published_at) IN (0, 6), false) AS is_weekend FROM {silver}""",
        "comment_date": f"SELECT comment_id, published_at, CAST(published_at AS DATE) AS comment_date FROM {silver}",
        "lookup_time_key": f"SELECT comment_id, epoch_us(published_at) AS time_sk FROM {silver}",
        "dim_time": f"""SELECT epoch_us(published_at) AS time_sk, published_at AS time_value, {parts}
FROM (SELECT DISTINCT published_at FROM {silver} WHERE published_at IS NOT NULL) t""",
        "dim_video": f"""SELECT row_number() OVER (ORDER BY video_id ASC NULLS LAST) - 1 AS video_sk, video_id,
       'Unknown' AS title, 'Unknown' AS channel, 'General' AS category
FROM (SELECT DISTINCT video_id FROM {silver}) v""",
        "dim_author": f"""SELECT row_number() OVER (ORDER BY author IS NULL, count(*) DESC, author) - 1 AS author_sk,
       author AS author_name, count(*) AS total_comments, avg(like_count) AS avg_likes,
       max(like_count) AS max_likes
FROM {silver} GROUP BY author""",
    }


STAR_SQL = _star_sql()
DIM_VIDEO_SQL = STAR_SQL["dim_video"]
DIM_AUTHOR_SQL = STAR_SQL["dim_author"]
DIM_TIME_SQL = STAR_SQL["dim_time"]
CALENDAR_PARTS_SQL = STAR_SQL["calendar_parts"]
IS_WEEKEND_SQL = STAR_SQL["is_weekend"]
COMMENT_DATE_SQL = STAR_SQL["comment_date"]
LOOKUP_TIME_KEY_SQL = STAR_SQL["lookup_time_key"]


# Equivalent SQL (DuckDB): the video dimension with the title and channel of each video's best hit.
def _dim_video_titles_sql() -> str:
    from commentlens.sources.pages import FLATTEN_VIDEOS_SQL

    return f"""
SELECT d.video_sk, d.video_id, coalesce(b.title, 'Unknown') AS title, coalesce(b.channel, 'Unknown') AS channel,
       d.category
FROM ({DIM_VIDEO_SQL}) d
LEFT JOIN (SELECT video_id, title, channel FROM (
             SELECT h.video_id, h.title, h.channel, row_number() OVER (
               PARTITION BY h.video_id ORDER BY s.fetched_at DESC NULLS LAST, h.search_id, h.position) AS pick
             FROM ({FLATTEN_VIDEOS_SQL}) h LEFT JOIN search_pages s ON s.search_id = h.search_id) ranked
           WHERE pick = 1) b ON b.video_id = d.video_id
"""


DIM_VIDEO_TITLES_SQL = _dim_video_titles_sql()


# Equivalent SQL (DuckDB) of the key lookups, the fact and the key tables.
def _key_sql() -> dict[str, str]:
    from commentlens.plans.silver import SCORED_COMMENTS_SQL

    silver = f"({SCORED_COMMENTS_SQL}) silver"
    micros = "((epoch_us(t) % 1000000) + 1000000) % 1000000"
    iso = (f"strftime(t, '%Y-%m-%dT%H:%M:%S') || CASE WHEN {micros} <> 0 "
           f"THEN '.' || lpad(CAST({micros} AS VARCHAR), 6, '0') ELSE '' END || 'Z'")
    fact = f"""SELECT row_number() OVER (ORDER BY s.comment_id) - 1 AS sentiment_sk, s.comment_id,
       epoch_us(s.published_at) AS time_sk, v.video_sk, a.author_sk, s.sentiment_label,
       CASE s.sentiment_label WHEN 'positive' THEN CAST(s.emotion_score AS DOUBLE)
            WHEN 'negative' THEN -CAST(s.emotion_score AS DOUBLE) ELSE 0.0 END AS sentiment_score,
       s.emotion_label, s.emotion_score AS confidence, s.like_count
FROM {silver.replace(') silver', ') s')}
LEFT JOIN ({DIM_VIDEO_SQL}) v ON v.video_id = s.video_id
LEFT JOIN ({DIM_AUTHOR_SQL}) a ON a.author_name = s.author"""
    times = f"SELECT DISTINCT published_at AS t FROM {silver} WHERE published_at IS NOT NULL"
    return {
        "lookup_video_key": f"""SELECT s.comment_id, v.video_sk FROM {silver.replace(') silver', ') s')}
LEFT JOIN ({DIM_VIDEO_SQL}) v ON v.video_id = s.video_id""",
        "lookup_author_key": f"""SELECT s.comment_id, a.author_sk FROM {silver.replace(') silver', ') s')}
LEFT JOIN ({DIM_AUTHOR_SQL}) a ON a.author_name = s.author""",
        "fact_columns": fact,
        "rename_author": f"SELECT author_sk, author_name AS author FROM ({DIM_AUTHOR_SQL}) a",
        "surrogate_keys": f"""SELECT 'time' AS table_name, {iso} AS natural_value, epoch_us(t) AS sk FROM ({times}) t
UNION ALL SELECT 'video', video_id, video_sk FROM ({DIM_VIDEO_SQL}) v
UNION ALL SELECT 'author', author_name, author_sk FROM ({DIM_AUTHOR_SQL}) a
UNION ALL SELECT 'fact', comment_id, sentiment_sk FROM ({fact}) f""",
        "dimension_order": f"""SELECT 'time' AS table_name, {iso} AS natural_value,
       row_number() OVER (ORDER BY t) AS rank FROM ({times}) t
UNION ALL SELECT 'video', video_id, video_sk + 1 FROM ({DIM_VIDEO_SQL}) v
UNION ALL SELECT 'author', author_name, author_sk + 1 FROM ({DIM_AUTHOR_SQL}) a""",
    }


KEY_SQL = _key_sql()
LOOKUP_VIDEO_KEY_SQL = KEY_SQL["lookup_video_key"]
LOOKUP_AUTHOR_KEY_SQL = KEY_SQL["lookup_author_key"]
FACT_COLUMNS_SQL = KEY_SQL["fact_columns"]
RENAME_AUTHOR_SQL = KEY_SQL["rename_author"]
SURROGATE_KEYS_SQL = KEY_SQL["surrogate_keys"]
DIMENSION_ORDER_SQL = KEY_SQL["dimension_order"]
