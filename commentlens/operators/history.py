"""Versions of comments over time: what each said, by whom and with how many likes, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions.times import epoch_micros, parse_timestamp
from commentlens.operators.dedup import TIES, keep_preferred
from commentlens.session import materialize

DAY = 86_400_000_000  # in microseconds
VALUES = ["author", "text", "like_count"]


def comment_history(bronze: DataFrame, length: int = DAY) -> DataFrame:
    """One row per version of a comment, from fetches of it in order of time.

    Neighbouring fetches with the same author, text and likes are one version.
    ``valid_from`` is its first fetch, ``valid_to`` the next version's (null for
    the last); values that come back start a new version.  Rows without an id or
    a readable fetch time are left out; of those fetched at the same time the preferred one counts.

    An id with a large share of all fetches is cut into slices of ``length``
    microseconds, which learn from one row per slice what came before and after them.
    """
    fetched = bronze.withColumn("fetched_micros", epoch_micros(parse_timestamp(F.col("fetched_at"))))
    fetched = fetched.where("comment_id is not null and fetched_micros is not null")
    # One row for each comment and fetch time.
    kept = keep_preferred(fetched.withColumn("comment_id", F.struct("comment_id", "fetched_micros")), TIES)
    states = kept.select("comment_id.comment_id", F.col("comment_id.fetched_micros").alias("at"), F.struct(*VALUES).alias("value"))
    states = states.withColumn("slice", F.floor(F.col("at") / length))

    slice_rows = Window.partitionBy("comment_id", "slice").orderBy("at")
    slices = Window.partitionBy("comment_id").orderBy("slice")
    ends = states.groupBy("comment_id", "slice").agg(F.max_by("value", "at").alias("last"))
    before = ends.select("comment_id", "slice", F.lag("last").over(slices).alias("before"))
    seen = states.join(before, ["comment_id", "slice"]).withColumn("earlier", F.coalesce(F.lag("value").over(slice_rows), "before"))
    versions = materialize(seen.where(~F.col("value").eqNullSafe(F.col("earlier"))).select(*states.columns))

    counts = versions.groupBy("comment_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    around = counts.select(
        "comment_id", "slice", F.coalesce(F.sum("n").over(slices.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("so_far"),
        F.lead("first").over(slices).alias("next"))
    until = F.coalesce(F.lead("at").over(slice_rows), "next")
    return versions.join(around, ["comment_id", "slice"]).select(
        "comment_id", (F.row_number().over(slice_rows) + F.col("so_far")).cast("int").alias("version"), "value.*",
        F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros(until).alias("valid_to"))


# Equivalent SQL (DuckDB): every fetch beside the one before it.
def _comment_history_sql() -> str:
    from commentlens.functions.times import sql_parse_timestamp

    return f"""
WITH fetches AS (
  SELECT *, row_number() OVER (
    PARTITION BY comment_id, moment ORDER BY like_count DESC NULLS LAST, video_id ASC NULLS LAST, author ASC NULLS LAST, text ASC NULLS LAST,
      published_at ASC NULLS LAST, processed_at ASC NULLS LAST, fetched_at ASC NULLS LAST) AS pick
  FROM (SELECT *, {sql_parse_timestamp('fetched_at')} AS moment FROM bronze_comments) b WHERE moment IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER by_time = 1 OR author IS DISTINCT FROM lag(author) OVER by_time OR text IS DISTINCT FROM lag(text) OVER by_time
         OR like_count IS DISTINCT FROM lag(like_count) OVER by_time AS changed
  FROM fetches WHERE pick = 1 WINDOW by_time AS (PARTITION BY comment_id ORDER BY moment))
SELECT comment_id, row_number() OVER by_time AS version, author, text, like_count, moment AS valid_from, lead(moment) OVER by_time AS valid_to
FROM compared WHERE changed WINDOW by_time AS (PARTITION BY comment_id ORDER BY moment)
"""


COMMENT_HISTORY_SQL = _comment_history_sql()
