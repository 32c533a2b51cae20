"""One row per comment id out of repeated fetches.

The kept row is the latest fetch, then the one with most likes, then the
smallest video id, author, text, publication text and bronze stamp (nulls last
at every step).  The choice is a ``min`` over a struct whose field order is the
preference order, so it is a plain hash-partitioned aggregation with a
map-side partial step: a comment fetched millions of times (or an empty id
shared by many rows) is reduced in every map task before the shuffle, and the
result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions.times import epoch_micros, parse_timestamp

#: What decides between fetches of a comment at the same time with as many likes.
TIES = ["video_id", "author", "text", "published_at", "processed_at", "fetched_at"]


def keep_preferred(rows: DataFrame, ties: list[str]) -> DataFrame:
    """One row per comment id: the latest ``fetched_micros``, then most likes, then the smallest ``ties`` in turn.

    Nulls come last at every step.  The columns compared are read back from the
    compared struct, so each is shuffled once.  ``fetched_micros`` is dropped.
    """
    order = {"_fetched": -F.col("fetched_micros"), "_likes": -F.col("like_count").cast("long"), **{c: F.col(c) for c in ties}}
    compared = [field for name, c in order.items() for field in (c.isNull().alias(f"_no_{name}"), c.alias(name))]
    names = [c for c in rows.columns if c not in ("comment_id", "fetched_micros")]
    others = [F.col(c) for c in names if c not in ("like_count", *ties)]
    best = rows.groupBy("comment_id").agg(F.min(F.struct(*compared, *others)).alias("best"))
    likes = (-F.col("best._likes")).cast(rows.schema["like_count"].dataType)
    return best.select("comment_id", *[(likes if c == "like_count" else F.col("best")[c]).alias(c) for c in names])


def dedup_comments(bronze: DataFrame) -> DataFrame:
    """Keep the preferred bronze row per exact comment id; columns unchanged."""
    ranked = bronze.withColumn("fetched_micros", epoch_micros(parse_timestamp(F.col("fetched_at"))))
    kept = keep_preferred(ranked, TIES)
    return kept.select("comment_id", *[c for c in bronze.columns if c != "comment_id"])


# Equivalent SQL (DuckDB): the kept fetch per comment id, by a window in
# preference order.
def _kept_comments_sql() -> str:
    from commentlens.functions.times import sql_parse_timestamp

    return f"""
SELECT comment_id, video_id, author, text, published_at, like_count, fetched_at,
       timezone('UTC', processed_at) AS processed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY comment_id
    ORDER BY {sql_parse_timestamp('fetched_at')} DESC NULLS LAST, like_count DESC NULLS LAST,
             video_id ASC NULLS LAST, author ASC NULLS LAST, text ASC NULLS LAST,
             published_at ASC NULLS LAST, processed_at ASC NULLS LAST, fetched_at ASC NULLS LAST) AS pick
  FROM bronze_comments) ranked
WHERE pick = 1
"""


DEDUP_COMMENTS_SQL = _kept_comments_sql()
