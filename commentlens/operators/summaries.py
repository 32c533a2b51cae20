"""Daily summaries of a video's comments that merge into any longer period.

Distinct authors and median likes of a month don't follow from those of its
days, so each day keeps sketches: one of its author names and one of its like
counts.  Merged sketches describe the whole period, however its days are grouped on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.functions.times import comment_date

#: Sizes of the sketches: about 1.6% standard error for authors, and 0.5% of the ranks for likes.
AUTHOR_BITS = 12
LIKES_KEPT = 600
#: Columns of stored summaries, for reading a table that may be empty.
STORED = "video_id string, comment_date date, total_comments bigint, authors binary, likes binary"


def summarize_days(silver: DataFrame) -> DataFrame:
    """One summary per video and UTC day; comments without a video or date are left out."""
    dated = silver.select("video_id", comment_date("published_at").alias("comment_date"), "author", F.col("like_count").cast("long").alias("likes"))
    # The sketch skips empty strings; a sign before each name makes the empty one count.
    name = F.concat(F.lit("="), "author")
    return dated.where("video_id is not null and comment_date is not null").groupBy("video_id", "comment_date").agg(
        F.count(F.lit(1)).alias("total_comments"), F.hll_sketch_agg(name, AUTHOR_BITS).alias("authors"),
        F.kll_sketch_agg_bigint("likes", LIKES_KEPT).alias("likes"))


def merge_summaries(summaries: DataFrame, *by: Column | str) -> DataFrame:
    """Summaries of larger groups; merging merged summaries gives the same as merging all at once, up to the sketches' error."""
    return summaries.groupBy(*by).agg(
        F.sum("total_comments").alias("total_comments"), F.hll_union_agg("authors").alias("authors"),
        F.kll_merge_agg_bigint("likes", LIKES_KEPT).alias("likes"))


def period_reach(summaries: DataFrame, period: Column) -> DataFrame:
    """Comments, distinct authors and median likes per video and period, from summaries alone.

    ``period`` names the period of each row's ``comment_date``.  The median is one
    of the like counts, and null where all are.
    """
    merged = merge_summaries(summaries, "video_id", period)
    likes = F.when(F.kll_sketch_get_n_bigint("likes") > 0, F.kll_sketch_get_quantile_bigint("likes", F.lit(0.5)))
    keys = [c for c in merged.columns if c not in ("total_comments", "authors", "likes")]
    return merged.select(*keys, "total_comments", F.hll_sketch_estimate("authors").alias("authors"), likes.alias("median_likes"))
