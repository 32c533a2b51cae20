"""The words that set a video's comments apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.session import materialize

#: A letter or number, then letters, numbers and combining marks.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}\p{M}]*"


def video_keywords(silver: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` most telling words per video: ``rank``, ``word``, ``comments`` with it, and ``score``.

    The score is the log-likelihood ratio of finding the word in that many of the
    video's comments, against its share in all comments.  Only words more frequent than
    there are listed; ties go by word.  Comments without a video are left out.
    """
    words = F.array_distinct(F.regexp_extract_all(F.coalesce("text_cleaned", F.lit("")), F.lit(WORD), F.lit(0)))
    # A null beside the words of each comment counts the comments themselves in the same pass.
    found = silver.where("video_id is not null").select("video_id", F.explode(F.array_append(words, F.lit(None).cast("string"))).alias("word"))
    counts = materialize(found.groupBy("video_id", "word").agg(F.count(F.lit(1)).alias("comments")))
    sizes = counts.where("word is null").select("video_id", F.col("comments").alias("size"))
    everything = F.lit(sizes.agg(F.sum("size")).first()[0] or 0)
    named = counts.where("word is not null")
    overall = named.groupBy("word").agg(F.sum("comments").alias("overall"))

    a, n, total = F.col("comments"), F.col("size"), F.col("overall")
    expected = n * (total / everything)
    elsewhere = F.when(total > a, (total - a) * F.ln((total - a) / (total - expected))).otherwise(0.0)
    scored = named.join(sizes, "video_id").join(overall, "word").where(a / n > total / everything)
    scored = scored.withColumn("score", 2 * (a * F.ln(a / expected) + elsewhere))
    rank = F.row_number().over(Window.partitionBy("video_id").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("video_id", "rank", "word", "comments", "score")
