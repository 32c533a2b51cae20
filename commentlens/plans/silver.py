"""Bronze to silver: one cleaned, parsed, scored row per comment id.

Plan: dedup on ``comment_id`` (one hash shuffle with map-side reduction), then
column expressions for cleaning and parsing, then either a join with stored
scores on the same key (only the score side is shuffled) or a model applied as
an Arrow-batched UDF (no join at all).  Every kept comment is scored once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from commentlens.functions.labels import sentiment_label, sentiment_score
from commentlens.functions.text import clean_text, has_url, text_length
from commentlens.functions.times import parse_timestamp
from commentlens.operators.dedup import dedup_comments, keep_preferred
from commentlens.operators.scoring import ModelFactory, attach_scores, scoring_udf
from commentlens.plans.report import StageReport
from commentlens.schemas import SILVER_FIELDS
from commentlens.session import run_time
from commentlens.sources.merges import MergedTables
from commentlens.sources.tables import is_empty, parquet_sink

# Language tag of every silver comment; nothing is detected.
LANGUAGE = "en"


def enrich(comments: DataFrame, as_of: Column) -> DataFrame:
    """Cleaned text, its length, the link flag, parsed times, language and stamp."""
    return (
        comments.withColumn("text_cleaned", clean_text("text"))
        .withColumn("text_length", text_length("text_cleaned"))
        .withColumn("has_url", has_url("text"))
        .withColumn("published_at", parse_timestamp("published_at"))
        .withColumn("fetched_at", parse_timestamp("fetched_at"))
        .withColumn("language", F.lit(LANGUAGE))
        .withColumn("processed_at", as_of)
    )


def with_sentiment(scored: DataFrame) -> DataFrame:
    """Sentiment label and signed score from the emotion columns."""
    return (
        scored.withColumn("sentiment_label", sentiment_label("emotion_label"))
        .withColumn("sentiment_score", sentiment_score("sentiment_label", "emotion_score"))
    )


def silver_columns(df: DataFrame) -> DataFrame:
    """The sixteen silver columns in their fixed order and types."""
    types = {
        "like_count": "int", "text_length": "int", "has_url": "boolean", "sentiment_score": "double",
        "emotion_score": "float", "published_at": "timestamp", "fetched_at": "timestamp",
        "processed_at": "timestamp",
    }
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in SILVER_FIELDS])


def score(enriched: DataFrame, scores: DataFrame | None, model: ModelFactory | None,
          batch_size: int = 16, max_tokens: int | None = None) -> DataFrame:
    """Attach stored scores, or run the model over the cleaned texts."""
    if scores is not None:
        return attach_scores(enriched, scores)
    if model is None:
        return enriched.withColumn("emotion_label", F.lit(None).cast("string")) \
            .withColumn("emotion_score", F.lit(None).cast("float"))
    udf = scoring_udf(model, batch_size, max_tokens)
    return enriched.withColumn("_score", udf("text_cleaned")).select(
        "*", F.col("_score.emotion_label").alias("emotion_label"),
        F.col("_score.emotion_score").alias("emotion_score")).drop("_score")


def build_silver(bronze: DataFrame, scores: DataFrame | None = None, model: ModelFactory | None = None,
                 as_of: _dt.datetime | str | Column | None = None, batch_size: int = 16,
                 max_tokens: int | None = None) -> DataFrame:
    """Silver rows of a bronze frame, scored from ``scores`` or by ``model``."""
    stamp = as_of if isinstance(as_of, Column) else run_time(as_of)
    kept = dedup_comments(bronze.select("comment_id", "video_id", "author", "text", "published_at", "like_count",
                                        "fetched_at", "processed_at"))
    enriched = enrich(kept.drop("processed_at"), stamp)
    return silver_columns(with_sentiment(score(enriched, scores, model, batch_size, max_tokens)))


def silver_build(spark: SparkSession, bronze: DataFrame, silver_path: str, scores: DataFrame | None = None,
                 model: ModelFactory | None = None, as_of: _dt.datetime | str | None = None) -> StageReport:
    """Replace the silver table; bronze and silver row counts are gathered during the write."""
    seen, kept = Observation("bronze"), Observation("silver")
    counted = bronze.observe(seen, F.count(F.lit(1)).alias("rows"))
    silver = build_silver(counted, scores, model, as_of).observe(kept, F.count(F.lit(1)).alias("rows"))
    parquet_sink(silver, silver_path)
    return StageReport("silver", written=True, counts={"bronze": seen.get["rows"], "silver": kept.get["rows"]})


# Incremental silver: the stored state is silver plus the raw values the fetch
# preference needs, so merging batches in any order equals one full rebuild.
STATE_EXTRA = ["raw_published_at", "raw_fetched_at", "bronze_processed_at"]


def silver_state_rows(bronze_batch: DataFrame, scores: DataFrame | None, model: ModelFactory | None,
                      as_of: Column) -> DataFrame:
    """Silver rows of one bronze batch, with the raw preference values kept."""
    kept = dedup_comments(bronze_batch.select("comment_id", "video_id", "author", "text", "published_at",
                                              "like_count", "fetched_at", "processed_at"))
    raw = kept.select("*", F.col("published_at").alias("raw_published_at"),
                      F.col("fetched_at").alias("raw_fetched_at"),
                      F.col("processed_at").alias("bronze_processed_at")).drop("processed_at")
    silver = with_sentiment(score(enrich(raw, as_of), scores, model))
    return silver.select(*silver_columns(silver).columns, *STATE_EXTRA)


def keep_preferred_rows(state: DataFrame) -> DataFrame:
    """The preferred fetch of every comment id among state rows."""
    ranked = state.withColumn("fetched_micros", F.unix_micros("fetched_at"))
    ties = ["video_id", "author", "text", "raw_published_at", "bronze_processed_at", "raw_fetched_at"]
    return keep_preferred(ranked, ties).select(*state.columns)


class SilverState:
    """Silver that follows bronze by merges, kept in a folder (see ``sources.merges``).

    A merge writes one row for each comment of its batch and reads nothing that
    is stored.  Any session can go on from the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, fan: int = 8) -> None:
        self.merged = MergedTables(spark, folder, {"silver": keep_preferred_rows}, fan)

    def rows(self) -> DataFrame | None:
        """The stored rows, one per comment id; None before the first merge."""
        return self.merged.read("silver")

    def merge(self, bronze_batch: DataFrame, scores: DataFrame | None, model: ModelFactory | None, as_of: Column) -> bool:
        """Merge a batch of bronze rows; an empty one writes nothing.  Returns whether it wrote."""
        if is_empty(bronze_batch):
            return False
        merge = self.merged.begin()
        self.merged.store(merge, "silver", silver_state_rows(bronze_batch, scores, model, as_of))
        self.merged.finish(merge)
        return True


def silver_from_state(state: DataFrame) -> DataFrame:
    """The silver table held in an incremental state."""
    return silver_columns(state)


# Equivalent SQL (DuckDB) of silver's kept, parsed and scored columns; text
# cleaning has no SQL counterpart, so the cleaned columns are left out.
def _scored_comments_sql() -> str:
    from commentlens.functions.times import sql_parse_timestamp
    from commentlens.operators.dedup import DEDUP_COMMENTS_SQL

    return f"""
SELECT k.comment_id, k.video_id, k.author, k.like_count,
       {sql_parse_timestamp('k.published_at')} AS published_at,
       s.emotion_label, s.emotion_score,
       CASE WHEN s.emotion_label IN ('joy', 'surprise') THEN 'positive'
            WHEN s.emotion_label IN ('anger', 'disgust', 'fear', 'sadness') THEN 'negative'
            ELSE 'neutral' END AS sentiment_label
FROM ({DEDUP_COMMENTS_SQL}) k LEFT JOIN emotion_scores s ON s.comment_id = k.comment_id
"""


SCORED_COMMENTS_SQL = _scored_comments_sql()

ATTACH_SCORES_SQL = f"""
SELECT comment_id, emotion_label, emotion_score FROM ({SCORED_COMMENTS_SQL}) silver
"""
SENTIMENT_LABEL_SQL = f"""
SELECT comment_id, emotion_label, sentiment_label FROM ({SCORED_COMMENTS_SQL}) silver
"""
SENTIMENT_SCORE_SQL = f"""
SELECT comment_id, sentiment_label, emotion_score,
       CASE sentiment_label WHEN 'positive' THEN CAST(emotion_score AS DOUBLE)
                            WHEN 'negative' THEN -CAST(emotion_score AS DOUBLE) ELSE 0.0 END AS sentiment_score
FROM ({SCORED_COMMENTS_SQL}) silver
"""
TAG_LANGUAGE_SQL = f"""
SELECT comment_id, 'en' AS language FROM ({SCORED_COMMENTS_SQL}) silver
"""
