"""From collected documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of input tables, and returns documents
again; the last returns packed sequences.  ``run`` stores every step's result
and reads it back, so a failed run loses one step at most and no step is
computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import bpe, minmax, packing, quality, repeats, toxicity
from commentlens.llm.common import ready, table
from commentlens.session import new_work_dir


def _kept(docs: DataFrame, scores: DataFrame, condition: str) -> DataFrame:
    """Documents whose score meets a condition, with their own columns.  Scored rows keep the whole document."""
    return scores.where(condition).select("document.*").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier not toxic, judged by the labelled documents most like them."""
    ready(spark)
    model = toxicity.fit(table(spark, folder, "documents"), table(spark, folder, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return _kept(docs, toxicity.score(whole, model, key="document"), "score < 0.5")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents at or above the quality cut learned from the labels."""
    ready(spark)
    model = quality.fit(table(spark, folder, "documents"), table(spark, folder, "labels"))
    whole = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return _kept(docs, quality.score(whole, model, key="document"), f"score >= {quality.CUT_SCORE}")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group that shares four fifths of its five-word shingles: the one with the smallest id.

    Ids may be null or repeated, so rows are told apart by a number of their own.
    It is stored with them, since a second numbering could differ.
    """
    ready(spark)
    path = new_work_dir(spark, "numbered")
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = minmax.near_duplicates(rows, words=5, percent=80, key="row").select("row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(first.alias("row")).select("row")
    return rows.join(kept, "row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur again; documents that this empties go."""
    ready(spark)
    others = [c for c in docs.columns if c != "text"]
    whole = docs.select(F.struct(*others).alias("document"), "text")
    left = repeats.remove_repeats(whole, key="document", whole_characters=True).where("n_removed = 0 or kept != ''")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return left.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequences of at most 2,048 tokens, a row per piece of a document."""
    ready(spark)
    return packing.pack(docs, bpe.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to the documents of a folder and return the packed sequences."""
    docs = table(spark, folder, "documents")
    for number, (_, step) in enumerate(STAGES):
        path = new_work_dir(spark, f"corpus-{number}")
        step(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
