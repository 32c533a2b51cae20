"""Jobs of this package over a folder of input tables, each ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import bpe, clusters, language, licenses, minmax, neighbours, packing, pivots, quality, repeats, toxicity
from commentlens.llm.common import fold, table


def tokenizer_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), bpe.default_tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four of five folds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three of four folds of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = quality.fit(docs, table(spark, folder, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.CUT_SCORE).cast("int").alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds of the documents."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    network = language.fit(docs, docs.where(~held_out).select("doc_id", "lang"))
    return language.identify(docs, network).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of at most 2,048 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), bpe.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur again; digest of what is left."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minmax.near_duplicates(table(spark, folder, "documents"), words=2, percent=80)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return pivots.near_vectors(table(spark, folder, "embeddings"), least=0.98)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return licenses.scan(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of the embeddings; digest of each one's centroid."""
    found = clusters.cluster(table(spark, folder, "embeddings"), count=40, rounds=5, width=64)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
