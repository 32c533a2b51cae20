"""Bounded samples of labelled rows."""

from pyspark.sql import functions as F

from commentlens.llm.common import labelled_sample


def test_the_lowest_hashes_of_each_label_are_taken(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") < 29_950, "common").when(F.col("id") < 29_990, "rare").alias("label"))
    hashed = rows.where("label is not null").withColumn("hash", F.xxhash64("id")).collect()
    rare = {r["id"] for r in hashed if r["label"] == "rare"}
    common = sorted((r["hash"], r["id"]) for r in hashed if r["label"] == "common")
    found = {r["key"] for r in labelled_sample(rows, "id", "label", 500).collect()}
    assert found == rare | {i for _, i in common[:500 - len(rare)]}
