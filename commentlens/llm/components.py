"""Connected components of links between rows, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("high"), F.least("least", "node").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` holds two columns of node ids; direction, repeats and links to
    itself don't matter, links with a null end are left out.  Nodes without a
    link to another node are not returned.  Every round links nodes to smaller
    ones until nothing changes, which takes a number of rounds that grows with
    the logarithm of the longest chain.  A node with very many links is
    reduced before it is shuffled, and its join is one that Spark can split.
    """
    ends = links.toDF("a", "b").where("a != b")
    edges = materialize(ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = now
