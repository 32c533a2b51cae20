"""Clusters of vectors around centroids, on whole numbers, so that every run gives the same result.

The nearest centroid is found by the threshold algorithm.  Each dimension has
its own list of the centroids, sorted by their value there.  For a vector, all
lists are walked outward from its own values, nearer side first.  A centroid
that a list turns up is measured exactly.  The distances from the vector to the
next value of each list add up to a bound: no centroid that is still unseen can
be nearer.  The walk ends when that bound is strictly above the best distance,
so ties are still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import ready
from commentlens.session import new_work_dir

#: Largest level, up or down.  Squares of differences, added over all dimensions, stay within 64 bits.
HIGHEST_LEVEL = 1 << 26
#: Vectors that are compared at once.
TOGETHER = 2_000


def levels(vector: Column, scale: int) -> Column:
    """Each number times ``scale``, rounded down and held within the levels that can be measured."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-HIGHEST_LEVEL), F.least(
        F.lit(HIGHEST_LEVEL), F.floor(F.greatest(F.lit(-2.0 ** 60), F.least(F.lit(2.0 ** 60), x.cast("double") * scale))))).cast("int"))


def usable(vector: Column, width: int) -> Column:
    """Whether a vector has ``width`` numbers, none of them null, infinite or not a number."""
    return (F.size(vector) == width) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid, the smaller on a tie, and its squared distance."""
    count, width = centroids.shape
    dims = np.arange(width)
    order = np.argsort(centroids, axis=0, kind="stable")
    none = np.full((1, width), 4 * HIGHEST_LEVEL)  # beyond either end of a list
    lists = np.concatenate([-none, np.take_along_axis(centroids, order, axis=0), none])
    up = np.stack([np.searchsorted(lists[:, d], rows[:, d]) for d in dims], axis=1) if len(rows) else rows
    down = up - 1
    found = np.full((len(rows), count), np.iinfo(np.int64).max)
    seen = np.zeros((len(rows), count), bool)
    going = np.arange(len(rows))
    while len(going):
        here, low, high = rows[going], down[going], up[going]
        below, above = here - lists[low, dims], lists[high, dims] - here
        bound = (np.minimum(np.minimum(below, above), 2 * HIGHEST_LEVEL) ** 2).sum(axis=1)
        open_ = (bound <= found[going].min(axis=1)) & ~seen[going].all(axis=1)
        going, low, high, nearer = going[open_], low[open_], high[open_], (below <= above)[open_]
        place = np.where(nearer, low, high)
        turned_up = np.zeros((len(going), count), bool)
        inside = (place > 0) & (place <= count)
        turned_up[np.nonzero(inside)[0], order[place[inside] - 1, np.nonzero(inside)[1]]] = True
        row, centroid = np.nonzero(turned_up & ~seen[going])
        found[going[row], centroid] = ((rows[going[row]] - centroids[centroid]) ** 2).sum(axis=1)
        seen[going[row], centroid] = True
        down[going] = np.where(nearer, np.maximum(low - 1, 0), low)
        up[going] = np.where(nearer, high, np.minimum(high + 1, count + 1))
    best = found.argmin(axis=1)
    return best, found[np.arange(len(rows)), best]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For some rows of a batch at a time: the first one's place, their levels, nearest centroids and distances."""
    rows = batch["levels"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
    for at in range(0, len(rows), TOGETHER):
        yield at, rows[at:at + TOGETHER], *nearest(rows[at:at + TOGETHER], centroids)


def sums(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``cluster``, ``dim``, ``total`` and ``n`` over the vectors nearest to each centroid; a few rows from each task."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            for _, values, cluster, _ in _assigned(batch, centroids):
                np.add.at(total, cluster, values)
                n += np.bincount(cluster, minlength=count)
        cluster, dim = np.nonzero(np.repeat(n[:, None] > 0, width, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, dim, total[cluster, dim], n[cluster])], ["cluster", "dim", "total", "n"])

    parts = rows.select("levels").mapInArrow(run, "cluster long, dim long, total long, n long")
    return parts.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))


def cluster(vectors: DataFrame, count: int, rounds: int, width: int, scale: int = 256, seed: int = 2,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Deal vectors into ``count`` clusters: ``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid``.

    Numbers count as levels: times ``scale``, rounded down.  The vectors whose
    key has the smallest hash with the seed are the first centroids.  Each round
    assigns all vectors, then moves every centroid that has any to their mean,
    rounded down.  ``distance`` is squared, and the inertias are its sums over
    the cluster and over all; they are null if they exceed 64 bits.

    Vectors that are null, of another width, or hold null or non-finite numbers
    are left out.  Levels beyond 2^26 count as 2^26.  Repeated rows count each.
    With fewer vectors than ``count``, each is a centroid; without any there are no rows.
    """
    spark = ready(vectors.sparkSession)
    path = new_work_dir(spark, "levels")
    kept = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable(F.col("vector"), width))
    kept.select("key", levels(F.col("vector"), scale).alias("levels")).write.parquet(path)
    rows = spark.read.parquet(path)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(drawn, "levels").limit(count).select("levels").collect()
    centroids = np.array([r["levels"] for r in first], np.int64).reshape(len(first), width)
    for _ in range(rounds if len(first) else 0):
        moved = centroids.copy()
        for r in sums(rows, centroids).collect():
            moved[r["cluster"], r["dim"]] = int(r["total"]) // r["n"]
        centroids = moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, values, nearest_one, distance in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([batch["key"].slice(at, len(values)), pa.array(nearest_one.astype(np.int32)), pa.array(distance)],
                                                 ["key", "cluster", "distance"])

    kind = rows.schema["key"].dataType.simpleString()
    path = new_work_dir(spark, "clusters")
    rows.mapInArrow(run, f"key {kind}, cluster int, distance long").write.parquet(path)
    assigned = spark.read.parquet(path)
    each = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    every = assigned.agg(F.try_sum("distance").alias("inertia"))
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<int>")
    # One row for each cluster.
    about = final.join(each, "cluster").crossJoin(every)
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
