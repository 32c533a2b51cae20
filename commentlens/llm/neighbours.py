"""Nearest neighbours by counting collisions on single projections.

Vectors are projected on random lines, and each line keeps its projections
sorted.  A query opens a window around its own projection on every line.
Vectors inside many of the windows are likely near and are verified by their
cosine.  Until enough near ones are found, all windows widen together (virtual
rehashing): a wider window is the same sorted array between other bounds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentlens.llm.vectors import units, usable

#: Vectors indexed together, and queries that search them together.
BLOCK, QUERIES = 16_384, 4096
#: Half the width of a window at distance 1, and how much the distance grows each time.
REACH, GROWTH = 0.9, 1.2
NEAREST_DISTANCE = 0.12


class SortedProjections:
    """Sorted projections of unit vectors on random lines."""

    def __init__(self, rows: np.ndarray, lines: int = 64, seed: int = 23) -> None:
        self.rows = rows
        self.lines = np.random.default_rng(seed).normal(size=(rows.shape[1], lines))
        spots = (rows @ self.lines).T
        self.order = np.argsort(spots, axis=1).astype(np.int32)
        self.spots = np.take_along_axis(spots, self.order, axis=1)
        # A vector at the current distance falls into this share of the windows; 1.8 deviations fewer still count.
        share = 0.6319
        self.collisions = lines * share - 1.8 * np.sqrt(lines * share * (1 - share))

    def search(self, queries: np.ndarray, skipped: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Positions and cosines of the ``count`` nearest found for each query, but for the skipped position."""
        distances = [NEAREST_DISTANCE]
        while distances[-1] < 2:
            distances.append(distances[-1] * GROWTH)
        spots = (queries @ self.lines).T
        bounds = [[np.stack([np.searchsorted(s, q - REACH * d), np.searchsorted(s, q + REACH * d)]) for s, q in zip(self.spots, spots)]
                  for d in distances]
        bounds = np.array(bounds)  # distance, line, side, query
        return [self.nearest(query, bounds[..., i], distances, skipped[i], count) for i, query in enumerate(queries)]

    def nearest(self, query: np.ndarray, bounds: np.ndarray, distances: list[float], skipped: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Widen the windows until ``count`` verified vectors lie within the current distance."""
        hits = np.zeros(len(self.rows), np.int64)
        cosines = np.full(len(self.rows), -np.inf)
        fresh = np.ones(len(self.rows), bool)
        if skipped >= 0:
            fresh[skipped] = False
        low = high = bounds[0, :, 0]
        for distance, (left, right) in zip(distances, bounds.transpose(0, 2, 1)):
            parts = [o[a:b] for o, a, b in zip(self.order, left, low) if b > a] + [o[a:b] for o, a, b in zip(self.order, high, right) if b > a]
            low, high = left, right
            if parts:
                hits += np.bincount(np.concatenate(parts), minlength=len(hits))
            last = distance >= 2
            near = np.flatnonzero(fresh if last else fresh & (hits >= self.collisions))
            cosines[near] = (self.rows[near] * query).sum(axis=1)
            fresh[near] = False
            if (cosines >= 1 - distance * distance / 2).sum() >= count:
                break
        found = np.flatnonzero(cosines > -np.inf)
        if len(found) > count:
            least = np.partition(cosines[found], -count)[-count]
            found = found[cosines[found] >= least]  # ties are settled by key
        return found, cosines[found]


def search(vectors: DataFrame, is_query: Column, count: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest found by cosine for every row that ``is_query`` marks, among all other rows.

    Returns ``query_id``, ``rank`` from 1, ``key`` and ``score`` (the cosine in
    double precision), ties to the smaller key.  Rows with a null key and
    vectors without a direction (see ``usable``) take no part.  Nor do vectors of
    another length than the commonest one (the shortest of equally common ones):
    they get no neighbours and are nobody's.  Keys are whole numbers; rows that
    share one count as one row, with the smallest of their vectors.

    Vectors are indexed in blocks, and each block of queries visits each block
    of vectors, so no task grows with the data.
    """
    source = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    source = source.where("id is not null and vector is not null")
    sizes = source.agg(F.count("*"), F.count_if("asks"), F.mode(F.expr("nullif(size(vector), 0)"), True)).first()
    blocks, batches, width = -(-sizes[0] // BLOCK) or 1, -(-sizes[1] // QUERIES) or 1, sizes[2] or 0
    source = source.groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    indexed = source.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(batches).alias("batch"))
    asking = source.where("asks").select("id", "vector", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(batches)).cast("int").alias("batch"),
                                         every(blocks).alias("block"))

    def nearest(asked: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and known.num_rows:
            (at, queries), (places, rows) = (usable(t["vector"].combine_chunks(), width) for t in (asked, known))
            if len(at) and len(places):
                names, others = asked["id"].to_numpy()[at], known["id"].to_numpy()[places]
                order = np.argsort(others, kind="stable")
                others, rows = others[order], units(rows[order])
                own = np.searchsorted(others, names)
                own = np.where(others[np.minimum(own, len(others) - 1)] == names, own, -1)
                for name, (found, cosines) in zip(names, SortedProjections(rows).search(units(queries), own, count)):
                    best = np.lexsort((others[found], -cosines))[:count]
                    out.append((np.full(len(best), name), others[found][best], cosines[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(columns, names=["query_id", "id", "score"])

    found = (asking.groupBy("block", "batch").cogroup(indexed.groupBy("block", "batch"))
             .applyInArrow(nearest, "query_id bigint, id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.where("id != query_id").withColumn("rank", rank).where(F.col("rank") <= count).select(
        "query_id", "rank", F.col("id").alias(key), "score")
