"""Near-duplicate embeddings by a pivot-permutation index.

A few vectors serve as reference points (pivots).  Every vector is described by
the pivots nearest to it.  Near vectors see nearly the same pivots, so two
vectors are compared only if they share enough of their nearest ones.  The
inverted lists are kept per combination of that many pivots, which retrieves
exactly the pairs whose count of shared pivots is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import in_blocks, roots, whole_groups
from commentlens.llm.components import components
from commentlens.llm.vectors import units, usable
from commentlens.session import materialize

#: Vectors of one list that are compared in one block.
BLOCK = 2000


def choose_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Spread-out reference points: each next one is the vector least like those chosen."""
    if not len(rows):
        return rows
    chosen, likest = [0], rows @ rows[0]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(likest.argmin()))
        likest = np.maximum(likest, rows @ rows[chosen[-1]])
    return rows[chosen]


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The nearest pivots of each vector as bits of one number."""
    order = np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :count]
    return np.bitwise_or.reduce(np.uint64(1) << order.astype(np.uint64), axis=1)


def lists_of(mask: int, shared: int) -> list[int]:
    """The inverted lists that a vector is in: all combinations of ``shared`` of its pivots."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    return [sum(c) - (1 << 64 if sum(c) >> 63 else 0) for c in combinations(bits, min(shared, len(bits)))]


def lowest_bits(masks: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` lowest bits of each number."""
    rest = masks.copy()
    for _ in range(count):
        rest &= rest - np.uint64(1) * (rest > 0)
    return masks ^ rest


def links_within(groups: np.ndarray, lists: np.ndarray, parts: np.ndarray, masks: np.ndarray, rows: np.ndarray,
                 least: float, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group with a cosine of ``least`` or more.

    Rows of a group stand together.  A pair meets in several lists and counts in
    the one of the lowest pivots that it shares.  Where a list is split, groups
    hold two parts, and only rows of different parts are compared.
    """
    ends = np.searchsorted(groups, groups, side="right")
    found, here, step = [], np.arange(len(groups)), 0
    while len(here := here[ends[here] > here + (step := step + 1)]):
        there = here + step
        ok = (lowest_bits(masks[here] & masks[there], shared) == lists[here]) & (parts[here] != parts[there])
        a, b = here[ok], there[ok]
        for start in range(0, len(a), 50_000):
            x, y = a[start:start + 50_000], b[start:start + 50_000]
            near = (rows[x] * rows[y]).sum(axis=1) >= least
            found.append(np.stack((x[near], y[near])))
    return tuple(np.concatenate(found, axis=1)) if found else (ends[:0], ends[:0])


def near_vectors(vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 pivots: int = 64, nearest: int = 6, shared: int = 3, sample: int = 2000) -> DataFrame:
    """Links between vectors of one label whose cosine is ``least`` or more.

    Returns a row per input row: ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest key reachable over links) and ``kept``
    (whether it is that one).  Vectors without a direction (see ``usable``), those
    of another length than the commonest one (the shortest of equally common
    ones), and rows with a null label or key link with nothing.  Keys are whole
    numbers and should be unique.

    The pivots (64 at most) come from ``sample`` vectors; all vectors are
    indexed.  Every link found is confirmed in double precision.  A pair is
    missed only if it shares fewer than ``shared`` of its ``nearest`` pivots,
    below one in a thousand at a cosine of 0.98 in 64 dimensions.  Equal vectors
    are one node with a count, and long lists are compared in blocks.
    """
    source = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    width = source.where("id is not null").agg(F.mode(F.expr("nullif(size(vector), 0)"), True)).first()[0] or 0
    some = source.where("id is not null").where(F.size("vector") == width).orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    points = choose_pivots(units(usable(some["vector"].combine_chunks(), width)[1]), min(pivots, 64)) if width else np.zeros((0, 0))
    if not len(points):
        return source.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    shared = min(shared, len(points))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, rows = usable(batch["vector"], width)
            if len(at):
                masks = nearest_pivots(units(rows), points, nearest)
                lists = [lists_of(int(m), shared) for m in masks]
                exact = rows if batch["vector"].type.value_type == pa.float64() else rows.astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(at)), batch["label"].take(pa.array(at)), pa.array(masks.view(np.int64)),
                     pa.array(lists, pa.list_(pa.int64())), pa.array([(x + 0.0).tobytes() for x in exact], pa.binary())],
                    ["id", "label", "mask", "lists", "content"])

    kind = source.schema["label"].dataType.simpleString()
    described = materialize(source.where("id is not null and label is not null").mapInArrow(
        describe, f"id bigint, label {kind}, mask bigint, lists array<bigint>, content binary"))
    wide = 8 if source.schema["vector"].dataType.elementType.simpleString() == "double" else 4
    nodes = described.groupBy("label", "content").agg(F.min("id").alias("node"), F.count("*").alias("copies"),
                                                      F.first("mask").alias("mask"), F.first("lists").alias("lists"))
    listed = nodes.select("label", F.explode("lists").alias("list"), "node", "copies", "mask", "content")
    placed = in_blocks(listed, ["label", "list"], "node", BLOCK)

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        groups, lists, parts, ids, copies, masks = (batch[c].to_numpy() for c in ("group", "list", "part", "node", "copies", "mask"))
        rows = units(np.frombuffer(b"".join(batch["content"].to_pylist()), f"<f{wide}").reshape(len(ids), -1).astype(np.float64))
        a, b = links_within(groups, lists.view(np.uint64), parts, masks.view(np.uint64), rows, least, shared)
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        linked = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(roots(a, b, ids)[linked])],
                                          ["node", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compare, whole_groups(batches, "group"))

    found = materialize(placed.drop("label").repartition("group").sortWithinPartitions("group").mapInArrow(run, "node bigint, links bigint, root bigint"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select("node", "root"))
    linked = (nodes.select("label", "content", "node", "copies").join(totals, "node", "left").join(groups, "node", "left")
              .select("label", "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    by_id = described.select("id", "label", "content").join(linked, ["label", "content"]).select("id", "links", "component")
    out = source.select("id").join(by_id, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
