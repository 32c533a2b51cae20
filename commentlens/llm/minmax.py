"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingles of a document gives two values, its smallest
and its largest, so half the hash evaluations of plain MinHash fill a signature
of the same size.  Values are banded; documents that agree in a band are
candidates, and links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.common import as_bytes, gathered, in_blocks, roots, whole_groups
from commentlens.llm.components import components
from commentlens.session import materialize

BANDS, ROWS = 20, 4
#: Documents of one band's group that are compared in one block.
BLOCK = 2000
#: Letters A-Z in lower case, all white space as a space.
FOLDED = bytes(32 if b in b"\t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)

_draw = np.random.default_rng(11)
BYTE_CODES = _draw.integers(1, 1 << 63, 256, np.uint64)
FLIPS = _draw.integers(0, 1 << 63, BANDS * ROWS // 2, np.uint64)
FACTORS = _draw.integers(0, 1 << 62, BANDS * ROWS // 2, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def powers(base: int, count: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text.

    A text with fewer words has its whole sequence as the only one, a text
    without words has none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).translate(FOLDED), np.uint8)
    limits = np.cumsum([0, *(len(t) + 1 for t in texts)])
    inside = np.concatenate(([False], data != 32, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is its part of one running sum over all bytes, shifted back to position 0.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)))))
    words = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    first = np.searchsorted(starts, limits)
    joined = words[:max(0, len(words) - size + 1)].copy()
    for k in range(1, size):
        joined = mixed(joined * np.uint64(3) + words[k:k + len(joined)])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(joined[a:b - size + 1]))
        elif b > a:
            whole = words[a:a + 1]
            for k in range(a + 1, b):
                whole = mixed(whole * np.uint64(3) + words[k:k + 1])
            out.append(mixed(whole + np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out


def bands(shingles: np.ndarray) -> np.ndarray:
    """Band keys of a set: minima and maxima under every permutation, hashed ``ROWS`` at a time."""
    values = (shingles ^ FLIPS[:, None]) * FACTORS[:, None]
    rows = np.concatenate((values.min(axis=1), values.max(axis=1))).reshape(ROWS, BANDS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in rows:
        keys = mixed(keys * np.uint64(3) + row)
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Set size, a hash of the whole set, and band keys of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "text", 4_000_000):
            sets = shingle_sets(as_bytes(batch["text"]), size)
            whole = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
            keys = [bands(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()),
                                              pa.array(keys, pa.list_(pa.int64()))], ["id", "size", "whole", "bands"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, size bigint, whole bigint, bands array<bigint>")


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The whole shingle sets of some documents: ``id``, ``shingles`` (sorted 64-bit hashes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "text", 4_000_000):
            found = [s.tobytes() for s in shingle_sets(as_bytes(batch["text"]), size)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.binary())], ["id", "shingles"])

    chosen = docs.join(wanted.hint("shuffle_hash"), "id", "left_semi").select("id", "text")
    return chosen.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles binary")


def near_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * common >= percent * (len(x) + len(y) - common))
            kept = pa.array(near, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(kept), batch["b"].filter(kept)], ["a", "b"])

    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(run, "a bigint, b bigint")


def linked_sets(sets: list[np.ndarray], components: np.ndarray, parts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets of different components and parts that share at least ``percent`` of their union.

    Each set is marked in a table of all shingles, in which the others then look
    up theirs, so one pass over the sets compares one of them with all.
    """
    sizes = np.array([len(s) for s in sets])
    known, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(known), np.int32)
    found = []
    for i in range(len(sets) - 1):
        own = flat[starts[i]:starts[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat[starts[i + 1]:]], starts[i + 1:-1] - starts[i + 1])
        marked[own] = 0
        near = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes[i + 1:] - common))
                              & (components[i + 1:] != components[i]) & (parts[i + 1:] != parts[i])) + i + 1
        if len(near):
            found.append(np.stack((np.full(len(near), i), near)))
    return tuple(np.concatenate(found, axis=1)) if found else (starts[:0], starts[:0])


def linked_within(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within groups of ``in_blocks``, as a link of every node to the smallest one that it is connected to there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "group"):
            groups, nodes, parts, components = (batch[c].to_numpy() for c in ("group", "node", "part", "component"))
            cuts = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1).tolist(), len(groups)]
            out = []
            for start, end in zip(cuts, cuts[1:]):
                own = [np.frombuffer(x, np.uint64) for x in batch["shingles"].slice(start, end - start).to_pylist()]
                a, b = linked_sets(own, components[start:end], parts[start:end], percent)
                least = roots(a, b, nodes[start:end])
                linked = least != nodes[start:end]
                out.append(np.stack((nodes[start:end][linked], least[linked])))
            a, b = np.concatenate(out, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    whole = rows.join(sets.toDF("node", "shingles"), "node").select("group", "node", "part", "component", "shingles")
    return whole.repartition("group").sortWithinPartitions("group").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents whose sets of ``words``-word shingles overlap by ``percent`` of their union or more.

    Returns a row per input row: ``key``, ``n_shingles``, ``component_id`` (the
    smallest key reachable over links) and ``kept`` (whether it is that one).
    Documents without words link with nothing.  Rows that share a key are one
    document; rows with a null key link with nothing and are kept.

    Documents of equal sets are one node from the start.  In each band's group
    every node is compared with the group's smallest and largest node, which
    joins most copies.  Where a group still holds several components, their
    nodes are compared with each other inside one task, in blocks, so that no
    group turns into rows for all its pairs.  Keys are whole numbers.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = materialize(signatures(source, words))
    equal = signed.where("id is not null and whole is not null").groupBy("whole", "size").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    members = equal.select("node", "size", F.explode("bands").alias("band"))
    ends = (members.groupBy("band").agg(F.min(F.struct("node", "size")).alias("low"), F.max(F.struct("node", "size")).alias("high"))
            .where("low.node != high.node"))
    members = materialize(members.join(ends, "band"))
    sets = materialize(full_sets(source, members.select(F.col("node").alias("id")).distinct(), words))

    end = F.explode(F.array("low", "high")).alias("end")
    alike = F.least("size", "end.size") * 100 >= F.greatest("size", "end.size") * percent
    stars = (members.select("node", "size", end).where((F.col("node") != F.col("end.node")) & alike)
             .select(F.least("node", "end.node").alias("a"), F.greatest("node", "end.node").alias("b")).distinct())
    links = materialize(near_pairs(stars, sets, percent))
    groups = components(links)

    placed = members.select("band", "node").join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("count"))
    # Two nodes that are apart have been compared already.
    split = split.where("least != most and count > 2").select("band")
    rest = materialize(linked_within(in_blocks(placed.join(split, "band"), ["band"], "node", BLOCK), sets, percent))
    if not rest.isEmpty():
        groups = components(groups.toDF("a", "b").union(rest))

    same = equal.select("whole", "size", "node").join(groups, "node", "left").select(
        "whole", "size", F.coalesce("component", "node").alias("component"))
    found = signed.select("id", "size", "whole").join(same, ["whole", "size"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
