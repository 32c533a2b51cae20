"""Near-duplicate and nearest vectors, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentlens.llm import neighbours, pivots

SCHEMA = "vec_id long, embedding array<float>, label int, node string"
NAN, INFINITE = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters of close vectors, equal ones, and vectors that have no direction."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 64))
    rows = np.concatenate([c + draw.normal(size=(12, 64)) * s for c, s in zip(centres, np.linspace(0.02, 0.3, 40))]).astype(np.float32)
    data = [(i, r.tolist(), i % 2 if i % 50 else None, "clash") for i, r in enumerate(rows)]
    data += [(1000 + i, rows[3].tolist(), 1, "clash") for i in range(20)]
    odd = [None, [], [0.0] * 64, [NAN] * 64, [INFINITE] + [1.0] * 63, [None] + [1.0] * 63]
    data += [(2000 + i, r, 1, "clash") for i, r in enumerate(odd)]
    return spark.createDataFrame(data, SCHEMA).repartition(4).cache()


def cosines(vectors) -> tuple[list, np.ndarray]:
    """Rows with a direction and all their cosines in double precision."""
    rows = sorted((r for r in vectors.collect() if r["vec_id"] < 2000), key=lambda r: r["vec_id"])
    units = np.array([r["embedding"] for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    return rows, units @ units.T


@pytest.mark.parametrize("block", [None, 5])
def test_links_match_brute_force(vectors, monkeypatch, block):
    if block:
        monkeypatch.setattr(pivots, "BLOCK", block)
    rows, near = cosines(vectors)
    labels = np.array([-1 if r["label"] is None else r["label"] for r in rows])
    linked = (near >= 0.98) & (labels[:, None] == labels) & (labels >= 0)[:, None]
    np.fill_diagonal(linked, False)
    ids = np.array([r["vec_id"] for r in rows])
    root = ids.copy()
    for _ in rows:
        root = np.minimum(root, np.where(linked, root, ids.max() + 1).min(axis=1))
    found = {r["vec_id"]: r for r in pivots.near_vectors(vectors, least=0.98).collect()}
    assert len(found) == vectors.count()
    links = np.array([found[i]["n_links"] for i in ids])
    assert (links <= linked.sum(axis=1)).all()
    assert links.sum() >= 0.99 * linked.sum() > 400
    assert np.mean(np.array([found[i]["component_id"] for i in ids]) == root) >= 0.99
    for i in range(2000, 2006):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)


def test_nearest_vectors_recall_and_scores(vectors):
    rows, near = cosines(vectors)
    ids = np.array([r["vec_id"] for r in rows])
    found = neighbours.search(vectors, F.col("vec_id") % 10 == 0, count=5).collect()
    hits = 0
    asked = np.flatnonzero(ids % 10 == 0)
    for at in asked:
        own = sorted((r for r in found if r["query_id"] == ids[at]), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        scores = np.where(ids == ids[at], -2, near[at])
        best = np.lexsort((ids, -scores.round(12)))[:5]
        for r in own:
            assert r["score"] == pytest.approx(near[at][ids.tolist().index(r["vec_id"])], abs=1e-12)
        hits += sum(r["score"] >= scores[best[-1]] - 1e-12 for r in own)
    assert hits >= 0.9 * 5 * len(asked)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.1], 1, ""), (2, [0.0, 1.0], 1, "")], SCHEMA)
    found = neighbours.search(few, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2)]
    assert {r["vec_id"]: r["component_id"] for r in pivots.near_vectors(few).collect()} == {0: 0, 1: 0, 2: 2}
    none = few.where("false")
    assert neighbours.search(none, F.col("vec_id") == 0).count() == pivots.near_vectors(none).count() == 0


def test_vectors_of_another_length_take_no_part(spark):
    few = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.1], 1, ""), (2, [0.0, 1.0], 1, ""), (3, [1.0] * 5, 1, ""), (4, [1.0], 1, "")]
    found = neighbours.search(spark.createDataFrame(few, SCHEMA), F.col("vec_id").isin(0, 3)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(0, 1, 1), (0, 2, 2)]


def test_rows_that_share_an_id_are_one_neighbour(spark):
    rows = [(0, [1.0, 0.1])] * 3 + [(0, [1.0, 0.0])] + [(i, [1.0, i / 10]) for i in range(1, 7)] + [(50, [1.0, 0.0])] * 2
    found = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 50, 5).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 0), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_the_shorter_of_equally_common_lengths_links(spark):
    rows = [(i, [1.0, 2.0] * (1 + i % 2), "a") for i in range(8)]
    found = pivots.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == [3, 0] * 4
