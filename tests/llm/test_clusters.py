import hashlib

import numpy as np

from commentlens.llm import clusters


def expected(rows, count, rounds, width):
    kept = [(key, [int(np.floor(256 * x)) for x in v]) for key, v in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    levels = np.array([v for _, v in kept])
    first = sorted(range(len(kept)), key=lambda i: (hashlib.sha256(f"2:{kept[i][0]}".encode()).hexdigest(), kept[i][1]))[:count]
    centroids = levels[first]
    for last in [False] * rounds + [True]:
        distances = ((levels[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if not last:
            centroids = np.array([levels[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centroids[c]
                                  for c in range(len(centroids))])
    distance = distances.min(axis=1)
    return sorted((key, int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), centroids[c].tolist())
                  for (key, _), c, d in zip(kept, nearest, distance))


def found(spark, rows, **options):
    frame = spark.createDataFrame([(k, v, 0) for k, v in rows], "vec_id long, embedding array<double>, cluster int")
    return sorted(tuple(r) for r in clusters.cluster(frame, **options).collect())


def test_clusters_match_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=6) + 3 * (i % 5)).tolist()) for i in range(400)]
    rows += [(1000 + i, [float(i % 3), 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(60)] + rows[:20]
    options = {"count": 12, "rounds": 4, "width": 6}
    assert found(spark, rows, **options) == expected(rows, **options)


def test_odd_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.5]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [0.0, 0.0])]
    options = {"count": 5, "rounds": 2, "width": 2}
    assert found(spark, rows, **options) == expected(rows, **options)
    assert found(spark, rows[1:7], **options) == []
    assert found(spark, [], **options) == []


def test_huge_numbers_are_held(spark):
    rows = found(spark, [(1, [1e300, 0.0]), (2, [-1e300, 0.0])], count=1, rounds=0, width=2)
    assert sorted(r[2] for r in rows) == [0, 4 * clusters.HIGHEST_LEVEL ** 2]


def test_threshold_walk_measures_ties_and_all_sides():
    draw = np.random.default_rng(9)
    for reach in (2, 40, clusters.HIGHEST_LEVEL):
        rows, centroids = draw.integers(-reach, reach, (300, 5)), draw.integers(-reach, reach, (11, 5))
        distances = ((rows[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = clusters.nearest(rows, centroids)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
