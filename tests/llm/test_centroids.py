"""K-means on a grid against plain loops over whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from wordtide.llm.centroids import candidate_centroids, cluster_vectors, hilbert_places

KIND = "vec_id long, embedding array<float>, cluster string"


def plain(rows, clusters, rounds):
    """The same clustering of (id, vector) rows, one vector at a time."""
    grid = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    named = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), g) for i, g in grid if i is not None)
    centroids = [g for _, g in named[:clusters]]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in range(rounds + 1):
        found = [min((away(g, c), k) for k, c in enumerate(centroids)) for _, g in grid]
        for k in range(len(centroids) if last < rounds else 0):
            some = [g for (_, g), (_, mine) in zip(grid, found) if mine == k]
            if some:
                centroids[k] = [sum(side) // len(some) for side in zip(*some)]
    sums = {k: sum(d for d, mine in found if mine == k) for _, k in found}
    digest = lambda k: hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()
    return sorted((-1 if i is None else i, k, d, sums[k], sum(sums.values()), digest(k))
                  for (i, _), (d, k) in zip(grid, found))


@pytest.mark.parametrize("scale", [0.2, 1e5])
def test_clusters_equal_plain_loops(spark, scale):
    random = np.random.default_rng(5)
    vectors = random.standard_normal((900, 64)) * scale + 3 * scale * random.integers(0, 2, (900, 1))
    vectors[300:600] = vectors[300]  # copies, a third of all
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [rows[5], rows[5], (None, rows[7][1])]
    odd = [(2001, None), (2002, []), (2003, [1.0] * 63), (2004, [None] * 64), (2005, [float("nan")] * 64),
           (2006, [float("inf")] * 64), (2007, [3e7] * 64)]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], KIND)
    got = cluster_vectors(table)
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got.collect()) == plain(rows, 16, 3)


def test_few_and_no_vectors(spark):
    rows = [(i, [i / 10] * 64) for i in range(3)] + [(9, [0.0] * 64)]
    table = spark.createDataFrame([(*row, None) for row in rows], KIND)
    assert sorted(map(tuple, cluster_vectors(table).collect())) == plain(rows, 16, 3)
    assert cluster_vectors(table.limit(0)).collect() == []


def test_the_curve_visits_neighbours():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    places = hilbert_places(points, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_far_centroids():
    centroids = np.array([[0, 0], [100, 0], [0, 9], [4, 0]])
    assert candidate_centroids(np.array([0, 0]), np.array([2, 2]), centroids).tolist() == [0, 3]
