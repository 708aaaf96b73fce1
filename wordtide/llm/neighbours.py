"""Nearest neighbours by inner product, from low-dimensional projections in kd-trees.

Each vector gets one more component that makes all norms equal, so that the largest inner
product is the smallest distance. Gaussian projections to a few dimensions keep distances
stable: the projected squared distance over the true one follows a chi-square law. A
kd-tree yields projected neighbours in order of distance. They are verified on the original
vectors until a better one further out has become too unlikely.

Vectors are dealt to shards of bounded size, each with its own tree, and queries come to
every shard in blocks.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8  # even, for the closed form of the chi-square law
LEAF = 64


def usable(vector: str = "embedding") -> Column:
    """Whether a vector can be compared: not null, empty or zero, all components finite."""
    squares = F.aggregate(vector, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    return F.coalesce((squares > 0) & (squares < float("inf")), F.lit(False))


def chi_square_below(x: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The chance that a chi-square variable is below x."""
    half = x / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(dimensions // 2))


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """The points' places in the leaves of a kd-tree, halved at the median of the widest side."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        part = open_.pop()
        if len(part) <= size:
            leaves.append(part)
            continue
        side = int(np.argmax(np.ptp(points[part], axis=0)))
        half = len(part) // 2
        order = np.argpartition(points[part, side], half)
        open_ += [part[order[:half]], part[order[half:]]]
    return leaves


def search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
           certainty: float, seed: int = 1) -> pd.DataFrame:
    """The k largest inner products found for each query, but for its own id."""
    norms = (vectors**2).sum(1)
    projection = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    extra = np.sqrt(np.maximum(norms.max() - norms, 0))[:, None]
    points = np.hstack([vectors, extra]) @ projection
    asked = queries @ projection[:-1]
    leaves = kd_leaves(points)
    low = np.stack([points[leaf].min(0) for leaf in leaves])
    high = np.stack([points[leaf].max(0) for leaf in leaves])
    gaps = np.zeros((len(queries), len(leaves)))
    for d in range(DIMENSIONS):
        gaps += np.maximum(0, np.maximum(low[:, d] - asked[:, d, None], asked[:, d, None] - high[:, d]))**2
    order = np.argsort(gaps, axis=1)
    reach = (queries**2).sum(1) + norms.max()
    best = np.full((len(queries), k), -np.inf)
    place = np.full((len(queries), k), -1)
    active = np.arange(len(queries))
    for step in range(len(leaves)):
        # A vector with a larger product lies within this distance, unless products are still missing.
        distance = np.maximum(reach[active] - 2 * best[active, -1], 1e-12)
        gap = gaps[active, order[active, step]]
        active = active[~(chi_square_below(gap / distance) >= certainty)]
        if not len(active):
            break
        visited = order[active, step]
        for leaf in np.unique(visited):
            rows = active[visited == leaf]
            some = leaves[leaf]
            # Rounded, so that equal vectors tie wherever they lie in a block.
            found = np.round(queries[rows] @ vectors[some].T, 13)
            found[query_ids[rows][:, None] == ids[some]] = -np.inf
            scores = np.hstack([best[rows], found])
            places = np.hstack([place[rows], np.broadcast_to(some, found.shape)])
            top = np.lexsort((ids[places], -scores), axis=1)[:, :k]
            best[rows], place[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
    row, column = np.nonzero(np.isfinite(best))
    chosen = place[row, column]
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[chosen],
                         "score": (queries[row] * vectors[chosen]).sum(1)})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = 0.97,
            shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """Each query's k nearest vectors by inner product: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding; only vectors of the query's length are compared.
    ``certainty`` is the chance, for each neighbour, that the search does not stop before it.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do
    rows without id. Ties go to the smaller vec_id. Of rows with one id, one is a query.
    """
    keep = usable() & F.col("vec_id").isNotNull()
    vectors = vectors.where(keep).select("vec_id", "embedding")
    queries = queries.where(keep).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_rows) or 1
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    size = F.size("embedding").alias("size")
    stored = vectors.select("*", size, dealt(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("*", size, dealt(blocks).alias("block"), every(shards).alias("shard"))

    def run(key: tuple, stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if stored.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        matrix = lambda frame: np.stack(frame["embedding"].to_numpy()).astype(np.float64)
        return search(matrix(stored), stored["vec_id"].to_numpy(), matrix(asked), asked["vec_id"].to_numpy(), k, certainty)

    keys = ["size", "shard", "block"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        run, "query_id long, vec_id long, score double")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
