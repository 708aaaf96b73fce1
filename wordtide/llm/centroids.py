"""Exact k-means clustering over zone maps that follow a Hilbert curve.

Vectors are rounded down to a grid of integers, so sums, means and distances are exact and do
not depend on how the rows are spread. They are sorted along a Hilbert curve and cut into
blocks of neighbours, each with a box: the least and the largest value of every component. The
distance from a box to each centroid bounds those of its vectors, which leaves a few candidate
centroids for the block. Its vectors are compared with these alone, all at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.materialize import written

BLOCK = 256
CURVE_COMPONENTS, CURVE_BITS = 8, 7
TASK_ROWS = 200_000
#: Larger components are left out: squared distances would no longer fit a 64-bit number.
LARGEST = 2.0**20


def on_grid(vector: str, components: int, steps: int) -> Column:
    """The vector's components times ``steps``, rounded down; null for vectors that take no part."""
    good = (F.size(vector) == components) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= LARGEST))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("int")))


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of small whole numbers (below 2^bits) on a Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    count = len(x)
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(count):
            # Turn and mirror the part of space that the higher bits lead to.
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(high, bit - 1, swap)
            x[i] ^= swap
    for i in range(1, count):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(count):
            place = place << 1 | (x[i] >> b & 1)
    return place


def candidate_centroids(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be the nearest of some vector in the box, in order."""
    low, high = low.astype(np.int64), high.astype(np.int64)
    near = (np.maximum(np.maximum(low - centroids, centroids - high), 0) ** 2).sum(1)
    far = (np.maximum(centroids - low, high - centroids) ** 2).sum(1)
    return np.flatnonzero(near <= far.min())


def assign(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector in a block (the first of equals), and its squared distance."""
    some = candidate_centroids(low, high, centroids)
    # Products of whole numbers are exact in floating point up to 2^53, and much faster.
    largest = max(int(np.abs(part.astype(np.int64)).max()) for part in (low, high, centroids))
    exact = np.float64 if 4 * vectors.shape[1] * largest**2 < 2**53 else np.int64
    rows, centres = vectors.astype(exact), centroids[some].astype(exact)
    away = (centres**2).sum(1) - 2 * rows @ centres.T
    best = away.argmin(1)
    distance = away[np.arange(len(rows)), best] + (rows**2).sum(1)
    return some[best], distance.astype(np.int64)


def _in_blocks(rows: DataFrame, components: int) -> DataFrame:
    """The vectors (vec_id, grid) as blocks of neighbours along the curve, with their boxes."""
    spread = rows.agg(F.count(F.lit(1)).alias("n"), *[
        F.struct(F.var_pop(F.get("grid", F.lit(i))).alias("spread"), F.min(F.get("grid", F.lit(i))).alias("low"),
                 F.max(F.get("grid", F.lit(i))).alias("high"), F.lit(i).alias("i")) for i in range(components)]).first()
    widest = sorted(spread[1:], key=lambda side: -(side["spread"] or 0))[:CURVE_COMPONENTS]
    low = np.array([side["low"] or 0 for side in widest])
    width = np.maximum([(side["high"] or 0) - (side["low"] or 0) + 1 for side in widest], 1)
    sides = [side["i"] for side in widest]

    @F.pandas_udf("long")
    def place(grid):
        points = np.stack(grid.to_numpy())[:, sides].astype(np.int64)
        return type(grid)(hilbert_places((points - low << CURVE_BITS) // width, CURVE_BITS))

    # Equal vectors share a place; the hash of the id parts them, however many there are.
    placed = rows.withColumns({"_place": place("grid"), "_order": F.xxhash64("vec_id", "grid")})
    parts = -(-spread["n"] // TASK_ROWS) or 1
    ordered = placed.repartitionByRange(parts, "_place", "_order").sortWithinPartitions("_place", "_order", "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = batch["grid"].flatten().to_numpy().reshape(-1, components)
            starts = np.arange(0, batch.num_rows, BLOCK)
            ids = pa.ListArray.from_arrays(pa.array(np.append(starts, batch.num_rows), pa.int32()), batch["vec_id"])
            blocks = [grid[start:start + BLOCK] for start in starts]
            columns = [[f(block).astype(np.int32).tobytes() for block in blocks]
                       for f in (lambda b: b.min(0), lambda b: b.max(0), lambda b: b)]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.binary()) for c in columns)],
                                             ["vec_ids", "low", "high", "grid"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return ordered.select("vec_id", "grid").mapInArrow(
        run, f"vec_ids array<{kind}>, low binary, high binary, grid binary")


def _read(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block: its row, its vectors, their centroids and the squared distances."""
    for i in range(batch.num_rows):
        low, high, grid = (np.frombuffer(batch[name][i].as_py(), np.int32) for name in ("low", "high", "grid"))
        vectors = grid.reshape(-1, centroids.shape[1])
        yield i, vectors, *assign(vectors, low, high, centroids)


def _sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Per centroid with vectors: their number, their summed distance and their summed components."""
    count, components = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, components + 2), np.int64)
        for batch in batches:
            for _, vectors, cluster, distance in _read(batch, centroids):
                np.add.at(total, cluster, np.column_stack([np.ones_like(distance), distance, vectors]))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int64()),
                                          "sums": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    # One row for each centroid comes back, however many vectors there are.
    parts = blocks.mapInArrow(run, "cluster long, sums array<long>").groupBy("cluster")
    rows = parts.agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(components + 2)]).alias("sums")).collect()
    return {row["cluster"]: (row["sums"][0], row["sums"][1], row["sums"][2:]) for row in rows}


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64,
                    steps: int = 64, seed: int = 1) -> DataFrame:
    """Vectors (vec_id, embedding) with their cluster after ``rounds`` of k-means.

    Returns vec_id, cluster, distance (squared, on the grid of 1/``steps``), cluster_inertia and
    inertia (distances summed over the cluster and over all) and centroid_sha256, a digest of the
    centroid's components. The first centroids are the vectors whose ids have the smallest hashes,
    so ``seed`` chooses them. Clusters left empty keep their centroid; equally near centroids go by number.

    Vectors of another length, or with null, non-finite or huge (over 2^20) components are left out.
    Repeated rows count each time. Rows without an id are clustered, but are no first centroid.
    """
    rows = vectors.select("vec_id", on_grid("embedding", components, steps).alias("grid")).where("grid is not null")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.where("vec_id is not null").orderBy(name, "grid").limit(clusters).select("grid").collect()
    centroids = np.array([row["grid"] for row in first], np.int64).reshape(-1, components)
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long, " \
             "cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return rows.sparkSession.createDataFrame([], schema)
    blocks = written(_in_blocks(rows, components))
    for _ in range(rounds):
        for cluster, (count, _, sums) in _sums(blocks, centroids).items():
            centroids[cluster] = [total // count for total in sums]
    inertia = {cluster: distance for cluster, (_, distance, _) in _sums(blocks, centroids).items()}
    digests = pa.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])
    by_cluster, total = np.array([inertia.get(c, 0) for c in range(len(centroids))]), sum(inertia.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, cluster, distance in _read(batch, centroids):
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_ids"][i].values, pa.array(cluster, pa.int32()), pa.array(distance),
                     pa.array(by_cluster[cluster]), pa.array(np.full(len(cluster), total)), digests.take(pa.array(cluster))],
                    ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(run, schema)
