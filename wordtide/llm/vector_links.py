"""Near-duplicate vectors by cosine, found by walking a graph of near neighbours.

Vectors are put in the shards of their nearest centres, so shards overlap. By how much
is measured: a set of vectors is compared with all rows, and every vector goes to as many
shards as it takes for their links to meet in one. In each shard
every vector is joined to near ones and a few random ones, less those that another
neighbour leads to (robust pruning). The lists that a vector has in its shards are united.
The searches start at a shard's medoids, follow the best neighbours found so far, and
expand every vector within range until no new one turns up. Links are checked in double
precision. A shard with too many vectors is split, and each part is searched for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.neighbours import usable
from wordtide.operators.graph import connected_components
from wordtide.operators.materialize import written

OVERLAP, MOST_OVERLAP = 3, 64  # shards that each vector is put in
AUDITED = 4000  # vectors that are compared with all others
CANDIDATES = 40
DEGREE = 20
SLACK = 1.2  # how much longer a way around may be for a neighbour to be pruned
BEAM = 24
MEDOIDS = 8
BLOCK = 256


def robust_prune(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Up to DEGREE neighbours of each unit vector, by row number; -1 fills the rest."""
    count = len(vectors)
    random = np.random.default_rng(seed)
    near = min(CANDIDATES, count)
    out = np.full((count, DEGREE), -1)
    for start in range(0, count, BLOCK):
        rows = np.arange(start, min(count, start + BLOCK))
        likeness = vectors[rows] @ vectors.T
        pool = np.hstack([np.argpartition(-likeness, near - 1, axis=1)[:, :near],
                          random.integers(0, count, (len(rows), DEGREE))])
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(likeness, pool, 1), 0))
        away[pool == rows[:, None]] = np.inf
        some = vectors[pool]
        for pick in range(DEGREE):
            # The last places are for neighbours far away, which lead out of dense groups.
            if pick == DEGREE - 4:
                away[:, :near] = np.inf
            best = away.argmin(1)
            found = np.isfinite(away[np.arange(len(rows)), best])
            out[rows[found], pick] = pool[found, best[found]]
            chosen = some[np.arange(len(rows)), best]
            between = np.sqrt(np.maximum(2 - 2 * np.einsum("ijk,ik->ij", some, chosen), 0))
            away[SLACK * between <= away] = np.inf
            away[np.arange(len(rows)), best] = np.inf
    return out


def range_search(vectors: np.ndarray, edges: list[np.ndarray], queries: np.ndarray, least: float,
                 starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of at least ``least`` that the walks come upon."""
    ends = np.concatenate([[0], np.cumsum([len(e) for e in edges])])
    flat = np.concatenate(edges) if len(ends) > 1 else np.empty(0, np.int64)
    pairs_q, pairs_v = [], []
    count = len(vectors)
    for begin in range(0, len(queries), BLOCK):
        asked = queries[begin:begin + BLOCK]
        seen = np.zeros(len(asked) * count, bool)
        new = (np.arange(len(asked))[:, None] * count + starts).ravel()
        beam = np.empty(0, np.int64)  # query * count + vector, with its cosine and whether it was expanded
        cosine, done = np.empty(0), np.empty(0, bool)
        while len(new):
            seen[new] = True
            row, node = np.divmod(new, count)
            found = np.einsum("ij,ij->i", asked[row], vectors[node])
            close = found >= least
            pairs_q.append(row[close] + begin)
            pairs_v.append(node[close])
            beam, cosine = np.concatenate([beam, new]), np.concatenate([cosine, found])
            done = np.concatenate([done, np.zeros(len(new), bool)])
            order = np.lexsort((-cosine, beam // count))
            beam, cosine, done = beam[order], cosine[order], done[order]
            owner = beam // count
            first = np.searchsorted(owner, owner)
            # Vectors in range stay until they are expanded, however many there are.
            stay = (np.arange(len(beam)) - first < BEAM) | ((cosine >= least) & ~done)
            beam, cosine, done, owner = beam[stay], cosine[stay], done[stay], owner[stay]
            waiting = np.flatnonzero(~done)
            lead = np.append(True, owner[waiting][1:] != owner[waiting][:-1])[:len(waiting)]
            expand = waiting[lead | (cosine[waiting] >= least)]
            done[expand] = True
            new = []
            for part in np.array_split(expand, -(-len(expand) // 20_000) or 1):
                row, node = np.divmod(beam[part], count)
                sizes = ends[node + 1] - ends[node]
                where = np.repeat(ends[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                next_ = np.repeat(row, sizes) * count + flat[where]
                next_ = np.unique(next_[~seen[next_]])
                seen[next_] = True
                new.append(next_)
            new = np.concatenate(new)
    return np.concatenate(pairs_q), np.concatenate(pairs_v)


def _forest(pairs: np.ndarray, count: int) -> np.ndarray:
    """The smallest row that the pairs join each of ``count`` rows to."""
    lowest = np.arange(count)
    while len(pairs):
        a, b = lowest[pairs[:, 0]], lowest[pairs[:, 1]]
        if (a == b).all():
            return lowest
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest != lowest[lowest]).any():
            lowest = lowest[lowest]
    return lowest


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _by_size(picked: pd.DataFrame) -> dict[int, pd.DataFrame]:
    return {size: some.reset_index(drop=True) for size, some in picked.groupby(picked["unit"].map(len))}


def closest(units: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the ``count`` nearest centres of each unit vector, nearest first."""
    count = min(count, len(centres))
    out = [np.empty((0, count), np.int64)]
    for some in np.array_split(units, -(-len(units) * len(centres) // 4_000_000) or 1):
        likeness = some @ centres.T
        top = np.argpartition(-likeness, count - 1, axis=1)[:, :count]
        order = np.argsort(-np.take_along_axis(likeness, top, 1), axis=1, kind="stable")
        out.append(np.take_along_axis(top, order, 1))
    return np.concatenate(out)


def meeting_rank(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of its nearest centres each side of a pair needs until they share one."""
    needed, left = np.full(len(a), a.shape[1]), np.arange(len(a))
    for k in range(a.shape[1]):
        met = (a[left, :k + 1] == b[left, k:k + 1]).any(1) | (b[left, :k + 1] == a[left, k:k + 1]).any(1)
        needed[left[met]] = k + 1
        left = left[~met]
    return needed


def _audit(units: DataFrame, centres: dict[int, np.ndarray], least: float) -> pd.DataFrame:
    """The links of AUDITED vectors to all rows: vec_id, needed (see ``meeting_rank``) and links."""
    picked = units.orderBy(F.xxhash64("vec_id", F.lit("audit")), "vec_id").limit(AUDITED).select("vec_id", "unit").toPandas()
    asked = {}
    for size, some in _by_size(picked).items():
        if size in centres:
            matrix = _matrix(some["unit"])
            asked[size] = some["vec_id"].to_numpy(), matrix, closest(matrix, centres[size], MOST_OVERLAP)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in _by_size(batch).items():
                if size not in asked:
                    continue
                names, matrix, near = asked[size]
                for start in range(0, len(some), BLOCK):
                    block = some.iloc[start:start + BLOCK]
                    own = _matrix(block["unit"])
                    row, query = np.nonzero(own @ matrix.T >= least)
                    other = block["vec_id"].to_numpy()[row] != names[query]
                    row, query = row[other], query[other]
                    met, place = np.unique(row, return_inverse=True)
                    needed = meeting_rank(closest(own[met], centres[size], MOST_OVERLAP)[place], near[query])
                    found = pd.DataFrame({"vec_id": names[query], "needed": needed, "links": block["n"].to_numpy()[row]})
                    yield found.groupby(["vec_id", "needed"], as_index=False).sum()

    found = units.select("vec_id", "n", "unit").mapInPandas(compare, "vec_id long, needed long, links long")
    # At most MOST_OVERLAP rows for each audited vector.
    links = found.groupBy("vec_id", "needed").agg(F.sum("links").alias("links")).toPandas()
    return picked[["vec_id"]].merge(links, "left", "vec_id").fillna({"needed": 0, "links": 0}).astype("int64")


def overlap_for(audit: pd.DataFrame, recall: float) -> int:
    """The fewest shards for each vector at which the audited vectors find ``recall`` of their links on average."""
    linked = audit[audit["links"] > 0]
    share = linked["links"] / linked.groupby("vec_id")["links"].transform("sum")
    met = share.groupby(linked["needed"]).sum().sort_index().cumsum()
    enough = met.index[met >= recall * linked["vec_id"].nunique() - 1e-9]
    return max(OVERLAP, int(enough[0])) if len(enough) else OVERLAP


def _shards(units: DataFrame, least: float, recall: float, shard_rows: int,
            most_centres: int) -> tuple[DataFrame, pd.DataFrame]:
    """Each vector in its nearest shards, with the parts that a large shard is split into; and the audit."""
    count = units.count()
    picked = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(most_centres, -(-OVERLAP * count // shard_rows) or 1))
    centres = {size: _matrix(some["unit"]) for size, some in _by_size(picked.toPandas()).items()}
    audit = _audit(units, centres, least)
    overlap = overlap_for(audit, recall)

    @F.pandas_udf("array<long>")
    def nearest(units: pd.Series) -> pd.Series:
        out = [pd.Series([], dtype=object)]
        for size, some in units.groupby(units.map(len)):
            near = np.sort(closest(_matrix(some), centres[size], overlap), 1) if size in centres else np.zeros((len(some), 1), int)
            out.append(pd.Series(list(near), some.index))
        return pd.concat(out).reindex(units.index)

    # Kept as a table: a vector must not change shards when a task runs again.
    placed = written(units.withColumn("shards", nearest("unit")).withColumn("size", F.size("unit")))
    placed = placed.withColumn("shard", F.explode("shards"))
    parts = placed.groupBy("size", "shard").agg(F.ceil(F.count(F.lit(1)) / (4 * shard_rows)).cast("long").alias("parts"))
    placed = placed.join(F.broadcast(parts), ["size", "shard"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    return placed, audit.groupby("vec_id", as_index=False)["links"].sum()


def link_vectors(vectors: DataFrame, least: float = 0.95, shard_rows: int = 1500, most_centres: int = 32_768,
                 recall: float = 0.9999) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept and audited_links.

    Vectors with a cosine of at least ``least`` are linked; component_id is the smallest
    vec_id that links reach, and ``kept`` says that it is the row's own. Vectors that are
    null, zero or hold null or non-finite components, and rows without id, have no links.
    Equal vectors are searched for once. At most ``most_centres`` centres reach all tasks.

    AUDITED vectors, chosen by a hash of their ids, are compared with all rows. Shards overlap
    until that set can meet ``recall`` of its links. ``audited_links`` holds the exact number of
    links of these vectors, to set against n_links (see ``link_recall``), and is null for all others.
    """
    fit = usable() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("same"))
    classes = (rows.where(fit).groupBy("same", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("n")))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    units = classes.withColumn("norm", norm).select(
        "vec_id", "n", F.transform("embedding", lambda x: x.cast("double") / F.col("norm")).alias("unit"))
    placed, audit = _shards(written(units), least, recall, shard_rows, most_centres)

    def build(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        ids = group["vec_id"].to_numpy()
        edges = robust_prune(_matrix(group["unit"]), int(key[1]))
        return pd.DataFrame({"vec_id": ids, "to": [ids[e[e >= 0]] for e in edges]})

    graph = (placed.groupBy("size", "shard", "part").applyInPandas(build, "vec_id long, to array<long>")
             .groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("to"))).alias("to")))
    nodes = placed.join(graph, "vec_id").withColumn("asks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    asked = (placed.withColumnRenamed("part", "asks")
             .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    asked = asked.toDF(*asked.columns)  # columns of its own, although it comes from the same table
    keys = ["size", "shard", "part", "asks"]

    def walk(key: tuple, nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if nodes.empty or asked.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "lowest": []})
        nodes, asked = nodes.sort_values("vec_id"), asked.sort_values("vec_id")
        ids, own = nodes["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        units = _matrix(nodes["unit"])
        sources = np.repeat(np.arange(len(ids)), nodes["to"].map(len))
        targets = np.concatenate(nodes["to"].to_numpy())
        at = np.minimum(np.searchsorted(ids, targets), len(ids) - 1)
        here = ids[at] == targets
        both = np.unique(np.concatenate([sources[here] * len(ids) + at[here], at[here] * len(ids) + sources[here]]))
        edges = np.split(both % len(ids), np.searchsorted(both // len(ids), np.arange(1, len(ids))))
        medoids = np.unique(np.append(np.argmax(units @ units.mean(0)), np.linspace(0, len(ids) - 1, MEDOIDS).astype(int)))
        query, node = range_search(units, edges, _matrix(asked["unit"]), least, medoids)
        if key[2] == key[3]:  # a link that was found from one side only counts for both
            links = np.unique(np.concatenate([query * len(ids) + node, node * len(ids) + query]))
            query, node = np.divmod(links, len(ids))
        # Two vectors may share several shards: the first of them counts the link.
        theirs, mine = np.stack(nodes["shards"].to_numpy()), np.stack(asked["shards"].to_numpy())
        shared = np.full(len(query), np.iinfo(np.int64).max)
        for i in range(mine.shape[1]):
            for j in range(theirs.shape[1]):
                same = mine[query, i] == theirs[node, j]
                shared[same] = np.minimum(shared[same], mine[query, i][same])
        counted = (shared == key[1]) & (own[query] != ids[node])
        query, node = query[counted], node[counted]
        links = np.bincount(query, nodes["n"].to_numpy()[node], len(own)).astype(np.int64)
        names = np.unique(np.concatenate([own, ids]))
        lowest = names[_forest(np.stack([np.searchsorted(names, own[query]), np.searchsorted(names, ids[node])], 1),
                               len(names))[np.searchsorted(names, own)]]
        some = links > 0
        return pd.DataFrame({"vec_id": own[some], "links": links[some], "lowest": lowest[some]})

    found = written(nodes.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        walk, "vec_id long, links long, lowest long"))
    joined = found.select(F.col("vec_id").alias("src"), F.col("lowest").alias("dst"))
    components = connected_components(found.select(F.col("vec_id").alias("v")), joined).withColumnRenamed("v", "vec_id")
    totals = found.groupBy("vec_id").agg(F.sum("links").alias("links")).join(components, "vec_id")
    exact = vectors.sparkSession.createDataFrame(audit, "vec_id long, audited long")
    named = classes.join(totals, "vec_id", "left").join(F.broadcast(exact), "vec_id", "left").select(
        "same", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"), (F.col("audited") + F.col("n") - 1).alias("audited_links"))
    linked = rows.where(fit).join(named, ["same", "embedding"]).select("vec_id", "n_links", "component_id", "audited_links")
    alone = rows.where(~fit).select("vec_id", F.lit(0).cast("long"), F.col("vec_id"), F.lit(None).cast("long"))
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return linked.union(alone).select("vec_id", "n_links", "component_id", kept.alias("kept"), "audited_links")


def link_recall(links: DataFrame) -> float:
    """The share of the audited vectors' links that were found; 1 if they have none."""
    row = links.where("audited_links > 0").agg(F.sum("n_links"), F.sum("audited_links")).first()
    return row[0] / row[1] if row[1] else 1.0
