"""Iterative graph algorithms over edge DataFrames.

Each round is a few distributed joins and aggregations.  The round's state is
written into the shared folder named by ``spark.checkpoint.dir``: that cuts both the lineage (a lost executor costs
one round) and the logical plan, which would otherwise double every round
because the state is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.materialize import written
from wordtide.session import checkpoint_root


def _keep(df: DataFrame, round_no: int) -> DataFrame:
    """Materialise the round's state in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has a column ``v``; ``edges`` has ``src`` and ``dst`` (either direction
    is enough). Each round links every vertex's larger neighbours, then its smaller ones,
    to the smallest vertex that it knows. This halves distances, so the number of rounds
    grows with the logarithm of a component's width. Returns (v, component).
    """
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    links, before = written(links), None
    for _ in range(max_rounds):
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.where(F.col("b") > F.col("a")).join(lowest, "a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        linked = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        links = written(linked.select("link.*").where("a != b").distinct())
    else:
        raise RuntimeError("connected components did not converge")
    found = links.select(F.col("a").alias("v"), F.col("b").alias("component"))
    return (vertices.select("v").distinct().join(found, "v", "left")
            .select("v", F.coalesce("component", "v").alias("component")))


def weighted_pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                      tol: float = 1e-6, max_rounds: int = 500) -> DataFrame:
    """PageRank over directed weighted edges (src, dst, weight).

    Each vertex passes ``damping`` of its score to its out-neighbours in
    proportion to edge weight; vertices without out-edges spread theirs
    evenly over all vertices, and 1 - damping is spread evenly too.  Scores
    sum to 1.  Rounds stop once no score changes by more than ``tol``
    relative to itself, which leaves an error of about tol * d / (1 - d).
    Returns (v, score).
    """
    vertices = _keep(vertices.select("v").distinct(), 0)
    n = vertices.count()
    if n == 0:
        return vertices.select("v", F.lit(0.0).alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans = _keep(edges.join(out_w, "src")
                  .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")), 0)
    has_out = out_w.select(F.col("src").alias("v"), F.lit(True).alias("has_out"))
    ranks = (vertices.join(has_out, "v", "left")
             .select("v", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("score")))
    ranks = _keep(ranks, 0)
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("score")))).first()[0] or 0.0
    for round_no in range(1, max_rounds + 1):
        spread = (1.0 - damping) / n + damping * dangling / n
        inflow = (trans.join(ranks.select(F.col("v").alias("src"), "score"), "src")
                  .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("inflow")))
        new = (ranks.join(inflow, ranks.v == inflow.dst, "left")
               .select("v", "has_out", F.col("score").alias("old"),
                       (F.lit(spread) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                       .alias("score")))
        new = _keep(new, round_no)
        stats = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling")).first()
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            return ranks.select("v", "score")
    raise RuntimeError("PageRank did not converge")
