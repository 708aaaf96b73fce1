"""Hashtag co-use graphs: clusters and centrality.

Both analyses read the posts once: each record's set of distinct hashtags
is written to the shared checkpoint folder, and the vertices and the
weighted edges are derived from that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.graph import connected_components, weighted_pagerank
from wordtide.plans.hashtags import pair_counts, record_tag_sets
from wordtide.session import checkpoint_root


def _graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(lines.sparkSession)
    sets = record_tag_sets(lines).checkpoint(eager=True)
    vertices = sets.select(F.explode("tags").alias("v")).distinct()
    return vertices, pair_counts(sets)


def hashtag_graph_components(lines: DataFrame, min_posts: int = 2) -> DataFrame:
    """Clusters of hashtags joined by co-use in at least ``min_posts`` posts.

    Columns: hashtag, component (smallest hashtag of the cluster), size.
    """
    vertices, pairs = _graph(lines)
    edges = (pairs.where(F.col("posts") >= F.lit(min_posts))
             .select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst")))
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("v").alias("hashtag"), "component", "size")


def hashtag_pagerank(lines: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of hashtags in the graph of co-use, weighted by shared posts.

    Columns: hashtag, score (scores sum to 1).
    """
    vertices, pairs = _graph(lines)
    edges = pairs.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"),
                         F.col("posts").alias("weight")).union(
        pairs.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"),
                     F.col("posts").alias("weight")))
    ranks = weighted_pagerank(vertices, edges, damping)
    return ranks.select(F.col("v").alias("hashtag"), "score")
