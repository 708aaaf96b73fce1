"""Connected components against a plain union-find."""

import random

from wordtide.operators.graph import connected_components


def test_components_match_union_find(spark):
    random.seed(3)
    edges = [(i, i + 1) for i in range(300)]                      # a long chain
    edges += [(1000, 1000 + i) for i in range(1, 200)]            # a hub
    edges += [(random.randrange(2000, 2400), random.randrange(2000, 2400)) for _ in range(250)] + [(5, 5)]
    random.shuffle(edges)
    parent = {v: v for edge in edges for v in edge} | {9999: 9999}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    vertices = spark.createDataFrame([(v,) for v in parent], "v long")
    got = connected_components(vertices, spark.createDataFrame(edges, "src long, dst long"))
    assert dict(map(tuple, got.collect())) == {v: root(v) for v in parent}
