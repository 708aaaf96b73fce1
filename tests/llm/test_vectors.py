"""Vector search and vector links against all pairs."""

import numpy as np

from wordtide.llm.neighbours import nearest
from wordtide.llm.vector_links import link_recall, link_vectors

KIND = "vec_id long, embedding array<float>"


def vectors(spark, count=700):
    random = np.random.default_rng(3)
    rows = random.standard_normal((count, 16))
    rows[100:200] = rows[100] + 0.05 * random.standard_normal((100, 16))  # near copies
    rows[300:320] = rows[300]                                              # copies
    rows = rows.astype(np.float32)
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [None] * 16), (9005, [float("nan")] * 16),
           (9006, [float("inf")] * 16), (None, [1.0] * 16), (9007, [1.0, 2.0])]
    return rows.astype(float), spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, KIND)


def test_nearest(spark):
    rows, table = vectors(spark)
    found = nearest(table, table.where("vec_id % 20 = 0"), k=20, shard_rows=200, block_rows=16).collect()
    hits = 0
    for query in range(0, len(rows), 20):
        products = np.round(rows @ rows[query], 10)
        products[query] = -np.inf
        want = np.lexsort((np.arange(len(rows)), -products))[:20].tolist()
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert np.allclose([r.score for r in mine], rows[[r.vec_id for r in mine]] @ rows[query])
        hits += len({r.vec_id for r in mine} & set(want))
    assert hits / (20 * len(range(0, len(rows), 20))) > 0.95
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_links(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in link_vectors(table, shard_rows=150).collect()}
    links = linked.sum(1) - 1
    mine = np.array([got[i].n_links for i in range(len(rows))])
    assert (mine <= links).all() and mine.sum() >= 0.98 * links.sum()
    assert {got[i].component_id for i in range(100, 200)} == {100} and got[300].n_links == 19
    assert all(got[i].n_links == 0 and got[i].kept for i in range(9001, 9008)) and len(got) == len(rows) + 8
    assert link_vectors(table.limit(0)).count() == 0


def test_links_of_pairs_between_many_shards(spark):
    random = np.random.default_rng(5)
    first, away = (x / np.linalg.norm(x, axis=1)[:, None] for x in random.standard_normal((2, 10_000, 64)))
    away -= (away * first).sum(1)[:, None] * first
    away /= np.linalg.norm(away, axis=1)[:, None]
    second = 0.955 * first + np.sqrt(1 - 0.955 ** 2) * away
    rows = [(i, r.tolist()) for i, r in enumerate(np.vstack([first, second]))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = link_vectors(table, shard_rows=150)  # 400 centres
    found = found.cache()
    assert link_recall(found) == 1 and found.where("audited_links is not null").count() == 4000
    assert found.where("n_links = 1 and component_id = vec_id % 10000").count() >= 19_998
    found.unpersist()
