"""Laws and brute-force checks for analyses without reference SQL."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import lines_df
from wordtide import jobs
from wordtide.plans import activity, approx, graphs, hashtags, incremental, landing, models
from wordtide.sources.sinks import write_counts
from wordtide.sources.counts import count_pairs
from wordtide.sources.tables import post_lines, review_lines


@pytest.fixture(scope="module")
def any_hour(spark, sf001):
    return {r["hashtag"]: r["n"] for r in jobs.hashtag_ranking_any_hour(spark, sf001).collect()}


def test_repartitioning_and_doubling(spark, sf001):
    lines = post_lines(spark, sf001)
    base = {r["hashtag"]: r["n"] for r in hashtags.night_hashtag_ranking(lines).collect()}
    spread = {r["hashtag"]: r["n"] for r in
              hashtags.night_hashtag_ranking(lines.repartition(13)).collect()}
    doubled = {r["hashtag"]: r["n"] for r in
               hashtags.night_hashtag_ranking(lines.unionByName(lines)).collect()}
    assert spread == base
    assert doubled == {k: 2 * v for k, v in base.items()}


def test_hour_profile_sums_to_ranking(spark, sf001, any_hour):
    prof = jobs.hashtag_hour_profile(spark, sf001).groupBy("hashtag").agg(F.sum("n").alias("n"))
    assert {r["hashtag"]: r["n"] for r in prof.collect()} == any_hour


def test_folded_ranking_ignores_accents_and_case(spark):
    # Made-up posts for the test.
    lines = lines_df(spark, ["1\t#Eleição2014 #AÇÃO #acao\tx\tx\tx\tx\tx\tWed Oct 15 18:00:00 +0000 2014"])
    got = {r["hashtag"]: r["n"] for r in hashtags.folded_hashtag_ranking(lines).collect()}
    assert got == {"#eleicao2014": 1, "#acao": 2}


def test_dedup_laws(spark, sf001):
    out = jobs.post_line_dedup(spark, sf001)
    assert out.groupBy("source_file", "line_no").count().where("count > 1").count() == 0
    assert out.exceptAll(post_lines(spark, sf001)).count() == 0
    again = landing.line_dedup(out)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0


def test_deduplicated_ranking_bounded(spark, sf001, any_hour):
    for r in jobs.deduplicated_hashtag_ranking(spark, sf001).collect():
        assert r["n"] <= any_hour[r["hashtag"]]


def test_landing_partitions_input(spark, sf001):
    lines = post_lines(spark, sf001)
    landed, quarantine = landing.post_landing(lines)
    assert landed.count() + quarantine.count() == lines.count()
    rl = review_lines(spark, sf001)
    landed, quarantine = landing.review_landing(rl)
    assert landed.count() + quarantine.count() == rl.count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_folded_post_text_is_ascii_and_stable(spark, sf001):
    from wordtide.functions.text import fold_ascii
    df = jobs.folded_post_text(spark, sf001)
    assert df.where(F.col("folded").rlike(r"[^\x00-\x7F]")).count() == 0
    assert df.where(F.lower(fold_ascii("folded")) != F.col("folded")).count() == 0


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {r["hashtag"]: r["authors"] for r in jobs.hashtag_reach(spark, sf001).collect()}
    for r in jobs.approx_distinct_authors_per_hashtag(spark, sf001).collect():
        e = exact[r["hashtag"]]
        assert abs(r["authors"] - e) <= 0.05 * e and (e > 100 or r["authors"] == e)


def test_approx_distinct_per_day(spark, sf001):
    recs = hashtags.hashtag_records(post_lines(spark, sf001), day_label=True)
    exact = {r["day_label"]: r["c"] for r in
             recs.where("day_label IS NOT NULL").select("day_label", F.explode("tags").alias("h"))
             .groupBy("day_label").agg(F.count_distinct("h").alias("c")).collect()}
    got = {r["day_label"]: r["distinct_hashtags"]
           for r in jobs.approx_distinct_hashtags_per_day(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= 0.05 * e and (e > 100 or got[k] == e)


@pytest.mark.parametrize("phi", [0.001, 0.01])
def test_heavy_hitters_bounds(spark, sf001, any_hour, phi):
    total = sum(any_hour.values())
    got = {r["hashtag"]: r["n"] for r in
           approx.approx_top_hashtags(post_lines(spark, sf001), phi).collect()}
    for h, c in any_hour.items():
        if c > phi * total:
            assert h in got
        if c < phi * total / 2:
            assert h not in got
    for h, n in got.items():
        assert abs(n - any_hour[h]) <= phi * total / 2


def test_hashed_phrase_counts_are_exact_for_frequent_phrases(spark, sf001):
    lines = review_lines(spark, sf001)
    exact = {r["phrase"]: r["n"] for r in jobs.review_phrase_ranking(spark, sf001).collect()}
    t = 3
    got = {r["phrase"]: r["n"] for r in approx.approx_review_phrase_counts(lines, t).collect()}
    assert got == {p: c for p, c in exact.items() if c >= t}


def test_length_quantiles_ranks(spark, sf001):
    from wordtide.functions.times import four_digit_year
    from wordtide.sources.reviews import with_review_fields
    df = with_review_fields(review_lines(spark, sf001), text=True, created_at=True)
    df = df.where("text IS NOT NULL AND created_at IS NOT NULL")
    rows = df.select(four_digit_year("created_at").alias("y"), "text").collect()
    by_year = defaultdict(list)
    for r in rows:
        if r["y"] is not None:
            t = r["text"].rstrip(" ")
            by_year[r["y"]].append(0 if t == "" else len(t.split(" ")))
    out = {r["year"]: r for r in jobs.approx_review_length_quantiles(spark, sf001).collect()}
    assert out.keys() == by_year.keys()
    for y, lens in by_year.items():
        lens.sort()
        n = len(lens)
        assert out[y]["reviews"] == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            v = out[y][col]
            assert v in lens
            lo, hi = lens.index(v), n - 1 - lens[::-1].index(v)
            target = math.ceil(q * n) - 1
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _pairs(spark, root):
    recs = hashtags.hashtag_records(post_lines(spark, root)).select("tags").collect()
    pairs = Counter()
    tags = set()
    for r in recs:
        s = sorted(set(r["tags"]))
        tags.update(s)
        for i, a in enumerate(s):
            for b in s[i + 1:]:
                pairs[(a, b)] += 1
    return tags, pairs


def test_cooccurrence_and_components_brute_force(spark, sf001):
    tags, pairs = _pairs(spark, sf001)
    got = {(r["tag_a"], r["tag_b"]): r["posts"] for r in
           jobs.hashtag_cooccurrence_pairs(spark, sf001).collect()}
    assert got == dict(pairs)
    parent = {t: t for t in tags}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for (a, b), c in pairs.items():
        if c >= 2:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for t in tags:
        members[find(t)].append(t)
    want = {t: (min(m), len(m)) for m in members.values() for t in m}
    out = {r["hashtag"]: (r["component"], r["size"]) for r in
           graphs.hashtag_graph_components(post_lines(spark, sf001)).collect()}
    assert out == want


def test_pagerank_brute_force(spark, sf001):
    tags, pairs = _pairs(spark, sf001)
    tags = sorted(tags)
    n = len(tags)
    out_w = Counter()
    nbrs = defaultdict(list)
    for (a, b), c in pairs.items():
        nbrs[a].append((b, c))
        nbrs[b].append((a, c))
        out_w[a] += c
        out_w[b] += c
    r = {t: 1.0 / n for t in tags}
    for _ in range(300):
        dangling = sum(r[t] for t in tags if out_w[t] == 0)
        new = {t: 0.15 / n + 0.85 * dangling / n for t in tags}
        for u in tags:
            for v, c in nbrs[u]:
                new[v] += 0.85 * r[u] * c / out_w[u]
        r = new
    got = {row["hashtag"]: row["score"] for row in
           graphs.hashtag_pagerank(post_lines(spark, sf001)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for t in tags:
        assert abs(got[t] - r[t]) <= 1e-4 * r[t]


def test_event_time_laws(spark, sf001):
    times = jobs.post_event_time(spark, sf001)
    assert times.count() == post_lines(spark, sf001).count()
    per_hour = jobs.posts_per_utc_hour(spark, sf001).agg(F.sum("n")).first()[0]
    assert per_hour == times.where("event_time IS NOT NULL").count()
    late = jobs.post_arrival_lateness(spark, sf001).agg(F.sum("n")).first()[0]
    assert late == post_lines(spark, sf001).count()


def test_late_tolerant_windows_brute_force(spark):
    # Made-up posts for the test: on time, 7 hours late, offset time, unreadable.
    lines = [
        "1\t#a #b\tx\tx\tx\tx\tx\tWed Oct 15 18:10:00 +0000 2014\t2014-10-15",
        "2\t#a\tx\tx\tx\tx\tx\tWed Oct 15 09:10:00 +0000 2014\t2014-10-15",
        "3\t#a\tx\tx\tx\tx\tx\tWed Oct 15 15:30:00 -0300 2014\t2014-10-15",
        "4\t#a\tx\tx\tx\tx\tx\tWed Oct 15 xx:30:00 +0000 2014\t2014-10-15",
    ]
    df = lines_df(spark, lines).withColumn(
        "arrived_at", F.lit(dt.datetime(2014, 10, 15, 18, 30, tzinfo=dt.timezone.utc)))
    obs = Observation("late")
    out = hashtags.late_tolerant_hourly_hashtag_windows(df, observation=obs).collect()
    got = sorted((r["window_start"].hour, r["hashtag"], r["n"]) for r in out)
    assert got == [(18, "#a", 2), (18, "#b", 1)]
    assert obs.get["late"] == 1


def test_trending_windows_brute_force(spark, sf001):
    from wordtide.functions.times import post_event_time
    recs = hashtags.hashtag_records(post_lines(spark, sf001), need_time=False, created_at=True)
    rows = recs.select(post_event_time("created_at").alias("t"), "tags").collect()
    counts = Counter()
    for r in rows:
        if r["t"] is None:
            continue
        h = r["t"].replace(minute=0, second=0, microsecond=0)
        for tag in r["tags"]:
            for j in range(3):
                counts[(h - dt.timedelta(hours=j), tag)] += 1
    per_window = defaultdict(list)
    for (w, tag), c in counts.items():
        per_window[w].append((-c, tag))
    want = set()
    for w, items in per_window.items():
        for rank, (negc, tag) in enumerate(sorted(items)[:10], 1):
            want.add((w.replace(tzinfo=None), rank, tag, -negc))
    got = {(r["window_start"].replace(tzinfo=None), r["rank"], r["hashtag"], r["n"])
           for r in jobs.trending_hashtag_windows(spark, sf001).collect()}
    assert got == want


def test_anomalies_brute_force(spark, sf001):
    import statistics
    cells = {(r["day_label"], r["hour"]): r["n"] for r in
             jobs.posts_per_hour_day_squeezed(spark, sf001).collect()}
    by_hour = defaultdict(list)
    for (d, h), c in cells.items():
        by_hour[h].append(c)
    want = set()
    for (d, h), c in cells.items():
        m = statistics.median(by_hour[h])
        mad = statistics.median([abs(x - m) for x in by_hour[h]])
        if mad > 0 and abs((c - m) / (1.4826 * mad)) > 3.5:
            want.add((d, h))
    got = {(r["day_label"], r["hour"]) for r in jobs.hourly_volume_anomalies(spark, sf001).collect()}
    assert got == want and want


def test_top_k_per_hotel_and_authors(spark, sf001):
    top = jobs.title_word_top_k_per_hotel(spark, sf001)
    assert top.groupBy("hotel_id").agg(F.max("rank").alias("m")).where("m > 10").count() == 0
    authors = jobs.most_active_authors(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in authors] == list(range(1, len(authors) + 1))
    assert all(a["posts"] >= b["posts"] for a, b in zip(authors, authors[1:]))


def test_incremental_rerun_and_restart(spark, sf001, tmp_path, any_hour):
    lines = spark.read.parquet(os.path.join(sf001, "post_lines.parquet"))
    folder = str(tmp_path / "store")
    partial = incremental.incremental_hashtag_count_merge(lines, folder, stop_after=5)
    assert partial is not None
    full = incremental.incremental_hashtag_count_merge(lines, folder)
    again = incremental.incremental_hashtag_count_merge(lines, folder)
    got = {r["hashtag"]: r["n"] for r in full.collect()}
    assert got == any_hour
    assert sorted(full.collect()) == sorted(again.collect())


def test_counts_round_trip(spark, tmp_path, sf001):
    ranked = jobs.night_hashtag_ranking(spark, sf001)
    path = str(tmp_path / "ranked")
    write_counts(ranked, path, "hashtag")
    back = count_pairs(spark.read.text(path).withColumnRenamed("value", "line"))
    assert [(r["key"], r["count"]) for r in back.collect()] == \
        [(r["hashtag"], r["n"]) for r in ranked.collect()]


def test_count_writer_refuses_broken_keys(spark, tmp_path):
    df = spark.createDataFrame([("a\tb", 1)], "phrase string, n bigint")
    with pytest.raises(Exception):
        write_counts(df, str(tmp_path / "bad"), "phrase")


def test_rating_model_beats_median(spark, sf001, tmp_path):
    lines = review_lines(spark, sf001)
    preds = models.review_rating_model(lines, model_path=str(tmp_path / "model")).cache()
    errs = models.rating_errors(preds, lines)
    assert preds.where("predicted < 1 OR predicted > 5").count() == 0
    assert preds.where("line_id % 5 != 0").count() == 0
    assert errs["mae"] <= 0.85 * errs["baseline_mae"]
    assert models.load_rating_model(str(tmp_path / "model")) is not None


def test_topic_model_assigns_every_review(spark, sf001):
    out = jobs.review_topic_model(spark, sf001)
    objects = landing.review_landing_parse(review_lines(spark, sf001)).count()
    assert out.count() == objects
    assert out.where("topic < 0 OR topic >= 8 OR weight <= 0 OR weight > 1").count() == 0
    assert out.where("topic IS NULL").count() <= 0.01 * objects
    assert out.where("(topic IS NULL) != (weight IS NULL)").count() == 0
