"""Plans whose memory or repeated work must not grow with the tables."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import lines_df
from wordtide.llm import identifiers
from wordtide.plans import audit, models, reviews
from wordtide.sources.tables import read_table

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_large_files_are_read_by_more_tasks(spark, tmp_path):
    path = str(tmp_path / "lines.parquet")
    spark.range(20_000).select(F.col("id").alias("line_id"), F.sha2(F.col("id").cast("string"), 256).alias("line")).coalesce(1).write.parquet(path)
    df = read_table(spark, path, spread_by="line_id", task_bytes=100_000)
    assert df.rdd.getNumPartitions() >= 10
    assert df.distinct().count() == 20_000


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_audit_parses_every_line_once(spark):
    posts = lines_df(spark, ["0\tsome #tag\tann\t1\t\t\t\tWed Oct 1 20:00:00 +0000 2014\t3"])
    reviews = lines_df(spark, ['{"title": "nice room", "text": "a b c d", "createdAt": "May 5, 2016"}'])
    fresh = audit.fresh_counts(posts, reviews)
    assert "parse_json" not in _plan(fresh) and "split(line" not in _plan(fresh)
    assert {(r["analysis"], r["key"], r["n"]) for r in fresh.collect()} == {
        ("hashtags_night", "#tag", 1), ("hashtags_by_day", "1 #tag", 1), ("posts_by_hour", "20 hora(s) do dia 3", 1),
        ("review_phrases", "a b c d", 1), ("title_words", "nice", 1), ("title_words", "room", 1), ("reviews_by_month", "2016 May", 1)}


def test_audit_moves_review_phrases_once(spark):
    saved = spark.createDataFrame([("counts/title_words/part-r-00000", "room\t1")], "source_file string, line string")
    texts = lines_df(spark, ['{"title": "nice room", "text": "a b c d"}'])
    audited = audit.saved_count_audit(saved, lines_df(spark, ["0\tsome #tag"]), texts)
    plan = audited._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Union")] and "rangepartitioning" not in plan
    assert plan.count("Exchange hashpartitioning(phrase") == 2  # once for review phrases, once for keyword phrases


def test_phrases_are_ranked_by_more_tasks_for_more_lines(spark):
    words = [a + b for a in "abcdefgh" for b in "abcdefgh"]
    lines = lines_df(spark, [f'{{"text": "{" ".join(words)}"}}', '{"text": "ba bb bc bd"}']).repartition(5)
    ranked = reviews.review_phrase_ranking(lines)
    assert ranked.rdd.getNumPartitions() > 5
    phrases = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)]
    assert [tuple(r) for r in ranked.collect()] == sorted(((p, 1 + (p == "ba bb bc bd")) for p in phrases), key=lambda r: (-r[1], r[0]))


def test_topics_are_learned_from_stored_word_counts(spark):
    lines = lines_df(spark, ['{"title": "nice room", "text": "nice view"}', '{"text": "nice room"}', "no review"])
    topics = models.review_topic_model(lines, k=2, max_iter=2)
    assert "parse_json" not in _plan(topics)
    assert topics.where("topic is not null").count() == 2


def test_patterns_of_identifiers_are_found_once(spark):
    docs = spark.createDataFrame([(1, "write to made.up@example.org now")], "doc_id long, text string")  # made up for the test
    found = identifiers.find_identifiers(docs)
    assert _plan(found).count("Join") <= 2
    assert [s["kind"] for s in found.first()["spans"]] == ["email"]
