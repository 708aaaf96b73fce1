"""Author, reply, word, archive and audit analyses on rows made up for each clause."""

import datetime as dt
import math

import pytest

from tests.conftest import lines_df
from wordtide.plans import archive, audit, authors, replies, wordscores


def post(n, text="x", author="7", day=1, time="10:00:00", target="", zone="+0000"):
    return f"{n}\t{text}\tann\t{author}\tpt\t3\tweb\tWed Oct {day:02} {time} {zone} 2014\t2014-10-{day:02}\t{target}"


def test_sessions_join_up_to_the_gap_and_across_midnight(spark):
    lines = lines_df(spark, [post(1), post(2, time="10:30:00"), post(3, time="11:00:01"), post(4, author=""),
                             post(5, author="8", time="23:50:00"), post(6, author="8", day=2, time="00:10:00"),
                             post(7, author="8", day=2, time="00:10:00"), post(8, author="8", time="xx:00:00")])
    again = lines.withColumn("line_id", lines.line_id + 100)
    rows = authors.author_sessions(lines.union(again)).orderBy("author_id", "session_start").collect()
    minutes = [(r.author_id, (r.session_end - r.session_start).total_seconds() / 60, r.posts) for r in rows]
    assert minutes == [("7", 30, 2), ("7", 0, 1), ("8", 20, 3)]


def test_retention_counts_weeks_from_monday(spark):
    # 5 October 2014 was a Sunday; with its offset applied, the last post falls on Monday.
    lines = lines_df(spark, [post(1, day=1), post(2, day=5), post(3, author="8", day=5), post(4, author="8", day=20),
                             post(5, author="9", day=5, time="23:00:00", zone="-0300")])
    rows = authors.author_weekly_retention(lines).orderBy("joined_week", "weeks_later").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2014, 9, 29), 0, 2, 1.0), (dt.date(2014, 9, 29), 3, 1, 0.5),
                                        (dt.date(2014, 10, 6), 0, 1, 1.0)]


def test_concentration_leaves_unnamed_authors_out_of_the_top(spark):
    lines = lines_df(spark, [post(1, "#a #A #b"), post(2, "#a", "8"), post(3, "#a #a #a", ""), post(4, "#c", "")])
    rows = authors.hashtag_author_concentration(lines, k=1).orderBy("hashtag").collect()
    assert [tuple(r) for r in rows] == [("#a", 6, 2, 2, 2 / 6), ("#b", 1, 1, 1, 1.0), ("#c", 1, 0, 0, 0.0)]


def test_reply_chains_of_any_length_loops_and_late_targets(spark):
    chain = [post(n, target=n - 1) for n in range(101, 140)]
    others = [post(1, target=1), post(2, target=3), post(3, target=2), post(4, target=2),
              post(5, target=100), post(5, target=6), post("x", target=100), chain[0]]
    found = replies.reply_chain_depth(lines_df(spark, chain + others)).collect()
    rows = {r.post_id: (r.depth, r.root_id, r.replies) for r in found}
    assert all(rows[str(n)] == (n - 100, "100", int(n < 139)) for n in range(101, 140))
    assert rows["100"] == (0, "100", 2) and rows["5"] == (1, "100", 0)
    assert rows["1"] == (None, None, 1) and rows["2"] == (None, None, 2) and rows["4"] == (None, None, 0)
    assert "6" not in rows and len(rows) == 40 + 5 and found[0].replies == 2


def test_distinctive_words_follow_the_ratio(spark):
    terms = spark.createDataFrame([("ana", False, "posts"), ("ze", True, None), ("no", False, "reviews")],
                                  "term string, fold boolean, corpus string").selectExpr("*", "4 as phrase_len")
    lines = lines_df(spark, [post(1, "Ana vota vota sim"), post(2, "ana vota"), post(3, "Zé sim"), post(4, "ana, sim no")])
    rows = wordscores.keyword_distinctive_words(lines, terms).orderBy("term", "rank").collect()
    assert [(r.term, r["rank"], r.word, r.posts, r.other_posts) for r in rows] == [
        ("ana", 1, "vota", 2, 0), ("ze", 1, "sim", 1, 2)]
    assert rows[0].score == pytest.approx(2 * 2 * math.log(2))
    assert rows[1].score == pytest.approx(2 * (math.log(1 / 0.75) + 2 * math.log(2 / (3 * 0.75))))


def test_word_ratings_compare_with_all_other_reviews(spark):
    lines = lines_df(spark, ['{"text": "Old old room", "ratings": {"overall": 2.0}}',
                             '{"text": "room view!", "ratings": {"overall": 5}}',
                             '{"text": "room", "ratings": {"overall": 6}}', '{"text": "room", "ratings": {"overall": "4"}}',
                             '{"text": null, "ratings": {"overall": 4}}'])
    rows = wordscores.review_word_ratings(lines).orderBy("word").collect()
    assert [tuple(r) for r in rows] == [("old", 1, 2.0, 5.0), ("room", 2, 3.5, None)]


def test_archive_repairs_texts_and_accounts_for_every_line(spark, tmp_path):
    lines = lines_df(spark, [post(1, "a\tb", target="9") + "\r", post(1, "later"), post(2, "", author="x"), "3\tcut",
                             post("q"), post(4, time="24:00:00"), ""])
    counts = archive.write_archive(lines, f"{tmp_path}/posts", f"{tmp_path}/rejected")
    assert counts == {"archived": 2, "repeated": 1, "quarantined": 4}
    first, second = spark.read.parquet(f"{tmp_path}/posts").orderBy("post_id").collect()
    assert (first.text, first.reply_to, first.author_id, first.reposts, first.line_id) == ("a\tb", 9, 7, 3, 1)
    assert (second.text, second.author_id, second.reply_to) == (None, None, None)
    rejected = spark.read.parquet(f"{tmp_path}/rejected").orderBy("line_id").collect()
    assert [r.reason for r in rejected] == ["incomplete", "post_id", "created_at", "incomplete"]


def test_audit_names_every_kind_of_difference(spark):
    posts = lines_df(spark, [post(1, "#a #b", day=15, time="19:00:00")])
    saved = spark.createDataFrame([("counts/hashtags_night/part-r-00000", line) for line in ("#a\t1", "#b\t2", "#c\t1")]
                                  + [("counts/posts_by_hour/part-r-00000", "19 hora(s) do dia 2014-10-15\t1")],
                                  "source_file string, line string")
    table = audit.saved_count_audit(saved, posts, lines_df(spark, ['{"title": "old"}']))
    rows = {(r.analysis, r.key): (r.saved_n, r.fresh_n, r.status) for r in table.collect()}
    assert rows == {("hashtags_night", "#a"): (1, 1, "equal"), ("hashtags_night", "#b"): (2, 1, "different"),
                    ("hashtags_night", "#c"): (1, None, "saved_only"),
                    ("hashtags_by_day", "15 #a"): (None, 1, "fresh_only"),
                    ("hashtags_by_day", "15 #b"): (None, 1, "fresh_only"),
                    ("posts_by_hour", "19 hora(s) do dia 2014-10-15"): (1, 1, "equal"),
                    ("title_words", "old"): (None, 1, "fresh_only")}


def test_audit_keeps_odd_saved_lines_and_keys_of_several_analyses(spark):
    saved = spark.createDataFrame([("counts/review_phrases/a", "a b c d\t1"), ("counts/review_phrases/b", "a b c d\t2"),
                                   ("counts/title_words/a", "a\t1\tb"), ("counts/older/a", "a\t4"), (None, "a\t5"),
                                   ("elsewhere", "a\t6"), ("counts/title_words/a", None), ("counts/title_words/a", "")],
                                  "source_file string, line string")
    texts = lines_df(spark, ['{"title": "a", "text": "a b c d"}', '{"title": null, "text": "a b c d"}', None, ""])
    table = audit.saved_count_audit(saved, lines_df(spark, [None, ""]), texts)
    assert sorted(map(tuple, table.collect()), key=str) == sorted([
        ("review_phrases", "a b c d", 3, 2, "different"), ("title_words", "a", 1, 1, "equal"),
        ("older", "a", 4, None, "saved_only"), (None, "a", 5, None, "saved_only"), ("", "a", 6, None, "saved_only")], key=str)
    nothing = audit.saved_count_audit(saved.limit(0), lines_df(spark, []), lines_df(spark, []))
    assert nothing.collect() == []
