"""The command-line jobs write count files and report what they skipped."""

from types import SimpleNamespace

import pytest

from tests.conftest import lines_df
from tests.test_fixtures import COUNTS, POSTS, REVIEWS
from wordtide import cli
from wordtide.sources.counts import count_pairs


def _read_counts(spark, path):
    df = count_pairs(spark.read.text(path).withColumnRenamed("value", "line"))
    return [(r["key"], r["count"]) for r in df.collect()]


def test_night_hashtags_job(spark, tmp_path):
    src = str(tmp_path / "posts.parquet")
    lines_df(spark, POSTS).write.parquet(src)
    args = SimpleNamespace(job="night-hashtags", input=src, counts=str(tmp_path / "counts"),
                           ranked=str(tmp_path / "ranked"), keyword=None)
    report = cli.JOBS["night-hashtags"](spark, args)
    # Line 10 has no time, 11 has hour 'xx', 15 has no tab.
    assert report == {"read": 15, "skipped": 3}
    assert _read_counts(spark, args.ranked) == [("#debate", 3), ("#elei", 1), ("#pad", 1)]
    assert _read_counts(spark, args.counts) == [("#debate", 3), ("#elei", 1), ("#pad", 1)]


@pytest.mark.parametrize("job, lines, skipped", [
    ("daily-hashtags", POSTS, 2), ("keyword-phrases", POSTS, 1), ("posts-per-hour-day", POSTS, 3),
    ("title-words", REVIEWS, None), ("reviews-per-month", REVIEWS, None), ("review-phrases", REVIEWS, None)])
def test_every_ranking_reports_what_it_skipped(spark, tmp_path, job, lines, skipped):
    lines_df(spark, lines).write.parquet(str(tmp_path / "landed lines"))  # found without a suffix
    args = SimpleNamespace(job=job, input=str(tmp_path / "landed lines"), counts=None,
                           ranked=str(tmp_path / "ranked"), keyword="dilma")
    report = cli.JOBS[job](spark, args)
    assert report["read"] == len(lines) and 0 < report["skipped"] < len(lines)
    assert skipped in (None, report["skipped"])


def test_day_part_job_writes_one_ranking_each(spark, tmp_path):
    (tmp_path / "posts.txt").write_text("\n".join(POSTS), encoding="utf-8", newline="\n")
    parts = spark.createDataFrame([("late", 18, 23), ("noon", 12, 17)], "part_name string, first_hour int, last_hour int")
    parts.write.parquet(str(tmp_path / "parts"))
    args = SimpleNamespace(job="day-part-hashtags", input=str(tmp_path / "posts.txt"), parts=str(tmp_path / "parts"),
                           ranked=str(tmp_path / "ranked"))
    assert cli.JOBS["day-part-hashtags"](spark, args)["skipped"] >= 3
    assert _read_counts(spark, f"{args.ranked}/part_name=late") == [("#debate", 3), ("#elei", 1), ("#pad", 1)]
    assert _read_counts(spark, f"{args.ranked}/part_name=noon") == [("#debate", 1), ("#fim", 1)]


def test_text_files_can_be_landed(spark, tmp_path):
    (tmp_path / "posts.txt").write_text("1\ttext\n\n", encoding="utf-8", newline="\n")
    args = SimpleNamespace(input=str(tmp_path / "posts.txt"), counts=None, ranked=str(tmp_path / "landed"))
    assert cli.JOBS["post-landing"](spark, args) == {"landed": 1, "quarantined": 1}


def test_count_table_ranking_job(spark, tmp_path):
    src = str(tmp_path / "counts.parquet")
    lines_df(spark, COUNTS + ["k\tbad"]).write.parquet(src)
    args = SimpleNamespace(input=src, counts=None, ranked=str(tmp_path / "ranked"), keyword=None)
    assert cli.JOBS["count-table-ranking"](spark, args) == {"rejected": 1}
    assert _read_counts(spark, args.ranked) == [("a", 10), ("e", 4), ("c", 3), ("b", 2), ("b", 2),
                                                ("d", 1)]


def test_landing_job_partitions_lines(spark, tmp_path):
    src = str(tmp_path / "posts.parquet")
    lines_df(spark, POSTS).write.parquet(src)
    args = SimpleNamespace(input=src, counts=str(tmp_path / "quarantine"),
                           ranked=str(tmp_path / "landed"), keyword=None)
    assert cli.JOBS["post-landing"](spark, args) == {"landed": 14, "quarantined": 1}
