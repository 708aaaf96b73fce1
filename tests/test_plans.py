"""Physical plan checks: the core analyses stay on the JVM and never funnel
all rows through one partition."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import lines_df
from wordtide import jobs
from wordtide.plans import activity, hashtags
from wordtide.sources.tables import post_lines

CORE = ["night_hashtag_ranking", "day_part_hashtag_ranking", "daily_hashtag_ranking",
        "posts_per_hour_day", "keyword_phrase_ranking", "folded_keyword_phrase_ranking",
        "review_phrase_ranking", "title_word_ranking", "reviews_per_month",
        "count_table_ranking", "hashtag_reach", "post_line_dedup"]


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_single_partition(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_counts_use_partial_aggregation(spark, sf001):
    plan = _plan(jobs.night_hashtag_ranking(spark, sf001))
    assert "partial_count" in plan


def test_texts_are_searched_for_hashtags_once(spark):
    at = lambda text, hour: f"0\t{text}\tann\t1\t\t\t\tWed Oct 15 {hour}:00:00 +0000 2014\t3"
    lines = lines_df(spark, [at("#a x#A#b", 20), at("#a", 9), at("none", 20), at("", 20), "0\t#a", "", None])
    counts = hashtags.hashtag_counts(lines, hashtags.NIGHT)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert sorted(map(tuple, counts.collect())) == [("#a", 2), ("#b", 1)]


def test_scan_reads_only_needed_columns(spark, sf001):
    df = jobs.keyword_phrase_ranking(spark, sf001)
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "arrived_at" not in scan and "source_file" not in scan


def test_hour_day_counts_sum_to_valid_records(spark, sf001):
    valid = activity.hour_day_records(post_lines(spark, sf001)).count()
    total = jobs.posts_per_hour_day(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == valid
