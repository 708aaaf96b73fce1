"""Comparing saved count files with fresh counts of the raw lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.materialize import computed
from wordtide.plans import activity, countfiles, hashtags, phrases, reviews
from wordtide.sources.posts import with_post_fields
from wordtide.sources.reviews import with_review_fields


def fresh_counts(posts: DataFrame, review_lines: DataFrame) -> DataFrame:
    """(analysis, key, n) of the seven analyses that are saved as count files, keys as written there.

    Every line is parsed once; all analyses read its fields.
    """
    return _fresh_by_key(posts, review_lines)[0]


def _fresh_by_key(posts: DataFrame, review_lines: DataFrame) -> tuple[DataFrame, int]:
    """As :func:`fresh_counts`, partitioned by key, with the number of partitions.

    Nearly every review phrase is a key of its own, so these rows stay where they were
    counted, and the far fewer keys of the other analyses are brought to them.
    """
    posts = computed(with_post_fields(posts, day_label=True).select("text", "created_at", "day_label"))
    review_lines = computed(with_review_fields(review_lines, title=True, text=True, created_at=True)
                            .select("title", "text", "created_at"))
    tasks = 4 * (posts.rdd.getNumPartitions() + review_lines.rdd.getNumPartitions()) or 1

    def rows(analysis: str, ranking: DataFrame, key: Column) -> DataFrame:
        return ranking.select(F.lit(analysis).alias("analysis"), key.alias("key"), "n")

    joined = lambda *parts: F.concat_ws(" ", *parts)
    others = reduce(DataFrame.union, [
        rows("hashtags_night", _unsorted(hashtags.night_hashtag_ranking(posts), "hashtag"), F.col("hashtag")),
        rows("hashtags_by_day", _unsorted(hashtags.daily_hashtag_ranking(posts), "day", "hashtag"), joined("day", "hashtag")),
        rows("posts_by_hour", _unsorted(activity.posts_per_hour_day(posts), "hour", "day_label"),
             F.format_string(activity.HOUR_DAY_KEY, "hour", "day_label")),
        rows("keyword_phrases", _unsorted(phrases.keyword_phrase_ranking(posts), "phrase"), F.col("phrase")),
        rows("title_words", _unsorted(reviews.title_word_ranking(review_lines), "word"), F.col("word")),
        rows("reviews_by_month", _unsorted(reviews.reviews_per_month(review_lines), "year", "month"), joined("year", "month")),
    ])
    review_phrases = reviews.review_phrase_ranking(review_lines, unsorted_tasks=tasks)
    return others.repartition(tasks, "key").union(rows("review_phrases", review_phrases, F.col("phrase"))), tasks


def _unsorted(ranking: DataFrame, *by: str) -> DataFrame:
    """The counts of a ranking: grouping by its own key changes none, and lets Spark leave out the sort."""
    return ranking.groupBy(*by).agg(F.sum("n").alias("n"))


def saved_count_audit(count_lines: DataFrame, posts: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Every (analysis, key) with its saved and its fresh count, and whether they agree.

    ``status`` is 'equal', 'different', 'saved_only' or 'fresh_only'; keys are compared verbatim.
    Columns: analysis, key, saved_n, fresh_n, status.
    """
    none = F.lit(None).cast("long")
    fresh, tasks = _fresh_by_key(posts, review_lines)
    fresh = fresh.select("analysis", "key", none.alias("saved_n"), F.col("n").alias("fresh_n"))
    saved = _unsorted(countfiles.count_file_totals(count_lines), "analysis", "key").repartition(tasks, "key")
    saved = saved.select("analysis", "key", F.col("n").alias("saved_n"), none.alias("fresh_n"))
    # Both sides have the same partitions by key, so Spark groups the rows without moving them again.
    both = saved.union(fresh).groupBy("analysis", "key").agg(F.max("saved_n").alias("saved_n"), F.max("fresh_n").alias("fresh_n"))
    status = (F.when(F.col("fresh_n").isNull(), "saved_only").when(F.col("saved_n").isNull(), "fresh_only")
              .when(F.col("saved_n") == F.col("fresh_n"), "equal").otherwise("different"))
    return both.withColumn("status", status)


def audit_summary(audit: DataFrame) -> DataFrame:
    """Number of keys per analysis and status."""
    return audit.groupBy("analysis", "status").agg(F.count(F.lit(1)).alias("keys"))
