"""Command-line runner for the counting jobs.

    python -m wordtide.cli night-hashtags INPUT COUNTS_DIR RANKED_DIR

reads landed post lines (a Parquet table, or text files with one raw line
each), writes the counts in key order and the ranking as ``key<TAB>n`` text
files, and prints how many records were read and skipped.  The other
subcommands work the same way for their analyses; the landing jobs write
the typed table to the last folder and the quarantine to the middle one.
"""

from __future__ import annotations

import argparse
import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.counting import order_by_key, rank_by_count
from wordtide.plans import activity, countfiles, hashtags, landing, models, phrases, reviews
from wordtide.sources.sinks import render_key, write_counts, write_table
from wordtide.sources.tables import read_table


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed lines from Parquet (whatever the folder's name) or from text files.

    Lines of text files get the columns of landed ones: their file, a position that
    rises within it, and the time of the file's last change.
    """
    start = spark.read.text(path).first()
    if start and start[0].startswith("PAR1"):  # as every Parquet file does
        return read_table(spark, path, spread_by="line_id")
    file = F.col("_metadata")
    df = spark.read.text(path).select(F.col("value").alias("line"), file["file_path"].alias("source_file"),
                                      file["file_modification_time"].alias("arrived_at"))
    position = F.monotonically_increasing_id()
    return df.withColumns({"line_id": position, "line_no": position})


def report(observation: Observation) -> dict:
    """How many records an analysis read, and how many it skipped for want of a field.

    Both are None if it counted nothing: Spark then drops the step that observes.
    """
    try:
        seen = observation.get
    except Py4JJavaError:
        return {"read": None, "skipped": None}
    return {"read": seen["rows"], "skipped": seen["malformed"]}


def _ranked(build, key: str | tuple[str, ...]):
    """A job that writes the counts of ``build`` in key order (optional) and ranked.

    ``key`` is a column name or a (template, *columns) tuple. Skipped records
    are counted while the counts are made.
    """
    def job(spark: SparkSession, args) -> dict:
        k = F.col(key) if isinstance(key, str) else render_key(*key)
        seen = Observation(args.job)
        counts = build(load_lines(spark, args.input), args, seen).persist()
        if args.counts:
            write_counts(order_by_key(counts, k), args.counts, k)
        write_counts(rank_by_count(counts, k), args.ranked, k)
        counts.unpersist()
        return report(seen)
    return job


JOBS = {
    "night-hashtags": _ranked(lambda df, a, seen: hashtags.hashtag_counts(df, hashtags.NIGHT, observation=seen), "hashtag"),
    "daily-hashtags": _ranked(lambda df, a, seen: hashtags.daily_hashtag_ranking(df, seen),
                              (hashtags.DAY_KEY, "day", "hashtag")),
    "keyword-phrases": _ranked(lambda df, a, seen: phrases.keyword_phrase_counts(
        df, a.keyword or "ravena", observation=seen), "phrase"),
    "folded-keyword-phrases": _ranked(lambda df, a, seen: phrases.keyword_phrase_counts(
        df, a.keyword or "otavio", fold=True, observation=seen), "phrase"),
    "title-words": _ranked(lambda df, a, seen: reviews.title_word_ranking(df, seen), "word"),
    "posts-per-hour-day": _ranked(lambda df, a, seen: activity.posts_per_hour_day(df, observation=seen),
                                  (activity.HOUR_DAY_KEY, "hour", "day_label")),
    "reviews-per-month": _ranked(lambda df, a, seen: reviews.reviews_per_month(df, observation=seen),
                                 (reviews.MONTH_KEY, "year", "month")),
}


def day_part_hashtags(spark: SparkSession, args) -> dict:
    """One ranking for each part of the day, in a folder each; ``--parts`` is the table of parts."""
    seen = Observation(args.job)
    ranking = hashtags.day_part_hashtag_ranking(load_lines(spark, args.input), spark.read.parquet(args.parts), seen)
    write_counts(ranking, args.ranked, "hashtag", partition_by=("part_name",))
    return report(seen)


def review_phrases(spark: SparkSession, args) -> dict:
    """Review phrases may hold TABs and line breaks, so they are written as Parquet."""
    seen = Observation(args.job)
    write_table(reviews.review_phrase_ranking(load_lines(spark, args.input), seen), args.ranked)
    return report(seen)


def hashtag_windows(spark: SparkSession, args) -> dict:
    """Hashtags per hour of creation, with the number of posts dropped as late."""
    seen = Observation(args.job)
    lines = load_lines(spark, args.input)
    write_table(hashtags.late_tolerant_hourly_hashtag_windows(lines, observation=seen), args.ranked)
    return dict(seen.get)


def rating_model(spark: SparkSession, args) -> dict:
    """Predicted ratings of held-out reviews, with their error and that of always guessing the median."""
    lines = load_lines(spark, args.input)
    write_table(models.review_rating_model(lines, args.counts), args.ranked)
    return models.rating_errors(spark.read.parquet(args.ranked), lines)


JOBS.update({"day-part-hashtags": day_part_hashtags, "review-phrases": review_phrases,
             "hashtag-windows": hashtag_windows, "rating-model": rating_model})


def _landing(split):
    def job(spark: SparkSession, args) -> dict:
        landed, quarantine = split(load_lines(spark, args.input))
        write_table(landed, args.ranked)
        write_table(quarantine, args.counts or args.ranked.rstrip("/") + "_quarantine")
        out = spark.read.parquet(args.ranked)
        return {"landed": out.count(),
                "quarantined": spark.read.parquet(
                    args.counts or args.ranked.rstrip("/") + "_quarantine").count()}
    return job


def _table(build):
    def job(spark: SparkSession, args) -> dict:
        write_table(build(load_lines(spark, args.input)), args.ranked)
        return {"rows": spark.read.parquet(args.ranked).count()}
    return job


def count_file_totals(spark: SparkSession, args) -> dict:
    """Merged totals per analysis and key, with the number of rejected pairs."""
    obs = Observation("totals")
    write_table(countfiles.count_file_totals(load_lines(spark, args.input), obs), args.ranked)
    return dict(obs.get)


def count_table_ranking(spark: SparkSession, args) -> dict:
    """Every saved pair by descending count, as key<TAB>n lines, with rejects."""
    lines = load_lines(spark, args.input)
    write_counts(countfiles.count_table_ranking(lines, args.keyword), args.ranked, "key")
    return {"rejected": countfiles.rejected_pairs(lines, args.keyword)}


JOBS.update({
    "post-landing": _landing(landing.post_landing),
    "review-landing": _landing(landing.review_landing),
    "post-dedup": _table(landing.line_dedup),
    "review-dedup": _table(landing.line_dedup),
    "folded-post-text": _table(landing.folded_post_text),
    "count-file-totals": count_file_totals,
    "count-table-ranking": count_table_ranking,
})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordtide")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("counts", nargs="?", help="folder for counts in key order (rating-model: for the model)")
    parser.add_argument("ranked", help="folder for the ranking")
    parser.add_argument("--parts", help="table of day parts for day-part-hashtags")
    parser.add_argument("--keyword", help="keyword, or count folder for count-table-ranking")
    args = parser.parse_args(argv)
    from wordtide.session import build_session
    spark = build_session("wordtide-" + args.job)
    print(json.dumps(JOBS[args.job](spark, args)))


if __name__ == "__main__":
    main()
