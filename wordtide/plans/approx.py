"""Approximate analyses: distinct counts, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import tokens
from wordtide.functions.times import four_digit_year
from wordtide.operators.filters import keep_alphabetic
from wordtide.operators.materialize import compute_once, written
from wordtide.operators.ngrams import explode_ngrams
from wordtide.operators.sketches import distinct_estimate, heavy_hitters
from wordtide.plans.postprep import explode_tags, hashtag_records
from wordtide.sources.reviews import with_review_fields


def approx_distinct_hashtags_per_day(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of different hashtags per day label."""
    recs = hashtag_records(lines, day_label=True).where(F.col("day_label").isNotNull())
    occ = explode_tags(recs.select("day_label", "tags"))
    return occ.groupBy("day_label").agg(distinct_estimate("hashtag", lg_k).alias("distinct_hashtags"))


def approx_distinct_authors_per_hashtag(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated number of different authors per hashtag (hour not checked)."""
    recs = hashtag_records(lines, need_time=False, author=True)
    recs = recs.where(F.col("author_id").isNotNull() & (F.col("author_id") != ""))
    occ = explode_tags(recs.select("author_id", F.array_distinct("tags").alias("tags")))
    return occ.groupBy("hashtag").agg(distinct_estimate("author_id", lg_k).alias("authors"))


def approx_top_hashtags(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """Heavy-hitter hashtags (over phi of all occurrences) and estimated counts.

    Columns: hashtag, n; n descending, then hashtag.
    """
    occ = explode_tags(hashtag_records(lines).select("tags"))
    return heavy_hitters(occ, "hashtag", phi).orderBy(F.col("n").desc(), "hashtag")


def approx_review_phrase_counts(lines: DataFrame, threshold: int = 20) -> DataFrame:
    """Alphabetic-led four-token review phrases occurring at least ``threshold`` times.

    Phrases are counted by a 64-bit hash, next to one line that has them; only the
    lines of frequent hashes are read again for their words.  A count is too high
    only where two phrases share a hash.
    Columns: phrase, n; n descending, then phrase.
    """
    frequent = written(_hashed_phrases(lines).groupBy("hash").agg(
        F.count(F.lit(1)).alias("n"), F.max("line_id").alias("line_id")).where(F.col("n") >= threshold))
    named = _hashed_phrases(lines.join(frequent.select("line_id"), "line_id", "left_semi"))
    named = named.join(frequent, ["hash", "line_id"]).select("phrase", "n").distinct()
    return named.orderBy(F.col("n").desc(), "phrase")


def _hashed_phrases(lines: DataFrame) -> DataFrame:
    df = with_review_fields(lines, text=True).where(F.col("text").isNotNull())
    df = df.select("line_id", tokens(F.lower("text")).alias("tokens"))
    runs = explode_ngrams(df, "tokens", 4, keep=lambda runs: keep_alphabetic(runs, "first_token"))
    return runs.select("line_id", "phrase", F.xxhash64("phrase").alias("hash"))


def approx_review_length_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and upper quantiles of review length in tokens, per year.

    ``percentile_approx`` keeps a bounded summary per group; with accuracy
    10,000 each answer is an actual length within 0.01% of the exact rank.
    Columns: year, reviews, q50, q90, q99.
    """
    df = with_review_fields(lines, text=True, created_at=True)
    df = df.where(F.col("text").isNotNull() & F.col("created_at").isNotNull())
    stripped = F.regexp_replace("text", r" +\z", "")
    length = F.when(stripped == "", F.lit(0)).otherwise(F.size(tokens("text")))
    df = compute_once(df.select("text", "created_at"), year=four_digit_year("created_at"),
                      length=length)
    df = df.where(F.col("year").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("year").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
    return out.select("year", "reviews", *[F.col("q")[i].cast("bigint").alias(name)
                                           for i, name in enumerate(["q50", "q90", "q99"])])
