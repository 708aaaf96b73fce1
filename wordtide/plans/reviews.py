"""Phrase, word and volume analyses of hotel reviews.

A review line counts only when it is one strict JSON object; each analysis
then needs its own fields to be JSON strings (or integers), so one bad field
never hides a review from the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wordtide.functions.text import fold_ascii, tokens
from wordtide.functions.times import (four_digit_year, review_date, written_month,
                                      written_year)
from wordtide.operators.counting import count_by, order_by_key, top_k_per_group
from wordtide.operators.filters import drop_malformed, filter_years, keep_alphabetic
from wordtide.operators.materialize import compute_once
from wordtide.operators.ngrams import explode_ngrams, explode_tokens
from wordtide.plans.phrases import review_terms, term_positions
from wordtide.sources.reviews import with_review_fields
from wordtide.sources.sinks import render_key

DEFAULT_YEARS = (2015, 2016, 2017)
MONTH_KEY = "%d %s"


def review_phrase_counts(lines: DataFrame, n: int = 4, by_year: bool = False,
                         observation: Observation | None = None, tasks: int | None = None) -> DataFrame:
    """(year?, phrase, n): runs of ``n`` tokens whose first token is alphabetic.

    The text is lower-cased and split on single spaces only, so line breaks
    and TABs stay inside tokens and 'view!' is a token of its own.  ``tasks``
    deals the phrases to that many tasks before they are counted.
    """
    df = drop_malformed(with_review_fields(lines, text=True, created_at=by_year), ["text"], observation)
    by: tuple[str, ...] = ()
    if by_year:
        df = compute_once(df, year=four_digit_year("created_at")).where(F.col("year").isNotNull())
        by = ("year",)
    df = df.select(*by, tokens(F.lower("text")).alias("tokens"))
    phrases = explode_ngrams(df, "tokens", n, keep=lambda runs: keep_alphabetic(runs, "first_token"))
    phrases = phrases.select(*by, "phrase")
    return count_by(phrases.repartition(tasks, *by, "phrase") if tasks else phrases, *by, "phrase")


def _ranked_phrases(lines: DataFrame, n: int, by_year: bool = False,
                    observation: Observation | None = None, unsorted_tasks: int | None = None) -> DataFrame:
    """Phrase counts in order, counted and sorted by four tasks for each one that reads lines.

    Most long phrases occur once, so their table grows with the text, and a fixed
    number of tasks would each hold more and more of it.
    """
    if unsorted_tasks:
        return review_phrase_counts(lines, n, by_year, observation, unsorted_tasks)
    tasks = 4 * lines.rdd.getNumPartitions() or 1
    order = [*(["year"] if by_year else []), F.col("n").desc(), "phrase"]
    counts = review_phrase_counts(lines, n, by_year, observation, tasks)
    return counts.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def review_phrase_ranking(lines: DataFrame, observation: Observation | None = None,
                          unsorted_tasks: int | None = None) -> DataFrame:
    """Alphabetic-led four-token phrases of review bodies, ranked.

    Phrases may hold TABs or line breaks; write them with
    :func:`wordtide.sources.sinks.write_table`, not as count text lines.
    ``unsorted_tasks`` leaves out the order: that many tasks count the phrases and keep
    them, partitioned by phrase, for callers that group or join them.
    """
    return _ranked_phrases(lines, 4, observation=observation, unsorted_tasks=unsorted_tasks)


def review_ngram_ranking(lines: DataFrame, length: int = 2) -> DataFrame:
    """Alphabetic-led phrases of ``length`` tokens (1 to 8), ranked."""
    if not 1 <= length <= 8:
        raise ValueError("length must be between 1 and 8")
    return _ranked_phrases(lines, length)


def review_phrase_ranking_by_year(lines: DataFrame) -> DataFrame:
    """Alphabetic-led four-token phrases ranked separately per creation year."""
    return _ranked_phrases(lines, 4, by_year=True)


def title_words(lines: DataFrame, *, year: bool = False, hotel: bool = False,
                observation: Observation | None = None) -> DataFrame:
    """One row per alphabetic word of each review title (lower-cased)."""
    df = drop_malformed(with_review_fields(lines, title=True, created_at=year, hotel_id=hotel), ["title"], observation)
    keep: list[str] = []
    if year:
        df = compute_once(df, year=four_digit_year("created_at")).where(F.col("year").isNotNull())
        keep.append("year")
    if hotel:
        df = df.where(F.col("hotel_id").isNotNull())
        keep.append("hotel_id")
    words = explode_tokens(df.select(*keep, tokens(F.lower("title")).alias("tokens")), "tokens",
                           "word")
    return keep_alphabetic(words, "word")


def title_word_ranking(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Alphabetic title words ranked by occurrences; 'view!', 'très' and '10'
    are not words."""
    return count_by(title_words(lines, observation=observation), "word").orderBy(F.col("n").desc(), "word")


def title_words_per_year(lines: DataFrame) -> DataFrame:
    """Title words ranked separately for each creation year."""
    return (count_by(title_words(lines, year=True), "year", "word")
            .orderBy("year", F.col("n").desc(), "word"))


def title_word_top_k_per_hotel(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most used title words of each hotel, ranked 1 to k."""
    counts = count_by(title_words(lines, hotel=True), "hotel_id", "word")
    top = top_k_per_group(counts, ["hotel_id"], [F.col("n").desc(), F.col("word")], k)
    return top.select("hotel_id", F.col("rank").cast("int"), "word", "n")


def reviews_per_month(lines: DataFrame, years: Sequence[int] | None = DEFAULT_YEARS,
                      observation: Observation | None = None) -> DataFrame:
    """Reviews per (year, month token) in the byte order of 'year month'.

    The creation date is split on single spaces without trimming; token 2
    must equal one of ``years`` as a string (any four-digit year when
    ``years`` is None) and token 0 is the month verbatim, so 'Jul' and
    'July' differ and 'May  5, 2017' is dropped.
    """
    df = drop_malformed(with_review_fields(lines, created_at=True), ["created_at"], observation)
    year = four_digit_year("created_at") if years is None else written_year("created_at")
    df = compute_once(df.select("created_at"), year=year, month=written_month("created_at"))
    df = df.where(F.col("year").isNotNull()) if years is None else filter_years(df, years)
    counts = count_by(df.select(F.col("year").cast("int").alias("year"), "month"), "year", "month")
    return order_by_key(counts, render_key(MONTH_KEY, "year", "month"))


def reviews_per_month_all_years(lines: DataFrame) -> DataFrame:
    """Reviews per (year, month token) for every four-digit year present."""
    return reviews_per_month(lines, years=None)


def review_event_dates(lines: DataFrame) -> DataFrame:
    """Each review's creation date, where its form 'Month d, yyyy' allows.

    Columns: line_id, created_at (verbatim string or null), created_date.
    """
    df = with_review_fields(lines, created_at=True).where(F.col("is_object"))
    return df.select("line_id", "created_at", review_date("created_at").alias("created_date"))


def reviews_per_hotel_month(lines: DataFrame) -> DataFrame:
    """Reviews per hotel and calendar month (first day of the month)."""
    df = with_review_fields(lines, created_at=True, hotel_id=True)
    df = compute_once(df.select("hotel_id", "created_at"),
                      month=F.trunc(review_date("created_at"), "month"))
    return count_by(df.where(F.col("hotel_id").isNotNull() & F.col("month").isNotNull()),
                    "hotel_id", "month")


def review_keyword_phrases(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Phrases of review bodies led by each followed review keyword.

    The text is lower-cased, then folded if the term asks for it.
    Columns: term, phrase, n; by term, n descending, phrase.
    """
    recs = with_review_fields(lines, text=True).where(F.col("text").isNotNull()).select("text")

    def text_tokens(fold: bool):
        low = F.lower("text")
        return tokens(fold_ascii(low) if fold else low)

    hits = term_positions(recs, review_terms(terms), text_tokens)
    hits = hits.where((F.col("L") >= 1) & (F.col("_pos") + F.col("L") <= F.size("tokens")))
    phrases = hits.select("term", F.array_join(F.slice("tokens", F.col("_pos") + 1, F.col("L")),
                                               " ").alias("phrase"))
    return count_by(phrases, "term", "phrase").orderBy("term", F.col("n").desc(), "phrase")


def review_rating_by_hotel_month(lines: DataFrame) -> DataFrame:
    """Average overall rating per hotel and calendar month of creation.

    Records: strict JSON objects with an integer ``hotelId``, a number
    ``ratings.overall`` between 1 and 5 and a ``createdAt`` of the form
    'Month d, yyyy'.  Columns: hotel_id, month (first day), reviews,
    avg_rating, min_rating, max_rating.
    """
    df = with_review_fields(lines, created_at=True, hotel_id=True, rating=True)
    df = compute_once(df.select("hotel_id", "rating", "created_at"),
                      month=F.trunc(review_date("created_at"), "month"))
    df = df.where(F.col("hotel_id").isNotNull() & F.col("month").isNotNull()
                  & F.col("rating").between(1.0, 5.0))
    return df.groupBy("hotel_id", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
