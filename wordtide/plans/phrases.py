"""Keyword-led phrases in post text and the watch list of followed terms.

A phrase is a keyword token followed by the next tokens of the same post,
joined by single spaces.  The keyword must be a whole token: punctuation is
kept, so 'ravena,' and '@ravena' do not match.  Empty tokens (from doubled
spaces or folded-away characters) still fill phrase slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wordtide.functions.text import tokens
from wordtide.operators.counting import count_by
from wordtide.operators.filters import drop_malformed, keep_keyword
from wordtide.operators.joins import join_dimension
from wordtide.operators.ngrams import explode_ngrams
from wordtide.plans.postprep import clean_text, folded_text, post_hashtags
from wordtide.sources.posts import with_post_fields


def post_tokens(text: Column | str, fold: bool = False) -> Column:
    """Tokens of post text: trimmed, collapsed, optionally folded, lower-cased."""
    return tokens(folded_text(text) if fold else clean_text(text))


def keyword_phrase_counts(lines: DataFrame, keyword: str, n: int = 4, fold: bool = False,
                          by: tuple[str, ...] = (), observation: Observation | None = None) -> DataFrame:
    """(by..., phrase, n) counts of phrases led by ``keyword`` (unsorted)."""
    df = with_post_fields(lines, text=True, created_at=False, day_label="day_label" in by)
    df = drop_malformed(df, ["text", *by], observation)
    df = df.select(*by, post_tokens("text", fold).alias("tokens"))
    phrases = explode_ngrams(df, "tokens", n, keep=lambda runs: keep_keyword(runs, "first_token", keyword))
    return count_by(phrases.select(*by, "phrase"), *by, "phrase")


def keyword_phrase_ranking(lines: DataFrame, keyword: str = "ravena", n: int = 4) -> DataFrame:
    """Four-token phrases starting with ``keyword``, ranked by occurrences."""
    return keyword_phrase_counts(lines, keyword, n).orderBy(F.col("n").desc(), "phrase")


def folded_keyword_phrase_ranking(lines: DataFrame, keyword: str = "otavio",
                                  n: int = 4) -> DataFrame:
    """As :func:`keyword_phrase_ranking` on text folded to ASCII, so 'Otávio'
    matches 'otavio' and the phrases are pure ASCII."""
    return keyword_phrase_counts(lines, keyword, n, fold=True).orderBy(F.col("n").desc(), "phrase")


def keyword_phrase_ranking_by_day(lines: DataFrame, keyword: str = "ravena",
                                  n: int = 4) -> DataFrame:
    """Keyword-led phrases ranked separately for each day label."""
    counts = keyword_phrase_counts(lines, keyword, n, by=("day_label",))
    return counts.orderBy("day_label", F.col("n").desc(), "phrase")


def post_terms(terms: DataFrame) -> DataFrame:
    """Watch-list rows for posts (corpus 'posts' or unset): term, fold, L."""
    return _terms(terms, F.col("corpus").isNull() | (F.col("corpus") == "posts"))


def review_terms(terms: DataFrame) -> DataFrame:
    """Watch-list rows for reviews (corpus 'reviews'): term, fold, L."""
    return _terms(terms, F.col("corpus") == "reviews")


def _terms(terms: DataFrame, which: Column) -> DataFrame:
    return (terms.where(which)
            .select("term", F.coalesce("fold", F.lit(False)).alias("fold"),
                    F.coalesce("phrase_len", F.lit(4)).alias("L")))


def term_positions(records: DataFrame, terms: DataFrame, text_tokens) -> DataFrame:
    """Positions of watched terms in each record's tokens.

    ``text_tokens(fold)`` gives the token column for plain or folded text.
    Every token is exploded once per text form and joined on (fold, token)
    with the watch list, broadcast after a size check.  Adds term, fold, L,
    tokens and _pos; other record columns are kept.
    """
    forms = records.select("*", F.explode(F.array(
        F.struct(F.lit(False).alias("fold"), text_tokens(False).alias("tokens")),
        F.struct(F.lit(True).alias("fold"), text_tokens(True).alias("tokens")))).alias("_f"))
    forms = forms.select("*", F.col("_f.fold").alias("fold"), F.col("_f.tokens").alias("tokens")).drop("_f")
    exploded = forms.select("*", F.posexplode("tokens").alias("_pos", "term"))
    return join_dimension(exploded, terms, ["fold", "term"])


def watch_term_phrase_ranking(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Phrases led by each followed post keyword, folded or not per term.

    Columns: term, phrase, n; by term, n descending, phrase.
    """
    recs = with_post_fields(lines, text=True, created_at=False).where(F.col("text").isNotNull())
    hits = term_positions(recs.select("text"), post_terms(terms),
                          lambda fold: post_tokens("text", fold))
    hits = hits.where((F.col("L") >= 1) & (F.col("_pos") + F.col("L") <= F.size("tokens")))
    phrases = hits.select("term", F.array_join(F.slice("tokens", F.col("_pos") + 1, F.col("L")),
                                               " ").alias("phrase"))
    return count_by(phrases, "term", "phrase").orderBy("term", F.col("n").desc(), "phrase")


def keyword_mentions_per_day(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Posts mentioning each followed keyword per day label, and the mentions.

    Columns: term, day_label, posts, mentions.
    """
    recs = with_post_fields(lines, text=True, created_at=False, day_label=True)
    recs = recs.where(F.col("text").isNotNull() & F.col("day_label").isNotNull())
    hits = term_positions(recs.select("line_id", "day_label", "text"), post_terms(terms),
                          lambda fold: post_tokens("text", fold))
    per_post = count_by(hits.select("term", "day_label", "line_id"), "term", "day_label", "line_id",
                        name="mentions")
    return per_post.groupBy("term", "day_label").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("mentions").alias("mentions"))


def keyword_cooccurring_hashtags(lines: DataFrame, terms: DataFrame) -> DataFrame:
    """Hashtags used in posts that mention each followed keyword.

    Columns: term, hashtag, n (occurrences in mentioning posts), posts;
    by term, n descending, hashtag.
    """
    recs = with_post_fields(lines, text=True, created_at=False).where(F.col("text").isNotNull())
    hits = term_positions(recs.select("line_id", "text"), post_terms(terms),
                          lambda fold: post_tokens("text", fold))
    mentioning = (hits.select("term", "line_id", "text")
                  .groupBy("term", "line_id").agg(F.first("text").alias("text")))
    mentioning = mentioning.withColumn("tags", post_hashtags("text"))
    per_tag = F.transform(
        F.array_distinct("tags"),
        lambda x: F.struct(x.alias("hashtag"), F.size(F.filter("tags", lambda y: y == x)).alias("occ")))
    rows = mentioning.select("term", F.inline(per_tag))
    counts = rows.groupBy("term", "hashtag").agg(F.sum("occ").alias("n"),
                                                 F.count(F.lit(1)).alias("posts"))
    return counts.orderBy("term", F.col("n").desc(), "hashtag")
