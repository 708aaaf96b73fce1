"""Words that go with something: a followed name, or a low or high rating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import is_alphabetic
from wordtide.operators.counting import count_by, top_k_per_group
from wordtide.operators.dedup import first_delivery
from wordtide.operators.materialize import compute_once, written
from wordtide.plans.phrases import post_terms, post_tokens
from wordtide.plans.postprep import folded_text
from wordtide.sources.posts import with_post_fields
from wordtide.sources.reviews import with_review_fields


def _words(text: Column) -> Column:
    """The different purely alphabetic tokens of a lower-cased text."""
    return F.array_distinct(F.filter(F.split(text, " "), is_alphabetic))


def _and_all(values: Column) -> Column:
    """The values and a null, which stands for all records when the rows are counted."""
    return F.concat(values, F.array(F.lit(None).cast("string")))


def keyword_distinctive_words(lines: DataFrame, terms: DataFrame, k: int = 50) -> DataFrame:
    """The k words that most set posts mentioning each followed name apart from the others.

    Words are ordered by the log-likelihood ratio of their share of posts with the name
    against their share of the other posts; only words commoner beside the name qualify.
    The watch list is a short table: it is read once as two arrays of terms, and posts are
    matched against them in place. Columns: term, rank, word, posts, other_posts, score.
    """
    followed = post_terms(terms)
    watched = {fold: followed.where(F.col("fold") == fold).agg(F.collect_set("term")).scalar() for fold in (False, True)}
    posts = with_post_fields(lines, text=True, created_at=False).where(F.col("text").isNotNull())
    posts = compute_once(posts.select("text"), words=_words(folded_text("text")), plain=post_tokens("text"),
                         folded=post_tokens("text", fold=True))
    named = F.array_union(F.array_intersect("plain", watched[False]), F.array_intersect("folded", watched[True]))
    rows = (posts.select("words", F.explode(_and_all(named)).alias("term"))
            .select("term", F.explode(_and_all(F.col("words"))).alias("word")))
    counts = written(count_by(rows, "term", "word"))
    overall = counts.where("term is null and word is not null").select("word", F.col("n").alias("all_n"))
    with_name = counts.where("term is not null and word is null").select("term", F.col("n").alias("A"))
    everything = counts.where("term is null and word is null").select("n").scalar()
    cells = (counts.where("term != word").join(overall, "word").join(with_name, "term")
             .select("term", "word", F.col("n").alias("posts"), (F.col("all_n") - F.col("n")).alias("other_posts"),
                     "A", (everything - F.col("A")).alias("B")))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    cells = cells.where((F.col("B") > 0) & (exact("posts") * exact("B") > exact("other_posts") * exact("A")))
    rate = (F.col("posts") + F.col("other_posts")) / (F.col("A") + F.col("B"))
    part = lambda n, total: F.when(F.col(n) == 0, 0.0).otherwise(F.col(n) * F.ln(F.col(n) / (F.col(total) * rate)))
    scored = cells.withColumn("score", 2 * (part("posts", "A") + part("other_posts", "B")))
    best = top_k_per_group(scored, ["term"], [F.col("score").desc(), F.col("word")], k)
    return best.select("term", F.col("rank").cast("int").alias("rank"), "word", "posts", "other_posts", "score")


def review_word_ratings(lines: DataFrame) -> DataFrame:
    """Mean overall rating of the reviews with each word, and of all the others.

    Redelivered lines count once, as does a word repeated in a review.
    Columns: word, reviews, mean_with, mean_without (null if every review has the word).
    """
    rated = with_review_fields(first_delivery(lines), text=True, rating=True)
    rated = rated.where(F.col("text").isNotNull() & F.col("rating").between(1, 5))
    rows = rated.select("rating", F.explode(_and_all(_words(F.lower("text")))).alias("word"))
    sums = written(rows.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("rating").alias("total")))
    overall = lambda name: sums.where("word is null").select(name).scalar()
    others = overall("reviews") - F.col("reviews")
    return sums.where("word is not null").select(
        "word", "reviews", (F.col("total") / F.col("reviews")).alias("mean_with"),
        F.when(others > 0, (overall("total") - F.col("total")) / others).alias("mean_without"))
