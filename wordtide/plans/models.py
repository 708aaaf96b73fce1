"""Learned models over review text (Spark ML pipelines)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (CountVectorizer, HashingTF, Normalizer, RegexTokenizer,
                                StopWordsRemover)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.dedup import first_delivery
from wordtide.operators.materialize import computed
from wordtide.sources.reviews import with_review_fields

HOLD_OUT_MODULUS = 5


def rated_reviews(lines: DataFrame) -> DataFrame:
    """First deliveries with a string text and an overall rating in [1, 5].

    Columns: line_id, text, label (the rating rounded to an integer).
    """
    firsts = first_delivery(lines.select("line_id", "source_file", "line_no", "arrived_at", "line"))
    df = with_review_fields(firsts, text=True, rating=True)
    df = df.where(F.col("text").isNotNull() & F.col("rating").between(1.0, 5.0))
    return df.select("line_id", "text", F.round("rating").cast("int").alias("label"))


def rating_pipeline(num_features: int = 1 << 16, reg: float = 0.01) -> Pipeline:
    """Words -> hashed term counts -> per-review word shares -> ridge regression.

    Normalising each review's counts to shares (L1) lets the model read the
    mix of praising and complaining words independently of review length.
    """
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        Normalizer(inputCol="tf", outputCol="features", p=1.0),
        LinearRegression(featuresCol="features", labelCol="label", predictionCol="raw",
                         regParam=reg, elasticNetParam=0.0, maxIter=100),
    ])


def review_rating_model(lines: DataFrame, model_path: str | None = None) -> DataFrame:
    """Predict each held-out review's rating (1-5) from its text alone.

    Reviews with ``line_id % 5 == 0`` are held out; the model learns from
    the others' text and label only.  With ``model_path`` (a folder that
    must not exist yet) the fitted pipeline is saved there.  Columns: line_id, label, predicted.
    """
    data = rated_reviews(lines)
    held = F.col("line_id") % HOLD_OUT_MODULUS == 0
    train, test = data.where(~held), data.where(held)
    model = rating_pipeline().fit(train)
    if model_path:
        model.write().save(model_path)
    scored = model.transform(test)
    predicted = F.least(F.lit(5), F.greatest(F.lit(1), F.round("raw").cast("int")))
    return scored.select("line_id", "label", predicted.alias("predicted"))


def rating_errors(predictions: DataFrame, lines: DataFrame) -> dict[str, float]:
    """Held-out mean absolute error next to that of predicting the training median."""
    data = rated_reviews(lines)
    median = (data.where(F.col("line_id") % HOLD_OUT_MODULUS != 0)
              .agg(F.percentile("label", 0.5)).first()[0])
    row = predictions.agg(F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("mae"),
                          F.avg(F.abs(F.lit(median) - F.col("label"))).alias("baseline")).first()
    return {"mae": float(row["mae"]), "baseline_mae": float(row["baseline"]),
            "median": float(median)}


def load_rating_model(path: str) -> PipelineModel:
    """A saved rating pipeline."""
    return PipelineModel.load(path)


def review_topic_model(lines: DataFrame, k: int = 8, max_iter: int = 20,
                       vocab_size: int = 20_000, seed: int = 7) -> DataFrame:
    """Latent topics of review titles and bodies (online LDA).

    Each review's words (title and text, lower-cased letters only, English
    stop words removed) are counted over a vocabulary of the most frequent
    words; LDA learns ``k`` topics, and each review gets its main topic.
    Columns: line_id, topic, weight (the topic's share of the review), and
    top_words (the topic's five heaviest words); topic and weight are null
    for a review without any vocabulary word.
    """
    df = with_review_fields(lines, title=True, text=True).where(F.col("is_object"))
    df = df.select("line_id", F.concat_ws(" ", "title", "text").alias("doc"))
    counting = Pipeline(stages=[
        RegexTokenizer(inputCol="doc", outputCol="words", pattern="[^a-z]+", toLowercase=True,
                       minTokenLength=2),
        StopWordsRemover(inputCol="words", outputCol="kept"),
        CountVectorizer(inputCol="kept", outputCol="features", vocabSize=vocab_size, minDF=2),
    ]).fit(df)
    vocab = counting.stages[2].vocabulary
    # Every iteration reads all reviews, so their lines are parsed and counted before.
    counted = computed(counting.transform(df).select("line_id", "features"))
    model = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features").fit(counted)
    # k topics x 5 indices: a parameter-bounded table, mapped to words here.
    described = model.describeTopics(5).collect()
    topic_words = df.sparkSession.createDataFrame(
        [(int(r["topic"]), [vocab[i] for i in r["termIndices"]]) for r in described],
        "topic int, top_words array<string>")
    dist = vector_to_array(F.col("topicDistribution"))
    scored = model.transform(counted).select("line_id", dist.alias("d"))
    top = F.array_max("d")
    # A review with no vocabulary word has no topic mixture (zeros or NaN); it keeps
    # its row with a null topic.
    known = ~F.isnan(top) & (top > 0)
    best = scored.select("line_id",
                         F.when(known, (F.array_position("d", top) - 1).cast("int")).alias("topic"),
                         F.when(known, top).alias("weight"))
    return best.join(F.broadcast(topic_words), "topic", "left").select("line_id", "topic", "weight",
                                                                        "top_words")
