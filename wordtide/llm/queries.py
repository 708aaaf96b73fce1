"""The operators applied to a folder of tables, one function per query.

Each takes the session and the folder that holds ``documents``, ``labels`` and
``embeddings`` as Parquet tables. Vocabulary files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm import (
    bytepairs,
    centroids,
    collocations,
    identifiers,
    language_model,
    licenses,
    line_chunks,
    neighbours,
    packing,
    quality,
    sentencepieces,
    simhash,
    vector_links,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    return sentencepieces.piece_digests(_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def token_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair token ids of every document and the text they decode to, as digests."""
    return bytepairs.token_digests(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048."""
    return packing.pack_documents(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being good text, learned from two thirds of the labels."""
    return quality.held_out_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one has, and their number."""
    return line_chunks.drop_repeated_chunks(_table(spark, folder, "documents").select("doc_id", "text"))


def personal_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Personal identifiers in every document."""
    return identifiers.identifier_report(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth id."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95."""
    return vector_links.link_vectors(_table(spark, folder, "embeddings"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster after three rounds of exact k-means with 16 centroids."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"))


def distinctive_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations.phrase_collocations(_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, learned from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    return language_model.score_texts(docs.withColumn("held_out", quality.id_share(10) == 0))
