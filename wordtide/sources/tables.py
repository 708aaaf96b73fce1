"""Reading landed tables.

A landed table holds one raw text line per row.  When a table arrives as a
few large row groups the scan yields fewer tasks than the cluster has cores,
and all text parsing would run on those few tasks; :func:`read_table` then
spreads the rows by a hash of their id before any parsing happens.  The number of
tasks follows the size of the files, so that no task's share grows with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Lines take several times their size in the files once they are read.
TASK_BYTES = 32 << 20

#: A review line gives hundreds of phrases, which a task counts in memory, so tasks get few lines.
REVIEW_TASK_BYTES = 8 << 20


def read_table(spark: SparkSession, path: str, spread_by: str | None = None,
               task_bytes: int = TASK_BYTES) -> DataFrame:
    """Read a Parquet table; optionally spread a thin scan over all cores.

    ``spread_by`` names a well-distributed column (a surrogate id).  The
    rows are hash-repartitioned on it only when the scan would run on fewer
    tasks than ``spark.default.parallelism``, or on fewer than one for every
    ``task_bytes`` of the table's files.
    """
    df = spark.read.parquet(path)
    if spread_by is None:
        return df
    try:
        target = spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    target = max(target, -(-(files.agg(F.sum("length")).first()[0] or 0) // task_bytes))
    if splits < target:
        df = df.repartition(target, F.col(spread_by))
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files as one ``line`` row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def post_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed post lines table under ``root``."""
    return read_table(spark, f"{root}/post_lines.parquet", spread_by="line_id")


def thread_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed lines of followed reply threads under ``root``."""
    return read_table(spark, f"{root}/thread_lines.parquet", spread_by="line_id")


def review_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landed review lines table under ``root``."""
    return read_table(spark, f"{root}/review_lines.parquet", spread_by="line_id",
                      task_bytes=REVIEW_TASK_BYTES)


def saved_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """The saved count file lines table under ``root``."""
    return read_table(spark, f"{root}/count_lines.parquet", spread_by="line_id")


def day_parts(spark: SparkSession, root: str) -> DataFrame:
    """Named hour ranges (part_name, first_hour, last_hour)."""
    return spark.read.parquet(f"{root}/day_parts.parquet")


def watch_terms(spark: SparkSession, root: str) -> DataFrame:
    """Keywords to follow (term, fold, phrase_len, corpus)."""
    return spark.read.parquet(f"{root}/watch_terms.parquet")
