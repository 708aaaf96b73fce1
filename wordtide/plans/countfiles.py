"""Reading saved count files back: rankings and merged totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.sources.counts import count_pairs


def count_table_ranking(count_lines: DataFrame, folder: str | None = None,
                        observation=None) -> DataFrame:
    """Every (key, count) pair of the saved files by descending count.

    Equal keys are not merged.  ``folder`` restricts the input to files
    under ``counts/<folder>/``.  Pass an Observation to receive the number
    of rejected pairs (count missing or not a 64-bit integer) as
    ``rejected``; the final sort samples its input, so read the figure from
    :func:`rejected_pairs` when the ranking is written in one action.
    Columns: key, n; n descending, then key.
    """
    pairs = count_pairs(_in_folder(count_lines, folder).select("line"))
    if observation is not None:
        pairs = pairs.observe(observation, F.count_if(~F.col("valid")).alias("rejected"))
    good = pairs.where("valid").select("key", F.col("count").alias("n"))
    return good.orderBy(F.col("n").desc(), "key")


def count_file_totals(count_lines: DataFrame, observation=None) -> DataFrame:
    """One total per (analysis, key) over the saved count files.

    The analysis is the folder after ``counts/`` in the file path.  Counts of
    a repeated key are summed (an overflow beyond 64 bits fails the job);
    ``pairs`` is the number of pairs summed.  Rejected pairs are reported
    through ``observation`` as ``rejected``.
    Columns: analysis, key, n, pairs; by analysis, n descending, key.
    """
    df = count_lines.select(F.regexp_extract("source_file", r"(?:\A|/)counts/([^/]+)", 1)
                            .alias("analysis"), "line")
    pairs = count_pairs(df)
    if observation is not None:
        pairs = pairs.observe(observation, F.count_if(~F.col("valid")).alias("rejected"))
    totals = (pairs.where("valid")
              .groupBy("analysis", "key")
              .agg(F.sum(F.col("count").cast("decimal(20,0)")).alias("n"), F.count(F.lit(1)).alias("pairs")))
    fits = F.col("n").between(F.lit(-2**63), F.lit(2**63 - 1))
    totals = totals.withColumn("n", F.when(fits, F.col("n").cast("long")).otherwise(
        F.raise_error(F.concat(F.lit("count beyond 64 bits for key "), "key")).cast("long")))
    return totals.orderBy("analysis", F.col("n").desc(), "key")


def _in_folder(count_lines: DataFrame, folder: str | None) -> DataFrame:
    if folder is None:
        return count_lines
    return count_lines.where(F.col("source_file").startswith(f"counts/{folder}/"))


def rejected_pairs(count_lines: DataFrame, folder: str | None = None) -> int:
    """Number of pairs whose count is missing or not a 64-bit integer."""
    pairs = count_pairs(_in_folder(count_lines, folder).select("line"))
    return pairs.agg(F.count_if(~F.col("valid"))).first()[0]
