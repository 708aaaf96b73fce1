"""Phrases of n consecutive tokens."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_ngrams(df: DataFrame, tokens: str, n: int, keep: Callable[[DataFrame], DataFrame] | None = None,
                   first: str = "first_token", phrase: str = "phrase") -> DataFrame:
    """One row per complete run of ``n`` tokens, overlaps included.

    ``keep`` filters on the ``first`` column (the run's first token) before the
    phrase is built, so rejected positions cost nothing.
    Phrases are tokens joined by single spaces, never trimmed, so empty tokens
    show as doubled spaces.
    """
    if n < 1:
        raise ValueError("phrase length must be at least 1")
    out = df.select("*", F.posexplode_outer(tokens).alias("_pos", first))
    out = out.where(F.col("_pos") + n <= F.size(tokens))
    if keep is not None:
        out = keep(out)
    return (out.withColumn(phrase, F.array_join(F.slice(tokens, F.col("_pos") + 1, n), " "))
            .drop("_pos"))


def explode_tokens(df: DataFrame, tokens: str, token: str = "token") -> DataFrame:
    """One row per token of the ``tokens`` array, empty tokens included."""
    return df.select("*", F.explode(tokens).alias(token)).drop(tokens)
