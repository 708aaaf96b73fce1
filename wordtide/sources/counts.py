"""Saved count files: lines of ``key<TAB>count``.

Earlier counting runs wrote these files; they may hold empty lines, doubled
TABs, several pairs on one line, keys without a count and counts that are
not 64-bit integers.  Non-empty TAB-separated tokens pair up in order as
(key, count, key, count, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.materialize import compute_once

_LONG = r"\A[+-]?[0-9]+\z"


def count_pairs(df: DataFrame, line: str = "line") -> DataFrame:
    """One row per (key, count) pair of each line, keeping the other columns.

    Adds ``key``, ``count`` (bigint, null when the count is missing or not a
    signed 64-bit decimal integer) and ``valid``.  Equal keys are not merged.
    """
    toks = F.array_remove(F.split(F.col(line), "\t"), "")
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor((F.size(toks) - 1) / 2), F.lit(-1)).cast("int")),
        lambda i: F.struct(F.get(toks, i * 2).alias("key"),
                           F.get(toks, i * 2 + 1).alias("count_text")))
    # An empty line gives sequence(0, -1) = [0, -1]; keep only real pairs.
    pairs = F.filter(pairs, lambda p: p["key"].isNotNull())
    out = df.select("*", F.explode(pairs).alias("_p"))
    count_text = F.col("_p.count_text")
    count = F.when(count_text.rlike(_LONG), count_text.try_cast("bigint"))
    out = compute_once(out, key=F.col("_p.key"), count=count).drop("_p")
    return out.withColumn("valid", F.col("count").isNotNull())
