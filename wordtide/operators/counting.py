"""Counting, ranking and top-k.

Counts are ``groupBy().count()``: Spark adds a partial aggregate before the
shuffle, so a hot key (one hashtag in a sixth of all posts) is pre-summed in
every task and never reaches a single reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, weight: str | None = None, name: str = "n") -> DataFrame:
    """Occurrences per key, or the sum of ``weight`` per key."""
    if weight is None:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.groupBy(*keys).agg(F.sum(weight).alias(name))


def rank_by_count(df: DataFrame, *keys: Column | str, n: str = "n") -> DataFrame:
    """All rows by descending count, ties by the given keys ascending."""
    return df.orderBy(F.col(n).desc(), *keys)


def order_by_key(df: DataFrame, key: Column | str) -> DataFrame:
    """Rows in the byte order of a (rendered) key, so hour 11 precedes 5."""
    return df.orderBy(key)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1 to k.

    Spark plans ``row_number() <= k`` with a group limit before the shuffle,
    so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= k))
