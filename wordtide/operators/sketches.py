"""Bounded-memory summaries built from Spark aggregates.

* :func:`distinct_estimate` - a DataSketches HLL per group; mergeable, and
  exact in its small-set mode, so small groups are counted exactly.
* :func:`heavy_hitters` - a Misra-Gries summary per partition (at most k
  counters each), merged by summing and subtracting the (k+1)-th largest
  total, which keeps the error below N / (k + 1).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(c: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct values of ``c`` in a group.

    ``lg_k`` 14 gives a relative standard error of about 0.8%.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def heavy_hitters(items: DataFrame, item: str, phi: float) -> DataFrame:
    """Items occurring more than ``phi`` * N times, with estimated counts.

    Returns (item, n) where n never exceeds the true count c and is at least
    c - phi * N / 2.  Every item with c > phi * N is returned; none with
    c < phi * N / 2.  Each task keeps at most 2 / phi counters.
    """
    if not 0 < phi < 1:
        raise ValueError("phi must be between 0 and 1")
    k = math.ceil(2 / phi)

    def summarize(batches):
        counters: dict = {}
        total = 0
        for pdf in batches:
            col = pdf["item"].dropna()
            total += len(col)
            for key, c in col.value_counts().items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        out = pd.DataFrame({"item": list(counters.keys()) + [None],
                            "n": list(counters.values()) + [total]})
        yield out

    summaries = items.select(F.col(item).alias("item")).mapInPandas(
        summarize, "item string, n long")
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n")).cache()
    total = merged.where(F.col("item").isNull()).first()
    total_n = int(total["n"]) if total is not None and total["n"] is not None else 0
    ranked = merged.where(F.col("item").isNotNull()).orderBy(F.col("n").desc())
    cut_row = ranked.offset(k).limit(1).collect()
    cut = int(cut_row[0]["n"]) if cut_row else 0
    floor = phi * total_n / 2
    est = merged.where(F.col("item").isNotNull()).select(
        F.col("item").alias(item), (F.col("n") - F.lit(cut)).alias("n"))
    return est.where((F.col("n") > 0) & (F.col("n") >= F.lit(floor)))
