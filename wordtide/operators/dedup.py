"""Removing redelivered lines.

A landed line is identified by its file position (source_file, line_no).
Redeliveries repeat the position with a later arrival and a new line id; the
first delivery (earliest ``arrived_at``, then smallest ``line_id``) is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("source_file", "line_no")
DELIVERY_ORDER = ("arrived_at", "line_id")


def first_delivery(df: DataFrame, key: Sequence[str] = POSITION,
                   order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per ``key``: the first by ``order``; other columns unchanged.

    Planned as ``row_number() = 1`` over the key, which Spark executes with a
    per-task group limit before the shuffle, so at most one row per key and
    task is exchanged.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))
