"""Keeping a user's other columns out of the way of an operator's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and all others in one struct, so that no name of theirs can clash."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in used]
    return docs.select(*used, *([F.struct(*others).alias("_rest")] if others else []))


def restored(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` in their order, from rows made with ``set_aside``."""
    return rows.select(*[F.col(name) if name in used else F.col("_rest")[name].alias(name) for name in docs.columns])
