"""Joins against small dimension tables, broadcast only after a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a fact table with a dimension, broadcasting the dimension if small.

    Beyond ``max_rows`` the join is left to the planner (a shuffle join,
    with adaptive execution re-planning it at run time).
    """
    if is_small(dim, max_rows):
        dim = F.broadcast(dim)
    return facts.join(dim, on, how)
