"""Record filters shared by the analyses.

Each filter is a plain ``where``, so Catalyst pushes what it can into the
scan and fuses the rest into the surrounding code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wordtide.functions.text import is_alphabetic


def drop_malformed(df: DataFrame, required: Sequence[str],
                   observation: Observation | None = None) -> DataFrame:
    """Keep rows whose ``required`` columns are all present (not null).

    With an Observation, the number of dropped rows is reported as
    ``malformed`` (and the rows seen as ``rows``) once an action runs.
    """
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"),
                        F.count_if(~ok).alias("malformed"))
    return df.where(ok)


def filter_hours(df: DataFrame, lo: int, hi: int, hour: str = "hour") -> DataFrame:
    """Keep an inclusive hour range (morning 6-11, afternoon 12-17, night 18-23)."""
    return df.where(F.col(hour).between(lo, hi))


def filter_days(df: DataFrame, day: str = "day", all_days: bool = False) -> DataFrame:
    """Keep day tokens equal, as strings, to '1'..'30'; or, with ``all_days``,
    any ASCII-digit day 1-31 (so '05' and '31' are kept)."""
    c = F.col(day)
    if all_days:
        return df.where(c.rlike(r"\A[0-9]+\z") & c.try_cast("int").between(1, 31))
    return df.where(c.isin(*[str(d) for d in range(1, 31)]))


def filter_years(df: DataFrame, years: Iterable[int], year: str = "year") -> DataFrame:
    """Keep year tokens equal, as strings, to one of ``years``."""
    return df.where(F.col(year).isin(*[str(y) for y in years]))


def keep_alphabetic(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose whole token matches ``[a-z]+``."""
    return df.where(is_alphabetic(col))


def keep_keyword(df: DataFrame, col: str, keyword: str) -> DataFrame:
    """Keep rows whose token equals ``keyword``."""
    return df.where(F.col(col) == F.lit(keyword))
