"""Tab-separated post records.

A post line holds fields separated by TAB with no header, quoting or
escaping: 1 text, 2 author handle, 3 author id, 7 creation time, 8 day label
(0-based).  Trailing empty fields do not count, so a line that ends in TABs
simply has fewer fields; an empty field followed by a non-empty one is an
empty string.  A missing field is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import split_keep_inner
from wordtide.operators.materialize import compute_once

TEXT, HANDLE, AUTHOR, CREATED_AT, DAY_LABEL = 1, 2, 3, 7, 8


def post_fields(line: Column | str = "line") -> Column:
    """The TAB-separated fields of a post line, trailing empty fields dropped."""
    return split_keep_inner(line, "\t")


def with_post_fields(df: DataFrame, line: str = "line", *,
                     text: bool = True, created_at: bool = True,
                     day_label: bool = False, author: bool = False,
                     handle: bool = False) -> DataFrame:
    """Add the requested post fields as string columns (null when absent).

    A table without ``line`` was parsed before and stays as it is.
    """
    if line not in df.columns:
        return df
    wanted = [("text", TEXT, text), ("created_at", CREATED_AT, created_at),
              ("day_label", DAY_LABEL, day_label), ("author_id", AUTHOR, author),
              ("handle", HANDLE, handle)]
    df = compute_once(df, _fields=post_fields(line))
    cols = {name: F.get("_fields", pos) for name, pos, keep in wanted if keep}
    return df.withColumns(cols).drop("_fields")
