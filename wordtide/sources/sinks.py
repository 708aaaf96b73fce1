"""Writers for count tables and typed tables.

Count files are text lines ``key<TAB>count``, the format the counting runs
read back.  A key holding a TAB, CR or LF would corrupt such a file, so
writing one raises an error; use :func:`write_table` (Parquet) for data that
may hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_key(template: str, *cols: Column | str) -> Column:
    """Render a compound key such as ``"%d %s"`` from typed columns."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in cols])


def count_lines(df: DataFrame, key: Column | str, n: str = "n", keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn (key, n) rows into ``key<TAB>n`` text lines beside ``keep``, refusing broken keys."""
    k = F.col(key) if isinstance(key, str) else key
    bad = k.rlike("[\t\r\n]")
    line = F.when(bad, F.raise_error(F.concat(F.lit("count key holds TAB or line break: "),
                                              F.substring(k, 1, 80))).cast("string")
                  ).otherwise(F.concat_ws("\t", k, F.col(n).cast("string")))
    return df.select(*keep, line.alias("value"))


def write_counts(df: DataFrame, path: str, key: Column | str, n: str = "n",
                 single_file: bool = False, mode: str = "errorifexists",
                 partition_by: tuple[str, ...] = ()) -> None:
    """Write ``key<TAB>n`` lines in the DataFrame's order.

    Rows stay in the order of ``df`` (range-partitioned part files read in
    name order).  ``single_file`` funnels everything through one task and is
    meant for small results only.  Rows of each value of ``partition_by`` (sort by
    it first) go to a folder of their own.
    """
    out = count_lines(df, key, n, partition_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).partitionBy(*partition_by).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a typed table as Parquet."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
