"""Computing parsed columns once per row, and whole tables once per job.

Catalyst substitutes a projected expression into every filter that uses it,
so a column parsed from a raw line (split fields, a parsed hour, a JSON
document) would be re-parsed by each pushed-down predicate.  Wrapping the
new columns in a one-element ``inline_outer`` generator makes them a real
boundary: predicates on them stay above it and read the computed values.
The outer form matters: an inner generator makes Catalyst infer a non-empty
filter that would evaluate the expressions yet again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.session import checkpoint_root, job_folder


def compute_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add ``cols`` so that each is evaluated exactly once per row."""
    if not cols:
        return df
    packed = F.struct(*[c.alias(name) for name, c in cols.items()])
    return df.select("*", F.inline_outer(F.array(packed)))


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder, read back.

    Later steps start from the table: they neither repeat the work nor depend on the
    executors that did it.
    """
    folder = job_folder(df.sparkSession, "tables", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def bucketed(df: DataFrame, buckets: int, key: str) -> DataFrame:
    """As :func:`written`, in buckets by ``key``: joins by it leave these rows where they are."""
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    (df.write.option("compression", "zstd").option("path", job_folder(spark, "tables", name))
     .bucketBy(buckets, key).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name; the files are outside the catalog's own folders
    return table


def computed(df: DataFrame) -> DataFrame:
    """As :func:`written`, for rows that later steps should read in the same tasks."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
