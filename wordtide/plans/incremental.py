"""Keeping stored count tables current, one arrival day at a time.

Each UTC arrival day of landed lines is one batch.  A batch's counts are
merged into the stored table (new keys inserted, existing keys increased)
and the result is written as a new version named after the batch; a commit
record is written only after the version is complete.  Nothing is ever
overwritten or deleted.  Rerunning skips
committed lines, and a restart after a stop resumes at the first
uncommitted batch, so no line is counted twice.  A day that was committed
before it was over continues in a further batch of the same day.

After a stop, only lines that arrived after the last committed line are
read: the range filter on ``arrived_at`` is pruned by Parquet row-group
statistics, so a table landed in arrival order is not re-read in full.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from wordtide.functions.times import utc_date
from wordtide.operators.counting import count_by
from wordtide.plans.activity import hour_day_records
from wordtide.plans.postprep import explode_tags, hashtag_records


class CountStore:
    """A stored count table with one version per committed batch.

    Versions and commit records are written once, into new folders, and never
    overwritten: a rerun of an uncommitted batch writes a fresh attempt, and
    only the attempt named by the batch's commit record is read.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.spark, self.folder, self.keys = spark, folder.rstrip("/"), list(keys)

    def _commits(self) -> dict[str, tuple[str, int, int]]:
        """Committed batch -> attempt of its version, and arrival (microseconds) and id of its last line."""
        try:
            rows = (self.spark.read.option("recursiveFileLookup", "true")
                    .schema("batch string, attempt string, last_arrival long, last_line long")
                    .json(f"{self.folder}/_commits").collect())
        except AnalysisException:
            return {}
        out: dict[str, tuple[str, int, int]] = {}
        for r in rows:
            if r["batch"] is not None and (r["batch"] not in out or r["attempt"] < out[r["batch"]][0]):
                out[r["batch"]] = (r["attempt"], r["last_arrival"], r["last_line"])
        return out

    def committed(self) -> list[str]:
        """Committed batch names, oldest first."""
        return sorted(self._commits())

    def _schema(self, add: DataFrame) -> str:
        fields = {f.name: f.dataType.simpleString() for f in add.schema.fields}
        keys = ", ".join(f"`{k}` {fields[k]}" for k in self.keys)
        return f"{keys}, n bigint, last_batch date"

    def _version(self, batch: str, attempt: str) -> str:
        return f"{self.folder}/versions/batch={batch}/attempt={attempt}"

    def current(self) -> DataFrame | None:
        """The table as of the last committed batch, or None before the first."""
        commits = self._commits()
        if not commits:
            return None
        last = max(commits)
        return self.spark.read.parquet(self._version(last, commits[last][0]))

    def merge(self, batch: str, counts: DataFrame, previous: tuple[str, str] | None,
              last_arrival: int, last_line: int) -> tuple[str, str]:
        """Write the ``previous`` version + ``counts`` as batch's version and commit it.

        ``previous`` is the (batch, attempt) of the last committed version;
        ``counts`` holds the keys and ``n`` for this batch only.  The stored
        rows record in ``last_batch`` the latest batch that added to it.
        Returns the new version's (batch, attempt).
        """
        tag = dt.date.fromisoformat(batch[:10])
        add = counts.select(*self.keys, F.col("n").alias("add_n"))
        if previous is None:
            merged = add.select(*self.keys, F.col("add_n").alias("n"),
                                F.lit(tag).alias("last_batch"))
        else:
            # The previous version was written by this store: its schema is
            # the merged one, so no footer needs reading to infer it.
            old = self.spark.read.schema(self._schema(add)).parquet(self._version(*previous))
            joined = old.join(add, self.keys, "full_outer")
            merged = joined.select(
                *self.keys,
                (F.coalesce("n", F.lit(0)) + F.coalesce("add_n", F.lit(0))).alias("n"),
                F.when(F.col("add_n").isNotNull(), F.lit(tag)).otherwise(F.col("last_batch"))
                .alias("last_batch"))
        attempt = uuid.uuid4().hex
        merged.write.parquet(self._version(batch, attempt))
        (self.spark.createDataFrame([(batch, attempt, last_arrival, last_line)],
                                    "batch string, attempt string, last_arrival long, last_line long")
         .write.json(f"{self.folder}/_commits/{batch}-{attempt}"))
        return batch, attempt


def run_incremental(lines: DataFrame, store: CountStore,
                    batch_counts: Callable[[DataFrame], DataFrame],
                    stop_after: int | None = None) -> DataFrame | None:
    """Merge all lines after the last committed one into ``store``, day by day.

    ``batch_counts`` counts lines carrying a ``batch`` column (their UTC
    arrival date) per batch and key.  The pending days are counted in one
    pass and written once to the store folder; each merge then reads only
    its own day's counts.  ``stop_after`` stops after that many merges (to
    resume later).  Returns the stored table after the last committed batch.
    """
    commits = store._commits()
    done = sorted(commits)
    pending = lines.withColumn("batch", utc_date("arrived_at"))
    if done:
        _, arrival, line = commits[done[-1]]
        last = F.timestamp_micros(F.lit(arrival))
        pending = pending.where((F.col("arrived_at") >= last)
                                & ((F.col("arrived_at") > last) | (F.col("line_id") > line)))
    ends = {r["batch"]: r["last"] for r in pending.groupBy("batch").agg(
        F.max(F.struct(F.unix_micros("arrived_at").alias("arrival"), "line_id")).alias("last")).collect()}
    staged_path = f"{store.folder}/_staged/{uuid.uuid4().hex}"
    batch_counts(pending).write.partitionBy("batch").parquet(staged_path)
    try:
        staged = lines.sparkSession.read.parquet(staged_path)
    except AnalysisException:
        return store.current()
    days = [r["batch"] for r in staged.select("batch").distinct().orderBy("batch").collect()]
    previous = (done[-1], commits[done[-1]][0]) if done else None
    merged = 0
    for day in days:
        earlier = sum(name.startswith(day.isoformat()) for name in done)
        batch = day.isoformat() + (f".{earlier:06d}" if earlier else "")
        if stop_after is not None and merged >= stop_after:
            break
        previous = store.merge(batch, staged.where(F.col("batch") == F.lit(day)).drop("batch"),
                               previous, *ends[day])
        merged += 1
    return store.current()


def hashtag_batch_counts(lines: DataFrame) -> DataFrame:
    """Hashtag occurrences (valid hour 0-23) per batch: batch, hashtag, n."""
    return count_by(explode_tags(hashtag_records(lines).select("batch", "tags")), "batch", "hashtag")


def hour_day_batch_counts(lines: DataFrame) -> DataFrame:
    """Posts per batch and (written hour, day label): batch, hour, day_label, n."""
    return count_by(hour_day_records(lines).select("batch", "hour", "day_label"),
                    "batch", "hour", "day_label")


def incremental_hashtag_count_merge(lines: DataFrame, folder: str,
                                    stop_after: int | None = None) -> DataFrame | None:
    """Per-hashtag totals kept current by daily merges: hashtag, n, last_batch."""
    store = CountStore(lines.sparkSession, folder, ["hashtag"])
    return run_incremental(lines, store, hashtag_batch_counts, stop_after)


def incremental_hour_day_count_merge(lines: DataFrame, folder: str,
                                     stop_after: int | None = None) -> DataFrame | None:
    """Posts per (hour, day label) kept current by daily merges: hour, day_label, n."""
    store = CountStore(lines.sparkSession, folder, ["hour", "day_label"])
    out = run_incremental(lines, store, hour_day_batch_counts, stop_after)
    return None if out is None else out.select("hour", "day_label", "n")
