"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Streaming state (running counts, seen file positions) grows with the number of
# distinct keys; RocksDB keeps it off the JVM heap, and a micro-batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings the analyses are written for.  Adaptive execution coalesces the
# many small shuffle partitions of a count table and splits skewed ones.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    **STATE_STORE,
}


def build_session(app_name: str = "wordtide", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the library's defaults applied.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restartable state write under it, so on a
    cluster it must be visible to every executor (HDFS, S3, a shared mount) and
    has to be set. A local session without it uses a folder in its warehouse.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wordtide_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the checkpoint root for one job's state or output."""
    return os.path.join(checkpoint_root(spark), *parts)
