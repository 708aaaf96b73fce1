"""Reply chains: how deep they run and which posts are answered most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import trim_controls
from wordtide.operators.counting import count_by
from wordtide.operators.materialize import compute_once, written
from wordtide.sources.posts import post_fields

POST_ID, REPLY_TO = 0, 9
_DIGITS = r"\A[0-9]+\z"


def reply_targets(lines: DataFrame) -> DataFrame:
    """(post_id, target) of each post that replies to another; the first one delivered holds."""
    df = compute_once(lines.select("arrived_at", "line"), _f=post_fields("line"))
    df = df.select("arrived_at", trim_controls(F.get("_f", POST_ID)).alias("post_id"),
                   trim_controls(F.get("_f", REPLY_TO)).alias("target"))
    df = df.where(F.col("post_id").rlike(_DIGITS) & F.col("target").rlike(_DIGITS))
    return df.groupBy("post_id").agg(F.min(F.struct("arrived_at", "target"))["target"].alias("target"))


def reply_chain_depth(lines: DataFrame) -> DataFrame:
    """Depth, root and number of direct replies of every post in a reply chain.

    Every post looks as far up its chain as the post it already points to can see, which
    doubles the distance each time; so a chain of n replies takes about log2(n) steps. When a
    step brings no further post to its root, the rest lead into loops: their depth and root
    are null. Columns: post_id, depth, root_id, replies; by replies descending, then post_id.
    """
    targets = written(reply_targets(lines))
    replying = targets.select(F.col("post_id").alias("target"), F.lit(False).alias("_ends"))
    chains = written(targets.join(replying, "target", "left").select(
        "post_id", F.col("target").alias("up"), F.lit(1).cast("long").alias("depth"),
        F.coalesce("_ends", F.lit(True)).alias("ends")))
    open_before, still_open = None, chains.where("not ends").count()
    while still_open and still_open != open_before:
        above = chains.select(F.col("post_id").alias("up"), F.col("up").alias("next"),
                              F.col("depth").alias("more"), F.col("ends").alias("next_ends"))
        further = chains.where("not ends").join(above, "up").select(
            "post_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("next_ends").alias("ends"))
        chains = written(chains.where("ends").union(further))
        open_before, still_open = still_open, chains.where("not ends").count()
    replies = count_by(targets.select(F.col("target").alias("post_id")), "post_id", name="replies")
    placed = chains.select("post_id", F.when(F.col("ends"), F.col("depth")).alias("depth"),
                           F.when(F.col("ends"), F.col("up")).alias("root_id"), F.lit(True).alias("_replies"))
    first = F.col("_replies").isNull()
    return (placed.join(replies, "post_id", "full")
            .select("post_id", F.when(first, 0).otherwise(F.col("depth")).alias("depth"),
                    F.when(first, F.col("post_id")).otherwise(F.col("root_id")).alias("root_id"),
                    F.coalesce("replies", F.lit(0)).alias("replies"))
            .orderBy(F.col("replies").desc(), "post_id"))
