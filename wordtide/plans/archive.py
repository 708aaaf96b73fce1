"""The clean post archive: one typed row per post, with texts that hold TABs repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.times import post_event_time
from wordtide.operators.dedup import first_delivery
from wordtide.operators.materialize import compute_once, written

# The fields after the text, in the order in which they stand at the end of a line.
LAST_FIELDS = ("handle", "author_id", "language", "reposts", "client", "created_at", "day_label", "reply_to")


def _number(c: Column) -> Column:
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("long"))


def parsed_posts(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason``, null if it is usable.

    A line's last eight fields are counted from its end, so all between the first TAB and
    them is text. Reasons: 'incomplete', 'post_id' and 'created_at' (missing or unreadable).
    """
    df = compute_once(lines.select("line_id", "arrived_at", "line"),
                      _f=F.split(F.regexp_replace("line", r"\r\z", ""), "\t"))
    size = F.size("_f")
    fields = {name: F.get("_f", size - len(LAST_FIELDS) + i) for i, name in enumerate(LAST_FIELDS)}
    complete = size >= len(LAST_FIELDS) + 2
    text = F.array_join(F.slice("_f", F.lit(2), F.greatest(size - len(LAST_FIELDS) - 1, F.lit(0))), "\t")
    values = {"post_id": _number(F.get("_f", 0)), "text": text, **fields,
              "author_id": _number(fields["author_id"]), "reposts": _number(fields["reposts"]),
              "created_at": post_event_time(fields["created_at"]), "reply_to": _number(fields["reply_to"])}
    strings = ("text", "handle", "language", "client", "day_label")
    values |= {name: F.when(values[name] != "", values[name]) for name in strings}
    df = compute_once(df, **{name: F.when(complete, value) for name, value in values.items()}, _complete=complete)
    reason = (F.when(~F.col("_complete"), "incomplete").when(F.col("post_id").isNull(), "post_id")
              .when(F.col("created_at").isNull(), "created_at"))
    return df.withColumn("reason", reason).drop("_f", "_complete")


def _archived(parsed: DataFrame) -> DataFrame:
    usable = parsed.where("reason is null").drop("line", "reason")
    return first_delivery(usable, key=("post_id",)).select(
        "post_id", "line_id", "text", "handle", "author_id", "language", "reposts", "client", "created_at",
        "day_label", "reply_to")


def clean_post_archive(lines: DataFrame) -> DataFrame:
    """One row per post id: its usable line that arrived first."""
    return _archived(parsed_posts(lines))


def write_archive(lines: DataFrame, posts_path: str, quarantine_path: str) -> dict[str, int]:
    """Writes the archive and the quarantined lines (line_id, line, reason) as new Parquet tables.

    Returns how many lines were archived, repeated and quarantined; they add up to all lines.
    """
    parsed = written(parsed_posts(lines))
    _archived(parsed).write.parquet(posts_path)
    parsed.where("reason is not null").select("line_id", "line", "reason").write.parquet(quarantine_path)
    archived = lines.sparkSession.read.parquet(posts_path).count()
    total, quarantined = parsed.agg(F.count(F.lit(1)), F.count("reason")).first()
    return {"archived": archived, "repeated": total - quarantined - archived, "quarantined": quarantined}
