"""Posting activity over time: per hour and day label, weekday, UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wordtide.functions.times import (post_event_parts, utc_date, utc_hour_start,
                                      written_hour, written_weekday)
from wordtide.operators.counting import count_by, order_by_key, rank_by_count
from wordtide.operators.filters import drop_malformed, filter_hours
from wordtide.operators.materialize import compute_once
from wordtide.sources.posts import post_fields, with_post_fields
from wordtide.sources.sinks import render_key

HOUR_DAY_KEY = "%d hora(s) do dia %s"


def hour_day_records(lines: DataFrame, squeeze: bool = False,
                     observation: Observation | None = None) -> DataFrame:
    """Records with fields 7 and 8 and a written hour 0-23, as (hour, day_label).

    Without ``squeeze`` the time is only trimmed, so a space-padded day
    (``Oct  5``) makes token 3 the day; that is the historical behaviour.
    """
    df = with_post_fields(lines, text=False, created_at=True, day_label=True)
    df = drop_malformed(df, ["created_at", "day_label"], observation)
    return filter_hours(compute_once(df, hour=written_hour("created_at", squeeze=squeeze)), 0, 23)


def posts_per_hour_day(lines: DataFrame, squeeze: bool = False, ranked: bool = False,
                       observation: Observation | None = None) -> DataFrame:
    """Posts per (written hour, day label), in the byte order of the key
    'H hora(s) do dia LABEL' (so hour 11 precedes 5), or by descending count
    with ``ranked``.

    Columns: hour, day_label, n.
    """
    counts = count_by(hour_day_records(lines, squeeze, observation).select("hour", "day_label"),
                      "hour", "day_label")
    key = render_key(HOUR_DAY_KEY, "hour", "day_label")
    return rank_by_count(counts, key) if ranked else order_by_key(counts, key)


def posts_per_hour_day_squeezed(lines: DataFrame) -> DataFrame:
    """Posts per (hour, day label) with space runs collapsed before reading the hour."""
    return posts_per_hour_day(lines, squeeze=True)


def weekday_hour_activity(lines: DataFrame) -> DataFrame:
    """Posts per written weekday token and written hour 0-23."""
    df = with_post_fields(lines, text=False, created_at=True)
    df = df.where(F.col("created_at").isNotNull())
    df = compute_once(df.select("created_at"), weekday=written_weekday("created_at"),
                      hour=written_hour("created_at"))
    return count_by(df.where(F.col("hour").between(0, 23)), "weekday", "hour")


def post_event_times(lines: DataFrame) -> DataFrame:
    """Each post's creation instant (offset applied) and written local date.

    ``label_agrees`` tells whether the day label equals the local date as
    yyyy-MM-dd; it is null when the label or the time is missing.
    Columns: line_id, event_time, local_date, label_agrees.
    """
    df = with_post_fields(lines, text=False, created_at=True, day_label=True)
    df = compute_once(df, _t=post_event_parts("created_at"))
    agrees = F.when(F.col("day_label").isNotNull() & F.col("_t.event_time").isNotNull(),
                    F.col("day_label") == F.date_format("_t.local_date", "yyyy-MM-dd"))
    return df.select("line_id", F.col("_t.event_time").alias("event_time"),
                     F.col("_t.local_date").alias("local_date"),
                     agrees.alias("label_agrees"))


def posts_per_utc_hour(lines: DataFrame) -> DataFrame:
    """Posts per UTC hour of their true creation instant."""
    times = post_event_times(lines).where(F.col("event_time").isNotNull())
    return count_by(times.select(utc_hour_start("event_time").alias("hour_start")), "hour_start")


LATENESS_BUCKETS = (("lt_1h", 3600), ("lt_1d", 86400), ("lt_7d", 7 * 86400))


def post_arrival_lateness(lines: DataFrame) -> DataFrame:
    """Rows per (UTC arrival date, lateness bucket).

    Buckets: 'unparsed' (no readable time), 'early' (arrived before its
    creation), 'lt_1h', 'lt_1d', 'lt_7d' and 'ge_7d'.
    """
    df = with_post_fields(lines, text=False, created_at=True)
    df = compute_once(df, event_time=post_event_parts("created_at")["event_time"])
    lag = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    bucket = F.when(F.col("event_time").isNull(), "unparsed").when(lag < 0, "early")
    for name, seconds in LATENESS_BUCKETS:
        bucket = bucket.when(lag < seconds * 1_000_000, name)
    bucket = bucket.otherwise("ge_7d")
    out = df.select(utc_date("arrived_at").alias("arrival_date"), bucket.alias("bucket"))
    return count_by(out, "arrival_date", "bucket")


def hourly_volume_anomalies(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """(day label, hour) cells whose volume is far from that hour's median.

    Per hour, m is the median of the cell counts over day labels and mad the
    median absolute deviation; a cell is flagged when mad > 0 and
    |c - m| / (1.4826 * mad) > threshold.  Cells are counted first, so the
    medians run over one row per cell, not per post.
    """
    cells = count_by(hour_day_records(lines, squeeze=True).select("hour", "day_label"),
                     "day_label", "hour")
    med = cells.groupBy("hour").agg(F.median("n").alias("median"))
    dev = cells.join(med, "hour").withColumn("absdev", F.abs(F.col("n") - F.col("median")))
    mad = dev.groupBy("hour").agg(F.median("absdev").alias("mad"))
    scored = (dev.join(mad, "hour")
              .where(F.col("mad") > 0)
              .withColumn("score", (F.col("n") - F.col("median")) / (F.lit(1.4826) * F.col("mad"))))
    return (scored.where(F.abs("score") > threshold)
            .select("day_label", "hour", "n", F.col("median").cast("double"), "score"))


def most_active_authors(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k authors with the most post records, with their usual handle.

    Authors are field 3 (non-empty); the handle is the author's most
    frequent non-empty field 2, ties by the smallest string.  Records are
    first counted per (author, handle), so a prolific author is pre-summed
    in every task; only the top k by posts (then author id) reach the
    final, bounded ranking.  Columns: rank, author_id, handle, posts.
    """
    df = with_post_fields(lines, text=False, created_at=False, author=True, handle=True)
    df = df.where(F.col("author_id").isNotNull() & (F.col("author_id") != ""))
    handle = F.when(F.col("handle") != "", F.col("handle"))
    per_handle = count_by(df.select("author_id", handle.alias("handle")), "author_id", "handle")
    best = F.when(F.col("handle").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), "handle"))
    per_author = per_handle.groupBy("author_id").agg(
        F.sum("n").alias("posts"), F.min(best).alias("best"))
    top = per_author.orderBy(F.col("posts").desc(), "author_id").limit(k)
    w = Window.orderBy(F.col("posts").desc(), "author_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "author_id",
                      F.col("best.handle").alias("handle"), "posts")


def post_language_share(lines: DataFrame) -> DataFrame:
    """Posts per language code (field 4) and day label, with the day's share.

    Records need fields 4 and 8; the language is taken verbatim.  The share
    is computed over the small per-(day, language) table, one window per day
    label.  Columns: day_label, lang, posts, share.
    """
    df = compute_once(lines.select("line"), _f=post_fields("line"))
    df = df.select(F.get("_f", 8).alias("day_label"), F.get("_f", 4).alias("lang"))
    counts = count_by(df.where(F.col("day_label").isNotNull() & F.col("lang").isNotNull()),
                      "day_label", "lang", name="posts")
    day_total = F.sum("posts").over(Window.partitionBy("day_label"))
    return counts.withColumn("share", F.col("posts") / day_total)


def client_hour_activity(lines: DataFrame) -> DataFrame:
    """Posts per client application (field 6, verbatim) and written hour 0-23.

    Records need fields 6 and 7; the hour is read as in the other hour
    counts (trimmed, spaces collapsed, token 3 before ':').
    Columns: client, hour, n.
    """
    df = compute_once(lines.select("line"), _f=post_fields("line"))
    df = df.select(F.get("_f", 6).alias("client"), F.get("_f", 7).alias("created_at"))
    df = df.where(F.col("client").isNotNull() & F.col("created_at").isNotNull())
    df = compute_once(df, hour=written_hour("created_at")).where(F.col("hour").between(0, 23))
    return count_by(df.select("client", "hour"), "client", "hour")
