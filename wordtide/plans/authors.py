"""How authors take part: sessions, weekly retention, and who drives a hashtag."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.times import post_event_time, utc_date
from wordtide.operators.counting import count_by, top_k_per_group
from wordtide.operators.dedup import first_delivery
from wordtide.operators.materialize import compute_once
from wordtide.plans.postprep import explode_tags, hashtag_records
from wordtide.sources.posts import with_post_fields


def author_times(lines: DataFrame) -> DataFrame:
    """(author_id, event_time) of every post with a non-empty author and a readable time."""
    df = with_post_fields(lines, text=False, created_at=True, author=True)
    df = df.where(F.col("author_id") != "").select("author_id", "created_at")
    df = compute_once(df, event_time=post_event_time("created_at"))
    return df.where(F.col("event_time").isNotNull()).select("author_id", "event_time")


def _joined_spans(spans: DataFrame, by: list[str], gap_seconds: float) -> DataFrame:
    """Spans (session_start, session_end, posts) of a group, joined where at most the gap lies between."""
    ordered = Window.partitionBy(*by).orderBy("session_start")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(ordered))
    opens = spans.withColumn("_opens", F.when(pause <= int(gap_seconds * 1_000_000), 0).otherwise(1))
    return (opens.withColumn("_session", F.sum("_opens").over(ordered)).groupBy(*by, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("posts").alias("posts")).drop("_session"))


def author_sessions(lines: DataFrame, gap_seconds: float = 30 * 60) -> DataFrame:
    """Each author's posts split wherever more than the gap passes between two of them.

    Redelivered lines count once. Posts are first joined within each UTC day, then the day's
    spans across days, so a very busy author is spread over as many tasks as there are days.
    Columns: author_id, session_start, session_end, posts.
    """
    posts = count_by(author_times(first_delivery(lines)), "author_id", "event_time", name="posts")
    spans = posts.select("author_id", F.col("event_time").alias("session_start"),
                         F.col("event_time").alias("session_end"), "posts", utc_date("event_time").alias("_day"))
    daily = _joined_spans(spans, ["author_id", "_day"], gap_seconds).drop("_day")
    return _joined_spans(daily, ["author_id"], gap_seconds)


def author_weekly_retention(lines: DataFrame) -> DataFrame:
    """Of the authors whose first post fell in a week, how many post in each later week.

    Weeks start on Monday, UTC. An author is reduced to the set of weeks with a post in every
    task, so busy authors cost no more than others.
    Columns: joined_week, weeks_later, authors, share (of all who joined that week).
    """
    week = F.trunc(utc_date("event_time"), "week")
    active = author_times(lines).groupBy("author_id").agg(F.collect_set(week).alias("weeks"))
    rows = active.select(F.array_min("weeks").alias("joined_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "joined_week") / 7).cast("int")
    counts = count_by(rows.select("joined_week", later.alias("weeks_later")), "joined_week", "weeks_later",
                      name="authors")
    joined = F.max(F.when(F.col("weeks_later") == 0, F.col("authors"))).over(Window.partitionBy("joined_week"))
    return counts.withColumn("share", F.col("authors") / joined)


def hashtag_author_concentration(lines: DataFrame, k: int = 10) -> DataFrame:
    """The share of each hashtag's occurrences that comes from its k busiest authors.

    Occurrences without an author count in the total only.
    Columns: hashtag, n, authors, top_n, share.
    """
    posts = hashtag_records(lines, need_time=False, author=True)
    author = F.when(F.col("author_id") != "", F.col("author_id"))
    used = count_by(explode_tags(posts.select(author.alias("author"), "tags")), "hashtag", "author")
    totals = used.groupBy("hashtag").agg(F.sum("n").alias("n"), F.count("author").alias("authors"))
    # Unnamed authors stay in, at the end, so that both sides read one and the same count.
    busiest = top_k_per_group(used, ["hashtag"], [F.col("author").isNull(), F.col("n").desc(), F.col("author")], k)
    top = busiest.groupBy("hashtag").agg(F.sum(F.when(F.col("author").isNotNull(), F.col("n")).otherwise(0)).alias("top_n"))
    return totals.join(top, "hashtag").select("hashtag", "n", "authors", "top_n", (F.col("top_n") / F.col("n")).alias("share"))
