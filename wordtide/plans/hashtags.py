"""Hashtag rankings and profiles over post lines.

All analyses share one definition of a hashtag occurrence: every
non-overlapping match of ``#[a-z0-9]+`` in the lower-cased post text, repeats
within a post included.  ``'#Eleição'`` therefore gives ``'#elei'`` and
``'x#a#b'`` gives ``'#a'`` and ``'#b'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from wordtide.operators.counting import count_by, rank_by_count, top_k_per_group
from wordtide.operators.filters import drop_malformed, filter_days
from wordtide.operators.joins import join_dimension
from wordtide.operators.materialize import compute_once
from wordtide.functions.times import post_event_time, utc_hour_start, written_day, written_hour
from wordtide.operators.dedup import first_delivery
from wordtide.plans.postprep import explode_tags, hashtag_records, post_hashtags
from wordtide.sources.posts import with_post_fields
from wordtide.sources.sinks import render_key

NIGHT = (18, 23)
ALL_HOURS = (0, 23)
DAY_KEY = "%d %s"


def hashtag_counts(lines: DataFrame, hours: tuple[int, int] | None = ALL_HOURS,
                   fold: bool = False, observation: Observation | None = None) -> DataFrame:
    """(hashtag, n) for records with a written hour in ``hours`` (unsorted)."""
    occ = explode_tags(hashtag_records(lines, hours=hours, fold=fold, observation=observation).select("tags"))
    return count_by(occ, "hashtag")


def night_hashtag_ranking(lines: DataFrame, hours: tuple[int, int] = NIGHT) -> DataFrame:
    """Hashtags of posts written at night (hours 18-23 as written), ranked.

    Records need the text and time fields and an integer hour; the UTC
    offset is ignored.  Columns: hashtag, n; n descending, then hashtag.
    """
    return rank_by_count(hashtag_counts(lines, hours), "hashtag")


def hashtag_ranking_any_hour(lines: DataFrame) -> DataFrame:
    """Hashtags of all posts with a valid written hour 0-23, ranked."""
    return rank_by_count(hashtag_counts(lines, ALL_HOURS), "hashtag")


def folded_hashtag_ranking(lines: DataFrame) -> DataFrame:
    """Hashtags matched after folding accents, so '#Eleição' is '#eleicao'."""
    return rank_by_count(hashtag_counts(lines, ALL_HOURS, fold=True), "hashtag")


def day_part_hashtag_ranking(lines: DataFrame, parts: DataFrame,
                             observation: Observation | None = None) -> DataFrame:
    """Hashtags ranked separately for each named part of the day.

    Occurrences are first counted per (hour, hashtag), and only these counts are
    matched with the few parts.  ``observation`` reports skipped records.
    Columns: part_name, hashtag, n; by part, n descending, hashtag.
    """
    occ = explode_tags(hashtag_records(lines, hours=None, observation=observation).select("hour", "tags"))
    per_hour = count_by(occ, "hour", "hashtag")
    joined = join_dimension(per_hour, parts.select("part_name", "first_hour", "last_hour"),
                            F.col("hour").between(F.col("first_hour"), F.col("last_hour")))
    counts = joined.groupBy("part_name", "hashtag").agg(F.sum("n").alias("n"))
    return counts.orderBy("part_name", F.col("n").desc(), "hashtag")


def _daily(lines: DataFrame, all_days: bool, observation: Observation | None = None) -> DataFrame:
    df = drop_malformed(with_post_fields(lines, text=True, created_at=True), ["text", "created_at"], observation)
    df = filter_days(compute_once(df, day=written_day("created_at")), all_days=all_days)
    occ = explode_tags(df.select(F.col("day").cast("int").alias("day"), post_hashtags("text").alias("tags")))
    return rank_by_count(count_by(occ, "day", "hashtag"), render_key(DAY_KEY, "day", "hashtag"))


def daily_hashtag_ranking(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """(day of month, hashtag) occurrences in one global ranking.

    The day is token 2 of the written time compared as a string with '1' to
    '30', so '01'-'09' and '31' are dropped; months and years merge.
    Columns: day, hashtag, n; n descending, then the key 'day hashtag'.
    """
    return _daily(lines, all_days=False, observation=observation)


def daily_hashtag_ranking_all_days(lines: DataFrame) -> DataFrame:
    """As :func:`daily_hashtag_ranking`, reading the day as a number 1-31."""
    return _daily(lines, all_days=True)


def hashtag_hour_profile(lines: DataFrame) -> DataFrame:
    """Occurrences per (hashtag, written hour 0-23)."""
    occ = explode_tags(hashtag_records(lines).select("hour", "tags"))
    return count_by(occ, "hashtag", "hour").select("hashtag", "hour", "n")


def hashtag_top_k_per_day(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most used hashtags of each day label, ranked 1 to k.

    Counting happens per (day_label, hashtag) first; only those counts are
    ranked, with a group limit applied before the window's shuffle.
    """
    recs = hashtag_records(lines, day_label=True).where(F.col("day_label").isNotNull())
    counts = count_by(explode_tags(recs.select("day_label", "tags")), "day_label", "hashtag")
    top = top_k_per_group(counts, ["day_label"], [F.col("n").desc(), F.col("hashtag")], k)
    return top.select("day_label", F.col("rank").cast("int"), "hashtag", "n")


def hashtag_daily_trend(lines: DataFrame) -> DataFrame:
    """Each hashtag's occurrences per day next to the previous calendar day's.

    Days come from day labels written yyyy-MM-dd.  Columns: hashtag, day, n,
    prev_n (0 when the previous day had none), delta.
    """
    recs = hashtag_records(lines, day_label=True)
    label = F.col("day_label")
    day = F.when(label.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                 F.try_to_date(label, "yyyy-MM-dd"))
    recs = compute_once(recs, day=day).where(F.col("day").isNotNull())
    counts = count_by(explode_tags(recs.select("day", "tags")), "hashtag", "day")
    w = Window.partitionBy("hashtag").orderBy("day")
    prev_day, prev_n = F.lag("day").over(w), F.lag("n").over(w)
    prev = F.when(F.date_add(prev_day, 1) == F.col("day"), prev_n).otherwise(F.lit(0)).cast("bigint")
    return (counts.withColumn("prev_n", prev)
            .withColumn("delta", F.col("n") - F.col("prev_n"))
            .select("hashtag", "day", "n", "prev_n", "delta"))


def hashtag_reach(lines: DataFrame) -> DataFrame:
    """Per hashtag: occurrences, posts containing it and distinct authors.

    The hour is not checked.  A post is counted per record, so redelivered
    lines count again; authors are field 3 when non-empty.  Each record
    emits one row per distinct hashtag with its in-post count, so a single
    aggregation gives all three figures; distinct authors are exact, from
    (hashtag, author) pairs that Spark de-duplicates map-side.
    """
    recs = hashtag_records(lines, need_time=False, author=True)
    per_tag_in_post = F.transform(
        F.array_distinct("tags"),
        lambda x: F.struct(x.alias("hashtag"),
                           F.size(F.filter("tags", lambda y: y == x)).alias("occ")))
    author = F.when(F.col("author_id") != "", F.col("author_id"))
    rows = recs.select(author.alias("author"), F.inline(per_tag_in_post))
    per_tag = rows.groupBy("hashtag").agg(
        F.sum("occ").alias("n"), F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author").alias("authors"))
    return per_tag.orderBy(F.col("n").desc(), "hashtag")


def hashtag_first_seen(lines: DataFrame) -> DataFrame:
    """When each hashtag first appeared by true creation time.

    Columns: hashtag, first_seen (UTC instant), first_line_id (smallest
    line id at that instant), posts (records containing it).
    """
    recs = hashtag_records(lines, need_time=False, created_at=True)
    recs = compute_once(recs, event_time=post_event_time("created_at"))
    recs = recs.where(F.col("event_time").isNotNull())
    pairs = recs.select("line_id", "event_time", F.explode(F.array_distinct("tags")).alias("hashtag"))
    first = pairs.groupBy("hashtag").agg(
        F.min(F.struct("event_time", "line_id")).alias("first"),
        F.count(F.lit(1)).alias("posts"))
    return first.select("hashtag", F.col("first.event_time").alias("first_seen"),
                        F.col("first.line_id").alias("first_line_id"), "posts")


def hashtag_cooccurrence_pairs(lines: DataFrame) -> DataFrame:
    """Posts using each unordered pair of different hashtags together.

    Each record contributes the pairs of its own distinct hashtags (a
    record's set, not a group's), with tag_a < tag_b; counting is a
    partially aggregated sum.
    """
    return pair_counts(record_tag_sets(lines))


def record_tag_sets(lines: DataFrame) -> DataFrame:
    """Each record's sorted distinct hashtags as ``tags`` (records without any dropped)."""
    recs = hashtag_records(lines).select(F.array_sort(F.array_distinct("tags")).alias("tags"))
    return recs.where(F.size("tags") >= 1)


def pair_counts(tag_sets: DataFrame) -> DataFrame:
    """(tag_a, tag_b, posts) over records' sorted distinct hashtag sets."""
    sets = tag_sets.where(F.size("tags") >= 2)
    pairs = F.flatten(F.transform(
        "tags", lambda x, i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                         lambda y: F.struct(x.alias("tag_a"), y.alias("tag_b")))))
    return count_by(sets.select(F.inline(pairs)), "tag_a", "tag_b", name="posts")


def deduplicated_hashtag_ranking(lines: DataFrame) -> DataFrame:
    """Hashtags ranked after dropping redelivered lines.

    Each (source_file, line_no) keeps its first delivery (earliest arrival,
    then smallest line id).  Only the narrow key columns and the hashtag
    array are shuffled for the de-duplication, never the raw lines.
    """
    recs = with_post_fields(lines, text=True, created_at=True)
    hour = written_hour("created_at")
    valid = F.col("text").isNotNull() & F.col("created_at").isNotNull() & hour.between(0, 23)
    narrow = recs.select("source_file", "line_no", "arrived_at", "line_id",
                         F.when(valid, post_hashtags("text")).alias("tags"))
    firsts = first_delivery(narrow).where(F.col("tags").isNotNull())
    counts = count_by(explode_tags(firsts.select("tags")), "hashtag")
    return rank_by_count(counts, "hashtag")


def late_tolerant_hourly_hashtag_windows(lines: DataFrame, max_delay_hours: int = 6,
                                         observation=None) -> DataFrame:
    """Hashtags per one-hour window of true creation time, late posts dropped.

    A record is late when it arrived more than ``max_delay_hours`` after its
    creation instant; pass a :class:`pyspark.sql.Observation` to receive the
    number of late records dropped as ``late``.
    """
    recs = hashtag_records(lines, need_time=False, created_at=True)
    recs = compute_once(recs.where(F.col("created_at").isNotNull()),
                        event_time=post_event_time("created_at"))
    recs = recs.where(F.col("event_time").isNotNull())
    lag = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    recs = compute_once(recs, late=lag > max_delay_hours * 3_600_000_000)
    if observation is not None:
        recs = recs.observe(observation, F.count_if("late").alias("late"))
    ontime = recs.where(~F.col("late"))
    occ = explode_tags(ontime.select(utc_hour_start("event_time").alias("window_start"), "tags"))
    counts = count_by(occ, "window_start", "hashtag")
    return counts.select("window_start",
                         (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                         "hashtag", "n")


def trending_hashtag_windows(lines: DataFrame, k: int = 10, size_hours: int = 3) -> DataFrame:
    """Top k hashtags of each sliding window of true creation time.

    Windows are [start, start + size) on every whole UTC hour.  Occurrences
    are counted per hour first; each hourly count then feeds the windows
    covering it, so the expansion multiplies the small hourly table, not the
    posts.
    """
    recs = hashtag_records(lines, need_time=False, created_at=True)
    recs = compute_once(recs, event_time=post_event_time("created_at"))
    recs = recs.where(F.col("event_time").isNotNull())
    hourly = count_by(explode_tags(recs.select(utc_hour_start("event_time").alias("h"), "tags")),
                      "h", "hashtag")
    shifted = hourly.select(
        "hashtag", "n",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(size_hours - 1)),
                              lambda j: F.timestamp_seconds(F.unix_seconds("h") - j * 3600))
                  ).alias("window_start"))
    counts = shifted.groupBy("window_start", "hashtag").agg(F.sum("n").alias("n"))
    top = top_k_per_group(counts, ["window_start"], [F.col("n").desc(), F.col("hashtag")], k)
    return top.select("window_start",
                      F.timestamp_seconds(F.unix_seconds("window_start") + size_hours * 3600
                                          ).alias("window_end"),
                      F.col("rank").cast("int"), "hashtag", "n")
