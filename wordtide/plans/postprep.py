"""Preparing post records for the hashtag and activity analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wordtide.functions.text import fold_ascii, hashtags, normalize_spaces
from wordtide.functions.times import written_hour
from wordtide.operators.filters import drop_malformed, filter_hours
from wordtide.operators.materialize import compute_once
from wordtide.sources.posts import with_post_fields


def clean_text(text: Column | str) -> Column:
    """Post text trimmed, space-collapsed and lower-cased."""
    return F.lower(normalize_spaces(text))


def folded_text(text: Column | str) -> Column:
    """Post text trimmed, space-collapsed, folded to ASCII and lower-cased."""
    return F.lower(fold_ascii(normalize_spaces(text)))


def post_hashtags(text: Column | str, fold: bool = False) -> Column:
    """Hashtags of a post text, repeats included.

    Trimming and collapsing spaces cannot change a match of ``#[a-z0-9]+``,
    so only lower-casing (and folding, if asked) is applied first.
    """
    t = F.col(text) if isinstance(text, str) else text
    return hashtags(F.lower(fold_ascii(t)) if fold else F.lower(t))


def hashtag_records(lines: DataFrame, *, hours: tuple[int, int] | None = (0, 23),
                    need_time: bool = True, fold: bool = False,
                    observation: Observation | None = None,
                    **fields: bool) -> DataFrame:
    """Post records with their hashtags as the array column ``tags``.

    Records need field 1; with ``need_time`` also field 7 and a written hour
    (token 3 before ':' of the trimmed, collapsed time) that is an integer,
    kept as ``hour``; ``hours`` then restricts it to an inclusive range.
    Extra post fields (``day_label``, ``author``, ``handle``) are added on
    request; other input columns are kept. ``observation`` reports skipped records.
    """
    keep_time = need_time or fields.pop("created_at", False)
    df = with_post_fields(lines, text=True, created_at=keep_time, **fields)
    if need_time:
        df = compute_once(df, hour=written_hour("created_at"))
        df = drop_malformed(df, ["text", "created_at", "hour"], observation)
        if hours is not None:
            df = filter_hours(df, *hours)
    else:
        df = drop_malformed(df, ["text"], observation)
    return df.withColumn("tags", post_hashtags("text", fold=fold))


def explode_tags(df: DataFrame, tags: str = "tags", name: str = "hashtag") -> DataFrame:
    """One row per hashtag occurrence.

    The outer form adds a null row for records without hashtags, which is dropped again. The
    inner form makes Spark search the text of every record twice more, even of those that
    an hour or day filter removes, to find out which ones have hashtags.
    """
    return df.select("*", F.explode_outer(tags).alias(name)).drop(tags).where(F.col(name).isNotNull())
