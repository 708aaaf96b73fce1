"""Hours, days and instants read from the written time strings.

Post creation times look like ``Wed Oct 15 18:00:00 +0000 2014`` and review
dates like ``March 3, 2016``.  The counting analyses read the hour, day and
year positionally from the written string (the offset is not applied); the
event-time analyses parse a real UTC instant.  Nothing here depends on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordtide.functions.text import normalize_spaces, split_keep_inner

# English month abbreviations in calendar order; position // 3 + 1 is the
# month number.
MONTH_ABBREVIATIONS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# English month names in calendar order, for review dates.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")

_INTEGER = r"\A[+-]?[0-9]+\z"

# weekday month day HH:mm:ss +hhmm year, after trimming and collapsing spaces.
_POST_TIME = (r"\A\S+ (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
              r"([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-][0-9]{4}) "
              r"([0-9]{4})\z")

_REVIEW_DATE = (r"\A(" + "|".join(MONTH_NAMES) + "|" +
                "|".join(MONTH_ABBREVIATIONS[i:i + 3] for i in range(0, 36, 3)) +
                r") ([1-9]|[12][0-9]|3[01]), ([0-9]{4})\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """A signed decimal integer written in ASCII digits, else null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def time_tokens(created_at: Column | str, squeeze: bool = True) -> Column:
    """Tokens of a post time: trimmed, optionally space-collapsed, split on ' '."""
    return F.split(normalize_spaces(created_at, squeeze), " ")


def written_hour(created_at: Column | str, squeeze: bool = True) -> Column:
    """Hour as written: token 3 up to its first ':' read as an integer.

    Without ``squeeze`` a space-padded day (``Oct  5``) shifts the tokens, so
    the day is read as the hour; that is the historical per-hour count.
    """
    tok = F.get(time_tokens(created_at, squeeze), 3)
    return parse_int(F.substring_index(tok, ":", 1))


def written_day(created_at: Column | str) -> Column:
    """Token 2 of the trimmed, collapsed time string, verbatim."""
    return F.get(time_tokens(created_at), 2)


def written_weekday(created_at: Column | str) -> Column:
    """Token 0 of the trimmed, collapsed time string, verbatim."""
    return F.get(time_tokens(created_at), 0)


def post_event_parts(created_at: Column | str) -> Column:
    """Struct (event_time, local_date) of a post time, or null when unreadable.

    The string is cleaned once and checked against the expected shape once; the
    pieces are then taken by position from a plain split.  ``event_time`` is the
    written local time minus its offset, a UTC instant.
    """
    clean = F.array(normalize_spaces(created_at))
    pieces = F.transform(clean, lambda time: F.when(time.rlike(_POST_TIME), F.split(time, " ")))
    return F.get(F.transform(pieces, _event_parts), 0)


def _event_parts(tok: Column) -> Column:
    month = ((F.position(F.get(tok, 1), F.lit(MONTH_ABBREVIATIONS)) + 2) / 3).cast("int")
    iso_date = F.concat_ws("-", F.get(tok, 5), F.lpad(month.cast("string"), 2, "0"), F.lpad(F.get(tok, 2), 2, "0"))
    local_text = F.concat(iso_date, F.lit(" "), F.get(tok, 3), F.get(tok, 4))
    instant = F.try_to_timestamp(local_text, F.lit("yyyy-MM-dd HH:mm:ssXX"))
    local_date = F.try_to_date(iso_date, "yyyy-MM-dd")
    return F.when(instant.isNotNull(), F.struct(instant.alias("event_time"), local_date.alias("local_date")))


def post_event_time(created_at: Column | str) -> Column:
    """UTC instant of a post time with its written offset applied, else null."""
    return post_event_parts(created_at)["event_time"]


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def date_tokens(created_at: Column | str) -> Column:
    """Review date split on single spaces without trimming."""
    return split_keep_inner(created_at, " ")


def written_year(created_at: Column | str) -> Column:
    """Token 2 of a review date, verbatim (the year in ``March 3, 2016``)."""
    return F.get(date_tokens(created_at), 2)


def written_month(created_at: Column | str) -> Column:
    """Token 0 of a review date, verbatim (the month name)."""
    return F.get(date_tokens(created_at), 0)


def four_digit_year(created_at: Column | str) -> Column:
    """Token 2 as an integer when it is exactly four ASCII digits, else null."""
    tok = written_year(created_at)
    return F.when(tok.rlike(r"\A[0-9]{4}\z"), tok.cast("int"))


def review_date(created_at: Column | str) -> Column:
    """The date named by ``Month d, yyyy`` (full or three-letter month), else null."""
    c = _col(created_at)
    ok = c.rlike(_REVIEW_DATE)
    name = F.regexp_extract(c, _REVIEW_DATE, 1)
    month = ((F.position(F.substring(name, 1, 3), F.lit(MONTH_ABBREVIATIONS)) + 2) / 3).cast("int")
    text = F.concat_ws("-", F.regexp_extract(c, _REVIEW_DATE, 3), month.cast("string"),
                       F.regexp_extract(c, _REVIEW_DATE, 2))
    return F.when(ok, F.try_to_date(text, "yyyy-M-d"))


def _is_typed(df, name: str) -> bool:
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType
    return isinstance(df.schema[name].dataType, (TimestampType, TimestampNTZType, DateType))


def with_hour(df, col: str = "created_at", name: str = "hour"):
    """Add the hour: token 3 before ':' of a written time, or hour() of a timestamp."""
    value = F.hour(col) if _is_typed(df, col) else written_hour(col)
    return df.withColumn(name, value)


def with_day(df, col: str = "created_at", name: str = "day"):
    """Add the day: token 2 of a written time verbatim, or the day of month."""
    value = F.dayofmonth(col).cast("string") if _is_typed(df, col) else written_day(col)
    return df.withColumn(name, value)


def with_year_month(df, col: str = "created_at"):
    """Add ``year`` and ``month``: tokens 2 and 0 of a written date verbatim,
    or year() and the English month name of a date or timestamp."""
    if _is_typed(df, col):
        return df.withColumns({"year": F.year(col).cast("string"),
                               "month": F.date_format(col, "MMMM")})
    return df.withColumns({"year": written_year(col), "month": written_month(col)})
