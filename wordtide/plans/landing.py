"""Landing raw lines as typed tables, de-duplicating and reporting rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.times import written_hour
from wordtide.operators.dedup import first_delivery
from wordtide.operators.materialize import compute_once
from wordtide.plans.postprep import folded_text
from wordtide.sources.posts import post_fields
from wordtide.sources.reviews import json_type, parse_review

LINE_COLUMNS = ("line_id", "source_file", "line_no", "arrived_at", "line")


def post_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split post lines into a typed table and a quarantine.

    The typed table has line_id, source_file, arrived_at and the verbatim
    fields text (1), created_at (7) and day_label (8), null when absent.
    Lines with fewer than two fields go to the quarantine as (line_id, line,
    reason).  Both come from one parse of each line.
    """
    parsed = compute_once(lines.select("line_id", "source_file", "arrived_at", "line"),
                          _f=post_fields("line"))
    parsed = parsed.select("line_id", "source_file", "arrived_at", "line",
                           F.get("_f", 1).alias("text"), F.get("_f", 7).alias("created_at"),
                           F.get("_f", 8).alias("day_label"))
    landed = (parsed.where(F.col("text").isNotNull())
              .select("line_id", "source_file", "arrived_at", "text", "created_at", "day_label"))
    reason = F.when(F.col("line") == "", "empty line").when(
        ~F.col("line").contains("\t"), "no tab").otherwise("no text field")
    quarantine = parsed.where(F.col("text").isNull()).select("line_id", "line",
                                                             reason.alias("reason"))
    return landed, quarantine


def post_landing_parse(lines: DataFrame) -> DataFrame:
    """The typed post table of :func:`post_landing`."""
    return post_landing(lines)[0]


def review_landing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split review lines into a typed table and a quarantine.

    The typed table has line_id, source_file, arrived_at and title, text and
    created_at, each the decoded JSON string or null for any other type.
    Lines that are not one strict JSON object go to the quarantine.
    """
    parsed = compute_once(lines.select("line_id", "source_file", "arrived_at", "line"),
                          _doc=parse_review("line"))

    def string_field(key: str):
        return F.when(json_type("_doc", key) == "STRING",
                      F.try_variant_get("_doc", f"$.{key}", "string"))

    landed = (parsed.where(F.col("_doc").isNotNull())
              .select("line_id", "source_file", "arrived_at", string_field("title").alias("title"),
                      string_field("text").alias("text"),
                      string_field("createdAt").alias("created_at")))
    reason = F.when(F.trim("line") == "", "empty line").when(
        ~F.col("line").rlike(r"\A[ \t\n\r]*\{"), "not an object").otherwise("invalid JSON object")
    quarantine = parsed.where(F.col("_doc").isNull()).select("line_id", "line",
                                                             reason.alias("reason"))
    return landed, quarantine


def review_landing_parse(lines: DataFrame) -> DataFrame:
    """The typed review table of :func:`review_landing`."""
    return review_landing(lines)[0]


def line_dedup(lines: DataFrame) -> DataFrame:
    """The first delivery of each (source_file, line_no), all columns unchanged."""
    return first_delivery(lines.select(*LINE_COLUMNS))


def post_reject_report(lines: DataFrame) -> DataFrame:
    """Post lines failing each validity check the analyses apply.

    Checks: lines (all rows), no_text, no_time (no field 7 or fewer than four
    time tokens), bad_hour (a time whose hour is not 0-23) and no_label.
    One aggregation pass computes all five counts.
    """
    df = compute_once(lines.select("line"), _f=post_fields("line")).select("_f")
    f = F.col("_f")
    created = F.get(f, 7)
    toks = F.split(F.regexp_replace(F.btrim(created, F.lit("".join(chr(c) for c in range(0x21)))),
                                    " {2,}", " "), " ")
    has_time = created.isNotNull() & (F.size(toks) >= 4)
    hour = written_hour(created)
    counts = df.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.get(f, 1).isNull()).alias("no_text"),
        F.count_if(~has_time).alias("no_time"),
        F.count_if(has_time & ~F.coalesce(hour.between(0, 23), F.lit(False))).alias("bad_hour"),
        F.count_if(F.get(f, 8).isNull()).alias("no_label"))
    return _unpivot(counts, ["lines", "no_text", "no_time", "bad_hour", "no_label"])


def review_reject_report(lines: DataFrame) -> DataFrame:
    """Review lines failing each validity check: lines, not_object and, among
    objects, text_not_string, title_not_string and created_not_string."""
    df = compute_once(lines.select("line"), _doc=parse_review("line")).select("_doc")
    obj = F.col("_doc").isNotNull()

    def not_string(key: str):
        return obj & ~F.coalesce(json_type("_doc", key) == "STRING", F.lit(False))

    counts = df.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~obj).alias("not_object"),
        F.count_if(not_string("text")).alias("text_not_string"),
        F.count_if(not_string("title")).alias("title_not_string"),
        F.count_if(not_string("createdAt")).alias("created_not_string"))
    return _unpivot(counts, ["lines", "not_object", "text_not_string", "title_not_string",
                             "created_not_string"])


def _unpivot(one_row: DataFrame, names: list[str]) -> DataFrame:
    return one_row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("n")) for n in names])))


def folded_post_text(lines: DataFrame) -> DataFrame:
    """An accent-folded, lower-cased, space-normalised copy of each post text.

    Columns: line_id, folded.  The text is trimmed and collapsed before
    folding, and not trimmed after, so folded-away characters may leave
    doubled, leading or trailing spaces.
    """
    df = compute_once(lines.select("line_id", "line"), text=F.get(post_fields("line"), 1))
    return (df.select("line_id", "text")
            .where(F.col("text").isNotNull())
            .select("line_id", folded_text("text").alias("folded")))
