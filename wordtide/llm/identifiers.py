"""Finding personal identifiers: by their form, then by the words around them.

Emails, IP addresses, card and phone numbers that match a fixed form are the seeds. The
words before and after them, with the form of the identifier, are patterns. Spark scores
the graph of patterns and values in turns: a pattern by the share of its values that are
known, a value by its best pattern. Patterns with a high score then name identifiers
that match no fixed form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from wordtide.llm.columns import restored, set_aside
from wordtide.llm.words import by_size, text_bytes
from wordtide.operators.materialize import written

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
FORMS = {
    # A match never starts inside a run of digits, where its first digit would do as well.
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
LEAST_DIGITS = 6  # of a number that may be an identifier of unknown form
#: Groups of digits that may be one number, as in (555) 010-3344.
GROUPS = re.compile(r"(?<![^\W_])\(?[0-9]++(?:[). -][ .-]{0,3}\(?[0-9]{2,}+)+(?![^\W_])")
SPANS = "array<struct<kind: string, start: int, end: int>>"
MENTION = "struct<kind: string, start: int, end: int, value: bigint, patterns: array<string>>"


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in match.split("."))
    digits = _digits(match)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def seeds(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of identifiers of a fixed form, by kind and start; end is exclusive."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for kind, form in FORMS.items():
        found += [(kind, *m.span()) for m in form.finditer(text) if _valid(kind, m.group())]
    return found


def _mentions(text: str) -> list[dict]:
    """Seeds and possible identifiers (kind null), with the patterns they stand in.

    Possible ones are tokens with many digits or an @ inside, and numbers of several tokens.
    """
    known = seeds(text)
    taken = sorted((start, end) for _, start, end in known)
    spans, at, done = list(known), 0, 0
    for match in re.finditer(r"[0-9@]", text):
        if match.start() < done:
            continue
        start = done = match.start()
        while start and not text[start - 1].isspace():
            start -= 1
        while done < len(text) and not text[done].isspace():
            done += 1
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < done:
            continue
        token = text[start:done]
        token = token.rstrip("".join({c for c in token if not c.isalnum()}))
        lead = len(token) - len(token.lstrip("".join({c for c in token if not c.isalnum()})))
        if len(_digits(token)) >= LEAST_DIGITS or "@" in token[lead:]:
            spans.append((None, start + lead, start + len(token)))
    for after, before in zip([0, *(end for _, end in taken)], [*(start for start, _ in taken), len(text)]):
        for match in GROUPS.finditer(text, after, max(after, before)):
            if " " in match.group() and len(_digits(match.group())) >= LEAST_DIGITS:
                spans.append((None, *match.span()))
    return [{"kind": kind, "start": start, "end": end, "patterns": _patterns(text, start, end),
             "value": xxhash.xxh64_intdigest(text[start:end]) - 2**63} for kind, start, end in spans]


def _patterns(text: str, start: int, end: int) -> list[str]:
    before = re.sub(r"[0-9]+", "", text[max(0, start - 60):start].lower().rpartition("\n")[2]).split()
    after = re.sub(r"[0-9]+", "", text[end:end + 40].lower().partition("\n")[0]).split()
    form = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", text[start:end]))[:40]
    loose = "@" if "@" in form else "9"
    return ([f"{' '.join(before[-2:])} [{loose}]"] if len(before) > 1 else []) + (
        [f"{before[-1]} [{form}] {after[0]}"] if before and after else [])


def _with_mentions(docs: DataFrame) -> DataFrame:
    kind = _parse_datatype_string(f"array<{MENTION}>")
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("value", pa.int64()), ("patterns", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            offsets, data = text_bytes(batch["text"])
            signs = np.concatenate([[0], np.cumsum(((data >= 0x30) & (data <= 0x39)) | (data == 0x40))])
            some = signs[offsets[1:]] > signs[offsets[:-1]]  # every form has a digit or an @
            found = [_mentions(batch["text"][i].as_py()) if has else [] for i, has in enumerate(some.tolist())]
            yield batch.append_column("_mentions", pa.array(found, arrow))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("_mentions", kind)]))


def trusted_patterns(mentions: DataFrame, rounds: int = 3, least_score: float = 0.8) -> DataFrame:
    """(pattern, kind, score) of the patterns whose values are mostly known identifiers of one kind.

    ``mentions`` has kind (null if unknown), value and patterns. A pattern's score is the sum
    of its values' scores over their number plus one, so a pure pattern needs four values.
    """
    # Each round reads them several times, so they are stored instead of found again.
    edges = written(mentions.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct())
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("size"))
    known = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    unknown = edges.where("kind is null").select("pattern", "value")
    values = known
    for _ in range(rounds):
        scores = (edges.select("pattern", "value").distinct().join(values, "value")
                  .groupBy("pattern", "kind").agg(F.sum("belief").alias("sum")).join(sizes, "pattern")
                  .select("pattern", "kind", (F.col("sum") / (F.col("size") + 1)).alias("score")))
        values = known.union(unknown.join(scores, "pattern").groupBy("value", "kind").agg(F.max("score")))
    return scores.where(F.col("score") >= least_score)


def find_identifiers(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Adds ``base``, the identifiers of a fixed form, and ``spans``, all found, to each row.

    Both list kind, start and end (code points, end exclusive) by kind, then start. Columns
    of these names are replaced. A null or empty text has none. Rows are told apart by a
    number given here, so repeated rows and ids do no harm. Without ``keep_text`` the text
    is left out of the result.
    """
    docs = docs.drop("base", "spans")
    rows = _with_mentions(docs).withColumn("_row", F.monotonically_increasing_id())
    rows = written(rows if keep_text else rows.drop("text"))
    mentions = rows.where(F.size("_mentions") > 0).select("_row", F.explode("_mentions").alias("m")).select("_row", "m.*")
    trusted = written(trusted_patterns(mentions))
    added = (mentions.where("kind is null").select("_row", "start", "end", F.explode("patterns").alias("pattern"))
             .join(trusted, "pattern").groupBy("_row", "start", "end")
             .agg(F.max(F.struct("score", "kind"))["kind"].alias("kind"))
             .groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_added"))
             .withColumn("_added", F.filter("_added", lambda s: ~F.exists("_added", lambda whole: _holds(whole, s)))))
    as_spans = lambda mentions: F.transform(mentions, lambda m: F.struct(m["kind"], m["start"], m["end"])).cast(SPANS)
    base = as_spans(F.filter("_mentions", lambda m: m["kind"].isNotNull()))
    is_open = F.exists("_mentions", lambda m: m["kind"].isNull())
    closed = rows.where(~is_open).withColumn("_added", F.lit(None).cast(SPANS))
    joined = rows.where(is_open).join(added, "_row", "left").select(*closed.columns)
    return (closed.union(joined).withColumn("base", _in_order(base))
            .withColumn("spans", _in_order(F.concat("base", F.coalesce("_added", F.array().cast(SPANS)))))
            .drop("_row", "_mentions", "_added"))


def _holds(whole: Column, part: Column) -> Column:
    """Whether a span is a part of another, longer one."""
    return ((whole["start"] <= part["start"]) & (whole["end"] >= part["end"])
            & (whole["end"] - whole["start"] > part["end"] - part["start"]))


def _in_order(spans: Column) -> Column:
    place = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    keyed = F.transform(spans, lambda s: F.struct(place[s["kind"]].alias("i"), s["start"].alias("start"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                               s["end"].alias("end")))


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """Documents whose identifiers are replaced by their kind in angle brackets, as in ``<email>``."""
    found = find_identifiers(set_aside(docs, "text")).drop("base")

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str, marks: list) -> str:
            parts, at = [], 0
            for mark in sorted(marks, key=lambda m: (m["start"], -m["end"])):
                if mark["start"] >= at:
                    parts += [text[at:mark["start"]], f"<{mark['kind']}>"]
                at = max(at, mark["end"])
            return "".join(parts) + text[at:]
        return pd.Series([one(*row) for row in zip(texts, spans)], dtype=object)

    clean = restored(found.where(F.size("spans") == 0), docs, "text")
    changed = found.where(F.size("spans") > 0).withColumn("text", masked("text", "spans"))
    return clean.union(restored(changed, docs, "text"))


def identifier_report(docs: DataFrame) -> DataFrame:
    """Per document: identifiers of each fixed form, a digest of their places, and all places found."""
    places = lambda name: F.concat_ws(",", F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    found = find_identifiers(docs.select("doc_id", "text"), keep_text=False)
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(places("base").cast("binary"), 256).alias("base_sha256"),
                        places("spans").alias("spans"))
