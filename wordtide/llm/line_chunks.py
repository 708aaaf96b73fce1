"""Removing passages that repeat across documents, in content-defined chunks of lines.

A text is a list of lines, cut after sentences too. It is divided into chunks where its content
says so: on both sides of every other line by hash, and where the rolling hash of the last two
lines' hashes falls on one value in four. Cuts move with the text, so a passage is divided alike
wherever it stands. A chunk that an earlier document has too shows where both texts may run
side by side. The lines around its first occurrence are fetched and compared as text, word by word
at both ends. Where 50 words or more agree without a gap, they stay in the earlier document only.
Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.columns import restored, set_aside
from wordtide.operators.materialize import compute_once, written

#: After line feeds, and after the space behind a sentence.
CUTS = r"(?<=\n)|(?<=[.!?] )"
CUT_EVERY = 4  # rolling hashes
LEAST_CHARACTERS = 24  # of a chunk that is looked up; "The end." is in many documents
LEAST_WORDS = 50  # of a repeated passage; shorter ones repeat by chance
AROUND = 6  # lines compared before the first and after the last chunk in common
SLICES = 64  # tasks that may fetch one passage for its copies


def split_lines(text: str = "text") -> Column:
    """The lines and sentences of a text with the white space after them; joined they give it again."""
    return F.split(text, CUTS, -1)


def _plain(line: Column) -> Column:
    return F.rtrim(line, F.lit(" \n"))


def _chunks(rows: DataFrame) -> DataFrame:
    """The chunks of all texts that are worth looking up: _owner, hash, start and end."""
    rows = compute_once(rows.select("_owner", "text"), _lines=split_lines())
    rows = compute_once(rows, _hashes=F.transform("_lines", lambda line: F.xxhash64(_plain(line))))
    at = lambda i: F.get("_hashes", i)
    odd = lambda h: h.bitwiseAND(F.lit(1)) == 1

    def ends(h: Column, i: Column) -> Column:
        rolled = F.pmod(F.xxhash64(at(i - 1), h), F.lit(CUT_EVERY)) == 0
        return F.when(~odd(h) | ~F.coalesce(odd(at(i + 1)), F.lit(False)) | rolled, i)

    rows = compute_once(rows, _ends=F.array_compact(F.transform("_hashes", ends)))

    def chunk(end: Column, k: Column) -> Column:
        start = F.when(k == 0, 0).otherwise(F.get("_ends", k - 1) + 1)
        part = lambda name: F.slice(name, start + 1, end - start + 1)
        return F.struct(F.xxhash64(part("_hashes")).alias("hash"), start.alias("start"), end.alias("end"),
                        F.length(F.array_join(part("_lines"), "")).alias("length"))

    found = rows.select("_owner", F.explode(F.transform("_ends", chunk)).alias("chunk"))
    return found.where(F.col("chunk.length") >= LEAST_CHARACTERS).select(
        "_owner", "chunk.hash", "chunk.start", "chunk.end")


def _side_by_side(rows: DataFrame) -> DataFrame:
    """Per document: lines of earlier ones, and where they would stand in its own text (``at``)."""
    chunks = written(_chunks(rows))
    repeated = (chunks.groupBy("hash").agg(F.min(F.struct("_owner", "start")).alias("first"), F.max("_owner").alias("last"))
                .where("first._owner < last").select("hash", "first"))
    # Chunks equally far from their first occurrences belong to one passage.
    shift = F.col("first.start") - F.col("start")
    shared = (chunks.join(repeated, "hash").where("_owner != first._owner")
              .groupBy("_owner", F.col("first._owner").alias("source"), shift.alias("shift"))
              .agg(F.min("start").alias("start"), F.max("end").alias("end")))
    shared = written(shared.select(
        F.col("_owner").alias("later"), "source", "shift", F.pmod(F.xxhash64("_owner"), F.lit(SLICES)).alias("slice"),
        F.greatest(F.col("start") + F.col("shift") - AROUND, F.lit(0)).alias("from"),
        (F.col("end") + F.col("shift") + AROUND).alias("to")))
    place = ["source", "slice", "from", "to"]
    # These are the rows and columns of the last join too, so the texts are dealt out once for both.
    found = rows.join(shared.select(place).distinct(), F.col("_owner") == F.col("source")).select(
        *place, "doc_id", F.slice(split_lines(), F.col("from") + 1, F.col("to") - F.col("from") + 1).alias("lines"))
    return shared.join(found, place).groupBy(F.col("later").alias("_owner")).agg(
        F.collect_set(F.struct((F.col("from") - F.col("shift")).alias("at"), "lines", "doc_id")).alias("_others"))


def _words(line: Column) -> Column:
    return F.split(_plain(line), " ")


def _common(a: Column, b: Column) -> Column:
    """How many words two lists have in common from the start."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(a.isNull() | b.isNull(), 0).when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")


def _once(value: Column, use) -> Column:
    """``use(value)`` for an expression that takes it many times: computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _passages(other: Column) -> Column:
    """Runs of a text's own lines that equal ``other``, with the characters that also agree beside them."""
    line = lambda name, i: F.when(i >= 0, F.get(name, i))
    own = lambda i: line(F.col("_lines"), other["at"] + i)
    theirs = lambda i: line(other["lines"], i)
    size = F.size(other["lines"])
    differs = F.filter(F.sequence(F.lit(0), size - 1), lambda i: ~_plain(own(i)).eqNullSafe(_plain(theirs(i))))

    def run(last: Column, next_: Column) -> Column:
        """What lies between two lines that differ."""
        inside = F.slice("_lines", other["at"] + last + 2, next_ - last - 1)
        count = lambda some: F.size(F.array_remove(some, ""))
        words = F.aggregate(inside, F.lit(0), lambda n, x: n + count(_words(x)))
        common = lambda a, b: F.coalesce(F.slice(a, 1, _common(a, b)), F.array().cast("array<string>"))
        left = common(F.reverse(_words(own(last))), F.reverse(_words(theirs(last))))
        right = common(_words(own(next_)), _words(theirs(next_)))
        blank = F.length(own(last)) - F.length(_plain(own(last)))
        joined = lambda some: F.length(F.array_join(some, " "))
        return _once(F.struct(left.alias("left"), right.alias("right")), lambda beside: F.struct(
            (other["at"] + last + 1).alias("start"), (other["at"] + next_ - 1).alias("end"),
            (words + count(beside["left"]) + count(beside["right"])).alias("words"),
            F.when(F.size(beside["left"]) > 0, joined(beside["left"]) + blank).otherwise(0).alias("before"),
            F.when(F.size(beside["right"]) > 0, joined(beside["right"]) + 1).otherwise(0).alias("after")))

    def runs(bounds: Column) -> Column:
        pairs = F.transform(bounds, lambda last, k: F.struct(last.alias("last"), F.get(bounds, k + 1).alias("next")))
        return F.transform(F.filter(pairs, lambda p: p["next"] - p["last"] > 1), lambda p: run(p["last"], p["next"]))

    found = _once(F.concat(F.array(F.lit(-1)), differs, F.array(size)), runs)
    return F.filter(found, lambda r: r["words"] >= LEAST_WORDS)


def drop_repeated_chunks(docs: DataFrame, removed: str = "removed_chunks") -> DataFrame:
    """Documents (doc_id, text and others) without the passages that earlier documents have.

    "Earlier" goes by doc_id; rows with one id count as one document, and a row without id is
    named by its text's hash. A passage has LEAST_WORDS words or more and stands in one
    earlier document in the same order. It is found if it holds a whole chunk whose first occurrence is
    there too. Adds ``removed``, the number of lines and sentences taken out whole. Where it
    is 0 the text is unchanged; a text may become empty; a null text stays null. Other columns stay
    as they are, whatever their names.
    """
    docs = docs.drop(removed)
    kind = "string" if docs.schema["doc_id"].dataType.simpleString() == "string" else "long"
    rows = set_aside(docs, "doc_id", "text").withColumn(
        "_owner", F.coalesce(F.col("doc_id").cast(kind), F.xxhash64("text").cast(kind)))
    joined = rows.join(_side_by_side(rows), "_owner", "left")
    joined = compute_once(joined, _lines=F.when(F.col("_others").isNotNull(), split_lines()))
    joined = compute_once(joined, _gone=F.flatten(F.transform("_others", _passages)))
    inside = lambda i: F.exists("_gone", lambda r: i.between(r["start"], r["end"]))
    most = lambda name, fits: F.coalesce(F.array_max(F.transform(F.filter("_gone", fits), lambda r: r[name])), F.lit(0))

    def rest(line: Column, i: Column) -> Column:
        first, last = most("after", lambda r: r["end"] + 1 == i), most("before", lambda r: r["start"] - 1 == i)
        return F.when(inside(i), "").otherwise(F.substring(line, first + 1, F.greatest(F.length(line) - first - last, F.lit(0))))

    some = F.coalesce(F.size("_gone") > 0, F.lit(False))
    joined = compute_once(joined, _text=F.when(some, F.array_join(F.transform("_lines", rest), "")).otherwise(F.col("text")),
                          _count=F.when(some, F.size(F.filter(F.sequence(F.lit(0), F.size("_lines") - 1), inside))).otherwise(0))
    joined = joined.withColumns({"text": F.col("_text"), "_rest": F.struct(
        *([F.col("_rest.*")] if "_rest" in joined.columns else []), F.col("_count").alias(removed))})
    return restored(joined, docs.withColumn(removed, F.lit(0)), "doc_id", "text")
