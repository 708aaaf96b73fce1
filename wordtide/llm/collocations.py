"""Phrases whose words belong together, counted in mergeable quotient filters.

Texts are coded once in shards of bounded size. Phrases are then counted by length. One of n words
is named by the numbers of its two overlapping parts of n - 1 words, and only considered if both
are frequent, so its name always fits into 64 bits. An invertible permutation scatters these
names evenly. A shard's counting filter keeps them in order: the high bits (the quotient) say
where an entry stands, and all remaining bits (the remainder) are stored beside its count, so
nothing is lost or confused. Filters of all shards are merged by ranges of quotients. The merge
numbers the frequent phrases and answers every shard with the numbers of its entries, from which
the next length is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.llm.words import LOWER, by_size, strings, text_bytes
from wordtide.operators.materialize import written

SHARD_BYTES = 8 << 20
RANGE_TOKENS = 2_000_000  # whose phrases one task merges
SLICES = 64  # of a language's phrases, which are ranked apart
LANGUAGE = "und"  # of texts without one
_BLANK = np.isin(np.arange(256), [0x20, 0x09])
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_MIX = 0x9E3779B97F4A7C15
_UNMIX = pow(_MIX, -1, 1 << 64)


def permute(keys: np.ndarray) -> np.ndarray:
    """Scatters 64-bit keys; no two get the same place, and ``restore`` takes it back."""
    for _ in range(2):
        keys = (keys ^ keys >> np.uint64(32)) * np.uint64(_MIX)
    return keys ^ keys >> np.uint64(32)


def restore(keys: np.ndarray) -> np.ndarray:
    keys = keys ^ keys >> np.uint64(32)
    for _ in range(2):
        keys = keys * np.uint64(_UNMIX)
        keys = keys ^ keys >> np.uint64(32)
    return keys


class QuotientFilter(NamedTuple):
    """Counts of distinct keys in the order of their permuted values.

    ``used`` has the number of entries of each quotient, ``remainders`` the other bits of each
    entry in as few bytes as they need. Packed, it is those two and the counts.
    """

    bits: int  # of a quotient
    used: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, permuted: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        """From distinct permuted keys in rising order."""
        bits = 8 * max(0, (len(permuted).bit_length() - 5) // 8)  # whole bytes go, if many entries share them
        quotients = (permuted >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(permuted), np.int64)
        width = 8 - bits // 8
        remainders = np.ascontiguousarray(permuted.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width]
        return cls(bits, np.bincount(quotients, minlength=1 << bits), remainders, counts)

    def keys(self) -> np.ndarray:
        """The permuted keys, in rising order."""
        whole = np.zeros((len(self.counts), 8), np.uint8)
        whole[:, :self.remainders.shape[1]] = self.remainders
        quotients = np.repeat(np.arange(len(self.used), dtype=np.uint64), self.used)
        return whole.view("<u8").ravel() | quotients << np.uint64(64 - self.bits) if self.bits else whole.view("<u8").ravel()

    def packed(self) -> bytes:
        small = np.minimum(self.counts, 255).astype(np.uint8)
        large = self.counts[small == 255].astype("<i8")
        head = np.array([self.bits, len(self.counts), len(large)], "<i8")
        return b"".join(part.tobytes() for part in (head, self.used.astype("<u4"), self.remainders, small, large))

    @classmethod
    def unpacked(cls, data: bytes) -> QuotientFilter:
        bits, count, large = np.frombuffer(data, "<i8", 3).tolist()
        used = np.frombuffer(data, "<u4", 1 << bits, 24)
        at, width = 24 + used.nbytes, 8 - bits // 8
        remainders = np.frombuffer(data, np.uint8, count * width, at).reshape(-1, width)
        at += remainders.nbytes
        counts = np.frombuffer(data, np.uint8, count, at).astype(np.int64)
        counts[counts == 255] = np.frombuffer(data, "<i8", large, at + count)
        return cls(bits, used, remainders, counts)


def merged(filters: list[QuotientFilter]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct permuted keys of all filters in rising order, their total counts, and each entry's place among them."""
    keys = np.concatenate([f.keys() for f in filters])
    order = np.argsort(keys, kind="stable")  # merges lists that are in order already
    keys = keys[order]
    fresh = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(fresh) - 1
    counts = np.add.reduceat(np.concatenate([f.counts for f in filters])[order], np.flatnonzero(fresh)) if len(keys) else keys
    return keys[fresh], counts, place


def split_phrases(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Words of all texts as codes from 1 with 0 between the pieces, where each text starts, and the words."""
    offsets, data = text_bytes(texts)
    gap = _BREAK[data]
    inside = ~(gap | _BLANK[data])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    opens[starts] = inside[starts]
    at = np.flatnonzero(opens)
    before = np.append(0, np.cumsum(inside))
    coded = strings(np.append(before[at], before[-1]), LOWER[data[inside]]).dictionary_encode()
    # A word starts a piece if a sign or the start of a text lies between it and the word before.
    cuts = np.append(0, np.cumsum(gap))
    piece = cuts[at] + np.searchsorted(offsets, at, "right")
    heads = np.flatnonzero(np.append(True, piece[1:] != piece[:-1])[:len(at)])
    codes = np.insert(coded.indices.to_numpy().astype(np.int64) + 1, heads, 0)
    first = np.searchsorted(at, offsets)
    return codes, first + np.searchsorted(heads, first), coded.dictionary


def _coded(docs: DataFrame) -> DataFrame:
    """Shards: codes of the words of texts of one language, and the distinct words with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", SHARD_BYTES):
            codes, starts, words = split_phrases(batch["text"])
            languages = batch["lang"].dictionary_encode()
            of_text = languages.indices.to_numpy()
            of_token = np.repeat(of_text, np.diff(starts))
            for i, language in enumerate(languages.dictionary.to_pylist()):
                own = np.append(codes[of_token == i], 0)
                counts = np.bincount(own, minlength=len(words) + 1)[1:]
                used = np.flatnonzero(counts)
                if not len(used):
                    continue
                renamed = np.zeros(len(words) + 1, np.int32)
                renamed[used + 1] = np.arange(1, len(used) + 1)
                yield pa.RecordBatch.from_pydict({
                    "lang": [language], "codes": [renamed[own].tobytes()],
                    "words": pa.ListArray.from_arrays(pa.array([0, len(used)], pa.int32()), words.take(pa.array(used))),
                    "counts": pa.array([counts[used].tolist()], pa.list_(pa.int64()))})

    shards = docs.select(F.coalesce("lang", F.lit(LANGUAGE)).alias("lang"), "text").mapInArrow(
        run, "lang string, codes binary, words array<string>, counts array<long>")
    return shards.withColumn("shard", F.monotonically_increasing_id())


def _next_phrases(codes: np.ndarray, numbers: np.ndarray, ranges: int) -> Iterator[tuple[int, bytes]]:
    """Phrases one word longer: codes of the shard's entries (part -1), then its filter in ``ranges`` parts.

    ``numbers`` holds the corpus-wide number of each entry that ``codes`` points to, 0 for rare ones.
    """
    known = np.append(0, numbers)[codes].astype(np.uint64)
    at = np.flatnonzero((known[:-1] > 0) & (known[1:] > 0))
    keys, place, counts = np.unique(permute(known[at] << np.uint64(32) | known[at + 1]),
                                    return_inverse=True, return_counts=True)
    longer = np.zeros(len(codes), np.int32)
    longer[at] = place + 1
    yield -1, longer.tobytes()
    # Ranges of equal width: the high 32 bits times their number, without its fraction.
    of_range = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    bounds = np.searchsorted(of_range, np.arange(ranges + 1))
    for part in np.flatnonzero(np.diff(bounds)):
        some = slice(bounds[part], bounds[part + 1])
        yield int(part), QuotientFilter.of(keys[some], counts[some]).packed()


def _lengthened(shards: DataFrame, answers: DataFrame, ranges: int) -> DataFrame:
    """Rows (shard, lang, part, data) of the phrases one word longer, from codes and the numbers of their entries."""

    def run(key: tuple, shard: pa.Table, answers: pa.Table) -> pa.Table:
        if not (shard.num_rows and answers.num_rows):
            return pa.table({"shard": pa.array([], pa.int64()), "part": pa.array([], pa.int64()), "data": pa.array([], pa.binary())})
        answers = answers.sort_by("part")
        numbers = np.frombuffer(b"".join(answers["numbers"].to_pylist()), np.uint32)
        parts, data = zip(*_next_phrases(np.frombuffer(shard["codes"][0].as_py(), np.int32), numbers, ranges))
        return pa.table({"shard": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                         "part": pa.array(parts, pa.int64()), "data": pa.array(data, pa.binary())})

    return written(shards.select("shard", "codes").groupBy("shard").cogroup(answers.groupBy("shard"))
                   .applyInArrow(run, "shard long, part long, data binary"))


def _merge(filters: DataFrame, ranges: int, least: int) -> DataFrame:
    """Merged filters: the frequent phrases (shard null), and the numbers of every shard's entries."""

    def run(key: tuple, group: pa.Table) -> pa.Table:
        parts = [QuotientFilter.unpacked(data.as_py()) for data in group["data"]]
        keys, counts, place = merged(parts)
        frequent = counts >= least
        numbers = np.zeros(len(keys), np.int64)
        numbers[frequent] = np.arange(frequent.sum()) * ranges + key[0].as_py() + 1
        if numbers.max(initial=0) >= 1 << 32:
            raise OverflowError("more than 2^32 frequent phrases of one length")
        answers = np.split(numbers.astype(np.uint32)[place], np.cumsum([len(p.counts) for p in parts])[:-1])
        pairs = restore(keys[frequent])
        found = {"number": numbers[frequent], "first": pairs >> np.uint64(32), "last": pairs & np.uint64(0xFFFFFFFF),
                 "f": counts[frequent]}
        nothing = [None] * len(answers)
        return pa.table({
            "shard": pa.array([*group["shard"].to_pylist(), None], pa.int64()),
            "part": pa.array([key[0].as_py()] * (len(answers) + 1), pa.int64()),
            "numbers": pa.array([*(a.tobytes() for a in answers), None], pa.binary()),
            **{name: pa.array([*nothing, values.astype(np.int64)], pa.list_(pa.int64())) for name, values in found.items()}})

    return written(filters.groupBy("part").applyInArrow(
        run, "shard long, part long, numbers binary, number array<long>, first array<long>, last array<long>, f array<long>"))


def _frequent_words(shards: DataFrame, parts: int, least: int) -> DataFrame:
    """The words of every shard that are frequent in their language, with their totals and numbers."""
    entries = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry"))
    entries = entries.select("shard", "lang", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"),
                             F.pmod(F.xxhash64("lang", "entry.words"), F.lit(parts)).alias("part")).repartition("part")
    same = Window.partitionBy("part", "lang", "word")
    order = Window.partitionBy("part").orderBy("lang", "word")
    totals = entries.withColumn("f", F.sum("n").over(same)).where(F.col("f") >= least)
    return written(totals.withColumn("number", (F.dense_rank().over(order) - 1) * parts + F.col("part") + 1)
                   .select("shard", "lang", "place", "word", "f", "number"))


def _word_answers(shards: DataFrame, words: DataFrame) -> DataFrame:
    """The numbers of every shard's words, in the order of its list."""
    known = words.groupBy("shard").agg(F.collect_list("place").alias("places"), F.collect_list("number").alias("numbers"))
    rows = shards.select("shard", F.size("words").alias("size")).join(known, "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                numbers = np.zeros(batch["size"][i].as_py(), np.uint32)
                numbers[batch["places"][i].values.to_numpy()] = batch["numbers"][i].values.to_numpy()
                out.append(numbers.tobytes())
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(np.zeros(batch.num_rows, np.int64)),
                                              pa.array(out, pa.binary())], ["shard", "part", "numbers"])

    return rows.mapInArrow(run, "shard long, part long, numbers binary")


def _phrases(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their words and the counts of all their beginnings and ends, shortest first."""
    rows = found.where("shard is null").select(F.explode(F.arrays_zip("number", "first", "last", "f")).alias("p")).select("p.*")
    begin = shorter.select(F.col("number").alias("first"), "lang", "words", "begins")
    end = shorter.select(F.col("number").alias("last"), F.element_at("words", -1).alias("word"), "ends")
    both = rows.join(begin, "first").join(end, "last")
    return written(both.select("number", "first", "last", "lang", "f", F.concat("words", F.array("word")).alias("words"),
                               F.concat("begins", F.array("f")).alias("begins"), F.concat("ends", F.array("f")).alias("ends")))


#: The cut of a phrase with the lowest score. Decimals hold the product, which may pass 64 bits.
WEAKEST_CUT = """
    array_min(transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', 2000000BD * cast(f as decimal(19, 0)) div cast(begins[k - 1] + ends[size(words) - k - 1] as decimal(20, 0)),
        'k', k, 'l', begins[k - 1], 'r', ends[size(words) - k - 1])))"""


def phrase_collocations(docs: DataFrame, least: int = 30, longest: int = 4, share: float = 0.8,
                        top: int = 2000) -> DataFrame:
    """For each language of ``docs`` (text, lang): its ``top`` phrases by how much their words keep together.

    Words (ASCII letters lowered) are parted by spaces and tabs, and phrases do not reach over line ends
    or any of ``.,;:!?``. A phrase of 2 to ``longest`` words with at least ``least`` occurrences (a) is cut
    in two where that looks weakest: its score is 2,000,000 * a / (l + r), rounded down, for the counts l and r
    of both parts. Phrases are left out if a longer one holds them in ``share`` of their occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. Null languages are ``und``,
    null texts empty; repeated rows count each time. There may be up to 2^32 frequent phrases of each length.
    """
    shards = written(_coded(docs))
    totals = written(shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n")))
    tokens = totals.agg(F.sum("n")).first()[0] or 0
    ranges = -(-tokens // RANGE_TOKENS) or 1
    words = _frequent_words(shards, 8 * ranges, least)
    answers, codes = _word_answers(shards, words), shards.select("shard", "codes")
    known = words.groupBy("number").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.first("f").alias("f"))
    level = written(known.select("number", "lang", F.array("word").alias("words"), F.array("f").alias("begins"), F.array("f").alias("ends")))
    lengths = []
    for _ in range(2, longest + 1):
        longer = _lengthened(codes, answers, ranges)
        found = _merge(longer.where("part >= 0"), ranges, least)
        level = _phrases(found, level)
        lengths.append(level)
        codes = longer.where("part = -1").select("shard", F.col("data").alias("codes"))
        answers = found.where("shard is not null").select("shard", "part", "numbers")
    kept = []
    for phrases, longer in zip(lengths, [*lengths[1:], None]):
        if longer is not None:
            # A longer phrase that holds this one often enough has a part, one word longer than this, that does too.
            around = longer.select(F.explode(F.array("first", "last")).alias("number"), F.col("f").alias("around"))
            phrases = phrases.join(around.groupBy("number").agg(F.max("around").alias("around")), "number", "left").where(
                F.coalesce(100 * F.col("around") < round(100 * share) * F.col("f"), F.lit(True)))
        kept.append(phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"),
                                   F.expr(WEAKEST_CUT).alias("cut")))
    rows = kept[0]
    for more in kept[1:]:
        rows = rows.union(more)
    order = F.desc("cut.score"), F.desc("a"), F.col("phrase")
    # One language may have most phrases, so its best are found in slices first.
    in_slice = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SLICES))).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(in_slice)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
