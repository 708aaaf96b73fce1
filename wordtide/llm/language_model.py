"""Scoring texts with a hierarchical Pitman-Yor language model of word pairs.

Every context (the word before) is a Chinese restaurant whose customers are the words that
follow it and whose tables serve one word each. Each table is a customer of the parent
restaurant, which all contexts share and whose own parent is uniform over the vocabulary.
Gibbs sweeps seat each word's customers in a context afresh, one after another, given all
other seats and the parent. Probabilities are averaged over the last sweeps.

The corpus goes through Spark as packed arrays. One pass stores the documents as word
codes, many to a batch. The counts of all words are summed by word and come back to the
batches. Each batch counts its word pairs and deals them out by context, where restaurants
are seated. The pairs' scores come back to the batch, which sums them by document. So a
pair takes one entry for each batch, however often it occurs.

Before each sweep that is not averaged, and before the averaged ones, the tables of all
contexts are summed by word and the parent seats them as its customers; every part of the
contexts gets the state of its own words back. A context with more tokens than a task
should hold is split by word, and its tables are summed over its parts in the same way.
The contexts stay in buckets meanwhile, so only sums by word are exchanged.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wordtide.llm.words import BATCH_BYTES, by_size, split_words
from wordtide.operators.materialize import bucketed, written

DISCOUNT, STRENGTH = 0.8, 2.0  # of every context's restaurant
TOP_DISCOUNT, TOP_STRENGTH = 0.6, 10.0  # of the parent's
SWEEPS, AVERAGED = 6, 4
TASK_TOKENS = 1_500_000
SMOOTHING = 0.1  # of the word-frequency baseline
FEW = 12  # groups of customers that are seated one by one, not as arrays
WORD_BITS = 40  # leading bits of a word's hash, by which contexts and parent tell words apart


def packed(values: np.ndarray) -> bytes:
    """The values compressed, all first bytes first, which suits small values; with their size before them."""
    size = values.itemsize
    rows, data = values.view(np.uint8).reshape(-1, size), np.empty((size, len(values)), np.uint8)
    for i in range(size):  # much faster than a transposed copy
        data[i] = rows[:, i]
    return data.nbytes.to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    length, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not length:
        return np.empty(0, kind)
    plain = np.frombuffer(pa.decompress(data[8:], length, "zstd"), np.uint8).reshape(size, -1)
    rows = np.empty((length // size, size), np.uint8)
    for i in range(size):
        rows[:, i] = plain[i]
    return rows.view(kind).ravel()


def ordered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values in order, none negative, and where each one was. Equal values of up to 32 bits keep their order.

    Numbers that carry their places are sorted several times faster than places are by their numbers.
    """
    bits = len(values).bit_length()
    if len(values) and int(values.max()) >> (64 - bits):
        order = np.argsort(values)
        return values[order], order
    both = values.astype(np.uint64)
    both <<= np.uint64(bits)
    both |= np.arange(len(values), dtype=np.uint64)
    both.sort()
    order = (both & np.uint64((1 << bits) - 1)).astype(np.int32)
    both >>= np.uint64(bits)
    return both.astype(values.dtype, copy=False), order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values in order, and which of them each value is; in less time and memory than ``np.unique``."""
    values, order = ordered(values)
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], place


def _encode(docs: DataFrame) -> DataFrame:
    """One row per batch of documents: ids, whether held out, word codes and the batch's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 2 * BATCH_BYTES):
            words = split_words(batch["text"])
            end = len(words.dictionary)
            codes = np.insert(words.codes, words.offsets[1:], end).astype(np.int32)
            ends = words.offsets[1:] + np.arange(1, batch.num_rows + 1)
            learned = np.repeat(~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(np.append(0, ends)))
            # The end of a text is a word of its own, with hash 0; it also stands before the first word.
            plain = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
            hashes = np.append(np.fromiter(map(xxhash.xxh3_64_intdigest, plain), np.uint64, end), np.uint64(0))
            # Codes follow the order of the hashes, so all batches list their pairs in the same order.
            hashes, codes = np.sort(hashes), np.argsort(np.argsort(hashes)).astype(np.int32)[codes]
            row = {"batch": [secrets.randbits(62)], "tokens": [len(codes)], "doc_id": [batch["doc_id"].to_pylist()],
                   "held_out": [batch["held_out"].to_pylist()], "ends": [ends.astype(np.int64).tobytes()],
                   "codes": [packed(codes)], "words": [hashes.tobytes()],
                   "counts": [packed(np.bincount(codes[learned], minlength=end + 1).astype(np.int32))]}
            yield pa.RecordBatch.from_pydict(row, pa.schema([
                ("batch", pa.int64()), ("tokens", pa.int64()), ("doc_id", pa.list_(batch.schema.field("doc_id").type)),
                ("held_out", pa.list_(pa.bool_())), *((name, pa.binary()) for name in ("ends", "codes", "words", "counts"))]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"batch long, tokens long, doc_id array<{kind}>, held_out array<boolean>, ends binary, "
                                "codes binary, words binary, counts binary")


def _word_totals(encoded: DataFrame, parts: int) -> DataFrame:
    """Per part of the vocabulary and batch: the corpus counts of the batch's words; and how many words and tokens are learned from."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = np.frombuffer(row["words"], np.uint64), unpacked(row["counts"], np.int32)
                part = (words >> np.uint64(40)) % np.uint64(parts)
                picked = [part == p for p in range(parts)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(range(parts), pa.int64()), "batch": pa.array([row["batch"]] * parts, pa.int64()),
                    "words": pa.array([words[p].tobytes() for p in picked], pa.binary()),
                    "counts": pa.array([packed(counts[p]) for p in picked], pa.binary())})

    def total(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["words"].map(len).to_numpy() // 8
        words = np.frombuffer(b"".join(group["words"]), np.uint64)
        different, place = distinct(words)
        counts = np.concatenate([unpacked(data, np.int32) for data in group["counts"]])
        sums = np.bincount(place, counts, len(different)).astype(np.int64)
        totals = [packed(x) for x in np.split(sums[place], np.cumsum(sizes)[:-1])]
        once = np.arange(len(group)) == 0
        return pd.DataFrame({"part": group["part"], "batch": group["batch"], "totals": totals,
                             "known": once * np.count_nonzero(sums), "learned": once * sums.sum()})

    dealt = encoded.select("batch", "words", "counts").mapInArrow(deal, "part long, batch long, words binary, counts binary")
    return dealt.groupBy("part").applyInPandas(total, "part long, batch long, totals binary, known long, learned long")


def short_hashes(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - WORD_BITS)


class Pairs:
    """The different word pairs of one batch, in order of the parts that seat them and then by context."""

    def __init__(self, row: dict, word_parts: int, parts: int, task_tokens: int):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.codes, ends = unpacked(row["codes"], np.int32), np.frombuffer(row["ends"], np.int64)
        self.starts, self.sizes = np.append(0, ends[:-1]), np.diff(np.append(0, ends))
        part = (self.words >> np.uint64(40)) % np.uint64(word_parts)
        self.counts = np.empty(len(self.words), np.int64)  # in the corpus
        for some in row["totals"]:
            self.counts[part == some["part"]] = unpacked(some["totals"], np.int64)
        # Contexts are numbered in order of the parts that seat them; each slice of one that is split has its own number.
        slices = np.maximum(1, -(-self.counts // task_tokens)).astype(np.int32)
        first = np.cumsum(slices, dtype=np.int32) - slices
        context = np.repeat(np.arange(len(slices), dtype=np.int32), slices)
        home = ((self.words >> np.uint64(20)) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        part, order = ordered(((home[context] + np.arange(len(context)) - first[context]) % parts).astype(np.int32))
        context, number = context[order], np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        before = np.append(self.codes[-1:], self.codes[:-1])  # the text before ends with the end word
        slice_ = (self.words & np.uint64(0xFFFF)).astype(np.int32)[self.codes] % slices[before]
        keys, bits = number[first[before] + slice_], len(slices).bit_length()
        del before, slice_
        keys <<= bits
        keys |= self.codes
        pairs, self.at = distinct(keys)  # and the pair that each token ends
        del keys
        self.after = (pairs & ((1 << bits) - 1)).astype(np.int32)
        pairs >>= bits
        self.part, self.before = part[pairs], context[pairs]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch[name][i].as_py() for name in batch.schema.names}


def _pairs(joined: DataFrame, word_parts: int, parts: int, task_tokens: int) -> DataFrame:
    """Per batch and part of the contexts: the batch's word pairs there and how often they are learned from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs = Pairs(row, word_parts, parts, task_tokens)
            learned = np.repeat(~np.array(row["held_out"], bool), pairs.sizes)
            customers = np.bincount(pairs.at[learned], minlength=len(pairs.part)).astype(np.int32)
            bounds = np.append(np.flatnonzero(np.append(True, pairs.part[1:] != pairs.part[:-1])), len(pairs.part))
            for start, end in zip(bounds[:-1], bounds[1:]):
                before, after = pairs.before[start:end], pairs.after[start:end]
                heads = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
                context = before[heads]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([pairs.part[start]], pa.int64()), "batch": pa.array([row["batch"]], pa.int64()),
                    "contexts": [pairs.words[context].tobytes()], "totals": [packed(pairs.counts[context])],
                    "runs": [packed(np.diff(np.append(heads, end - start)).astype(np.int32))],
                    "words": [short_hashes(pairs.words[after]).view(np.uint8).reshape(-1, 8)[:, :WORD_BITS // 8].tobytes()],
                    "customers": [packed(customers[start:end])]})

    return joined.mapInArrow(run, "part long, batch long, contexts binary, totals binary, runs binary, words binary, "
                                  "customers binary")


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables taken by each word's customers in a context, seated one after another.

    With n seated at t tables, the next one opens a table in the odds of ``opening`` to
    n - discount * t. Large groups skip from one new table to the next, by the law of the
    number of customers in between.
    """
    tables = np.minimum(customers, 1)
    open_ = np.flatnonzero(customers > 1)
    size, odds, taken = customers[open_], opening[open_], np.ones(len(open_))
    for n in range(1, 16):
        taken += random.random(len(open_)) * (n - discount * taken + odds) < odds
        tables[open_] = taken
        more = np.flatnonzero(size > n + 1)
        open_, size, odds, taken = open_[more], size[more], odds[more], taken[more]
    seated, odds = np.full(len(open_), 16.0), np.maximum(odds, 1e-12)
    while len(open_) > FEW:
        held = discount * taken
        skip = np.minimum(-np.log(random.random(len(open_))) / odds, 50)
        seated = np.floor((seated - held) * np.exp(skip) + held) + 1
        tables[open_] = taken
        more = seated <= size
        if not more.all():
            open_, size, odds, taken, seated = open_[more], size[more], odds[more], taken[more], seated[more]
        taken += 1
    # The largest groups take thousands of tables, where plain numbers are faster than short arrays.
    tables[open_] = taken
    rest = list(zip(open_.tolist(), size.tolist(), odds.tolist(), taken.tolist(), seated.tolist()))
    while rest:
        more = []
        for at, size, odds, taken, seated in rest:
            held = discount * taken
            skip = min(-math.log(random.random() or 1e-300) / odds, 50)
            seated = math.floor((seated - held) * math.exp(skip) + held) + 1
            if seated <= size:
                more.append((at, size, odds, taken + 1, seated))
            else:
                tables[at] = taken
        rest = more
    return tables


def _gather(shares: int, task_tokens: int):
    """All contexts of a part in one row, and their first tables: one for each word in a context.

    Tables are listed by word, in as many ``shares`` as the parent has tasks. The contexts that are split follow
    as further words, whose tables are summed but not seated.
    """

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("batch")
        join = lambda name, kind: np.concatenate([unpacked(data, kind) for data in group[name]])
        data = np.frombuffer(b"".join(group["words"]), np.uint8).reshape(-1, WORD_BITS // 8)
        words = np.zeros((len(data), 8), np.uint8)
        words[:, :WORD_BITS // 8] = data
        names, first, place = np.unique(np.frombuffer(b"".join(group["contexts"]), np.uint64),
                                        return_index=True, return_inverse=True)
        totals = join("totals", np.int64)[first]
        # Contexts are told apart by number, words in them by the leading bits of their hash.
        context = np.repeat(place.astype(np.uint64), join("runs", np.int32)) << np.uint64(WORD_BITS)
        context |= words.view(np.uint64).ravel()
        kinds, kind = distinct(context)
        del context, words, data
        customers = np.bincount(kind, join("customers", np.int32), len(kinds)).astype(np.int64)
        picked = np.split(kind, np.cumsum(group["words"].map(len).to_numpy() // (WORD_BITS // 8))[:-1])
        context = (kinds >> np.uint64(WORD_BITS)).astype(np.int64)
        flag = np.uint64(1 << WORD_BITS)
        listed, place = distinct(np.append(kinds & (flag - np.uint64(1)), short_hashes(names[totals > task_tokens]) | flag))
        share = (listed % np.uint64(shares)).astype(np.int64)
        order = np.argsort(share, kind="stable")
        words = np.argsort(order)[place]
        bounds = np.append(0, np.cumsum(np.bincount(share, minlength=shares)))
        tables = np.minimum(customers, 1)
        in_use = np.bincount(context, tables, len(names)).astype(np.int64)
        return pd.DataFrame({
            "part": [key[0]], "batches": [group["batch"].to_numpy()],
            "picked": [[packed(np.diff(some, prepend=0).astype(np.int32)) for some in picked]],
            "totals": [packed(totals)], "runs": [packed(np.bincount(context, minlength=len(names)).astype(np.int32))],
            "words": [packed(words.astype(np.int32))], "customers": [packed(customers)],
            "listed": [[packed(np.diff(some, prepend=np.uint64(0))) for some in np.split(listed[order], bounds[1:-1])]],
            "in_use": [packed(in_use)], "tables": [tables_by_word(words, tables, in_use[totals > task_tokens], bounds)]})

    return run


GATHERED = ("part long, batches array<long>, picked array<binary>, totals binary, runs binary, words binary, "
            "customers binary, listed array<binary>, in_use binary, tables array<binary>")


def tables_by_word(words: np.ndarray, tables: np.ndarray, split: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    sums = np.bincount(words, np.append(tables, split), bounds[-1]).astype(np.int64)
    return [packed(some) for some in np.split(sums, bounds[1:-1])]


def _places(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """Where the words of each part stand among all words of one share; split contexts come last."""
    listed = [np.cumsum(unpacked(data, np.uint64), dtype=np.uint64) for data in group["listed"]]
    different, place = distinct(np.concatenate(listed))
    places = np.split(place, np.cumsum([len(some) for some in listed])[:-1])
    return pd.DataFrame({"share": group["share"], "part": group["part"],
                         "words": np.searchsorted(different, np.uint64(1 << WORD_BITS)),
                         "places": [packed(np.diff(some, prepend=0).astype(np.int32)) for some in places]})


def _parent(opening: float, sweep: int):
    """Seats the tables of all contexts in the parent restaurant, for one share of the words."""

    def run(key: tuple, places: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        places, tables = places.sort_values("part"), tables.sort_values("part")
        at = [np.cumsum(unpacked(data, np.int32)) for data in places["places"]]
        customers = np.bincount(np.concatenate(at).astype(np.int64),
                                np.concatenate([unpacked(data, np.int64) for data in tables["tables"]])).astype(np.int64)
        words = places["words"].iloc[0]
        seated = np.zeros_like(customers)
        seated[:words] = seat(customers[:words], np.full(words, opening), TOP_DISCOUNT,
                              np.random.default_rng([int(key[0]), sweep]))
        once = np.arange(len(places)) == 0
        return pd.DataFrame({"share": key[0], "part": places["part"].to_numpy(),
                             "customers": [packed(customers[some]) for some in at], "tables": [packed(seated[some]) for some in at],
                             "all_customers": once * customers[:words].sum(), "all_tables": once * seated.sum()})

    return run


class Restaurants:
    """The contexts of one part, seated given the parent's state and the tables that split contexts have elsewhere."""

    def __init__(self, row: dict, total: float, spare: float, sweep: int, task_tokens: int):
        self.random = np.random.default_rng([row["part"], sweep])
        self.totals, self.customers = unpacked(row["totals"], np.int64), unpacked(row["customers"], np.int64)
        self.context = np.repeat(np.arange(len(self.totals)), unpacked(row["runs"], np.int32))
        self.words, self.in_use = unpacked(row["words"], np.int32), unpacked(row["in_use"], np.int64)
        shares = sorted(row["parent"], key=lambda some: some["share"])
        customers = [unpacked(some["customers"], np.int64) for some in shares]
        self.bounds = np.append(0, np.cumsum([len(some) for some in customers]))
        customers, tables = np.concatenate(customers), np.concatenate([unpacked(some["tables"], np.int64) for some in shares])
        self.parent = ((customers - TOP_DISCOUNT * tables) / total + spare)[self.words[:len(self.context)]]
        self.split = self.totals > task_tokens
        self.elsewhere = np.zeros(len(self.totals), np.int64)
        self.elsewhere[self.split] = customers[self.words[len(self.context):]] - self.in_use[self.split]

    def spare(self) -> np.ndarray:
        """What each word has from the parent, as a number of customers."""
        return (STRENGTH + DISCOUNT * (self.in_use + self.elsewhere))[self.context] * self.parent

    def sweep(self) -> None:
        self.tables = seat(self.customers, self.spare(), DISCOUNT, self.random)
        self.in_use = np.bincount(self.context, self.tables, len(self.totals)).astype(np.int64)

    def chances(self) -> np.ndarray:
        return (self.customers - DISCOUNT * self.tables + self.spare()) / (STRENGTH + self.totals)[self.context]


def _sweep(*state):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            seats = Restaurants(row, *state)
            seats.sweep()
            tables = tables_by_word(seats.words, seats.tables, seats.in_use[seats.split], seats.bounds)
            yield pa.RecordBatch.from_pydict({"part": [row["part"]], "in_use": [packed(seats.in_use)], "tables": [tables]})

    return run


def _score(*state):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            seats, chance = Restaurants(row, *state), 0
            for _ in range(AVERAGED):
                seats.sweep()
                chance = chance + seats.chances()
            scores = np.log10(chance / AVERAGED).astype(np.float32)
            for batch, picked in zip(row["batches"], row["picked"]):
                yield pa.RecordBatch.from_pydict({"part": [row["part"]], "batch": [batch],
                                                  "scores": [packed(scores[np.cumsum(unpacked(picked, np.int32))])]})

    return run


def _pair_scores(pairs: DataFrame, parts: int, shares: int, vocabulary: int, task_tokens: int) -> DataFrame:
    """Per part and batch: log10 probabilities of the batch's word pairs there."""
    contexts = bucketed(pairs.groupBy("part").applyInPandas(_gather(shares, task_tokens), GATHERED), parts, "part")
    places = written(contexts.select("part", F.posexplode("listed").alias("share", "listed")).groupBy("share")
                     .applyInPandas(_places, "share long, part long, words long, places binary"))
    seats, top_tables = contexts.select("part", "in_use", "tables"), vocabulary
    for sweep in range(SWEEPS - AVERAGED + 1):
        tables = seats.select("part", F.posexplode("tables").alias("share", "tables")).withColumn("share", F.col("share").cast("long"))
        opening = (TOP_STRENGTH + TOP_DISCOUNT * top_tables) / (vocabulary + 1)
        parent = written(places.groupBy("share").cogroup(tables.groupBy("share")).applyInPandas(
            _parent(opening, sweep), "share long, part long, customers binary, tables binary, all_customers long, all_tables long"))
        customers, top_tables = (n or 0 for n in parent.agg(F.sum("all_customers"), F.sum("all_tables")).first())
        total = TOP_STRENGTH + customers
        state = total, (TOP_STRENGTH + TOP_DISCOUNT * top_tables) / total / (vocabulary + 1), sweep, task_tokens
        by_part = parent.repartition(parts, "part").groupBy("part").agg(
            F.collect_list(F.struct("share", "customers", "tables")).alias("parent"))
        joined = (contexts.drop("listed", "in_use", "tables").join(by_part, "part")
                  .join(seats.select("part", "in_use").repartition(parts, "part"), "part"))
        if sweep < SWEEPS - AVERAGED:
            seats = written(joined.drop("batches", "picked").mapInArrow(_sweep(*state), "part long, in_use binary, tables array<binary>"))
    return joined.mapInArrow(_score(*state), "part long, batch long, scores binary")


def score_texts(docs: DataFrame, task_tokens: int = TASK_TOKENS) -> DataFrame:
    """Log10 probabilities of whole texts, from a model of the texts that are not held out.

    ``docs`` has doc_id, text and held_out (null: learned from). Returns doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score (from word frequencies alone) and score. Words
    are parted by ASCII white space, with A-Z lowered, and the end of a text counts as one
    more, so an empty or null text has one token. A task seats about ``task_tokens`` tokens.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    # A batch takes megabytes, and a task's rows go to Python together, so a task gets less than one on average.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(-(-size // BATCH_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = lambda df: df.repartition(buckets, "batch")
    encoded = bucketed(_encode(docs), buckets, "batch")
    sizes = encoded.agg(F.sum(F.length("words")), F.sum("tokens")).first()
    word_parts = -(-(sizes[0] or 0) // (8 * task_tokens)) or 1
    parts = -(-(sizes[1] or 0) // task_tokens) or 1
    totals = written(_word_totals(encoded, word_parts))
    vocabulary, tokens = (n or 0 for n in totals.agg(F.sum("known"), F.sum("learned")).first())
    by_batch = dealt(totals.select("batch", "part", "totals")).groupBy("batch").agg(
        F.collect_list(F.struct("part", "totals")).alias("totals"))
    joined = encoded.drop("counts").join(by_batch, "batch")
    scored = _pair_scores(_pairs(joined, word_parts, parts, task_tokens), parts, 2 * word_parts, vocabulary, task_tokens)
    returned = dealt(scored).groupBy("batch").agg(F.collect_list(F.struct("part", "scores")).alias("scores"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            pairs = Pairs(row, word_parts, parts, task_tokens)
            chance = np.concatenate([unpacked(some["scores"], np.float32)
                                     for some in sorted(row["scores"], key=lambda some: some["part"])]).astype(float)
            share = np.log10((pairs.counts + SMOOTHING) / (tokens + SMOOTHING * (vocabulary + 1)))
            total = lambda values: np.add.reduceat(values, pairs.starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_id"], doc_id), pa.array(row["held_out"], pa.bool_()), pa.array(pairs.sizes),
                 pa.array(total((pairs.counts > 0).astype(np.int64)[pairs.codes])), pa.array(np.full(len(pairs.sizes), tokens)),
                 pa.array(total(share[pairs.codes])), pa.array(total(chance[pairs.at]))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    doc_id = to_arrow_type(docs.schema["doc_id"].dataType)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.join(returned, "batch").mapInArrow(
        run, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
             "base_score double, score double")


def perplexity(scores: DataFrame, score: str = "score") -> float:
    """Perplexity for each token of the held-out texts."""
    row = scores.where("held_out").agg(F.sum(score), F.sum("n_tokens")).first()
    return 10 ** (-row[0] / row[1])
