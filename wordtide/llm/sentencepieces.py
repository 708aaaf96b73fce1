"""Encoding texts to SentencePiece ids and back, with merges made for many words at once.

A byte-pair model joins neighbouring symbols, best-scored result first. No piece holds a
space after another character, so each run of spaces with the word after it is encoded
alone, and only the distinct ones of a batch are. All their symbols lie in one flat array.
Every round finds each word's best pair, makes all its leftmost merges and compacts the
array, until no pair is left.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from wordtide.llm.words import BATCH_BYTES, by_size, spread, strings, text_bytes

SPACE_MARK = "▁"
#: After so many rounds, the few words still open (very long ones) are merged one by one.
ROUNDS = 96
_BITS = 22  # of a symbol: piece ids, then characters that are no pieces
_NONE = np.int32(2**31 - 1)


class PieceModel:
    """The pieces of a byte-pair SentencePiece model as lookup arrays."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.unknown = model.unk_id()
        self.bytes = {int(names[i][3:5], 16): i for i in range(self.size) if model.is_byte(i)}
        plain = [i for i in range(self.size)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if any(SPACE_MARK in names[i].lstrip(SPACE_MARK) for i in plain):
            raise ValueError("pieces that hold a space after another character are not supported")
        ids = {names[i]: i for i in plain}
        self.symbol = np.arange(0x110000, dtype=np.int32) + self.size
        for name, i in ids.items():
            if len(name) == 1:
                self.symbol[ord(name)] = i
        self.symbol[ord(" ")] = self.symbol[ord(SPACE_MARK)]
        scores = np.array([model.get_score(i) for i in range(self.size)])
        self.order = np.searchsorted(np.unique(-scores), -scores).astype(np.int32)
        known = lambda part: ids.get(part, int(self.symbol[ord(part)]) if len(part) == 1 else None)
        pairs = {(left << _BITS) + right: i for name, i in ids.items() for k in range(1, len(name))
                 if (left := known(name[:k])) is not None and (right := known(name[k:])) is not None}
        self.pairs = pairs
        self._hash_pairs(pairs)
        # Pieces that a later merge may extend with a score no worse than their own.
        self.urgent = np.zeros(self.size, bool)
        for key, i in pairs.items():
            for part in (key >> _BITS, key & ((1 << _BITS) - 1)):
                if part < self.size and self.order[i] <= self.order[part]:
                    self.urgent[part] = True
        spelled = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                   else " ⁇ ".encode() if model.is_unknown(i)
                   else n.replace(SPACE_MARK, " ").encode() for i, n in enumerate(names)]
        # In the second half, as they read at the start of a text: without its added space.
        self.text = pa.array(spelled + [n[1:] if names[i].startswith(SPACE_MARK) else n
                                        for i, n in enumerate(spelled)], pa.binary())

    def _hash_pairs(self, pairs: dict[int, int]) -> None:
        self.slots = 1 << max(10, (8 * len(pairs)).bit_length())
        keys = np.full(self.slots + 64, -1, np.int64)
        merged = np.full(self.slots + 64, -1, np.int32)
        self.probes = 1
        for key, i in pairs.items():
            at = first = int(self._slot(np.array([key]))[0])
            while keys[at] >= 0:
                at += 1
            keys[at], merged[at] = key, i
            self.probes = max(self.probes, at - first + 1)
        self.keys, self.merged = keys, merged

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                >> np.uint64(64 - self.slots.bit_length() + 1)).astype(np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        keys = (left.astype(np.int64) << _BITS) + right
        at = self._slot(keys)
        out = np.where(self.keys[at] == keys, self.merged[at], np.int32(-1))
        for probe in range(1, self.probes):
            found = self.keys[at + probe] == keys
            out[found] = self.merged[at[found] + probe]
        return out

    def merge_one(self, symbols: list[int]) -> list[int]:
        """Merges within one word, one after another: best score first, then leftmost."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (piece := self.pairs.get((symbols[i] << _BITS) + symbols[j])) is not None:
                heapq.heappush(heap, (int(self.order[piece]), i, j, symbols[i], symbols[j]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while heap:
            _, i, j, left, right = heapq.heappop(heap)
            if symbols[i] != left or symbols[j] != right or after[i] != j:
                continue
            symbols[i], symbols[j] = self.pairs[(left << _BITS) + right], -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of all words."""
        if not len(words):
            return np.zeros(1, np.int64), np.empty(0, np.int32)
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        symbols = self.symbol[points]
        owner = np.repeat(np.arange(len(words), dtype=np.int32), pc.utf8_length(words).to_numpy())
        done_symbols, done_owner = [], []
        for _ in range(ROUNDS):
            if not len(symbols):
                break
            joined = self.join(symbols[:-1], symbols[1:])
            rank = np.append(np.where((joined >= 0) & (owner[:-1] == owner[1:]), self.order[joined], _NONE), _NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = best != _NONE
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_owner.append(owner[~open_])
            at = np.flatnonzero((rank == best) & open_)
            if len(at):
                # Of merges that overlap, every second one; of urgent pieces, a word's first.
                fresh = np.append(True, (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]]))
                run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                take = (np.arange(len(at)) - run_start) % 2 == 0
                first = np.append(True, owner[at[1:]] != owner[at[:-1]])
                waits = np.zeros(len(words), bool)
                waits[owner[at[self.urgent[joined[at]]]]] = True
                take &= first | ~waits[owner[at]]
                at = at[take]
                symbols[at] = joined[at]
                open_[at + 1] = False
            symbols, owner = symbols[open_], owner[open_]
        if len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            for part, word in zip(np.split(symbols, starts[1:]), owner[starts]):
                merged = self.merge_one(part.tolist())
                done_symbols.append(np.array(merged, np.int32))
                done_owner.append(np.full(len(merged), word, np.int32))
        owner = np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        ids, owner = self._spell_out(np.concatenate(done_symbols)[order], owner[order])
        return np.searchsorted(owner, np.arange(len(words) + 1)), ids

    def _spell_out(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no pieces become their UTF-8 bytes, or the unknown id."""
        strange = symbols >= self.size
        if not strange.any():
            return symbols, owner
        points, codes = np.unique(symbols[strange] - self.size, return_inverse=True)
        spelled = [[self.bytes[b] for b in chr(p).encode()] if self.bytes else [self.unknown] for p in points]
        flat = np.array([i for ids in spelled for i in ids], np.int32)
        offsets = np.concatenate([[0], np.cumsum([len(ids) for ids in spelled])])
        sizes = np.ones(len(symbols), np.int64)
        sizes[strange] = np.diff(offsets)[codes]
        out = np.repeat(symbols, sizes)
        out[np.repeat(strange, sizes)] = flat[spread(offsets, codes)[0]]
        return out, np.repeat(owner, sizes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; an empty or null text has none."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE_MARK, " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        offsets, data = text_bytes(texts)
        space = data == 0x20
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        at = np.flatnonzero(opens)
        coded = strings(np.append(at, len(data)), data).dictionary_encode()
        word_offsets, ids = self.encode_words(coded.dictionary)
        where, ends = spread(word_offsets, coded.indices.to_numpy())
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(at, offsets)], pa.int32()),
                                        pa.array(ids[where], pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are no UTF-8 become U+FFFD each.

        Begin, end and other control ids spell nothing.
        """
        ids = pc.fill_null(ids, []) if ids.null_count else ids
        sizes = pc.list_value_length(ids).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes)])
        flat = ids.flatten().to_numpy().copy()
        flat[ends[:-1][sizes > 0]] += self.size
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                         self.text.take(pa.array(flat))), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "mark-each-byte") for x in joined.to_pylist()], pa.string())


codecs.register_error("mark-each-byte", lambda error: ("\ufffd", error.start + 1))


@lru_cache(maxsize=2)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def _with(docs: DataFrame, name: str, kind) -> StructType:
    return StructType([f for f in docs.schema.fields if f.name != name] + [StructField(name, kind)])


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Adds (or replaces) the column ``ids``: each text's ids, without begin or end ids.

    A null or empty text has an empty list. ``model_file`` is read where this is called
    and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text, 2 * BATCH_BYTES):
            found = _model(proto).encode(batch[text])
            batch = batch.drop_columns([ids]) if ids in batch.schema.names else batch
            yield batch.append_column(ids, found)

    return docs.mapInArrow(run, _with(docs, ids, ArrayType(IntegerType())))


def decode_pieces(docs: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Adds (or replaces) the column ``text``: what the ids of each row spell. A null list gives an empty text."""
    with open(model_file, "rb") as file:
        proto = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = _model(proto).decode(part[ids])
                part = part.drop_columns([text]) if text in part.schema.names else part
                yield part.append_column(text, found)

    return docs.mapInArrow(run, _with(docs, text, StringType()))


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 digests of the ids and of the text they decode to."""
    coded = decode_pieces(encode_pieces(docs.select("doc_id", "text"), model_file).drop("text"), model_file)
    return coded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
