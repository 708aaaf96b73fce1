"""Encoding texts to byte-pair token ids and back, with a segment tree over the pairs of a word.

A byte-pair tokenizer joins neighbouring symbols of a word, the pair with the lowest rank
first and the leftmost of equals. Each leaf of the tree holds the rank and place of one
pair, and each node the smaller of its two children, so the root is the next merge. A merge
changes three leaves, and only the nodes above them are updated, until no pair has a rank.

The tokenizer must drop white space, so each word is encoded by itself: the distinct words
of a batch are, side by side in numpy arrays, and a task remembers words from earlier batches.
Words of rare characters are normalised and split by the tokenizer's own (slower) functions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from wordtide.llm.words import by_size, split_words, spread, text_bytes

_NO_PAIR = np.iinfo(np.int64).max
#: Letters and marks that never share a token or change each other: text is cut between them.
KINDS = np.array([1 if chr(i).isalpha() else 2 if chr(i) in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~" else 0
                  for i in range(128)] + [0] * 128, np.uint8)
TREES = 8192  # merged side by side: more no longer fit into a processor's cache
KEPT_BYTES = 48 << 20  # of remembered words; beyond it only those of the current batch stay
FEW = 12  # words; so few long ones are merged one by one
#: Characters that are normalised one by one: their neighbours never combine with them.
COMMON = r"\x00-\u02ff\u0400-\u0481\u048a-\u04ff\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5\uac00-\ud7a3"
#: Bytes that byte-level vocabularies write as the character of that number; the others follow from 256.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class PairModel:
    """The merges of a byte-pair tokenizer file as lookup arrays, and the words encoded so far."""

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model, added, steps = parts["model"], parts["added_tokens"], parts["pre_tokenizer"].get("pretokenizers", [])
        tokenizer = Tokenizer.from_str(spec)
        odd = ("dropout", "continuing_subword_prefix", "unk_token", "byte_fallback", "ignore_merges")
        if (any(model.get(name) for name in odd) or parts.get("decoder")
                or any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
                or [step["type"] for step in steps] != ["Split", "ByteLevel"] or steps[1]["add_prefix_space"]
                or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True)
                or [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]):
            raise ValueError("only plain byte-level pair tokenizers that drop white space are supported")
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.piece = regex.compile(f"{steps[0]['pattern']['Regex']}| ")
        common = "".join(re.findall(f"[{COMMON}]", "".join(map(chr, range(0x21, 0xD800)))))
        common = re.sub(r"\s", "", common)
        self.rare = re.compile(f"[^{COMMON}]" if self.normalize(common) == common.lower() else "")
        vocabulary = model["vocab"]
        self.added = {t["content"]: t["id"] for t in added}
        self.added_text = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        # Symbols of single bytes: within a word, then at its end.
        signs = {byte: chr(byte) for byte in SHOWN}
        signs |= {byte: chr(256 + i) for i, byte in enumerate(sorted(set(range(256)) - set(SHOWN)))}
        self.symbols = np.array([[vocabulary.get(signs[byte] + end, -1) for byte in range(256)]
                                 for end in ("", model.get("end_of_word_suffix") or "")], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocabulary[a] << 32) + vocabulary[b] for a, b in merges] or [-1], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.joined = np.array([vocabulary[a + b] for a, b in merges] or [-1], np.int32)
        names = {i: name for name, i in (vocabulary | self.added).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string()).cast(pa.binary())
        self._forget()

    def _forget(self) -> None:
        self.words, self.offsets, self.ids = pa.array([], pa.string()), np.zeros(1, np.int64), np.empty(0, np.int32)

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
        """Rank and place of pairs of symbols in one number, or _NO_PAIR."""
        key = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at] * size + place, _NO_PAIR)

    def merge_side_by_side(self, symbols: np.ndarray) -> np.ndarray:
        """Merges in each row of ``symbols``, whose width is a power of two; -1 fills free places."""
        count, size = symbols.shape
        none = size  # the place before the first and after the last symbol
        symbols = np.pad(symbols, ((0, 0), (0, 1)), constant_values=-1)
        after = np.tile(np.append(np.arange(1, size + 1), none), (count, 1))
        before = np.tile(np.append(none, np.arange(size)), (count, 1))
        tree = np.full((count, 2 * size), _NO_PAIR)
        tree[:, size:] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(size), size)
        for level in (1 << k for k in reversed(range(size.bit_length() - 1))):
            tree[:, level:2 * level] = tree[:, 2 * level:4 * level].reshape(count, level, 2).min(2)
        nodes, live = tree.ravel(), np.arange(count)
        while True:
            root = tree[live, 1]
            live, root = live[root != _NO_PAIR], root[root != _NO_PAIR]
            if not len(live):
                return symbols[:, :-1]
            rank, at = np.divmod(root, size)
            gone, left = after[live, at], before[live, at]
            right = after[live, gone]
            symbols[live, at], symbols[live, gone] = self.joined[rank], -1
            after[live, at], before[live, right] = right, at
            new = self._leaves(symbols[live, at], symbols[live, right], at, size)
            tree[live, size + at], tree[live, size + gone] = new, _NO_PAIR
            some = left != none
            tree[live[some], size + left[some]] = self._leaves(
                symbols[live[some], left[some]], symbols[live[some], at[some]], left[some], size)
            row = np.concatenate([live, live, live[some]]) * 2 * size
            node = np.concatenate([at, gone, left[some]]) + size
            for _ in range(size.bit_length() - 1):
                node >>= 1
                nodes[row + node] = np.minimum(nodes[row + 2 * node], nodes[row + 2 * node + 1])

    def merge_alone(self, symbols: list[int]) -> list[int]:
        """The same for one word, without the cost of an array operation for each step."""
        size = 1 << max(0, len(symbols) - 1).bit_length()
        pairs, joined = self._pairs, self.joined
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]

        def leaf(i: int) -> int:
            rank = pairs.get((symbols[i] << 32) + symbols[after[i]]) if after[i] >= 0 else None
            return _NO_PAIR if rank is None else rank * size + i

        tree = [_NO_PAIR] * size + [leaf(i) for i in range(len(symbols))] + [_NO_PAIR] * (size - len(symbols))
        for node in reversed(range(1, size)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] != _NO_PAIR:
            rank, at = divmod(tree[1], size)
            gone = after[at]
            symbols[at], symbols[gone] = int(joined[rank]), -1
            after[at] = after[gone]
            if after[at] >= 0:
                before[after[at]] = at
            changed = {at: leaf(at), gone: _NO_PAIR}
            if before[at] >= 0:
                changed[before[at]] = leaf(before[at])
            for place, value in changed.items():
                node = size + place
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [symbol for symbol in symbols if symbol >= 0]

    @cached_property
    def _pairs(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist()))

    def encode_pieces(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of strings that merges never cross; a space has none, an added token its own."""
        offsets, data = text_bytes(pieces)
        symbols = self.symbols[0, data]
        symbols[offsets[1:] - 1] = self.symbols[1, data[offsets[1:] - 1]]
        whole = pc.index_in(pieces, value_set=pa.array([" ", *self.added]))
        for piece in np.flatnonzero(whole.is_valid().to_numpy(False)):
            symbols[offsets[piece]:offsets[piece + 1]] = -1
            symbols[offsets[piece]] = [-1, *self.added.values()][whole[int(piece)].as_py()]
        known = np.append(0, np.cumsum(symbols >= 0))  # bytes without a symbol are left out
        offsets, symbols = known[offsets], symbols[symbols >= 0]
        sizes = np.diff(offsets)
        width = 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        owners, merged = [], []
        for size in np.unique(width):
            some = np.flatnonzero((width == size) & (sizes > 0))
            if size > FEW and len(some) < FEW:
                rows = [self.merge_alone(symbols[offsets[i]:offsets[i + 1]].tolist()) for i in some]
                owners.append(np.repeat(some, [len(row) for row in rows]))
                merged.append(np.array([i for row in rows for i in row], np.int32))
                continue
            place = np.arange(size)
            inside = place < sizes[some][:, None]
            table = np.full(inside.shape, -1, np.int32)
            table[inside] = symbols[(offsets[some][:, None] + place)[inside]]
            for first in range(0, len(table), TREES):
                table[first:first + TREES] = self.merge_side_by_side(table[first:first + TREES])
            owners.append(np.repeat(some, (table >= 0).sum(1)))
            merged.append(table[table >= 0])
        owner = np.concatenate([np.empty(0, np.int64), *owners])
        order = np.argsort(owner, kind="stable")
        return (np.searchsorted(owner[order], np.arange(len(pieces) + 1)),
                np.concatenate([np.empty(0, np.int32), *merged])[order])

    def split_common(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The pieces of words of common characters, and the word that each belongs to."""
        pieces = self.piece.findall(" ".join(words).lower())
        owner = np.cumsum(np.fromiter((piece == " " for piece in pieces), bool, len(pieces)))
        return pieces, owner

    def split_rare(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The same for any words, with a space after each; names of added tokens stay whole."""
        pieces, owner = [], []
        for i, word in enumerate(words):
            for part in re.split(f"({self.added_text.pattern})", word):
                plain = part if part in self.added else self.normalize(part)
                found = [part] if part in self.added else [plain[a:b] for _, (a, b) in self.split(plain)]
                pieces += found
                owner += [i] * len(found)
        return pieces, np.array(owner, np.int64)

    def encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of words without white space."""
        joined = " ".join(words)
        hard = np.zeros(len(words), bool)
        if self.rare.search(joined) or self.added_text.search(joined):
            hard[:] = [bool(self.rare.search(word) or self.added_text.search(word)) for word in words]
        easy = np.flatnonzero(~hard)
        pieces, owner = self.split_common([words[i] for i in easy] if hard.any() else words)
        others, owners = self.split_rare([words[i] for i in np.flatnonzero(hard)])
        coded = pa.array(pieces + others, pa.string()).dictionary_encode()
        owner = np.concatenate([easy[owner] if len(easy) else owner, np.flatnonzero(hard)[owners]])
        offsets, ids = self.encode_pieces(coded.dictionary)
        order = np.argsort(owner, kind="stable")
        where, ends = spread(offsets, coded.indices.to_numpy()[order])
        return ends[np.searchsorted(owner[order], np.arange(len(words) + 1))], ids[where]

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Offsets and ids of all words kept, and where among them the given distinct words are."""
        at = pc.index_in(words, value_set=self.words)
        if at.null_count:
            missing = words.filter(at.is_null())
            if self.words.nbytes + 4 * len(self.ids) > KEPT_BYTES:
                self._forget()
                missing, at = words, pa.nulls(len(words), pa.int32())
            offsets, ids = self.encode_new(missing.to_pylist())
            new = len(self.words) + np.cumsum(at.is_null().to_numpy(False)) - 1
            at = pc.if_else(at.is_null(), pa.array(new, pa.int32()), at)
            self.words = pa.concat_arrays([self.words, missing])
            self.offsets = np.append(self.offsets, offsets[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids.astype(np.int32))
        return self.offsets, self.ids, at.to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and ids of all texts; an empty or null text has none."""
        whole = any(pc.any(pc.match_substring(texts, name)).as_py() for name in self.added)
        # Case stays, as it may only be changed after accents were joined to their letters.
        found = split_words(texts, lower=False, kinds=None if whole else KINDS)
        offsets, ids, at = self.encode_words(found.dictionary)
        where, ends = spread(offsets, at[found.codes])
        return ends[found.offsets], ids[where]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The names of each row's tokens with a space between them; unknown ids have none."""
        sizes = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        flat = pc.fill_null(ids.flatten(), -1).to_numpy()
        known = (flat >= 0) & (flat < len(self.names))
        known[known] = self.names.is_valid().to_numpy(False)[flat[known]]
        offsets = pa.array(np.append(0, np.cumsum(known))[sizes], pa.int32())
        names = self.names.take(pa.array(flat[known]))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, names), b" ").cast(pa.string())


@lru_cache(maxsize=2)
def pair_model(spec: str) -> PairModel:
    """The model of a tokenizer file's content, made once in each Python process."""
    return PairModel(spec)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids",
                  decoded: str | None = None) -> DataFrame:
    """Adds (or replaces) the column ``ids``: each text's token ids, without any added at the ends.

    A null or empty text has an empty list. The file is read where this is called and sent to the tasks.
    With ``decoded``, a column of that name holds what the ids decode to, as ``decode_tokens`` gives it.
    """
    spec = read_tokenizer(tokenizer_file)
    new = [ids, decoded] if decoded else [ids]
    added = [StructField(ids, ArrayType(IntegerType()))] + ([StructField(decoded, StringType())] if decoded else [])
    schema = StructType([f for f in docs.schema.fields if f.name not in new] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text):
            offsets, found = pair_model(spec).encode(batch[text])
            found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found))
            batch = batch.drop_columns([name for name in new if name in batch.schema.names])
            batch = batch.append_column(ids, found)
            yield batch.append_column(decoded, pair_model(spec).decode(found)) if decoded else batch

    return docs.mapInArrow(run, schema)


def decode_tokens(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Adds (or replaces) the column ``text``: the tokens of each row, spaces between them.

    The marks of word ends stay, as the tokenizer has no decoder. A null list gives an empty text.
    """
    spec = read_tokenizer(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                found = pair_model(spec).decode(part[ids])
                part = part.drop_columns([text]) if text in part.schema.names else part
                yield part.append_column(text, found)

    return docs.mapInArrow(run, StructType([f for f in docs.schema.fields if f.name != text] + [StructField(text, StringType())]))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 digests of the ids and of the text they decode to."""
    coded = encode_tokens(docs.select("doc_id", "text"), tokenizer_file, decoded="decoded")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
