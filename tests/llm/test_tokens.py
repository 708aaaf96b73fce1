"""SentencePiece ids, byte-pair ids and packed sequences against the tokenizer libraries."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wordtide.llm.bytepairs import PairModel, decode_tokens, encode_tokens, token_digests
from wordtide.llm.packing import first_fit, pack_documents
from wordtide.llm.sentencepieces import PieceModel, piece_digests


def test_pieces_equal_the_library(vocabulary):
    random.seed(1)
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        proto = file.read()
    library, model = sentencepiece.SentencePieceProcessor(model_proto=proto), PieceModel(proto)
    signs = "ab  ▁éth e.ing日\n0123😀sS\x00"
    texts = ["", None, "   ", " " * 77 + "x" + " " * 40, "日本語テキスト" * 50, "aaaaaaa" * 30, "<s> </s><unk> <0x41>"]
    texts += ["".join(random.choice(signs) for _ in range(random.randint(1, 80))) for _ in range(5000)]
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text or "") for text in texts]
    assert model.decode(ids).to_pylist() == [library.decode(some) for some in ids.to_pylist()]
    broken = [[195, 259, 231], [231, 176]]  # bytes that are no UTF-8
    assert model.decode(pa.array(broken, pa.list_(pa.int32()))).to_pylist() == [library.decode(b) for b in broken]


def test_piece_digests(odd_docs, no_docs, vocabulary):
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter()
    for row in odd_docs.collect():
        ids = library.encode(row.text or "")
        want[row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))] += 1
    assert Counter(map(tuple, piece_digests(odd_docs, vocabulary("piece_bpe_32k.model")).collect())) == want
    assert piece_digests(no_docs, vocabulary("piece_bpe_32k.model")).count() == 0


@pytest.fixture(scope="module")
def pairs(vocabulary):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        spec = file.read()
    return Tokenizer.from_str(spec), PairModel(spec), spec


def test_token_ids_equal_the_library(pairs):
    random.seed(12)
    library, model, _ = pairs
    signs = "abcTHE  éth e.ing日\n0123😀sS\x00'İΣ\u0301\u030c\u0331\u00a0  HJ"
    texts = ["", None, "   ", "日本語テキスト" * 50, "a" * 9000, "=" * 3000, "J\u030c H\u0331 \u0130 ΟΔΟΣ ...…. &c",
             "x<|endoftext|>Y <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "it's We'RE don'T '' 's"]
    texts += ["".join(random.choice(signs) for _ in range(random.randint(1, 80))) for _ in range(4000)]
    texts += ["".join(map(chr, range(first, first + 256))) for first in [*range(0, 0xD800, 256), 0xFF00, 0x1F600]]
    offsets, ids = model.encode(pa.array(texts, pa.string()))
    rows = np.split(ids, offsets[1:-1])
    assert [row.tolist() for row in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
    assert model.decode(lists).to_pylist() == [library.decode(row.tolist(), skip_special_tokens=False) for row in rows]


def test_words_kept_from_earlier_batches_change_nothing(pairs, monkeypatch):
    random.seed(13)
    library, _, spec = pairs
    monkeypatch.setattr("wordtide.llm.bytepairs.KEPT_BYTES", 4000)
    model = PairModel(spec)
    for _ in range(12):
        texts = [" ".join(random.choice("abcdefgh") * random.randint(1, 30) for _ in range(40)) for _ in range(9)]
        offsets, ids = model.encode(pa.array(texts))
        assert ids.tolist() == [i for t in texts for i in library.encode(t, add_special_tokens=False).ids]
        assert offsets[-1] == len(ids)


def test_other_tokenizers_are_refused(vocabulary):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        PairModel(file.read())


def test_token_digests(spark, pairs, odd_docs, no_docs, vocabulary):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = Counter()
    for row in odd_docs.collect():
        ids = pairs[0].encode(row.text or "", add_special_tokens=False).ids
        decoded = pairs[0].decode(ids, skip_special_tokens=False)
        want[row.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded)] += 1
    file = vocabulary("word_bpe_49k.json")
    assert Counter(map(tuple, token_digests(odd_docs, file).collect())) == want
    assert token_digests(no_docs, file).count() == 0
    clashing = spark.createDataFrame([("sea", [7], "x")], "text string, token_ids array<int>, decoded string")
    assert decode_tokens(encode_tokens(clashing, file), file).first().decoded == "sea</w>"


def test_first_fit_takes_the_first_bin_with_room():
    random.seed(2)
    lengths = sorted((random.randint(1, 100) for _ in range(500)), reverse=True)
    room, want = [], []
    for length in lengths:
        place = next((i for i, left in enumerate(room) if left >= length), len(room))
        room += [100] if place == len(room) else []
        want.append((place, 100 - room[place]))
        room[place] -= length
    assert list(zip(*first_fit(lengths, 100))) == want
    assert first_fit([], 100) == ([], [])


def test_every_id_lies_in_one_sequence(odd_docs, no_docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = pack_documents(odd_docs, vocabulary("word_bpe_49k.json")).collect()
    want = Counter()
    for row in odd_docs.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        for start in range(0, len(ids), 2048):
            part = ids[start:start + 2048]
            want[row.doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == want
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_documents(no_docs, vocabulary("word_bpe_49k.json")).count() == 0
