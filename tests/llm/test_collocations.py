"""Phrase collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from wordtide.llm.collocations import QuotientFilter, merged, permute, phrase_collocations, restore, split_phrases


def plain(rows, least=30, top=2000):
    """The same table from (text, lang) rows by counting every phrase."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = Counter()
        for longer, a in candidates.items():
            for n in range(2, len(longer)):
                for i in range(len(longer) - n + 1):
                    part = longer[i:i + n]
                    held[part] = max(held[part], a)
        scored = []
        for p, a in candidates.items():
            if 100 * held[p] < 80 * a:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr("wordtide.llm.collocations.RANGE_TOKENS", 9000)
    random.seed(21)
    words = ["The", "sea", "was", "calm", "über", "no:on", "ships", "lay", "\x1c", "日本", "at", "anchor.", "still,"]
    fixed = ["in the long run", "by and large", "sea was calm and still", "The end.\nof all"]
    some = lambda n: random.choice(" \t") .join(random.choice(words if random.random() < 0.9 else fixed) for _ in range(n))
    rows = [(some(random.randint(0, 200)), random.choice(["en", "en", "de", None, "und"])) for _ in range(300)]
    rows += [("the the the the the " * 400, "en")] * 3 + [(None, "en"), ("", None), (" .,", "fr")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, words int").repartition(5)
    for table, want in [(docs, plain(rows)), (odd_docs, plain([(r.text, r.lang) for r in odd_docs.collect()]))]:
        got = sorted(map(tuple, phrase_collocations(table).collect()))
        assert len(want) > 100 and got == want
    assert {r["rank"] for r in phrase_collocations(docs, top=3).collect()} == {1, 2, 3}
    assert phrase_collocations(no_docs).collect() == []


def test_filters_keep_every_key_and_count():
    numbers = np.random.default_rng(2)
    for size in (0, 1, 300, 5000, 1_100_000):
        lists = [np.unique(permute(numbers.integers(0, 2 * size + 1, size).astype(np.uint64))) for _ in range(2)]
        counts = [numbers.integers(1, 400, len(keys)) for keys in lists]
        filters = [QuotientFilter.unpacked(QuotientFilter.of(k, c).packed()) for k, c in zip(lists, counts)]
        assert all((f.keys() == k).all() and (f.counts == c).all() for f, k, c in zip(filters, lists, counts))
        keys, totals, place = merged(filters)
        want = Counter()
        for k, c in zip(lists, counts):
            want.update(dict(zip(k.tolist(), c.tolist())))
        assert dict(zip(keys.tolist(), totals.tolist())) == want and (keys[place] == np.concatenate(lists)).all()
    keys = numbers.integers(0, 2**63, 1000).astype(np.uint64)
    assert (restore(permute(keys)) == keys).all()


def test_pieces_end_at_marks_and_texts():
    codes, starts, words = split_phrases(pa.array(["A b.c", None, "", " ; ", "b\tB"]))
    assert codes.tolist() == [0, 1, 2, 0, 3, 0, 2, 2] and starts.tolist() == [0, 5, 5, 5, 5, 8]
    assert words.to_pylist() == ["a", "b", "c"]
