"""Document operators against plain Python on small, made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from wordtide.llm import identifiers, language_model, licenses, line_chunks, quality, simhash

WORD = r"[^\x20\x09-\x0D]+"


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_quality_learns_from_labels(spark, odd_docs, no_docs):
    random.seed(3)
    good = [" ".join(random.choice(["river", "stone", "light", "walks", "over"]) for _ in range(60)) for _ in range(150)]
    bad = [" ".join(random.choice(["BUY!!", "WIN$$", "now***"]) for _ in range(60)) for _ in range(100)]
    bad += [(random.choice(["river ", "stone "]) * 80) for _ in range(50)]  # endless repetition
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 150).cast("int").alias("quality"))
    rows = quality.held_out_scores(docs, labels).where("held_out").collect()
    assert len(rows) > 60 and sum(r.predicted == (r.doc_id < 150) for r in rows) / len(rows) > 0.95
    scored = quality.held_out_scores(odd_docs, labels).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.held_out_scores(no_docs, labels).count() == 0
    assert {r.score for r in quality.held_out_scores(docs, labels.limit(0)).collect()} == {0.5}


def fingerprint(text):
    words = words_of(text)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum((h >> b) & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    want = Counter((r.doc_id, f"{fingerprint(r.text):016x}") for r in odd_docs.collect())
    assert Counter((r.doc_id, r.fingerprint) for r in got) == want
    assert {r.component_id for r in got if r.doc_id in (0, 1, 2)} == {0}  # without words
    assert {r.component_id for r in got if r.doc_id in (10, 100)} == {10}
    kept = simhash.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len({r.component_id for r in got})
    assert simhash.near_duplicates(no_docs).count() == simhash.one_of_each(no_docs).count() == 0


def test_all_close_fingerprints_are_joined(spark):
    random.seed(6)
    values = [random.getrandbits(64) for _ in range(60)]
    for value in values[:20]:  # a dense group around each
        for _ in range(30):
            value ^= 1 << random.randrange(64) | 1 << random.randrange(64) | 1 << random.randrange(64)
            values.append(value)
    values = np.unique(np.array(values, np.uint64))
    parent = list(range(len(values)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    def groups(pairs):
        parent[:] = range(len(values))
        for a, b in pairs:
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        return [root(i) for i in range(len(values))]

    want = groups((i, j) for i in range(len(values)) for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3))
    prints = spark.createDataFrame([(int(v), 1) for v in values.view(np.int64)], "fingerprint long, n long")
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    links = [(place[r.src], place[r.dst]) for r in simhash.link_fingerprints(prints).collect()]
    assert all(int(np.bitwise_count(values[a] ^ values[b])) <= 3 for a, b in links)
    assert groups(links) == want


def test_repeated_passages_go(spark, odd_docs, no_docs):
    random.seed(5)
    line = lambda n: " ".join(str(random.random())[2:8] for _ in range(n))
    passage = [line(18) for _ in range(12)] + [line(60)]
    texts = ["\n".join([line(9) for _ in range(3)] + passage + [line(9) for _ in range(i)]) for i in range(6)]
    clean = ["\n".join(line(9) for _ in range(8)) for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    got = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert got[0].text == texts[0] and [got[i].text for i in range(6, 12)] == clean
    for i in range(1, 6):
        left = got[i].text.split("\n")
        assert sum(l in left for l in passage) <= 6 and passage[-1] not in left
        assert [l for l in texts[i].split("\n") if l in left] == left and texts[i].split("\n")[0] == left[0]
    rows = line_chunks.drop_repeated_chunks(odd_docs).collect()
    assert len(rows) == odd_docs.count() and {r.text for r in rows if r.doc_id == 0} == {None}
    assert line_chunks.drop_repeated_chunks(no_docs).count() == 0


def test_short_passages_go_and_repeated_lines_stay(spark):
    random.seed(9)
    line = lambda n: " ".join(str(random.random())[2:8] for _ in range(n))
    around = lambda lines: "\n".join([line(12) for _ in range(4)] + lines + [line(12) for _ in range(4)])
    passages = [[line(15) for _ in range(6)] for _ in range(60)]
    common = line(30)
    texts = [around(p) for p in passages] + [around(p) for p in passages] + [around([common]) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_chunks.drop_repeated_chunks(docs).orderBy("doc_id").collect()]
    assert got[:60] == texts[:60] and got[120:] == texts[120:]
    gone = [sum(l not in text.split("\n") for l in p) >= 4 for p, text in zip(passages, got[60:120])]
    assert sum(gone) > 50


def test_passages_inside_lines_go(spark):
    random.seed(11)
    words = lambda n: " ".join(str(random.random())[2:8] for _ in range(n))
    passage = f"{words(9)}. {words(20)}. {words(18)}.\n{words(9)}"  # its ends are parts of sentences
    short = f"{words(9)}. {words(20)}. {words(9)}"
    around = [(f"{words(12)}. {words(5)} ", f" {words(6)}. {words(12)}.") for _ in range(4)]
    texts = [passage.join(around[0]), passage.join(around[1]), short.join(around[2]), short.join(around[3])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in line_chunks.drop_repeated_chunks(docs).orderBy("doc_id").collect()]
    assert got == [texts[0], around[1][0] + around[1][1].lstrip(), *texts[2:]]


def test_only_passages_of_one_document_go(spark):
    random.seed(31)
    words = lambda n: " ".join(str(random.random())[2:8] for _ in range(n))
    one, two = f"{words(30)}. ", f"{words(30)}. "
    texts = [f"{words(20)}. {one}{words(20)}.", f"{words(20)}. {two}{words(20)}.", f"{words(9)}. {one}{two}{words(9)}.",
             f"{words(9)}. {two}{one}{words(9)}.", f"{words(9)}. {one}{two}{words(9)}."]
    docs = spark.createDataFrame([(f"a-{i}", text, 7, "x") for i, text in enumerate(texts)],
                                 "doc_id string, text string, _row int, `hash` string")
    got = line_chunks.drop_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [r.text for r in got][:4] == texts[:4] and {(r._row, r.hash) for r in got} == {(7, "x")}
    # Both stand side by side in document 2, but their first occurrences are elsewhere.
    assert got[4].text in (texts[4], texts[4].replace(one + two, ""))


def test_removed_passages_equal_a_search_of_all_windows(spark):
    random.seed(32)
    words = lambda n: [str(random.random())[2:14] + random.choice(["", "", "", "", "", ".", ".\n", "\n"]) for _ in range(n)]
    passages = [" ".join(words(random.randint(20, 150))) for _ in range(12)]
    texts = [" ".join(part for passage in random.sample(passages, 4) for part in (" ".join(words(random.randint(5, 30))), passage))
             for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen, want, gone = set(), 0, 0
    for text, row in zip(texts, line_chunks.drop_repeated_chunks(docs).orderBy("doc_id").collect()):
        split, left = text.split(), set(row.text.split())  # no word is twice in one text
        windows = [tuple(split[i:i + 50]) for i in range(len(split) - 49)]
        repeated = {word for window in windows if window in seen for word in window}
        assert {word for word in split if word not in left} <= repeated
        assert [word for word in split if word in left] == row.text.split()
        want, gone = want + len(repeated), gone + len(split) - len(left)
        seen.update(windows)
    assert 5000 < want and gone > 0.95 * want, gone / want


def test_identifiers_by_form_and_by_context(spark, odd_docs, no_docs):
    # Made-up names and numbers.
    texts = [f"Order {'abcdefgh'[i]} customer phone +1 (555) 010-20{i:02d} thanks" for i in range(8)]
    texts += ["Order z customer phone 555-010-3344 thanks", "Build number 20240110 passed",
              "mail a.b@c.example.org or 10.0.0.300, 10.0.0.3; card 4111 1111 1111 1111"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in identifiers.identifier_report(docs).collect()}
    assert (rows[8].n_phone, rows[8].spans) == (0, "phone:23:35") and rows[9].spans == ""
    assert rows[10].spans == "email:5:22,ip:38:46,card:53:72"
    assert rows[10].base_sha256 == hashlib.sha256(rows[10].spans.encode()).hexdigest()
    masked = {r.doc_id: r.text for r in identifiers.mask_identifiers(docs).collect()}
    assert masked[10] == "mail <email> or 10.0.0.300, <ip>; card <card>" and masked[9] == texts[9]
    assert identifiers.mask_identifiers(odd_docs).columns == odd_docs.columns
    assert identifiers.identifier_report(odd_docs).count() == odd_docs.count()
    assert identifiers.identifier_report(no_docs).count() == 0


def test_other_columns_stay_whatever_their_names(spark):
    # The text's address is made up.
    docs = spark.createDataFrame([(1, "mail a.b@example.org", 7, "b", [1], "r"), (2, "", None, None, None, None)],
                                 "doc_id long, text string, _row int, base string, spans array<int>, `_owner` string")
    for stage in (identifiers.mask_identifiers, simhash.one_of_each, line_chunks.drop_repeated_chunks):
        rows = stage(docs).orderBy("doc_id").collect()
        assert [tuple(r)[2:6] for r in rows] == [(7, "b", [1], "r"), (None,) * 4] and rows[0].__fields__[:6] == docs.columns


def test_identifiers_of_several_tokens_and_local_addresses(spark):
    # Made-up names and numbers.
    names = "abcdefghijklmnopqrst"
    texts = [f"Order {c} customer phone +1 (555) 010-20{i:02d} thanks" for i, c in enumerate(names)]
    texts += [f"Order {c} please write to {c}.doe@example.org today" for c in names]
    numbers = ["555 010 3344", "(555) 010-3345", "555.010.3346", "555 0103347"]
    texts += [f"Order z customer phone {number} thanks" for number in numbers]
    texts += ["Order z please write to jane.doe@intranet today", "Scores of 555 010 3344 points", "see you @ noon"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in identifiers.mask_identifiers(docs).orderBy("doc_id").collect()]
    assert masked[40:44] == ["Order z customer phone <phone> thanks"] * 4
    assert masked[44] == "Order z please write to <email> today" and masked[45:] == texts[45:]
    spans = [r.spans for r in identifiers.identifier_report(docs).orderBy("doc_id").collect()]
    assert spans[40:44] == [f"phone:23:{23 + len(number)}" for number in numbers]


def test_license_notices(spark, odd_docs, no_docs):
    body = licenses.TEMPLATES["MIT"][2].replace("free of charge", "free of any charge").upper()
    texts = [f"Some code of the\nfirst kind\n{body}\nand more text", "Released under the MIT License.",
             "licensed under the GNU General Public License, version 3", "of the sea and the license to sail", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in rows] == [(0, "MIT"), (1, "MIT"), (2, "GPL-3.0")]
    assert rows[0].first_word == 6 and rows[1].dice == 1 and all(r.dice >= 0.8 for r in rows)
    assert licenses.find_licenses(odd_docs).count() == licenses.find_licenses(no_docs).count() == 0


def test_license_variants_are_told_apart(spark):
    bsd = licenses.TEMPLATES["BSD-3-Clause"][2]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License.": "GPL",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International": "CC-BY-ND-4.0",
        "Creative Commons Attribution 4.0 International": "CC-BY-4.0",
        "Creative Commons Attribution 3.0 Unported": "CC-BY-3.0",
        bsd.replace("the copyright holder nor", "Example Works Ltd. nor"): "BSD-3-Clause",
        licenses.TEMPLATES["BSD-2-Clause"][2]: "BSD-2-Clause",
    }
    texts |= {text: name for name, some in licenses.TEMPLATES.items() for text in some}
    docs = spark.createDataFrame([(name, text) for text, name in texts.items()], "doc_id string, text string")
    rows = licenses.find_licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == sorted((name, name) for name in texts.values())


def test_rights_notices_are_no_license_and_short_forms_are(spark):
    """The texts are made up for the test, but for the licences' own words."""
    bsd = licenses.TEMPLATES["BSD-3-Clause"][2]
    gpl = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; version 2 of the License."""
    texts = {
        f"Copyright (c) 2020, A. Person. All rights reserved. {bsd}": ["BSD-3-Clause"],
        "the hotel manager said all rights reserved seats were gone": [],
        "All rights reserved.": [],
        gpl: ["GPL-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": ["GPL-2.0"],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        """GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.
        <https://fsf.org/> Everyone is permitted to copy and distribute verbatim copies of this license document, but
        changing it is not allowed.\n\n Preamble\n\n The GNU General Public License is a free, copyleft license for
        software and other kinds of works.""": ["GPL-3.0"],
        """Mozilla Public License Version 2.0\n==================================\n\n1. Definitions\n--------------\n\n
        1.1. "Contributor"\n    means each individual or legal entity that creates, contributes to\n    the creation of,
        or owns Covered Software.""": ["MPL-2.0"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert [[r.license for r in found if r.doc_id == i] for i in range(len(texts))] == list(texts.values())


def test_each_copy_of_a_license_counts(spark):
    mit, short = licenses.TEMPLATES["MIT"][2], "Released under the MIT License."
    worse = mit.replace("free of charge", "free of any charge")
    texts = [f"{worse} Copyright Example Works {mit} and {mit}", f"{mit} {mit}", " ".join([short] * 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.find_licenses(docs).orderBy("doc_id", "first_word").collect()
    size = len(mit.split())
    assert [(r.doc_id, r.license, r.first_word) for r in rows] == [
        (0, "MIT", 0), (0, "MIT", size + 4), (0, "MIT", 2 * size + 5), (1, "MIT", 0), (1, "MIT", size),
        *((2, "MIT", 5 * i) for i in range(4))]


def test_language_model(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("held_out", F.col("doc_id") % 5 == 0)
    rows = language_model.score_texts(docs).collect()
    tokens = [(r.doc_id, bool(r.held_out), [*words_of(r.text), None]) for r in docs.collect()]
    counts = Counter(w for _, held_out, some in tokens if not held_out for w in some)
    total = sum(counts.values())
    share = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    key = lambda values: tuple(-1 if v is None else v for v in values)
    want = sorted(key((i, h, len(some), sum(w in counts for w in some), total, round(sum(map(share, some)), 6)))
                  for i, h, some in tokens)
    assert sorted(key((*r[:5], round(r.base_score, 6))) for r in rows) == want
    assert all(r.score < 0 for r in rows)
    assert language_model.score_texts(no_docs.withColumn("held_out", F.lit(True))).count() == 0


def test_language_model_uses_context(spark):
    random.seed(8)
    chain = lambda: " ".join(f"w{(start + i) % 40}" for start in [random.randrange(40)] for i in range(50))
    docs = spark.createDataFrame([(i, chain(), i % 10 == 0) for i in range(200)], "doc_id long, text string, held_out boolean")
    scores = language_model.score_texts(docs).cache()
    assert language_model.perplexity(scores) < 2 < 20 < language_model.perplexity(scores, "base_score")
    scores.unpersist()


def test_language_model_prefers_words_of_many_contexts(spark):
    # Both words occur equally often, but one of them always after the same word.
    texts = [f"{'home' if i % 2 else f'place{i}'} {'bound' if i % 2 else 'free'} other" for i in range(200)]
    rows = [(i, text, False) for i, text in enumerate(texts)] + [(1000, "other bound", True), (1001, "other free", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    for tokens in (language_model.TASK_TOKENS, 60):  # in one task, and with contexts split over several
        score = {r.doc_id: r.score for r in language_model.score_texts(docs, tokens).where("held_out").collect()}
        assert score[1001] > score[1000] + 0.5


def test_large_groups_are_seated_without_an_array_for_each_table():
    class Counted:
        def __init__(self):
            self.random_, self.arrays = np.random.default_rng(5), 0

        def random(self, size=None):
            self.arrays += size is not None
            return self.random_.random(size)

    def one_by_one(customers, opening):
        tables = 1
        for n in range(1, customers):
            tables += random.random() * (n - 0.8 * tables + opening) < opening
        return tables

    random.seed(5)
    counted = Counted()
    tables = np.array([language_model.seat(np.array([1, 0, 3000]), np.full(3, 3.0), 0.8, counted) for _ in range(200)])
    assert (tables[:, :2] == [1, 0]).all() and counted.arrays <= 200 * 16
    want = np.mean([one_by_one(3000, 3.0) for _ in range(200)])
    assert abs(tables[:, 2].mean() / want - 1) < 0.05


def test_values_are_told_apart_whether_or_not_their_places_fit_beside_them():
    random.seed(7)
    for top in (0, 50, 1 << 40, (1 << 64) - 1):
        values = np.array([random.choice([0, top, top // 2, top // 3]) for _ in range(500)], np.uint64)
        different, place = language_model.distinct(values)
        assert different.tolist() == sorted(set(values.tolist())) and (different[place] == values).all()
