"""Finding licence notices in texts by the Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words without punctuation. A passage can
only match a template if it shares most of its bigrams, so it has one of any few of them.
Looking for each template's rarest bigrams leaves few places. There, the size that a match
can have bounds the search for the stretch of words that fits best. A stretch gains by each
bigram only as often as the template has it, so it ends where another copy starts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from wordtide.llm.license_texts import TEMPLATES
from wordtide.llm.words import by_size, split_words

EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def normalised(word: str) -> str:
    """A lower-case word without the marks around it."""
    return EDGES.sub("", word.lower())


def dice(a: set, b: set) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


class Templates:
    """Bigrams of all templates, and those whose absence rules a template out."""

    def __init__(self, texts: Mapping[str, Sequence[str]], least: float):
        self.least = least
        words = [(name, [w for w in map(normalised, text.split()) if w]) for name, some in texts.items() for text in some]
        self.ids = {w: i for i, w in enumerate(sorted({w for _, some in words for w in some}))}
        self.names = [name for name, _ in words]
        coded = [[self.ids[w] for w in some] for _, some in words]
        self.counts = [Counter(a * len(self.ids) + b for a, b in zip(some, some[1:])) for some in coded]
        self.bigrams = [set(some) for some in self.counts]
        uses = {b: sum(b in some for some in self.bigrams) for some in self.bigrams for b in some}
        length = {i: len(w) for w, i in self.ids.items()}
        self.anchors = np.zeros(len(self.ids) ** 2, bool)
        self.by_anchor: dict[int, list[int]] = {}
        for t, some in enumerate(self.bigrams):
            needed = ceil(least * len(some) / (2 - least) - 1e-9)
            rare = sorted(some, key=lambda b: (uses[b], -min(length[b // len(self.ids)], length[b % len(self.ids)]), b))
            for b in rare[:len(some) - needed + 1]:
                self.anchors[b] = True
                self.by_anchor.setdefault(b, []).append(t)

    def matches(self, words: np.ndarray, pairs: np.ndarray) -> list[tuple[float, int, int, int]]:
        """(dice, template, first word, end) of the best passages of one text that do not overlap.

        Of templates that fit the same words, the one counts that explains most of them; what it
        lacks there weighs half. So a licence wins over a shorter one whose text it contains.
        """
        found = []
        for t, places in self._places(pairs).items():
            size = len(self.bigrams[t])
            for first, end, shared, score in self._stretches(words, pairs, t, places):
                found.append((3 * shared - size, score, t, first, end + 1))
        found.sort(key=lambda m: (-m[0], -m[1], m[3] - m[4], m[2]))
        kept: list[tuple[float, int, int, int]] = []
        for _, *match in found:
            if all(match[3] <= k[2] or match[2] >= k[3] for k in kept):
                kept.append(tuple(match))
        return sorted(kept, key=lambda m: m[2])

    def _stretches(self, words: np.ndarray, pairs: np.ndarray, t: int,
                   places: list[int]) -> Iterator[tuple[int, int, int, float]]:
        """(first bigram, end, shared bigrams, dice) of what matches template ``t`` around its rare bigrams."""
        some = {divmod(b, len(self.ids)) for b in self.bigrams[t]}
        reach = floor(len(some) * (2 - self.least) / self.least) + 1
        areas = [(0, len(pairs), places)]
        while areas:
            low, high, places = areas.pop()
            for i, place in enumerate(places):
                start = max(low, place - reach)
                first, end = self._best(pairs[start:min(high, place + reach)].tolist(), t)
                first, end = first + start, end + start
                here = set(zip(words[first:end].tolist(), words[first + 1:end + 1].tolist()))
                score = dice(here, some)
                if score >= self.least:
                    yield first, end, len(here & some), score
                    # The best copy may not be the first one within reach.
                    areas += [(low, first, [p for p in places[i:] if p < first]), (end, high, [p for p in places[i:] if p >= end])]
                    break

    def _places(self, pairs: np.ndarray) -> dict[int, list[int]]:
        places: dict[int, list[int]] = {}
        for place in np.flatnonzero((pairs >= 0) & self.anchors[pairs]).tolist():
            for t in self.by_anchor[int(pairs[place])]:
                places.setdefault(t, []).append(place)
        return places

    def _best(self, pairs: list[int], t: int) -> tuple[int, int]:
        """The stretch with the largest 2 * shared - least * size, which fits a match best."""
        counts = self.counts[t]
        if len(self.bigrams[t].intersection(pairs)) * (2 - self.least) < self.least * len(counts) - 1e-9:
            return 0, 0
        best, span = 0.0, (0, 0)
        totals = np.zeros(len(pairs))  # of the stretches from each start to the present bigram
        seen: dict[int, list[int]] = defaultdict(list)
        for i, pair in enumerate(pairs):
            often = counts.get(pair, 0)
            if not often:
                totals[:i + 1] -= self.least
                continue
            before = seen[pair]
            totals[before[-1] + 1 if before else 0:i + 1] += 2 - self.least
            if len(before) >= often:  # from these starts on, the template's own number is used up
                totals[:before[-often] + 1] -= self.least
            before.append(i)
            top = int(totals[:i + 1].argmax())
            if totals[top] > best + 1e-9:
                best, span = totals[top], (top, i + 1)
        return span


@lru_cache(maxsize=4)
def _templates(texts: tuple, least: float) -> Templates:
    return Templates(dict(texts), least)


def find_licenses(docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """One row per licence notice: doc_id, license, dice, first_word and passage.

    A notice is a stretch of words whose bigrams have a Dice coefficient of at least
    ``least`` with a template's; of notices that overlap the best one counts. first_word
    counts the words of the text from 0. Null and empty texts have none, rows without id
    keep their null. Repeated rows give repeated notices.
    """
    texts = tuple((name, tuple(some)) for name, some in templates.items())
    fields = [docs.schema["doc_id"], StructField("license", StringType()), StructField("dice", DoubleType()),
              StructField("first_word", LongType()), StructField("passage", StringType())]
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _templates(texts, least)
        for batch in by_size(batches, "text"):
            split = split_words(batch["text"])
            plain = [normalised(word) for word in split.dictionary.to_pylist()]
            # Words of no template are told apart by codes below -1; bare marks (-1) are left out.
            ids = np.array([known.ids.get(w, -2 - i) if w else -1 for i, w in enumerate(plain)], np.int64)[split.codes] \
                if plain else np.empty(0, np.int64)
            at = np.flatnonzero(ids != -1)
            ids = ids[at]
            offsets = np.searchsorted(at, split.offsets)
            pairs = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(known.ids) + ids[1:], -1)
            hits = np.flatnonzero((pairs >= 0) & known.anchors[pairs])
            rows: list[list] = [[] for _ in fields]
            for doc in np.unique(np.searchsorted(offsets, hits, "right") - 1).tolist():
                start, end = offsets[doc], offsets[doc + 1]
                for score, t, first, last in known.matches(ids[start:end], pairs[start:end - 1]):
                    places = at[start + first:start + last]
                    passage = split.dictionary.take(pa.array(split.codes[places])).to_pylist()
                    values = (batch["doc_id"][doc].as_py(), known.names[t], score,
                              int(places[0] - split.offsets[doc]), " ".join(passage))
                    for column, value in zip(rows, values):
                        column.append(value)
            types = [batch.schema.field("doc_id").type, pa.string(), pa.float64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, types)], names)

    return docs.select("doc_id", "text").mapInArrow(run, StructType(fields))
