"""Splitting batches of texts into words, as flat arrays over a dictionary.

Natural text repeats its words, so operators that treat each word alike work on the
distinct words of a batch and spread the results to all occurrences by their codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of several texts: text i has codes[offsets[i]:offsets[i + 1]]."""

    offsets: np.ndarray
    codes: np.ndarray
    dictionary: pa.StringArray


def by_size(batches: Iterator[pa.RecordBatch], column: str,
            limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``limit`` bytes, or one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy())
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of all texts; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return offsets - offsets[0], data


def strings(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """An Arrow array over bytes that lie one after another."""
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def split_words(texts: pa.Array, lower: bool = True, kinds: np.ndarray | None = None) -> Words:
    """Words between runs of ASCII white space (U+0020, U+0009 to U+000D), A-Z lowered if asked.

    With ``kinds``, a number for each of the 256 bytes, words are also cut between bytes of kinds 1 and 2.
    """
    offsets, data = text_bytes(texts)
    inside = ~SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    if kinds is not None:
        kind = kinds[data]
        opens[1:] |= kind[1:] + kind[:-1] == 3
    starts = offsets[:-1][np.diff(offsets) > 0]
    opens[starts] = inside[starts]
    kept = data[inside]
    if lower:
        kept = LOWER[kept]
    at = np.flatnonzero(opens)
    coded = strings(np.append(np.flatnonzero(opens[inside]), len(kept)), kept).dictionary_encode()
    return Words(np.searchsorted(at, offsets), coded.indices.to_numpy(), coded.dictionary)


def spread(offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the items of each code lie, code by code, and the offsets of the result.

    ``offsets`` delimits the items of each dictionary entry; indexing the items with the
    first array lists them for every occurrence in ``codes``.
    """
    sizes = np.diff(offsets)[codes]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return np.repeat(offsets[:-1][codes] - ends[:-1], sizes) + np.arange(ends[-1]), ends
