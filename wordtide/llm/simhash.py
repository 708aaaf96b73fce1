"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints that differ in few bits are found through how many bits they have set in
each two-bit segment. The Manhattan distance between these counts is never more than the
number of differing bits. So two fingerprints within three bits agree on the counts of at
least three of six blocks of segments. A grid with one cell for each value of three blocks
brings them together, the counts' distance sorts out most of the rest, and the fingerprints
themselves decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wordtide.llm.columns import restored, set_aside
from wordtide.llm.words import LOWER, SPACE, by_size, text_bytes
from wordtide.operators.graph import connected_components
from wordtide.operators.materialize import written

#: For each byte value, its bits in eight separate bytes.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
_BLOCK = 255  # so many bits can be summed in a byte


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """The 64-bit fingerprint of each text, as signed numbers.

    A bit is set if it is in more than half of the XXH64 hashes (seed 42) of the text's
    shingles: ``shingle`` words in a row, A-Z lowered, joined by spaces. A shorter text is
    one shingle, a text without words has fingerprint 0.
    """
    offsets, data = text_bytes(texts)
    inside = ~SPACE[data]
    before = np.concatenate([[False], inside[:-1]])
    heads = offsets[:-1][np.diff(offsets) > 0]
    before[heads] = False
    after = np.flatnonzero(inside & ~before)
    kept = inside | before  # each word and one space
    at = np.concatenate([[0], np.cumsum(kept)])
    words = np.searchsorted(after, offsets)
    starts = at[after]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets[1:]] = True
    closes = np.flatnonzero(inside & (cut[1:] | ~np.concatenate([inside[1:], [False]])))
    ends = at[closes + 1]
    clean = np.where(inside, LOWER[data], np.uint8(32))[kept].tobytes()
    sizes = np.diff(words)
    shingles = np.where(sizes > 0, np.maximum(sizes - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(sizes)), shingles)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words[doc]
    last = np.minimum(first + shingle, words[doc + 1]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(clean[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, len(doc))
    out = np.zeros(len(sizes), np.int64)
    full = np.flatnonzero(shingles)
    if not len(full):
        return out
    # Bits are summed in byte lanes over at most 255 hashes, then over a text's blocks.
    blocks = -(-shingles[full] // _BLOCK)
    owner = np.repeat(np.arange(len(full)), blocks)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begin = (np.cumsum(shingles) - shingles)[full][owner] + inner * _BLOCK
    lanes = np.add.reduceat(_LANES[hashes.view(np.uint8).reshape(-1, 8)], begin, axis=0)
    counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 64), np.cumsum(blocks) - blocks, axis=0, dtype=np.int64)
    out[full] = np.packbits(2 * counts > shingles[full][:, None], axis=1, bitorder="little").view(np.int64)[:, 0]
    return out


def with_fingerprint(docs: DataFrame, shingle: int = 3, name: str = "fingerprint") -> DataFrame:
    """Replaces the text of each row by its fingerprint."""
    kept = [f for f in docs.schema.fields if f.name not in ("text", name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            columns = [batch[f.name] for f in kept] + [pa.array(fingerprints(batch["text"], shingle))]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), name])

    return docs.mapInArrow(run, StructType(kept + [StructField(name, LongType())]))


def segment_counts(fingerprint: Column) -> Column:
    """Bits set in each two-bit segment, written as 00, 01 or 11.

    Written so, the number of differing bits of two values is the Manhattan distance of
    their counts.
    """
    low = F.lit(0x5555555555555555)
    odd, even = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(low), fingerprint.bitwiseAND(low)
    return odd.bitwiseOR(even).bitwiseOR(F.shiftleft(odd.bitwiseAND(even), 1))


def _block_masks(distance: int) -> list[int]:
    """Masks of every choice of ``distance`` blocks out of twice as many, as signed numbers."""
    edges = np.linspace(0, 32, 2 * distance + 1).round().astype(int)
    blocks = [sum(3 << (2 * i) for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (src, dst) that join all fingerprints within ``distance`` bits into their components.

    ``prints`` has distinct fingerprints and ``n``, how many rows have each. In every cell
    the commonest fingerprint is the anchor. Fingerprints close to it are linked to it, and
    only the others are compared with the whole cell. So a large group of near copies does
    not turn into all its pairs.
    """
    masks = F.array(*[F.lit(mask) for mask in _block_masks(distance)])
    cells = prints.select("fingerprint", "n", segment_counts(F.col("fingerprint")).alias("counts"),
                          F.posexplode(masks).alias("grid", "mask"))
    cells = cells.withColumn("cell", F.col("counts").bitwiseAND(F.col("mask"))).drop("mask")
    anchors = (cells.groupBy("grid", "cell")
               .agg(F.count(F.lit(1)).alias("size"), F.max(F.struct("n", "fingerprint")).alias("top"))
               .where("size > 1").select("grid", "cell", F.col("top.fingerprint").alias("anchor")))
    full = written(cells.drop("n").join(anchors, ["grid", "cell"])
                   .withColumn("near", _bits("fingerprint", "anchor") <= distance))
    stars = full.where("near and fingerprint != anchor").select(F.col("fingerprint").alias("src"),
                                                                F.col("anchor").alias("dst"))
    others = full.where("not near").select("grid", "cell", F.col("fingerprint").alias("src"),
                                           F.col("counts").alias("src_counts"))
    cell = full.select("grid", "cell", F.col("fingerprint").alias("dst"), F.col("counts").alias("dst_counts"), "near")
    close = ((others["grid"] == cell["grid"]) & (others["cell"] == cell["cell"])
             & (cell["near"] | (F.col("src") < F.col("dst")))
             & (_bits("src_counts", "dst_counts") <= distance) & (_bits("src", "dst") <= distance))
    return stars.union(others.join(cell, close).select("src", "dst")).distinct()


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Per row: doc_id, _row (a hash of id and text), fingerprint, component and component_id."""
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    marked = written(with_fingerprint(rows, shingle))
    prints = marked.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("lowest"))
    links = written(link_fingerprints(prints, distance))
    ends = links.select(F.explode(F.array("src", "dst")).alias("v"))
    linked = written(connected_components(ends, links).select(F.col("v").alias("fingerprint"), "component"))
    grouped = (prints.join(linked, "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return marked.join(grouped.select("fingerprint", "component").join(lowest, "component"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    component_id is the smallest doc_id that links reach, null if none there has an id.
    Null texts count as empty, and empty texts are linked like others.
    """
    return _grouped(docs, shingle, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id."""
    chosen = (_grouped(docs, shingle, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("component").agg(F.min("_row").alias("_row")).select("_row"))
    rows = set_aside(docs, "doc_id", "text").withColumn("_row", F.xxhash64("doc_id", "text")).join(chosen, "_row", "left_semi")
    return restored(rows.dropDuplicates(["_row"]), docs, "doc_id", "text")
