"""Packing tokenised documents into training sequences of equal length.

Each document is tokenised and ended by one id, then cut where a sequence would
overflow: whole sequences first, then a remainder. Remainders are packed by first-fit
decreasing. A tournament tree over the room left in each bin finds the first bin that
still fits a piece. Documents are dealt at random to groups of bounded size, and each
group is packed by itself, so no task sees more than its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wordtide.llm.bytepairs import pair_model, read_tokenizer
from wordtide.llm.words import BATCH_BYTES, by_size

def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its columns but ``text``, and start, length, doc_tokens, ids.

    ``ids`` holds the piece's ids as little-endian unsigned 32-bit numbers. The tokenizer
    must be one that ``bytepairs`` can read. A null or empty text
    is the end id alone. ``docs`` columns named like the new ones are replaced.
    """
    spec = read_tokenizer(tokenizer_file)
    added = [StructField(name, LongType()) for name in ("start", "length", "doc_tokens")]
    added.append(StructField("ids", BinaryType()))
    names = {"text", *(field.name for field in added)}
    kept = [field.name for field in docs.schema.fields if field.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 2 * BATCH_BYTES):
            ends, ids = pair_model(spec).encode(batch["text"])
            tokens = np.diff(ends) + 1
            ids = np.insert(ids.astype(np.uint32), ends[1:], np.uint32(end_id))
            begin = np.concatenate([[0], np.cumsum(tokens)[:-1]])
            cuts = -(-tokens // sequence_length)
            row = np.repeat(np.arange(len(tokens)), cuts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * sequence_length
            length = np.minimum(tokens[row] - start, sequence_length)
            offsets = pa.py_buffer((np.append(begin[row] + start, len(ids)) * 4).astype(np.int32))
            columns = [batch[name].take(pa.array(row)) for name in kept]
            columns += [pa.array(x, pa.int64()) for x in (start, length, tokens[row])]
            columns.append(pa.Array.from_buffers(pa.binary(), len(row), [None, offsets, pa.py_buffer(ids)]))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *(field.name for field in added)])

    return docs.mapInArrow(run, StructType([f for f in docs.schema.fields if f.name in kept] + added))


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """For lengths in falling order: the first bin with space for each, and the offset there."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(room - tree[node])
        tree[node] -= length
        while node > 1:
            node //= 2
            larger = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == larger:
                break
            tree[node] = larger
    return bins, offsets


def pack(pieces: DataFrame, groups: int, sequence_length: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to pieces with a length of at most ``sequence_length``.

    ``groups`` should grow with the number of pieces. Sequence ids are unique, not
    consecutive: the group's number times 2^32, plus the bin's number in the group. Equal
    pieces are dealt to different groups only if another column tells them apart.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = [f for f in pieces.schema.fields]
    schema = StructType(columns + [StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="_group").sort_values(["length", "_order"], ascending=[False, True])
        bins, offsets = first_fit(group["length"].tolist(), sequence_length)
        return group.drop(columns="_order").assign(sequence_id=np.array(bins, np.int64) + (int(key[0]) << 32),
                                                   offset=np.array(offsets, np.int64))

    order = F.xxhash64(*[F.col(f.name) for f in columns])
    dealt = pieces.withColumn("_order", order).withColumn("_group", F.pmod("_order", F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run, schema)


def group_count(docs: DataFrame, group_documents: int = 4096) -> int:
    """How many groups give about ``group_documents`` documents each."""
    return -(-docs.count() // group_documents) or 1


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """Documents (doc_id, text) as pieces of packed sequences, with a checksum of each piece's ids."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file, sequence_length, end_id)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(pieces, group_count(docs), sequence_length)
