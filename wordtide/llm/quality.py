"""A text quality classifier: naive Bayes support vectors over character n-grams.

A text is the set of its hashed byte n-grams. Each n-gram is scaled by the log of how much
likelier it is in good than in bad texts. So are two features of the whole text that say how
many of its n-grams are new for its length, which tells endless repetition. A linear model is
fitted on the scaled indicators with the hinge loss, by dual coordinate descent. A logistic
curve, fitted on texts that the model has not seen, turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from wordtide.llm.words import by_size, text_bytes

FEATURES = 1 << 16
SIZES = (2, 3, 4)
_LEVELS = 16  # of repetition, for each of 32 lengths and for all of them
ALL_FEATURES = FEATURES + 33 * _LEVELS


class Model(NamedTuple):
    """A margin is bias plus the weights of the text's features, each times its strength."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def ngrams(data: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The distinct features of one text's bytes: n-grams, then two for its repetition.

    ``seen`` is scratch space of FEATURES numbers.
    """
    codes = data.astype(np.uint32)
    found, rolled = [], codes
    for size in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in SIZES:
            found.append((rolled * np.uint32(0x9E3779B1) + np.uint32(size)) >> np.uint32(16))
        if len(rolled) < 2:
            break
    features = np.concatenate(found) if found else np.empty(0, np.uint32)
    order = np.arange(len(features), dtype=np.uint32)
    seen[features] = order
    distinct = features[seen[features] == order]
    if not len(features):
        return distinct
    level = min(_LEVELS - 1, int(2 * np.log2(len(features) / len(distinct))))
    length = min(31, len(features).bit_length())
    return np.append(distinct, np.uint32(FEATURES) + np.array([level, (length + 1) * _LEVELS + level], np.uint32))


def strengths(features: np.ndarray) -> np.ndarray:
    """1 for features of the whole text; n-grams share 1 by the root of their number."""
    return np.where(features < FEATURES, 1 / max(1, len(features)) ** 0.5, 1.0)


def features_of(texts: pa.Array) -> Iterator[np.ndarray]:
    seen = np.zeros(FEATURES, np.uint32)
    offsets, data = text_bytes(texts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield ngrams(data[start:end], seen)


def hinge_fit(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float, epochs: int,
              seed: int = 7) -> np.ndarray:
    """Weights of a linear hinge-loss model by dual coordinate descent; the last one is the bias.

    Row i has the value scale[j] times its strength at each j of its indices, and 1 for the bias.
    """
    weights = np.zeros(len(scale) + 1)
    dual = np.zeros(len(rows))
    values = [scale[row] * strengths(row) for row in rows]
    norms = [float(value @ value) + 1 for value in values]
    signs = np.where(labels > 0, 1.0, -1.0)
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + weights[-1]) - 1
            new = min(max(dual[i] - gradient / norms[i], 0.0), cost)
            step = (new - dual[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                weights[-1] += step
                largest = max(largest, abs(step))
                dual[i] = new
        if largest < 1e-4 * cost:
            break
    return weights


def _logistic(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the probability curve, by Newton's method on smoothed targets."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.stack([margins, np.ones(len(margins))], 1)
    curve = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * (curve - [1, 0])
        curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000,
        cost: float = 1.0, epochs: int = 20) -> Model:
    """Fit on at most ``per_class`` labelled texts of each class (label 1: good, 0: bad).

    ``docs`` has doc_id and text, ``labels`` has doc_id and the label. The sample is the ids
    with the smallest hashes, so it is the same on every run. A text reaches the driver as
    a bit for each feature, 8 KB whatever its length. Rows without id or label
    are left out. Without texts of both classes, every text scores 0.5.
    """
    ids = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    picked = [ids.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for value in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            flags = []
            for found in features_of(batch["text"]):
                has = np.zeros(ALL_FEATURES, bool)
                has[found] = True
                flags.append(np.packbits(has).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(flags, pa.binary())],
                                             ["doc_id", "label", "bits"])

    rows = sample.mapInArrow(bits, StructType([f for f in sample.schema.fields if f.name != "text"]
                                              + [StructField("bits", BinaryType())])).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["bits"]))
    target = np.array([row["label"] for row in rows])
    if len(set(target.tolist())) < 2:
        return Model(np.zeros(ALL_FEATURES), 0.0, 1.0, 0.0)
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8))).astype(np.int32) for row in rows]
    del rows
    counts = [np.bincount(np.concatenate([f for f, y in zip(found, target) if y == value]), minlength=ALL_FEATURES)[:ALL_FEATURES] + 1.0
              for value in (0, 1)]
    scale = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    unseen = np.random.default_rng(11).random(len(found)) < 0.2
    if min(len(set(target[unseen].tolist())), len(set(target[~unseen].tolist()))) < 2:
        unseen[:] = False
    weights = hinge_fit([f for f, u in zip(found, unseen) if not u], target[~unseen], scale, cost, epochs)
    if not unseen.any():
        unseen[:] = True
    scaled, bias = weights[:-1] * scale, weights[-1]
    margins = np.array([scaled[f] @ strengths(f) + bias for f, u in zip(found, unseen) if u])
    return Model(scaled, float(bias), *_logistic(margins, target[unseen]))


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Adds (or replaces) the probability that each whole text is good; null texts count as empty."""
    kept = [f for f in docs.schema.fields if f.name != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            margins = np.array([model.weights[f] @ strengths(f) for f in features_of(batch["text"])])
            curve = np.clip(model.slope * (margins + model.bias) + model.shift, -500, 500)
            columns = [batch[f.name] for f in kept] + [pa.array(1 / (1 + np.exp(-curve)))]
            yield pa.RecordBatch.from_arrays(columns, [*(f.name for f in kept), name])

    return docs.mapInArrow(run, StructType(kept + [StructField(name, DoubleType())]))


def id_share(parts: int) -> Column:
    """A document's part of ``parts``, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document scored by a model that learned from two thirds of the labelled ids."""
    model = fit(docs, labels.where(id_share(3) != 1))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (id_share(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
