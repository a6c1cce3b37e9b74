"""A text quality classifier: logistic regression over hashed word n-grams.

Features are words, word pairs, and the same for word shapes: a word's shape keeps its
symbols and replaces runs of letters and digits by one sign each, so that writing habits
are learned from words never seen before. A text's features are averaged, which makes its
score independent of its length, and the score is one sparse dot product.

The model learns from one pass over a sample of bounded size, by
follow-the-regularised-leader updates. An empty or null text has no features and gets
the model's base rate. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from regiostat.llm import words
from regiostat.llm.labels import label_sample

#: Hashed features: 2**FEATURE_BITS weights of 4 bytes.
FEATURE_BITS = 20

#: What a text's average is multiplied with, so that single updates are large enough.
GAIN = 10.0

#: Step size, its smoothing, and the two penalties of the updates.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.1
BIAS_STEP = 0.05

#: Texts with at least this score count as good.
THRESHOLD = 0.3

#: Texts are handled in groups of so many rows, which bounds the memory for features.
ROWS_AT_ONCE = 256


def _shape_signs() -> np.ndarray:
    signs = np.arange(256, dtype=np.uint8)
    signs[ord("a") : ord("z") + 1] = ord("x")
    signs[128:] = ord("x")
    signs[ord("A") : ord("Z") + 1] = ord("X")
    signs[ord("0") : ord("9") + 1] = ord("9")
    signs[list(words.SEPARATORS)] = ord(" ")
    return signs


_SIGNS = _shape_signs()


def shapes(column: pa.Array) -> pa.Array:
    """The column's texts with each word replaced by its shape; as many words as before."""
    data, edges = words.utf8_bytes(column)
    signs = _SIGNS[data]
    keep = np.ones(len(signs), dtype=bool)
    keep[1:] = signs[1:] != signs[:-1]
    keep[edges[:-1][edges[:-1] < len(signs)]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    return pa.Array.from_buffers(pa.large_string(), len(column), [
        None, pa.py_buffer(before[edges].astype(np.int64)), pa.py_buffer(signs[keep])])


def _pairs(hashes: np.ndarray) -> np.ndarray:
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[1:] = hashes[:-1] * np.uint64(words.WORD_BASE) + hashes[1:]
    return pairs


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, a row for each word, and the number of words before each text."""
    own, edges = words.word_hashes(column, lower=True)
    shape, _ = words.word_hashes(shapes(column))
    again = np.zeros(len(own), np.uint64)
    again[1:] = own[1:] == own[:-1]
    kinds = [own, _pairs(own), shape, _pairs(shape), again]
    mixed = [words.mix(kind + np.uint64(number)) for number, kind in enumerate(kinds)]
    return np.stack([(m >> np.uint64(64 - FEATURE_BITS)).astype(np.int64) for m in mixed], 1), edges


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))


class FollowTheLeader:
    """Online logistic regression with follow-the-regularised-leader updates."""

    def __init__(self, size: int) -> None:
        self.pull = np.zeros(size)
        self.energy = np.zeros(size)
        self.bias = 0.0

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        rate = (BETA + np.sqrt(self.energy[at])) / ALPHA + L2
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / rate)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update for one text, whose features at (each once) have the given values."""
        own = self.weights(at)
        error = _sigmoid(own @ values + self.bias) - label
        slope = error * values
        energy = self.energy[at]
        self.pull[at] += slope - (np.sqrt(energy + slope * slope) - np.sqrt(energy)) / ALPHA * own
        self.energy[at] = energy + slope * slope
        self.bias -= BIAS_STEP * error


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = FollowTheLeader(1 << FEATURE_BITS)
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            found, edges = features(rows.column("text"))
            for i, label in enumerate(rows.column("label").to_pylist()):
                at, counts = np.unique(found[edges[i] : edges[i + 1]], return_counts=True)
                model.learn(at, counts * (GAIN / max(counts.sum(), 1)), label)
    weights = np.append(model.weights(), model.bias).astype(np.float32)
    yield pa.record_batch({"weights": pa.array([weights.tobytes()], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Broadcast:
    """Learn from the labelled documents that label_sample chooses; the weights, broadcast.

    docs has doc_id and text, labels has doc_id and the label, 0 or 1. Without any
    labelled document every score is 0.5.
    """
    sample = F.broadcast(label_sample(labels, label))
    texts = docs.select("doc_id", "text").join(sample, "doc_id")
    order = texts.select("text", "label", F.xxhash64("doc_id", "text").alias("place"))
    learned = order.repartition(1).sortWithinPartitions("place", "text").mapInArrow(_train, "weights binary")
    row = learned.first()
    weights = bytes(row["weights"]) if row else np.zeros((1 << FEATURE_BITS) + 1, np.float32).tobytes()
    return docs.sparkSession.sparkContext.broadcast(weights)


def score(text: Column, model: Broadcast) -> Column:
    """The chance, from 0 to 1, that a text is good."""

    @arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.frombuffer(model.value, dtype=np.float32)
        for batch in batches:
            parts = [np.zeros(0)]
            for start in range(0, len(batch), ROWS_AT_ONCE):
                found, edges = features(batch.slice(start, ROWS_AT_ONCE))
                sums = np.concatenate([[0.0], np.cumsum(table[found].sum(1, dtype=np.float64))])[edges]
                count = np.diff(edges) * found.shape[1]
                parts.append(_sigmoid(np.diff(sums) * GAIN / np.maximum(count, 1) + float(table[-1])))
            yield pa.array(np.concatenate(parts), pa.float64())

    return scored(text)
