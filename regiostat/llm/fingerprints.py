"""Document fingerprints whose agreement estimates generalised Jaccard similarity.

A document is a bag of weighted terms: its runs of five words, each weighted by how often
it occurs. Consistent weighted sampling draws, for each of SAMPLES positions, one term and
one step of its weight. The draws depend only on the term and the position, through gamma
and uniform variates that hashing assigns to them, so that two documents draw the same
with a probability equal to sum(min(weights)) / sum(max(weights)).

Equal texts have equal fingerprints. A text with fewer than five words has one term, all
of its words. Texts without words, null ones included, share one fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from regiostat.llm import words

#: Draws in a fingerprint; each is kept as 2 bytes.
SAMPLES = 128

WORDS_IN_TERM = 5

#: Variates come from tables of 2**TABLE_BITS entries, drawn once from this seed.
TABLE_BITS = 16
SEED = 20220410

#: Rows, and terms of a document, that are handled at once.
ROWS_AT_ONCE = 512
TERMS_AT_ONCE = 4096


class _Variates:
    """Per table entry: r and c from a gamma(2, 1), b uniform, and the value for weight 1."""

    def __init__(self) -> None:
        draw = np.random.Generator(np.random.PCG64(SEED))
        size = 1 << TABLE_BITS
        self.r, self.c = draw.gamma(2.0, size=size), draw.gamma(2.0, size=size)
        self.b = draw.random(size)
        self.single = self.keys(self.c * np.exp(-self.r * (1.0 - self.b)))
        self.turns = draw.integers(1 << 62, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @staticmethod
    def keys(values: np.ndarray) -> np.ndarray:
        """Positive numbers as integers of the same order, in the upper half of 64 bits."""
        return values.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)


_variates: list[_Variates] = []


def _sample(terms: np.ndarray, weights: np.ndarray, own: _Variates) -> np.ndarray:
    """For each position the smallest key: its draw's value, then 32 bits that name the draw."""
    best = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    for start in range(0, len(terms), TERMS_AT_ONCE):
        part, weight = terms[start : start + TERMS_AT_ONCE], weights[start : start + TERMS_AT_ONCE]
        once, more = part[weight == 1], weight > 1
        if len(once):
            turned = own.turns[:, None] * once
            keys = own.single[turned >> np.uint64(64 - TABLE_BITS)]
            keys |= (turned >> np.uint64(8)) & low
            np.minimum(best, keys.min(1), out=best)
        if more.any():
            turned = own.turns[:, None] * part[more]
            at = turned >> np.uint64(64 - TABLE_BITS)
            r, b = own.r[at], own.b[at]
            step = np.floor(np.log(weight[more]) / r + b)
            keys = own.keys(own.c[at] * np.exp(-r * (step - b + 1.0)))
            keys |= ((turned >> np.uint64(8)) + step.astype(np.uint64) * np.uint64(words.MIX)) & low
            np.minimum(best, keys.min(1), out=best)
    return best


@arrow_udf(BinaryType())
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The fingerprint of each text: SAMPLES draws of 2 bytes."""
    if not _variates:
        _variates.append(_Variates())
    for batch in texts:
        out = []
        for start in range(0, len(batch), ROWS_AT_ONCE):
            runs, edges = words.shingle_hashes(
                *words.word_hashes(batch.slice(start, ROWS_AT_ONCE)), WORDS_IN_TERM)
            for first, end in zip(edges[:-1], edges[1:]):
                terms, weights = np.unique(runs[first:end], return_counts=True)
                drawn = _sample(terms, weights, _variates[0])
                out.append((words.mix(drawn & np.uint64(0xFFFFFFFF)) >> np.uint64(48)).astype("<u2").tobytes())
        yield pa.array(out, pa.binary())


@arrow_udf(DoubleType())
def likeness(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The share of draws on which two fingerprints agree; null if one is null."""
    for left, right in pairs:
        both = zip(left.to_pylist(), right.to_pylist())
        yield pa.array([None if a is None or b is None else float(
            np.mean(np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2"))) for a, b in both], pa.float64())
