"""Compressing vectors to a few bytes: each part is replaced by the nearest entry of a codebook.

Vectors are cut into equal parts, and each part's position has a codebook of its own. It is
learned from all vectors by Lloyd's rounds: assign every part to its nearest entry, then move
each entry to the mean of its parts. A round keeps every part's entry and distance. If that
entry has not moved since, only the entries that did can be nearer, and the part is compared
with these alone. A part whose entry moved is compared with all.

Components are whole numbers, so that results do not depend on how rows are split. Each
round writes its assignments to the cluster's checkpoint folder. Only codebooks pass through
the driver, and their size is fixed. Vectors that are null, or have null or non-finite
components, or another length than the first, are left out. Repeated rows are coded
alike, each on its own. An empty table gives an empty result. Of other columns only the
label is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.vectors import is_finite, matrix, whole

PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: A component x counts as floor(SCALE * x).
SCALE = 1024

#: Rows that are compared with a codebook at once.
ROWS_AT_ONCE = 8192

#: Greatest number of labels whose sums are sent to all executors.
BROADCAST_LABELS = 100_000


class Coded(NamedTuple):
    """rows: id, label, codes (one byte a part) and errors (array<bigint>, a distance a part).

    entries: the codebooks, by part, entry and position within the part.
    """

    rows: DataFrame
    entries: np.ndarray


def reassign(values: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Update codes and errors (a row for each vector's part) after some of the entries moved.

    values and entries are those of one position. Of equally near entries the first counts.
    """
    lost = moved[codes]
    changed = np.flatnonzero(moved)
    for rows, among in ((np.flatnonzero(lost), np.arange(len(entries))), (np.flatnonzero(~lost), changed)):
        if not len(rows) or not len(among):
            continue
        own, others = values[rows], entries[among]
        distance = (own * own).sum(1)[:, None] - 2.0 * (own @ others.T) + (others * others).sum(1)
        at = distance.argmin(1)
        least, code = distance[np.arange(len(rows)), at], among[at]
        if among is changed:
            nearer = (least < errors[rows]) | ((least == errors[rows]) & (code < codes[rows]))
            rows, least, code = rows[nearer], least[nearer], code[nearer]
        codes[rows], errors[rows] = code, least


def _assigner(books: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, moved = books.value
        parts, _, width = entries.shape
        for whole_batch in batches:
            for start in range(0, len(whole_batch), ROWS_AT_ONCE):
                batch = whole_batch.slice(start, ROWS_AT_ONCE)
                values = matrix(batch.column("values")).reshape(-1, parts, width)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts).copy()
                errors = matrix(batch.column("errors"))
                for part in range(parts):
                    reassign(values[:, part], entries[part], moved[part], codes[:, part], errors[:, part])
                offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts)
                yield pa.record_batch({
                    "id": batch.column("id"), "label": batch.column("label"), "values": batch.column("values"),
                    "codes": pa.array([c.tobytes() for c in codes], pa.binary()),
                    "errors": pa.ListArray.from_arrays(offsets, pa.array(errors.ravel().astype(np.int64)))})

    return assigned


def _summer(shape: tuple[int, int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Number and sum of the parts of each entry, over a partition."""
    parts, size, width = shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(parts * size, np.int64), np.zeros((parts * size, width), np.int64)
        for batch in batches:
            if len(batch):
                values = matrix(batch.column("values")).astype(np.int64).reshape(-1, width)
                codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, parts)
                at = (codes.astype(np.int64) + np.arange(parts) * size).ravel()
                counts += np.bincount(at, minlength=parts * size)
                np.add.at(sums, at, values)
        used = np.flatnonzero(counts)
        yield _sums(used, counts[used], sums[used])

    return summed


def _sums(places: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"place": pa.array(places, pa.int64()), "count": pa.array(counts, pa.int64()),
                            "sums": pa.array([s.tobytes() for s in sums], pa.binary())})


def _total(table: pa.Table) -> pa.Table:
    sums = np.stack([np.frombuffer(s, np.int64) for s in table.column("sums").to_pylist()]).sum(0)
    count = sum(table.column("count").to_pylist())
    return pa.Table.from_batches([_sums(table.column("place")[:1].to_numpy(), np.array([count]), sums[None])])


def _updated(rows: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Each entry moved to the floored mean of its parts; unused ones stay."""
    schema = "place bigint, count bigint, sums binary"
    totals = rows.select("values", "codes").mapInArrow(_summer(entries.shape), schema).groupBy("place").applyInArrow(
        _total, schema)
    found = entries.reshape(-1, entries.shape[2]).copy()
    for row in totals.collect():  # at most one row for each entry
        found[row["place"]] = np.frombuffer(row["sums"], np.int64) // row["count"]
    return found.reshape(entries.shape)


def learn_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> Coded:
    """Learn the codebooks from all vectors, starting at those of the smallest keys, and code every vector.

    The length of vectors must be a multiple of PARTS.
    """
    kept = vectors.where(is_finite(F.col(vector))).select(
        F.col(key).alias("id"), F.col(label).alias("label"), whole(F.col(vector), SCALE).alias("values"))
    first = [r["values"] for r in kept.orderBy("id", "values").limit(ENTRIES).select("values").collect()]
    length = len(first[0]) if first else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components have no {PARTS} equal parts")
    start = [v for v in first if len(v) == length]
    entries = np.array(start, np.float64).reshape(len(start), PARTS, length // PARTS).transpose(1, 0, 2).copy()
    moved = np.ones(entries.shape[:2], dtype=bool)
    rows = kept.where(F.size("values") == length).select(
        "*", F.lit(bytes(PARTS)).alias("codes"), F.array(*[F.lit(0).cast("long")] * PARTS).alias("errors"))
    if not length:
        return Coded(rows.drop("values").limit(0), entries.astype(np.int64))
    schema = rows.schema
    for left in range(ROUNDS, -1, -1):
        books = vectors.sparkSession.sparkContext.broadcast((entries, moved))
        rows = rows.mapInArrow(_assigner(books), schema).checkpoint()
        if left:
            before, entries = entries, _updated(rows, entries)
            moved = (entries != before).any(2)
    return Coded(rows.drop("values"), entries.astype(np.int64))


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Adds error, a vector's summed distances, and label_error, the sum of these over its label."""
    rows = coded.withColumn("error", F.aggregate("errors", F.lit(0).cast("long"), lambda s, e: s + e))
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    if sums.count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")
