"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a model learns from.
SAMPLE_ROWS = 20_000

HOLDOUT_FOLDS = 5


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string")) % HOLDOUT_FOLDS == 0, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """All labelled documents outside the held-out fold: doc_id and label (int).

    A document with several labels has the lowest.
    """
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .where(~held_out(F.col("doc_id")))
            .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))


def label_sample(labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most rows of the known labels.

    The same ones at every run: those whose hashed key is smallest.
    """
    return known_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
