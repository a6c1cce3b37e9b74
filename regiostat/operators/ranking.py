"""Ranking and top-k within groups.

Ranks follow SQL `RANK()`: equal values share a rank and the next rank skips.
Windows here are only applied to already-aggregated rows whose groups are
bounded by a small dimension (12 candidates, a few hundred departments), so
no window partition grows with the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def skip_rank(partition: Sequence[str], order: Sequence[Column]) -> Column:
    """SQL RANK() over the partition, ordered by `order`."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.rank().over(w).cast("int")


def first_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      n: int, rank_name: str = "rank") -> DataFrame:
    """The first `n` rows of each group in `order`, numbered 1..n."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= n))
