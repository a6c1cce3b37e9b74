"""Exact grouped medians from counted values.

Equal values of a group are counted before the shuffle.  Quantile sketches then
give two values that enclose each group's median closely.  Only the values
between them are ranked, after counting the rows below, so that a group of any
size brings a small part of its values into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: The parts of a group below its two enclosing values, and the sketch's accuracy: ranks are right to 1/10000 of the rows.
ENCLOSING = (0.499, 0.501)
ACCURACY = 10_000


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of `keys`: `n` (non-null values) and the exact `median` (a double).

    For an even count the median is the mean of the two middle values.
    Groups without a non-null value are left out.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", list(ENCLOSING), ACCURACY).alias("near"))
    named = bounds.select(*[F.col(k).alias(f"of_{k}") for k in keys], "n", "near")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
    counts = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("rows")).join(named, same)
    # all values below the first enclosing one are summed to one row
    low = F.when(F.col("v") >= F.col("near")[0], F.col("v"))
    inside = (counts.where(F.col("v") <= F.col("near")[1]).groupBy(*keys, "n", low.alias("v"))
              .agg(F.sum("rows").alias("rows")))
    upto = F.sum("rows").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("v")))
    ranked = inside.select(*keys, "v", "rows", "n", upto.alias("upto"))
    # rows of rank floor((n + 1) / 2) and floor(n / 2) + 1
    middle = ranked.where((2 * F.col("upto") >= F.col("n")) & (2 * (F.col("upto") - F.col("rows")) <= F.col("n")))
    return middle.groupBy(*keys, "n").agg(F.avg("v").alias("median"))
