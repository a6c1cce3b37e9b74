"""Grouped least-squares fits and correlations as aggregate expressions.

Fits use centred second moments so that large means do not cancel digits:
the first pass computes group means, the second the centred sums.  Both are
plain grouped aggregations, so groups of any size are combined map-side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ols_two_regressors(df: DataFrame, group: Sequence[str], y: str, x1: str, x2: str,
                       min_rows: int = 4) -> DataFrame:
    """Per group: y = intercept + b1 * x1 + b2 * x2 by ordinary least squares.

    Returns group columns, `n`, `intercept`, `b1`, `b2` and `r2`
    (1 - residual / total sum of squares).  Values are NULL for groups with
    fewer than `min_rows` rows or a singular design.
    """
    means = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"),
                                   F.avg(x1).alias("m1"), F.avg(x2).alias("m2"))
    c = df.join(means, list(group)).select(
        *group, "n", "my", "m1", "m2",
        (F.col(y) - F.col("my")).alias("dy"), (F.col(x1) - F.col("m1")).alias("d1"),
        (F.col(x2) - F.col("m2")).alias("d2"))
    s = c.groupBy(*group, "n", "my", "m1", "m2").agg(
        F.sum(F.col("d1") * F.col("d1")).alias("s11"), F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"), F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"), F.sum(F.col("dy") * F.col("dy")).alias("syy"))
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    ok = (F.col("n") >= min_rows) & (det != 0)
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    a = F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")
    ssr = F.col("syy") - b1 * F.col("s1y") - b2 * F.col("s2y")
    r2 = F.when(F.col("syy") != 0, F.lit(1.0) - ssr / F.col("syy"))
    return s.select(*group, "n",
                    F.when(ok, a).alias("intercept"), F.when(ok, b1).alias("b1"),
                    F.when(ok, b2).alias("b2"), F.when(ok, r2).alias("r2"))


def pearson(y: str, x: str, n_col: str = "n", min_rows: int = 3):
    """Pearson correlation aggregate, NULL below `min_rows` or for a zero variance."""
    ok = (F.count(F.lit(1)) >= min_rows) & (F.var_pop(y) > 0) & (F.var_pop(x) > 0)
    return F.when(ok, F.corr(y, x))


#: Factors whose scaled cross products have a larger condition number count as dependent.
LARGEST_CONDITION = 1e10


def weighted_least_squares(df: DataFrame, group: str, y: str, factors: Sequence[str], weight: str,
                           min_rows: int) -> DataFrame:
    """Per group (an int column): y fitted by the factors and an intercept, each row counted with its weight.

    Returns a row per group and factor: the group, `factor`, `n`, its `coefficient`, `r2` (the
    part of the weighted variance of y that the fit explains) and `r2_lost`, by how much it
    falls without the factor.  The last three are NULL with fewer than `min_rows` rows, where y
    does not vary, and where the factors do not determine a unique fit.

    Rows are only summed: one aggregation for means, one for the centred products of each
    two columns.  What is solved is a small table for each group.
    """
    names, w = [*factors, y], F.col(weight)
    means = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), *[(F.sum(w * F.col(c)) / F.sum(w)).alias(f"mean_{i}") for i, c in enumerate(names)],
        *[(F.min(c) != F.max(c)).alias(f"varies_{i}") for i, c in enumerate(names)])
    centred = df.join(means, group).select(
        group, "n", F.array(*[F.col(f"varies_{i}") for i in range(len(names))]).alias("varies"), w.alias("w"),
        *[(F.col(c) - F.col(f"mean_{i}")).alias(f"d{i}") for i, c in enumerate(names)])
    sums = centred.groupBy(group, "n", "varies").agg(F.array(*[
        F.sum(F.col("w") * F.col(f"d{i}") * F.col(f"d{j}")) for i in range(len(names)) for j in range(len(names))]).alias("s"))
    factor_names = list(factors)

    def explained(s: np.ndarray, used: list[int]) -> float:
        return float(s[used, -1] @ np.linalg.solve(s[np.ix_(used, used)], s[used, -1])) if used else 0.0

    def solved(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, n, varies, flat in frame.itertuples(index=False):
                s, every = np.array(flat).reshape(len(varies), -1), list(range(len(factor_names)))
                found = [(None, None, None)] * len(every)
                if n >= min_rows and all(varies):
                    scale = np.sqrt(np.diag(s))
                    s = s / scale / scale[:, None]
                    if np.linalg.cond(s[:-1, :-1]) < LARGEST_CONDITION:
                        slopes = np.linalg.solve(s[:-1, :-1], s[:-1, -1]) * scale[-1] / scale[:-1]
                        r2 = explained(s, every)
                        found = [(slopes[i], r2, r2 - explained(s, [j for j in every if j != i])) for i in every]
                rows += [(key, name, n, *values) for name, values in zip(factor_names, found)]
            yield pd.DataFrame(rows, columns=[group, "factor", "n", "coefficient", "r2", "r2_lost"])

    return sums.mapInPandas(solved, f"{group} int, factor string, n bigint, coefficient double, r2 double, r2_lost double")
