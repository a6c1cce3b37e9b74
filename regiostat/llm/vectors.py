"""Vectors as whole numbers, whose sums and products are the same in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Greatest size of a whole component. Sums over some thousand products stay below 2**53, where doubles are exact.
LARGEST = 1 << 20


def is_finite(vector: Column) -> Column:
    """True for a vector without null or non-finite components; false for a null one."""
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return F.coalesce(F.forall(vector, usable), F.lit(False))


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * component) for each component, as array<int>.

    Components that would exceed LARGEST end the job with an error, as results would not be exact.
    """
    def floor(x: Column) -> Column:
        found = F.floor(x.cast("double") * scale)
        return F.when(F.abs(found) <= LARGEST, found).otherwise(
            F.raise_error(F.lit(f"a vector's component is too large: {LARGEST // scale} is the limit"))).cast("int")

    return F.transform(vector, floor)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
