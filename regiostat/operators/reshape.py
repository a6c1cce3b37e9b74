"""Wide-to-long reshaping with built-in generators.

`panel_rows` turns a set of per-panel columns into one row per panel with
`inline(array(struct ...))`, which runs inside generated code and needs no
shuffle.  Aggregations that need per-panel results first aggregate the wide
columns (one partial aggregate per panel, combined map-side) and only then
unpivot the small result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def panel_rows(df: DataFrame, keys: Sequence[str | Column],
               values: dict[str, Callable[[int], Column]], panels: Sequence[int],
               panel_name: str = "panel") -> DataFrame:
    """One row per input row and panel.

    `values` maps an output column name to a function giving, for panel k,
    the expression of that column.
    """
    items = [F.struct(F.lit(k).cast("int").alias(panel_name),
                      *[fn(k).alias(name) for name, fn in values.items()])
             for k in panels]
    return df.select(*keys, F.inline(F.array(*items)))
