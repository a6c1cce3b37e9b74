"""Connected components by alternating star contractions.

Each round makes every vertex point its larger neighbours, then its smaller
ones, at the smallest vertex it knows (the large-star and small-star steps of
Kiveris et al., 2014).  Paths shrink to a fraction of their length in each
round, so a chain of any length needs a number of rounds that grows with its
logarithm.  Rounds are joins and groupBy steps over edges; the edges are
checkpointed to the session's checkpoint folder after each, so lineage stays
short and a lost executor only recomputes one round.  The loop ends when every
component is a star around its smallest vertex; nothing else stops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame) -> DataFrame:
    """One round over edges (src, dst) with src > dst."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("least"))
    # One shuffle serves all steps from here to the second join.
    large = (both.where(F.col("dst") > F.col("src")).join(least, "src")
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")).repartition("src").distinct())
    least = large.groupBy("src").agg(F.min("dst").alias("least"))
    small = (large.join(least, "src").where(F.col("dst") != F.col("least"))
             .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
    return small.unionByName(least.select("src", F.col("least").alias("dst"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every vertex points at one smaller vertex at most, and none at a vertex that points on."""
    roles = F.inline(F.array(F.struct(F.col("src").alias("v"), F.lit(1).alias("points"), F.lit(0).alias("centre")),
                             F.struct(F.col("dst").alias("v"), F.lit(0).alias("points"), F.lit(1).alias("centre"))))
    met = edges.select(roles).groupBy("v").agg(F.sum("points").alias("points"), F.max("centre").alias("centre"))
    return met.where("points + centre > 1").isEmpty()


def smallest_reached(edges: DataFrame) -> DataFrame:
    """Edges (src, dst) from each vertex to the smallest one of its component, which has none itself.

    `edges` has columns `src` and `dst` (undirected; either direction suffices).
    """
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    while not _are_stars(links):
        links = _stars(links).checkpoint()
    return links


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    `vertices` has a column `id`; `edges` are as in `smallest_reached`.
    Returns (`id`, `component`).
    """
    links = smallest_reached(edges)
    return (vertices.select("id").distinct()
            .join(links.select(F.col("src").alias("id"), F.col("dst").alias("least")), "id", "left")
            .select("id", F.coalesce("least", "id").alias("component")))
