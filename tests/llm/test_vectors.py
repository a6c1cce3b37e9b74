"""Vector codes and hard negatives against plain versions that compare everything, on made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiostat.llm import hard_negatives, vector_codes, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row string, rank int"


def made_up(spark, rows: int, seed: int = 1, width: int = 8):
    """Vectors with ties, copies of one vector, and odd rows; columns whose names clash."""
    draw = random.Random(seed)
    found = [(k, [draw.choice((-0.5, -0.25, 0.0, 0.1, 0.3, 0.6)) for _ in range(width)], draw.choice((1, 2, 2, 3)))
             for k in range(rows)]
    found += [(rows + k, found[0][1], 2) for k in range(40)]
    odd = [(rows + 50, None, 1), (rows + 51, [float("nan")] * width, 1), (rows + 52, [None] * width, 1),
           (rows + 53, [float("inf")] * width, 2), (rows + 54, found[1][1], None)]
    return spark.createDataFrame([(*row, "x", "y", 3) for row in found + odd], SCHEMA).repartition(5)


def kept_rows(table, scale: int) -> list[tuple]:
    rows = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    return sorted((i, np.floor(np.array(v, np.float64) * scale).astype(int), label) for i, v, label in rows
                  if v is not None and None not in v and np.isfinite(v).all())


def plain_codes(rows: list[tuple]) -> tuple[list[tuple], np.ndarray]:
    values = np.stack([v for _, v, _ in rows]).reshape(len(rows), vector_codes.PARTS, -1)
    books = values[: vector_codes.ENTRIES].transpose(1, 0, 2).copy()
    for left in range(vector_codes.ROUNDS, -1, -1):
        distance = ((values[:, :, None] - books[None]) ** 2).sum(3)
        codes = distance.argmin(2)
        for part in range(vector_codes.PARTS if left else 0):
            for entry in range(books.shape[1]):
                own = values[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return [(i, bytes(c.tolist()), d.min(1).tolist()) for (i, _, _), c, d in zip(rows, codes, distance)], books


@pytest.mark.parametrize("rows", [3, 900])
def test_codes_equal_those_of_complete_rescans(spark, rows):
    table = made_up(spark, rows)
    coded = vector_codes.learn_codes(table)
    expected, books = plain_codes(kept_rows(table, vector_codes.SCALE))
    got = vector_codes.with_label_errors(coded.rows).collect()
    assert sorted((r.id, bytes(r.codes), r.errors) for r in got) == expected
    assert (coded.entries == books).all()
    for row in got:
        assert row.error == sum(row.errors)
        assert row.label_error == sum(r.error for r in got if r.label == row.label)


def plain_negatives(rows: list[tuple], is_anchor) -> set[tuple]:
    found = set()
    for i, anchor, label in rows:
        if not is_anchor(i):
            continue
        scored = sorted((-int(anchor @ v), j, other) for j, v, other in rows if j != i)
        for score, positive, _ in [s for s in scored if s[2] == label][: hard_negatives.POSITIVES]:
            inside = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found |= {(i, positive, rank, j, -score, -s)
                      for rank, (s, j, _) in enumerate(inside[: hard_negatives.NEGATIVES], 1)}
    return found


@pytest.mark.parametrize("block", [7, 10_000])
def test_negatives_equal_those_of_a_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", block)
    table = made_up(spark, 700, seed=2)
    got = hard_negatives.mine(table.unionByName(table.limit(50)), F.col("id") % 20 == 0).collect()
    rows = [r for r in kept_rows(table, hard_negatives.SCALE) if r[2] is not None]
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_negatives(rows, lambda i: i % 20 == 0)


def test_a_tree_of_several_levels_finds_the_best(monkeypatch):
    draw = np.random.default_rng(3)
    values = draw.integers(-40, 40, (9000, 3)).astype(float)
    tree = hard_negatives.Tree(np.arange(9000), np.zeros(9000, int), values)
    assert len(tree.levels) > 2
    for anchor in values[:50]:
        best = hard_negatives.Best(np.array([[-np.inf, np.inf], [0.0, 500.0]]), 4)
        tree.search(anchor, best, lambda rows: np.ones(len(tree.ids[rows]), bool))
        scores = values @ anchor
        order = np.lexsort((np.arange(9000), -scores))
        for found, inside in zip(best.rows, (order, order[(scores[order] >= 0) & (scores[order] <= 500)])):
            assert [(-s, i) for s, i in found] == [(scores[i], i) for i in inside[:4]]


def test_empty_tables_and_too_large_components(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.with_label_errors(vector_codes.learn_codes(none).rows).count() == 0
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    huge = spark.createDataFrame([(1, [1e30] * 8, 1, "", "", 1)], SCHEMA)
    with pytest.raises(Exception, match="too large"):
        huge.select(vectors.whole(F.col("embedding"), 256)).collect()
