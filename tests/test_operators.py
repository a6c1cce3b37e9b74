"""Reusable operators checked against brute force on small made-up rows."""

from __future__ import annotations

import random
import statistics

import numpy as np

from regiostat.operators import quantiles
from regiostat.operators.graph import connected_components
from regiostat.operators.quantiles import exact_median
from regiostat.operators.stats import weighted_least_squares


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(20000)]          # one heavy group, many ties
    rows += [("one", 3.5), ("two", 1.0), ("two", 4.0), ("nulls", None), ("nulls", 2.0)]
    rows += [("spread", rng.uniform(-1e6, 1e6)) for _ in range(999)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r.g: (r.n, r.median) for r in quantiles.exact_median(df, ["g"], "x").collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, xs in groups.items():
        assert got[g] == (len(xs), statistics.median(xs))


def test_exact_median_of_mostly_equal_values(spark):
    df = spark.createDataFrame([("a", 5.0)] * 400 + [("a", 1.0)] * 30 + [("a", 9.0)], "g string, x double")
    got = quantiles.exact_median(df, ["g"], "x").first()
    assert (got.n, got.median) == (431, 5.0)


def test_connected_components_follow_a_chain_of_any_length(spark):
    links = spark.range(1, 1500).selectExpr("id as src", "id - 1 as dst")
    labels = connected_components(spark.range(1501), links)
    assert {r.component: r["count"] for r in labels.groupBy("component").count().collect()} == {0: 1500, 1500: 1}


def test_connected_components_matches_union_find(spark):
    rng = random.Random(9)
    ids = [f"v{i:03d}" for i in range(120)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(90)]
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.component for r in connected_components(
        vertices, spark.createDataFrame(edges, "src string, dst string")).collect()}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for i in ids:
        expected.setdefault(find(i), []).append(i)
    want = {i: min(members) for members in expected.values() for i in members}
    assert got == want


def test_weighted_fit_equals_numpy(spark):
    draw = np.random.default_rng(5)
    rows = []
    for group in (1, 2, 3, 4, 5):
        x = draw.normal(size=(60 if group != 3 else 4, 3)) * [1.0, 30.0, 0.01] + [1000.0, 5.0, 0.0]
        y = x @ [2.0, -0.1, 40.0] + draw.normal(size=len(x)) if group != 4 else np.full(len(x), 0.1)
        if group == 5:
            x[:, 2] = 2 * x[:, 0] - 7  # no unique fit
        rows += [(group, *map(float, (*a, b)), float(w)) for a, b, w in zip(x, y, draw.integers(1, 900, len(x)))]
    table = spark.createDataFrame(rows, "g int, a double, b double, c double, y double, w double")
    got = {(r.g, r.factor): r for r in weighted_least_squares(table, "g", "y", ["a", "b", "c"], "w", 5).collect()}
    assert len(got) == 15
    assert all(got[g, f].coefficient is None and got[g, f].r2 is None for g in (3, 4, 5) for f in "abc")

    def r2(own, columns):
        x = np.column_stack([np.ones(len(own)), own[:, columns]])
        root, mean = np.sqrt(own[:, 5]), np.average(own[:, 4], weights=own[:, 5])
        fit = np.linalg.lstsq(x * root[:, None], own[:, 4] * root, rcond=None)[0]
        left = (own[:, 5] * (own[:, 4] - x @ fit) ** 2).sum()
        return fit, 1 - left / (own[:, 5] * (own[:, 4] - mean) ** 2).sum()

    for g in (1, 2):
        own = np.array([r for r in rows if r[0] == g])
        fit, whole = r2(own, [1, 2, 3])
        for k, factor in enumerate("abc", 1):
            row = got[g, factor]
            assert np.isclose(row.coefficient, fit[k]) and np.isclose(row.r2, whole) and row.n == 60
            assert np.isclose(row.r2_lost, whole - r2(own, [c for c in (1, 2, 3) if c != k])[1])


def test_median_of_groups_of_any_size_and_shape(spark):
    draw = np.random.default_rng(6)
    groups = {k: draw.choice([draw.normal(size=n), draw.integers(0, 3, n).astype(float), np.exp(9 * draw.normal(size=n))])
              for k, n in enumerate([1, 2, 3, 4, 7, 10, 999, 1000, 20_001, 30_000])}
    groups[None] = np.array([5.0, 1.0])
    table = spark.createDataFrame([(k, float(v)) for k, values in groups.items() for v in values] + [(77, None)], "k int, v double")
    got = {r.k: (r.n, r.median) for r in exact_median(table.repartition(7), ["k"], "v").collect()}
    assert got == {k: (len(v), float(np.median(v))) for k, v in groups.items()}
