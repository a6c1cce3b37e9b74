"""Approximate and sampled queries checked against exact brute-force values."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from regiostat import jobs
from regiostat.oracles import oracle_queries
from regiostat.sources.catalog import lines
from tests.helpers import duck_rows


def _station_rows(data_dir):
    cols, rows = duck_rows(oracle_queries()["load_station_results"], data_dir)
    return [dict(zip(cols, r)) for r in rows]


def _rank_ok(values, v, p):
    """True when some position of v in sorted values is within 1% of n of ceil(p*n)."""
    xs = sorted(values)
    n = len(xs)
    target = math.ceil(p * n)
    tol = max(1, 0.01 * n)
    positions = [i + 1 for i, x in enumerate(xs) if math.isclose(x, v, rel_tol=1e-12, abs_tol=1e-12)]
    return any(abs(pos - target) <= tol for pos in positions)


OFFENCE_ROWS = """
WITH oh AS (SELECT arg_min(line, source_file) AS h FROM offence_lines WHERE line_no = 1),
ol AS (SELECT DISTINCT line FROM offence_lines, oh
       WHERE line IS DISTINCT FROM h AND len(string_split(line, ';')) >= 12),
o AS (SELECT string_split(line, ';') AS f FROM ol)
SELECT trim(f[1]) AS commune,
       CASE WHEN regexp_full_match(trim(f[2]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN CAST(trunc(TRY_CAST(trim(f[2]) AS DECIMAL(38, 6))) AS BIGINT) END AS year,
       CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[6]) AS BIGINT) END AS count
FROM o
"""


def test_heavy_offence_communes_bounds(spark, sf001):
    _, rows = duck_rows(OFFENCE_ROWS, sf001)
    per = defaultdict(int)
    for commune, _year, count in rows:
        if count is not None and count > 0:
            per[commune] += count
    total = sum(per.values())
    true = {c: 100.0 * n / total for c, n in per.items()}
    got = {r.commune_code: r.est_share for r in jobs.heavy_offence_communes(spark, sf001).collect()}
    assert {c for c, s in true.items() if s >= 1.0} <= set(got)
    for c, est in got.items():
        assert true[c] >= 0.5
        assert abs(est - true[c]) <= 0.1 * true[c]


def test_approx_communes_within_five_percent(spark, sf001):
    _, rows = duck_rows(OFFENCE_ROWS, sf001)
    exact = defaultdict(set)
    for commune, year, count in rows:
        if year is not None and 16 <= year <= 22 and count is not None and count > 0:
            dept = commune[:3] if commune.startswith("97") else commune[:2]
            exact[(dept, 2000 + year)].add(commune)
    got = jobs.approx_communes_with_offences(spark, sf001).collect()
    assert {(r.dept_code, r.year) for r in got} == set(exact)
    for r in got:
        n = len(exact[(r.dept_code, r.year)])
        assert abs(r.communes_est - n) <= 0.05 * n


def _national_shares(data_dir):
    votes = [0] * 12
    expressed = 0
    for r in _station_rows(data_dir):
        expressed += r["expressed"] or 0
        for k, v in enumerate(r["votes"]):
            votes[k] += v or 0
    return [100.0 * v / expressed for v in votes]
