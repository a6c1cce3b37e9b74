"""Helpers for comparing Spark results with DuckDB and with expected rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL with every `<table>.parquet` of `data_dir` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _close(a, b, approx):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (approx and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, approx) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _prepare(rows, ordered):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_sort_key)


def same_rows(left: list[tuple], right: list[tuple], approx: bool = False, ordered: bool = False) -> bool:
    a, b = _prepare(left, ordered), _prepare(right, ordered)
    return len(a) == len(b) and all(_close(x, y, approx) for x, y in zip(a, b))


def first_difference(left, right, ordered: bool = False):
    a, b = _prepare(left, ordered), _prepare(right, ordered)
    for x, y in zip(a, b):
        if not _close(x, y, True):
            return x, y
    return len(a), len(b)
