"""Helpers that run reference SQL in DuckDB and compare it with Spark output."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _eq(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_eq(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(actual: list[dict], expected: list[dict], key: list[str] | None = None,
                cols: list[str] | None = None, tol: float = 1e-9):
    """Compare two row lists as bags (sorted by ``key``, or by all columns)."""
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not actual:
        return
    cols = cols or list(expected[0].keys())
    key = key or cols

    def sk(r):
        return tuple((r[k] is None, str(_norm(r[k]))) for k in key)
    a = sorted(actual, key=sk)
    e = sorted(expected, key=sk)
    for ra, re_ in zip(a, e):
        for c in cols:
            va, ve = _norm(ra[c]), _norm(re_[c])
            assert _eq(va, ve, tol), f"column {c}: {va!r} != {ve!r} in {ra} vs {re_}"
