"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, source_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Spark ``df`` and DuckDB ``sql`` give the same rows (any order) over the same columns."""
    cols, expected = duckdb_rows(source_dir, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), (g, e)
