"""Comparison helpers: run reference SQL in DuckDB and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duck_connection(root)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.6g}"), value)
    if isinstance(value, Decimal):
        return ("d", value.normalize() if value == value else value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    return ("v", value)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) if v is not None else None for v in tuple(r)) for r in rows]
    return sorted(out, key=_sort_key)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "f" or b[0] == "f":
        x = a[2] if a[0] == "f" else float(a[1])
        y = b[2] if b[0] == "f" else float(b[1])
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_rows_match(actual, expected, rel=1e-9) -> None:
    """Order-insensitive comparison with a relative tolerance on floats."""
    got = normalise(actual)
    want = normalise(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {g} vs {w}"
        assert all(close(x, y, rel) for x, y in zip(g, w)), f"\n got  {g}\n want {w}"


def assert_matches_sql(df, root: str, sql: str, rel=1e-9) -> None:
    assert_rows_match(df.collect(), duck_rows(root, sql), rel)
