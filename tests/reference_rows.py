"""The data folders, and row comparison against a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

# Folder holding sf0.001, sf0.01 and sf0.1 (and a small folder of odd rows).
DATA_ROOT = os.environ["TEST_DATA_DIR"]
PROJECT_TABLES = ["order_lines", "shoppers", "products", "stores", "fx_rates", "returns"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, sql: str, folder: str, float_cols: tuple[str, ...] = ()) -> None:
    """Spark result and DuckDB reference agree on columns and rows (order-insensitive)."""
    cols, expected = duck_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    skip = {cols.index(c) for c in float_cols}

    def key(row):
        return _sort_key([_norm(v) for i, v in enumerate(row) if i not in skip])

    actual = sorted(actual, key=key)
    expected = sorted(expected, key=key)
    for a, e in zip(actual, expected):
        na, ne = [_norm(v) for v in a], [_norm(v) for v in e]
        assert all(_same(x, y) for x, y in zip(na, ne)), (a, e)
