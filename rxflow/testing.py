"""Helpers to compare a Spark result with rows from another engine.

Rows are compared as multisets: order is ignored, floating point values are
compared with a relative tolerance, NaN equals NaN, and dates, timestamps and
arrays are normalised to plain Python values first.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def diff_rows(actual, expected, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two row collections, empty when they match."""
    a, e = normalise(actual), normalise(expected)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems


def duckdb_rows(data_dir: str, sql: str, tables=("rx_bronze", "rx_landed_docs", "rx_fetch_log", "rx_list_sizes")):
    """Run ``sql`` in DuckDB over views of the data directory's tables."""
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            pattern = path if os.path.isfile(path) else os.path.join(path, "**", "*.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return con.execute(sql).fetchall()
