"""Helpers that compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "nominations",
    "location_roles",
    "roles",
    "locations",
    "location_plants",
    "plants",
    "pipeline_attributes",
    "plant_series_docs",
    "attribution_log",
]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rows]


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff_rows(left, right, tol=1e-9, limit=5):
    """Differences between two row multisets as a list of messages (empty when equal)."""
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    out = []
    if len(a) != len(b):
        out.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not (len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out
