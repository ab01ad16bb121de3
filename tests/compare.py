"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ["track_catalog", "listening_events", "event_increments", "filter_selections"]


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_rows, spark_cols, ref_rows, ref_cols) -> list[str]:
    """Differences between two results (empty when they agree)."""
    problems = []
    if list(spark_cols) != list(ref_cols):
        problems.append(f"columns differ: {spark_cols} vs {ref_cols}")
        return problems
    if len(spark_rows) != len(ref_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}")
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in ref_rows), key=_key)
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"first differing row: {ra} vs {rb}")
            break
    return problems
