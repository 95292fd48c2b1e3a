"""Comparison of Spark results with DuckDB results as unordered multisets."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

TABLES = ("product_bv", "sales_bv", "sales_changes", "price_events", "load_runs", "sales_landing", "part", "lineitem")


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return int(pd.Timestamp(v).tz_localize("UTC").value // 1000)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is not None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rtol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rtol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def diff(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> str | None:
    """None when equal as multisets (floats to a relative tolerance), else a short report."""
    if sorted(got.columns) != sorted(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    cols = list(got.columns)
    g, e = normalize(got, cols), normalize(expected, cols)
    if len(g) != len(e):
        return f"row counts differ: {len(g)} vs {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        if not all(_close(x, y, rtol) for x, y in zip(a, b)):
            return f"row {i} differs: {a} vs {b}"
    return None


def sorted_rows(df) -> list[tuple]:
    """Collected rows as tuples in a stable order, NULLs included."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))
