"""Compare a Spark result with a DuckDB statement over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from emporium.sources.schemas import RAW_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _rows(records, digits):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, folder: str, sql: str, digits: int = 6, ordered: bool = False):
    """Assert equal columns and equal rows (as multisets unless ``ordered``)."""
    con = duck(folder)
    res = con.execute(sql)
    d_cols = [c[0] for c in res.description]
    d_rows = res.fetchall()
    assert list(df.columns) == d_cols, (df.columns, d_cols)
    s_rows = spark_rows(df)
    if ordered:
        a = [tuple(_norm(v, digits) for v in r) for r in s_rows]
        b = [tuple(_norm(v, digits) for v in r) for r in d_rows]
    else:
        a, b = _rows(s_rows, digits), _rows(d_rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
