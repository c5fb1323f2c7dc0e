"""Helpers to compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "arrivals", "city_temperatures", "city_demographics", "airport_codes", "airport_changes", "label_files",
    "orders", "customer", "part", "nation", "lineitem",
)


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return round(v, 6)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def close(a, b, rel=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, columns=None, rel=1e-6):
    columns = list(columns or spark_pdf.columns)
    left, right = rows(spark_pdf, columns), rows(duck_pdf, columns)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (x, y) in enumerate(zip(left, right)):
        assert all(close(a, b, rel) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
