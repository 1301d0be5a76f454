"""Shared helpers: DuckDB over a folder of tables, and order-insensitive row comparison."""

from __future__ import annotations

import math
import os

import duckdb


def duck_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables}/{f}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (2, round(v, 6) + 0.0)
    if isinstance(v, int) and not isinstance(v, bool):
        return (2, float(v))
    if hasattr(v, "isoformat"):
        return (3, v.replace(tzinfo=None).isoformat())
    return (4, str(v))


def same_rows(a, b) -> bool:
    return sorted(tuple(_norm(x) for x in r) for r in a) == sorted(tuple(_norm(x) for x in r) for r in b)
