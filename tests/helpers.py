"""Comparison helpers: DuckDB over the same Parquet tables, and row normalisation."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import Row

from tests.conftest import TABLES


def duck(tables_dir: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = tables_dir / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Row):  # a struct, which DuckDB returns as a dict
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a} duckdb-only {only_b}"
