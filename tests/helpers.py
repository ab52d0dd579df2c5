"""Comparison helpers: run a SQL statement in DuckDB over the same Parquet tables and
compare its rows with a Spark result, order-insensitively and with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["car_listings", "listing_csv_lines", "valuations"]


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    rel = duckdb_connection(data_dir).sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, f"{float(v):.6e}")
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (4, str(v))


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def values_close(x, y, rel: float, abs_tol: float) -> bool:
    if isinstance(x, bool) or isinstance(y, bool):
        return x == y
    if isinstance(x, (int, float)) and isinstance(y, (int, float)):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(values_close(a, b, rel, abs_tol) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, sql: str, data_dir: str, rel: float = 1e-9, abs_tol: float = 1e-9):
    left_cols = spark_df.columns
    left = sorted_rows(tuple(r) for r in spark_df.collect())
    right_cols, right_raw = duckdb_rows(sql, data_dir)
    assert left_cols == right_cols, (left_cols, right_cols)
    right = sorted_rows(right_raw)
    assert len(left) == len(right), (len(left), len(right))
    for ra, rb in zip(left, right):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            assert values_close(x, y, rel, abs_tol), (ra, rb)
