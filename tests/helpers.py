"""Comparison helpers: rows of Spark and DuckDB as order-free multisets."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["futbolistas", "dorsales", "posiciones", "lineas_csv"]


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    return value


def multiset(rows) -> list:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    assert names == columns, f"reference columns {names} != {columns}"
    return rel.fetchall()


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]
