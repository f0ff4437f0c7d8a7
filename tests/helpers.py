"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def canon(value):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if hasattr(value, "asDict"):
        return canon(tuple(value))
    return value


def canon_rows(rows) -> list:
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def duckdb_rows(table_dir: str, sql: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    for name in os.listdir(table_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(table_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
