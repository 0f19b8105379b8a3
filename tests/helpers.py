"""Comparison helpers: DataFrames and DuckDB results as normalized multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("trajectories", "envelopes", "observations", "link_stats", "links", "store_inserts")


def norm(value, digits: int = 12):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        rounded = round(value, digits)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, decimal.Decimal):
        return norm(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records, digits: int = 12) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in records)


def spark_rows(df, digits: int = 12) -> Counter:
    return rows_of([tuple(r) for r in df.collect()], digits)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def duck_rows(con, sql: str, digits: int = 12) -> Counter:
    return rows_of(con.execute(sql).fetchall(), digits)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def same_rows(left: Counter, right: Counter) -> bool:
    """Multiset equality with doubles compared to a relative 1e-9."""
    if left == right:
        return True
    a = sorted(left.elements(), key=_sort_key)
    b = sorted(right.elements(), key=_sort_key)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b)
    )


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in spark: {only_left}\nonly in sql: {only_right}"
