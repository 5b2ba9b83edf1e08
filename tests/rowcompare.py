"""Row comparison helpers: DuckDB connections over a folder and order-insensitive row equality."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from auditload.sources.tables import TABLE_NAMES, table_path


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of the folder as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert a == e, (a, e)
