"""Comparing a Spark result with reference rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("sensor_messages", "sites", "installations", "points", "api_responses", "legacy_archive")


def duck(folder: str):
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 10):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def assert_same_rows(actual, expected, digits: int = 10, ordered: bool = False):
    """Rows equal as multisets (or lists when ``ordered``), floats to ``digits`` digits."""
    a, e = normalise(actual, digits), normalise(expected, digits)
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    if a != e:
        extra = [r for r in a if r not in e][:5]
        missing = [r for r in e if r not in a][:5]
        raise AssertionError(f"{len(a)} rows vs {len(e)} expected; extra {extra}; missing {missing}")


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()
