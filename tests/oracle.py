"""Compare a Spark result with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from tablero.sources.tables import TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (int, Decimal)):
        d = Decimal(value)
        return float(round(d, digits)) if digits < 10 else d.normalize()
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized_rows(rows, digits: int = 12):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, con, sql: str, digits: int = 12):
    """Assert both sides hold the same multiset of rows, column by column in order."""
    got = normalized_rows(spark_rows(spark_df), digits)
    rel = con.sql(sql)
    expected = normalized_rows(rel.fetchall(), digits)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} expected"
    for a, b in zip(got, expected):
        assert a == b, f"first difference: {a} != {b}"
