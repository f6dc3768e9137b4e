"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from paperlake.tables import TABLES


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df):
    return df.columns, [tuple(norm(v) for v in row) for row in df.collect()]


def assert_same(df, root: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_raw = duck(root, sql)
    d_rows = [tuple(norm(v) for v in row) for row in d_raw]
    assert list(s_cols) == list(d_cols), (s_cols, d_cols)
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    assert cs == cd, f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}"
