"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "feed_lines",
    "feed_files",
    "feed_texts",
    "staging_records",
    "country_records",
    "route_codes",
    "column_rules",
    "customer",
    "orders",
    "documents",
)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, float_digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, float_digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x, float_digits) for x in v)
    return v


def normalized(rows, float_digits=6):
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in rows)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, tables_dir: str, sql: str, float_digits: int = 6):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = normalized(s_rows, float_digits), normalized(d_rows, float_digits)
    if a != b:
        only_s = list((a - b).items())[:5]
        only_d = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
    return sum(a.values())
