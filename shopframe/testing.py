"""Helpers for comparing a job's result with its reference SQL.

Results are compared as multisets of rows after normalising types: money and
other decimals to rounded floats, dates and timestamps to ISO text, arrays to
tuples.  DuckDB runs the reference SQL over the same Parquet files,
registered as views under their table names.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame

TABLES = ("shop_orders", "order_lines", "products", "categories", "coupons", "customers",
          "reviews", "chat_messages", "punches", "order_updates", "reply_rules", "intent_examples",
          "employees", "role_permissions", "shop_requests", "images")


def duckdb_frame(sql: str, base: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def compare(df: DataFrame, sql: str, base: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_frame(sql, base)
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    key = _sort_key
    s_sorted, d_sorted = sorted(s_rows, key=key), sorted(d_rows, key=key)
    if s_sorted == d_sorted:
        return None
    only_s = set(s_sorted) - set(d_sorted)
    only_d = set(d_sorted) - set(s_sorted)
    return (f"{len(s_rows)} vs {len(d_rows)} rows; spark-only {sorted(only_s, key=key)[:3]}; "
            f"sql-only {sorted(only_d, key=key)[:3]}")
