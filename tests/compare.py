"""Order-insensitive comparison of a DataFrame with SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re
from collections import Counter

import duckdb

TABLES = ["airports", "airlines", "flights", "seats", "passengers", "bookings", "payments",
          "users", "user_sessions", "access_requests", "change_requests", "audit_logs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dict):
        return json.dumps({k: norm(x) for k, x in sorted(v.items())}, default=str)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def rows_of_df(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols_a, rows_a = rows_of_df(df)
    cols_b, rows_b = rows_of_sql(data_dir, sql)
    assert cols_a == cols_b, (cols_a, cols_b)
    if ordered:
        assert rows_a == rows_b
    else:
        ca, cb = Counter(rows_a), Counter(rows_b)
        missing = list((cb - ca).elements())[:5]
        extra = list((ca - cb).elements())[:5]
        assert ca == cb, f"missing={missing} extra={extra} n={len(rows_a)} vs {len(rows_b)}"
    return len(rows_a)


def copied_parents(df) -> list[str]:
    """The anti joins of the plan that copy a whole table of parents to every executor."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"BroadcastHashJoin \[(\w+_id)#\d+L?\], \[[^]]*\], LeftAnti", plan)
