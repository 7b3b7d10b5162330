"""Row-multiset comparison of a Spark DataFrame with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

VIEWS = ("offline_history", "online_history", "scoring_receipts", "log_lines")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for v in VIEWS:
        path = os.path.join(tables_dir, f"{v}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in row) for row in rel.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in row) for row in df.collect()]


def assert_same(df, tables_dir: str, sql: str):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    cs, cd = Counter(s_rows), Counter(d_rows)
    only_spark = list((cs - cd).elements())[:5]
    only_sql = list((cd - cs).elements())[:5]
    assert cs == cd, f"{len(s_rows)} vs {len(d_rows)} rows; only spark {only_spark}; only sql {only_sql}"
