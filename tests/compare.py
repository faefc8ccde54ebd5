"""Helpers to compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "app_log", "db_changes", "table_process", "user_info", "sku_info", "spu_info",
    "base_trademark", "base_category3", "base_province", "word_dict",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=repr)


def diff(left, right, limit=5):
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_l = list((a - b).elements())[:limit]
    only_r = list((b - a).elements())[:limit]
    return only_l, only_r
