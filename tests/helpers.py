"""Comparison helpers: results as bags of normalised tuples."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

FEEDS = ("txn_feed", "txn_updates", "accounts", "customers", "loans", "cards", "fraud_labels", "branches",
         "opening_balances")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(df.collect())


def duckdb_bag(sql: str, source_dir: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(source_dir, name)}.parquet')")
    return bag(con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5):
    return list((a - b).items())[:limit], list((b - a).items())[:limit]
