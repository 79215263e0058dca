"""Helpers to compare Spark results with DuckDB results or Python models as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "staff_feed",
    "period_feed",
    "quota_feed",
    "holiday_feed",
    "leave_feed",
    "message_records",
    "word_lists",
    "outbox_files",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        return ("dec", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag([tuple(r) for r in df.collect()])


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only left ({sum((a - b).values())}): {only_a}\nonly right ({sum((b - a).values())}): {only_b}"
