"""Run reference SQL in DuckDB over landed tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "retail_feed", "daily_prices", "companies", "stock_trades", "work_order_events", "delivery_sites",
    "trade_ledger", "bot_events", "feature_log", "price_ticks", "book_messages", "event_docs", "events",
]


def duck_rows(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_rows, duck, label: str = "") -> None:
    a, b = normalized(spark_rows), normalized(duck)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from the reference"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)), f"{label}: {x} != {y}"


def _close(u, v) -> bool:
    """Equal, with floats allowed to differ in the last places from a different summation order."""
    if isinstance(u, float) and isinstance(v, float):
        return math.isclose(u, v, rel_tol=1e-9, abs_tol=2e-6)
    return u == v
