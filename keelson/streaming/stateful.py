"""Keyed stateful streams for ordered recurrences (smoothing per market, inventory per position).

Rows of a key arriving in one micro-batch are applied in event order on top of the state kept from
earlier batches (``applyInPandasWithState``). Landed files are expected in arrival order, so a key's rows
in a later batch come after those already applied.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Group functions run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SMOOTH_OUT = "obs_id long, slug string, p_smooth double, side string"
INVENTORY_OUT = ("id long, account string, slug string, side string, shares double, cost double, realized double, "
                 "avg_price double")


def smooth_step(s: float, rows: pd.DataFrame) -> tuple[float, list[tuple]]:
    out = []
    for r in rows.itertuples(index=False):
        t = r.t_frac
        a = 0.2 + 0.2 * t if t <= 0.8 else 0.35 + 1.75 * (t - 0.8)
        if r.p_raw is not None and r.p_raw == r.p_raw:
            s = s + a * (r.p_raw - s)
        side = "UP" if s > 0.505 else "DOWN" if s < 0.495 else "NONE"
        out.append((int(r.obs_id), r.slug, s, side))
    return s, out


def smoothed_stream(features: DataFrame) -> DataFrame:
    def per_market(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        s = state.get[0] if state.exists else 0.5
        pdf = pd.concat(list(pdfs)).sort_values(["ts_us", "obs_id"])
        s, out = smooth_step(s, pdf)
        state.update((s,))
        yield pd.DataFrame(out, columns=["obs_id", "slug", "p_smooth", "side"])

    rows = features.select("obs_id", "slug", F.unix_micros("ts").alias("ts_us"), "t_frac", "p_raw")
    return rows.groupBy("slug").applyInPandasWithState(per_market, SMOOTH_OUT, "s double", "append", "NoTimeout")


def inventory_step(state: tuple[float, float, float], rows: pd.DataFrame, key: tuple) -> tuple[tuple, list[tuple]]:
    shares, cost, realized = state
    out = []
    for r in rows.itertuples(index=False):
        s = 0.0 if r.shares != r.shares or r.shares is None else float(r.shares)
        amt = 0.0 if r.amount != r.amount or r.amount is None else float(r.amount)
        if r.action == "BUY":
            shares, cost = shares + s, cost + amt
        else:
            removed = cost * min(1.0, s / shares) if shares > 0 else 0.0
            realized += amt - removed
            shares, cost = max(0.0, shares - s), max(0.0, cost - removed)
        out.append((int(r.id), *key, shares, cost, realized, cost / shares if shares != 0 else None))
    return (shares, cost, realized), out


def inventory_stream(fills: DataFrame) -> DataFrame:
    def per_position(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        current = tuple(state.get) if state.exists else (0.0, 0.0, 0.0)
        pdf = pd.concat(list(pdfs)).sort_values(["timestamp", "id"])
        current, out = inventory_step(current, pdf, key)
        state.update(current)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in INVENTORY_OUT.split(", ")])

    rows = fills.filter(F.col("action").isin("BUY", "SELL")).select(
        "account", "slug", "side", "id", "timestamp", "action", "shares", "amount")
    return rows.groupBy("account", "slug", "side").applyInPandasWithState(
        per_position, INVENTORY_OUT, "shares double, cost double, realized double", "append", "NoTimeout")
