"""Per-market quote state rebuilt from order-book messages.

A message updates one token of a market: ``book`` sets bid, ask, mid and depth (ignored without asks),
``price_change`` sets bid and ask and, when the spread is below 0.5, the mid; ``last_trade_price`` sets
the mid only while the spread is 0.5 or wider. A new mid on one side sets the other side's mid to its
complement. The update is an ordered scan per market; the same step function serves the batch form
(``applyInPandas``) and the stream form (``applyInPandasWithState``).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.json import as_double
from keelson.operators import markets as mk

# The group functions below run in Python workers; ship them by value so workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_FIELDS = ["up_bid", "up_ask", "up_mid", "up_depth", "down_bid", "down_ask", "down_mid", "down_depth", "updated_us"]
OUTPUT_SCHEMA = (
    "slug string, seq long, recv_ts timestamp, up_bid double, up_ask double, up_mid double, up_depth double, "
    "down_bid double, down_ask double, down_mid double, down_depth double"
)
STATE_SCHEMA = ", ".join(f"{c} double" for c in STATE_FIELDS)


def market_updates(messages: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """One update row per (message, catalogued token): kind, side, bid, ask, mid, depth or trade price."""
    has_ask = F.exists(F.coalesce("asks", F.array()), lambda level: as_double(level["price"]) > 0)
    books = mk.top_of_book(messages.filter(F.col("event_type") == "book").filter(has_ask), depth_levels=5)
    b = books.select(
        "seq", "recv_ts", "asset_id", F.lit("book").alias("kind"), F.col("best_bid").alias("bid"),
        F.col("best_ask").alias("ask"), "mid", (F.col("bid_depth") + F.col("ask_depth")).alias("depth"),
        F.lit(None).cast("double").alias("trade"),
    )
    pc = messages.filter(F.col("event_type") == "price_change").select(
        "seq", "recv_ts", F.explode("price_changes").alias("c")).select(
        "seq", "recv_ts", F.col("c.asset_id").alias("asset_id"), F.lit("price_change").alias("kind"),
        as_double(F.col("c.best_bid")).alias("bid"), as_double(F.col("c.best_ask")).alias("ask"),
        F.lit(None).cast("double").alias("mid"), F.lit(None).cast("double").alias("depth"),
        F.lit(None).cast("double").alias("trade"),
    )
    lt = messages.filter(F.col("event_type") == "last_trade_price").select(
        "seq", "recv_ts", "asset_id", F.lit("last_trade").alias("kind"), F.lit(None).cast("double").alias("bid"),
        F.lit(None).cast("double").alias("ask"), F.lit(None).cast("double").alias("mid"),
        F.lit(None).cast("double").alias("depth"), as_double(F.col("price")).alias("trade"),
    )
    tokens = mk.token_sides(catalog_df).select("asset_id", "slug", "side")
    return b.unionByName(pc).unionByName(lt).join(tokens, "asset_id")


def _nan(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x))


def apply_updates(state: dict, rows: pd.DataFrame, slug: str) -> tuple[dict, pd.DataFrame]:
    """Apply update rows (sorted by seq) to a market's quote state; returns the state and one output row
    per message."""
    out = []
    for r in rows.itertuples(index=False):
        s = "up" if r.side == "UP" else "down"
        o = "down" if s == "up" else "up"
        new_mid = None
        if r.kind == "book":
            state[f"{s}_bid"], state[f"{s}_ask"], state[f"{s}_depth"] = r.bid, r.ask, r.depth
            new_mid = r.mid
        elif r.kind == "price_change":
            if not _nan(r.bid):
                state[f"{s}_bid"] = r.bid
            if not _nan(r.ask):
                state[f"{s}_ask"] = r.ask
            bid, ask = state[f"{s}_bid"], state[f"{s}_ask"]
            if not _nan(bid) and not _nan(ask) and ask - bid < 0.5:
                new_mid = (bid + ask) / 2
        elif r.kind == "last_trade" and not _nan(r.trade) and 0 < r.trade < 1:
            bid, ask = state[f"{s}_bid"], state[f"{s}_ask"]
            if _nan(bid) or _nan(ask) or ask - bid >= 0.5:
                new_mid = r.trade
        if new_mid is not None and not _nan(new_mid):
            state[f"{s}_mid"] = new_mid
            state[f"{o}_mid"] = 1 - new_mid
        state["updated_us"] = float(r.recv_us)
        out.append({"slug": slug, "seq": int(r.seq), "recv_ts": r.recv_ts,
                    **{k: state[k] for k in STATE_FIELDS if k != "updated_us"}})
    frame = pd.DataFrame(out, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])
    # A price change can touch both tokens; the quote after the message is the state after its last update.
    return state, frame.drop_duplicates(subset=["seq"], keep="last")


def _empty_state() -> dict:
    return {k: float("nan") for k in STATE_FIELDS}


def _prepare(updates: DataFrame) -> DataFrame:
    return updates.select("slug", "seq", "recv_ts", F.unix_micros("recv_ts").cast("double").alias("recv_us"),
                          "side", "kind", "bid", "ask", "mid", "depth", "trade")


def quote_state(updates: DataFrame) -> DataFrame:
    """Batch form: the quote after every message, per market."""

    def per_market(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["seq", "side"])
        _, out = apply_updates(_empty_state(), pdf, pdf["slug"].iloc[0])
        return out

    return _prepare(updates).groupBy("slug").applyInPandas(per_market, OUTPUT_SCHEMA)


def quote_state_stream(updates: DataFrame) -> DataFrame:
    """Stream form: the same step with the quote kept in the state store between micro-batches."""

    def per_market(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        current = dict(zip(STATE_FIELDS, state.get)) if state.exists else _empty_state()
        pdf = pd.concat(list(pdfs)).sort_values(["seq", "side"])
        current, out = apply_updates(current, pdf, key[0])
        state.update(tuple(current[k] for k in STATE_FIELDS))
        yield out

    return _prepare(updates).groupBy("slug").applyInPandasWithState(
        per_market, OUTPUT_SCHEMA, STATE_SCHEMA, "append", "NoTimeout")
