"""Typed views of the desk's event log, one per event type.

The log stores a JSON object per row; each view parses only its own type with a declared schema and keeps
rows whose payload is a valid object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.json import as_bool, as_double, text_struct

# Payload keys per event type, and which of them are numbers or booleans.
EVENT_FIELDS = {
    "wallet_poll": ["wallet", "slug", "up_shares", "down_shares"],
    "latency": ["metric", "ms"],
    "gate_skip": ["slug", "side", "reason"],
    "fill": ["account", "slug", "side", "action", "shares", "amount", "expected", "actual"],
    "log": ["level", "msg"],
    "order_result": ["action", "ok", "pnl", "latency_ms"],
    "balance": ["account", "cash"],
    "chain_position": ["account", "slug", "side", "shares"],
    "redeem": ["condition_id", "status", "error", "payout", "size"],
}
NUMERIC = {"up_shares", "down_shares", "ms", "shares", "amount", "expected", "actual", "pnl", "latency_ms", "cash",
           "payout", "size"}
BOOLEAN = {"ok"}


def events_of(log: DataFrame, event_type: str) -> DataFrame:
    """Rows of one event type with a parseable payload, its keys as typed columns plus id/timestamp/source."""
    fields = EVENT_FIELDS[event_type]
    rows = log.filter(F.col("event_type") == event_type).withColumns({
        "_p": text_struct(F.col("data"), fields),
        "_ok": F.from_json(F.col("data"), "map<string,string>").isNotNull(),
    }).filter(F.col("_ok") & F.col("_p").isNotNull())
    cols = []
    for f in fields:
        c = F.col(f"_p.{f}")
        if f in NUMERIC:
            c = as_double(c)
        elif f in BOOLEAN:
            c = as_bool(c)
        cols.append(c.alias(f))
    return rows.select("id", "timestamp", "source", *cols)
