"""Streams that wait in event time: market closings with their positions, tick features and collapsed log lines.

Each keeps its state per key and sets a timer on the watermark, which trails the newest row by the allowed delay.
Rows later than that are dropped, so what was emitted is final and a restart from the checkpoint repeats nothing.
Rows that came out of order are put in order before they are used; the newest ones therefore wait in state until the
feed has moved on by the allowed delay.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from keelson.operators import ledger as lg
from keelson.operators import risk as rk
from keelson.operators import tick_kernels as kernels
from keelson.operators import ticks as tk

# Group functions run in Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows can be so late.
DELAY = "10 minutes"
US = 1_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _pack(rows: pd.DataFrame) -> bytes:
    """Rows as bytes for the state, in Arrow's file format."""
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_file(pa.BufferReader(bytes(data))).read_all().to_pandas()


def _all(batches: Iterator[pd.DataFrame], kept: pd.DataFrame | None) -> pd.DataFrame | None:
    """New rows after those kept so far; None if there are neither."""
    found = [rows for rows in [kept, *batches] if rows is not None and len(rows)]
    return pd.concat(found, ignore_index=True) if found else None


# ---------------------------------------------------------------- markets that close

CLOSED = ("slug string, open_price double, close_price double, winner string, account string, side string, bought double, "
          "cost double, sold double, realized double, sold_cost double")
POSITION = ["bought", "cost", "sold", "realized", "sold_cost"]


def market_events(ticks: DataFrame, markets: DataFrame, trades: DataFrame | None = None, delay: str = DELAY) -> DataFrame:
    """Ticks inside market windows, and trades (a parsed ledger) of those markets, as one stream in event time."""
    markets = markets.select("slug", "asset", "start_ts", "end_ts")
    end = F.unix_millis("end_ts").alias("end_ms")
    nothing = [F.lit(None).cast("string").alias(c) for c in ("account", "side")] + [F.lit(0.0).alias(c) for c in POSITION]
    inside = tk.in_market_windows(ticks.withWatermark("tick_ts", delay), markets)
    events = inside.select(F.col("tick_ts").alias("ts"), "slug", end, "seq", "price", *nothing)
    if trades is None:
        return events
    live = lg.live(trades).filter(F.col("action").isin("BUY", "SELL") & F.col("account").isNotNull() & F.col("side").isNotNull())
    timed = live.withColumn("ts", F.timestamp_micros((F.col("timestamp") * US).cast("bigint"))).withWatermark("ts", delay)

    def of(action: str, column: str, name: str):
        return F.when(F.col("action") == action, F.coalesce(F.col(column), F.lit(0.0))).otherwise(0.0).alias(name)

    amounts = [of("BUY", "shares", "bought"), of("BUY", "investment", "cost"), of("SELL", "shares", "sold"),
               of("SELL", "pnl", "realized"), of("SELL", "investment", "sold_cost")]
    known = timed.withColumn("slug", F.col("market")).join(markets.select("slug", "end_ts"), "slug")
    return events.union(known.select("ts", "slug", end, F.lit(None).cast("bigint"), F.lit(None).cast("double"), "account", "side", *amounts))


def close_market(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep a market's first and last tick and its positions until its end is past, then emit them once."""
    if state.hasTimedOut:
        kept = _unpack(state.get[0])
        state.remove()
        spots = kept[kept["price"].notna()]
        opened, closed = (float(spots["price"].iloc[i]) for i in (0, -1)) if len(spots) else (None, None)
        winner = "PENDING" if not len(spots) or opened == closed else "UP" if closed > opened else "DOWN"
        held = kept[kept["account"].notna()][["account", "side", *POSITION]]
        if not len(held):
            held = pd.DataFrame([{"account": None, "side": None}], columns=held.columns)
        held = held.astype({c: "float64" for c in POSITION})
        held.insert(0, "slug", key[0])
        held.insert(1, "open_price", opened)
        held.insert(2, "close_price", closed)
        held.insert(3, "winner", winner)
        yield held
        return
    rows = _all(batches, _unpack(state.get[0]) if state.exists else None)
    if rows is None or rows["end_ms"].iloc[0] <= state.getCurrentWatermarkMs():
        return  # closed before
    spots = rows[rows["price"].notna()].sort_values(["us", "seq"]).iloc[[0, -1]] if rows["price"].notna().any() else rows[:0]
    held = rows[rows["account"].notna()].groupby(["account", "side"], as_index=False)[POSITION].sum()
    held = held.assign(end_ms=rows["end_ms"].iloc[0], us=0)
    state.update((_pack(pd.concat([spots, held], ignore_index=True)[list(rows.columns)].astype(rows.dtypes.to_dict())),))
    state.setTimeoutTimestamp(int(rows["end_ms"].iloc[0]))


def closed_markets(events: DataFrame) -> DataFrame:
    """Each market once, after its end plus the allowed delay: prices, winner and its positions, one row for each.

    A market without positions has one row without account. Markets that no tick or trade reached are never emitted."""
    rows = events.select("ts", "slug", "end_ms", F.unix_micros("ts").alias("us"), F.col("seq").cast("double").alias("seq"), "price",
                         "account", "side", *POSITION)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        return close_market(key, (batch.drop(columns="ts") for batch in batches), state)

    return rows.groupBy("slug").applyInPandasWithState(run, CLOSED, "rows binary", "append", "EventTimeTimeout")


def settled(closed: DataFrame) -> DataFrame:
    """Profit of the positions in closed markets that have a winner."""
    held = closed.filter(F.col("winner").isin("UP", "DOWN") & (F.col("bought") > 0)).withColumnRenamed("slug", "market")
    return rk.settle(held.withColumnsRenamed({x: f"_{x}" for x in POSITION}))


# ---------------------------------------------------------------- tick features

LOOKBACK_S = 300
#: Waiting ticks are kept and finished in blocks of so many microseconds.
BLOCK_US = 900 * US
#: So many new ticks are sorted into blocks at once.
SORTED = 1 << 20
TICK = np.dtype([("us", "int64"), ("seq", "int64"), ("price", "float64")])


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """The ticks of all batches, about ``SORTED`` at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        ticks = np.empty(len(batch), TICK)
        for name in TICK.names:
            ticks[name] = batch[name]
        held.append(ticks)
        if sum(map(len, held)) >= SORTED:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


class TickFeatures(StatefulProcessor):
    """Scores the ticks of an asset block by block, so no more than one block is in memory at once.

    ``waiting`` has the ticks that wait, in one or several parts of each block. ``last`` has the time of the newest finished
    tick, how many are finished, the number of the next part, and the finished ticks that later ones look back on."""

    def __init__(self, lookbacks: list[int]):
        self.lookbacks = lookbacks

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "block long, part long", "ticks binary")
        self.last = handle.getValueState("last", "done long, seen long, part long, ticks binary")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        done, seen, part, before = self.last.get() if self.last.exists() else (-(1 << 62), 0, 0, b"")
        for ticks in _parts(rows):
            ticks = ticks[ticks["us"] > done]
            ticks = ticks[np.argsort(ticks["us"], kind="stable")]
            blocks, starts = np.unique(ticks["us"] // BLOCK_US, return_index=True)
            for block, start, end in zip(blocks, starts, [*starts[1:], len(ticks)]):
                self.waiting.updateValue((int(block), part), (ticks[start:end].tobytes(),))
            part += 1
        self.last.update((done, seen, part, bytes(before)))
        yield from self.finish(key[0], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self.finish(key[0], timerValues.getCurrentWatermarkInMs())

    def finish(self, asset: str, watermark_ms: int) -> Iterator[pd.DataFrame]:
        """Score the waiting ticks up to the watermark and set a timer for the next one."""
        done, seen, next_part, before = self.last.get()
        before, until, parts = np.frombuffer(bytes(before), TICK), watermark_ms * 1000, {}
        for block, part in self.waiting.keys():
            parts.setdefault(block, []).append(part)
        for block in sorted(parts):
            if block * BLOCK_US > until:
                self.handle.registerTimer(block * BLOCK_US // 1000)
                break
            ticks = np.concatenate([np.frombuffer(bytes(self.waiting.getValue((block, part))[0]), TICK) for part in sorted(parts[block])])
            ticks = ticks[np.unique(ticks["seq"], return_index=True)[1]]
            ticks = ticks[np.lexsort((ticks["seq"], ticks["us"]))]
            ready = int(np.searchsorted(ticks["us"], until, "right"))
            if ready:
                found = np.concatenate([before, ticks[:ready]])
                # The first row is the one before all frames, or the asset's first tick.
                own = np.arange(len(found)) >= len(before)
                rows = pd.DataFrame({"seq": found["seq"], "_us": found["us"], "price": found["price"], "_prev_price": np.nan, "_prev_us": np.nan,
                                     "_idx": seen - len(before) + 1 + np.arange(len(found)), "_own": own})
                scored = kernels.features_block(rows, self.lookbacks, LOOKBACK_S, 30, 10)
                scored.insert(1, "asset", asset)
                yield scored
                seen, done = seen + ready, int(found["us"][-1])
                before = found[max(0, np.searchsorted(found["us"], done - LOOKBACK_S * US, "left") - 1):]
                for part in parts[block]:
                    self.waiting.removeKey((block, part))
                if ready < len(ticks):
                    self.waiting.updateValue((block, parts[block][0]), (ticks[ready:].tobytes(),))
            if ready < len(ticks):
                self.handle.registerTimer(math.ceil(int(ticks["us"][ready]) / 1000))
                break
        self.last.update((done, seen, next_part, before.tobytes()))


def tick_features(ticks: DataFrame, delay: str = DELAY) -> DataFrame:
    """Momentum, acceleration and volatility of each clean tick, once it is older than the allowed delay.

    Per asset the state holds the ticks of the last 300 seconds before the newest finished one, and those that wait.
    Repeated messages count once. Streams that start after this keep their state in RocksDB, which state of several parts needs."""
    lookbacks = tk.MOMENTUM_LOOKBACKS
    schema = "seq long, asset string, us long, " + ", ".join(f"mom_{x} double" for x in lookbacks) + ", accel double, vol double"
    ticks.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    timed = ticks.withWatermark("tick_ts", delay).select("tick_ts", "asset", "seq", F.unix_micros("tick_ts").alias("us"), "price")
    scored = timed.groupBy("asset").transformWithStateInPandas(TickFeatures(lookbacks), schema, "append", "EventTime")
    return scored.select("seq", "asset", F.timestamp_micros("us").alias("tick_ts"), *[F.round(f"mom_{x}", 4).alias(f"mom_{x}") for x in lookbacks],
                         "accel", "vol")


# ---------------------------------------------------------------- repeated log lines

ENTRY = "source string, first_id long, level string, msg string, repeats long, last_ts double"


def collapsed_lines(lines: DataFrame, gap_s: float = 5.0, delay: str = DELAY) -> DataFrame:
    """Adjacent equal lines of a source as one entry, emitted when a different line follows or none for ``gap_s`` seconds."""
    def run(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        kept, entry = (_unpack(state.get[0]), _unpack(state.get[1]).to_dict("records")) if state.exists else (None, [])
        rows = _all((batch.drop(columns="ts") for batch in batches), kept)
        until, finished = state.getCurrentWatermarkMs() / 1000, []
        entry = entry[0] if entry else None
        if rows is not None:
            rows = rows.sort_values(["timestamp", "id"], ignore_index=True)
            ready = int(np.searchsorted(rows["timestamp"].to_numpy(), until, "right"))
            for line in rows[:ready].to_dict("records"):
                if entry and (entry["level"], entry["msg"]) == (line["level"], line["msg"]) and line["timestamp"] - entry["last_ts"] < gap_s:
                    entry = {**entry, "repeats": entry["repeats"] + 1, "last_ts": line["timestamp"]}
                    continue
                if entry:
                    finished.append(entry)
                entry = {"source": line["source"], "first_id": line["id"], "level": line["level"], "msg": line["msg"], "repeats": 1, "last_ts": line["timestamp"]}
            rows = rows[ready:]
        if entry and entry["last_ts"] + gap_s <= until:
            finished.append(entry)
            entry = None
        waits = [] if rows is None or not len(rows) else [rows["timestamp"].iloc[0]]
        waits += [entry["last_ts"] + gap_s] if entry else []
        if waits:
            columns = ["source", "id", "timestamp", "level", "msg"]
            state.update((_pack(pd.DataFrame(columns=columns) if rows is None else rows), _pack(pd.DataFrame([entry] if entry else []))))
            state.setTimeoutTimestamp(max(math.ceil(min(waits) * 1000), state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        if finished:
            yield pd.DataFrame(finished)

    timed = lines.withColumn("ts", F.timestamp_micros((F.col("timestamp") * US).cast("bigint"))).withWatermark("ts", delay)
    return timed.select("ts", "source", "id", "timestamp", "level", "msg").groupBy("source").applyInPandasWithState(
        run, ENTRY, "rows binary, entry binary", "append", "EventTimeTimeout")
