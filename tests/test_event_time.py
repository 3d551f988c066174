"""Streams that wait in event time equal their batch forms, over several landed files and across a restart."""

import os
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from keelson.operators import events as ev
from keelson.operators import ledger as lg
from keelson.operators import markets as mk
from keelson.operators import risk as rk
from keelson.operators import telemetry as tm
from keelson.operators import ticks as tk
from keelson.streaming import event_time
from keelson.streaming.sources import landed_glob, read_stream, run_to_end


def arrivals(spark, rows, order, folder, name, parts=5):
    """Write ``rows`` as files in order of arrival and return a function that lands the first n of them."""
    cuts = rows.approxQuantile(order, [i / parts for i in range(1, parts)], 0.001)
    part = sum((F.when(F.col(order) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    cached = rows.withColumn("_part", part).cache()

    def land(numbers):
        for i in numbers:
            cached.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    return land


def run(frame, out, checkpoint):
    run_to_end(frame.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
               .outputMode("append").trigger(availableNow=True).start())


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    """Ticks, ledger and catalogue; each row has the second of its arrival."""
    folder = os.path.join(data_dir, "sf0.01")
    ticks, ledger, docs = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("price_ticks", "trade_ledger", "event_docs"))
    return ticks.withColumn("at", F.unix_micros("recv_ts") / 1e6), ledger.withColumn("at", F.col("timestamp")), mk.catalog(docs)


def rounded(rows, keys):
    return {tuple(row[k] for k in keys): tuple(round(v, 6) if isinstance(v, float) else v for k, v in row.asDict().items() if k not in keys) for row in rows.collect()}


def test_each_market_closes_once_with_its_positions(spark, scratch_dir, feed):
    ticks, ledger, catalog = feed
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    land_ticks, land_trades = arrivals(spark, ticks, "at", scratch_dir, "price_ticks"), arrivals(spark, ledger, "at", scratch_dir, "trade_ledger")
    for numbers in ([0, 1], [2, 3, 4]):  # a stop and a restart
        land_trades(numbers), land_ticks(numbers)
        streams = [read_stream(spark, landed_glob(scratch_dir, name), rows.schema, 1) for name, rows in (("price_ticks", ticks), ("trade_ledger", ledger))]
        events = event_time.market_events(tk.tick_rows(streams[0]), catalog, lg.parse(streams[1]))
        run(event_time.closed_markets(events), out, checkpoint)
    closed = spark.read.parquet(out).cache()
    outcomes = tk.window_outcomes(tk.clean_ticks(ticks), catalog)
    markets = rounded(closed.select("slug", "open_price", "close_price", "winner").distinct(), ["slug"])
    assert closed.select("slug", "account", "side").distinct().count() == closed.count()
    expected = rounded(outcomes.select("slug", "open_price", "close_price", "winner"), ["slug"])
    assert len(markets) > 20 and markets == {slug: expected[slug] for slug in markets}
    settled = rounded(event_time.settled(closed), ["account", "market", "side"])
    every = rounded(rk.settlement_pnl(lg.parse(ledger), outcomes), ["account", "market", "side"])
    assert settled == {key: row for key, row in every.items() if (key[1],) in markets} and settled


def test_tick_features_stream(spark, scratch_dir, feed):
    ticks = feed[0].filter(F.col("asset").isin("btc", "eth"))
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    land = arrivals(spark, ticks, "at", scratch_dir, "price_ticks")
    for numbers in ([0, 1], [2, 3, 4]):
        land(numbers)
        stream = read_stream(spark, landed_glob(scratch_dir, "price_ticks"), ticks.schema, 1)
        run(event_time.tick_features(tk.tick_rows(stream)), out, checkpoint)
    found, clean = rounded(spark.read.parquet(out), ["seq"]), tk.clean_ticks(ticks)
    newest = clean.agg(F.max("tick_ts") - F.expr("INTERVAL 11 MINUTES")).first()[0]
    every = rounded(tk.features(clean).select(*spark.read.parquet(out).columns), ["seq"])
    finished = {(row["seq"],) for row in clean.filter(F.col("tick_ts") < newest).select("seq").collect()}
    assert spark.read.parquet(out).count() == len(found) and finished <= found.keys()
    assert {key for key in found if found[key] != every[key]} == set()


class State(dict):
    """State of one key in memory: a map, or one value under the key ``None``."""
    getValue, updateValue, removeKey = dict.get, dict.__setitem__, dict.pop

    def exists(self):
        return None in self

    def get(self):
        return self[None]

    def update(self, value):
        self[None] = value


def test_tick_features_are_scored_block_by_block():
    times = np.cumsum(np.random.default_rng(1).integers(1, 20_000_000, 2000))  # five and a half hours that arrive at once
    ticks = pd.DataFrame({"us": times, "seq": np.arange(2000), "price": 100 + np.sin(np.arange(2000))})
    timers, states = [], {"waiting": State(), "last": State()}
    features = event_time.TickFeatures([5, 300])
    features.init(SimpleNamespace(getMapState=lambda name, *_: states[name], getValueState=lambda name, *_: states[name], registerTimer=timers.append))

    def at(ms):
        return SimpleNamespace(getCurrentWatermarkInMs=lambda: ms)

    shuffled = ticks.sample(frac=1, random_state=1)
    assert list(features.handleInputRows(("btc",), iter([shuffled[:900], shuffled[900:], shuffled[:50]]), at(0))) == [] and len(timers) == 1
    half = int(times[1000] // 1000)
    found = [rows for ms in (half, 1 << 40) for rows in features.handleExpiredTimer(("btc",), at(ms), None)]
    assert len(found) > 20 and max(rows["us"].max() - rows["us"].min() for rows in found) < event_time.BLOCK_US
    whole = ticks.rename(columns={"us": "_us"}).assign(_prev_price=np.nan, _prev_us=np.nan, _idx=np.arange(1, 2001), _own=True)
    expected = event_time.kernels.features_block(whole, [5, 300], event_time.LOOKBACK_S, 30, 10)
    pd.testing.assert_frame_equal(pd.concat(found, ignore_index=True).drop(columns="asset"), expected, atol=1e-9)
    assert not states["waiting"]


def test_collapsed_log_stream(spark, scratch_dir, data_dir):
    log = spark.read.parquet(os.path.join(data_dir, "sf0.01", "bot_events.parquet")).withColumn("at", F.col("id").cast("double"))
    out, checkpoint = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "checkpoint")
    land = arrivals(spark, log, "at", scratch_dir, "bot_events")
    for numbers in ([0, 1], [2, 3, 4]):
        land(numbers)
        stream = read_stream(spark, landed_glob(scratch_dir, "bot_events"), log.schema, 1)
        run(event_time.collapsed_lines(ev.events_of(stream, "log")), out, checkpoint)
    rows = spark.read.parquet(out)
    found, every = rounded(rows, ["first_id"]), rounded(tm.collapse_repeats(ev.events_of(log, "log")).select(*rows.columns), ["first_id"])
    newest = log.agg(F.max("timestamp")).first()[0] - 700
    assert rows.count() == len(found)
    assert {key for key in found if found[key] != every.get(key)} == set()
    assert {key for key, row in every.items() if row[-1] < newest} <= found.keys()
