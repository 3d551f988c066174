"""Streaming jobs run end to end over a folder of landed tables.

Each function starts the stream with an ``availableNow`` trigger (drain what has landed, then stop),
waits for it, and returns the resulting table, so it behaves like a scheduled incremental job. Run it
again with the same checkpoint and only newly landed files are processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import ledger as lg
from keelson.operators import markets as mk
from keelson.operators import risk as rk
from keelson.operators import ticks as tk
from keelson.session import run_folder
from keelson.sources.tables import table_path
from keelson.streaming import event_time, jobs
from keelson.streaming.sources import landed_glob, read_stream, run_to_end


def _stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(table_path(folder, name)).schema
    return read_stream(spark, landed_glob(folder, name), schema, max_files)


def _dirs(spark: SparkSession, job: str) -> tuple[str, str]:
    root = run_folder(spark, job)
    return os.path.join(root, "out"), os.path.join(root, "_checkpoint")


def retail_feed(spark: SparkSession, folder: str, out_dir: str | None = None, checkpoint: str | None = None):
    out, ck = _dirs(spark, "retail_stream")
    out, ck = out_dir or out, checkpoint or ck
    run_to_end(jobs.retail_feed_stream(_stream(spark, folder, "retail_feed"), out, ck))
    return spark.read.parquet(os.path.join(out, "fact_sales")).select(*jobs.RETAIL_FACT_COLUMNS)


def ledger_append(spark: SparkSession, folder: str, table_dir: str | None = None, checkpoint: str | None = None):
    out, ck = _dirs(spark, "ledger_append")
    out, ck = table_dir or out, checkpoint or ck
    run_to_end(jobs.ledger_append_stream(_stream(spark, folder, "trade_ledger"), out, ck))
    return spark.read.parquet(out).select(
        "id", "timestamp", "trade_date", "market", "account", "asset", "shares", "investment",
        "expected_profit", "profit_pct", "dry_run", "extra",
    )


def clean_ticks(spark: SparkSession, folder: str, table_dir: str | None = None, checkpoint: str | None = None):
    out, ck = _dirs(spark, "clean_ticks")
    out, ck = table_dir or out, checkpoint or ck
    run_to_end(jobs.clean_ticks_stream(_stream(spark, folder, "price_ticks"), out, ck))
    return spark.read.parquet(out).select("seq", "asset", "source", "tick_ts", "price")


def _outcomes(spark: SparkSession, folder: str, out: str, ck: str) -> DataFrame:
    catalog = mk.catalog(spark.read.parquet(table_path(folder, "event_docs")))
    ticks = tk.tick_rows(_stream(spark, folder, "price_ticks"))
    run_to_end(jobs.window_outcomes_stream(ticks, catalog, out, ck))
    return jobs.outcomes_from_sink(spark, out, catalog)


def closed_markets(spark: SparkSession, folder: str, out: str, ck: str) -> DataFrame:
    """Each market once, as the ticks pass its end by the allowed delay, with its outcome and live positions."""
    catalog = mk.catalog(spark.read.parquet(table_path(folder, "event_docs")))
    ticks, trades = _stream(spark, folder, "price_ticks"), _stream(spark, folder, "trade_ledger")
    return _run(spark, event_time.closed_markets(event_time.market_events(tk.tick_rows(ticks), catalog, lg.parse(trades))), out, ck)


def window_outcomes(spark: SparkSession, folder: str):
    """Outcome of every market. ``closed`` in the run's folder gets each market once, as soon as it closes; the result
    also has markets still open when the feed ends, and counts ticks that came too late for ``closed``."""
    out, ck = _dirs(spark, "window_outcomes")
    closed_markets(spark, folder, os.path.join(out, "closed"), os.path.join(ck, "closed"))
    out, ck = os.path.join(out, "spots"), os.path.join(ck, "spots")
    return _outcomes(spark, folder, out, ck).select(
        "slug", "asset", "start_ts", "open_price", "close_price", "winner"
    )


def settlement_pnl(spark: SparkSession, folder: str):
    """Profit of the ledger's positions by the outcomes that the whole tick feed gives.

    ``settled`` in the run's folder gets each position once, as soon as its market closes."""
    out, ck = _dirs(spark, "settlement")
    closed = closed_markets(spark, folder, os.path.join(out, "closed"), os.path.join(ck, "closed"))
    event_time.settled(closed).write.parquet(os.path.join(out, "settled"))
    out, ck = os.path.join(out, "spots"), os.path.join(ck, "spots")
    parsed = lg.parse(spark.read.parquet(table_path(folder, "trade_ledger")))
    settled = rk.settlement_pnl(parsed, _outcomes(spark, folder, out, ck))
    return settled.select("account", "market", "side", "pnl", "result")


def latest_route_alert(spark: SparkSession, folder: str, delete_below: float = 25.0):
    """Current alert per (stop, route) over the alert stream; alerts below ``delete_below`` are deletions."""
    out, ck = _dirs(spark, "route_alerts")
    alerts = _stream(spark, folder, "events").select(
        F.col("user_id").alias("stop_id"), F.col("event_type").alias("route_id"),
        F.col("event_id").alias("alert_id"), F.col("ts").cast("timestamp").alias("alert_time"),
        F.col("value").alias("alert_value"),
    ).filter(F.col("alert_value") >= delete_below)
    keys, order = ["stop_id", "route_id"], ["alert_time", "alert_id"]
    run_to_end(jobs.latest_state_stream(alerts, keys, order, ["alert_value"], out, ck))
    state = jobs.current_state(spark, out, keys, order)
    return state.select("stop_id", "route_id", "alert_id", "alert_time", "alert_value")


def action_success_rates(spark: SparkSession, folder: str):
    out, ck = _dirs(spark, "success_rates")
    run_to_end(jobs.success_rates_stream(_stream(spark, folder, "bot_events"), out, ck))
    return jobs.success_rates_from_sink(spark, out)


def quote_state(spark: SparkSession, folder: str):
    """Rebuild each market's quote after every order-book message, as a stream keyed by market."""
    from keelson.operators import quotes as qt

    out, ck = _dirs(spark, "quote_state")
    catalog = mk.catalog(spark.read.parquet(table_path(folder, "event_docs")))
    updates = qt.market_updates(_stream(spark, folder, "book_messages"), catalog)
    q = qt.quote_state_stream(updates).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", ck).outputMode("append").trigger(availableNow=True).start()
    run_to_end(q)
    return spark.read.parquet(out)


def signal_to_settlement(spark: SparkSession, folder: str):
    """The trading data flow as incremental jobs over one landing folder: clean ticks, market outcomes and
    quote state stream in; gate decisions and first entries are computed per market; positions from
    fills are settled against the streamed outcomes. Returns one row per stage with its row count and
    table path."""
    from keelson.operators import decisions as dc
    from keelson.operators import events as ev

    root = run_folder(spark, "signal_to_settlement")
    stages = {}
    ticks_dir = os.path.join(root, "clean_ticks")
    run_to_end(jobs.clean_ticks_stream(_stream(spark, folder, "price_ticks"), ticks_dir,
                                       os.path.join(root, "_ck", "ticks")))
    stages["clean_ticks"] = ticks_dir
    catalog = mk.catalog(spark.read.parquet(table_path(folder, "event_docs")))
    spots_dir = os.path.join(root, "market_spots")
    ticks_stream = spark.readStream.schema(spark.read.parquet(ticks_dir).schema).parquet(ticks_dir)
    run_to_end(jobs.window_outcomes_stream(ticks_stream, catalog, spots_dir, os.path.join(root, "_ck", "outcomes")))
    stages["outcomes"] = os.path.join(root, "outcomes")
    jobs.outcomes_from_sink(spark, spots_dir, catalog).write.mode("overwrite").parquet(stages["outcomes"])
    features = spark.read.parquet(table_path(folder, "feature_log"))
    decisions = dc.entry_gates(features)
    stages["decisions"] = os.path.join(root, "decisions")
    decisions.write.mode("overwrite").parquet(stages["decisions"])
    stages["entries"] = os.path.join(root, "entries")
    dc.first_entries(spark.read.parquet(stages["decisions"])).write.mode("overwrite").parquet(stages["entries"])
    fills = ev.events_of(spark.read.parquet(table_path(folder, "bot_events")), "fill")
    stages["positions"] = os.path.join(root, "positions")
    rk.inventory(fills).write.mode("overwrite").parquet(stages["positions"])
    outcomes = spark.read.parquet(stages["outcomes"])
    parsed = lg.parse(spark.read.parquet(table_path(folder, "trade_ledger")))
    stages["settlements"] = os.path.join(root, "settlements")
    rk.settlement_pnl(parsed, outcomes).write.mode("overwrite").parquet(stages["settlements"])
    rows = [(name, spark.read.parquet(path).count(), path) for name, path in stages.items()]
    return spark.createDataFrame(rows, "stage string, rows bigint, path string")


def _state_stream(spark: SparkSession, frame: DataFrame, job: str) -> DataFrame:
    return _run(spark, frame, *_dirs(spark, job))


def _run(spark: SparkSession, frame: DataFrame, out: str, ck: str) -> DataFrame:
    q = frame.writeStream.format("parquet").option("path", out).option("checkpointLocation", ck).outputMode(
        "append").trigger(availableNow=True).start()
    run_to_end(q)
    return spark.read.parquet(out)


def smoothed_probability(spark: SparkSession, folder: str):
    """Smoothed probability per market from the feature-log stream, the state kept per market."""
    from keelson.streaming import stateful

    return _state_stream(spark, stateful.smoothed_stream(_stream(spark, folder, "feature_log")), "smoothed")


def tick_features(spark: SparkSession, folder: str):
    """Momentum, acceleration and volatility per tick from the tick stream; the last ten minutes wait for later ticks."""
    return _state_stream(spark, event_time.tick_features(tk.tick_rows(_stream(spark, folder, "price_ticks"))), "tick_features")


def collapsed_log(spark: SparkSession, folder: str):
    """Repeated log lines as one entry, written once it is closed; the last ten minutes wait for later lines."""
    from keelson.operators import events as ev

    return _state_stream(spark, event_time.collapsed_lines(ev.events_of(_stream(spark, folder, "bot_events"), "log")), "collapsed_log")


def position_inventory(spark: SparkSession, folder: str):
    """Running position per (account, market, side) from the event-log stream of fills."""
    from keelson.operators import events as ev
    from keelson.streaming import stateful

    fills = ev.events_of(_stream(spark, folder, "bot_events"), "fill")
    return _state_stream(spark, stateful.inventory_stream(fills), "inventory")


def gate_funnel(spark: SparkSession, folder: str):
    """Blocked observations per gate key, maintained over the event-log stream."""
    from keelson.operators import events as ev
    from keelson.operators import telemetry as tm

    out, ck = _dirs(spark, "gate_funnel")
    counts = tm.gate_funnel(ev.events_of(_stream(spark, folder, "bot_events"), "gate_skip"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}"))

    q = counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", ck).trigger(
        availableNow=True).start()
    run_to_end(q)
    return jobs.current_state(spark, out, ["gate_key"], []).select("gate_key", "blocked")


def order_detail_merge(spark: SparkSession, folder: str, last_refresh: str = "1970-01-03 00:00:00"):
    """The curated merge fed by a stream of status-event files: each micro-batch is merged newer-wins, so
    replaying a batch after a restart changes nothing."""
    from keelson.plans import delivery

    root, ck = _dirs(spark, "order_detail_stream")

    def process(batch: DataFrame, batch_id: int) -> None:
        delivery.merge_order_detail(batch, root, last_refresh)

    q = _stream(spark, folder, "work_order_events").writeStream.foreachBatch(process).option(
        "checkpointLocation", ck).trigger(availableNow=True).start()
    run_to_end(q)
    return delivery.read_curated(spark, root)
