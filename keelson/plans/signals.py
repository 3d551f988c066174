"""Signal, risk and telemetry jobs over the feature log, the event log, ticks and the ledger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import backtest, cash, weight_fit
from keelson.operators import events as ev
from keelson.operators import risk as rk
from keelson.operators import signals as sg
from keelson.operators import telemetry as tm
from keelson.plans import trading
from keelson.session import run_folder, work_root
from keelson.sources.tables import read_table


def features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feature_log")


def bot_events(spark: SparkSession, folder: str, event_type: str) -> DataFrame:
    return ev.events_of(read_table(spark, folder, "bot_events"), event_type)


# ---------------------------------------------------------------- feature-log signals


def probability_regime(spark, folder):
    return sg.regime(features(spark, folder)).select("obs_id", "slug", "flip_rate", "regime")


def smoothed_probability(spark, folder):
    return sg.smoothed(features(spark, folder))


def quote_quality(spark, folder):
    return sg.quote_quality(features(spark, folder)).select("obs_id", "slug", "score")


def net_value_after_fees(spark, folder):
    return sg.net_value(features(spark, folder)).select("obs_id", "cost_up", "cost_down", "ev_up", "ev_down", "ev_pair")


def downsampled_history(spark, folder):
    return sg.downsample(features(spark, folder)).select("obs_id", "slug", "ts", "q_mid", "p_raw")


def price_snapshot_history(spark, folder, as_of=None, hours: float = 24.0, market: str | None = None):
    return sg.snapshot_history(features(spark, folder), as_of, hours, market)


def drift_probability(spark, folder):
    return sg.drift_probability(features(spark, folder), trading.clean_ticks(spark, folder)).select(
        "obs_id", "slug", "ts", "p_up"
    )


def training_rows(spark, folder) -> DataFrame:
    return sg.training_set(features(spark, folder), trading.outcomes(spark, folder))


def training_set(spark, folder, out_dir: str | None = None):
    """Write the labelled training rows as Parquet files and return them."""
    out_dir = out_dir or run_folder(spark, "training_set")
    training_rows(spark, folder).select(*sg.TRAINING_COLUMNS).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def direction_model(spark, folder):
    return sg.direction_model(training_rows(spark, folder))


def market_calibration(spark, folder):
    return sg.market_calibration(training_rows(spark, folder))


def book_features(spark, folder):
    return sg.book_features(features(spark, folder), trading.kept_ticks(spark, folder))


def composite_signal(spark, folder, mode: str = "composite"):
    bf = book_features(spark, folder)
    return sg.composite(bf, mode).select("obs_id", "slug", "ts", "phase", "mode", *sg.COMPOSITE_INPUTS, "raw_score")


def logit_probability(spark, folder):
    return sg.logit_probability(book_features(spark, folder)).select(
        "obs_id", "slug", "ts", "q_mid", "z_tick", "logit_shift", "p_logit"
    )


def signal_conviction(spark, folder):
    return conviction_rows(spark, folder).select("obs_id", "slug", "ts", "signal_side", "edge", "conviction")


def conviction_rows(spark, folder, ticks: DataFrame | None = None) -> DataFrame:
    """Feature rows with their conviction, which the drift model's side raises or lowers."""
    rows = features(spark, folder)
    return sg.conviction(sg.regime(rows), drift=sg.drift_probability(rows, trading.kept_ticks(spark, folder) if ticks is None else ticks))


def walk_forward_backtest(spark, folder):
    ticks = trading.kept_ticks(spark, folder)
    return backtest.walk_forward(sg.net_value(conviction_rows(spark, folder, ticks)), trading.kept(trading.outcomes(spark, folder, ticks), "outcomes"))


def momentum_weight_fit(spark, folder):
    work_root(spark)  # rows are kept in a checkpoint between the steps
    return weight_fit.fit_momentum_weight(training_rows(spark, folder))


def schedule_nudge(spark, folder):
    f = sg.smoothed(features(spark, folder)).join(features(spark, folder).select("obs_id", "ts"), "obs_id")
    return sg.schedule_nudge(f).select(
        "obs_id", "slug", "ts", "p_smooth", "bias_active", "p_nudged", "side_nudged", "hour_ny", "hour_allowed"
    )


# ---------------------------------------------------------------- event-log telemetry and positions


def gate_funnel(spark, folder):
    return tm.gate_funnel(bot_events(spark, folder, "gate_skip"))


def wallet_flow(spark, folder):
    return rk.wallet_flow(bot_events(spark, folder, "wallet_poll"))


def wallet_direction(spark, folder):
    return rk.wallet_direction(bot_events(spark, folder, "wallet_poll"))


def position_inventory(spark, folder):
    return rk.inventory(bot_events(spark, folder, "fill"))


def balance_events(spark, folder):
    return rk.balance_events(bot_events(spark, folder, "balance"), trading.parsed_ledger(spark, folder))


def cash_reconcile(spark, folder):
    records = cash.money_records(read_table(spark, folder, "account_deposits"), bot_events(spark, folder, "fill"),
                                 trading.parsed_ledger(spark, folder))
    return cash.reconcile_cash(bot_events(spark, folder, "balance"), records)


def redemption_backlog(spark, folder):
    return tm.redemption_backlog(bot_events(spark, folder, "redeem"))


def latency_percentiles(spark, folder):
    return tm.latency_percentiles(bot_events(spark, folder, "latency"))


def latency_percentiles_approx(spark, folder):
    return tm.latency_percentiles_approx(bot_events(spark, folder, "latency"))


def fill_slippage(spark, folder):
    return tm.fill_slippage(bot_events(spark, folder, "fill"))


def action_success_rates(spark, folder):
    return tm.success_rates(bot_events(spark, folder, "order_result"))


def collapsed_log(spark, folder):
    return tm.collapse_repeats(bot_events(spark, folder, "log")).select(
        "source", "first_id", "level", "msg", "repeats", "last_ts"
    )


# ---------------------------------------------------------------- settled results


def loss_streaks(spark, folder):
    return rk.loss_streaks(trading.parsed_ledger(spark, folder))


def equity_curve(spark, folder, start_bankroll: float = 20.0):
    return rk.equity_curve(trading.parsed_ledger(spark, folder), start_bankroll)


def bootstrap_drawdown(spark, folder):
    return rk.bootstrap_drawdown(trading.parsed_ledger(spark, folder))


def settlement_pnl(spark, folder):
    return rk.settlement_pnl(trading.parsed_ledger(spark, folder), trading.outcomes(spark, folder))
