"""Entry decisions, sizing and open-position jobs over the feature log, the event log and the ledger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.asof import asof_join
from keelson.operators import decisions as dc
from keelson.operators import entry_policy as policy
from keelson.operators import events as ev
from keelson.operators import ledger as lg
from keelson.operators import positions as ps
from keelson.operators import risk as rk
from keelson.operators import signals as sg
from keelson.plans import trading
from keelson.session import run_folder
from keelson.sources.tables import read_table
from keelson.streaming.sources import run_to_end


def _features(spark, folder):
    return read_table(spark, folder, "feature_log")


def _events(spark, folder, kind):
    return ev.events_of(read_table(spark, folder, "bot_events"), kind)


def entry_gates(spark, folder):
    return dc.entry_gates(_features(spark, folder))


def _streaks_with_time(spark, folder) -> DataFrame:
    parsed = trading.parsed_ledger(spark, folder)
    st = rk.loss_streaks(parsed)
    res = rk.settled_results(parsed).select("id", "timestamp", "side")
    return st.join(res, "id")


def policy_screen(spark, folder):
    gates = entry_gates(spark, folder)
    return dc.policy_screen(gates, _streaks_with_time(spark, folder), _events(spark, folder, "wallet_poll"))


def entry_policy_audit(spark, folder):
    return policy.audit_entries(trading.parsed_ledger(spark, folder), _events(spark, folder, "wallet_poll"))


def first_entries(spark, folder):
    return dc.first_entries(entry_gates(spark, folder))


def first_entries_stream(spark, folder):
    """Gate decisions land as files; a stream keeps the first passing observation per market of each batch, and
    the earliest of them is the market's one entry."""
    root = run_folder(spark, "first_entries")
    decided, out = os.path.join(root, "decisions"), os.path.join(root, "entries")
    entry_gates(spark, folder).write.mode("overwrite").parquet(decided)
    schema = spark.read.parquet(decided).schema

    def process(batch: DataFrame, batch_id: int) -> None:
        dc.first_entries(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id:012d}"))

    q = spark.readStream.schema(schema).parquet(decided).writeStream.foreachBatch(process).option(
        "checkpointLocation", os.path.join(root, "_checkpoint")).trigger(availableNow=True).start()
    run_to_end(q)
    return dc.first_entries(spark.read.parquet(out).drop("batch"))


def kelly_budget(spark, folder):
    f = dc.gate_inputs(_features(spark, folder))
    return dc.kelly_budget(f, _events(spark, folder, "balance"))


def _open_cost(spark, folder) -> DataFrame:
    """An account's open cost after each fill: running sum of the change in each position's cost."""
    from pyspark.sql import Window

    from keelson.functions import running

    fills = _events(spark, folder, "fill")
    inv = rk.inventory(fills).join(fills.select("id", "timestamp"), "id")
    w = Window.partitionBy("account", "slug", "side").orderBy("timestamp", "id")
    delta = inv.withColumns({"_d": F.col("cost") - F.coalesce(F.lag("cost").over(w), F.lit(0.0))})
    total = running.sequence(delta, ["account"], ["timestamp", "id"], F.floor(F.col("timestamp") / 3600),
                             sums={"cost": F.col("_d")})
    return total.select("account", "id", (F.col("timestamp") * 1_000_000).cast("bigint").alias("_ou"),
                        F.col("run_cost").alias("open_cost"))


def exposure_sizing(spark, folder):
    f = dc.gate_inputs(_features(spark, folder))
    st = _streaks_with_time(spark, folder)
    from pyspark.sql import Window

    w = Window.partitionBy("account").orderBy("timestamp", "id").rowsBetween(-3, 0)
    parsed = trading.parsed_ledger(spark, folder)
    recent = rk.settled_results(parsed).select(
        "id", F.sum((F.col("pnl") <= 0).cast("int")).over(w).alias("recent_losses"))
    st = st.join(recent, "id")
    quality = sg.quote_quality(_features(spark, folder)).select("obs_id", F.col("score").alias("quality"))
    budgets = dc.kelly_budget(f.join(quality, "obs_id", "left"), _events(spark, folder, "balance"),
                              states=dc.account_states(_open_cost(spark, folder), st), keep=("quality",))
    return dc.exposure_sizing(budgets)


def empirical_kelly(spark, folder):
    parsed = trading.parsed_ledger(spark, folder)
    results = lg.live_closed(parsed).filter(F.col("profit_pct").isNotNull())
    candidates = lg.pair_outcomes(parsed).select("buy_id", "account", "market", "side", "kelly").filter(
        F.col("kelly").isNotNull())
    return dc.empirical_kelly(results, candidates)


def price_zones(spark, folder):
    pairs = trading.pairs(spark, folder)
    return dc.price_zones(pairs.select("buy_id", "account", "market", "side", "buy_price", "won", "pnl"), "buy_price")


def _marks(spark, folder):
    fills = _events(spark, folder, "fill")
    return ps.marks(rk.inventory(fills), fills, _features(spark, folder))


def mark_to_market(spark, folder):
    return _marks(spark, folder)


def account_profit(spark, folder):
    return ps.account_profit(_marks(spark, folder), _events(spark, folder, "balance"), read_table(spark, folder, "account_deposits"))


def position_path(spark, folder):
    return ps.position_path(_marks(spark, folder))


def exit_flags(spark, folder):
    return ps.exit_flags(position_path(spark, folder), _features(spark, folder))


def scalp_exit_flags(spark, folder):
    return ps.scalp_exit_flags(position_path(spark, folder))


def hedge_drift(spark, folder):
    return ps.hedge_drift(_marks(spark, folder), _features(spark, folder))


def holdings_reconcile(spark, folder):
    fills = _events(spark, folder, "fill")
    return ps.holdings_reconcile(_events(spark, folder, "chain_position"), rk.inventory(fills), fills)


def shortfall_corrections(spark, folder):
    fills = _events(spark, folder, "fill")
    return ps.shortfall_corrections(_events(spark, folder, "chain_position"), rk.inventory(fills), fills)


def blended_signal(spark, folder, recent: int = 30, cooldown_s: float = 60.0):
    """The older blended signal: drift probability when decisive (more than 0.02 from even), otherwise a
    composite-score probability; blended with the desk's win rate over its last ``recent`` results, with a
    lag bonus, time / cooldown / confidence / edge / momentum-agreement filters and capped Kelly size."""
    f = _features(spark, folder)
    ticks = trading.kept_ticks(spark, folder)
    bf = sg.composite(sg.book_features(f, ticks))
    drift = sg.drift_probability(f, ticks).select("obs_id", F.col("p_up").alias("p_drift"))
    s = bf.join(drift, "obs_id", "left")
    p_comp = 0.5 + 0.2 * F.tanh(3 * F.col("raw_score"))
    p = F.when(F.abs(F.col("p_drift") - 0.5) > 0.02, F.col("p_drift")).otherwise(p_comp)
    from keelson.functions import running

    parsed = trading.parsed_ledger(spark, folder)
    # Desk-wide win rate over the last ``recent`` results: running win counts carried across daily blocks and
    # the count ``recent`` positions back looked up by position.
    res = running.sequence(rk.settled_results(parsed).withColumn("_desk", F.lit(1)), ["_desk"], ["timestamp", "id"],
                           F.floor(F.col("timestamp") / 86400), sums={"wins": (F.col("pnl") > 0).cast("long")})
    res = running.value_at(res, ["_desk"], F.col("_gidx") - recent, "run_wins", "_before")
    res = res.select(
        F.lit(1).alias("_key"), (F.col("timestamp") * 1_000_000).cast("bigint").alias("_ru"),
        ((F.col("run_wins") - F.coalesce(F.col("_before"), F.lit(0)))
         / F.least(F.col("_gidx"), F.lit(recent))).alias("win_rate"),
        (F.col("pnl") <= 0).alias("last_loss"),
    )
    s = s.withColumns({"p_base": p, "_key": F.lit(1), "_u": F.unix_micros("ts")})
    j = asof_join(s, res, ["_key"], "_u", "_ru", ["win_rate", "last_loss"], name="_r")
    wr = F.coalesce(F.col("_r.win_rate"), F.lit(0.5))
    blended = 0.8 * F.col("p_base") + 0.2 * (0.5 + (wr - 0.5) * F.when(F.col("p_base") >= 0.5, 1).otherwise(-1))
    lag_bonus = F.when(F.abs(F.col("reprice_lag")) > 0.1, 0.02 * F.signum(F.col("reprice_lag"))).otherwise(0.0)
    pb = F.least(F.greatest(blended + lag_bonus, F.lit(0.01)), F.lit(0.99))
    side = F.when(pb > 0.5, "UP").when(pb < 0.5, "DOWN").otherwise("NONE")
    ask = F.when(side == "UP", F.col("up_ask")).otherwise(F.col("down_ask"))
    p_side = F.when(side == "UP", pb).otherwise(1 - pb)
    edge = p_side - ask
    conf = F.abs(pb - 0.5) * 2
    cooldown = F.coalesce(F.col("_r.last_loss"), F.lit(False)) & ((F.col("_u") - F.col("_r._us")) < cooldown_s * 1_000_000)
    mom_agree = F.signum(F.coalesce(F.col("mom_30"), F.lit(0.0))) == F.when(side == "UP", 1).otherwise(-1)
    reason = (
        F.when(F.col("t_frac") > 0.9, "too late").when(cooldown, "loss cooldown").when(conf < 0.1, "low confidence")
        .when(edge < 0.02, "low edge").when(~mom_agree, "momentum disagrees").otherwise("enter")
    )
    kelly = F.least(F.greatest((p_side - ask) / (1 - ask), F.lit(0.0)), F.lit(0.10))
    return j.select("obs_id", "slug", "ts", "raw_score", "p_drift", pb.alias("p_blended"), side.alias("side"),
                    edge.alias("edge"), reason.alias("decision"), F.when(reason == "enter", kelly).otherwise(0.0).alias(
                        "kelly_fraction"))
