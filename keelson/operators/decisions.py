"""Entry decisions and sizing over scored observations: the entry gates with their confirmation counter,
the second policy screen, first entries per market, Kelly budgets and exposure caps.

Stateless gates are one ``when`` chain; the confirmation counter and edge history depend on earlier
decisions in the same market, so they are an ordered fold per market (a bounded series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.asof import asof_each
from keelson.functions.mathx import clamp
from keelson.functions.scan import ordered_fold
from keelson.operators import entry_policy as policy
from keelson.operators import signals as sg

# Entry-gate settings: conviction floors by side, chop thresholds, minimum price divergence by time into
# the market, minimum edge, and the entry time in seconds.
GATE_CONFIG = {
    "conv_floor_up": 0.08, "conv_floor_down": 0.10,
    "chop_conv": 0.06, "chop_edge": 0.03, "chop_div": 0.08,
    "price_div_early": 0.03, "price_div_mid": 0.02, "price_div_late": 0.01,
    "min_edge": 0.02, "entry_time": 8,
}


def gate_inputs(features: DataFrame) -> DataFrame:
    """Features with regime, conviction (edge, weight) and time into the market."""
    f = sg.conviction(sg.regime(sg.with_market(features)))
    return f.withColumn("time_into", F.col("t_frac") * F.col("interval_secs"))


def _gate_quality(up_spread, down_spread, q_flip):
    """Quote quality as the gate scores it: depth unknown counts as none, the other mid is 1 - q."""
    return (
        0.40 * F.greatest(F.lit(0.0), 1 - (up_spread + down_spread) / 0.15)
        + 0.25
        + 0.15 * F.greatest(F.lit(0.0), 1 - q_flip)
    )


def entry_gates(features: DataFrame, cfg: dict | None = None) -> DataFrame:
    """Label each observation with the first entry gate it fails ('confirmed' when none), with the
    confirmation counter and the edge slope seen by the falling-edge gate."""
    c = {**GATE_CONFIG, **(cfg or {})}
    f = gate_inputs(features)
    side, conv, edge = F.col("signal_side"), F.col("conviction"), F.col("edge")
    q = F.coalesce(F.col("q_mid"), F.lit(0.5))
    ti = F.col("time_into")
    floor = F.when(side == "DOWN", c["conv_floor_down"]).otherwise(c["conv_floor_up"])
    div = F.abs(q - 0.5)
    min_div = F.when(ti < 45, c["price_div_early"]).when(ti < 120, c["price_div_mid"]).otherwise(c["price_div_late"])
    edge_gate = F.when(ti < 60, c["min_edge"] * 0.5).otherwise(c["min_edge"])
    up_spread = F.coalesce(F.col("up_ask") - F.col("up_bid"), F.lit(0.0))
    down_spread = F.coalesce(F.col("down_ask") - F.col("down_bid"), F.lit(0.0))
    quality = _gate_quality(up_spread, down_spread, F.col("flip_rate"))
    pre = (
        F.when(conv < floor, "conviction too low")
        .when(side == "NONE", "no directional signal")
        .when((F.col("regime") == "CHOP") & (conv < c["chop_conv"]) & (edge < c["chop_edge"]) & (div < c["chop_div"]),
              "choppy regime")
        .when((div < min_div) & (conv < 0.15) & (edge < 0.04), "price div")
        .when((edge < edge_gate) & (conv < 0.04), "edge low")
        .when((F.abs(F.coalesce(F.col("z"), F.lit(0.0))) < 0.05) & (F.col("confidence_w") < 0.10) & (conv < 0.20),
              "insufficient signal strength")
        .when(quality < 0.20, "quote quality")
        .when((quality < 0.35) & (conv < 0.15), "quote quality low conviction")
    )
    entry_time = F.when((quality < 0.30) | ((up_spread + down_spread) > 0.06),
                        F.greatest(F.lit(c["entry_time"]), F.lit(12))).otherwise(F.lit(c["entry_time"]))
    post = (
        F.when(ti < entry_time, F.when((conv < 0.10) | (edge < 0.01), F.lit("early window")))
        .when(ti < 60, F.when(conv < 0.05, F.lit("prime window")))
        .when(ti < 270, F.when(conv < 0.05, F.lit("mid-late window")))
        .otherwise(F.lit("too late"))
    )
    f = f.withColumns({"_pre": pre, "_post": post})

    def step(acc, x):
        failed_pre = x["_pre"].isNotNull()
        cnt = F.when(x["conviction"] < 0.40, acc["cnt"] + 1).otherwise(F.lit(3))
        waiting = (x["conviction"] < 0.40) & (cnt < 2)
        hist = F.slice(F.concat(acc["hist"], F.array(x["edge"])), -10, 10)
        n = F.size(hist)
        recent = F.aggregate(F.slice(hist, -5, 5), F.lit(0.0), lambda a, v: a + v) / 5
        older = F.aggregate(F.slice(hist, 1, 5), F.lit(0.0), lambda a, v: a + v) / 5
        slope = F.when(n >= 10, recent - older)
        falling = (x["time_into"] >= 20) & (x["time_into"] < 60) & (slope < -0.003) & (x["conviction"] < 0.25)
        reason = (
            F.when(failed_pre, x["_pre"]).when(waiting, F.lit("hysteresis")).when(F.coalesce(falling, F.lit(False)),
                                                                                   F.lit("declining edge slope"))
            .when(x["_post"].isNotNull(), x["_post"]).otherwise(F.lit("confirmed"))
        )
        new_cnt = F.when(failed_pre, F.lit(0)).when(waiting, cnt).when(reason != "confirmed", F.lit(0)).otherwise(cnt)
        new_hist = F.when(failed_pre | waiting, acc["hist"]).otherwise(hist)
        return {"cnt": new_cnt, "hist": new_hist, "reason": reason, "slope": F.when(failed_pre | waiting, F.lit(None)).otherwise(slope)}

    out = ordered_fold(
        f, ["slug"], ["ts", "obs_id"], ["obs_id", "conviction", "edge", "time_into", "_pre", "_post"],
        {"cnt": F.lit(0), "hist": F.array().cast("array<double>"), "reason": F.lit(None).cast("string"),
         "slope": F.lit(None).cast("double")},
        step,
        lambda st, x: {"obs_id": x["obs_id"], "gate": st["reason"], "ready_count": st["cnt"], "edge_slope": st["slope"]},
        "struct<obs_id:bigint,gate:string,ready_count:int,edge_slope:double>",
    )
    return f.select("obs_id", "slug", "ts", "t_frac", "time_into", "signal_side", "conviction", "edge", "q_mid",
                    "up_ask", "down_ask", "p_raw", "regime", "flip_rate").join(out.drop("slug"), "obs_id").withColumn(
        "passed", F.col("gate") == "confirmed")


def first_entries(decisions: DataFrame) -> DataFrame:
    """At most one entry per market: its first observation that passed every gate."""
    passed = decisions.filter("passed")
    cols = [c for c in decisions.columns if c != "slug"]
    return passed.groupBy("slug").agg(F.min_by(F.struct(*cols), F.struct("ts", "obs_id")).alias("_e")).select(
        "slug", "_e.*"
    )


def policy_screen(decisions: DataFrame, streaks: DataFrame, polls: DataFrame, streak_losses: int = 3,
                  streak_conviction: float = 0.30) -> DataFrame:
    """Second screen of the observations that passed the entry gates, for each account.

    After ``streak_losses`` losses in a row on the signal's side an account needs ``streak_conviction`` and no tracked
    wallet against it. Then come the floors for conviction, choppy markets, distance from even, drag and expected value,
    prices above even, and real money. ``streaks`` is ``loss_streaks`` with the time and side of each result.
    """
    d = decisions.filter("passed").withColumn("_u", F.unix_micros("ts"))
    opposed = policy.opposing_wallets(d.select(F.col("obs_id").alias("id"), "slug", F.col("signal_side").alias("side"), F.col("_u").alias("us")), polls)
    d = d.join(opposed.withColumnRenamed("id", "obs_id"), "obs_id", "left")
    s = streaks.select("account", (F.col("timestamp") * 1_000_000).cast("bigint").alias("_su"), "id", F.col("side").alias("streak_side"), "side_streak")
    side, conv, edge, into = F.col("signal_side"), F.col("conviction"), F.col("edge"), F.col("time_into")
    ask = F.when(side == "UP", F.col("up_ask")).otherwise(F.col("down_ask"))
    drag = F.round(F.col("up_ask") + F.col("down_ask") - 1, 9)
    p_side = F.when(side == "UP", F.col("p_raw")).otherwise(1 - F.col("p_raw"))
    ev = p_side - ask / (1 - sg.taker_fee(ask) / ask) - 0.0021
    from_even = F.abs(F.coalesce(F.col("q_mid"), F.lit(0.5)) - 0.5)
    floors = (
        F.when(conv < policy.side_floor(side), "conviction")
        .when(side == "NONE", "direction")
        .when((F.col("regime") == "CHOP") & (conv < 0.03) & (edge < 0.01) & (from_even < 0.04), "chop")
        .when((into >= 45) & (from_even < 0.01) & (conv < 0.15) & (edge < 0.04), "divergence")
        .when(drag > policy.MAX_DRAG, "drag")
        .when(ev <= F.when(ask > 0.55, 0.01).otherwise(0.005), "expected value")
        .when(policy.chased(ask, conv, into), "price chase")
        .when(conv < policy.live_floor(into), "live floor")
        .otherwise("pass")
    )
    d = d.select("obs_id", "slug", "ts", "_u", "signal_side", "conviction", drag.alias("drag"), ev.alias("ev"), "opposed_share", floors.alias("_floors"))
    j = asof_each(d, {"_st": (s, "_su", ["id", "streak_side", "side_streak"])}, "account", "_u")
    streak = F.when(F.col("_st.streak_side") == side, F.col("_st.side_streak")).otherwise(0)
    lost = (streak >= streak_losses) & ((conv < streak_conviction) | F.col("opposed_share").isNotNull())
    return j.select("obs_id", "account", "slug", "ts", "signal_side", "conviction", "drag", "ev", streak.alias("side_streak"), "opposed_share",
                    F.when(lost, "loss streak").otherwise(F.col("_floors")).alias("screen"))


# ---------------------------------------------------------------- sizing


def kelly_budget(signals: DataFrame, balances: DataFrame, max_bet: float = 5.0, max_share: float = 0.25, min_bet: float = 1.01,
                 states: dict[str, tuple[DataFrame, str, list[str]]] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stake per signal and account: quarter Kelly on the account's latest cash, at least ``min_bet`` and at most
    ``max_bet`` and ``max_share`` of the cash, less with drag and for prices near even at low conviction.

    ``signals`` needs signal_side, conviction, the model's probabilities and both asks; ``balances`` the cash readings.
    Signals without a side, with too little conviction or too much drag, and accounts without cash readings, are skipped.
    ``states`` are further figures of the accounts to look up at the signal's time, as ``asof_each`` takes them; they and the
    signals' columns in ``keep`` are added to the result.
    """
    b = balances.filter("cash is not null").select(
        "account", (F.col("timestamp") * 1_000_000).cast("bigint").alias("_bu"), "id", F.col("cash").alias("bankroll"))
    side, conv = F.col("signal_side"), F.col("conviction")
    ask = F.when(side == "UP", F.col("up_ask")).otherwise(F.col("down_ask"))
    cost = ask / (1 - sg.taker_fee(ask) / ask)
    p_up = F.coalesce("p_smooth", "p_raw")
    p = clamp(F.when(side == "UP", p_up).otherwise(1 - p_up), 0.5, 0.8)
    kelly = F.when(cost < 1, clamp((p - cost) / (1 - cost), 0.0, 1.0)).otherwise(0.0)
    drag = F.round(F.col("up_ask") + F.col("down_ask") - 1, 9)
    for_drag = F.when(drag > 0.015, F.greatest(F.lit(0.35), 1 - (drag - 0.015) / 0.035)).otherwise(1.0)
    near_even = F.when(ask.between(0.50, 0.58) & (conv < 0.15), 0.5).when((ask > 0.58) & (ask <= 0.65) & (conv < 0.25), 0.6).otherwise(1.0)
    sound = (side != "NONE") & (conv >= 0.03) & (drag <= 0.05) & ask.isNotNull()
    s = signals.select("obs_id", "slug", "ts", F.unix_micros("ts").alias("_u"), "signal_side", kelly.alias("kelly"), for_drag.alias("_for_drag"),
                       near_even.alias("_near_even"), sound.alias("_sound"), *keep)
    j = asof_each(s, {"_b": (b, "_bu", ["id", "bankroll"]), **(states or {})}, "account", "_u")
    bank = F.col("_b.bankroll")
    budget = F.least(F.greatest(0.25 * F.col("kelly") * bank, F.lit(min_bet)), F.lit(max_bet), max_share * bank) * F.col("_for_drag") * F.col("_near_even")
    bet = F.coalesce(F.col("_sound") & (bank > 0), F.lit(False))
    return j.select("obs_id", "account", "slug", "ts", "signal_side", "kelly", bank.alias("bankroll"), F.when(bet, F.round(budget, 2)).otherwise(0.0).alias("budget"),
                    F.when(bet, "BET").otherwise("SKIP").alias("action"), *(states or {}), *keep)


def account_states(open_cost: DataFrame, streaks: DataFrame) -> dict[str, tuple[DataFrame, str, list[str]]]:
    """What ``exposure_sizing`` needs to know of each account besides its cash, for ``kelly_budget`` to look up."""
    st = streaks.select("account", (F.col("timestamp") * 1_000_000).cast("bigint").alias("_su"), "id", "loss_streak", "recent_losses")
    return {"exposure": (open_cost, "_ou", ["id", "open_cost"]), "streak": (st, "_su", ["id", "loss_streak", "recent_losses"])}


def exposure_sizing(budgets: DataFrame, max_open_share: float = 0.40) -> DataFrame:
    """Cap each stake by 40% of the account's bankroll less its open cost, scale by its loss streak, halve it between
    01:00 and 03:00 New York after 2 losses in the last 4 results, and again when quote quality is below 0.5.

    ``budgets`` is ``kelly_budget`` with the ``account_states`` and each signal's ``quality``."""
    room = F.greatest(F.lit(0.0), max_open_share * F.col("bankroll") - F.coalesce(F.col("exposure.open_cost"), F.lit(0.0)))
    ls = F.coalesce(F.col("streak.loss_streak"), F.lit(0))
    scale = F.when(ls <= 0, 1.0).when(ls == 1, 0.85).when(ls == 2, 0.75).when(ls == 3, 0.65).otherwise(0.5)
    hour = F.hour(F.from_utc_timestamp("ts", "America/New_York"))
    night = (hour >= 1) & (hour < 3) & (F.coalesce(F.col("streak.recent_losses"), F.lit(0)) >= 2)
    stake = F.least(F.col("budget"), room) * scale
    stake = F.when(night, stake * 0.5).otherwise(stake)
    stake = F.when(F.coalesce(F.col("quality"), F.lit(1.0)) < 0.5, stake * 0.5).otherwise(stake)
    return budgets.select("obs_id", "account", "slug", "ts", "budget", F.col("exposure.open_cost").alias("open_cost"),
                          ls.alias("loss_streak"), "quality", stake.alias("stake"))


def empirical_kelly(results: DataFrame, candidates: DataFrame, min_trades: int = 5) -> DataFrame:
    """Shrink each candidate's Kelly by the noise of its account's past returns:
    x 0.67 * max(0.15, 1 - cv), cv = population deviation / |mean| (2 when the mean is near 0);
    below ``min_trades`` results use quarter Kelly."""
    stats = results.groupBy("account").agg(
        F.avg("profit_pct").alias("_m"), F.stddev_pop("profit_pct").alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    cv = F.when(F.abs(F.col("_m")) < 1e-9, F.lit(2.0)).otherwise(F.col("_sd") / F.abs(F.col("_m")))
    j = candidates.join(stats, "account", "left")
    shrink = F.when(F.coalesce(F.col("_n"), F.lit(0)) < min_trades, F.lit(0.25)).otherwise(
        0.67 * F.greatest(F.lit(0.15), 1 - cv))
    return j.select("*", cv.alias("cv"), shrink.alias("shrink"), (F.col("kelly") * shrink).alias("kelly_adj")).drop(
        "_m", "_sd", "_n")


# Price zones of a buy price, lowest first: (upper edge, zone, taker bias, grade, size multiplier).
PRICE_ZONES = [
    (0.10, "extreme_longshot", -0.57, "avoid", 0.0),
    (0.20, "cheap_value", -0.20, "good", 1.2),
    (0.30, "value", -0.10, "best", 1.3),
    (0.55, "efficient_mid", -0.025, "poor", 0.6),
    (0.75, "high_prob", -0.05, "decent", 1.0),
    (None, "expensive", -0.02, "avoid", 0.0),
]


def price_zones(trades: DataFrame, price_col: str = "price") -> DataFrame:
    """Tag each trade with its price zone, taker bias, grade and size multiplier (six left-closed zones)."""
    z = None
    for hi, zone, bias, grade, mult in PRICE_ZONES:
        v = F.struct(F.lit(zone).alias("zone"), F.lit(bias).alias("taker_bias"), F.lit(grade).alias("grade"),
                     F.lit(mult).alias("size_multiplier"))
        cond = F.lit(True) if hi is None else F.col(price_col) < hi
        z = F.when(cond, v) if z is None else z.when(cond, v)
    return trades.withColumn("_z", F.when(F.col(price_col).isNotNull(), z)).select("*", "_z.*").drop("_z")
