"""Open positions over time: marks against quotes, path statistics, exit flags, hedge drift and
reconciliation with chain-reported holdings. These report on recorded fills; they place no orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import running
from keelson.functions.asof import asof_join
from keelson.operators import signals as sg

US = 1_000_000


def quotes_by_side(features: DataFrame) -> DataFrame:
    """Feature-log quotes as one row per (slug, side, time): bid, ask, mid and the model's probability of
    that side."""
    f = sg.with_market(features)
    sides = F.explode(F.array(
        F.struct(F.lit("UP").alias("side"), F.col("up_bid").alias("bid"), F.col("up_ask").alias("ask"),
                 F.col("p_raw").alias("p_side")),
        F.struct(F.lit("DOWN").alias("side"), F.col("down_bid").alias("bid"), F.col("down_ask").alias("ask"),
                 (1 - F.col("p_raw")).alias("p_side")),
    ))
    q = f.select("obs_id", "slug", "ts", "t_frac", "secs_left", "p_raw", sides.alias("_s")).select(
        "obs_id", "slug", "ts", "t_frac", "secs_left", "p_raw", "_s.*")
    return q.withColumn("mid", F.when(F.col("bid").isNotNull() & F.col("ask").isNotNull(),
                                      (F.col("bid") + F.col("ask")) / 2).otherwise(F.coalesce("bid", "ask")))


def marks(inventory: DataFrame, fills: DataFrame, features: DataFrame) -> DataFrame:
    """Every open position valued at every quote of its market.

    Quotes meet the positions of their market through an equi join on (slug, side) with the position keys
    (a handful of accounts per market); the position state in force at the quote time is then attached
    with an as-of join, so no quote is paired with every fill.
    """
    inv = inventory.join(fills.select("id", "timestamp"), "id").withColumn(
        "_iu", (F.col("timestamp") * US).cast("bigint"))
    keys = inv.select("account", "slug", "side").distinct()
    q = quotes_by_side(features).join(keys, ["slug", "side"]).withColumn("_qu", F.unix_micros("ts"))
    j = asof_join(q, inv, ["account", "slug", "side"], "_qu", "_iu", ["shares", "cost", "realized"],
                  name="_pos")
    j = j.filter(F.col("_pos.shares") > 0)
    price = F.coalesce(F.when(F.col("bid") > 0, F.col("bid")), F.col("mid"))
    value = F.col("_pos.shares") * price
    fee = sg.taker_fee(F.col("bid"))
    return j.select(
        "account", "slug", "side", "obs_id", "ts", "t_frac", "secs_left", "bid", "ask", "mid", "p_side", "p_raw",
        F.col("_pos.shares").alias("shares"), F.col("_pos.cost").alias("cost"), F.col("_pos.realized").alias("realized"),
        value.alias("value"),
        (value - F.col("_pos.cost")).alias("unrealized"),
        (F.col("_pos.shares") * (F.col("bid") - fee)).alias("liquidation_value"),
        (F.col("p_side") * F.col("_pos.shares") - F.col("_pos.cost") + F.col("_pos.realized")).alias("expected_settle_pnl"),
        F.try_divide(value, F.col("_pos.cost")).alias("mark_to_cost"),
    )


def account_profit(m: DataFrame, readings: DataFrame, deposits: DataFrame) -> DataFrame:
    """For each cash reading: what the account's open positions are worth, and its profit beyond what was paid in.

    A position counts with its latest mark until its market ends. Marks, closings, deposits and readings form one
    series per account, in which every mark only adds its change in value; running sums give the account's state at
    each reading, day by day, without gathering an account in one task.
    """
    position = Window.partitionBy("account", "slug", "side").orderBy("ts", "obs_id")
    valued = m.withColumn("value", F.coalesce("value", F.lit(0.0)))
    changes = valued.select("account", (F.unix_micros("ts") / US).alias("at"), (F.col("value") - F.coalesce(F.lag("value").over(position), F.lit(0.0))).alias("open"))
    last = valued.groupBy("account", "slug", "side").agg(F.max_by(F.struct("value", (F.unix_micros("ts") / US + F.col("secs_left")).alias("end")), F.struct("ts", "obs_id")).alias("last"))
    ended = last.select("account", F.col("last.end").alias("at"), (-F.col("last.value")).alias("open"))
    paid = deposits.select("account", (F.unix_micros("ts") / US).alias("at"), F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("paid"))
    read = readings.filter("cash IS NOT NULL").select("account", F.col("timestamp").alias("at"), "id", "cash")
    series = changes.unionByName(ended).unionByName(paid, True).unionByName(read, True)
    sums = {name: F.coalesce(F.col(name), F.lit(0.0)) for name in ("open", "paid")}
    summed = running.sequence(series, ["account"], ["at", "id"], F.floor(F.col("at") / 86400), sums)  # readings come last at equal times
    return summed.filter("id IS NOT NULL").select(
        "id", "account", "cash", F.col("run_open").alias("open_value"), F.col("run_paid").alias("deposited"),
        (F.col("cash") + F.col("run_open") - F.col("run_paid")).alias("profit"))


def position_path(m: DataFrame, lag_from_s: int = 15, lag_to_s: int = 30) -> DataFrame:
    """Per position over time: peak profit at the bid, seconds the model has opposed it without a break,
    and the latest mark-to-cost ratio that is ``lag_from_s`` to ``lag_to_s`` seconds old (-1 if none)."""
    keys = ["account", "slug", "side"]
    w = Window.partitionBy(*keys).orderBy("ts", "obs_id")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    bid_pnl = F.col("shares") * F.coalesce(F.col("bid"), F.lit(0.0)) - F.col("cost")
    opposed = F.col("p_side") < 0.5
    p = m.withColumns({"bid_pnl": bid_pnl, "_opp": opposed, "_u": F.unix_micros("ts")})
    p = p.withColumn("_run", F.sum(F.when(F.col("_opp"), 0).otherwise(1)).over(run))
    start = F.min(F.when(F.col("_opp"), F.col("_u"))).over(Window.partitionBy(*keys, "_run"))
    lagged = Window.partitionBy(*keys).orderBy("_u").rangeBetween(-lag_to_s * US, -lag_from_s * US)
    return p.select(
        *keys, "obs_id", "ts", "secs_left", "bid", "p_side", "shares", "cost", "bid_pnl",
        F.max("bid_pnl").over(run).alias("peak_pnl"),
        F.when(F.col("_opp"), (F.col("_u") - start) / US).otherwise(F.lit(0.0)).alias(
            "opposed_secs"),
        F.coalesce(F.last("mark_to_cost", ignorenulls=True).over(lagged), F.lit(-1.0)).alias("lagged_mark_to_cost"),
        "mark_to_cost", "unrealized",
    )


def exit_flags(path: DataFrame, features: DataFrame, lock_secs: float = 30.0, stale_ms: float = 1500.0) -> DataFrame:
    """Hold-to-settle exit policy per mark: LOCK near the end, TAKE_PROFIT when profitable with a near-
    certain bid or when the model confidently favours the other side in the market's last 90 seconds, otherwise HOLD.

    Where a mark has no bid, the position's last bid counts, with its age; one older than ``stale_ms`` blocks an exit.
    """
    conv = sg.conviction(sg.regime(features)).select("obs_id", "conviction", "signal_side")
    keys = ["account", "slug", "side"]
    so_far = Window.partitionBy(*keys).orderBy("ts", "obs_id").rowsBetween(Window.unboundedPreceding, 0)
    quote = F.last(F.when(F.col("bid") > 0, F.struct("bid", F.unix_micros("ts").alias("at"))), ignorenulls=True).over(so_far)
    p = path.withColumn("_quote", quote).withColumns({
        "bid": F.col("_quote.bid"), "quote_age_ms": (F.unix_micros("ts") - F.col("_quote.at")) / 1000,
        "bid_pnl": F.col("shares") * F.coalesce(F.col("_quote.bid"), F.lit(0.0)) - F.col("cost")}).join(conv, "obs_id", "left")
    flipped = (F.col("signal_side") != F.col("side")) & (F.col("signal_side") != "NONE") & (F.col("conviction") >= 0.15)
    flag = (
        F.when(F.col("secs_left") < lock_secs, "LOCK")
        .when(F.col("quote_age_ms") > stale_ms, "HOLD")
        .when((F.col("bid_pnl") > 0) & (((F.col("bid") >= 0.95) & (F.col("secs_left") > 120)) | (flipped & (F.col("secs_left") <= 90))), "TAKE_PROFIT")
        .otherwise("HOLD")
    )
    return p.select(*keys, "obs_id", "ts", "secs_left", "bid", "quote_age_ms", "bid_pnl", "conviction", flag.alias("flag"))


def scalp_exit_flags(path: DataFrame) -> DataFrame:
    """The older exit rules, which need a bid: gain >= 3%, loss >= 8%, a peak of 8% or more of which less than
    30% is left, win probability below 0.40 unless the position is about even, profit above 0.5% in the last
    60 s, bid >= 0.85; with the value of holding against selling now."""
    gain = F.try_divide(F.col("bid_pnl"), F.col("cost"))
    peak_gain = F.try_divide(F.col("peak_pnl"), F.col("cost"))
    has_bid = F.col("bid") > 0
    flag = (
        F.when(~F.coalesce(has_bid, F.lit(False)), "NO_BID")
        .when(gain >= 0.03, "TAKE_GAIN")
        .when(gain <= -0.08, "STOP_LOSS")
        .when((peak_gain >= 0.08) & (gain < 0.30 * peak_gain), "FADED_PEAK")
        .when((F.col("p_side") < 0.40) & ((gain < 0) | (gain > 0.005)), "LOW_WIN_PROB")
        .when((F.col("secs_left") < 60) & (gain > 0.005), "LATE_PROFIT")
        .when(F.col("bid") >= 0.85, "HIGH_BID")
        .otherwise("HOLD")
    )
    return path.select(
        "account", "slug", "side", "obs_id", "ts", gain.alias("gain"), flag.alias("flag"),
        (F.col("p_side") * F.col("shares")).alias("hold_value"),
        (F.col("shares") * F.col("bid")).alias("sell_value"),
    )


def hedge_target(conviction, spread, regime, t_frac) -> F.Column:
    """Share that the unfavoured side of a two-sided position should have: less with conviction and in a trend,
    more with a wide spread, in a choppy market and near its end."""
    conviction, spread = F.coalesce(conviction, F.lit(0.0)), F.coalesce(spread, F.lit(0.0))

    def part(value):
        return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))

    by_regime = F.when(regime == "CHOP", 0.04).when(regime == "MEAN_REVERT", 0.02).when(regime == "TREND", -0.04).otherwise(0.0)
    target = (0.30 - 0.12 * part(conviction / 0.50) - 0.04 * part((conviction - 0.50) / 0.30) + 0.06 * part(spread / 0.10)
              + by_regime + 0.05 * part((t_frac - 0.60) / 0.40))
    least = F.when((regime == "TREND") & (conviction >= 0.40), 0.14).when((regime == "TREND") & (conviction >= 0.25), 0.15).otherwise(0.16)
    return F.greatest(least, F.least(F.round(target, 3), F.lit(0.45)))


def hedge_drift(m: DataFrame, features: DataFrame) -> DataFrame:
    """For two-sided positions, the unfavoured side's share of shares against a target set by conviction,
    spread, regime and time; hard breach 0.20 over target, soft breach over 0.16 / 0.13 / 0.10 by phase on
    every second consecutive observation."""
    both = m.groupBy("account", "slug", "obs_id", "ts", "t_frac", "p_raw").agg(
        F.sum(F.when(F.col("side") == "UP", F.col("shares")).otherwise(0.0)).alias("up_shares"),
        F.sum(F.when(F.col("side") == "DOWN", F.col("shares")).otherwise(0.0)).alias("down_shares"),
    ).filter((F.col("up_shares") > 0) & (F.col("down_shares") > 0))
    sig = sg.conviction(sg.regime(features)).select(
        "obs_id", "conviction", "regime", F.greatest(F.col("up_ask") - F.col("up_bid"), F.col("down_ask") - F.col("down_bid")).alias("spread"))
    h = both.join(sig, "obs_id", "left")
    total = F.col("up_shares") + F.col("down_shares")
    unfav = F.when(F.col("p_raw") >= 0.5, F.col("down_shares")).otherwise(F.col("up_shares"))
    share = unfav / total
    target = hedge_target(F.col("conviction"), F.col("spread"), F.col("regime"), F.col("t_frac"))
    h = h.withColumns({"unfavoured_share": share, "target": target, "gap": share - target})
    left = 1 - F.col("t_frac")
    soft_thr = F.when(left < 0.25, 0.10).when(left < 0.5, 0.13).otherwise(0.16)
    over = F.col("gap") > soft_thr
    w = Window.partitionBy("account", "slug").orderBy("ts", "obs_id")
    h = h.withColumn("_over", over).withColumn(
        "_run", F.sum(F.when(F.col("_over"), 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    so_far = Window.partitionBy("account", "slug", "_run").orderBy("ts", "obs_id").rowsBetween(Window.unboundedPreceding, 0)
    h = h.withColumn("_k", F.when(F.col("_over"), F.count_if("_over").over(so_far)))
    return h.select(
        "account", "slug", "obs_id", "ts", "up_shares", "down_shares", "unfavoured_share", "target", "gap",
        (F.col("gap") > 0.20).alias("hard_breach"),
        (F.col("_over") & (F.col("_k") > 0) & (F.col("_k") % 2 == 0)).alias("soft_breach"),
    )


def holdings_reconcile(chain: DataFrame, inventory: DataFrame, fills: DataFrame, size_tol: float = 0.01,
                       units: dict[str, float] | None = None) -> DataFrame:
    """Latest chain-reported holding against the latest inventory per (account, slug, side).

    ``units`` gives, by the source of a reading, how many of its units make a share; sources not named report shares."""
    keys = ["account", "slug", "side"]
    shares = F.col("shares")
    for source, unit in (units or {}).items():
        shares = F.when(F.col("source") == source, F.col("shares") / unit).otherwise(shares)
    c = chain.groupBy(*keys).agg(F.max_by(shares, F.struct("timestamp", "id")).alias("chain_shares"))
    inv = inventory.join(fills.select("id", "timestamp"), "id").groupBy(*keys).agg(
        F.max_by("shares", F.struct("timestamp", "id")).alias("inventory_shares"))
    j = c.join(inv, keys, "full_outer")
    diff = F.coalesce(F.col("chain_shares"), F.lit(0.0)) - F.coalesce(F.col("inventory_shares"), F.lit(0.0))
    status = (
        F.when(F.col("chain_shares").isNull() & (F.col("inventory_shares") > size_tol), "MISSING_ON_CHAIN")
        .when(F.col("inventory_shares").isNull() & (F.col("chain_shares") > size_tol), "MISSING_IN_INVENTORY")
        .when(F.abs(diff) <= size_tol, "MATCH")
        .otherwise("MISMATCH")
    )
    return j.select(*keys, "chain_shares", "inventory_shares", diff.alias("difference"), status.alias("status"))


def shortfall_corrections(chain: DataFrame, inventory: DataFrame, fills: DataFrame, tol: float = 0.5,
                          buy_quiet_s: float = 45.0) -> DataFrame:
    """Downward corrections: a position is cut to the chain's size when two consecutive chain readings,
    agreeing within ``tol``, both show it short by more than ``tol``; readings within ``buy_quiet_s`` of a
    buy are ignored. Cost shrinks in proportion."""
    keys = ["account", "slug", "side"]
    inv = inventory.join(fills.select("id", "timestamp", "action"), "id").withColumn(
        "_iu", (F.col("timestamp") * US).cast("bigint"))
    buys = inv.filter(F.col("action") == "BUY").select(*keys, "_iu", F.col("_iu").alias("buy_us"))
    r = chain.withColumn("_ru", (F.col("timestamp") * US).cast("bigint"))
    r = asof_join(r, inv, keys, "_ru", "_iu", ["shares", "cost"], name="_inv")
    r = asof_join(r, buys, keys, "_ru", "_iu", ["buy_us"], name="_buy")
    r = r.filter(F.col("_buy").isNull() | ((F.col("_ru") - F.col("_buy.buy_us")) > buy_quiet_s * US))
    w = Window.partitionBy(*keys).orderBy("_ru", "id")
    short = F.col("_inv.shares") - F.col("shares") > tol
    r = r.withColumns({"_short": short, "_prev_shares": F.lag("shares").over(w), "_prev_short": F.lag(short).over(w)})
    confirmed = F.col("_short") & F.coalesce(F.col("_prev_short"), F.lit(False)) & (
        F.abs(F.col("shares") - F.col("_prev_shares")) <= tol)
    return r.filter(confirmed).select(
        *keys, "id", "timestamp", F.col("_inv.shares").alias("recorded_shares"), F.col("shares").alias("chain_shares"),
        F.col("_inv.cost").alias("recorded_cost"),
        (F.col("_inv.cost") * F.col("shares") / F.col("_inv.shares")).alias("corrected_cost"),
    )
