"""Positions, results and risk over recorded fills, balances and settled trades. These report on what
happened; they never place or simulate orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import running
from keelson.functions.scan import ordered_fold
from keelson.operators import ledger as lg


# ---------------------------------------------------------------- inventory and wallet scans


def inventory(fills: DataFrame) -> DataFrame:
    """Running shares, moving-average cost and realized profit per (account, slug, side) after each fill."""
    f = fills.filter(F.col("action").isin("BUY", "SELL")).withColumns({
        "s": F.coalesce(F.col("shares"), F.lit(0.0)), "amt": F.coalesce(F.col("amount"), F.lit(0.0)),
    })

    def step(acc, x):
        buy = x["action"] == "BUY"
        held = acc["shares"]
        removed = F.when(held > 0, acc["cost"] * F.least(F.lit(1.0), x["s"] / held)).otherwise(F.lit(0.0))
        return {
            "shares": F.when(buy, held + x["s"]).otherwise(F.greatest(F.lit(0.0), held - x["s"])),
            "cost": F.when(buy, acc["cost"] + x["amt"]).otherwise(F.greatest(F.lit(0.0), acc["cost"] - removed)),
            "realized": F.when(buy, acc["realized"]).otherwise(acc["realized"] + x["amt"] - removed),
        }

    def emit(st, x):
        return {
            "id": x["id"], "shares": st["shares"], "cost": st["cost"], "realized": st["realized"],
            "avg_price": F.when(st["shares"] == 0, F.lit(None).cast("double")).otherwise(st["cost"] / st["shares"]),
        }

    zero = F.lit(0.0)
    return ordered_fold(
        f, ["account", "slug", "side"], ["timestamp", "id"], ["id", "action", "s", "amt"],
        {"shares": zero, "cost": zero, "realized": zero}, step, emit,
        "struct<id:bigint,shares:double,cost:double,realized:double,avg_price:double>",
    ).select("id", "account", "slug", "side", "shares", "cost", "realized", "avg_price")


def wallet_flow(polls: DataFrame, window_s: float = 15.0) -> DataFrame:
    """UP and DOWN share changes of a tracked wallet summed over the trailing ``window_s`` seconds."""
    w = Window.partitionBy("wallet", "slug").orderBy("timestamp", "id")
    d = polls.withColumns({
        "_du": F.coalesce(F.col("up_shares") - F.lag("up_shares").over(w), F.lit(0.0)),
        "_dd": F.coalesce(F.col("down_shares") - F.lag("down_shares").over(w), F.lit(0.0)),
    })
    d = d.withColumn("_us", (F.col("timestamp") * 1_000_000).cast("bigint"))
    fr = Window.partitionBy("wallet", "slug").orderBy("_us").rangeBetween(-int(window_s * 1_000_000), 0)
    return d.select("id", "wallet", "slug", F.sum("_du").over(fr).alias("up_flow"), F.sum("_dd").over(fr).alias("down_flow"))


def wallet_direction(polls: DataFrame, share: float = 0.60, flip_polls: int = 2, min_total: float = 2.0) -> DataFrame:
    """Sticky direction of a tracked wallet per market after each poll."""
    p = polls.withColumns({"u": F.coalesce("up_shares", F.lit(0.0)), "d": F.coalesce("down_shares", F.lit(0.0))})

    def step(acc, x):
        total = x["u"] + x["d"]
        cand = F.when(total <= 0, F.lit(None).cast("string")).when(x["u"] / total >= share, "UP").when(
            x["d"] / total >= share, "DOWN"
        )
        small = total < min_total
        same = cand == acc["dir"]
        from_none = acc["dir"] == "NONE"
        cnt = F.when(acc["pending"] == cand, acc["cnt"] + 1).otherwise(F.lit(1))
        flip = cnt >= flip_polls
        new_dir = (
            F.when(small, "NONE").when(cand.isNull(), acc["dir"]).when(same, acc["dir"]).when(from_none, cand)
            .when(flip, cand).otherwise(acc["dir"])
        )
        new_pending = (
            F.when(small | (cand.isNotNull() & (same | from_none | flip)), F.lit(None).cast("string"))
            .when(cand.isNull(), acc["pending"]).otherwise(cand)
        )
        new_cnt = (
            F.when(small | (cand.isNotNull() & (same | from_none | flip)), F.lit(0))
            .when(cand.isNull(), acc["cnt"]).otherwise(cnt)
        )
        return {"dir": new_dir, "pending": new_pending, "cnt": new_cnt}

    return ordered_fold(
        p, ["wallet", "slug"], ["timestamp", "id"], ["id", "u", "d"],
        {"dir": F.lit("NONE"), "pending": F.lit(None).cast("string"), "cnt": F.lit(0)},
        step, lambda st, x: {"id": x["id"], "direction": st["dir"]}, "struct<id:bigint,direction:string>",
    ).select("id", "wallet", "slug", "direction")


# ---------------------------------------------------------------- settled results


def settled_results(parsed: DataFrame) -> DataFrame:
    """Live SETTLE rows that carry a profit, the input of streaks and equity curves."""
    return lg.live(parsed).filter((F.col("action") == "SETTLE") & F.col("pnl").isNotNull())


DAY_S = 86400.0


def _day_block(ts_col: str = "timestamp"):
    return F.floor(F.col(ts_col) / DAY_S)


def loss_streaks(parsed: DataFrame) -> DataFrame:
    """Consecutive losses (break-even counts) and consecutive same-side losses with their summed profit,
    after each settled result of an account, in (timestamp, id) order."""
    keys, order = ["account"], ["timestamp", "id"]
    r = settled_results(parsed).withColumns({"_loss": F.col("pnl") <= 0, "_side_loss": F.col("pnl") < 0})
    s = running.sequence(r, keys, order, _day_block(), sums={"pnl": F.col("pnl")}, carry=["side", "_side_loss"])
    # A same-side streak continues when this and the previous result are losses on the same side;
    # break-even resets it.
    continues = F.col("_side_loss") & F.coalesce(F.col("_prev._side_loss"), F.lit(False)) & F.coalesce(
        F.col("_prev.side").eqNullSafe(F.col("side")), F.lit(False))
    s = running.running_max(s, keys, order, F.when(~F.col("_loss"), F.col("_gidx")), "_last_win")
    s = running.running_max(s, keys, order, F.when(~continues, F.col("_gidx")), "_run_start")
    s = running.value_at(s, keys, F.col("_run_start") - 1, "run_pnl", "_pnl_before")
    return s.select(
        "id", "account",
        F.when(F.col("_loss"), F.col("_gidx") - F.coalesce(F.col("_last_win"), F.lit(0))).otherwise(0).cast("int")
        .alias("loss_streak"),
        F.when(F.col("_side_loss"), F.col("_gidx") - F.col("_run_start") + 1).otherwise(0).cast("int").alias("side_streak"),
        F.when(F.col("_side_loss"), F.col("run_pnl") - F.coalesce(F.col("_pnl_before"), F.lit(0.0))).otherwise(0.0)
        .alias("side_streak_pnl"),
    )


def equity_curve(parsed: DataFrame, start_bankroll: float = 20.0, recent: int = 20, halt_below: float = 0.50) -> DataFrame:
    """Running profit, bankroll, peak, drawdown, win rate, recent wins and the halt flag per account."""
    keys, order = ["account"], ["timestamp", "id"]
    r = settled_results(parsed)
    s = running.sequence(r, keys, order, _day_block(),
                         sums={"pnl": F.col("pnl"), "wins": (F.col("pnl") > 0).cast("long")})
    s = running.running_max(s, keys, order, F.col("run_pnl"), "_max_cum")
    s = running.value_at(s, keys, F.col("_gidx") - recent, "run_wins", "_wins_before")
    bankroll = start_bankroll + F.col("run_pnl")
    peak = F.greatest(F.lit(start_bankroll), start_bankroll + F.col("_max_cum"))
    return s.select(
        "id", "account", F.col("run_pnl").alias("cum_pnl"), bankroll.alias("bankroll"), peak.alias("peak"),
        (100 * (peak - bankroll) / peak).alias("drawdown_pct"),
        (F.col("run_wins") / F.col("_gidx")).alias("win_rate"),
        (F.col("run_wins") - F.coalesce(F.col("_wins_before"), F.lit(0))).cast("int").alias("recent_wins"),
        (bankroll < halt_below).alias("halted"),
    )


def bootstrap_drawdown(parsed: DataFrame, resamples: int = 500, max_draws: int = 30, seed: int = 42,
                       quantile_index: int = 475, target: float = 0.5) -> DataFrame:
    """95th-percentile maximum drawdown from hash-seeded bootstrap resamples of each account's returns."""
    rets = lg.live_closed(parsed).filter(F.col("profit_pct").isNotNull())
    seq = running.sequence(rets, ["account"], ["id"], F.floor(F.col("id") / 1_000_000))
    numbered = seq.select("account", (F.col("_gidx") - 1).alias("idx"), F.col("profit_pct").alias("ret"))
    counts = numbered.groupBy("account").agg(F.count(F.lit(1)).alias("n"))
    draws = counts.select(
        "account", "n", F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("b")
    ).select("account", "n", "b", F.explode(F.sequence(F.lit(0), F.least(F.col("n"), F.lit(max_draws)) - 1)).alias("k"))
    draws = draws.withColumn("idx", F.pmod(F.xxhash64(F.lit(seed), "account", "b", "k"), F.col("n")))
    picked = draws.join(numbered, ["account", "idx"])
    per = picked.groupBy("account", "b").agg(F.array_sort(F.collect_list(F.struct("k", "ret"))).alias("_s"))
    init = F.struct(F.lit(0.0).alias("cum"), F.lit(0.0).alias("peak"), F.lit(0.0).alias("dd"))

    def step(acc, x):
        cum = acc["cum"] + x["ret"]
        peak = F.greatest(acc["peak"], cum)
        return F.struct(cum.alias("cum"), peak.alias("peak"), F.greatest(acc["dd"], peak - cum).alias("dd"))

    dd = per.select("account", "b", F.aggregate("_s", init, step)["dd"].alias("dd"))
    ranked = dd.withColumn("_r", F.row_number().over(Window.partitionBy("account").orderBy("dd", "b")) - 1)
    q = ranked.filter(F.col("_r") == quantile_index).select("account", F.col("dd").alias("dd95"))
    return counts.join(q, "account").select(
        "account", F.col("n").cast("bigint").alias("returns"), "dd95",
        F.when(F.col("dd95") > target, target / F.col("dd95")).otherwise(F.lit(1.0)).alias("kelly_scale"),
    )


def balance_events(readings: DataFrame, parsed: DataFrame, rise: float = 0.10, fall: float = 0.10,
                   settle_window_s: float = 120.0) -> DataFrame:
    """Classify changes between consecutive positive cash readings as PAYOUT, DEPOSIT or TRADE."""
    r = running.sequence(readings, ["account"], ["timestamp", "id"], _day_block(), carry=["cash"])
    r = r.withColumn("_prev", F.col("_prev.cash")).filter((F.col("cash") > 0) & (F.col("_prev") > 0))
    r = r.withColumn("change", F.col("cash") - F.col("_prev"))
    settles = parsed.filter(F.col("action") == "SETTLE")
    # Range join on time: settlements are copied into the neighbouring buckets so each reading needs only
    # an equi join on (account, bucket) before the exact distance test.
    b = settle_window_s
    s = settles.select("account", F.col("timestamp").alias("_st"), F.floor(F.col("timestamp") / b).alias("_b0"))
    s = s.select("account", "_st", F.explode(F.array(F.col("_b0") - 1, F.col("_b0"), F.col("_b0") + 1)).alias("_bk"))
    near = r.withColumn("_bk", F.floor(F.col("timestamp") / b)).join(s, ["account", "_bk"]).filter(
        F.abs(F.col("_st") - F.col("timestamp")) <= settle_window_s
    ).select("id").distinct().withColumn("_near", F.lit(True))
    out = r.join(near, "id", "left")
    kind = (
        F.when((F.col("change") >= rise) & F.col("_near").isNotNull(), "PAYOUT")
        .when(F.col("change") >= rise, "DEPOSIT")
        .when(F.col("change") < -fall, "TRADE")
    )
    return out.select("id", "account", "change", kind.alias("kind")).filter(F.col("kind").isNotNull())


def settlement_pnl(parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Profit per (account, market, side) of live positions once their market has a winner."""
    live = lg.live(parsed)
    keys = ["account", "market", "side"]
    pos = live.filter(F.col("action").isin("BUY", "SELL")).groupBy(*keys).agg(
        F.sum(F.when(F.col("action") == "BUY", F.col("shares"))).alias("_bought"),
        F.sum(F.when(F.col("action") == "BUY", F.col("investment"))).alias("_cost"),
        F.sum(F.when(F.col("action") == "SELL", F.col("shares"))).alias("_sold"),
        F.sum(F.when(F.col("action") == "SELL", F.coalesce(F.col("pnl"), F.lit(0.0)))).alias("_realized"),
        F.sum(F.when(F.col("action") == "SELL", F.col("investment"))).alias("_sold_cost"),
    ).filter(F.col("_bought").isNotNull())
    res = outcomes.filter(F.col("winner").isin("UP", "DOWN")).select(F.col("slug").alias("market"), "winner")
    return settle(pos.join(res, "market"))


def settle(j: DataFrame) -> DataFrame:
    """Profit of positions (what was bought and sold, and for how much) by the ``winner`` of their market."""
    keys = ["account", "market", "side"]
    held = F.coalesce(F.col("_bought"), F.lit(0.0)) - F.coalesce(F.col("_sold"), F.lit(0.0))
    remaining = F.coalesce(F.col("_cost"), F.lit(0.0)) - F.coalesce(F.col("_sold_cost"), F.lit(0.0))
    pnl = F.when(F.col("side") == F.col("winner"), held).otherwise(F.lit(0.0)) + F.coalesce(
        F.col("_realized"), F.lit(0.0)
    ) - remaining
    return j.select(*keys, pnl.alias("pnl")).withColumn(
        "result", F.when(F.col("pnl") > 0, "WIN").otherwise("LOSS")
    )
