"""Checks of recorded entries against the entry policy, and what tracked wallets held against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.asof import asof_join
from keelson.operators import ledger as lg
from keelson.operators.risk import wallet_direction

#: Share of its shares in a market that a wallet must hold on the other side to veto an entry.
VETO_SHARE = 0.75
MAX_DRAG = 0.03


def opposing_wallets(entries: DataFrame, polls: DataFrame) -> DataFrame:
    """For entries (``id``, ``slug``, ``side``, ``us`` in epoch microseconds) against which a tracked wallet stood at
    that time: ``opposed_share``, the largest share of its shares that such a wallet held on the other side."""
    up, down = F.coalesce("up_shares", F.lit(0.0)), F.coalesce("down_shares", F.lit(0.0))
    held = F.try_divide(F.when(F.col("direction") == "UP", up).otherwise(down), up + down)
    known = wallet_direction(polls).join(polls.select("id", "timestamp", "up_shares", "down_shares"), "id").select(
        "wallet", "slug", (F.col("timestamp") * 1_000_000).cast("bigint").alias("_polled"), F.col("id").alias("poll"), "direction", held.alias("held"))
    pairs = entries.select("id", "slug", "side", "us").join(known.select("wallet", "slug").distinct(), "slug")
    seen = asof_join(pairs, known, ["wallet", "slug"], "us", "_polled", ["poll", "direction", "held"], name="_seen")
    other = F.when(F.col("side") == "UP", "DOWN").when(F.col("side") == "DOWN", "UP")
    return seen.filter(F.col("_seen.direction") == other).groupBy("id").agg(F.max("_seen.held").alias("opposed_share"))


def chased(price: Column, conviction: Column, time_into: Column) -> Column:
    """Whether a price above even is paid with too little conviction."""
    least = F.when(time_into < 45, 0.05).otherwise(0.06)
    return ((price > 0.65) & (conviction < 0.10)) | ((price > 0.55) & (price <= 0.65) & (conviction < least))


def live_floor(time_into: Column) -> Column:
    """Least conviction for real money, by seconds into the market."""
    return F.when(time_into < 45, 0.04).when(time_into < 120, 0.06).otherwise(0.05)


def side_floor(side: Column) -> Column:
    return F.when(side == "DOWN", 0.04).otherwise(0.03)


def audit_entries(parsed: DataFrame, polls: DataFrame) -> DataFrame:
    """The first rule of the entry policy that each live buy broke, or 'none'. Unknown conviction counts as 0; a rule
    whose figures are missing is not broken."""
    buys = lg.live(parsed).filter(F.col("action") == "BUY").withColumns({
        "slug": F.col("market"), "us": (F.col("timestamp") * 1_000_000).cast("bigint")})
    side, conviction = F.col("side"), F.coalesce(F.col("conviction"), F.lit(0.0))
    price = F.when(side == "UP", F.col("up_price")).when(side == "DOWN", F.col("down_price"))
    time_into = F.col("timestamp") - lg.slug_start(F.col("market"))
    exact = "decimal(20,10)"
    drag = F.col("up_price").cast(exact) + F.col("down_price").cast(exact) - 1
    rule = (
        F.when(~F.coalesce(side.isin("UP", "DOWN"), F.lit(False)), "no_side")
        .when(conviction < side_floor(side), "conviction")
        .when(F.col("opposed_share") >= VETO_SHARE, "wallet")
        .when(drag > F.lit(str(MAX_DRAG)).cast(exact), "drag")
        .when(chased(price, conviction, time_into), "price")
        .when(conviction < live_floor(time_into), "live_floor")
        .otherwise("none")
    )
    return buys.join(opposing_wallets(buys, polls), "id", "left").select("id", "account", "market", "side", rule.alias("broken_rule"))
