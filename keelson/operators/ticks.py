"""Tick cleaning and trailing-window tick features.

Features look back a fixed time (at most a few minutes) from every tick. A window partitioned by asset
alone would send all ticks of a busy asset to one task, so the series is cut into time blocks per asset and
each block also receives a copy of the ticks from the lookback just before it (a halo). Windows then run per
(asset, block), only the block's own rows are kept, and every task holds at most one block plus one
lookback of one asset. Values that need the whole history (the running tick count and the tick before a
block) come from a small per-block summary carried forward per asset.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000
# Lowest plausible price per source; the on-chain oracle publishes unscaled values below this by mistake.
SOURCE_FLOORS = {"oracle": 10000.0}
DEFAULT_FLOOR = 0.0


def tick_rows(raw: DataFrame, floors: dict[str, float] | None = None) -> DataFrame:
    """Parsed, plausible ticks: tick time is the source time, else arrival; the price must parse after
    trimming as a finite number above the source's floor. Repeats are not removed here."""
    floors = floors or SOURCE_FLOORS
    price = F.trim("price").try_cast("double")
    floor = F.lit(DEFAULT_FLOOR)
    for src, lo in floors.items():
        floor = F.when(F.col("source") == src, F.lit(lo)).otherwise(floor)
    ticks = raw.select(
        "seq", "asset", "source",
        F.coalesce("event_ts", "recv_ts").alias("tick_ts"),
        price.alias("price"),
        floor.alias("_floor"),
    )
    # NaN is greater than infinity, so this leaves finite numbers only.
    return ticks.filter((F.col("price") > F.col("_floor")) & (F.col("price") < float("inf"))).drop("_floor")


def clean_ticks(raw: DataFrame, floors: dict[str, float] | None = None) -> DataFrame:
    """Clean ticks, one row per message number ``seq`` (repeated messages are whole-row copies)."""
    return tick_rows(raw, floors).dropDuplicates(["seq"])


def blocked(ticks: DataFrame, lookback_s: float, block_s: float) -> DataFrame:
    """What ``tick_kernels.opened`` needs of each (asset, ``_blk``): its ticks, copies of those from the lookback before it,
    and one row with the number of the asset's ticks before the block (``_n``) and the last of them.

    ``_kind`` tells these rows apart. Ticks without asset or time are left out.
    """
    from keelson.operators import tick_kernels as kern

    if block_s < lookback_s:
        raise ValueError("block_s must be at least lookback_s")
    block_us = int(block_s * US)
    t = ticks.select("asset", "seq", F.unix_micros("tick_ts").alias("_us"), "price").filter("asset is not null and _us is not null")
    own = F.floor(F.col("_us") / block_us)
    last = F.col("_us") >= (own + 1) * block_us - int(lookback_s * US)
    copies = t.select("*", own.alias("_own_blk"), F.explode(F.when(last, F.array(own, own + 1)).otherwise(F.array(own))).alias("_blk"))
    is_own = F.col("_blk") == F.col("_own_blk")
    rows = copies.select("asset", "_blk", "seq", "_us", "price", F.when(is_own, kern.OWN).otherwise(kern.EARLIER).alias("_kind"), F.lit(0).cast("long").alias("_n"))
    # Per-block summary: rows and last tick; small, so one window per asset is cheap.
    summary = copies.groupBy("asset", "_blk").agg(
        F.count_if(is_own).alias("_n"), F.max(F.when(is_own, F.struct("_us", "seq", "price"))).alias("_last"))
    before = Window.partitionBy("asset").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select("asset", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n"), F.last("_last", ignorenulls=True).over(before).alias("_last"))
    heads = carried.select("asset", "_blk", F.lit(0).cast("long").alias("seq"), F.coalesce("_last._us", F.lit(0)).alias("_us"), F.col("_last.price").alias("price"),
                           F.lit(kern.BEFORE).alias("_kind"), "_n")
    return rows.unionByName(heads)


MOMENTUM_LOOKBACKS = [5, 15, 30, 60, 150, 300]


def _scored(ticks: DataFrame, lookback_s: float, block_s: float, kernel: Callable[[pd.DataFrame], pd.DataFrame], scores: str) -> DataFrame:
    """``seq``, ``asset`` and ``tick_ts`` of each tick with the ``scores`` that ``kernel`` finds in its block."""
    from keelson.operators import tick_kernels as kern

    opened = kern.opened
    found = blocked(ticks, lookback_s, block_s).groupBy("asset", "_blk").applyInPandas(
        lambda key, pdf: kernel(opened(pdf)).assign(asset=key[0]), f"seq long, asset string, us long, {scores}")
    return found.filter("seq is not null").withColumn("tick_ts", F.timestamp_micros("us"))


def momentum(ticks: DataFrame, lookbacks: list[int] | None = None, block_s: float = 3600.0) -> DataFrame:
    """Trailing momentum per tick for each lookback (seconds):
    round(0.65 tanh(500 change) + 0.35 (share of up-steps - 0.5), 4) over [t - L, t]; the last two ticks
    when the frame holds fewer than two; 0 before the asset's second tick."""
    from keelson.operators import tick_kernels as kern

    lookbacks = lookbacks or MOMENTUM_LOOKBACKS
    kernel = kern.momentum_block
    scores = _scored(ticks, max(lookbacks), block_s, lambda pdf: kernel(pdf, lookbacks), ", ".join(f"mom_{lb} double" for lb in lookbacks))
    return scores.select("seq", "asset", "tick_ts", *[F.round(f"mom_{lb}", 4).alias(f"mom_{lb}") for lb in lookbacks])


def acceleration(ticks: DataFrame, half_s: int = 30, min_ticks: int = 10, block_s: float = 3600.0) -> DataFrame:
    """tanh(1000 x (return over [t - half_s, t] - return over [t - 2 half_s, t - half_s))); 0 with fewer than
    ``min_ticks`` ticks so far or fewer than two in either half."""
    from keelson.operators import tick_kernels as kern

    kernel = kern.acceleration_block
    return _scored(ticks, 2 * half_s, block_s, lambda pdf: kernel(pdf, half_s, min_ticks), "accel double").select("seq", "asset", "tick_ts", "accel")


def volatility(ticks: DataFrame, lookback_s: int = 300, block_s: float = 3600.0) -> DataFrame:
    """Realized volatility of per-second log returns over the trailing ``lookback_s`` seconds."""
    from keelson.operators import tick_kernels as kern

    kernel = kern.volatility_block
    return _scored(ticks, lookback_s, block_s, lambda pdf: kernel(pdf, lookback_s), "vol double").select("seq", "asset", "tick_ts", "vol")


def features(ticks: DataFrame, lookbacks: list[int] | None = None, vol_lookback: int = 300, half_s: int = 30,
             min_ticks: int = 10, block_s: float = 3600.0) -> DataFrame:
    """Momentum, acceleration and volatility per tick from one blocked pass over the ticks."""
    from keelson.operators import tick_kernels as kern

    lookbacks = lookbacks or MOMENTUM_LOOKBACKS
    reach = max(max(lookbacks), vol_lookback, 2 * half_s)
    kernel = kern.features_block
    out = _scored(ticks, reach, block_s, lambda pdf: kernel(pdf, lookbacks, vol_lookback, half_s, min_ticks),
                  ", ".join(f"mom_{lb} double" for lb in lookbacks) + ", accel double, vol double")
    return out.select("seq", "asset", "tick_ts", *[F.round(f"mom_{lb}", 4).alias(f"mom_{lb}") for lb in lookbacks], "accel", "vol")


def in_market_windows(ticks: DataFrame, markets: DataFrame, bucket_s: int = 300) -> DataFrame:
    """Ticks inside each market's [start_ts, end_ts), joined on (asset, time bucket).

    Each market is copied into the few buckets its window spans and each tick falls in one bucket, so a busy
    asset's ticks spread over many join keys instead of meeting every market of that asset.
    """
    b_us = bucket_s * US
    m = markets.withColumn(
        "_bk",
        F.explode(F.sequence(
            F.floor(F.unix_micros("start_ts") / b_us), F.floor((F.unix_micros("end_ts") - 1) / b_us)
        )),
    )
    t = ticks.withColumn("_bk", F.floor(F.unix_micros("tick_ts") / b_us))
    return t.join(m, ["asset", "_bk"]).filter(
        (F.col("tick_ts") >= F.col("start_ts")) & (F.col("tick_ts") < F.col("end_ts"))
    ).drop("_bk")


def window_outcomes(ticks: DataFrame, catalog_df: DataFrame, bucket_s: int = 300) -> DataFrame:
    """Opening and closing spot per market and the winning side (PENDING without a move or ticks)."""
    markets = catalog_df.select("slug", "asset", "start_ts", "end_ts")
    inside = in_market_windows(ticks, markets, bucket_s)
    order = F.struct(F.unix_micros("tick_ts"), F.col("seq"))
    agg = inside.groupBy("slug").agg(
        F.min_by("price", order).alias("open_price"), F.max_by("price", order).alias("close_price")
    )
    out = markets.join(agg, "slug", "left")
    winner = (
        F.when(F.col("close_price") > F.col("open_price"), "UP")
        .when(F.col("close_price") < F.col("open_price"), "DOWN")
        .otherwise("PENDING")
    )
    return out.select("slug", "asset", "start_ts", "open_price", "close_price", winner.alias("winner"))
