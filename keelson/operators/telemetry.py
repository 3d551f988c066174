"""Operational telemetry from the event log: latency percentiles, slippage, success rates, gate funnel,
collapsed log lines, redemptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import running
from keelson.functions.text import slugify

PERCENTILES = [50, 95, 99]


def latency_percentiles(samples: DataFrame, last_n: int = 2000) -> DataFrame:
    """Per metric over its last ``last_n`` samples: count, mean and rank-selected percentiles.

    The newest ``last_n`` per metric are picked with a rank filter (a per-partition limit before the
    shuffle), then each percentile is the value at zero-based index min(floor(n * p / 100), n - 1).
    """
    w = Window.partitionBy("metric").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    recent = samples.filter(F.col("ms").isNotNull()).withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= last_n
    )
    ranked = recent.withColumn("_k", F.row_number().over(Window.partitionBy("metric").orderBy("ms", "id")) - 1)
    n = F.count(F.lit(1)).over(Window.partitionBy("metric"))
    ranked = ranked.withColumn("_n", n)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n"), F.avg("ms").alias("mean_ms")]
    for p in PERCENTILES:
        idx = F.least(F.floor(F.col("_n") * p / 100), F.col("_n") - 1)
        aggs.append(F.max(F.when(F.col("_k") == idx, F.col("ms"))).alias(f"p{p}"))
    return ranked.groupBy("metric").agg(*aggs)


def latency_percentiles_approx(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles over the whole history (a mergeable sketch, fit for unbounded streams)."""
    s = samples.filter(F.col("ms").isNotNull())
    q = F.percentile_approx("ms", [p / 100 for p in PERCENTILES], accuracy)
    return s.groupBy("metric").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "metric", "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)]
    )


def fill_slippage(fills: DataFrame) -> DataFrame:
    """Slippage % per side: count, mean and the signed value of largest magnitude (earliest on ties)."""
    s = fills.filter(F.col("action").isin("BUY", "SELL") & (F.col("expected") > 0)).withColumn(
        "slip", 100 * (F.col("actual") - F.col("expected")) / F.col("expected")
    ).filter(F.col("slip").isNotNull())
    worst_key = F.struct(F.abs("slip").alias("a"), (-F.col("timestamp")).alias("t"), (-F.col("id")).alias("i"))
    return s.groupBy("side").agg(
        F.count(F.lit(1)).cast("bigint").alias("fills"),
        F.avg("slip").alias("mean_slippage"),
        F.max_by("slip", worst_key).alias("worst_slippage"),
    )


def success_rates(results: DataFrame) -> DataFrame:
    """Attempts, successes, rate, mean profit and mean latency per action."""
    return results.groupBy("action").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("ok")).cast("bigint").alias("successes"),
        F.avg("pnl").alias("mean_pnl"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    ).withColumn("rate", 100.0 * F.col("successes") / F.col("attempts")).select(
        "action", "attempts", "successes", "rate", "mean_pnl", "mean_latency_ms"
    )


# Skip reasons mapped to stable gate keys: the first rule whose substrings all occur in the lower-cased
# reason wins; anything else becomes "gate_other_" plus a slug of the reason.
GATE_RULES = [
    (["conviction too low"], "gate_conviction_low"),
    (["no directional"], "gate_no_direction"),
    (["choppy regime"], "gate_chop_regime"),
    (["price div"], "gate_price_div"),
    (["edge", "slope"], "gate_edge_slope"),
    (["edge"], "gate_edge_low"),
    (["signal strength"], "gate_signal_strength"),
    (["quality"], "gate_quote_quality"),
    (["hysteresis"], "gate_hysteresis"),
    (["early window"], "gate_time_early"),
    (["prime window"], "gate_time_prime"),
    (["mid-late window"], "gate_time_mid"),
    (["too late"], "gate_time_late"),
    (["drag"], "gate_drag_high"),
    (["approach skip"], "gate_approach_skip"),
]


def gate_key(reason) -> F.Column:
    r = F.lower(reason)
    expr = None
    for words, key in GATE_RULES:
        cond = F.lit(True)
        for w in words:
            cond = cond & r.contains(w)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr.otherwise(F.concat(F.lit("gate_other_"), slugify(r, 30)))


def gate_funnel(skips: DataFrame) -> DataFrame:
    r = skips.filter(F.col("reason").isNotNull() & (F.trim(F.col("reason")) != ""))
    return r.groupBy(gate_key(F.col("reason")).alias("gate_key")).agg(F.count(F.lit(1)).cast("bigint").alias("blocked"))


def collapse_repeats(lines: DataFrame, gap_s: float = 5.0, block_s: float = 3600.0) -> DataFrame:
    """Merge adjacent equal (level, msg) lines of a source less than ``gap_s`` apart into one entry.

    A new entry starts where a line differs from the previous line of its source or comes too late; a
    running count of those starts numbers the entries. Both the previous line and the running count are
    carried across hourly blocks, so a chatty source is not gathered in one task.
    """
    keys, order = ["source"], ["timestamp", "id"]
    block = F.floor(F.col("timestamp") / block_s)
    s = running.sequence(lines, keys, order, block, carry=["level", "msg", "timestamp"])
    same = (
        F.col("_prev.level").eqNullSafe(F.col("level")) & F.col("_prev.msg").eqNullSafe(F.col("msg"))
        & ((F.col("timestamp") - F.col("_prev.timestamp")) < gap_s)
    )
    starts = s.select(*lines.columns, F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1).alias("_start"))
    runs = running.sequence(starts, keys, order, block, sums={"entry": F.col("_start")})
    first = F.struct("timestamp", "id")
    return runs.groupBy("source", "run_entry").agg(
        F.min_by("id", first).alias("first_id"),
        F.min_by("level", first).alias("level"),
        F.min_by("msg", first).alias("msg"),
        F.count(F.lit(1)).cast("bigint").alias("repeats"),
        F.max("timestamp").alias("last_ts"),
    ).drop("run_entry")


def failure_class(error) -> F.Column:
    e = F.lower(F.coalesce(error, F.lit("")))
    return (
        F.when(e.contains("gas") | e.contains("insufficient funds"), "no_gas")
        .when(e.contains("nonce"), "nonce")
        .when(e.contains("revert"), "revert")
        .when(F.trim(e) != "", "other")
        .otherwise("none")
    )


def redemption_backlog(redeems: DataFrame) -> DataFrame:
    """Attempts per (status, failure class) and the value still to redeem on unredeemed conditions."""
    done = redeems.filter(F.col("status") == "success").select("condition_id").distinct()
    value = F.when(F.col("payout") > 0, F.col("payout")).otherwise(F.col("size"))
    r = redeems.join(done.withColumn("_done", F.lit(True)), "condition_id", "left")
    return r.groupBy("status", failure_class(F.col("error")).alias("failure_class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.coalesce(F.sum(F.when(F.col("_done").isNull(), value)), F.lit(0.0)).alias("pending_value"),
    )
