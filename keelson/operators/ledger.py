"""Trade-ledger analytics: payload parsing, realized and resolved profit, the threshold study that pairs
buys with their outcomes, and the live-trade report.

The ledger's JSON payload is parsed once with a declared schema (no inference, no Python). Analyses that
compare groups use a single aggregation over stacked (dimension, value) rows instead of one pass per
group, and per-account rankings are followed directly by a rank filter so Spark limits each group before
the shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.bins import decimal_bucket, edge_bin
from keelson.functions.json import as_bool, as_double, text_struct
from keelson.functions.text import strip_all

PAYLOAD_TEXT = ["action", "side", "result", "approach", "exit_reason"]
PAYLOAD_NUMBERS = ["pnl", "price", "fill_cost", "fill_shares", "conviction", "confidence", "kelly"]
PAYOUT_FEE = 0.02


def parse(ledger: DataFrame) -> DataFrame:
    """Typed payload fields next to the ledger columns; bad or empty payloads give NULL fields."""
    p = text_struct(F.col("extra"), PAYLOAD_TEXT + PAYLOAD_NUMBERS + ["copy"])
    parsed = ledger.withColumn("_p", p)
    return parsed.select(
        "id",
        "timestamp",
        "account",
        "market",
        F.coalesce(F.col("asset"), F.lit("btc")).alias("asset"),
        F.col("dry_run").cast("int").alias("dry_run"),
        "shares",
        "investment",
        "up_price",
        "down_price",
        "profit_pct",
        "expected_profit",
        *[F.col(f"_p.{c}").alias(c) for c in PAYLOAD_TEXT],
        *[as_double(F.col(f"_p.{c}")).alias(c) for c in PAYLOAD_NUMBERS],
        F.coalesce(as_bool(F.col("_p.copy")), F.lit(False)).alias("copy"),
    )


PARSE_COLUMNS = [
    "id", "timestamp", "account", "market", "asset", "dry_run", "shares", "investment", "up_price", "down_price",
    "profit_pct", "action", "side", "result", "approach", "exit_reason", "pnl", "price", "fill_cost",
    "fill_shares", "conviction", "confidence", "kelly", "copy",
]


def live(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("dry_run") == 0)


def closed(parsed: DataFrame) -> DataFrame:
    """Rows that close a position: SELL or SETTLE."""
    return parsed.filter(F.col("action").isin("SELL", "SETTLE"))


def slug_interval(slug) -> F.Column:
    """Market length in seconds from the slug's ``-5m-`` / ``-15m-`` part; NULL otherwise."""
    return F.when(slug.contains("-15m-"), F.lit(900)).when(slug.contains("-5m-"), F.lit(300))


def slug_start(slug) -> F.Column:
    """The slug's trailing 10-digit epoch, NULL when absent."""
    return F.regexp_extract(slug, r"-(\d{10})$", 1).try_cast("bigint")


# ---------------------------------------------------------------- ledger views


def recent_page(parsed: DataFrame, limit: int = 50, offset: int = 0, action: str | None = None) -> DataFrame:
    """A newest-first page; the sort is a top-(offset + limit) selection, not a full sort."""
    rows = parsed if action is None else parsed.filter(F.col("action") == action)
    top = rows.orderBy(F.col("timestamp").desc(), F.col("id").desc()).limit(offset + limit)
    w = Window.orderBy(F.col("timestamp").desc(), F.col("id").desc())
    return (
        top.withColumn("_pos", F.row_number().over(w))
        .filter(F.col("_pos") > offset)
        .select(
            (F.col("_pos") - offset).cast("int").alias("page_rank"),
            "id", "timestamp", "market", "action", "side", "investment",
        )
    )


def totals(parsed: DataFrame) -> DataFrame:
    """Rows, money and live rows per action plus an ``ALL`` row, in one grouped pass (rollup)."""
    agg = parsed.rollup("action").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("investment"), F.lit(0.0)).alias("total_invested"),
        F.coalesce(F.sum("expected_profit"), F.lit(0.0)).alias("total_expected_profit"),
        F.count_if(F.col("dry_run") == 0).cast("bigint").alias("live_rows"),
        F.grouping("action").alias("_g"),
    )
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("action")).alias("action"),
        "rows", "total_invested", "total_expected_profit", "live_rows",
    )


def arbitrage_pnl(ledger: DataFrame, fee: float = PAYOUT_FEE) -> DataFrame:
    """Profit after the payout fee when shares and investment are known, else the recorded expectation."""
    known = (F.col("shares") > 0) & (F.col("investment") > 0)
    pnl = F.when(known, (1 - fee) * F.col("shares") - F.col("investment")).otherwise(F.col("expected_profit"))
    return ledger.select("id", "market", "investment", pnl.alias("pnl")).select(
        "id", "market", "pnl",
        F.when(F.col("investment").isNull() | (F.col("investment") == 0), F.lit(None).cast("double"))
        .otherwise(100.0 * F.col("pnl") / F.col("investment"))
        .alias("pnl_pct"),
    )


def resolved_pnl(parsed: DataFrame, resolutions: DataFrame, fee: float = PAYOUT_FEE) -> DataFrame:
    """Label every live trade: exits and settlements as recorded, else by the market's resolution."""
    rows = live(parsed).join(
        resolutions.select(F.col("slug").alias("market"), F.col("winner")), "market", "left"
    )
    sell = (F.col("action") == "SELL") & F.col("pnl").isNotNull()
    settle = (F.col("action") == "SETTLE") & F.col("result").isNotNull()
    label = (
        F.when(sell, F.when(F.col("pnl") > 0, "EXIT_WIN").otherwise("EXIT_LOSS"))
        .when(settle, F.when(F.col("pnl") > 0, "WIN").when(F.col("pnl") < 0, "LOSS").otherwise(F.col("result")))
        .when(F.col("winner").isNotNull() & (F.col("side") == F.col("winner")), "WIN")
        .when(F.col("winner").isNotNull(), "LOSS")
        .otherwise("OPEN")
    )
    pnl = (
        F.when(sell, F.col("pnl"))
        .when(settle, F.coalesce(F.col("pnl"), F.lit(0.0)))
        .when(F.col("winner").isNotNull() & (F.col("side") == F.col("winner")),
              (1 - fee) * F.col("shares") - F.col("investment"))
        .when(F.col("winner").isNotNull(), -F.col("investment"))
    )
    unit = F.when((F.col("shares") == 0) | F.col("shares").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("investment") / F.col("shares")
    )
    return rows.select(
        "id", "market", "side", label.alias("label"), pnl.alias("pnl"), unit.alias("unit_price"),
        slug_interval(F.col("market")).alias("interval_secs"),
    )


def pnl_summary(parsed: DataFrame, eps: float = 0.001) -> DataFrame:
    """Realized profit per (account, market, side), then bets, wins and losses per account."""
    groups = closed(live(parsed)).groupBy("account", "market", "side").agg(
        F.sum(F.coalesce(F.col("pnl"), F.lit(0.0))).alias("g")
    )
    return groups.groupBy("account").agg(
        F.count(F.lit(1)).cast("bigint").alias("bets"),
        F.count_if(F.col("g") > eps).cast("bigint").alias("wins"),
        F.count_if(F.col("g") < -eps).cast("bigint").alias("losses"),
        F.sum("g").alias("total_pnl"),
    )


def recent_buys(parsed: DataFrame, as_of=None, max_age: float = 600.0) -> DataFrame:
    """Per (account, market): a buy in the last ``max_age`` seconds, and the latest such buy naming a side."""
    buys = parsed.filter(F.col("action") == "BUY")
    if as_of is None:
        ref = parsed.agg(F.max("timestamp").alias("_as_of"))
    else:
        ref = parsed.sparkSession.range(1).select(F.lit(float(as_of)).alias("_as_of"))
    recent = buys.crossJoin(F.broadcast(ref)).filter(
        (F.col("timestamp") >= F.col("_as_of") - max_age) & (F.col("timestamp") <= F.col("_as_of"))
    )
    shares = F.when(F.coalesce(F.col("fill_shares"), F.lit(0.0)) != 0, F.col("fill_shares")).otherwise(F.col("shares"))
    cost = F.when(F.coalesce(F.col("fill_cost"), F.lit(0.0)) != 0, F.col("fill_cost")).otherwise(F.col("investment"))
    named = F.when(F.col("side").isNotNull(), F.struct(F.col("timestamp"), F.col("id")))
    agg = recent.groupBy("account", "market").agg(
        F.max_by(F.struct(F.col("side"), shares.alias("s"), cost.alias("c")), named).alias("_last")
    )
    return agg.select(
        "account", "market", F.lit(True).alias("recent_buy"),
        F.col("_last.side").alias("last_side"), F.col("_last.s").alias("last_shares"),
        F.col("_last.c").alias("last_cost"),
    )


# ---------------------------------------------------------------- threshold study (buy -> outcome pairs)


def pair_outcomes(parsed: DataFrame) -> DataFrame:
    """Each BUY with the first (lowest id) SELL or SETTLE of the same account, market and side.

    The outcome side is reduced per key with a partial ``min_by`` before the join, so a key with many
    outcome rows still sends one row per map task through the shuffle.
    """
    keys = ["account", "market", "side"]
    outcome = closed(parsed).filter(F.col("side").isNotNull()).groupBy(*keys).agg(
        F.min_by(F.struct("id", "action", "result", "pnl"), F.col("id")).alias("_o")
    )
    buys = parsed.filter((F.col("action") == "BUY") & F.col("side").isNotNull())
    j = buys.join(outcome, keys)
    pnl = F.coalesce(F.col("_o.pnl"), F.lit(0.0))
    won = F.when(F.col("_o.action") == "SETTLE", F.coalesce(F.col("_o.result") == "WIN", F.lit(False))).otherwise(
        pnl > 0
    )
    start = slug_start(F.col("market"))
    return j.select(
        F.col("id").alias("buy_id"),
        F.col("_o.id").alias("outcome_id"),
        "account", "market", "side",
        F.col("_o.action").alias("outcome_action"),
        won.alias("won"),
        pnl.alias("pnl"),
        F.when(F.col("side") == "UP", F.col("up_price")).when(F.col("side") == "DOWN", F.col("down_price")).alias(
            "buy_price"
        ),
        "investment", "conviction", "kelly", "copy", "dry_run",
        start.alias("start_ts"),
        F.coalesce(slug_interval(F.col("market")), F.lit(300)).alias("interval_secs"),
        (F.col("timestamp") - start).alias("entry_secs"),
    )


def _perf(won="won", pnl="pnl", investment="investment"):
    return [
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.count_if(F.col(won)).cast("bigint").alias("wins"),
        F.avg(F.col(won).cast("double")).alias("win_rate"),
        F.sum(pnl).alias("total_pnl"),
        F.sum(investment).alias("_inv"),
        F.avg("buy_price").alias("avg_price"),
    ]


def with_bucket(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("bucket_lo", decimal_bucket(F.col("buy_price")))


def price_buckets(pairs: DataFrame) -> DataFrame:
    """Per 0.05 buy-price bucket, plus a total row over all pairs (one pass via rollup)."""
    agg = with_bucket(pairs).rollup("bucket_lo").agg(*_perf(), F.grouping("bucket_lo").alias("_g"))
    return agg.filter((F.col("_g") == 1) | F.col("bucket_lo").isNotNull()).select(
        "bucket_lo",
        (F.col("_g") == 1).alias("is_total"),
        "trades", "wins",
        (F.col("trades") - F.col("wins")).cast("bigint").alias("losses"),
        "win_rate", "total_pnl",
        (F.col("total_pnl") / F.col("trades")).alias("avg_pnl"),
        F.when(F.col("_inv") == 0, F.lit(None).cast("double")).otherwise(F.col("total_pnl") / F.col("_inv")).alias(
            "roi"
        ),
    )


def _bucket_stats(pairs: DataFrame) -> DataFrame:
    return with_bucket(pairs).filter(F.col("bucket_lo").isNotNull()).groupBy("bucket_lo").agg(*_perf())


def calibration_edge(pairs: DataFrame, settle_only: bool = False) -> DataFrame:
    """Win rate against mean buy price per bucket, with a verdict and strength."""
    if settle_only:
        pairs = pairs.filter(F.col("outcome_action") == "SETTLE")
    edge = F.col("win_rate") - F.col("avg_price")
    s = _bucket_stats(pairs).withColumn("edge", edge)
    verdict = F.when(F.col("edge") > 0, "UNDERPRICED").when(F.col("edge") < 0, "OVERCONFIDENT").otherwise("FAIR")
    strength = (
        F.when(F.col("edge") >= 0.05, "STRONG")
        .when(F.col("edge") >= 0, "MILD")
        .when(F.col("edge") >= -0.05, "WEAK_NEG")
        .otherwise("STRONG_NEG")
    )
    return s.select("bucket_lo", "trades", "win_rate", "avg_price", "edge", verdict.alias("verdict"),
                    strength.alias("strength"), "total_pnl")


def bucket_kelly(pairs: DataFrame) -> DataFrame:
    """Payout odds and unclamped Kelly per bucket, with a bet label."""
    s = _bucket_stats(pairs).filter((F.col("avg_price") > 0) & (F.col("avg_price") < 1))
    c, w = F.col("avg_price"), F.col("win_rate")
    s = s.withColumns({"odds": (1 - c) / c, "kelly": (w - c) / (1 - c)})
    label = (
        F.when(F.col("kelly") > 0.10, "STRONG BET")
        .when(F.col("kelly") > 0.05, "MODERATE")
        .when(F.col("kelly") > 0, "SMALL BET")
        .otherwise("NO BET")
    )
    return s.select("bucket_lo", "trades", "win_rate", "avg_price", "odds", "kelly", label.alias("label"))


def pairs_with_bucket_scores(pairs: DataFrame) -> DataFrame:
    """Pairs with their bucket's edge and Kelly (the bucket table is at most 20 rows, so it is broadcast)."""
    scores = bucket_kelly(pairs).select("bucket_lo", F.col("kelly").alias("bucket_kelly")).join(
        calibration_edge(pairs).select("bucket_lo", F.col("edge").alias("bucket_edge")), "bucket_lo", "full_outer"
    )
    return with_bucket(pairs).join(F.broadcast(scores), "bucket_lo", "left")


def kelly_by_outcome(pairs: DataFrame) -> DataFrame:
    """Winners against losers by their bucket's Kelly fraction (0 without one)."""
    k = F.coalesce(F.col("bucket_kelly"), F.lit(0.0))
    scored = pairs_with_bucket_scores(pairs).withColumn("k", k)
    return scored.groupBy(F.when(F.col("won"), "win").otherwise("loss").alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.avg("k").alias("mean_kelly"),
        F.median("k").alias("median_kelly"),
        F.count_if(F.col("k") > 0).cast("bigint").alias("above_0"),
        F.count_if(F.col("k") > 0.05).cast("bigint").alias("above_005"),
        F.count_if(F.col("k") > 0.10).cast("bigint").alias("above_010"),
    )


def _grid(lo: str, hi: str, step: str) -> list[Decimal]:
    out, v = [], Decimal(lo)
    while v <= Decimal(hi):
        out.append(v)
        v += Decimal(step)
    return out


# Entry-cutoff grids of the sweep: (feature, comparison, cutoffs).
SWEEP_GRIDS = [
    ("edge_min", ">=", _grid("-0.200", "0.325", "0.025")),
    ("kelly_min", ">=", _grid("-0.300", "0.325", "0.025")),
    ("price_max", "<=", _grid("0.20", "0.80", "0.05")),
    ("price_min", ">=", _grid("0.05", "0.55", "0.05")),
]


def threshold_sweep(pairs: DataFrame) -> DataFrame:
    """In-sample sweep of entry cutoffs: trades kept, wins, profit and ROI per (feature, cutoff).

    Pairs are first reduced to one row per distinct feature value (bounded by the price tick grid), and
    only those rows meet the 72-row cutoff grid, so the theta join never touches the raw pairs.
    """
    spark = pairs.sparkSession
    scored = pairs_with_bucket_scores(pairs)
    stacked = scored.select(
        F.explode(F.array(
            F.struct(F.lit("edge_min").alias("feature"), F.col("bucket_edge").alias("v")),
            F.struct(F.lit("kelly_min").alias("feature"), F.col("bucket_kelly").alias("v")),
            F.struct(F.lit("price_max").alias("feature"), F.col("buy_price").alias("v")),
            F.struct(F.lit("price_min").alias("feature"), F.col("buy_price").alias("v")),
        )).alias("f"),
        "won", "pnl", "investment",
    ).select("f.feature", "f.v", "won", "pnl", "investment").filter(F.col("v").isNotNull())
    per_value = stacked.groupBy("feature", "v").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("won").alias("w"), F.sum("pnl").alias("p"),
        F.sum("investment").alias("i"),
    )
    grid_rows = [(f, op, c) for f, op, cuts in SWEEP_GRIDS for c in cuts]
    grid = spark.createDataFrame(grid_rows, "feature string, op string, cutoff decimal(5,3)")
    cut = F.col("cutoff").cast("double")
    keep = F.when(F.col("op") == ">=", F.col("v") >= cut).otherwise(F.col("v") <= cut)
    swept = per_value.join(F.broadcast(grid), "feature").filter(keep).groupBy("feature", "cutoff").agg(
        F.sum("n").cast("bigint").alias("trades"), F.sum("w").cast("bigint").alias("wins"),
        F.sum("p").alias("total_pnl"), F.sum("i").alias("_inv"),
    )
    w = Window.partitionBy("feature").orderBy(F.col("total_pnl").desc(), F.col("cutoff").asc())
    return swept.select(
        "feature", "cutoff", "trades", "wins",
        (F.col("wins") / F.col("trades")).alias("win_rate"),
        "total_pnl",
        F.when(F.col("_inv") == 0, F.lit(None).cast("double")).otherwise(F.col("total_pnl") / F.col("_inv")).alias(
            "roi"
        ),
        ((F.row_number().over(w) == 1) & (F.col("feature") != "price_min")).alias("is_best"),
    )


def cohorts(pairs: DataFrame) -> DataFrame:
    """Copied vs own, live vs dry-run and settled vs sold, in one aggregation over stacked cohort rows."""
    stacked = pairs.select(
        F.explode(F.array(
            F.struct(F.lit("copy").alias("cohort"), F.col("copy").cast("string").alias("value")),
            F.struct(F.lit("live").alias("cohort"), (F.col("dry_run") == 0).cast("string").alias("value")),
            F.struct(F.lit("outcome").alias("cohort"), F.col("outcome_action").alias("value")),
        )).alias("c"),
        "won", "pnl", "investment", "buy_price",
    ).select("c.cohort", "c.value", "won", "pnl", "investment", "buy_price").filter(F.col("value").isNotNull())
    agg = stacked.groupBy("cohort", "value").agg(*_perf())
    return agg.select(
        "cohort", "value", "trades", "win_rate", "total_pnl", "avg_price",
        F.col("_inv").alias("total_investment"),
        F.when(F.col("_inv") == 0, F.lit(None).cast("double")).otherwise(F.col("total_pnl") / F.col("_inv")).alias(
            "roi"
        ),
    )


def recommendations(pairs: DataFrame) -> DataFrame:
    """Buckets to trade (positive edge, ranked by edge with full and half Kelly) and to avoid, plus a
    comparison of trades whose bucket Kelly is positive against the rest."""
    edge = calibration_edge(pairs).select("bucket_lo", "trades", "win_rate", "avg_price", "edge", "total_pnl")
    kel = bucket_kelly(pairs).select("bucket_lo", "kelly")
    b = edge.join(kel, "bucket_lo", "left").withColumn(
        "list", F.when(F.col("edge") > 0, F.lit("trade")).otherwise(F.lit("avoid"))
    )
    w = Window.partitionBy("list").orderBy(
        F.when(F.col("list") == "trade", -F.col("edge")).otherwise(F.col("edge")), F.col("bucket_lo")
    )
    ranked = b.withColumn("rank", F.row_number().over(w)).select(
        "list", F.col("rank").cast("int"), "bucket_lo", "trades", "win_rate", "avg_price", "edge",
        F.greatest(F.col("kelly"), F.lit(0.0)).alias("kelly"),
        (F.greatest(F.col("kelly"), F.lit(0.0)) / 2).alias("half_kelly"),
        "total_pnl",
    )
    scored = pairs_with_bucket_scores(pairs)
    grp = F.when(F.coalesce(F.col("bucket_kelly"), F.lit(0.0)) > 0, "kelly_positive").otherwise("kelly_non_positive")
    compare = scored.groupBy(grp.alias("list")).agg(*_perf()).select(
        "list", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("decimal(4,2)").alias("bucket_lo"),
        "trades", "win_rate", "avg_price", F.lit(None).cast("double").alias("edge"),
        F.lit(None).cast("double").alias("kelly"), F.lit(None).cast("double").alias("half_kelly"), "total_pnl",
    )
    return ranked.unionByName(compare)


ENTRY_EDGES = [0, 60, 120, 180, 240, 300, 600, 900]


def entry_timing(pairs: DataFrame) -> DataFrame:
    """Performance by seconds into the market (open last bin) and by market length."""
    p = pairs.filter(F.col("entry_secs").isNotNull() & (F.col("entry_secs") >= 0))
    # A ``when`` chain tests in order, so start at the open last bin and walk down the edges.
    b = None
    for lo in reversed(ENTRY_EDGES):
        cond = F.col("entry_secs") >= lo
        b = F.when(cond, F.lit(lo)) if b is None else b.when(cond, F.lit(lo))
    stacked = p.select(
        F.explode(F.array(
            F.struct(F.lit("entry_bin").alias("dimension"), b.cast("bigint").alias("bucket")),
            F.struct(F.lit("interval").alias("dimension"), F.col("interval_secs").cast("bigint").alias("bucket")),
        )).alias("d"),
        "won", "pnl",
    ).select("d.dimension", "d.bucket", "won", "pnl")
    return stacked.groupBy("dimension", "bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.count_if("won").cast("bigint").alias("wins"),
        F.avg(F.col("won").cast("double")).alias("win_rate"),
        F.sum("pnl").alias("total_pnl"),
    )


# ---------------------------------------------------------------- live-trade report


def live_closed(parsed: DataFrame) -> DataFrame:
    return closed(live(parsed))


def win_loss_profile(parsed: DataFrame) -> DataFrame:
    rows = live_closed(parsed).withColumn("_d", F.col("profit_pct") * F.col("investment"))
    stacked = rows.select(
        F.explode(F.array(
            F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("value")),
            F.struct(F.lit("side").alias("dimension"), F.col("side").alias("value")),
            F.struct(F.lit("approach").alias("dimension"), F.coalesce(F.col("approach"), F.lit("unknown")).alias("value")),
        )).alias("g"),
        "profit_pct", "investment", "_d",
    ).select("g.dimension", "g.value", "profit_pct", "investment", "_d")
    agg = stacked.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.count_if(F.col("profit_pct") > 0).cast("bigint").alias("wins"),
        F.count_if(~(F.col("profit_pct") > 0) | F.col("profit_pct").isNull()).cast("bigint").alias("losses"),
        F.avg("profit_pct").alias("avg_return"),
        F.max("profit_pct").alias("best_return"),
        F.min("profit_pct").alias("worst_return"),
        F.sum("investment").alias("total_investment"),
        F.sum("_d").alias("total_pnl"),
    )
    return agg.withColumn("roi", F.col("total_pnl") / F.greatest(F.col("total_investment"), F.lit(0.01)))


CONVICTION_EDGES = [0.0, 0.05, 0.10, 0.20, 0.50, 1.0]
DRAG_EDGES = [0.0, 0.02, 0.04, 0.06, 0.10, 1.0]


def conviction_bins(parsed: DataFrame) -> DataFrame:
    conv = F.coalesce(F.col("conviction"), F.col("confidence"), F.lit(0.0))
    rows = live_closed(parsed).withColumn("bin_lo", edge_bin(conv, CONVICTION_EDGES)).filter(F.col("bin_lo").isNotNull())
    return rows.groupBy("bin_lo").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.count_if(F.col("profit_pct") > 0).cast("bigint").alias("wins"),
        F.avg((F.col("profit_pct") > 0).cast("double")).alias("win_rate"),
        F.avg("profit_pct").alias("avg_return"),
        F.sum(F.col("profit_pct") * F.col("investment")).alias("total_pnl"),
    )


def entry_prices(parsed: DataFrame) -> DataFrame:
    price = F.coalesce(
        F.col("price"), F.when(F.col("side") == "UP", F.col("up_price")).when(F.col("side") == "DOWN", F.col("down_price"))
    )
    rows = live_closed(parsed).filter(F.col("side").isNotNull()).withColumn("_p", price)
    stacked = rows.select(
        "side", "_p",
        F.explode(F.array(
            F.lit("all"), F.when(F.col("profit_pct") > 0, F.lit("win")).otherwise(F.lit("loss"))
        )).alias("group"),
    )
    return stacked.groupBy("side", "group").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.avg("_p").alias("mean_price"),
        F.median("_p").alias("median_price"),
    )


def drag_bins(parsed: DataFrame) -> DataFrame:
    """Live trades by the amount by which both prices exceed 1 together, with a summary row.

    A buy's return is only known when its position closes, so it is taken from the buy's outcome row."""
    rows = live(parsed).filter(F.col("up_price").isNotNull() & F.col("down_price").isNotNull())
    later = pair_outcomes(parsed).select(F.col("buy_id").alias("id"), "outcome_id").join(
        parsed.select(F.col("id").alias("outcome_id"), F.col("profit_pct").alias("_later")), "outcome_id").drop("outcome_id")
    own = F.when(F.col("action").isin("SELL", "SETTLE"), F.col("profit_pct"))
    rows = rows.join(later, "id", "left").withColumn("return", F.coalesce(own, F.col("_later")))
    dec = F.col("up_price").cast("decimal(20,10)") + F.col("down_price").cast("decimal(20,10)") - F.lit(1)
    rows = rows.withColumn("_dd", dec).withColumn("drag", F.col("_dd").cast("double"))
    bin_expr = None
    for lo, hi in zip(DRAG_EDGES[:-1], DRAG_EDGES[1:]):
        cond = (F.col("_dd") >= F.lit(str(lo)).cast("decimal(20,10)")) & (F.col("_dd") < F.lit(str(hi)).cast("decimal(20,10)"))
        bin_expr = F.when(cond, F.lit(lo)) if bin_expr is None else bin_expr.when(cond, F.lit(lo))
    summary = rows.agg(
        F.lit(None).cast("double").alias("bin_lo"),
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.count("return").cast("bigint").alias("closed"),
        F.count_if(F.col("return") > 0).cast("bigint").alias("wins"),
        F.avg("return").alias("avg_return"),
        F.min("drag").alias("min_drag"), F.max("drag").alias("max_drag"),
        F.avg("drag").alias("mean_drag"), F.median("drag").alias("median_drag"),
    )
    bins = rows.withColumn("bin_lo", bin_expr).filter(F.col("bin_lo").isNotNull()).groupBy("bin_lo").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.count("return").cast("bigint").alias("closed"),
        F.count_if(F.col("return") > 0).cast("bigint").alias("wins"),
        F.avg("return").alias("avg_return"),
        F.lit(None).cast("double").alias("min_drag"), F.lit(None).cast("double").alias("max_drag"),
        F.lit(None).cast("double").alias("mean_drag"), F.lit(None).cast("double").alias("median_drag"),
    )
    return summary.unionByName(bins)


def first_vs_last(parsed: DataFrame, n: int = 50) -> DataFrame:
    """Each account's first and last ``n`` live closed trades, for accounts with at least ``2n``.

    Both rankings are filtered right after the window, which Spark turns into a per-partition limit
    before the shuffle, so a very active account never moves all its rows to one task.
    """
    rows = live_closed(parsed)
    counts = rows.groupBy("account").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2 * n)
    asc = Window.partitionBy("account").orderBy(F.col("timestamp").asc(), F.col("id").asc())
    desc = Window.partitionBy("account").orderBy(F.col("timestamp").desc(), F.col("id").desc())
    first = rows.withColumn("_r", F.row_number().over(asc)).filter(F.col("_r") <= n).withColumn("segment", F.lit("first"))
    last = rows.withColumn("_r", F.row_number().over(desc)).filter(F.col("_r") <= n).withColumn("segment", F.lit("last"))
    both = first.unionByName(last).join(counts.select("account"), "account", "left_semi")
    return both.groupBy("account", "segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.avg((F.col("profit_pct") > 0).cast("double")).alias("win_rate"),
        F.avg("profit_pct").alias("avg_return"),
    )


def extreme_trades(parsed: DataFrame, k: int = 10) -> DataFrame:
    rows = live_closed(parsed).filter(F.col("profit_pct").isNotNull())
    drag = F.when(F.col("up_price").isNotNull() & F.col("down_price").isNotNull(),
                  F.col("up_price") + F.col("down_price") - 1)
    cols = ["id", "market", "side", "profit_pct", "conviction", "approach", drag.alias("drag")]
    best = rows.orderBy(F.col("profit_pct").desc(), F.col("id").asc()).limit(k).select(*cols)
    worst = rows.orderBy(F.col("profit_pct").asc(), F.col("id").asc()).limit(k).select(*cols)
    wb = Window.orderBy(F.col("profit_pct").desc(), F.col("id").asc())
    ww = Window.orderBy(F.col("profit_pct").asc(), F.col("id").asc())
    out_cols = ["list", "rank", "id", "market", "side", "profit_pct", "conviction", "approach", "drag"]
    return best.select(F.lit("best").alias("list"), F.row_number().over(wb).cast("int").alias("rank"), "*").select(
        *out_cols
    ).unionByName(
        worst.select(F.lit("worst").alias("list"), F.row_number().over(ww).cast("int").alias("rank"), "*").select(*out_cols)
    )


def market_rollup(parsed: DataFrame) -> DataFrame:
    rows = live(parsed).filter(F.col("action").isin("BUY", "SELL", "SETTLE"))
    per_side = rows.filter(F.col("side").isNotNull()).groupBy("market", "side").agg(F.count(F.lit(1)).alias("n"))
    sides = per_side.groupBy("market").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("side", F.col("n").cast("bigint"))))).alias("side_counts"),
        (F.count_if(F.col("side") == "UP") > 0).alias("_up"),
        (F.count_if(F.col("side") == "DOWN") > 0).alias("_down"),
    )
    closing = F.col("action").isin("SELL", "SETTLE")
    base = rows.groupBy("market").agg(
        F.count(F.lit(1)).cast("bigint").alias("trades"),
        F.coalesce(F.sum(F.when(F.col("action") == "BUY", F.col("investment"))), F.lit(0.0)).alias("investment"),
        F.coalesce(F.sum(F.when(closing, F.col("profit_pct") * F.col("investment"))), F.lit(0.0)).alias("dollar_pnl"),
        F.array_sort(F.collect_set("approach")).alias("approaches"),
    )
    return base.join(sides, "market", "left").select(
        "market", "trades", "investment", "dollar_pnl",
        F.coalesce(F.col("side_counts"), F.create_map().cast("map<string,bigint>")).alias("side_counts"),
        "approaches",
        F.coalesce(F.col("_up") & F.col("_down"), F.lit(False)).alias("both_sides"),
    )


def exit_kpis(parsed: DataFrame, deep_cut: float = 0.04) -> DataFrame:
    rows = live(parsed)
    sell = F.col("action") == "SELL"
    settle = F.col("action") == "SETTLE"
    agg = rows.groupBy("account").agg(
        F.coalesce(F.sum(F.when(sell, F.coalesce(F.col("pnl"), F.lit(0.0)))), F.lit(0.0)).alias("_cut"),
        F.coalesce(F.sum(F.when(settle, F.coalesce(F.col("pnl"), F.lit(0.0)))), F.lit(0.0)).alias("_settle"),
        F.median(F.when(sell, F.col("price"))).alias("median_exit_price"),
        F.count_if(sell).cast("bigint").alias("cuts"),
        F.count_if(sell & (F.col("price") <= deep_cut)).cast("bigint").alias("deep_cuts"),
    )
    return agg.select(
        "account",
        F.when(F.col("_settle") > 0, F.abs(F.col("_cut") / F.col("_settle"))).otherwise(F.lit(0.0)).alias("cut_ratio"),
        "median_exit_price", "cuts", "deep_cuts",
    )


def exit_audit(parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Early exits against final market results, per UTC hour of the exit."""
    exits = live(parsed).filter(F.col("action") == "SELL")
    res = outcomes.filter(F.col("winner").isin("UP", "DOWN")).select(F.col("slug").alias("market"), "winner")
    j = exits.join(res, "market")
    hour = F.hour(F.timestamp_seconds(F.col("timestamp")))
    return j.groupBy(hour.cast("int").alias("exit_hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("exits"),
        F.count_if(F.col("side") == F.col("winner")).cast("bigint").alias("would_have_won"),
        F.count_if(F.col("side").isNotNull() & (F.col("side") != F.col("winner"))).cast("bigint").alias("saved_loss"),
    )


def normalize_for_append(ledger: DataFrame) -> DataFrame:
    """Defaults applied when ledger rows are appended: asset ``btc``, blank payload NULL, a UTC trade date."""
    extra = F.when(strip_all(F.col("extra")) == "", F.lit(None).cast("string")).otherwise(F.col("extra"))
    return ledger.select(
        "id", "timestamp",
        F.to_date(F.timestamp_seconds(F.col("timestamp"))).alias("trade_date"),
        "market", "account",
        F.coalesce(F.col("asset"), F.lit("btc")).alias("asset"),
        "shares", "investment", "expected_profit", "profit_pct",
        F.col("dry_run").cast("int").alias("dry_run"),
        extra.alias("extra"),
    )
