"""Per-observation trading signals over the feature log (one row per market observation).

Per-market windows are bounded by the market's length (a 5- or 15-minute market sampled a few times a
second), so they partition by slug. Tick-based inputs are attached with the blocked frames of
``keelson.operators.ticks`` so no task holds a whole asset's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.bins import decimal_bucket
from keelson.functions.mathx import clamp, logit, normal_cdf, sigmoid
from keelson.operators import ticks as tk

US = tk.US
SLUG = r"^([a-z0-9]+)-updown-(5m|15m)-(\d+)$"


def with_market(features: DataFrame) -> DataFrame:
    """Asset, interval, end time and seconds left, parsed from the slug."""
    interval = F.when(F.regexp_extract("slug", SLUG, 2) == "15m", F.lit(900)).otherwise(F.lit(300))
    return features.withColumns({
        "asset": F.regexp_extract("slug", SLUG, 1),
        "interval_secs": interval,
    }).withColumn(
        "secs_left", (F.unix_micros("start_ts") + F.col("interval_secs") * US - F.unix_micros("ts")) / US
    )


def _by_market():
    return Window.partitionBy("slug").orderBy("ts", "obs_id")


# ---------------------------------------------------------------- regime and smoothing


def regime(features: DataFrame, frame_rows: int = 30) -> DataFrame:
    """Flip rate and regime of ``p_raw`` over its last ``frame_rows`` values in the market."""
    w = _by_market().rowsBetween(1 - frame_rows, 0)
    f = features.withColumn("_h", F.collect_list("p_raw").over(w))
    n = F.size("_h")
    pairs = F.zip_with(F.slice("_h", 1, F.greatest(n - 1, F.lit(0))), F.slice("_h", 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    flips = F.size(F.filter(pairs, lambda p: (p["a"] > 0.5) != (p["b"] > 0.5)))
    flip_rate = F.when(n < 5, F.lit(0.0)).otherwise(F.try_divide(flips, n - 1))
    d = F.transform(pairs, lambda p: p["b"] - p["a"])
    f = f.withColumns({"flip_rate": flip_rate.cast("double"), "_d": d})
    nd = F.size("_d")
    mean = F.try_divide(F.aggregate("_d", F.lit(0.0), lambda acc, x: acc + x), nd)
    f = f.withColumn("_m", mean)
    var = F.try_divide(F.aggregate("_d", F.lit(0.0), lambda acc, x: acc + (x - F.col("_m")) * (x - F.col("_m"))), nd)
    dd = F.zip_with(F.slice("_d", 1, F.greatest(nd - 1, F.lit(0))), F.slice("_d", 2, nd), lambda a, b: (a - F.col("_m")) * (b - F.col("_m")))
    cov = F.try_divide(F.aggregate(dd, F.lit(0.0), lambda acc, x: acc + x), nd - 1)
    f = f.withColumns({"_var": var, "_cov": cov})
    rho = F.try_divide(F.col("_cov"), F.col("_var"))
    reg = (
        F.when((n < 10) | F.col("_var").isNull() | (F.col("_var") < 1e-12), "CHOP")
        .when(rho > 0.15, "TREND")
        .when(rho < -0.15, "MEAN_REVERT")
        .otherwise("CHOP")
    )
    return f.withColumn("regime", reg).drop("_h", "_d", "_m", "_var", "_cov")


def smoothing_alpha(t_frac):
    return F.when(t_frac <= 0.8, 0.2 + 0.2 * t_frac).otherwise(0.35 + 1.75 * (t_frac - 0.8))


def side_of(p, hi: float = 0.505, lo: float = 0.495):
    return F.when(p > hi, "UP").when(p < lo, "DOWN").otherwise("NONE")


def smoothed(features: DataFrame) -> DataFrame:
    """Exponential smoothing of ``p_raw`` per market, seeded at 0.5, one step per observation in time order.

    The recurrence is folded over each market's observations sorted by (ts, obs_id); a market is a short,
    bounded series, so each fold stays small. A NULL ``p_raw`` leaves the value unchanged.
    """
    obs = F.struct(
        F.unix_micros("ts").alias("u"), F.col("obs_id").alias("id"), F.col("p_raw").alias("p"),
        smoothing_alpha(F.col("t_frac")).alias("a"),
    )
    g = features.groupBy("slug").agg(F.array_sort(F.collect_list(obs)).alias("_o"))
    init = F.struct(F.lit(0.5).alias("s"), F.array().cast("array<struct<id:bigint,s:double>>").alias("out"))

    def step(acc, x):
        s = F.when(x["p"].isNull(), acc["s"]).otherwise(acc["s"] + x["a"] * (x["p"] - acc["s"]))
        return F.struct(s.alias("s"), F.concat(acc["out"], F.array(F.struct(x["id"].alias("id"), s.alias("s")))).alias("out"))

    folded = g.select("slug", F.explode(F.aggregate("_o", init, step)["out"]).alias("r"))
    return folded.select(
        F.col("r.id").alias("obs_id"), "slug", F.col("r.s").alias("p_smooth"), side_of(F.col("r.s")).alias("side")
    )


# ---------------------------------------------------------------- quote scores


def quote_quality(features: DataFrame, regimes: DataFrame | None = None) -> DataFrame:
    """Score in [0, 1]: tight UP spread, mids summing to 1, all prices present, low flip rate."""
    f = regimes if regimes is not None else regime(features)
    up_spread = F.col("up_ask") - F.col("up_bid")
    mids = (F.col("up_bid") + F.col("up_ask")) / 2 + (F.col("down_bid") + F.col("down_ask")) / 2
    present = F.col("up_bid").isNotNull() & F.col("up_ask").isNotNull() & F.col("down_bid").isNotNull() & F.col(
        "down_ask"
    ).isNotNull()

    def term(cond, w):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(w)).otherwise(F.lit(0.0))

    score = term(up_spread <= 0.05, 0.40) + term(F.abs(mids - 1) <= 0.12, 0.25) + term(present, 0.20) + term(
        F.col("flip_rate") < 0.3, 0.15
    )
    return f.withColumn("score", score)


def taker_fee(x):
    """Taker fee per share at price ``x``: round(x * 0.25 * (x(1-x))^2, 4)."""
    return F.round(x * 0.25 * F.pow(x * (1 - x), 2), 4)


def net_value(features: DataFrame, fee_buffer: float = 0.0021) -> DataFrame:
    """Buy cost after the taker fee and expected value per side and for the pair."""

    def cost(bid, ask):
        a = F.when(ask.isNull() | (ask <= 0) | (ask >= 1), (bid + ask) / 2 + 0.01).otherwise(ask)
        return a / (1 - taker_fee(a) / a)

    f = features.withColumns({
        "cost_up": cost(F.col("up_bid"), F.col("up_ask")),
        "cost_down": cost(F.col("down_bid"), F.col("down_ask")),
    })
    f = f.withColumns({
        "ev_up": F.col("p_raw") - F.col("cost_up") - fee_buffer,
        "ev_down": (1 - F.col("p_raw")) - F.col("cost_down") - fee_buffer,
    })
    return f.withColumn("ev_pair", F.col("ev_up") + F.col("ev_down"))


# ---------------------------------------------------------------- history views


def downsample(features: DataFrame, points: int = 60) -> DataFrame:
    """At most ``points`` evenly spaced rows per market, at indexes floor(k * n / points)."""
    w = _by_market()
    f = features.withColumns({
        "_i": F.row_number().over(w) - 1,
        "_n": F.count(F.lit(1)).over(Window.partitionBy("slug")),
    })
    k = F.ceil(F.col("_i") * points / F.col("_n"))
    keep = (F.col("_n") <= points) | ((k < points) & (F.floor(k * F.col("_n") / points) == F.col("_i")))
    return f.filter(keep).drop("_i", "_n")


def snapshot_history(features: DataFrame, as_of=None, hours: float = 24.0, market: str | None = None) -> DataFrame:
    if as_of is None:
        ref = features.agg(F.max("ts").alias("_as_of"))
    else:
        ref = features.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    f = features if market is None else features.filter(F.col("slug") == market)
    f = f.crossJoin(F.broadcast(ref)).filter(
        (F.unix_micros("ts") > F.unix_micros("_as_of") - int(hours * 3600 * US)) & (F.col("ts") <= F.col("_as_of"))
    )
    return f.select(
        "obs_id", "ts", "slug", "up_ask", "down_ask", (F.col("up_ask") + F.col("down_ask")).alias("total_ask")
    )


# ---------------------------------------------------------------- tick-based probability


def drift_probability(features: DataFrame, ticks: DataFrame, max_window: int = 300, block_s: float = 3600.0) -> DataFrame:
    """P(UP) from trailing tick drift and volatility: Phi(mu * sqrt(left) / sigma), clamped to [0.01, 0.99].

    The window is min(300, 0.8 x interval) seconds of the asset's clean ticks ending at the observation.
    Observations join their asset's tick blocks (with the lookback halo) and one vectorised kernel per
    block finds each window by binary search and sums steps with cumulative sums.
    """
    from keelson.operators import tick_kernels as kern

    f = with_market(features).withColumn("_pu", F.unix_micros("ts"))
    windows = sorted({min(max_window, int(0.8 * s)) for s in (300, 900)})
    lb = max(windows)
    probes = f.select("asset", F.floor(F.col("_pu") / int(block_s * US)).alias("_blk"), F.col("obs_id").alias("seq"), F.col("_pu").alias("_us"),
                      F.lit(None).cast("double").alias("price"), F.lit(kern.PROBE).alias("_kind"), F.lit(0).cast("long").alias("_n")).filter("seq is not null")
    kernel = kern.drift_block
    schema = "obs_id long, " + ", ".join(f"mu_{w} double, sigma_{w} double, n_{w} long" for w in windows)
    frames = tk.blocked(ticks, lb, block_s).unionByName(probes).groupBy("asset", "_blk").applyInPandas(
        lambda pdf: kernel(pdf, windows), schema)

    def pick(name):
        expr = None
        for w_s in windows:
            cond = F.least(F.lit(max_window), (0.8 * F.col("interval_secs")).cast("int")) == w_s
            expr = F.when(cond, F.col(f"{name}_{w_s}")) if expr is None else expr.when(cond, F.col(f"{name}_{w_s}"))
        return expr

    out = f.select("obs_id", "slug", "ts", "secs_left", "interval_secs").join(frames, "obs_id", "left")
    out = out.withColumns({"mu": pick("mu"), "sigma": pick("sigma"), "n": pick("n")})
    z = F.col("mu") * F.sqrt(F.greatest(F.col("secs_left"), F.lit(0.0))) / F.col("sigma")
    p = F.when((F.coalesce(F.col("n"), F.lit(0)) < 2) | (F.coalesce(F.col("sigma"), F.lit(0.0)) == 0), F.lit(0.5)).otherwise(
        clamp(normal_cdf(z), 0.01, 0.99)
    )
    return out.select("obs_id", "slug", "ts", p.alias("p_up"), "mu", "sigma", "secs_left")


# ---------------------------------------------------------------- training data and calibration


def training_set(features: DataFrame, outcomes: DataFrame) -> DataFrame:
    """First observation per market per whole second, labelled 1 when UP won and 0 when DOWN won."""
    cols = [c for c in features.columns if c not in ("slug",)]
    sec = F.date_trunc("second", "ts")
    firsts = features.groupBy("slug", sec.alias("_sec")).agg(
        F.min_by(F.struct(*cols), F.struct("ts", "obs_id")).alias("_r")
    ).select("slug", *[F.col(f"_r.{c}").alias(c) for c in cols])
    labels = outcomes.filter(F.col("winner").isin("UP", "DOWN")).select(
        "slug", F.when(F.col("winner") == "UP", 1).otherwise(0).alias("label")
    )
    return firsts.join(labels, "slug")


TRAINING_COLUMNS = ["obs_id", "slug", "ts", "t_frac", "q_mid", "p_raw", "z", "book_imb", "label"]


def market_calibration(training: DataFrame) -> DataFrame:
    b = training.withColumn("bucket_lo", decimal_bucket(F.col("q_mid"))).filter(F.col("bucket_lo").isNotNull())
    return b.groupBy("bucket_lo").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg("label").alias("up_rate"),
        F.avg("q_mid").alias("avg_mid"),
    ).withColumn("edge", F.col("up_rate") - F.col("avg_mid"))


MODEL_FEATURES = ["q_logit", "p_logit", "z", "book_imb", "t_frac"]


def model_inputs(training: DataFrame) -> DataFrame:
    def lg(c):
        return logit(clamp(F.coalesce(F.col(c), F.lit(0.5)), 0.01, 0.99))

    return training.withColumns({
        "q_logit": lg("q_mid"), "p_logit": lg("p_raw"),
        "z": F.coalesce(F.col("z"), F.lit(0.0)), "book_imb": F.coalesce(F.col("book_imb"), F.lit(0.0)),
        "t_frac": F.coalesce(F.col("t_frac"), F.lit(0.0)),
    })


def holdout_split(training: DataFrame, holdout_share: float = 0.2) -> DataFrame:
    """Flag markets whose start falls in the last ``holdout_share`` of the time span as held out."""
    span = training.agg(F.min(F.unix_micros("start_ts")).alias("_lo"), F.max(F.unix_micros("start_ts")).alias("_hi"))
    cut = F.col("_lo") + (1 - holdout_share) * (F.col("_hi") - F.col("_lo"))
    return training.crossJoin(F.broadcast(span)).withColumn(
        "held_out", F.unix_micros("start_ts") >= cut
    ).drop("_lo", "_hi")


def direction_model(training: DataFrame, reg: float = 0.01) -> DataFrame:
    """Distributed logistic regression on market-implied and model features; scores held-out markets."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features").transform(
        model_inputs(holdout_split(training))
    )
    train = data.filter(~F.col("held_out"))
    test = data.filter(F.col("held_out"))
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50).fit(
        train.withColumn("label", F.col("label").cast("double"))
    )
    scored = model.transform(test)
    from pyspark.ml.functions import vector_to_array

    return scored.select("obs_id", "slug", vector_to_array("probability")[1].alias("p_up"))


# ---------------------------------------------------------------- signal composition


def phase(t_frac):
    """Market phase by share of time left: late below 25% left, mid below 50%, otherwise early."""
    left = 1 - t_frac
    return F.when(left < 0.25, "late").when(left < 0.5, "mid").otherwise("early")


def tick_features(ticks: DataFrame) -> DataFrame:
    """Momentum over 5-300 s, acceleration and volatility per tick, on one row."""
    return tk.features(ticks)


def book_features(features: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each observation with the latest tick features of its asset, book imbalance, reprice lag and skew.

    Reprice lag compares the tick tape's 60 s momentum with how far the UP mid has moved from even money, and is
    0 while the asset has fewer than 5 ticks; skew is how far the UP mid sits below 0.5.
    """
    from keelson.functions.asof import asof_join

    f = with_market(features).withColumn("_fu", F.unix_micros("ts"))
    tf = tick_features(ticks).withColumn("_tu", F.unix_micros("tick_ts"))
    cols = ["mom_5", "mom_15", "mom_30", "mom_60", "mom_150", "mom_300", "accel", "vol"]
    j = asof_join(f, tf, ["asset"], "_fu", "_tu", cols, name="_tick")
    first = ticks.withColumn("_r", F.row_number().over(Window.partitionBy("asset").orderBy("tick_ts", "seq"))).filter("_r <= 5")
    fifth = first.filter("_r = 5").select("asset", F.col("tick_ts").alias("_fifth"))
    j = j.join(fifth, "asset", "left")
    up_mid = (F.col("up_bid") + F.col("up_ask")) / 2
    down_mid = (F.col("down_bid") + F.col("down_ask")) / 2
    out = j.select(
        *[c for c in features.columns], "asset", "interval_secs", "secs_left",
        *[F.col(f"_tick.{c}").alias(c) for c in cols],
        F.coalesce(up_mid, F.col("q_mid")).alias("up_mid"),
        F.coalesce(down_mid, 1 - F.col("q_mid")).alias("down_mid"),
        F.coalesce(F.col("_fifth") <= F.col("ts"), F.lit(False)).alias("_enough"),
    )
    lag = F.coalesce(F.col("mom_60"), F.lit(0.0)) - 2 * (F.col("up_mid") - 0.5)
    return out.withColumns({"reprice_lag": F.when(F.col("_enough"), lag).otherwise(0.0), "market_skew": 0.5 - F.col("up_mid")}).drop("_enough")


# Weights of the composite score per mode and market phase: (micro 30 s, short 150 s, medium 300 s momentum,
# acceleration, book imbalance, reprice lag, market skew).
COMPOSITE_WEIGHTS = {
    ("momentum", "late"): (0.6, 0.3, 0.0, 0.1, 0.0, 0.0, 0.0),
    ("momentum", "mid"): (0.3, 0.5, 0.2, 0.0, 0.0, 0.0, 0.0),
    ("momentum", "early"): (0.2, 0.3, 0.5, 0.0, 0.0, 0.0, 0.0),
    ("contrarian", "late"): (0.0, 0.2, 0.0, 0.0, 0.0, 0.0, -2.0),
    ("contrarian", "mid"): (0.0, 0.2, 0.0, 0.0, 0.0, 0.0, -2.0),
    ("contrarian", "early"): (0.0, 0.2, 0.0, 0.0, 0.0, 0.0, -2.0),
    ("book_imbalance", "late"): (0.0, 0.1, 0.0, 0.0, 0.6, 0.3, 0.0),
    ("book_imbalance", "mid"): (0.0, 0.1, 0.0, 0.0, 0.6, 0.3, 0.0),
    ("book_imbalance", "early"): (0.0, 0.1, 0.0, 0.0, 0.6, 0.3, 0.0),
    ("composite", "late"): (0.30, 0.20, 0.0, 0.10, 0.10, 0.25, 0.05),
    ("composite", "mid"): (0.15, 0.25, 0.15, 0.0, 0.15, 0.20, 0.10),
    ("composite", "early"): (0.05, 0.20, 0.30, 0.0, 0.20, 0.15, 0.10),
}
COMPOSITE_INPUTS = ["mom_30", "mom_150", "mom_300", "accel", "book_imb", "reprice_lag", "market_skew"]


def composite(bf: DataFrame, mode: str = "composite") -> DataFrame:
    """Weighted sum of the seven signals, weights chosen by mode and phase (a 12-row table, broadcast)."""
    spark = bf.sparkSession
    rows = [(m, ph, *ws) for (m, ph), ws in COMPOSITE_WEIGHTS.items() if m == mode]
    schema = "mode string, phase string, " + ", ".join(f"w_{c} double" for c in COMPOSITE_INPUTS)
    weights = spark.createDataFrame(rows, schema)
    f = bf.withColumn("phase", phase(F.col("t_frac")))
    j = f.join(F.broadcast(weights), "phase", "left")
    score = F.lit(0.0)
    for c in COMPOSITE_INPUTS:
        score = score + F.coalesce(F.col(c), F.lit(0.0)) * F.col(f"w_{c}")
    return j.withColumn("raw_score", F.round(score, 4)).drop(*[f"w_{c}" for c in COMPOSITE_INPUTS])


def momentum_weights(t_frac):
    """Weights of 5, 15, 30 and 60 s momentum by elapsed share of the market."""
    def pick(a, b, c):
        return F.when(t_frac < 0.33, a).when(t_frac < 0.66, b).otherwise(c)

    return [pick(0.10, 0.20, 0.35), pick(0.20, 0.30, 0.30), pick(0.30, 0.30, 0.25), pick(0.40, 0.20, 0.10)]


def logit_probability(bf: DataFrame, beta: float = 2.5) -> DataFrame:
    """Market-anchored probability: logit of the mid plus beta x z plus microstructure terms.

    z is phase-weighted tick momentum scaled by 0.001 / max(volatility, 0.0005). The shift is capped at
    +-(0.35 + 0.25 t) and the result stays in [0.01, 0.99] and within 0.08 + 0.06 t of the mid.
    """
    t = F.coalesce(F.col("t_frac"), F.lit(0.0))
    q = clamp(F.col("q_mid"), 0.02, 0.98)
    ws = momentum_weights(t)
    moms = ["mom_5", "mom_15", "mom_30", "mom_60"]
    blended = F.lit(0.0)
    for w_, m in zip(ws, moms):
        blended = blended + w_ * F.coalesce(F.col(m), F.lit(0.0))
    z = blended * (0.001 / F.greatest(F.coalesce(F.col("vol"), F.lit(0.0)), F.lit(0.0005)))
    imb = F.coalesce(F.col("book_imb"), F.lit(0.0))
    m15 = F.coalesce(F.col("mom_15"), F.lit(0.0))
    aligned = ((m15 > 0) & (imb > 0)) | ((m15 < 0) & (imb < 0))
    pressure = F.abs(imb) * F.when(aligned, 1.5).otherwise(0.5)
    damp = F.when((F.abs(z) < 0.05) & ~aligned, 0.75).otherwise(1.0)
    lag = F.coalesce(F.col("reprice_lag"), F.lit(0.0))
    micro = imb * 0.10 * damp + pressure * 0.06 * damp + lag * 0.06
    cap = 0.35 + 0.25 * t
    shift = F.least(F.greatest(beta * z + micro, -cap), cap)
    p = clamp(sigmoid(logit(q) + shift), 0.01, 0.99)
    band = 0.08 + 0.06 * t
    p = F.least(F.greatest(p, q - band), q + band)
    return bf.withColumns({"z_tick": z, "pressure_tick": pressure, "logit_shift": shift, "p_logit": p,
                           "max_div": band, "q_clamped": q})


def conviction(feat: DataFrame, p_col: str = "p_raw", drift: DataFrame | None = None) -> DataFrame:
    """Conviction per observation: edge over its cap, weighted by spread, depth, flip rate and mid sum,
    adjusted for momentum-book agreement and (when given) agreement with the drift model's side."""
    t = F.coalesce(F.col("t_frac"), F.lit(0.0))
    q = clamp(F.col("q_mid"), 0.02, 0.98)
    max_div = 0.08 + 0.06 * t
    up_spread = F.coalesce(F.col("up_ask") - F.col("up_bid"), F.lit(1.0))
    down_spread = F.coalesce(F.col("down_ask") - F.col("down_bid"), F.lit(1.0))
    spread_pen = F.least(F.lit(1.0), F.greatest(up_spread, down_spread) / 0.10)
    depth = F.col("depth_total") if "depth_total" in feat.columns else F.lit(None).cast("double")
    depth_pen = 1.0 - F.least(F.lit(1.0), F.coalesce(depth, F.lit(0.0)) / 10000)
    w = F.greatest(F.lit(0.05), 1.0 - 0.30 * spread_pen - 0.25 * depth_pen - 0.30 * F.col("flip_rate"))
    down_mid = F.when((F.col("down_bid") > 0) & (F.col("down_ask") < 1.0), (F.col("down_bid") + F.col("down_ask")) / 2)
    dev = F.abs(q + F.coalesce(down_mid, 1 - q) - 1.0)
    w = F.when(dev > 0.12, w * 0.5).otherwise(w)
    edge = F.abs(F.col(p_col) - q)
    conv = F.least(F.lit(1.0), edge / max_div) * w
    z = F.coalesce(F.col("z"), F.lit(0.0))
    imb = F.coalesce(F.col("book_imb"), F.lit(0.0))
    agree = ((z > 0.05) & (imb > 0.05)) | ((z < -0.05) & (imb < -0.05))
    clash = ((z > 0.08) & (imb < -0.05)) | ((z < -0.08) & (imb > 0.05))
    conv = F.when(agree, F.least(F.lit(1.0), conv * (1 + F.least(F.lit(0.25), F.abs(z) * F.abs(imb) * 5.0)))).when(
        clash, conv * 0.85
    ).otherwise(conv)
    side = F.when(F.col(p_col) > q, "UP").when(F.col(p_col) < q, "DOWN").otherwise("NONE")
    out = feat.withColumns({"conviction": conv, "signal_side": side, "edge": edge, "confidence_w": w,
                            "max_div": max_div})
    if drift is not None:
        d = drift.select("obs_id", F.col("p_up").alias("_dp"))
        out = out.join(d, "obs_id", "left")
        d_side = F.when(F.col("_dp") > 0.5, "UP").when(F.col("_dp") < 0.5, "DOWN").otherwise("NONE")
        d_prob = F.greatest(F.col("_dp"), 1 - F.col("_dp"))
        out = out.withColumn("conviction", F.when(
            (d_side == F.col("signal_side")) & (d_prob > 0.55), F.least(F.lit(1.0), F.col("conviction") * 1.15)
        ).when((d_side != F.col("signal_side")) & (d_side != "NONE"), F.col("conviction") * 0.70).otherwise(
            F.col("conviction"))).drop("_dp")
    return out


# New York clock times (hour, minute) around which the probability of UP is nudged.
UP_BIAS_TIMES = [(9, 35), (12, 5), (17, 55), (20, 0), (23, 55)]
# New York hours in which entries are allowed.
ALLOWED_HOURS = [0, 3, 4, 14, 19]


def schedule_nudge(feat: DataFrame, p_col: str = "p_smooth", window_s: int = 90, soft: float = 0.03,
                   cap: float = 0.80) -> DataFrame:
    """Within ``window_s`` of the bias times (wrapping at midnight) add ``soft`` to p (capped), recompute
    the side, and flag allowed trading hours. Applied to the output only."""
    local = F.from_utc_timestamp(F.col("ts"), "America/New_York")
    secs = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    near = F.lit(False)
    for h, m in UP_BIAS_TIMES:
        d = F.abs(secs - (h * 3600 + m * 60))
        d = F.when(d > 43200, 86400 - d).otherwise(d)
        near = near | (d <= window_s)
    p = F.col(p_col)
    nudged = F.when(near & p.isNotNull(), F.least(p + soft, F.lit(cap))).otherwise(p)
    return feat.withColumns({
        "bias_active": near,
        "p_nudged": nudged,
        "side_nudged": side_of(nudged),
        "hour_ny": F.hour(local),
        "hour_allowed": F.hour(local).isin(*ALLOWED_HOURS),
    })
