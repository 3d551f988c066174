"""Fit the weight of momentum in the market-anchored probability, one weight per market length."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.mathx import clamp, logit
from keelson.operators.ledger import slug_interval

#: The search ends when the next step is shorter than this.
PRECISION = 1e-7
FITTED = "interval_secs int, observations bigint, beta double, log_loss double, market_log_loss double"


def log_loss(score: Column, label: Column) -> Column:
    """-ln of the probability that the logistic model gives to the label, without overflow for large scores."""
    wrong = F.when(label == 1, -score).otherwise(score)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def next_weight(beta: float, low: float, high: float, slope: float, curvature: float) -> tuple[float, float, float]:
    """The next weight to try and the bounds of the best one, from the two derivatives of the loss at ``beta``.

    The slope grows with the weight, so its sign tells on which side of ``beta`` the best one lies. Newton steps
    that would leave the bounds, or run far beyond what is known, are replaced by doubling or halving."""
    low, high = (low, beta) if slope > 0 else (beta, high)
    step = -slope / curvature if curvature > 0 else math.copysign(math.inf, -slope)
    reach = 1 + 2 * abs(beta)
    step = max(-reach, min(reach, step))
    guess = beta + step
    if not low < guess < high:
        guess = (low + high) / 2
    return guess, low, high


def fit_momentum_weight(training: DataFrame) -> DataFrame:
    """For each market length the weight ``beta`` with the lowest mean log loss, and that loss with and without it.

    ``training`` has slug, q_mid, z and label; rows where q_mid or z is missing are left out. Every step sums two
    derivatives per market length over all rows, so only one row per length reaches the driver. The loss has one
    lowest point unless the sign of z is never wrong, or never right, about the label (rows with z = 0 say nothing);
    then beta and log_loss are NULL.
    """
    spark = training.sparkSession
    rows = training.select(
        slug_interval(F.col("slug")).cast("int").alias("interval_secs"), logit(clamp(F.col("q_mid"), 0.02, 0.98)).alias("market"),
        F.col("z").cast("double").alias("z"), F.col("label").cast("int").alias("label")).dropna().checkpoint()
    right = (F.col("z") > 0) == (F.col("label") == 1)
    known = rows.groupBy("interval_secs").agg(
        F.count("*").alias("n"), F.avg(log_loss(F.col("market"), F.col("label"))).alias("loss"),
        F.count_if((F.col("z") != 0) & right).alias("right"), F.count_if((F.col("z") != 0) & ~right).alias("wrong")).collect()
    open_ = {row["interval_secs"]: (0.0, -math.inf, math.inf) for row in known if row["right"] and row["wrong"]}
    losses, best = {}, {}
    while open_:
        tried = F.broadcast(spark.createDataFrame([(k, v[0]) for k, v in open_.items()], "interval_secs int, beta double"))  # one row per length
        score = F.col("market") + F.col("beta") * F.col("z")
        p = 1 / (1 + F.exp(-score))
        sums = rows.join(tried, "interval_secs").groupBy("interval_secs").agg(
            F.avg((p - F.col("label")) * F.col("z")).alias("slope"), F.avg(p * (1 - p) * F.col("z") * F.col("z")).alias("curvature"),
            F.avg(log_loss(score, F.col("label"))).alias("loss")).collect()
        for row in sums:
            length = row["interval_secs"]
            beta, low, high = open_[length]
            guess, low, high = next_weight(beta, low, high, row["slope"], row["curvature"])
            open_[length] = (guess, low, high)
            if row["slope"] == 0 or abs(guess - beta) <= PRECISION * (1 + abs(beta)):
                best[length], losses[length] = beta, row["loss"]
                del open_[length]
    return spark.createDataFrame([(row["interval_secs"], row["n"], best.get(row["interval_secs"]), losses.get(row["interval_secs"]), row["loss"])
                                  for row in known], FITTED)
