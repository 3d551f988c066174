"""Replay recorded observations with a conviction floor that is chosen from earlier markets only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import running
from keelson.operators.ledger import slug_interval

FLOORS = [k / 50 for k in range(1, 21)]
PERIOD_S = 900
#: Profits closer than this count as equal; then the lowest floor is taken.
TIE = 1e-6


def first_entries(observations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For each market and floor the profit of one share bought at the first observation that reaches the floor.

    ``observations`` has slug, ts, obs_id, signal_side, conviction, cost_up and cost_down. They are first reduced to
    one per market and level of conviction, however many there are; an entry at a floor is then the earliest of the
    levels at or above it.
    """
    cost = F.when(F.col("signal_side") == "UP", F.col("cost_up")).when(F.col("signal_side") == "DOWN", F.col("cost_down"))
    # As the one element of an array, conviction is worked out once, not for every floor.
    level = F.transform(F.array("conviction"), lambda c: sum((F.when(c >= floor, 1).otherwise(0) for floor in FLOORS), F.lit(0)))[0]
    usable = observations.select("slug", F.struct("ts", "obs_id", cost.alias("cost"), F.col("signal_side").alias("side")).alias("entry"), level.alias("level"))
    per_level = usable.filter((F.col("level") > 0) & F.col("entry.cost").isNotNull()).groupBy("slug", "level").agg(F.min("entry").alias("entry"))
    reached = per_level.select("slug", "entry", F.explode(F.sequence(F.lit(1), "level")).alias("floor"))
    entries = reached.groupBy("slug", "floor").agg(F.min("entry").alias("entry")).join(outcomes.select("slug", "winner"), "slug")
    won = F.col("entry.side") == F.col("winner")
    return entries.select("slug", "floor", won.alias("won"), (F.when(won, 1.0).otherwise(0.0) - F.col("entry.cost")).alias("profit"))


def walk_forward(observations: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per period of 15 minutes with markets: the floor that earned most in all markets that had ended by
    then, and what the period's own markets earn with it. Later markets change no earlier row.

    Markets are summed per period and floor first; what is put in order afterwards is 20 rows per period.
    """
    known = outcomes.filter(F.col("winner").isin("UP", "DOWN")).join(observations.select("slug").distinct(), "slug")
    start = F.unix_seconds("start_ts")
    period = F.floor(start / PERIOD_S)
    # the first period that begins when the market is over
    usable = F.ceil((start + slug_interval(F.col("slug"))) / PERIOD_S)
    markets = known.select("slug", "winner", period.alias("period"), usable.alias("usable"))
    entries = first_entries(observations, markets).join(markets.select("slug", "period", "usable"), "slug")

    floors = F.explode(F.sequence(F.lit(1), F.lit(len(FLOORS)))).alias("floor")
    periods = markets.groupBy("period").agg(F.count("*").alias("markets"))
    asked = periods.select(F.col("period").alias("at"), floors).withColumns({"earned": F.lit(0.0), "ended": F.lit(0), "asked": F.lit(True)})
    ended = markets.groupBy("usable").agg(F.count("*").alias("ended")).select(F.col("usable").alias("at"), "ended", floors)
    earned = entries.groupBy(F.col("usable").alias("at"), "floor").agg(F.sum("profit").alias("earned"))
    past = ended.join(earned, ["at", "floor"], "left").select("at", "floor", F.coalesce("earned", F.lit(0.0)).alias("earned"), "ended", F.lit(False).alias("asked"))
    until = Window.partitionBy("floor").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = asked.unionByName(past).select("at", "floor", "asked", F.sum("earned").over(until).alias("total"), F.sum("ended").over(until).alias("n"))
    totals = totals.filter("asked AND n > 0").withColumn("best", F.max("total").over(Window.partitionBy("at")))
    chosen = totals.filter(F.col("total") >= F.col("best") - TIE).groupBy(F.col("at").alias("period")).agg(F.min("floor").alias("floor"))

    traded = entries.join(chosen, ["period", "floor"]).groupBy("period").agg(
        F.count("*").alias("entries"), F.count_if("won").alias("wins"), F.sum("profit").alias("profit"))
    rows = periods.join(chosen, "period", "left").join(traded, "period", "left").fillna(0, ["entries", "wins", "profit"])
    summed = running.sequence(rows, [], ["period"], F.floor(F.col("period") / 96), sums={"profit": F.col("profit")})
    return summed.select(F.timestamp_seconds(F.col("period") * PERIOD_S).alias("period_start"), (F.col("floor") / 50).alias("floor"),
                         "markets", "entries", "wins", "profit", F.col("run_profit").alias("cum_profit"))
