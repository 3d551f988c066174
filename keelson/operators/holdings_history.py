"""The value of stock holdings on every trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_history(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per trading day: tickers held, market value, money invested, profit and fall from the best profit.

    Trades and prices are sparse, so each traded ticker gets a row for every day of the calendar, to which the
    shares held so far and the latest price are carried forward. Trades on days without prices take part in the
    series at their own date and thus count from the next trading day on. Every step works per ticker; only the
    finished days, some 250 a year, are put in one order.
    """
    days = prices.select("trade_date").distinct()
    shares = F.when(F.col("side") == "BUY", F.col("quantity")).when(F.col("side") == "SELL", -F.col("quantity")).otherwise(0)
    no_price = F.lit(None).cast("double")
    traded = trades.select("ticker", "trade_date", shares.cast("bigint").alias("shares"),
                           (shares * F.col("fill_price")).alias("paid"), no_price.alias("close"), F.lit(False).alias("is_day"))
    closes = prices.groupBy("ticker", "trade_date").agg(F.max("close").alias("close"))
    calendar = trades.select("ticker").distinct().crossJoin(days).join(closes, ["ticker", "trade_date"], "left").select(
        "ticker", "trade_date", F.lit(0).cast("bigint").alias("shares"), F.lit(0.0).alias("paid"), "close", F.lit(True).alias("is_day"))
    so_far = Window.partitionBy("ticker").orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = traded.unionByName(calendar).select(
        "trade_date", "is_day", F.sum("shares").over(so_far).alias("held"), F.sum("paid").over(so_far).alias("invested"),
        F.coalesce(F.last("close", ignorenulls=True).over(so_far), F.lit(0.0)).alias("price")).filter("is_day")
    daily = carried.groupBy("trade_date").agg(
        F.count_if(F.col("held") > 0).alias("tickers_held"), F.sum(F.col("held") * F.col("price")).alias("market_value"),
        F.sum("invested").alias("invested"))
    whole = days.join(daily, "trade_date", "left").select(
        "trade_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tickers_held", "market_value", "invested")])
    best = F.greatest(F.max("profit").over(Window.orderBy("trade_date")), F.lit(0.0))
    return whole.withColumn("profit", F.col("market_value") - F.col("invested")).withColumn("drawdown", best - F.col("profit"))
