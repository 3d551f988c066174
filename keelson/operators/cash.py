"""Reconcile accounts' cash readings with the money recorded between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import running
from keelson.operators import ledger as lg

MONEY = "decimal(28,10)"
#: A difference below this is rounding of fees and prices.
TOLERANCE = 0.50


def money_records(deposits: DataFrame, fills: DataFrame, parsed: DataFrame) -> DataFrame:
    """Account, epoch second and signed amount of all recorded money: deposits, fills and live settlements.

    A missing amount counts as 0."""
    def amount(value):
        return F.coalesce(value.cast(MONEY), F.lit(0).cast(MONEY)).alias("amount")

    paid_in = deposits.select("account", (F.unix_micros("ts") / 1e6).alias("timestamp"), amount(F.col("amount")))
    traded = fills.filter(F.col("action").isin("BUY", "SELL")).select(
        "account", "timestamp", amount(F.when(F.col("action") == "SELL", F.col("amount")).otherwise(-F.col("amount"))))
    back = sum((F.coalesce(F.col(c).cast(MONEY), F.lit(0).cast(MONEY)) for c in ("investment", "pnl")), F.lit(0))
    settled = lg.live(parsed).filter(F.col("action") == "SETTLE").select("account", "timestamp", amount(back))
    return paid_in.unionByName(traded).unionByName(settled)


def reconcile_cash(readings: DataFrame, records: DataFrame, tolerance: float = TOLERANCE,
                   block_s: float = 86400.0) -> DataFrame:
    """For every cash reading but an account's first: the change, what records explain of it, and the rest.

    A record belongs to the first reading at or after its time. Instead of looking that reading up, records and
    readings are put in one series per account; the running sum of records at a reading, less that at the
    reading before, is what lies between them. Days of an account are summed apart, so a busy account is not
    gathered in one task.
    """
    keys, block = ["account"], F.floor(F.col("timestamp") / block_s)
    no_money = F.lit(0).cast(MONEY)
    series = records.filter(F.col("account").isNotNull()).select(
        "account", "timestamp", F.lit(None).cast("bigint").alias("id"), "amount", F.lit(None).cast(MONEY).alias("cash"),
        F.lit(False).alias("reading"),
    ).unionByName(readings.filter(F.col("account").isNotNull() & F.col("cash").isNotNull()).select(
        "account", "timestamp", "id", no_money.alias("amount"), F.col("cash").cast(MONEY).alias("cash"), F.lit(True).alias("reading")))
    summed = running.sequence(series, keys, ["timestamp", "reading", "id"], block, sums={"amount": F.col("amount")})
    at_readings = summed.filter("reading").select("account", "timestamp", "id", "cash", "run_amount")
    pairs = running.sequence(at_readings, keys, ["timestamp", "id"], block, carry=["cash", "run_amount"])
    change = F.col("cash") - F.col("_prev.cash")
    explained = F.col("run_amount") - F.col("_prev.run_amount")
    return pairs.filter(F.col("_prev").isNotNull()).select(
        "id", "account", change.cast("double").alias("change"), explained.cast("double").alias("explained"),
        (change - explained).cast("double").alias("unexplained"), (F.abs(change - explained) < F.lit(str(tolerance)).cast(MONEY)).alias("matched"))
