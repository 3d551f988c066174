"""Cash reconciliation, holdings history, weight fit, backtest and drag bins on small rows with results worked out by hand."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from keelson.operators import backtest, cash, holdings_history, ledger, weight_fit

START = 1_772_409_600  # a full quarter of an hour


def day(n):
    return dt.date(2025, 1, n)


def test_cash_is_explained_by_what_lies_between_two_readings(spark):
    # Accounts and amounts are made up for the test.
    readings = spark.createDataFrame([(1, 100.0, "a", 50.0), (3, 200.0, "a", 60.25), (2, 200.0, "a", 61.0), (4, 90000.0, "a", -1.0), (5, 5.0, "b", 9.0)],
                                     "id long, timestamp double, account string, cash double")
    deposits = spark.createDataFrame([("a", dt.datetime.fromtimestamp(100, dt.UTC), "7"), ("a", dt.datetime.fromtimestamp(150, dt.UTC), "10"),
                                      ("a", dt.datetime.fromtimestamp(160, dt.UTC), None), ("b", dt.datetime.fromtimestamp(4, dt.UTC), "9")], "account string, ts timestamp, amount string")
    fills = spark.createDataFrame([("a", 200.0, "BUY", 2.0), ("a", 200.5, "SELL", 0.1), ("a", 201.0, "SELL", None), ("a", 90001.0, "BUY", 5.0)],
                                  "account string, timestamp double, action string, amount double")
    parsed = spark.createDataFrame([("a", 300.0, "SETTLE", 4.0, -3.0, 0), ("a", 300.0, "SETTLE", 4.0, 9.0, 1), ("a", 300.0, "BUY", 4.0, 9.0, 0)],
                                   "account string, timestamp double, action string, investment double, pnl double, dry_run int")
    records = cash.money_records(deposits.withColumn("amount", F.col("amount").cast("decimal(18,2)")), fills, parsed)
    found = {row["id"]: tuple(row)[2:] for row in cash.reconcile_cash(readings, records).collect()}
    assert found == {2: (11.0, 8.0, 3.0, False), 3: (-0.75, 0.0, -0.75, False), 4: (-61.25, 1.1, -62.35, False)}
    near = cash.reconcile_cash(readings, records, tolerance=0.76).filter("matched").collect()
    assert [row["id"] for row in near] == [3]
    assert cash.reconcile_cash(readings.limit(0), records).count() == 0


def test_holdings_are_carried_forward(spark):
    prices = spark.createDataFrame([("x", day(2), 10.0), ("x", day(2), 10.0), ("y", day(3), 5.0), ("x", day(6), 12.0), ("y", day(7), 1.0)], "ticker string, trade_date date, close double")
    trades = spark.createDataFrame([("x", day(1), "BUY", 2, 9.0), ("z", day(2), "BUY", 1, 4.0), ("y", day(4), "BUY", 3, 5.0), ("x", day(7), "SELL", 2, 13.0), ("x", day(9), "BUY", 9, 1.0)],
                                   "ticker string, trade_date date, side string, quantity int, fill_price double")
    found = sorted(tuple(row) for row in holdings_history.value_history(trades, prices).collect())
    assert found == [(day(2), 2, 20.0, 22.0, -2.0, 2.0), (day(3), 2, 20.0, 22.0, -2.0, 2.0), (day(6), 3, 39.0, 37.0, 2.0, 0.0), (day(7), 2, 3.0, 11.0, -8.0, 10.0)]
    earlier = holdings_history.value_history(trades, prices.filter(F.col("trade_date") < day(6)))
    assert sorted(tuple(row) for row in earlier.collect()) == found[:2]
    assert [tuple(row)[1:] for row in holdings_history.value_history(trades.limit(0), prices).collect()] == [(0, 0.0, 0.0, 0.0, 0.0)] * 4


def loss(rows, beta):
    def one(q, z, label):
        q = min(max(q, 0.02), 0.98)
        p = 1 / (1 + math.exp(-(math.log(q / (1 - q)) + beta * z)))
        return -math.log(p if label else 1 - p)
    return sum(one(*row) for row in rows) / len(rows)


def test_momentum_weight_has_the_lowest_loss(spark, scratch_dir):
    spark.sparkContext.setCheckpointDir(scratch_dir)
    chosen = random.Random(8)
    rows = []
    for _ in range(400):
        q, z = chosen.random(), chosen.gauss(0, 2)
        rows.append((q, z, int(chosen.random() < 1 / (1 + math.exp(-math.log((q + 0.01) / (1.01 - q)) - 0.7 * z)))))
    data = [("btc-updown-5m-1", *row) for row in rows] + [("btc-updown-15m-1", 0.5, z, int(z > 0)) for z in (-1.0, 2.0, 0.5)]

    def fit(sign):
        training = spark.createDataFrame([(slug, q, sign * z, label) for slug, q, z, label in data], "slug string, q_mid double, z double, label int")
        return {row["interval_secs"]: row for row in weight_fit.fit_momentum_weight(training).collect()}

    found, turned = fit(1), fit(-1)
    best = found[300]["beta"]
    assert found[300]["observations"] == 400 and found[300]["log_loss"] == pytest.approx(loss(rows, best)) and found[300]["market_log_loss"] == pytest.approx(loss(rows, 0))
    assert all(loss(rows, best) < loss(rows, best + step) for step in (-1e-4, 1e-4))
    assert turned[300]["beta"] == pytest.approx(-best, abs=1e-6)
    assert found[900]["beta"] is found[900]["log_loss"] is turned[900]["beta"] is None and found[900]["market_log_loss"] == pytest.approx(math.log(2))


def test_each_period_uses_the_floor_of_earlier_markets(spark):
    def market(minutes, side, won, convictions):
        start = START + 60 * minutes
        slug = f"btc-updown-5m-{start}"
        seen = [(slug, start + i, i, side, conviction, cost, cost) for i, (conviction, cost) in enumerate(convictions)]
        return seen, (slug, dt.datetime.fromtimestamp(start, dt.UTC), (side if won else "UP" if side == "DOWN" else "DOWN") if won is not None else "PENDING")

    markets = [market(0, "UP", True, [(0.05, 0.9), (0.31, 0.4)]), market(5, "DOWN", False, [(0.03, 0.2)]), market(10, "UP", None, [(0.9, 0.1)]),
               market(15, "UP", True, [(0.1, 0.1), (0.07, 0.3), (0.4, 0.6), (0.5, None)]), market(30, "UP", False, [(0.01, 0.5)])]
    schema = "slug string, ts long, obs_id long, signal_side string, conviction double, cost_up double, cost_down double"

    def replay(chosen):
        seen = spark.createDataFrame([row for rows, _ in chosen for row in rows], schema)
        rows = backtest.walk_forward(seen, spark.createDataFrame([row for _, row in chosen], "slug string, start_ts timestamp, winner string"))
        return sorted((int(row[0].timestamp()) if row[0].tzinfo else row[0], *[round(x, 9) if isinstance(x, float) else x for x in row[1:]]) for row in rows.collect())

    found = [row[1:] for row in replay(markets)]
    # Floors up to 0.04 lose 0.2 in the first period, 0.06 to 0.30 earn 0.6 there; then the lowest of the best floors trades.
    assert found == [(None, 2, 0, 0, 0.0, 0.0), (0.06, 1, 1, 1, 0.9, 0.9), (0.06, 1, 0, 0, 0.0, 0.9)]
    assert replay(markets[:4]) == replay(markets)[:2]


def test_a_buy_has_the_return_of_its_outcome(spark):
    # (id, action, side, up_price, down_price, profit_pct)
    rows = [(1, "BUY", "UP", 0.5, 0.51, 0.0), (2, "SELL", "UP", None, None, 0.3), (3, "SETTLE", "UP", None, None, 9.0), (4, "BUY", "DOWN", 0.5, 0.53, 0.0),
            (5, "BUY", "UP", 0.4, 0.5, 0.0), (6, "SETTLE", "DOWN", 0.5, 0.5, -0.5), (7, None, None, 0.6, 0.5, 0.7)]
    names = ("result", "pnl", "conviction", "kelly", "copy", "dry_run", "investment", "timestamp", "account", "market")
    parsed = spark.createDataFrame(rows, "id long, action string, side string, up_price double, down_price double, profit_pct double").selectExpr(
        "*", "'WIN' result", "1D pnl", "0D conviction", "0D kelly", "false copy", "0 dry_run", "1D investment", "1D timestamp", "'a' account", "'m' market")
    assert set(names) < set(parsed.columns)
    found = {row["bin_lo"]: (row["trades"], row["closed"], row["wins"], row["avg_return"] and round(row["avg_return"], 9)) for row in ledger.drag_bins(parsed).collect()}
    assert found == {None: (5, 4, 2, -0.1), 0.0: (2, 2, 1, -0.1), 0.02: (1, 1, 0, -0.5), 0.1: (1, 0, 0, None)}
