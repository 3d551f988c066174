"""Holdings and book depth on small rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from keelson.operators import positions, quotes


def test_latest_holding_is_the_latest_in_time(spark):
    keys = "account string, slug string, side string"
    chain = spark.createDataFrame([("a", "m", "UP", 5.0, 1, 10.0), ("b", "m", "UP", 1.0, 2, 10.0)], f"{keys}, shares double, id long, timestamp double")
    inventory = spark.createDataFrame([("a", "m", "UP", 9.0, 8), ("a", "m", "UP", 5.0, 7)], f"{keys}, shares double, id long")
    fills = spark.createDataFrame([(7, 20.0), (8, 10.0)], "id long, timestamp double")  # the later fill has the smaller id
    found = {row["account"]: row["status"] for row in positions.holdings_reconcile(chain, inventory, fills).collect()}
    assert found == {"a": "MATCH", "b": "MISSING_IN_INVENTORY"}


def test_depth_counts_the_five_best_levels(spark, data_dir):
    schema = spark.read.parquet(f"{data_dir}/sf0.001/book_messages.parquet").schema
    bids = [{"price": f"0.{i}0", "size": str(10 ** i)} for i in range(1, 5)] + [{"price": "0.05", "size": "3"}, {"price": "0.01", "size": "7"}]
    message = {"event_type": "book", "asset_id": "up", "seq": 1, "asks": [{"price": "0.60", "size": "2"}]}
    rows = [{**dict.fromkeys(schema.names), **message, "bids": sorted(bids, key=lambda level: level["price"])},
            {**dict.fromkeys(schema.names), **message, "seq": 2, "bids": bids, "asks": []}]
    catalog = spark.createDataFrame([("m", "up", "down", "BTC", 300, None, None)],
                                    "slug string, up_token string, down_token string, asset string, interval_secs int, start_ts timestamp, end_ts timestamp")
    found = quotes.market_updates(spark.createDataFrame(rows, schema), catalog).collect()
    assert [(row["seq"], row["depth"]) for row in found] == [(1, 11_110 + 3 + 2)]


def test_account_profit_counts_open_positions_until_their_market_ends(spark):
    # Accounts and amounts are made up for the test.
    def at(second):
        return dt.datetime.fromtimestamp(second, dt.UTC)

    marks = spark.createDataFrame([("a", "m", "UP", 1, at(10), 90.0, 5.0), ("a", "m", "UP", 2, at(20), 80.0, 7.0), ("a", "m", "DOWN", 2, at(20), 80.0, 1.0), ("b", "m", "UP", 1, at(10), 90.0, 3.0)],
                                  "account string, slug string, side string, obs_id long, ts timestamp, secs_left double, value double")
    readings = spark.createDataFrame([(1, "a", 5.0, 50.0), (2, "a", 15.0, 40.0), (3, "a", 20.0, 40.0), (4, "a", 100.0, 60.0), (5, "b", 99.0, 1.0), (6, "b", 99.0, None)],
                                     "id long, account string, timestamp double, cash double")
    deposits = spark.createDataFrame([("a", at(1), 50.0), ("a", at(30), None), ("a", at(40), -5.0)], "account string, ts timestamp, amount double")
    found = {row["id"]: tuple(row)[2:] for row in positions.account_profit(marks, readings, deposits).collect()}
    assert found == {1: (50.0, 0.0, 50.0, 0.0), 2: (40.0, 5.0, 50.0, -5.0), 3: (40.0, 8.0, 50.0, -2.0), 4: (60.0, 0.0, 45.0, 15.0), 5: (1.0, 3.0, 0.0, 4.0)}


def test_hedge_target(spark):
    rows = [(0.0, 0.0, "NONE", 0.0, 0.30), (0.25, 0.05, "CHOP", 0.8, 0.335), (0.8, 0.0, "TREND", 0.5, 0.14), (0.3, 0.0, "TREND", 0.5, 0.188), (None, 9.0, "CHOP", 1.0, 0.45)]
    found = spark.createDataFrame(rows, "c double, s double, r string, t double, x double").select(positions.hedge_target(*map(F.col, "csrt")), "x")
    assert all(abs(row[0] - row[1]) < 1e-9 for row in found.collect())


def test_scalp_exit_rules(spark):
    rows = [(10.0, 0.2, 1.0, 0.6, 200.0, 0.5, "FADED_PEAK"), (10.0, 0.4, 1.0, 0.6, 200.0, 0.5, "TAKE_GAIN"), (10.0, 0.04, 0.5, 0.3, 200.0, 0.5, "HOLD"),
            (10.0, -0.1, 0.5, 0.3, 200.0, 0.5, "LOW_WIN_PROB"), (10.0, 0.04, 0.5, 0.6, 30.0, 0.5, "HOLD"), (10.0, 0.1, 0.5, 0.6, 30.0, 0.5, "LATE_PROFIT"), (10.0, 9.0, 9.0, 0.6, 30.0, None, "NO_BID")]
    path = spark.createDataFrame(rows, "cost double, bid_pnl double, peak_pnl double, p_side double, secs_left double, bid double, x string").selectExpr(
        "*", "x account", "'m' slug", "'UP' side", "1L obs_id", "timestamp'2025-01-01' ts", "1D shares")
    assert [(row["account"], row["flag"]) for row in positions.scalp_exit_flags(path).collect()] == [(row[-1], row[-1]) for row in rows]
