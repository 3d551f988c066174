"""The entry policy, stakes and exits on small rows worked out by hand. Accounts, wallets and amounts are made up."""

import datetime as dt
import itertools

import pytest

from keelson.operators import decisions, entry_policy, positions

SLUG = "btc-updown-5m-1700000000"
START = 1_700_000_000.0
POLLS = [(1, START + 10, "w", SLUG, 8.0, 2.0), (2, START + 100, "w", SLUG, 7.0, 3.0), (3, START + 10, "v", "other", 0.0, 9.0)]


def polls(spark):
    return spark.createDataFrame(POLLS, "id long, timestamp double, wallet string, slug string, up_shares double, down_shares double")


def at(second):
    return dt.datetime.fromtimestamp(START + second, dt.UTC)


def multiplied_last(found):
    """Whether rows are multiplied by accounts in the last join, after everything that sorts or shuffles them."""
    top = found._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    return not any(step in top for step in ("Window", "Generate", "Sort", "Aggregate"))


def kept_together(rows):
    """Whether the rows of each observation follow one another, so that files need not repeat its values for each account."""
    found = [row["obs_id"] for row in rows]
    return len(set(found)) == len([i for i, _ in itertools.groupby(found)])


def test_first_broken_rule_of_each_buy(spark):
    cases = [  # seconds into the market, side, conviction, up price, down price
        ("no_side", 5, None, 0.5, 0.5, 0.5), ("conviction", 5, "UP", None, 0.5, 0.5), ("conviction", 5, "DOWN", 0.035, 0.5, 0.5),
        ("live_floor", 5, "UP", 0.035, 0.5, 0.5), ("none", 5, "DOWN", 0.04, 0.5, 0.5), ("wallet", 10, "DOWN", 0.9, 0.5, 0.5),
        ("none", 10, "UP", 0.9, 0.5, 0.5), ("none", 100, "DOWN", 0.9, 0.5, 0.5),  # the wallet holds less than three quarters by then
        ("none", 5, "UP", 0.9, 0.52, 0.51), ("drag", 5, "UP", 0.9, 0.52, 0.5101), ("price", 5, "UP", 0.09, 0.66, 0.3),
        ("none", 5, "UP", 0.05, 0.6, 0.4), ("price", 50, "UP", 0.055, 0.6, 0.4), ("live_floor", 50, "UP", 0.055, 0.5, None), ("none", 200, "UP", 0.05, 0.5, 0.4)]
    rows = [(i, START + into, SLUG, "a", 0, "BUY", side, conviction, up, down) for i, (_, into, side, conviction, up, down) in enumerate(cases)]
    rows += [(90, START, SLUG, "a", 1, "BUY", "UP", 0.0, 0.5, 0.5), (91, START, SLUG, "a", 0, "SELL", "UP", 0.0, 0.5, 0.5)]
    parsed = spark.createDataFrame(rows, "id long, timestamp double, market string, account string, dry_run int, action string, side string, "
                                         "conviction double, up_price double, down_price double")
    found = {row["id"]: row["broken_rule"] for row in entry_policy.audit_entries(parsed, polls(spark)).collect()}
    assert found == {i: case[0] for i, case in enumerate(cases)}


def test_screen_reaches_each_floor_for_each_account(spark):
    cases = [  # reason for account a, seconds, side, conviction, edge, q_mid, up ask, down ask, p_raw, regime
        ("loss streak", 5, "UP", 0.2, 0.1, 0.6, 0.5, 0.5, 0.7, "TREND"), ("pass", 5, "UP", 0.3, 0.1, 0.6, 0.5, 0.5, 0.7, "TREND"),
        ("conviction", 5, "DOWN", 0.03, 0.1, 0.6, 0.5, 0.5, 0.3, "TREND"), ("divergence", 50, "DOWN", 0.1, 0.03, 0.5, 0.5, 0.5, 0.3, "TREND"),
        ("drag", 5, "DOWN", 0.2, 0.1, 0.6, 0.54, 0.5, 0.3, "TREND"), ("expected value", 5, "DOWN", 0.2, 0.1, 0.6, 0.5, 0.5, 0.5, "TREND"),
        ("price chase", 5, "DOWN", 0.09, 0.1, 0.3, 0.3, 0.7, 0.1, "TREND"), ("live floor", 50, "DOWN", 0.05, 0.1, 0.4, 0.5, 0.5, 0.3, "TREND"),
        ("pass", 5, "DOWN", 0.05, 0.1, 0.4, 0.5, 0.5, 0.3, "TREND")]
    rows = [(i, SLUG, at(into), float(into), *rest, True) for i, (_, into, *rest) in enumerate(cases)] + [(99, SLUG, at(1), 1.0, *cases[0][2:], False)]
    gates = spark.createDataFrame(rows, "obs_id long, slug string, ts timestamp, time_into double, signal_side string, conviction double, edge double, "
                                        "q_mid double, up_ask double, down_ask double, p_raw double, regime string, passed boolean")
    streaks = spark.createDataFrame([(1, "a", START, "UP", 3), (2, "b", START, "UP", 2), (3, "b", START + 900, "UP", 3)],
                                    "id long, account string, timestamp double, side string, side_streak int")
    screened = decisions.policy_screen(gates, streaks, polls(spark))
    assert multiplied_last(screened)
    rows = screened.collect()
    assert kept_together(rows)
    found = {(row["account"], row["obs_id"]): row["screen"] for row in rows}
    expected = {("a", i): case[0] for i, case in enumerate(cases)}
    assert found == expected | {("b", i): "pass" if reason == "loss streak" else reason for (_, i), reason in expected.items()}


def test_stakes_follow_the_cash_of_each_account(spark):
    signals = spark.createDataFrame(
        [(1, SLUG, at(10), "UP", 0.3, None, 0.8, 0.4, 0.6), (2, SLUG, at(10), "UP", 0.3, 0.8, 0.5, 0.4, 0.6325), (3, SLUG, at(10), "DOWN", 0.1, 0.2, 0.2, 0.5, 0.5),
         (4, SLUG, at(10), "NONE", 0.3, 0.8, 0.8, 0.4, 0.6), (5, SLUG, at(10), "UP", 0.3, 0.8, 0.8, 0.4, 0.66), (6, SLUG, at(10), "UP", 0.3, 0.4, 0.8, 0.7, 0.3)],
        "obs_id long, slug string, ts timestamp, signal_side string, conviction double, p_smooth double, p_raw double, up_ask double, down_ask double")
    balances = spark.createDataFrame([(1, "rich", START, 1000.0), (2, "poor", START, 500.0), (3, "poor", START + 5, 8.0), (4, "late", START + 50, 9.0)],
                                     "id long, account string, timestamp double, cash double")
    budgets = decisions.kelly_budget(signals, balances)
    assert multiplied_last(budgets)
    rows = budgets.collect()
    assert kept_together(rows)
    found = {(row["account"], row["obs_id"]): row["budget"] for row in rows}
    assert {i: found["rich", i] for i in range(1, 7)} == {1: 5.0, 2: 2.5, 3: 2.5, 4: 0.0, 5: 0.0, 6: 1.01}
    assert found["poor", 1] == pytest.approx(0.25 * 8 * (0.8 - 0.4059) / 0.5941, abs=0.01)
    assert found["late", 1] == 0.0  # no reading yet


def test_stakes_are_capped_by_open_cost_losses_and_quality(spark):
    signals = spark.createDataFrame([(1, SLUG, at(10), "UP", 0.3, 0.8, 0.8, 0.4, 0.6, 0.4), (2, SLUG, at(30), "UP", 0.3, 0.8, 0.8, 0.4, 0.6, None)],
                                    "obs_id long, slug string, ts timestamp, signal_side string, conviction double, p_smooth double, p_raw double, "
                                    "up_ask double, down_ask double, quality double")
    balances = spark.createDataFrame([(1, "a", START, 100.0), (2, "b", START, 100.0)], "id long, account string, timestamp double, cash double")
    cost = spark.createDataFrame([("a", 1, int(START * 1e6), 38.0), ("a", 2, int((START + 20) * 1e6), 39.0)], "account string, id long, _ou long, open_cost double")
    streaks = spark.createDataFrame([(1, "a", START + 5, 1, 1)], "id long, account string, timestamp double, loss_streak int, recent_losses int")
    sized = decisions.exposure_sizing(decisions.kelly_budget(signals, balances, states=decisions.account_states(cost, streaks), keep=("quality",)))
    assert multiplied_last(sized)
    found = {(row["account"], row["obs_id"]): row["stake"] for row in sized.collect()}
    assert found == pytest.approx({("a", 1): 2 * 0.85 / 2, ("a", 2): 0.85, ("b", 1): 2.5, ("b", 2): 5.0})


def test_a_stale_bid_blocks_an_exit(spark, monkeypatch):
    rows = [(1, 10, 200.0, 0.96), (2, 11, 199.0, None), (3, 12, 198.0, None), (4, 13, 197.0, 0.97), (5, 190, 20.0, 0.97), (6, 9, 201.0, None)]
    path = spark.createDataFrame([("a", SLUG, "UP", i, at(second), left, bid, 10.0, 5.0, None) for i, second, left, bid in rows],
                                 "account string, slug string, side string, obs_id long, ts timestamp, secs_left double, bid double, shares double, cost double, bid_pnl double")
    scored = spark.createDataFrame([(i, 0.5, "UP") for i in range(1, 7)], "obs_id long, conviction double, signal_side string")
    monkeypatch.setattr(positions.sg, "regime", lambda features: features)
    monkeypatch.setattr(positions.sg, "conviction", lambda features: features)
    found = {row["obs_id"]: row["flag"] for row in positions.exit_flags(path, scored).collect()}
    assert found == {1: "TAKE_PROFIT", 2: "TAKE_PROFIT", 3: "HOLD", 4: "TAKE_PROFIT", 5: "LOCK", 6: "HOLD"}
