"""Ledger parsing, buy-outcome pairing, exact price buckets and the threshold sweep."""

import json
from decimal import Decimal

import pytest

from keelson.operators import ledger as lg

LEDGER = ("id long, timestamp double, market string, up_price double, down_price double, total_cost double, "
          "profit_pct double, shares double, investment double, expected_profit double, dry_run int, "
          "up_order_id string, down_order_id string, extra string, asset string, account string")

MKT = "btc-updown-5m-1772409600"


def row(i, extra, up=0.5, down=0.5, shares=10.0, inv=5.0, dry=0, market=MKT, profit=0.0, account="a"):
    payload = extra if isinstance(extra, str) or extra is None else json.dumps(extra)
    return (i, 1772409600.0 + i, market, up, down, None, profit, shares, inv, 0.1, dry, None, None, payload, None,
            account)


def test_parse_keeps_bad_rows_and_quoted_numbers(spark):
    rows = [
        row(1, {"action": "BUY", "side": "UP", "pnl": "1.5", "copy": True, "kelly": 0.2}),
        row(2, '{"action": "SELL", "side": "UP", "pn'),  # made-up truncated payload for the test
        row(3, ""),
        row(4, None),
        row(5, {"action": "SETTLE", "side": "down", "result": "WIN", "pnl": 2}),
    ]
    got = {r.id: r for r in lg.parse(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got[1].pnl == 1.5 and got[1].copy is True and got[1].kelly == 0.2 and got[1].asset == "btc"
    for i in (2, 3, 4):
        assert got[i].action is None and got[i].pnl is None and got[i].copy is False
    assert got[5].side == "down" and got[5].pnl == 2.0


def test_pairs_use_first_outcome_and_exact_buckets(spark):
    rows = [
        row(1, {"action": "BUY", "side": "UP"}, up=0.15),
        row(2, {"action": "BUY", "side": "UP"}, up=0.30),
        row(3, {"action": "SELL", "side": "UP", "pnl": -1.0}),
        row(4, {"action": "SETTLE", "side": "UP", "result": "WIN", "pnl": 3.0}),
        row(5, {"action": "BUY", "side": "DOWN"}, down=0.95),
        row(6, {"action": "SETTLE", "side": "DOWN", "result": "WIN"}),
        row(7, {"action": "BUY", "side": "DOWN"}, down=0.2, account="b"),
    ]
    pairs = lg.pair_outcomes(lg.parse(spark.createDataFrame(rows, LEDGER)))
    got = {r.buy_id: r for r in pairs.collect()}
    assert set(got) == {1, 2, 5}
    assert got[1].outcome_id == 3 and got[2].outcome_id == 3 and got[1].won is False
    assert got[5].won is True and got[5].pnl == 0.0
    assert got[1].start_ts == 1772409600 and got[1].interval_secs == 300 and got[1].entry_secs == 1.0
    buckets = {r.bucket_lo: r for r in lg.price_buckets(pairs).collect()}
    assert Decimal("0.15") in buckets and Decimal("0.30") in buckets and Decimal("0.95") in buckets
    total = [r for r in buckets.values() if r.is_total][0]
    assert total.trades == 3 and total.wins == 1


def test_threshold_sweep_matches_direct_filtering(spark):
    import random

    rnd = random.Random(1)
    rows, i = [], 0
    for k in range(120):
        side = rnd.choice(["UP", "DOWN"])
        m = f"eth-updown-5m-{1772409600 + 300 * k}"
        price = round(rnd.uniform(0.05, 0.95), 3)
        i += 1
        rows.append(row(i, {"action": "BUY", "side": side}, up=price, down=price, market=m, inv=rnd.uniform(1, 9)))
        i += 1
        win = rnd.random() < price
        rows.append(row(i, {"action": "SETTLE", "side": side, "result": "WIN" if win else "LOSS",
                            "pnl": round(rnd.uniform(-5, 5), 3)}, market=m))
    pairs = lg.pair_outcomes(lg.parse(spark.createDataFrame(rows, LEDGER)))
    scored = [r.asDict() for r in lg.pairs_with_bucket_scores(pairs).collect()]
    got = {(r.feature, float(r.cutoff)): r for r in lg.threshold_sweep(pairs).collect()}
    for feature, op, cuts in lg.SWEEP_GRIDS:
        key = {"edge_min": "bucket_edge", "kelly_min": "bucket_kelly"}.get(feature, "buy_price")
        for c in cuts:
            kept = [p for p in scored if p[key] is not None and (p[key] >= float(c) if op == ">=" else p[key] <= float(c))]
            if not kept:
                assert (feature, float(c)) not in got
                continue
            r = got[(feature, float(c))]
            assert r.trades == len(kept)
            assert r.wins == sum(1 for p in kept if p["won"])
            assert r.total_pnl == pytest.approx(sum(p["pnl"] for p in kept))
    best = [r for r in got.values() if r.is_best]
    assert {r.feature for r in best} == {"edge_min", "kelly_min", "price_max"}


def test_totals_include_all_row(spark):
    rows = [row(1, {"action": "BUY"}), row(2, None, dry=1), row(3, {"action": "BUY"}, inv=None)]
    got = {r.action: r for r in lg.totals(lg.parse(spark.createDataFrame(rows, LEDGER))).collect()}
    assert got["ALL"].rows == 3 and got["ALL"].live_rows == 2
    assert got["BUY"].total_invested == 5.0 and got[None].rows == 1


def test_first_vs_last_needs_enough_trades(spark):
    rows = [row(i, {"action": "SETTLE", "side": "UP"}, profit=(1.0 if i <= 50 else -1.0), account="x")
            for i in range(1, 121)]
    rows += [row(200 + i, {"action": "SETTLE", "side": "UP"}, account="y") for i in range(10)]
    got = {(r.account, r.segment): r for r in lg.first_vs_last(lg.parse(spark.createDataFrame(rows, LEDGER))).collect()}
    assert set(got) == {("x", "first"), ("x", "last")}
    assert got[("x", "first")].win_rate == 1.0 and got[("x", "last")].win_rate == 0.0


def test_resolved_pnl_labels(spark):
    rows = [row(1, {"action": "BUY", "side": "UP"}), row(2, {"action": "BUY", "side": "DOWN"}),
            row(3, {"action": "SELL", "side": "UP", "pnl": 0.5}), row(4, {"action": "BUY", "side": "UP"}, market="x-1")]
    res = spark.createDataFrame([(MKT, "UP"), ("x-1", None)], "slug string, winner string")
    got = {r.id: r for r in lg.resolved_pnl(lg.parse(spark.createDataFrame(rows, LEDGER)), res).collect()}
    assert got[1].label == "WIN" and got[1].pnl == pytest.approx(0.98 * 10 - 5)
    assert got[2].label == "LOSS" and got[2].pnl == -5.0
    assert got[3].label == "EXIT_WIN" and got[4].label == "OPEN" and got[4].pnl is None
