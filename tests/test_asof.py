"""The as-of join against a plain loop, with matches from seconds to weeks old."""

import random

from keelson.functions.asof import asof_join


def test_latest_row_is_found_however_old(spark):
    pick = random.Random(4)
    times = [pick.choice((60, 86_400, 3_000_000)) * pick.randrange(1, 40) for _ in range(400)]
    left = [(i, pick.choice("abc"), t * 1_000_000) for i, t in enumerate(times[:200])] + [(900, "a", None), (901, "none", 5), (902, None, 5)]
    right = [(pick.choice("ab"), t * 1_000_000, t) for t in times[200:]] + [("a", None, 7)]
    joined = asof_join(spark.createDataFrame(left, "id long, k string, lt long"), spark.createDataFrame(right, "k string, rt long, v long"),
                       ["k"], "lt", "rt", ["v"])
    found = {row["id"]: row["_asof"] and row["_asof"]["v"] for row in joined.collect()}
    assert found == {i: max((v for key, rt, v in right if key == k and None not in (rt, lt) and rt <= lt), default=None) for i, k, lt in left}


def test_each_key_has_its_latest_rows_of_every_side(spark):
    from keelson.functions.asof import asof_each

    minute = 60_000_000
    left = [(1, 5), (2, 2 * minute), (3, 2 * minute + 7), (4, 9 * minute), (5, None), (6, -3)]
    cash = [("a", 5, 1), ("a", 5, 2), ("a", 2 * minute + 1, 3), ("b", 2 * minute, 4), ("b", 7 * minute, 5), (None, 0, 6)]
    cost = [("a", 4, 7), ("a", 2 * minute + 7, 8), ("c", 0, 9)]  # c has no cash
    sides = {name: (spark.createDataFrame(rows, f"account string, at long, {name}_value long"), "at", [f"{name}_value"]) for name, rows in (("cash", cash), ("cost", cost))}

    def latest(rows, account, at):
        known = [(us, value) for name, us, value in rows if name == account and at is not None and us <= at]
        return max(known)[1] if known else None

    found = asof_each(spark.createDataFrame(left, "id long, us long"), sides, "account", "us").select("id", "account", "cash.cash_value", "cost.cost_value")
    expected = [(i, account, latest(cash, account, at), latest(cost, account, at)) for i, at in left for account in "ab"]
    assert sorted(map(tuple, found.collect())) == expected


def test_spans_are_copied_to_blocks_after_they_are_sorted(spark):
    from keelson.functions.asof import asof_each

    cash = spark.createDataFrame([("a", 5, 1)], "account string, at long, cash long")
    found = asof_each(spark.createDataFrame([(1, 5)], "id long, us long"), {"cash": (cash, "at", ["cash"])}, "account", "us")
    assert "Generate" in found._jdf.queryExecution().optimizedPlan().toString().split("Window")[0]
