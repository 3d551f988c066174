"""Ticks are read and cleaned once for all that is worked out from them, and blocks know what came before them."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from keelson.operators import ticks as tk
from keelson.plans import decisions, signals

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def ticks(spark):
    seconds = [0, 10, 3590, 3605, 20000, 20000, 20001]  # the first hour, its end, the next one, and a long gap
    return spark.createDataFrame([(i, "btc", START + timedelta(seconds=s), 100.0 + i) for i, s in enumerate(seconds)],
                                 "seq long, asset string, tick_ts timestamp, price double")


def test_blocks_know_the_tick_before_a_gap(ticks):
    found = {row["seq"]: row["mom_5"] for row in tk.momentum(ticks, [5]).collect()}
    assert found[0] == 0.0
    for seq in (1, 2, 3, 4):  # alone in the last 5 seconds, so compared with the tick before
        assert found[seq] > 0.5


def test_ticks_are_read_for_their_block_and_for_the_summary_only(ticks):
    plan = tk.features(ticks)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") == 2


def cleans_once(job, spark, data_dir):
    files = job(spark, os.path.join(data_dir, "sf0.001")).inputFiles()
    return files and not any("price_ticks" in name for name in files)


def test_the_backtest_cleans_ticks_once(spark, data_dir):
    assert cleans_once(signals.walk_forward_backtest, spark, data_dir)


def test_the_blended_signal_cleans_ticks_once(spark, data_dir):
    assert cleans_once(decisions.blended_signal, spark, data_dir)
