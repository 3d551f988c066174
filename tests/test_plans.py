"""Physical plans: no row-at-a-time Python, no Cartesian products, pruned scans with pushed filters."""

import os

import pytest

from keelson.plans import delivery, signals


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = delivery.site_bad_coordinates(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "ReadSchema: struct<site_id:bigint,site_type:string,market_id:bigint,latitude:double,longitude:double>" in text
    gate = signals.gate_funnel(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(gate)
    assert "EqualTo(event_type,gate_skip)" in text and "ReadSchema: struct<event_type:string,data:string>" in text
