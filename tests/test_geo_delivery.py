"""Spatial joins against a brute-force scan, the order rollup and the curated merge."""

import datetime as dt
import math
import os
import random
from decimal import Decimal

import pytest

from keelson.operators import delivery as dl
from keelson.plans import delivery as plan

SITES = ("site_id long, site_type string, site_name string, zip_code string, market_id long, latitude double, "
         "longitude double, is_active boolean, is_distribution_center boolean, service_radius_miles double")


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * math.asin(min(1.0, math.sqrt(x))) * 6371008.8 / 1609.344


def make_sites(seed=3):
    rnd = random.Random(seed)
    rows, sid = [], 1
    # Made-up sites: two ordinary markets, one across the antimeridian and one near the pole.
    centers = {1: (40.0, -100.0), 2: (34.0, -118.0), 3: (-17.0, 179.5), 4: (84.0, 20.0)}
    for m, (la, lo) in centers.items():
        for kind, n in (("FACILITY", 3), ("STORE", 12), ("ZIP", 15)):
            for _ in range(n):
                lat = la + rnd.uniform(-3, 3)
                lon = lo + rnd.uniform(-6, 6)
                lon = (lon + 180) % 360 - 180
                dc = rnd.random() < 0.2 if kind == "STORE" else None
                radius = rnd.choice([None, 50.0, 120.0, 300.0]) if kind == "STORE" else None
                rows.append((sid, kind, f"{kind} {sid}", f"{sid:05d}", m, lat, lon, rnd.random() < 0.85, dc, radius))
                sid += 1
    rows.append((sid, "STORE", "bad", "00000", 1, None, -100.0, True, False, 100.0))
    rows.append((sid + 1, "ZIP", "bad", "00001", 1, 95.0, -100.0, True, None, None))
    return rows


def test_nearest_stores_match_brute_force(spark):
    rows = make_sites()
    got = {r.facility_id: r for r in dl.nearest_stores(spark.createDataFrame(rows, SITES)).collect()}
    ok = [r for r in rows if r[5] is not None and -90 <= r[5] <= 90]
    expected = {}
    for f in ok:
        if f[1] != "FACILITY" or not f[7]:
            continue
        cands = sorted(
            (hav(f[5], f[6], s[5], s[6]), s[0]) for s in ok
            if s[1] == "STORE" and s[7] and s[8] is False and s[4] == f[4] and s[0] != f[0]
        )
        cands = [c for c in cands if c[0] <= 300][:3]
        if cands:
            expected[f[0]] = cands
    assert set(got) == set(expected)
    for fid, cands in expected.items():
        assert got[fid].store_ids == ",".join(str(s) for _, s in cands)
        assert [n.store_id for n in got[fid].nearest] == [s for _, s in cands]
        assert got[fid].max_miles == pytest.approx(cands[-1][0])


def test_zip_assignment_matches_brute_force(spark):
    rows = make_sites(5)
    got = {r.zip_site_id: (r.store_id, r.miles) for r in dl.zip_store_assignment(spark.createDataFrame(rows, SITES)).collect()}
    ok = [r for r in rows if r[5] is not None and -90 <= r[5] <= 90]
    expected = {}
    for z in ok:
        if z[1] != "ZIP":
            continue
        cands = sorted(
            (hav(z[5], z[6], s[5], s[6]), s[0]) for s in ok
            if s[1] == "STORE" and s[8] is False and s[4] == z[4] and s[9] is not None
            and hav(z[5], z[6], s[5], s[6]) <= s[9]
        )
        if cands:
            expected[z[0]] = (cands[0][1], cands[0][0])
    assert set(got) == set(expected)
    for k, (sid, miles) in expected.items():
        assert got[k][0] == sid and got[k][1] == pytest.approx(miles)


EVENTS = ("order_id long, work_order_id long, business_date date, market_id long, carrier_id long, store_id long, "
          "vehicle_id string, delivery_status string, delivery_status_code int, is_cancelled string, "
          "missed_reason_code string, fiscal_year_week int, invoiced_amount decimal(18,2), updated_ts timestamp")


def ev(order, wo, code, cancelled="N", reason=None, ts=0, amount="10.00", day=1):
    return (order, wo, dt.date(2025, 7, day), 1, 2, 3, "T1", "S", code, cancelled, reason, 202530,
            Decimal(amount) if amount else None, dt.datetime(2025, 7, 1) + dt.timedelta(hours=ts))


def test_attempt_rollup_text_sorting_and_reasons(spark):
    rows = [ev(1, 10, 8), ev(1, 9, 10, reason="  "), ev(1, 9, 11, reason="LATE"), ev(1, 100, 1),
            ev(2, 5, 20), ev(2, 6, 8, cancelled=" N"), ev(None, 7, 8)]
    got = {r.order_id: r for r in dl.attempt_rollup(spark.createDataFrame(rows, EVENTS)).collect()}
    assert got[1].work_order_list == "10, 100, 9"
    assert got[1].total_attempts == 2 and got[1].attempt_bucket == "Two Attempts"
    assert got[1].missed_reason_codes == "LATE, noneProvided"
    assert got[2].total_attempts == 0 and got[2].missed_reason_codes == "No Missed Reason"
    assert got[None].total_attempts == 1


def test_merge_is_idempotent_and_moves_changed_dates(spark, scratch_dir):
    rows = [ev(1, 10, 1, ts=0, day=1), ev(1, 10, 8, ts=5, day=2), ev(2, 20, 1, ts=1), ev(None, 30, 1, ts=2),
            ev(3, 31, 1, ts=1, day=3)]
    df = spark.createDataFrame(rows, EVENTS)
    root = os.path.join(scratch_dir, "detail")
    first = plan.merge_order_detail(df, root, "2025-06-01 00:00:00")
    a = sorted(tuple(r) for r in plan.read_curated(spark, root).collect())
    plan.merge_order_detail(df, root, "2025-06-01 00:00:00")
    b = sorted(tuple(r) for r in plan.read_curated(spark, root).collect())
    assert a == b and len(a) == 3 and first.rejected_null_keys == 1
    assert [r for r in a if r[0] == 1][0][2] == dt.date(2025, 7, 2)
    # An older event arriving later never replaces a newer row; a newer one moves its row to a new date and
    # only the dates it touches are rewritten.
    late = spark.createDataFrame([ev(1, 10, 1, ts=3, day=1), ev(2, 20, 8, ts=9, day=4)], EVENTS)
    third = plan.merge_order_detail(late, root, "2025-06-01 00:00:00")
    got = {r.order_id: r for r in plan.read_curated(spark, root).collect()}
    assert got[1].business_date == dt.date(2025, 7, 2)
    assert got[2].business_date == dt.date(2025, 7, 4) and got[2].delivery_status == "S"
    assert got[3].business_date == dt.date(2025, 7, 3)
    # 2025-07-01 (emptied by the move), 07-02 and 07-04 are touched; the emptied date leaves the table.
    assert len(got) == 3 and third.rewritten_dates == 2


def test_merge_in_slices_equals_whole(spark, scratch_dir):
    rows = [ev(o, o * 10, 8 if t % 2 else 1, ts=t, day=1 + (o + t) % 5) for o in range(1, 6) for t in range(4)]
    df = spark.createDataFrame(rows, EVENTS)
    whole = os.path.join(scratch_dir, "whole")
    plan.merge_order_detail(df, whole, "2025-06-01 00:00:00")
    sliced = os.path.join(scratch_dir, "sliced")
    for lo, hi in ((0, 2), (2, 4)):
        part = df.filter((df.updated_ts >= dt.datetime(2025, 7, 1) + dt.timedelta(hours=lo))
                         & (df.updated_ts < dt.datetime(2025, 7, 1) + dt.timedelta(hours=hi)))
        plan.merge_order_detail(part, sliced, "2025-06-01 00:00:00")
    a = sorted(tuple(r) for r in plan.read_curated(spark, whole).collect())
    b = sorted(tuple(r) for r in plan.read_curated(spark, sliced).collect())
    assert a == b


def test_compaction_keeps_content_and_reads_one_version(spark, scratch_dir):
    rows = [ev(o, o * 10, 8 if t % 2 else 1, ts=t, day=1 + (o + t) % 5) for o in range(1, 6) for t in range(4)]
    df = spark.createDataFrame(rows, EVENTS)
    root = os.path.join(scratch_dir, "compacted")
    for lo, hi in ((0, 1), (1, 2), (2, 4)):
        part = df.filter((df.updated_ts >= dt.datetime(2025, 7, 1) + dt.timedelta(hours=lo))
                         & (df.updated_ts < dt.datetime(2025, 7, 1) + dt.timedelta(hours=hi)))
        plan.merge_order_detail(part, root, "2025-06-01 00:00:00")
    before = sorted(tuple(r) for r in plan.read_curated(spark, root).collect())
    result = plan.compact_order_detail(spark, root)
    after = sorted(tuple(r) for r in plan.read_curated(spark, root).collect())
    assert before == after and result.version == 4
    manifest = spark.read.parquet(plan._current(spark, root)["manifest"]).collect()
    assert {m["version"] for m in manifest} == {4} and result.rewritten_dates == len(manifest)
    # A merge after compaction still sees every row.
    plan.merge_order_detail(df, root, "2025-06-01 00:00:00")
    assert sorted(tuple(r) for r in plan.read_curated(spark, root).collect()) == after
