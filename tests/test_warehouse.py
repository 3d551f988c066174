"""Retail feed cleansing, quarantine, de-duplication and the incremental star-schema load."""

import os

from pyspark.sql import functions as F

from keelson.operators import warehouse as wh
from keelson.plans import retail

COLS = "seq bigint, source_file string, order_id string, order_date string, store string, sku string, " \
       "product_name string, category string, quantity string, unit_price string"

# Made-up feed lines for the test, including padded, mixed-case, malformed and repeated rows.
ROWS = [
    (1, "f1", "100", "2025-03-14", "ATLANTA", "SKU-1", "Lamp", "Lighting", "3", "24.99"),
    (2, "f1", "101", "03/14/2025", "  atlanta\t", "SKU-2", "Rake", "Garden", "1", "$189.00"),
    (3, "f1", "102", "14-Mar-2025", "o'harlan falls", "SKU-1", "Lamp v2", "Other", "2", " 8.49 "),
    (4, "f1", "100", "2025-03-15", "Boston", "SKU-3", "Hose", "Garden", "5", "1.00"),
    (5, "f1", "103", "last Tuesday", "Boston", "SKU-3", "Hose", "Garden", "5", "1.00"),
    (6, "f1", "104", "2025-03-14", "Boston", "", "Hose", "Garden", "5", "1.00"),
    (7, "f1", "1x5", "2025-03-14", "Boston", "SKU-3", "Hose", "Garden", "5", "1.00"),
    (8, "f1", "106", "2025-03-14", "   ", "SKU-3", "Hose", "Garden", "5", "1.00"),
    (9, "f1", "107", "2025-03-14", "Boston", "SKU-3", "Hose", "Garden", "N/A", "1.00"),
    (10, "f1", "108", "2025-03-14", "Boston", "SKU-3", "Hose", "Garden", "0", "1.00"),
    (11, "f1", "109", "2025-03-14", "Boston", "SKU-3", "Hose", "Garden", "2", "-5.00"),
    (12, "f1", "110", "2025-03-14", "Boston", "SKU-3", "Hose", "Garden", "2", "nan"),
    (13, "f1", "111", "2025-03-14", "Boston", "SKU-3", "Hose", "Garden", "2", "0.004"),
    (14, "f1", "112", "2025-03-14", "Winston-salem", "SKU-4", None, None, "2", "2.675"),
    (15, "f1", "101", "03/14/2025", "  atlanta\t", "SKU-2", "Rake", "Garden", "1", "$189.00"),
    (16, "f1", None, "2025-03-14", "Boston", None, "Hose", "Garden", "2", "1.00"),
]


def feed(spark, rows=ROWS):
    return spark.createDataFrame(rows, COLS)


def test_cleanse_types_and_title_case(spark):
    out = {r.seq: r for r in wh.cleanse_feed(feed(spark)).collect()}
    assert set(out) == {1, 2, 3, 4, 14, 15}
    assert out[1].store == "Atlanta" and out[2].store == "Atlanta"
    assert out[3].store == "O'Harlan Falls"
    assert out[14].store == "Winston-Salem"
    assert str(out[2].unit_price) == "189.00" and str(out[3].unit_price) == "8.49"
    assert str(out[14].unit_price) == "2.68"  # half-up on the decimal text, not the binary double
    assert out[1].order_date == out[2].order_date == out[3].order_date
    assert out[14].product_name is None and out[14].category is None


def test_quarantine_first_rule_wins(spark):
    reasons = {r.seq: r.reject_reason for r in wh.quarantine(feed(spark)).collect()}
    assert reasons == {
        5: "unparseable date", 6: "missing sku", 7: "invalid order_id", 8: "missing store",
        9: "non-positive quantity", 10: "non-positive quantity", 11: "non-positive price",
        12: "non-positive price", 13: "non-positive price", 16: "missing sku",
    }


def test_dedup_keeps_first_valid_row(spark):
    flags = {r.seq: r.is_duplicate for r in wh.mark_duplicates(wh.cleanse_feed(feed(spark))).collect()}
    assert flags[1] is False and flags[4] is True
    assert flags[2] is False and flags[15] is True


def test_audit_counts_add_up(spark):
    a = wh.load_audit(feed(spark)).first()
    assert a.rows_read == a.rows_loaded + a.rows_duplicate + a.rows_rejected == len(ROWS)
    assert a.rows_rejected == 10 and a.rows_duplicate == 2
    assert a.passed is False


def test_audit_of_empty_feed_passes(spark):
    a = wh.load_audit(spark.createDataFrame([], COLS)).first()
    assert a.rows_read == 0 and a.reject_rate == 0.0 and a.passed


def _valid_feed(spark):
    return feed(spark, [r for r in ROWS if r[0] in (1, 2, 3, 4, 14, 15)])


def test_load_is_idempotent_and_slices_match_whole(spark, scratch_dir):
    whole = os.path.join(scratch_dir, "whole")
    retail.load_warehouse(_valid_feed(spark), whole)
    retail.load_warehouse(_valid_feed(spark), whole)
    facts = spark.read.parquet(os.path.join(whole, "fact_sales"))
    assert facts.count() == 4 and facts.select("order_id").distinct().count() == 4
    sliced = os.path.join(scratch_dir, "sliced")
    raw = _valid_feed(spark)
    retail.load_warehouse(raw.filter(F.col("seq") <= 2), sliced)
    retail.load_warehouse(raw.filter(F.col("seq") > 2), sliced)
    cols = ["order_id", "date_key", "quantity", "unit_price", "revenue"]
    a = sorted(tuple(r) for r in facts.select(*cols).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(os.path.join(sliced, "fact_sales")).select(*cols).collect())
    assert a == b
    stores = {r.store_name: r.store_key for r in spark.read.parquet(os.path.join(sliced, "dim_store")).collect()}
    assert stores == {"Atlanta": 1, "O'Harlan Falls": 2, "Winston-Salem": 3}


def test_gate_blocks_publishing(spark, scratch_dir):
    import pytest

    target = os.path.join(scratch_dir, "wh")
    with pytest.raises(retail.RejectRateExceeded):
        retail.load_warehouse(feed(spark), target)
    assert not os.path.exists(os.path.join(target, "fact_sales"))


def test_monthly_revenue_from_orders_equals_star_schema_report(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    direct = retail.monthly_revenue_report(spark, folder)
    target = os.path.join(scratch_dir, "wh")
    retail.load_warehouse(spark.read.parquet(os.path.join(folder, "retail_feed.parquet")), target)
    star = retail.monthly_revenue_from_warehouse(spark, target)
    assert sorted((tuple(r) for r in direct.collect()), key=lambda t: (t[0], t[1], t[3] or "")) == sorted(
        (tuple(r) for r in star.collect()), key=lambda t: (t[0], t[1], t[3] or ""))
