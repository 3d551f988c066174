"""CSV export and typed ingest round trip."""

import os

from keelson.sources.csv import export_reports, ingest_csv


def test_export_then_ingest_by_header_name(spark, scratch_dir):
    df = spark.createDataFrame([("BABA", 1, 2.5), ("BABB", 2, None)], "ticker string, n int, price double")
    paths = export_reports({"r": df}, scratch_dir)
    # Columns requested in another order bind by name; a text value in a numeric column becomes NULL.
    got = ingest_csv(spark, paths["r"], {"price": "double", "ticker": "string", "n": "int"})
    assert [f.name for f in got.schema.fields] == ["price", "ticker", "n"]
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[1]) == [(2.5, "BABA", 1), (None, "BABB", 2)]
    raw = ingest_csv(spark, os.path.join(scratch_dir, "r"))
    assert all(t == "string" for _, t in raw.dtypes)
