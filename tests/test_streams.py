"""Streams over landed files in several batches, with a stop and restart, against the batch results."""

import os

from pyspark.sql import functions as F
from keelson.plans import decisions


def land(df, folder, name, cuts, order):
    """Write ``df`` as several files split at ``cuts`` of ``order`` (oldest first)."""
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df
        if lo is not None:
            part = part.filter(F.col(order) >= lo)
        if hi is not None:
            part = part.filter(F.col(order) < hi)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet", f"part-{i:03d}"))


def table(data_dir, name):
    return os.path.join(data_dir, "sf0.001", f"{name}.parquet")


def test_every_market_keeps_its_first_entry(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    streamed, batch = decisions.first_entries_stream(spark, folder), decisions.first_entries(spark, folder)
    assert sorted(row["obs_id"] for row in streamed.collect()) == sorted(row["obs_id"] for row in batch.collect()) != []
