"""Delivery jobs: the data-quality suite, store serviceability, order rollups and the curated merge."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import delivery as dl
from keelson.operators import quality as dq
from keelson.session import run_folder, work_root
from keelson.sources.store import read_if_exists
from keelson.sources.tables import read_table


def _events(spark, folder):
    return read_table(spark, folder, "work_order_events")


def _sites(spark, folder):
    return read_table(spark, folder, "delivery_sites")


def order_grain_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return dq.unique_grain(_events(spark, folder), ["order_id", "work_order_id", "updated_ts"])


def invoice_amount_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dq.stable_attribute(_events(spark, folder), "order_id", "invoiced_amount")


def site_bad_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return dq.bad_coordinates(_sites(spark, folder)).select("site_id", "site_type", "market_id", "latitude", "longitude")


def zip_store_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return dl.zip_store_assignment(_sites(spark, folder))


def zip_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    sites = _sites(spark, folder)
    zips = sites.filter(F.col("site_type") == "ZIP").select("site_id", "zip_code", "market_id")
    assigned = dl.zip_store_assignment(sites).select(F.col("zip_site_id").alias("site_id"))
    return dq.coverage_gaps(zips, assigned, ["site_id"])


def nearest_stores(spark: SparkSession, folder: str) -> DataFrame:
    return dl.nearest_stores(_sites(spark, folder))


def order_attempt_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return dl.attempt_rollup(_events(spark, folder))


class QualityCheckFailed(RuntimeError):
    """Raised by ``run_quality_suite(..., fail=True)`` when any check returns rows."""


def quality_checks(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    sites = _sites(spark, folder)
    return {
        "order_grain_duplicates": order_grain_duplicates(spark, folder),
        "invoice_amount_conflicts": invoice_amount_conflicts(spark, folder),
        "site_bad_coordinates": site_bad_coordinates(spark, folder),
        "zip_coverage_gaps": zip_coverage_gaps(spark, folder),
        "store_grain_duplicates": dq.unique_grain(sites, ["site_id"]),
    }


def run_quality_suite(spark: SparkSession, folder: str, out_dir: str | None = None, fail: bool = False) -> DataFrame:
    """Write each check's offending rows, and return one row per check with its violation count.

    With ``fail=True`` a failing check raises after the results are written.
    """
    out_dir = out_dir or run_folder(spark, "delivery_quality")
    rows = []
    for name, df in quality_checks(spark, folder).items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).count()
        rows.append((name, n, n == 0))
    result = spark.createDataFrame(rows, "check_name string, violations bigint, passed boolean")
    if fail and any(not ok for _, _, ok in rows):
        raise QualityCheckFailed(", ".join(n for n, _, ok in rows if not ok))
    return result


# ---------------------------------------------------------------- curated order-detail merge


@dataclass
class MergeResult:
    version: int
    rejected_null_keys: int
    rewritten_dates: int


MANIFEST_SCHEMA = "business_date date, version int, base string, path string"


def _current(spark: SparkSession, root: str):
    pointer = read_if_exists(spark, os.path.join(root, "_current"))
    if pointer is None:
        return None
    row = pointer.orderBy(F.col("version").desc()).first()
    return row


def read_curated(spark: SparkSession, root: str) -> DataFrame | None:
    """The current curated table: each date's partition from the version that last rewrote it."""
    cur = _current(spark, root)
    if cur is None:
        return None
    manifest = spark.read.parquet(cur["manifest"]).collect()
    if not manifest:
        return None
    by_base: dict[str, list[str]] = {}
    for m in manifest:
        by_base.setdefault(m["base"], []).append(m["path"])
    parts = [spark.read.option("basePath", base).parquet(*paths) for base, paths in sorted(by_base.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*dl.MERGE_COLUMNS)


def merge_order_detail(events: DataFrame, root: str, last_refresh) -> MergeResult:
    """Upsert status events into the curated table under ``root``, newer-wins, never deleting.

    Copy-on-write per partition: only the business dates that receive a candidate, or that hold a row a
    candidate replaces, are rewritten into a new version folder (sorted by market, carrier and store inside
    files); a new manifest maps every date to the folder holding it and a pointer row publishes it last.
    Readers never see a half-written table, a row whose date changed leaves its old partition, a failed run
    leaves the previous version current, and repeating a merge changes nothing.
    """
    spark = events.sparkSession
    work_root(spark)
    keys = ["order_id", "work_order_id"]
    cur = _current(spark, root)
    version = 1 if cur is None else cur["version"] + 1
    rejected = events.filter(F.col("order_id").isNull() | F.col("work_order_id").isNull()).count()
    cand = dl.merge_candidates(events, last_refresh).checkpoint(eager=True)
    old_manifest = [] if cur is None else spark.read.parquet(cur["manifest"]).collect()
    target = read_curated(spark, root)
    if target is None:
        affected = None
        merged = dl.upsert_newer(None, cand)
    else:
        moved_from = target.select(*keys, "business_date").join(cand.select(*keys), keys, "left_semi")
        touched = cand.select("business_date").union(moved_from.select("business_date")).distinct()
        # The touched dates are a short list (days, not rows), so it is collected to drive partition pruning.
        affected = {r["business_date"] for r in touched.collect()}
        in_scope = target.filter(F.col("business_date").isin(list(affected))) if affected else target.limit(0)
        merged = dl.upsert_newer(in_scope, cand)
    written = _write_version(merged, root, version)
    kept = [(m["business_date"], m["version"], m["base"], m["path"]) for m in old_manifest
            if affected is not None and m["business_date"] not in affected]
    _publish(spark, root, version, kept + written, rejected)
    return MergeResult(version, rejected, len(written))


def _write_version(frame: DataFrame, root: str, version: int) -> list[tuple]:
    """Write ``frame`` partitioned by business date into a new version folder; return its manifest rows.

    The folder's name is new for every attempt, so what a stopped run left behind is in nobody's way."""
    spark = frame.sparkSession
    base = os.path.join(root, f"version={version:06d}-{uuid.uuid4().hex}")
    # Range partitioning over the whole sort key (from a sample of it) splits a date that holds many rows
    # over several tasks, each writing sorted files into that date's folder.
    order = ["business_date", "market_id", "carrier_id", "store_id"]
    (
        frame.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .partitionBy("business_date")
        .parquet(base)
    )
    # One row per date written: a short list (days, not rows).
    written = spark.read.parquet(base).select("business_date").distinct().collect()
    return [(r["business_date"], version, base, os.path.join(base, f"business_date={r['business_date']}"))
            for r in written]


def _publish(spark: SparkSession, root: str, version: int, manifest_rows: list[tuple], rejected: int) -> None:
    """Write the manifest of ``version``, then the pointer row that makes it current (the commit point)."""
    manifest_path = os.path.join(root, "_manifest", f"version={version:06d}-{uuid.uuid4().hex}")
    spark.createDataFrame(manifest_rows, MANIFEST_SCHEMA).write.mode("errorifexists").parquet(manifest_path)
    pointer = spark.createDataFrame([(version, manifest_path, rejected)],
                                    "version int, manifest string, rejected_null_keys bigint")
    pointer.write.mode("append").parquet(os.path.join(root, "_current"))


def compact_order_detail(spark: SparkSession, root: str) -> MergeResult | None:
    """Rewrite the current curated table into one new version so readers scan a single folder again.

    Merges leave each date in the version that last rewrote it, so after many runs a read unions many
    folders. Compaction copies every date into one version and publishes it like a merge; the content is
    unchanged. Earlier version folders stay in place (readers of an older pointer may still use them) and
    are left to the storage's retention rules; nothing is deleted here.
    """
    cur = _current(spark, root)
    target = read_curated(spark, root)
    if cur is None or target is None:
        return None
    version = cur["version"] + 1
    written = _write_version(target, root, version)
    _publish(spark, root, version, written, 0)
    return MergeResult(version, 0, len(written))


def order_detail_merge(spark: SparkSession, folder: str, last_refresh: str = "1970-01-03 00:00:00") -> DataFrame:
    root = run_folder(spark, "order_detail")
    merge_order_detail(_events(spark, folder), root, last_refresh)
    return read_curated(spark, root)
