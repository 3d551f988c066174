"""Delivery analytics over work-order status history and site reference data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.geo import pairs_within, valid_coordinates
from keelson.functions.text import strip_all

# Status codes that never count as a delivery attempt: CREATED, SCHEDULED, CANCELLED.
NON_ATTEMPT_CODES = [1, 6, 20]
# Status codes that carry a missed reason: MISSED, REFUSED, DAMAGED.
MISSED_CODES = [10, 11, 19]


def _sites(sites: DataFrame, site_type: str) -> DataFrame:
    return sites.filter((F.col("site_type") == site_type) & valid_coordinates(F.col("latitude"), F.col("longitude")))


def nearest_stores(sites: DataFrame, k: int = 3, radius_miles: float = 300.0) -> DataFrame:
    """Up to ``k`` nearest active non-DC stores per active facility, same market, within the radius."""
    facilities = _sites(sites, "FACILITY").filter(F.col("is_active")).select(
        F.col("site_id").alias("facility_id"), "market_id",
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
    )
    stores = _sites(sites, "STORE").filter(
        F.col("is_active") & ~F.col("is_distribution_center")
    ).select(
        F.col("site_id").alias("store_id"), "market_id",
        F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
    )
    cell = radius_miles / 68.70
    pairs = pairs_within(facilities, stores, ["market_id"], F.lit(radius_miles), cell).filter(
        F.col("store_id") != F.col("facility_id")
    )
    w = Window.partitionBy("facility_id").orderBy("miles", "store_id")
    top = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    agg = top.groupBy("facility_id", "market_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("rank").cast("int").alias("rank"), F.col("store_id").cast("bigint").alias("store_id"),
            F.col("miles").alias("miles"),
        ))).alias("nearest"),
        F.min("miles").alias("min_miles"),
        F.max("miles").alias("max_miles"),
    )
    return agg.select(
        "facility_id",
        "market_id",
        F.array_join(F.transform("nearest", lambda x: x["store_id"].cast("string")), ",").alias("store_ids"),
        "nearest",
        "min_miles",
        "max_miles",
    )


def zip_store_assignment(sites: DataFrame, cell_deg: float = 1.0) -> DataFrame:
    """Each ZIP to its nearest same-market non-DC store whose own radius covers it; ties to the lower id."""
    zips = _sites(sites, "ZIP").select(
        F.col("site_id").alias("zip_site_id"), "zip_code", "market_id",
        F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
    )
    stores = _sites(sites, "STORE").filter(~F.col("is_distribution_center")).select(
        F.col("site_id").alias("store_id"), "market_id", "service_radius_miles",
        F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
    )
    pairs = pairs_within(zips, stores, ["market_id"], F.col("service_radius_miles"), cell_deg)
    best = pairs.groupBy("zip_site_id", "zip_code", "market_id").agg(
        F.min(F.struct("miles", "store_id")).alias("_b")
    )
    return best.select("zip_site_id", "zip_code", "market_id", F.col("_b.store_id").alias("store_id"),
                       F.col("_b.miles").alias("miles"))


def attempt_rollup(events: DataFrame) -> DataFrame:
    """One row per order: valid attempts, bucket, work-order list, missed reasons, latest week and invoice."""
    valid = (F.col("is_cancelled") == "N") & ~F.col("delivery_status_code").isin(*NON_ATTEMPT_CODES) & F.col(
        "delivery_status_code"
    ).isNotNull()
    reason = F.coalesce(F.when(strip_all(F.col("missed_reason_code")) != "", strip_all(F.col("missed_reason_code"))),
                        F.lit("noneProvided"))
    agg = events.groupBy("order_id").agg(
        F.count_distinct(F.when(valid, F.col("work_order_id"))).cast("bigint").alias("total_attempts"),
        F.array_sort(F.collect_set(F.col("work_order_id").cast("string"))).alias("_wos"),
        F.array_sort(F.collect_set(F.when(F.col("delivery_status_code").isin(*MISSED_CODES), reason))).alias("_reasons"),
        F.max("fiscal_year_week").cast("int").alias("fiscal_year_week"),
        F.max("invoiced_amount").alias("invoiced_amount"),
    )
    bucket = (
        F.when(F.col("total_attempts") == 0, "No Valid Attempt")
        .when(F.col("total_attempts") == 1, "Single Attempt")
        .when(F.col("total_attempts") == 2, "Two Attempts")
        .otherwise("3+ Attempts")
    )
    return agg.select(
        "order_id",
        "fiscal_year_week",
        "total_attempts",
        bucket.alias("attempt_bucket"),
        F.array_join("_wos", ", ").alias("work_order_list"),
        F.when(F.size("_reasons") == 0, F.lit("No Missed Reason")).otherwise(F.array_join("_reasons", ", ")).alias(
            "missed_reason_codes"
        ),
        F.col("invoiced_amount").cast("decimal(18,2)"),
    )


MERGE_COLUMNS = [
    "order_id", "work_order_id", "business_date", "market_id", "carrier_id", "store_id",
    "vehicle_id", "delivery_status", "invoiced_amount", "updated_ts",
]


def latest_per_key(events: DataFrame, keys: list[str], ts: str, columns: list[str]) -> DataFrame:
    """The row with the greatest ``ts`` per key, as one partial-aggregable ``max_by``."""
    others = [c for c in columns if c not in keys]
    return events.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(ts)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in others]
    )


def merge_candidates(events: DataFrame, last_refresh, lookback_days: int = 2) -> DataFrame:
    """Events inside the late-data lookback with both keys present, reduced to the newest per key."""
    cutoff = F.lit(last_refresh).cast("timestamp") - F.expr(f"INTERVAL {lookback_days} DAYS")
    fresh = events.filter(
        (F.col("updated_ts") >= cutoff) & F.col("order_id").isNotNull() & F.col("work_order_id").isNotNull()
    )
    return latest_per_key(fresh, ["order_id", "work_order_id"], "updated_ts", MERGE_COLUMNS)


def upsert_newer(target: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Full merged table: a candidate replaces a target row only when strictly newer; nothing is deleted."""
    if target is None:
        return candidates.select(*MERGE_COLUMNS)
    keys = ["order_id", "work_order_id"]
    t = target.select(*keys, F.struct(*MERGE_COLUMNS).alias("_t"))
    c = candidates.select(*keys, F.struct(*MERGE_COLUMNS).alias("_c"))
    merged = t.join(c, keys, "full_outer").select(
        F.when(F.col("_t").isNull(), F.col("_c"))
        .when(F.col("_c").isNull(), F.col("_t"))
        .when(F.col("_c.updated_ts") > F.col("_t.updated_ts"), F.col("_c"))
        .otherwise(F.col("_t"))
        .alias("_r")
    )
    return merged.select(*[F.col(f"_r.{c}").alias(c) for c in MERGE_COLUMNS])
