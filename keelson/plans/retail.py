"""Retail feed to star schema: cleanse, quarantine, de-duplicate, upsert dimensions, append facts.

``load_warehouse`` is the production job: it writes the quarantine, dimension, fact and audit tables
under a warehouse folder and can be re-run or run over later slices of the feed without loading anything
twice. The other functions are the individual reports over one feed, computed without writing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import warehouse as wh
from keelson.session import run_folder, work_root
from keelson.sources.store import append, read_if_exists, table_dir
from keelson.sources.tables import read_table

FACT_COLUMNS = ["sale_key", "order_id", "date_key", "store_key", "product_key", "quantity", "unit_price", "revenue"]


class RejectRateExceeded(RuntimeError):
    """Raised when the share of rejected rows reaches the gate; nothing has been published."""


@dataclass
class LoadResult:
    warehouse_dir: str
    audit: dict


def kept_orders(raw: DataFrame) -> DataFrame:
    """Valid rows, first per order id by arrival order."""
    return wh.dedup_first(wh.cleanse_feed(raw))


def load_warehouse(raw: DataFrame, warehouse_dir: str, max_reject_rate: float = 0.10) -> LoadResult:
    """Load one slice of the raw feed into the star schema under ``warehouse_dir``.

    Order of work: audit and gate first (one aggregate scan; only its single row reaches the driver),
    then quarantine, dimensions and facts, each appended with an anti join against what is already
    loaded, so a rerun or a restart after a failure adds nothing.
    """
    spark = raw.sparkSession
    work_root(spark)
    audit_row = wh.load_audit(raw, max_reject_rate).first().asDict()
    audit_df = spark.createDataFrame([audit_row], wh.load_audit(raw, max_reject_rate).schema)
    append(audit_df.withColumn("loaded_at", F.current_timestamp()), table_dir(warehouse_dir, "load_audit"))
    if not audit_row["passed"]:
        raise RejectRateExceeded(
            f"reject rate {audit_row['reject_rate']:.4f} is not below {max_reject_rate}; nothing published"
        )

    q_path = table_dir(warehouse_dir, "rejects")
    rejects = wh.quarantine(raw)
    old_rejects = read_if_exists(spark, q_path)
    if old_rejects is not None:
        rejects = rejects.join(old_rejects.select("seq"), "seq", "left_anti")
    append(rejects, q_path)

    fact_path = table_dir(warehouse_dir, "fact_sales")
    old_fact = read_if_exists(spark, fact_path)
    kept = kept_orders(raw)
    if old_fact is not None:
        kept = kept.join(old_fact.select("order_id"), "order_id", "left_anti")
    # Cut the lineage once: the kept orders feed three dimension writes and the fact write.
    kept = kept.checkpoint(eager=True)

    date_path = table_dir(warehouse_dir, "dim_date")
    old_dates = read_if_exists(spark, date_path)
    new_dates = wh.dim_date(kept)
    if old_dates is not None:
        new_dates = new_dates.join(old_dates.select("date_key"), "date_key", "left_anti")
    append(new_dates, date_path)

    store_path = table_dir(warehouse_dir, "dim_store")
    stores_in = kept.withColumnRenamed("store", "store_name")
    new_stores = wh.dim_upsert(read_if_exists(spark, store_path), stores_in, "store_name", "store_key")
    append(new_stores.select("store_key", "store_name"), store_path)

    product_path = table_dir(warehouse_dir, "dim_product")
    new_products = wh.dim_upsert(
        read_if_exists(spark, product_path), kept, "sku", "product_key",
        {"product_name": "product_name", "category": "category"},
    )
    append(new_products, product_path)

    facts = wh.fact_rows(kept, spark.read.parquet(store_path), spark.read.parquet(product_path))
    append(facts.select(*FACT_COLUMNS), fact_path)
    return LoadResult(warehouse_dir, audit_row)


# ---------------------------------------------------------------- reports over one feed


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_feed")


def cleanse_report(spark: SparkSession, folder: str) -> DataFrame:
    return wh.cleanse_feed(_raw(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return wh.quarantine(_raw(spark, folder))


def dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    return wh.mark_duplicates(wh.cleanse_feed(_raw(spark, folder))).select("seq", "order_id", "is_duplicate")


def dim_date_report(spark: SparkSession, folder: str) -> DataFrame:
    return wh.dim_date(kept_orders(_raw(spark, folder)))


def dim_store_report(spark: SparkSession, folder: str) -> DataFrame:
    kept = kept_orders(_raw(spark, folder)).withColumnRenamed("store", "store_name")
    return wh.dim_upsert(None, kept, "store_name", "store_key").select("store_key", "store_name")


def dim_product_report(spark: SparkSession, folder: str) -> DataFrame:
    kept = kept_orders(_raw(spark, folder))
    return wh.dim_upsert(None, kept, "sku", "product_key", {"product_name": "product_name", "category": "category"})


def load_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    return wh.load_audit(_raw(spark, folder))


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by category of the orders a load would keep (the star-schema report, without
    building the dimensions)."""
    return wh.monthly_revenue_from_orders(kept_orders(_raw(spark, folder)))


def monthly_revenue_from_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """The same report over a loaded warehouse: facts joined to the date and product dimensions."""
    def t(name):
        return spark.read.parquet(table_dir(warehouse_dir, name))

    return wh.monthly_revenue(t("fact_sales"), t("dim_date"), t("dim_product"))


def warehouse_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full load into a fresh warehouse folder and return the published fact table."""
    target = run_folder(spark, "retail_warehouse")
    load_warehouse(_raw(spark, folder), target)
    return spark.read.parquet(table_dir(target, "fact_sales")).select(*FACT_COLUMNS)
