"""Cleansing a raw retail feed and loading it into a star schema.

The raw feed is all text and carries an arrival number ``seq``. Every rule below is a column
expression, so cleansing, quarantine and de-duplication run as narrow projections plus one shuffle on
``order_id``; dimensions are small (stores, products, dates) and are upserted with anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.text import parse_money, parse_multi_date, strip_all, title_case, to_integer

RAW_COLUMNS = [
    "seq", "source_file", "order_id", "order_date", "store", "sku",
    "product_name", "category", "quantity", "unit_price",
]

# Reject reasons, in the order the rules are checked; the first failure names the row.
REJECT_REASONS = [
    "missing sku",
    "invalid order_id",
    "unparseable date",
    "missing store",
    "non-positive quantity",
    "non-positive price",
]


def with_typed_fields(raw: DataFrame) -> DataFrame:
    """Add typed candidates ``_order_id, _date, _store, _sku, _qty, _price`` and ``reject_reason``."""
    sku = strip_all(F.col("sku"))
    store = strip_all(F.col("store"))
    qty = to_integer(F.col("quantity"), "bigint")
    price = parse_money(F.col("unit_price"))
    typed = raw.withColumns({
        "_sku": sku,
        "_order_id": to_integer(F.col("order_id"), "bigint"),
        "_date": parse_multi_date(F.col("order_date")),
        "_store": store,
        "_qty": qty,
        "_price": price,
    })
    reason = (
        F.when(F.coalesce(F.col("_sku"), F.lit("")) == "", F.lit(REJECT_REASONS[0]))
        .when(F.col("_order_id").isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.col("_date").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.coalesce(F.col("_store"), F.lit("")) == "", F.lit(REJECT_REASONS[3]))
        .when(F.col("_qty").isNull() | (F.col("_qty") <= 0) | (F.col("_qty") > 2147483647), F.lit(REJECT_REASONS[4]))
        .when(F.col("_price").isNull() | (F.col("_price") <= 0), F.lit(REJECT_REASONS[5]))
    )
    return typed.withColumn("reject_reason", reason)


def cleanse_feed(raw: DataFrame) -> DataFrame:
    """Typed rows of the feed that pass every rule, one per valid input row (repeats included)."""
    typed = with_typed_fields(raw).filter(F.col("reject_reason").isNull())
    return typed.select(
        F.col("seq").cast("bigint").alias("seq"),
        F.col("_order_id").alias("order_id"),
        F.col("_date").alias("order_date"),
        title_case(F.col("_store")).alias("store"),
        F.col("_sku").alias("sku"),
        strip_all(F.col("product_name")).alias("product_name"),
        strip_all(F.col("category")).alias("category"),
        F.col("_qty").cast("int").alias("quantity"),
        F.col("_price").alias("unit_price"),
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Every invalid raw row, unchanged, with the first rule it breaks as ``reject_reason``."""
    return with_typed_fields(raw).filter(F.col("reject_reason").isNotNull()).select(*RAW_COLUMNS, "reject_reason")


def mark_duplicates(clean: DataFrame, key: str = "order_id", order: str = "seq") -> DataFrame:
    """Flag every valid row but the earliest per ``key`` as a duplicate.

    The earliest arrival per key is a partial aggregate (one row per key leaves each map task), joined back
    on the key, so a key repeated many times is never sorted in a single task.
    """
    first = clean.groupBy(key).agg(F.min(order).alias("_first"))
    return clean.join(first, key).withColumn("is_duplicate", F.col(order) != F.col("_first")).drop("_first")


def dedup_first(clean: DataFrame, key: str = "order_id", order: str = "seq") -> DataFrame:
    """The first valid row per ``key`` in arrival order (a partial ``min_by`` per key)."""
    others = [c for c in clean.columns if c != key]
    return clean.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in others]
    ).select(*clean.columns)


def date_key(col) -> F.Column:
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def dim_date(kept: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per distinct date with calendar attributes."""
    d = kept.select(F.col(date_col).alias("full_date")).distinct()
    return d.select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").cast("int").alias("year"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.month("full_date").cast("int").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.when(F.dayofweek("full_date").isin(1, 7), 1).otherwise(0).cast("int").alias("is_weekend"),
    )


def dim_upsert(
    existing: DataFrame | None,
    kept: DataFrame,
    natural_key: str,
    key_name: str,
    attributes: dict[str, str] | None = None,
    order: str = "seq",
) -> DataFrame:
    """Members of ``kept`` not yet in ``existing``, numbered after its maximum key in first-seen order.

    Attributes come from the first row (lowest ``order``) of each member. Existing rows are never changed;
    the returned frame holds only the new rows. The first-seen reduction is a partial aggregate, so only
    one row per member reaches the numbering step, which ranks the (small) set of new members.
    """
    attributes = attributes or {}
    firsts = kept.groupBy(natural_key).agg(
        F.min_by(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in attributes]), F.col(order)).alias("_first")
    )
    if existing is not None:
        firsts = firsts.join(existing.select(natural_key), natural_key, "left_anti")
        base = existing.agg(F.coalesce(F.max(key_name), F.lit(0)).alias("_base"))
    else:
        base = kept.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("_base"))
    w = Window.orderBy(F.col("_first._o"), F.col(natural_key))
    numbered = firsts.crossJoin(F.broadcast(base)).withColumn(
        key_name, (F.col("_base") + F.row_number().over(w)).cast("bigint")
    )
    return numbered.select(
        key_name,
        natural_key,
        *[F.col(f"_first.{src}").alias(dst) for src, dst in attributes.items()],
    )


def fact_rows(kept: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows for kept orders: surrogate keys looked up, revenue rounded half-up to cents."""
    revenue = F.round(F.col("quantity").cast("decimal(18,0)") * F.col("unit_price"), 2).cast("decimal(18,2)")
    return (
        kept.join(dim_store.select("store_key", F.col("store_name").alias("store")), "store")
        .join(dim_product.select("product_key", "sku"), "sku")
        .select(
            F.col("seq").cast("bigint").alias("sale_key"),
            "order_id",
            date_key(F.col("order_date")).alias("date_key"),
            "store_key",
            "product_key",
            "quantity",
            "unit_price",
            revenue.alias("revenue"),
        )
    )


def load_audit(raw: DataFrame, max_reject_rate: float = 0.10) -> DataFrame:
    """Read, loaded, duplicate and rejected counts with the reject-rate gate, as one row."""
    typed = with_typed_fields(raw)
    rejected = F.col("reject_reason").isNotNull()
    counts = typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(rejected).alias("rows_rejected"),
        F.count_distinct(F.when(~rejected, F.col("_order_id"))).alias("_valid_keys"),
        F.count_if(~rejected).alias("_valid_rows"),
    )
    rate = F.when(F.col("rows_read") > 0, F.col("rows_rejected") / F.col("rows_read")).otherwise(F.lit(0.0))
    return counts.select(
        F.col("rows_read").cast("bigint"),
        F.col("_valid_keys").cast("bigint").alias("rows_loaded"),
        (F.col("_valid_rows") - F.col("_valid_keys")).cast("bigint").alias("rows_duplicate"),
        F.col("rows_rejected").cast("bigint"),
        rate.cast("double").alias("reject_rate"),
        (rate < max_reject_rate).alias("passed"),
    )


def monthly_revenue(fact: DataFrame, dim_date_df: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and units per (year, month, category) over the star schema."""
    joined = fact.join(dim_date_df, "date_key").join(dim_product, "product_key")
    return joined.groupBy("year", "month", "month_name", "category").agg(
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
    ).select("year", "month", "month_name", "category", "revenue", "units")


def monthly_revenue_from_orders(kept: DataFrame) -> DataFrame:
    """Revenue and units per (year, month, category) straight from kept orders, the category being the
    product dimension's (first seen per SKU).

    Orders are reduced to one partial row per (sku, year, month) carrying the earliest (seq, category)
    seen; the per-SKU first category comes from those rows, so the feed is scanned once and no dimension
    table has to be built for the report.
    """
    revenue = F.round(F.col("quantity").cast("decimal(18,0)") * F.col("unit_price"), 2).cast("decimal(18,2)")
    per_sku = kept.groupBy("sku", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum(revenue).alias("_rev"),
        F.sum("quantity").alias("_units"),
        F.min(F.struct("seq", "category")).alias("_first"),
    )
    category = per_sku.groupBy("sku").agg(F.min("_first").alias("_cat")).select(
        "sku", F.col("_cat.category").alias("category"))
    joined = per_sku.join(category, "sku")
    out = joined.groupBy("year", "month", "category").agg(
        F.sum("_rev").cast("decimal(18,2)").alias("revenue"), F.sum("_units").cast("bigint").alias("units"))
    month_name = F.date_format(F.make_date(F.col("year"), F.col("month"), F.lit(1)), "MMMM")
    return out.select(F.col("year").cast("int"), F.col("month").cast("int"), month_name.alias("month_name"),
                      "category", "revenue", "units")
