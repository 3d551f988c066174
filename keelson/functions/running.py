"""Running totals, running maxima and the previous row per key without sending a key to one task.

Rows are cut into (key, block) partitions (a block is a time bucket); windows run inside a block, and a
small per-block summary, ordered per key, carries the totals, maxima and last row of all earlier blocks.
The result equals a window over the whole key, but a key holding a large share of the rows is spread over
as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence(df: DataFrame, keys: list[str], order: list[str], block: Column, sums: dict[str, Column] | None = None,
             carry: list[str] | None = None) -> DataFrame:
    """Add ``_blk``, ``_gidx`` (1-based position in the key's whole ordered series), ``run_<name>`` running
    sums of the ``sums`` expressions over the whole series, and ``_prev`` (a struct of the ``carry``
    columns of the previous row, NULL for the first)."""
    sums = sums or {}
    carry = carry or []
    d = df.withColumn("_blk", block)
    for name, expr in sums.items():
        d = d.withColumn(f"_v_{name}", expr)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    cols = {"_rn": F.row_number().over(w)}
    for name in sums:
        cols[f"_cs_{name}"] = F.sum(f"_v_{name}").over(run)
    if carry:
        cols["_prev_in"] = F.lag(F.struct(*carry)).over(w)
    d = d.withColumns(cols)
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums]
    if carry:
        aggs.append(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    summary = d.groupBy(*keys, "_blk").agg(*aggs)
    sw = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.coalesce(F.sum("_n").over(sw), F.lit(0)).alias("_off")]
    carried += [F.coalesce(F.sum(f"_t_{n}").over(sw), F.lit(0)).alias(f"_off_{n}") for n in sums]
    if carry:
        carried.append(F.last("_last", ignorenulls=True).over(sw).alias("_carry"))
    summary = summary.select(*keys, "_blk", *carried)
    d = d.join(summary, [*keys, "_blk"])
    out = {"_gidx": F.col("_off") + F.col("_rn")}
    for name in sums:
        out[f"run_{name}"] = F.col(f"_off_{name}") + F.col(f"_cs_{name}")
    if carry:
        out["_prev"] = F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_prev_in"))
    drop = ["_rn", "_off", "_carry", "_prev_in"] + [c for n in sums for c in (f"_v_{n}", f"_cs_{n}", f"_off_{n}")]
    return d.withColumns(out).drop(*drop)


def running_max(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name`` = maximum of ``value`` over the key's rows up to the current one (blocks from
    ``sequence``; NULL values are ignored)."""
    d = df.withColumn("_mv", value)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in_max", F.max("_mv").over(w))
    summary = d.groupBy(*keys, "_blk").agg(F.max("_mv").alias("_bmax"))
    sw = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_blk", F.max("_bmax").over(sw).alias("_prior_max"))
    d = d.join(summary, [*keys, "_blk"])
    both = F.when(F.col("_prior_max").isNull(), F.col("_in_max")).when(F.col("_in_max").isNull(), F.col("_prior_max"))
    d = d.withColumn(name, both.otherwise(F.greatest("_prior_max", "_in_max")))
    return d.drop("_mv", "_in_max", "_prior_max")


def value_at(df: DataFrame, keys: list[str], index: Column, column: str, name: str) -> DataFrame:
    """Add ``name`` = ``column`` of the row of the same key whose ``_gidx`` equals ``index`` (an equi join
    on the unique position, so no key is gathered in one place)."""
    lookup = df.select(*keys, F.col("_gidx").alias("_at"), F.col(column).alias(name))
    return df.withColumn("_at", index).join(lookup, [*keys, "_at"], "left").drop("_at")
