"""As-of join: attach to each left row the latest right row of the same key at or before its time, however old.

Both sides are sorted together per (key, time block), and the right side is carried forward with
``last(ignorenulls=True)``. Each block starts with the last right row of the blocks before it, which comes from a summary
of one row per (key, block). So no task sorts more than one block of one key, and rows are never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

US = 1_000_000


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_us: str,
    right_us: str,
    right_cols: list[str],
    block_s: float = 300.0,
    name: str = "_asof",
) -> DataFrame:
    """Left rows with a struct column ``name`` holding the latest right row (fields ``right_cols`` and
    ``_us``), or NULL when there is none. Of right rows at the same time, the one with the greatest values counts."""
    block_us = int(block_s * US)
    r_struct = F.struct(*[F.col(c) for c in right_cols], F.col(right_us).alias("_us"))
    r = right.select(*keys, F.col(right_us).alias("_t"), r_struct.alias("_r"), F.lit(1).alias("_side")).filter("_t is not null")
    lcols = [c for c in left.columns]
    l_struct = F.struct(*[F.col(c) for c in lcols])
    l_ = left.select(*[F.col(k).alias(k) for k in keys], F.col(left_us).alias("_t"),
                     F.lit(None).cast(r.schema["_r"].dataType).alias("_r"), F.lit(2).alias("_side"),
                     l_struct.alias("_l"))
    r = r.withColumn("_l", F.lit(None).cast(l_.schema["_l"].dataType))
    u = r.unionByName(l_).withColumn("_blk", F.floor(F.col("_t") / block_us))
    last = F.max(F.when(F.col("_side") == 1, F.struct("_t", "_r")))
    blocks = u.groupBy(*keys, "_blk").agg(last.alias("_last"), F.max("_side").alias("_most"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = blocks.withColumn("_r", F.last("_last", ignorenulls=True).over(before)["_r"]).filter("_most = 2 and _r is not null")
    seeds = seeds.select(*keys, "_blk", (F.col("_blk") * block_us - 1).alias("_t"), "_r", F.lit(1).alias("_side"))
    u = u.unionByName(seeds, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_blk").orderBy("_t", "_side", "_r").rowsBetween(Window.unboundedPreceding, 0)
    carried = u.withColumn("_c", F.last("_r", ignorenulls=True).over(w)).filter(F.col("_side") == 2)
    return carried.select(*[F.col(f"_l.{c}").alias(c) for c in lcols], F.col("_c").alias(name))


def asof_each(left: DataFrame, rights: dict[str, tuple[DataFrame, str, list[str]]], key: str, left_us: str, block_s: float = 60.0) -> DataFrame:
    """Every left row for each ``key`` of the first right side, with the latest row of all right sides at or before its time.

    ``rights`` names a struct column and tells for it the rows, their time in microseconds and the columns to attach; the struct
    is NULL when there is none yet. Of right rows at the same time, the one with the greatest values counts.

    The right sides become spans of time per key, which then are copied to the blocks of ``block_s`` seconds in which there are left
    rows. So left rows are shuffled once each, however many keys there are, and multiplied by the last join only. The copies of a
    left row stay together, so columnar files store its values once for all keys.
    """
    block_us = int(block_s * US)
    wide_us = 30 * block_us  # spans are cut at wide blocks only, so few rows are made for each key before the copies
    changes = None
    for name, (rows, us, columns) in rights.items():
        part = rows.select(key, F.col(us).alias("_from"), F.struct(*columns).alias(name)).filter("_from is not null")
        changes = part if changes is None else changes.unionByName(part, allowMissingColumns=True)
    keys = F.broadcast(next(iter(rights.values()))[0].select(key).dropna().distinct())
    changes = changes.join(keys, key).groupBy(key, "_from").agg(*[F.max(name).alias(name) for name in rights])
    changes = changes.withColumn("_wide", F.col("_from") - F.pmod("_from", F.lit(wide_us)))
    # Rows without a time come before everything.
    timed = left.withColumn("_at", F.coalesce(left_us, F.lit(-(1 << 62)))).withColumn("_start", F.col("_at") - F.pmod("_at", F.lit(block_us)))

    newest = [F.max(F.when(F.col(name).isNotNull(), F.struct("_from", name)))[name].alias(name) for name in rights]
    known = changes.groupBy(key, "_wide").agg(*newest).withColumn("_known", F.lit(1))
    asked = timed.groupBy((F.col("_start") - F.pmod("_start", F.lit(wide_us))).alias("_wide")).agg(F.collect_set("_start").alias("_starts"))
    asked = asked.crossJoin(keys).withColumn("_known", F.lit(0))
    before = Window.partitionBy(key).orderBy("_wide", "_known").rowsBetween(Window.unboundedPreceding, -1)
    seeds = known.unionByName(asked, allowMissingColumns=True).select(
        key, "_wide", (F.col("_wide") - 1).alias("_from"), "_known", "_starts", *[F.last(name, ignorenulls=True).over(before).alias(name) for name in rights])
    w = Window.partitionBy(key, "_wide").orderBy("_from")
    until_now = w.rowsBetween(Window.unboundedPreceding, 0)
    spans = changes.unionByName(seeds.filter("_known = 0").drop("_known"), allowMissingColumns=True).select(
        key, "_from", F.coalesce(F.lead("_from").over(w), F.col("_wide") + wide_us).alias("_until"),
        *[F.last(name, ignorenulls=True).over(until_now).alias(name) for name in ("_starts", *rights)])
    touched = F.filter("_starts", lambda start: (start < F.col("_until")) & (start + block_us > F.col("_from")))
    spans = spans.select(key, F.explode(touched).alias("_start"), "_from", "_until", *rights)
    # A merge join goes through the left rows one by one; a broadcast of them would go through the spans and scatter the copies.
    return timed.join(spans.hint("merge"), "_start").where("_at >= _from and _at < _until").drop("_at", "_start", "_from", "_until")
