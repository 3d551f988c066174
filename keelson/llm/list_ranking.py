"""Rank the elements of one linked list that is spread over many tasks.

Elements are numbered from 0 without gaps, such that neighbours in the list often have near numbers. Blocks of numbers are
walked on their own first: each block finds its stretches of the list that never leave it. Only the first element of each
stretch takes part in pointer jumping, in which every element learns in each round what the one it points to knew before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blocks of 2 ** 16 elements are walked at once.
BLOCK_BITS = 16


def walk_block(table: pa.Table) -> pa.Table:
    """For each element of a block the first of its stretch and the steps from there; ``onward`` is where a stretch leads.

    ``onward`` is set for the last element of a stretch only, and -1 at the end of the list.
    """
    items, following = table.column("item").to_numpy(), table.column("next").to_numpy()
    order = np.argsort(items)
    items, following = items[order], following[order]
    at = np.searchsorted(items, following)
    inside = (at < len(items)) & (items[np.minimum(at, len(items) - 1)] == following)
    before, steps = np.arange(len(items)), np.zeros(len(items), np.int64)
    before[at[inside]] = np.flatnonzero(inside)
    steps[at[inside]] = 1
    while True:
        further = before[before]
        if (further == before).all():
            break
        steps, before = steps + steps[before], further
    return pa.table({"item": items, "first": items[before], "steps": steps, "onward": pa.array(following, mask=inside)})


def rank(links: DataFrame, folder: str) -> DataFrame:
    """``item`` and ``position`` from 0 for ``links`` of (item, next), where the last element has -1 as its next."""
    spark = links.sparkSession
    blocks = links.select("item", "next").groupBy(F.shiftright("item", BLOCK_BITS))
    blocks.applyInArrow(walk_block, "item long, first long, steps long, onward long").write.parquet(f"{folder}/walked")
    walked = spark.read.parquet(f"{folder}/walked")
    left = walked.where("onward is not null").select("first", "onward", (F.col("steps") + 1).alias("left"))
    round_ = 0
    while True:
        left.write.parquet(f"{folder}/left{round_}")
        left = spark.read.parquet(f"{folder}/left{round_}")
        if left.where("onward >= 0").isEmpty():
            break
        further = left.select(F.col("first").alias("onward"), F.col("onward").alias("further"), F.col("left").alias("more"))
        left = left.join(further, "onward", "left").select("first", F.coalesce("further", "onward").alias("onward"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left"))
        round_ += 1
    length = F.broadcast(left.agg(F.max("left").alias("length")))  # one row
    return walked.join(left, "first").crossJoin(length).select("item", (F.col("length") - F.col("left") + F.col("steps")).alias("position"))
