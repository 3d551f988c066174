"""Connected components of links, and looking up what was found per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that hold more than one in so many rows are looked up by broadcast; there can be no more such keys than this.
HOT_SHARE = 1000


def components(links: DataFrame, folder: str) -> DataFrame:
    """``key`` and ``group``, the same number for all keys that links (key, leader) connect.

    Each round joins every node to its smallest neighbour and keeps the links between what results, until none is left.
    """
    spark = links.sparkSession
    edges = links.select(F.col("key").alias("a"), F.col("leader").alias("b"))
    groups, round_ = None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).write.parquet(f"{folder}/step{round_}")
        step = spark.read.parquet(f"{folder}/step{round_}")
        if groups is None:
            groups = step.select(F.col("a").alias("key"), F.col("to").alias("group"))
        else:
            groups = groups.join(step, groups["group"] == step["a"], "left").select("key", F.coalesce("to", "group").alias("group"))
        groups.write.parquet(f"{folder}/groups{round_}")
        groups = spark.read.parquet(f"{folder}/groups{round_}")
        moved = edges.join(step, "a").select(F.col("to").alias("a"), "b").join(step.select(F.col("a").alias("b"), F.col("to").alias("to_b")), "b")
        moved.select("a", F.col("to_b").alias("b")).where("a != b").distinct().write.parquet(f"{folder}/edges{round_}")
        edges = spark.read.parquet(f"{folder}/edges{round_}")
        if edges.isEmpty():
            return groups
        round_ += 1


def look_up(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``found``, which has one row per ``key`` and in ``n`` the number of its rows.

    Keys of many rows never meet in one task: they are fewer than ``HOT_SHARE``, so their part of ``found`` is broadcast.
    ``key`` is never null.
    """
    total = rows.count()
    hot = F.broadcast(found.where(F.col("n") * HOT_SHARE > total))
    return rows.join(hot, key).union(rows.join(hot.select(key), key, "leftanti").join(found.where(F.col("n") * HOT_SHARE <= total), key))
