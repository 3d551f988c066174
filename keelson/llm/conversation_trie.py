"""The prefix trie of conversations, and the tokens saved when shared beginnings are computed once.

Conversations that begin with the same turns share nodes. A node is found by sums of hashes of its turns and their places, so
long conversations need no task of their own. For sums over subtrees, every node gets two arcs, one that enters it and one that
leaves it; in the order of a walk around the tree, what lies between the two is the node's subtree. The walk is a linked list,
which ``list_ranking`` turns into positions. Prefix sums at those positions then give leaves and savings of every subtree,
however deep or broad the tree is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.running import sequence
from keelson.llm import list_ranking
from keelson.llm.components import look_up
from keelson.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
#: Numbers (turns, conversations, places in the walk) are cut into blocks of 2 ** 12.
BLOCK_BITS = 12
ROOT = "0-0-0-0-0"


def _block(column: str) -> Column:
    return F.coalesce(F.shiftright(F.col(column).cast("long"), BLOCK_BITS), F.lit(-(1 << 62)))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn, the node that its conversation reaches with it, that node's parent, and the words of the turn.

    A node is named by its depth and four sums of 32 bits of each turn's hash.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = sequence(turns, ["conv_id"], ["turn", "role", "text"], _block("turn")).withColumnRenamed("_gidx", "depth").drop("_blk")
    digest = F.md5(F.concat_ws(":", "depth", F.length("role"), "role", "text"))
    hashed = placed.select("conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), *[
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i}") for i in range(4)])
    summed = sequence(hashed, ["conv_id"], ["depth"], _block("depth"), {f"h{i}": F.col(f"h{i}") for i in range(4)})
    node = F.concat_ws("-", "depth", *[f"run_h{i}" for i in range(4)])
    parent = F.concat_ws("-", F.col("depth") - 1, *[F.col(f"run_h{i}") - F.col(f"h{i}") for i in range(4)])
    return summed.select("conv_id", "depth", "words", node.alias("node"), parent.alias("parent"))


def _hash_of_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per ``node``: the hash of the conversations that end there, in order and joined by commas.

    Ids are first joined in blocks of near ids, so no task holds all ids of a node, nor reads them one by one.
    """
    chunks = ends.groupBy("node", _block("conv_id").alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for current, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if current == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = current, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], pa.string()) for i in range(2)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    return chunks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(run, "node string, ends_sha256 string")


def _subtree_sums(nodes: DataFrame, folder: str) -> DataFrame:
    """``number``, ``n_leaves`` and ``saved_tokens`` of every node's subtree, the node included.

    ``nodes`` has number, first_child, next_sibling, parent_number (numbers or null), n_children and saved. Node v is entered by
    arc 2v and left by arc 2v + 1.
    """
    enter = F.coalesce(2 * F.col("first_child"), 2 * F.col("number") + 1)
    leave = F.coalesce(2 * F.col("next_sibling"), 2 * F.col("parent_number") + 1, F.lit(-1))
    arcs = nodes.select(F.inline(F.array(
        F.struct((2 * F.col("number")).alias("item"), enter.alias("next")), F.struct((2 * F.col("number") + 1).alias("item"), leave.alias("next")))))
    positions = list_ranking.rank(arcs, folder).select("position", F.floor(F.col("item") / 2).alias("number"), (F.col("item") % 2 == 0).alias("enters"))
    own = nodes.select("number", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaf"), "saved")
    weighed = positions.join(own, "number").select("position", "number", *[F.when(F.col("enters"), F.col(x)).otherwise(0).alias(x) for x in ("leaf", "saved")])
    summed = sequence(weighed, [], ["position"], _block("position"), {"leaf": F.col("leaf"), "saved": F.col("saved")})
    between = [(F.max(f"run_{x}") - F.min(f"run_{x}") + F.max(x)).alias(name) for x, name in (("leaf", "n_leaves"), ("saved", "saved_tokens"))]
    return summed.groupBy("number").agg(*between)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; turns are taken in order of ``turn``, nulls first, ties by role and text. Null
    roles and texts count as empty, repeated rows as further turns, and rows without conv_id are left out. ``conversations``
    can name conversations (conv_id) that may have no turns. Without any conversation the result is empty.

    Columns: ``conv_id`` (the smallest conversation that begins so) and ``depth`` name a node, ``parent_conv_id`` its parent;
    ``n_convs``, ``n_children``; ``n_leaves`` and ``saved_tokens`` of the whole subtree; ``ends_sha256``, the hash of the ids of
    conversations that end here.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "conversation-trie")
    _prefixes(turns).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        none = conversations.where("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "leftanti")
        last = last.union(none.select("conv_id", F.lit(ROOT)))
    last.write.parquet(f"{folder}/ends")
    ends = spark.read.parquet(f"{folder}/ends")

    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("saved"))
    found = prefixes.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"))
    found = found.select("node", "parent", "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).union(root)
    # near numbers for the nodes of one conversation and of its neighbours
    ordered = found.withColumns({"near": _block("conv_id"), "deep": _block("depth")})
    numbered = sequence(ordered, [], ["near", "deep", "conv_id", "depth"], F.struct("near", "deep"))
    numbered.select(*found.columns, (F.col("_gidx") - 1).alias("number")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    children = nodes.where("parent is not null").groupBy("parent").agg(F.min(F.struct("conv_id", "number"))["number"].alias("first_child"), F.count("*").alias("n"))
    parents = children.join(nodes.select(F.col("node").alias("parent"), F.col("number").alias("parent_number"), F.col("conv_id").alias("parent_conv_id")), "parent")
    backwards = nodes.where("parent is not null").withColumn("_back", -F.col("conv_id"))
    siblings = sequence(backwards, ["parent"], ["_back"], _block("_back"), carry=["number"]).withColumn("next_sibling", F.col("_prev.number"))
    placed = look_up(siblings.select(*nodes.columns, "next_sibling"), parents.drop("first_child"), "parent").drop("n")
    no_number = F.lit(None).cast("long")
    placed = placed.unionByName(nodes.where("parent is null").withColumns({"next_sibling": no_number, "parent_number": no_number, "parent_conv_id": no_number}))
    own = children.select(F.col("parent").alias("node"), "first_child", F.col("n").alias("n_children"))
    placed.join(own, "node", "left").fillna(0, ["n_children"]).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    whole = placed.join(_subtree_sums(placed, folder), "number").join(_hash_of_ends(ends), "node", "left")
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
