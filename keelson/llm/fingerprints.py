"""Group documents whose SimHash fingerprints differ in few bits, by joining binary tries with themselves.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of all four-word shingles of a text. Fingerprints
are the leaves of a binary trie. The join starts with the pair (root, root) and replaces pairs of nodes by pairs of their
children, adding up the bits in which the two paths differ. A pair whose sum exceeds the budget is dropped with all below it.
Pairs of nodes that hold few fingerprints are compared in full.

With a budget of 4, two fingerprints differ in at most 2 bits of their first half or in at most 1 of their second. So there are
two tries, one for each half to come first, and most pairs of nodes end early. A node meets a bounded number of others, however
many texts are alike, and each comparison returns a spanning tree of its links, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import components, look_up
from keelson.session import run_folder

WORDS = 4
SEED = 42
BITS = 64
#: Fingerprints that differ in so many bits are linked.
BUDGET = 4
#: Bits by which the join goes down at once.
STEP = 4
#: Nodes of so many fingerprints are not split any more.
LEAF = 1024


def fingerprint(text: str | None) -> int:
    """The SimHash of a text; 0 if it has no words. A text of fewer words than a shingle is one shingle."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    shingles = max(1, len(words) - WORDS + 1)
    spans = zip(starts[:shingles].tolist(), ends[-shingles:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans), np.uint64, shingles)
    ones = np.zeros(BITS, np.uint64)
    for at in range(0, shingles, 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number, of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, bits long")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all pairs of ``a`` and ``b`` within the budget connect: each fingerprint with a first one."""
    near = np.bitwise_count(a[:, None] ^ b) <= BUDGET
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    near = near[np.ix_(rows, columns)]
    first = np.arange(len(rows))
    while len(rows):
        of_column = np.where(near, first[:, None], len(rows)).min(axis=0)
        lower = np.where(near, of_column, len(rows)).min(axis=1)
        if (lower == first).all():
            keys, leaders = np.r_[a[rows], b[columns]], a[rows][np.r_[first, of_column]]
            return keys[keys != leaders], leaders[keys != leaders]
        first = lower
    return a[:0], a[:0]


def _compare_leaves(pairs: DataFrame) -> DataFrame:
    """Links between the fingerprints ``left`` and ``right`` of pairs of nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trie, left, right in zip(*(batch.column(name) for name in ("trie", "left", "right"))):
                keys, leaders = spanning_links(*(np.asarray(side.values).view(np.uint64) for side in (left, right)))
                if len(keys):
                    numbers = pa.array(np.full(len(keys), trie.as_py(), np.int32))
                    yield pa.RecordBatch.from_arrays([numbers, pa.array(keys.view(np.int64)), pa.array(leaders.view(np.int64))], ["trie", "key", "leader"])

    return pairs.select("trie", "left", "right").mapInArrow(run, "trie int, key long, leader long")


def _halves_swapped(bits: str) -> Column:
    return F.shiftleft(bits, BITS // 2).bitwiseOR(F.shiftrightunsigned(bits, BITS // 2))


def _pairs_of_children(pairs: DataFrame, nodes: DataFrame, depth: int) -> DataFrame:
    """Pairs of the nodes at ``depth`` below pairs of their parents, without those that differ in too many bits."""
    above = nodes.withColumn("parent", F.shiftrightunsigned("node", STEP))
    a = above.select("trie", F.col("parent").alias("a"), F.col("node").alias("child_a"), F.col("n").alias("n_a"))
    b = above.select("trie", F.col("parent").alias("b"), F.col("node").alias("child_b"), F.col("n").alias("n_b"))
    in_half = F.when(F.col("trie") == 0, BUDGET // 2).otherwise((BUDGET - 1) // 2)
    differing = F.col("differing") + F.bit_count(F.col("child_a").bitwiseXOR(F.col("child_b")).bitwiseAND(F.lit((1 << STEP) - 1)))
    met = pairs.select("trie", "a", "b", "differing").join(a, ["trie", "a"]).join(b, ["trie", "b"])
    within = (F.col("child_a") <= F.col("child_b")) & (differing <= (in_half if depth <= BITS // 2 else F.lit(BUDGET)))
    return met.where(within).select("trie", F.col("child_a").alias("a"), F.col("child_b").alias("b"), "n_a", "n_b", differing.alias("differing"))


def link_fingerprints(distinct: DataFrame, folder: str) -> DataFrame:
    """Links (key, leader) that connect all fingerprints within the budget; ``distinct`` has each once, as ``bits``."""
    spark = distinct.sparkSession
    both = distinct.select(F.lit(0).alias("trie"), "bits").union(distinct.select(F.lit(1), _halves_swapped("bits")))
    both.write.parquet(f"{folder}/tries")
    tries = spark.read.parquet(f"{folder}/tries")
    open_, compared = None, []
    for depth in range(0, BITS + 1, STEP):
        placed = tries.select("trie", "bits", (F.shiftrightunsigned("bits", BITS - depth) if depth else F.lit(0).cast("long")).alias("node"))
        nodes = placed.groupBy("trie", "node").agg(F.count("*").alias("n"))
        if depth:
            pairs = _pairs_of_children(open_, nodes, depth)
        else:
            pairs = nodes.select("trie", F.col("node").alias("a"), F.col("node").alias("b"), F.col("n").alias("n_a"), F.col("n").alias("n_b"), F.lit(0).alias("differing"))
        pairs.withColumn("small", F.greatest("n_a", "n_b") <= LEAF).write.partitionBy("small").parquet(f"{folder}/pairs{depth}")
        pairs = spark.read.schema("trie int, a long, b long, n_a long, n_b long, differing int, small boolean").parquet(f"{folder}/pairs{depth}")
        small = pairs.where("small")
        if not small.isEmpty():
            used = small.select("trie", F.col("a").alias("node")).union(small.select("trie", "b")).distinct()
            leaves = placed.join(used, ["trie", "node"], "leftsemi").groupBy("trie", "node").agg(F.collect_list("bits").alias("inside"))
            left = leaves.select("trie", F.col("node").alias("a"), F.col("inside").alias("left"))
            right = leaves.select("trie", F.col("node").alias("b"), F.col("inside").alias("right"))
            _compare_leaves(small.join(left, ["trie", "a"]).join(right, ["trie", "b"])).write.parquet(f"{folder}/links{depth}")
            compared.append(f"{folder}/links{depth}")
        open_ = pairs.where("not small")
        if open_.isEmpty():
            break
    if not compared:
        return spark.createDataFrame([], "key long, leader long")
    links = spark.read.parquet(*compared)
    swapped = links.where("trie = 1").select(_halves_swapped("key").alias("key"), _halves_swapped("leader").alias("leader"))
    return links.where("trie = 0").select("key", "leader").union(swapped).distinct()


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` and ``component_id``, the smallest doc_id that links lead to.

    Null and empty texts have the fingerprint 0, which is linked like any other. Repeated rows stay. An empty table gives an
    empty result. Columns other than ``doc_id`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "fingerprints")
    add_fingerprints(docs).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    groups = components(link_fingerprints(distinct.select("bits"), folder), folder).withColumnRenamed("key", "bits")
    placed = distinct.join(groups, "bits", "left").withColumn("group", F.coalesce("group", "bits"))
    least = placed.groupBy("group").agg(F.min("first").alias("component_id"))
    placed.join(least, "group").select("bits", "component_id", "n").write.parquet(f"{folder}/found")
    return look_up(rows, spark.read.parquet(f"{folder}/found"), "bits").select("doc_id", "bits", "component_id")
