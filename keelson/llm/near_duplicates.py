"""Group documents whose five-word shingles, weighted by TF-IDF, have a weighted Jaccard similarity of 0.8 or more.

Improved consistent weighted sampling draws from each text a shingle and a level of its weight, such that two texts draw
the same with a probability equal to their weighted similarity. Several draws make a band. Texts that agree in a band are
compared in full with the band's smallest text, which joins most of each large group.

Similar texts can still be in different groups then, where neither is like the smallest text. So all texts of bands that hold
several groups get more and longer bands, in which texts that are only half alike rarely meet. Each of these bands has a leader
of its own, chosen by a hash, and texts of other groups are compared with it. That is repeated with two
other leaders, which sees what the first ones have joined. In bands, long or not, that hold several groups even then, each text is
compared with all texts of the other groups. So no similar texts that share a band stay apart. Groups are the connected
components of similar pairs.

Copies and near copies are joined by leaders, with one comparison for each text, so only what leaders leave apart is compared in
pairs. Large bands are dealt out in blocks for that, which bounds the texts that a task holds.

Shingles are counted in a fixed number of hashed buckets, so what every task needs of document frequencies is 2 MB for a
corpus of any size. Texts are told apart by a 64-bit hash.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import components, look_up
from keelson.llm.decontamination import normal_words
from keelson.llm.token_ids import slices
from keelson.session import run_folder

WORDS = 5
SIMILAR = 0.8
#: At a similarity of 0.8, draws of 3 agree in at least one of 9 bands with a probability of 0.998.
BANDS, DRAWS = 9, 3
#: Draws of 10 agree in at least one of 40 bands with a probability of 0.99; texts half alike meet in one band of 1,000.
LONG_BANDS, LONG_DRAWS = 40, 10
#: Leaders of each long band, one after the other, before the texts they leave apart are compared in pairs.
LEADERS = 3
#: A task compares two blocks of about so many texts in pairs.
PAIRED = 200
#: So many texts are compared with the same one in one task.
MEMBERS = 500
BUCKETS = 1 << 18
BLOCK = 1 << 12
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts in order of text and hash: number of the text, 44-bit hash, occurrences.

    A text of fewer words, but some, is one shingle. Words are compared without case and ASCII punctuation.
    """
    words = [normal_words(text or "") for text in texts]
    counts = np.array([len(x) for x in words])
    data = np.frombuffer(b" ".join(word for x in words for word in x) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    per_text = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(texts)), per_text)
    first = np.arange(len(text)) + np.repeat(np.r_[0, np.cumsum(counts)[:-1]] - np.r_[0, np.cumsum(per_text)[:-1]], per_text)
    last = first + np.minimum(counts, WORDS)[text] - 1
    hashes = (sums[ends[last]] - sums[starts[first]]) * inverse[starts[first]]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * ODD >> np.uint64(20)
    keys, times = np.unique(text.astype(np.uint64) << np.uint64(44) | hashes, return_counts=True)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), times


@functools.lru_cache(maxsize=1)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = (int(ODD), pow(int(ODD), -1, 1 << 64))
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, step, np.uint64)]) for step in steps)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_to(1 << max(22, size.bit_length()))


def _text_slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """At most 2**20 texts at a time, as ``shingles`` numbers them in 20 bits."""
    for first, last in slices(texts, 1_000_000):
        yield from ((at, min(last, at + (1 << 20))) for at in range(first, last, 1 << 20))


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """For each bucket of shingles, in how many texts it occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            values = batch.column("text").to_pylist()
            for first, last in _text_slices(values):
                text, hashes, _ = shingles(values[first:last])
                once = np.unique(text * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
                total += np.bincount(once % BUCKETS, minlength=BUCKETS)
        blocks = total.reshape(-1, BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), np.int64) for counts in table.column("counts"))
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    found = np.zeros((BUCKETS // BLOCK, BLOCK), np.int64)
    counted = texts.select("text").mapInArrow(count, "block long, counts binary")
    for row in counted.groupBy("block").applyInArrow(add, "block long, counts binary").collect():  # at most 64 rows of 32 KB
        found[row["block"]] = np.frombuffer(bytes(row["counts"]), np.int64)
    return found.ravel()


def damped_idf(counts: np.ndarray, texts: int) -> np.ndarray:
    """Weights from 1 for what every text has to 1.5 for the rarest. With a wider range, the words by which many copies of
    one text differ would outweigh all that they share."""
    return 1 + np.log((texts + 1) / (counts + 1)) / (2 * np.log(texts + 2))


def weigh(hashes: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return times * idf[(hashes % np.uint64(BUCKETS)).astype(np.int64)]


@functools.lru_cache(maxsize=1)
def _random_numbers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per slot of a shingle's hash: r and the logarithm of c, r and c from Gamma(2, 1), and beta from 0 to 1."""
    random = np.random.default_rng(20)
    return random.gamma(2, 1, 1 << 16), np.log(random.gamma(2, 1, 1 << 16)), random.random(1 << 16)


def draw(starts: np.ndarray, hashes: np.ndarray, log_weights: np.ndarray, seed: int) -> np.ndarray:
    """One consistent weighted sample of each text that has shingles: its shingle and level as one number.

    ``starts`` tells where the shingles of each text begin. Shingles of long texts often share a slot, hence the same random
    numbers. The sample names the shingle, not the slot, so that such texts do not agree by chance; of equal ranks, the one with
    the smallest number counts.
    """
    r, log_c, beta = _random_numbers()
    mixed = (hashes + np.uint64(seed + 1)) * ODD
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    slot = (mixed >> np.uint64(48)).astype(np.int64)
    step, shift = r[slot], beta[slot]
    level = np.floor(log_weights / step + shift)
    rank = log_c[slot] - step * (level - shift + 1)
    least = np.minimum.reduceat(rank, starts)
    at = np.flatnonzero(rank == np.repeat(least, np.diff(np.r_[starts, len(rank)])))
    if len(at) > len(starts):
        text = np.searchsorted(starts, at, "right")
        order = np.lexsort((mixed[at], text))
        at = at[order][np.flatnonzero(np.diff(text[order], prepend=0))]
    return mixed[at].view(np.int64) + level[at].astype(np.int64)


def _bands(texts: DataFrame, idf: Broadcast, seed: int = 0, bands: int = BANDS, draws: int = DRAWS) -> DataFrame:
    """For each text with shingles its bands, by ``number``; another ``seed`` draws anew."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, keys = batch.column("text").to_pylist(), batch.column("key").to_numpy()
            for first, last in _text_slices(values):
                text, hashes, times = shingles(values[first:last])
                if not len(text):
                    continue
                starts = np.flatnonzero(np.diff(text, prepend=-1))
                log_weights, owner = np.log(weigh(hashes, times, idf.value)), keys[first:last][text[starts]]
                for band in range(bands):
                    code = np.full(len(owner), band, np.uint64)
                    for i in range(draws):
                        code = (code ^ draw(starts, hashes, log_weights, seed + band * draws + i).view(np.uint64)) * ODD
                        code ^= code >> np.uint64(31)
                    number = pa.array(np.full(len(owner), band, np.int8))
                    yield pa.RecordBatch.from_arrays([pa.array(owner), number, pa.array(code.view(np.int64))], ["key", "number", "band"])

    return texts.mapInArrow(run, "key long, number byte, band long").distinct()


def _overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of sorted hashes with weights: the sum of smaller weights over that of larger ones."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][i], b[1][j]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common)) if len(i) else 0.0


def _weighed(texts: list[str | None], idf: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted hashes and the weights of each text's shingles."""
    text, hashes, times = shingles(texts)
    weights, starts = weigh(hashes, times, idf), np.searchsorted(text, np.arange(len(texts) + 1))
    return ((hashes[first:last], weights[first:last]) for first, last in zip(starts[:-1], starts[1:]))


def similarity(a: str, b: str, idf: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts; 0 if both are empty."""
    return _overlap(*_weighed([a, b], idf))


def _similar_pairs(pairs: DataFrame, texts: DataFrame, idf: Broadcast) -> DataFrame:
    """Of pairs (key, leader, n), those that are similar; ``n`` is about how many are compared with the leader.

    A leader's text comes first and is followed by those to compare with it, so it is sent once for up to ``MEMBERS`` of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            values = batch.column("text").to_pylist()
            leads = np.equal(batch.column("key").to_numpy(), batch.column("leader").to_numpy())
            alike = np.zeros(len(values), bool)
            for start, end in _text_slices(values):
                for at, weighed in enumerate(_weighed(values[start:end], idf.value), start):
                    if leads[at]:
                        first = tuple(x.copy() for x in weighed)
                    else:
                        alike[at] = _overlap(first, weighed) >= SIMILAR
            yield batch.select(["key", "leader"]).filter(pa.array(alike))

    placed = pairs.select("key", "leader", F.pmod("key", F.ceil(F.col("n") / MEMBERS)).alias("part"))
    leaders = placed.select("leader", "part").distinct().join(texts.select(F.col("key").alias("leader"), "text"), "leader")
    both = placed.join(texts, "key").select("leader", "part", "key", "text").union(leaders.select("leader", "part", "leader", "text"))
    dealt = both.repartition("leader", "part").sortWithinPartitions("leader", "part", F.col("key") != F.col("leader"))
    return dealt.select("key", "leader", "text").mapInArrow(run, "key long, leader long")


def _links_between(groups: list[int], weighed: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int]]:
    """Pairs of ``groups`` that similar texts connect, from each text's group and weighed shingles. Groups that other pairs
    connect already are left out."""
    own = np.array(groups)
    whole = own.copy()
    if len(own) < 2 or (own == own[0]).all():
        return []
    numbers = np.unique(np.concatenate([hashes for hashes, _ in weighed]), return_inverse=True)[1]
    weights = np.concatenate([x for _, x in weighed])
    starts = np.cumsum([0] + [len(x) for _, x in weighed])
    totals, first, links = np.add.reduceat(weights, starts[:-1]), np.zeros(numbers.max() + 1), []
    for i in range(len(own) - 1):
        if (whole[i + 1:] == whole[i]).all():
            continue
        mine, rest = slice(starts[i], starts[i + 1]), starts[i + 1]
        first[numbers[mine]] = weights[mine]
        common = np.add.reduceat(np.minimum(first[numbers[rest:]], weights[rest:]), starts[i + 1:-1] - rest)
        first[numbers[mine]] = 0
        for j in i + 1 + np.flatnonzero(common / (totals[i] + totals[i + 1:] - common) >= SIMILAR):
            if whole[i] != whole[j]:
                links.append((int(own[i]), int(own[j])))
                whole[whole == whole[j]] = whole[i]
    return links


def _links_left(grouped: DataFrame, texts: DataFrame, idf: Broadcast) -> DataFrame:
    """(key, leader) for groups that similar texts of the same band connect. ``grouped`` has (band, key, group)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            links = _links_between(groups, members)
            return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["key", "leader"])

        block, groups, members = None, [], []
        for batch in batches:
            values, group = batch.column("text").to_pylist(), batch.column("group").to_pylist()
            blocks = list(zip(*(batch.column(name).to_pylist() for name in ("band", "low", "high"))))
            for start, end in _text_slices(values):
                for at, weighed in enumerate(_weighed(values[start:end], idf.value), start):
                    if blocks[at] != block:
                        yield found()
                        block, groups, members = blocks[at], [], []
                    groups.append(group[at])
                    members.append(tuple(x.copy() for x in weighed))
        yield found()

    several = grouped.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.ceil(F.count("*") / PAIRED).alias("parts"))
    placed = grouped.join(several.where("least != most").select("band", "parts"), "band").withColumn("part", F.pmod(F.xxhash64("key", "band"), "parts"))
    blocks = placed.join(texts, "key").select("group", "text", "band", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    blocks = blocks.select("group", "text", "band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    dealt = blocks.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return dealt.select("band", "low", "high", "group", "text").mapInArrow(run, "key long, leader long").distinct()


def _joined(groups: DataFrame, links: DataFrame, folder: str) -> DataFrame:
    """(key, group) with one group for all groups that links (key, leader) between groups connect."""
    joined = components(links, folder).select(F.col("key").alias("group"), F.col("group").alias("whole"))
    return groups.join(joined, "group", "left").select("key", F.coalesce("whole", "group").alias("group"))


def _join_groups(groups: DataFrame, members: DataFrame, texts: DataFrame, idf: Broadcast, folder: str) -> DataFrame:
    """``groups``, joined where a text of one is similar to a text of another. ``members`` has (band, key, leader)."""
    spark = groups.sparkSession
    group = F.coalesce("group", "key").alias("group")
    placed = members.select("band", "key").union(members.select("band", F.col("leader").alias("key")).distinct()).join(groups, "key", "left").select("band", "key", group)
    mixed = placed.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most").select("band")
    placed.join(mixed, "band", "leftsemi").write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")
    mixed.select("key", "group").distinct().write.parquet(f"{folder}/open0")
    open_ = spark.read.parquet(f"{folder}/open0")
    _bands(texts.join(open_, "key", "leftsemi"), idf, BANDS * DRAWS, LONG_BANDS, LONG_DRAWS).select("key", "band").write.parquet(f"{folder}/long")
    bands = spark.read.parquet(f"{folder}/long")
    for round_ in range(LEADERS):
        grouped = bands.join(open_, "key")
        leader = F.struct(F.col("key").alias("leader"), F.col("group").alias("other"))
        leaders = grouped.groupBy("band").agg(F.min_by(leader, F.xxhash64("key", "band", F.lit(round_))).alias("first"),
                                              F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("n"))
        leaders = leaders.where("least != most").select("band", "n", "first.*")
        pairs = grouped.join(leaders, "band").where("group != other").groupBy("key", "leader").agg(F.max("n").alias("n"))
        _similar_pairs(pairs, texts, idf).write.parquet(f"{folder}/between{round_}")
        found = spark.read.parquet(f"{folder}/between{round_}")
        between = found.join(open_, "key").join(open_.select(F.col("key").alias("leader"), F.col("group").alias("other")), "leader")
        between.select(F.col("group").alias("key"), F.col("other").alias("leader")).distinct().write.parquet(f"{folder}/joined{round_}")
        _joined(open_, spark.read.parquet(f"{folder}/joined{round_}"), f"{folder}/whole{round_}").write.parquet(f"{folder}/open{round_ + 1}")
        open_ = spark.read.parquet(f"{folder}/open{round_ + 1}")
    _links_left(bands.union(mixed.select("key", "band")).join(open_, "key"), texts, idf).write.parquet(f"{folder}/left")
    _joined(open_, spark.read.parquet(f"{folder}/left"), f"{folder}/whole{LEADERS}").write.parquet(f"{folder}/open{LEADERS + 1}")
    open_ = spark.read.parquet(f"{folder}/open{LEADERS + 1}")
    whole = open_.select("key", F.col("group").alias("whole")).join(spark.read.parquet(f"{folder}/open0"), "key")
    renamed = whole.select("group", "whole").distinct()
    every = groups.union(whole.select("key", "group")).distinct()  # texts without a group until now are their own
    return every.join(renamed, "group", "left").select("key", F.coalesce("whole", "group").alias("group"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"_key": F.xxhash64(text), "_row": F.xxhash64("doc_id", text)})


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``row`` (a hash of id and text) and ``group`` (the same in a group).

    Equal texts are always in one group. Null texts count as empty; texts without words are similar to equal ones only.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    _keyed(docs).select("doc_id", F.col("_row").alias("row"), F.col("_key").alias("key")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    texts = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text").where("text is not null")
    counts = document_frequencies(texts)
    idf = spark.sparkContext.broadcast(damped_idf(counts, texts.count()))
    _bands(texts, idf).write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    leaders = bands.groupBy("band").agg(F.min("key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    bands.join(leaders, "band").where("key != leader").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    if members.isEmpty():
        return rows.withColumnRenamed("key", "group")
    needed = members.select("key").union(members.select("leader")).distinct()
    texts.dropDuplicates(["key"]).join(needed, "key", "leftsemi").write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    _similar_pairs(members.groupBy("key", "leader").agg(F.max("n").alias("n")), texts, idf).write.parquet(f"{folder}/links")
    groups = components(spark.read.parquet(f"{folder}/links"), folder)
    groups = _join_groups(groups, members, texts, idf, folder)
    found = rows.groupBy("key").agg(F.count("*").alias("n")).join(groups, "key", "left").select("key", "n", F.coalesce("group", "key").alias("group"))
    found.write.parquet(f"{folder}/found")
    look_up(rows, spark.read.parquet(f"{folder}/found"), "key").select("doc_id", "row", "group").write.parquet(f"{folder}/placed")
    return spark.read.parquet(f"{folder}/placed")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, with all its columns."""
    groups = group_near_duplicates(docs)
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("n"))
    chosen = first.select(F.col("first.row").alias("_row"))
    return _keyed(docs).join(chosen, "_row", "leftsemi").dropDuplicates(["_row"]).drop("_key", "_row")
