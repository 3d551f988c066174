"""Remove every byte that lies in a long string which also starts elsewhere in the corpus.

Sorting all suffixes of a corpus would cost many times its size. Each string of ``length`` bytes is therefore tied to an
anchor in it that depends on its content alone: the ``GRAM`` bytes with the smallest hash. Neighbouring strings share an
anchor, so together they form one context, a text of under two lengths with the anchor in it. Equal strings have equal
anchors. Contexts that occur twice as a whole are repeated throughout. Of the rest, only contexts whose anchor occurs in
other contexts can hold repeated strings; these are sorted as suffixes from the anchor on:

1. Every task sorts its contexts and front-codes them: each is stored as the length of the prefix that it shares with the
   one before, and what follows.
2. Contexts of the same anchors are exchanged and merged by a loser tree that remembers shared prefixes and compares
   characters only beyond them. It returns the sorted contexts with their common prefix lengths.
3. Two strings at the same distance from their anchors are equal if they agree to the right of it, which the common
   prefixes tell, and to the left of it, which those of the reversed left parts tell.
"""

from __future__ import annotations

import functools
import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.lcp_merge import common_prefix, front_code, front_decode, merge_runs
from keelson.llm.text_map import add_text_columns
from keelson.session import run_folder

GRAM = 64
#: Bytes that are hashed at a time; longer texts are read in overlapping pieces.
PIECE = 1 << 20
#: Contexts of one anchor that are merged in one task; for anchors with more, strings are counted one by one.
MERGED_CONTEXTS = 20_000

ANCHORS = "doc long, check int, anchor long, context long, first int, last int, at int"
WINDOWS = "doc long, check int, first int, last int"
RUN = "bucket int, shared array<int>, rest binary, ends array<int>, n_right array<int>, copies array<int>, doc array<long>, check array<int>, at array<int>"


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    steps = (np.r_[np.uint64(1), np.full(2 * PIECE, step, np.uint64)] for step in (base, pow(base, -1, 1 << 64)))
    return tuple(map(np.multiply.accumulate, steps))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def find_anchors(data: bytes, ends: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The contexts of texts that stand one after the other in ``data``; ``ends`` has the end of each.

    ``first`` and ``last`` are the starts of a context's outermost strings and ``at`` is its anchor, as positions in data.
    """
    powers, inverse = _powers()
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * powers[:n], out=sums[1:])
    grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:n - GRAM + 1])
    width = length - GRAM + 1
    place = np.uint64(0x3FFFFF)  # 22 bits for the position, which makes the leftmost of equal grams the smallest
    ranked = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max)
    ranked[:len(grams)] = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = n - length + 1
    at = (np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & place).astype(np.int64)
    text = np.searchsorted(ends, np.arange(starts), side="right")
    inside = np.arange(starts) + length <= ends[text]
    new = np.r_[True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], starts] - 1
    first, last = first[inside[first]], last[inside[first]]
    at = at[first]
    whole = (sums[last + length] - sums[first]) * inverse[first]
    shape = ((last - first) << 20 | (at - first)).astype(np.uint64)
    return {"anchor": grams[at].view(np.int64), "context": _mixed(whole ^ _mixed(shape)).view(np.int64),
            "first": first, "last": last, "at": at, "text": text[first]}


def _pieces(texts: list[str | None], length: int) -> Iterator[tuple[list[int], list[int], bytes, np.ndarray]]:
    """Texts of ``length`` bytes or more, put together up to about PIECE bytes: rows, their offsets, data and ends."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = (text or "").encode()
        for start in range(0, len(data) - length + 1, PIECE - length + 1):
            part = data[start:start + PIECE]
            if size + len(part) > 2 * PIECE:
                yield rows, offsets, b"".join(parts), np.cumsum([len(x) for x in parts])
                rows, offsets, parts, size = [], [], [], 0
            rows.append(row)
            offsets.append(start)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, offsets, b"".join(parts), np.cumsum([len(x) for x in parts])


def _anchors(keyed: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, check = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc", "check"))
            for rows, offsets, data, ends in _pieces(batch.column("text").to_pylist(), length):
                found = find_anchors(data, ends, length)
                text = found.pop("text")
                row, shift = np.array(rows)[text], (np.array(offsets) - np.r_[0, ends[:-1]])[text]
                places = [(found[name] + shift).astype(np.int32) for name in ("first", "last", "at")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (doc[row], check[row], found["anchor"], found["context"], *places)],
                    ["doc", "check", "anchor", "context", "first", "last", "at"])

    return keyed.mapInArrow(run, ANCHORS)


def _sorted_runs(open_contexts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Each task's contexts, sorted and front-coded, in a run for each bucket of anchors."""
    def coded(held: dict) -> Iterator[pa.RecordBatch]:
        for bucket, contexts in held.items():
            contexts.sort()
            shared, rest, ends = front_code([context[0] for context in contexts])
            _, right, copies, doc, check, at = zip(*contexts)
            row = {"bucket": bucket, "shared": shared, "rest": rest, "ends": ends, "n_right": right, "copies": copies, "doc": doc, "check": check, "at": at}
            types = {"bucket": pa.int32(), "rest": pa.binary(), "doc": pa.list_(pa.int64())}
            yield pa.RecordBatch.from_arrays([pa.array([value], types.get(name, pa.list_(pa.int32()))) for name, value in row.items()], list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                for x in row["contexts"]:
                    right, left = data[x["at"]:x["last"] + length], data[x["first"]:x["at"]][::-1]
                    held[x["anchor"] % buckets].append((right + left, len(right), min(x["copies"], 2), row["doc"], row["check"], x["at"]))
                    size += len(right) + len(left) + 200
            if size > 100_000_000:
                yield from coded(held)
                held, size = defaultdict(list), 0
        yield from coded(held)

    return open_contexts.mapInArrow(run, RUN)


def repeated_strings(contexts: list[bytes], shared: np.ndarray, n_right: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """For sorted contexts and their common prefixes: whether the string that starts ``o`` bytes before the anchor is
    repeated, as a matrix of contexts by ``o``."""
    n = len(contexts)
    left = [context[right:] for context, right in zip(contexts, n_right.tolist())]
    order = sorted(range(n), key=left.__getitem__)
    left_shared = np.array([0, *(common_prefix(left[a], left[b], 0) for a, b in zip(order, order[1:]))])
    n_left = np.array([len(x) for x in left])
    found = np.zeros((n, length - GRAM + 1), bool)
    left_class = np.empty(n, np.int64)
    for o in range(length - GRAM + 1):
        has = np.flatnonzero((length - n_right <= o) & (o <= n_left))
        if len(has):
            left_class[order] = np.cumsum(left_shared < o)
            same = np.cumsum(shared < length - o)[has] * (n + 1) + left_class[has]
            _, group = np.unique(same, return_inverse=True)
            found[has, o] = np.bincount(group, copies[has])[group] > 1
    return found


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """The repeated strings of contexts that occur once, as ranges of their starts."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        contexts, shared, source = merge_runs([front_decode(row["shared"], row["rest"], row["ends"]) for row in rows])
        columns = {}
        for name in ("n_right", "copies", "doc", "check", "at"):
            values = [row[name] for row in rows]
            columns[name] = np.array([values[r][i] for r, i in source])
        found = repeated_strings(contexts, np.array(shared), columns["n_right"], columns["copies"], length)
        found[columns["copies"] > 1] = False  # known to be repeated as a whole
        steps = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (context, low), (_, high) = np.nonzero(steps == 1), np.nonzero(steps == -1)
        at = columns["at"][context]
        return pa.table({"doc": pa.array(columns["doc"][context], pa.int64()), "check": pa.array(columns["check"][context], pa.int32()),
                         "first": pa.array(at - high + 1, pa.int32()), "last": pa.array(at - low, pa.int32())})

    return runs.groupBy("bucket").applyInArrow(run, WINDOWS)


def _counted(open_contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many contexts: every string is counted by its digest, with partial sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                for x in row["contexts"]:
                    starts = range(x["first"], x["last"] + 1)
                    digests = [hashlib.blake2b(data[p:p + length], digest_size=16).digest() for p in starts]
                    n = len(starts)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["doc"]] * n, pa.int64()), pa.array([row["check"]] * n, pa.int32()), pa.array(starts, pa.int32()),
                        pa.array([min(x["copies"], 2)] * n, pa.int32()), pa.array(digests, pa.binary())], ["doc", "check", "first", "copies", "digest"])

    strings = open_contexts.mapInArrow(run, "doc long, check int, first int, copies int, digest binary")
    repeated = strings.groupBy("digest").agg(F.sum("copies").alias("n")).where("n > 1").select("digest")
    return strings.where("copies = 1").join(repeated, "digest").select("doc", "check", "first", F.col("first").alias("last"))


def remove_repeated_text(docs: DataFrame, length: int = 400, merged_contexts: int = MERGED_CONTEXTS) -> DataFrame:
    """Add ``kept`` (binary: the UTF-8 bytes that stay) and ``removed`` (array of start and end, in bytes).

    A byte goes if a string of ``length`` bytes over it also starts at any other place, in the same document or another;
    so all copies go, not all but one. Null texts count as empty; texts under ``length`` bytes stay whole. Repeated rows are
    copies of each other. Other columns pass through; those named ``kept`` and ``removed`` are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-text")
    keys = {"doc": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), "check": F.hash("text")}
    keyed = docs.where(F.octet_length("text") >= length).select(*(key.alias(name) for name, key in keys.items()), "text")
    _anchors(keyed, length).write.option("compression", "zstd").parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    contexts = anchors.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "check", "first", "last", "at")).alias("one"))
    by_anchor = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"), F.min("copies").alias("least"), F.max("copies").alias("most"))
    shared = by_anchor.where("contexts > 1 or most > 1")
    contexts.join(shared, "anchor").write.parquet(f"{folder}/contexts")
    contexts = spark.read.parquet(f"{folder}/contexts")
    whole = anchors.join(contexts.where("copies > 1").select("anchor", "context"), ["anchor", "context"]).select("doc", "check", "first", "last")

    unsettled = contexts.where("contexts > 1 and least = 1").select("one.*", "anchor", "copies", (F.col("contexts") > merged_contexts).alias("many"))
    by_text = unsettled.groupBy("doc", "check", "many").agg(F.collect_list(F.struct("anchor", "copies", "first", "last", "at")).alias("contexts"))
    # rows that are repeated as a whole have the same keys and text: one of them is enough here
    by_text.join(keyed, ["doc", "check"]).dropDuplicates(["doc", "check", "many"]).write.option("compression", "zstd").parquet(f"{folder}/unsettled")
    unsettled = spark.read.parquet(f"{folder}/unsettled")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = _merged(_sorted_runs(unsettled.where("not many"), length, buckets), length)
    found = whole.union(merged).union(_counted(unsettled.where("many"), length))
    by_doc = found.groupBy("doc", "check").agg(F.collect_list(F.struct("first", "last")).alias("_windows"))
    by_doc = by_doc.withColumnsRenamed({"doc": "_doc", "check": "_check"})

    rows = docs.drop("kept", "removed").withColumns({f"_{name}": key for name, key in keys.items()})
    return _cut(rows.join(by_doc, ["_doc", "_check"], "left").drop("_doc", "_check"), length)


def _cut(rows: DataFrame, length: int) -> DataFrame:
    def cut(text: str, row: dict) -> tuple:
        removed: list[list[int]] = []
        for first, last in sorted((x["first"], x["last"]) for x in row["_windows"] or ()):
            if removed and first <= removed[-1][1]:
                removed[-1][1] = max(last + length, removed[-1][1])
            else:
                removed.append([first, last + length])
        data, kept, at = text.encode(), [], 0
        for start, end in removed:
            kept.append(data[at:start])
            at = end
        return b"".join(kept) + data[at:], [{"start": start, "end": end} for start, end in removed]

    return add_text_columns(rows, "kept binary, removed array<struct<start:long,end:long>>", cut, earlier="_windows")
