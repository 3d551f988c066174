"""Group spelling variants: words that differ by one inserted, deleted or replaced letter, around the most frequent of them.

Such words have nearly the same letters. Taken as a binary vector (first a, second a, first b and so on), the letters of two near
words differ in one place if their lengths differ, else in two. The alphabet is cut into parts. Whatever the change touches lies
in at most one or two parts, so near words agree in all others: each word gets one signature for every choice of parts left out,
and words that share a signature are compared letter by letter.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import run_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 7
LEAST_COUNT = 2
#: A word is a variant of a near one that is so many times as frequent.
TIMES = 10
PARTS = 7
#: Different words counted by one task before it passes its counts on.
COUNTED_AT_ONCE = 500_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for the words of all texts, with A-Z lowered; shorter and rarer ones are left out."""
    find = re.compile(LETTERS[:-1] + f"{{{SHORTEST},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(find((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts = Counter()
        yield counted()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def signatures(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """For each choice of parts the signatures of all words, with their role: 0 to find words of equal length, 1 and 2 to find
    longer and shorter ones."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    lengths = np.array([len(word) for word in words])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    values = (letters.astype(np.uint64) + np.uint64(1)) * ODD
    values = (values ^ (values >> np.uint64(31))) * ODD
    sums = [np.add.reduceat(np.where(letters % PARTS == part, values, np.uint64(0)), starts) for part in range(PARTS)]
    total = np.sum(sums, axis=0, dtype=np.uint64)

    def signed(rest: np.ndarray, shorter: np.ndarray, choice: int) -> np.ndarray:
        mixed = (rest + (shorter * 1000 + choice).astype(np.uint64)) * ODD
        return ((mixed ^ (mixed >> np.uint64(29))) * ODD).view(np.int64)

    for choice, (i, j) in enumerate(itertools.combinations(range(PARTS), 2)):
        yield 0, signed(total - sums[i] - sums[j], lengths, choice)
    for part in range(PARTS):
        yield 1, signed(total - sums[part], lengths, 100 + part)
        yield 2, signed(total - sums[part], lengths - 1, 100 + part)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) with the count of ``near`` as ``near_n``, in both directions; ``words`` has word and n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for role, signature in signatures(batch.column("word").to_pylist()):
                    roles = pa.array(np.full(batch.num_rows, role, np.int8))
                    yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), roles, pa.array(signature)], ["word", "n", "role", "signature"])

    signed = words.select("word", "n").mapInArrow(run, "word string, n long, role byte, signature long")
    a, b = signed.alias("a"), signed.alias("b")  # alike, so that Spark shuffles them once
    roles = F.col("a.role") * 3 + F.col("b.role")
    met = (roles == 0) & (F.col("a.word") < F.col("b.word")) | (roles == 5)
    near = a.join(b, (F.col("a.signature") == F.col("b.signature")) & met & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = near.select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def group_variants(docs: DataFrame) -> DataFrame:
    """One row per word of the texts: ``word``, ``form`` (the near word it is a variant of, or null), ``root`` (where forms lead
    in the end), ``n`` occurrences, ``n_near`` near words and ``form_n``.

    Null and empty texts have no words; an empty table gives an empty result. Of equally frequent near words the first counts.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "spelling")
    count_words(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    found = words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= TIMES * F.col("n"), -F.col("best.less")))
    found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n").write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots, round_ = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:  # each round doubles the steps taken; forms grow at least tenfold with each step
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots.join(further, "root", "left").write.parquet(f"{folder}/roots{round_}")
        moved = spark.read.parquet(f"{folder}/roots{round_}")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            break
        round_ += 1
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
