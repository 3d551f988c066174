"""Probability of texts under a subword model that counts every way to cut a word into pieces.

The pieces come from an existing vocabulary; their probabilities are learned here, from how the training words that occur
once are cut. A word's probability is the sum over all its segmentations, by a forward recursion in logarithms; words that
occur more often are pieces of their own. Any character can also be spelled in bytes, so no text is impossible. All words together
have a probability of 1, and a text's probability is that of its words and end.

Next to it stands a plain word model as a base line. Both need the counts of every word of the corpus, far too many to send
to every task: the most frequent words are sent, and all others are looked up by a join. How many are sent changes no result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.token_ids import slices
from keelson.session import run_folder

#: Most frequent words that every task gets (about 50 MB in each Python worker).
SENT_WORDS = 200_000
#: Word scores that a worker remembers.
HELD_WORDS = 500_000
#: Characters of a word above which it is spelled by itself.
LONG_WORD = 60
ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = "▁"


class SubwordModel:
    """Log probabilities of words. ``counts`` has the occurrences of ``pieces`` in ``spelled`` words; ``frequent`` has the
    occurrences of whole words among ``tokens``, which also count ends of texts. Whole words that are not in ``frequent`` are
    only spelled here; the caller adds their own share."""

    def __init__(self, pieces: list[str], counts: np.ndarray, spelled: int, frequent: dict[bytes, int], tokens: int, texts: int):
        first = np.array([piece.startswith(SPACE) for piece in pieces])
        opening = math.log(counts[first].sum() + 0.5 * first.sum() + 0.5)
        following = math.log(counts[~first].sum() + spelled + 0.5 * (~first).sum() + 0.5)
        logs = np.log(counts + 0.5) - np.where(first, opening, following)
        self.stop = math.log(spelled + 0.5) - following
        self.tokens = math.log(tokens + 1)
        self.spelling = math.log(spelled + 0.5) - self.tokens
        self.end = math.log(texts + 0.5) - self.tokens
        self.frequent = frequent
        self.bytes, self.pieces = [0.0] * 256, {}
        for piece, log in zip(pieces, logs.tolist()):
            if len(piece) == 6 and piece.startswith("<0x"):
                self.bytes[int(piece[3:5], 16)] = log
            elif piece not in ("<unk>", "<s>", "</s>"):
                self.pieces[piece] = log
        self.longest = max(map(len, self.pieces), default=1)
        self.by_size = [self._lookup(size) for size in range(1, self.longest + 1)]
        self.known: dict[bytes, float] = {}

    def _lookup(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of one size: which starts of a hash occur, the sorted hashes and their logs."""
        pieces = [piece for piece in self.pieces if len(piece) == size]
        characters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).reshape(-1, size)
        hashes = np.zeros(len(pieces), np.uint64)
        for column in characters.T:
            hashes = (hashes + column + np.uint64(1)) * ODD
        order, starts = np.argsort(hashes), np.zeros(1 << 16, bool)
        starts[hashes >> np.uint64(48)] = True
        return starts, hashes[order], np.array([self.pieces[piece] for piece in pieces])[order]

    def words(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word: as a frequent one, or spelled in pieces."""
        if len(self.known) > HELD_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            found = self.spell_all([SPACE + word.decode() for word in some]) + self.spelling + self.stop
            counts = np.array([self.frequent.get(word, 0) for word in some])
            whole = np.log(counts, out=np.full(len(some), -np.inf), where=counts > 0) - self.tokens
            self.known.update(zip(some, np.logaddexp(found, whole).tolist()))
        return np.array([self.known[word] for word in words])

    def spell(self, text: str) -> float:
        """Log of the summed probabilities of all ways to cut ``text`` into pieces."""
        reached = [0.0]
        for end in range(1, len(text) + 1):
            ways = [reached[-1] + sum([self.bytes[b] for b in text[end - 1].encode()])]
            for start in range(max(0, end - self.longest), end):
                if (piece := self.pieces.get(text[start:end])) is not None:
                    ways.append(reached[start] + piece)
            best = max(ways)
            reached.append(best + math.log(sum([math.exp(way - best) for way in ways])))
        return reached[-1]

    def spell_all(self, texts: list[str]) -> np.ndarray:
        """``spell`` for each of many texts, none of them empty: all words take a step at a time. The few long ones, which
        would need as many steps for themselves alone, are spelled one by one."""
        sizes = np.array([len(text) for text in texts])
        result = np.zeros(len(texts))
        for i in np.flatnonzero(sizes > LONG_WORD):
            result[i] = self.spell(texts[i])
        order = np.flatnonzero(sizes <= LONG_WORD)
        order = order[np.argsort(-sizes[order], kind="stable")]
        if not len(order):
            return result
        sizes, joined = sizes[order], "".join([texts[i] for i in order])
        starts = np.cumsum(sizes) - sizes
        ways = self._pieces_at(joined, np.repeat(starts + sizes, sizes) - np.arange(len(joined)))
        reached, left = [np.zeros(len(order))], len(order)
        for end in range(1, sizes[0] + 1):
            at = starts[:left] + end
            cuts = np.array([reached[end - size][:left] + ways[size - 1][at - size] for size in range(1, min(end, self.longest) + 1)])
            best = cuts.max(axis=0)
            reached.append(best + np.log(np.exp(cuts - best).sum(axis=0)))
            longer = int(np.searchsorted(-sizes, -end))
            result[order[longer:left]] = reached[end][longer:]
            left = longer
        return result

    def _pieces_at(self, text: str, rest: np.ndarray) -> np.ndarray:
        """By size and start, the log probability of the piece there; single characters can be spelled in bytes as well.
        ``rest`` has the number of characters from each start to the end of its word."""
        encoded = np.frombuffer(text.encode(), np.uint8)
        ways = np.full((self.longest, len(text)), -np.inf)
        ways[0] = np.add.reduceat(np.array(self.bytes)[encoded], np.flatnonzero(encoded & 0xC0 != 0x80))
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at, hashes = np.arange(len(text)), np.zeros(len(text), np.uint64)
        for size, (occurs, keys, logs) in enumerate(self.by_size, 1):
            fits = rest[at] >= size
            at = at[fits]
            hashes = (hashes[fits] + characters[at + size - 1] + np.uint64(1)) * ODD
            maybe = np.flatnonzero(occurs[hashes >> np.uint64(48)])
            if len(maybe):
                found = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
                same = keys[found] == hashes[maybe]
                there = at[maybe[same]]
                ways[size - 1, there] = np.logaddexp(ways[size - 1, there], logs[found[same]])
        return ways


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, with A-Z lowered, and for each the position of its text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owners = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")  # there are empty ones at white space that starts or ends a text
    return words.filter(real).cast(pa.binary()), owners.filter(real).to_numpy()


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n``: occurrences in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, last in slices(texts.to_pylist(), 30_000_000):
                found = lower_words(texts[first:last])[0].value_counts()
                yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@functools.lru_cache(maxsize=1)
def _processor(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def count_pieces(words: DataFrame, vocabulary: str) -> np.ndarray:
    """Occurrences of every piece of the vocabulary in counted words, each cut as the vocabulary's own rules do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _processor(vocabulary)
        total = np.zeros(pieces.get_piece_size(), np.int64)
        for batch in batches:
            counts = batch.column("n").to_numpy()
            for at in range(0, len(batch), 10_000):
                ids = pieces.encode([word.decode() for word in batch.column("word")[at:at + 10_000].to_pylist()], num_threads=1)
                flat = np.fromiter((i for one in ids for i in one), np.int64)
                np.add.at(total, flat, np.repeat(counts[at:at + 10_000], [len(one) for one in ids]))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["piece", "n"])

    counts = np.zeros(_processor(vocabulary).get_piece_size())
    for row in words.mapInArrow(run, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row a piece
        counts[row["piece"]] = row["n"]
    return counts


def frequent_words(words: DataFrame, most: int = SENT_WORDS) -> tuple[dict[bytes, int], int]:
    """The words that occur at least as often as a power of two, 2 or more, the least that leaves ``most`` words or fewer."""
    sizes = words.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, kept = 1 << 62, 0
    for power, count in sorted(sizes, reverse=True):
        if kept + count > most or not power:
            break
        least, kept = 1 << power, kept + count
    return {bytes(row["word"]): row["n"] for row in words.where(F.col("n") >= least).toLocalIterator()}, least


@functools.lru_cache(maxsize=1)
def _sent(shared: Broadcast) -> SubwordModel:
    return SubwordModel(*shared.value)


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str, sent_words: int = SENT_WORDS) -> DataFrame:
    """For every text ``doc_id``, ``held_out``, ``n_tokens`` (its words and its end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (word model) and ``score`` (subword model), both as log10 of the probability.

    The model learns from rows where ``held_out`` is false. Null texts count as empty: they have an end only. Repeated rows
    are scored each. With nothing to learn from, all words and all pieces are equally likely.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "subword-model")
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where("not held_out")
    count_words(training).write.option("compression", "zstd").parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    texts = training.count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    tokens, distinct = totals["n"] + texts, totals["distinct"] + (texts > 0)
    often, least = frequent_words(words, sent_words)
    processor = _processor(vocabulary)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    once = words.where("n = 1")
    counts, spelled = count_pieces(once, vocabulary), once.count()
    shared = spark.sparkContext.broadcast((pieces, counts, spelled, often, tokens, texts))
    end = math.log10(texts + 0.5)

    def score(texts_: pa.Array, model: SubwordModel) -> list[pa.Array]:
        found, owner = lower_words(texts_)
        found = found.dictionary_encode()
        distinct, which, n = found.dictionary.to_pylist(), found.indices.to_numpy(), len(texts_)
        counts = np.array([model.frequent.get(word, 0) for word in distinct], np.int64)
        known = counts[which] > 0
        logs = model.words(distinct)
        sums = np.bincount(owner[known], logs[which[known]], n)
        base = np.bincount(owner[known], np.log10(counts + 0.5)[which[known]], n)
        pairs, times = np.unique(owner[~known] * len(distinct) + which[~known], return_counts=True)
        text, word = np.divmod(pairs, max(len(distinct), 1))
        others = pa.StructArray.from_arrays([found.dictionary.take(pa.array(word)), pa.array(times, pa.int64()), pa.array(logs[word])], ["word", "times", "spelled"])
        return [pa.array(np.bincount(owner, minlength=n) + 1), pa.array(np.bincount(owner[known], minlength=n) + (texts > 0)), pa.array(base + end),
                pa.array((sums + model.end) / math.log(10)), pa.ListArray.from_arrays(np.searchsorted(text, np.arange(n + 1)).astype(np.int32), others)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _sent(shared)
        for batch in batches:
            for first, last in slices(batch.column("text").to_pylist()):
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), *score(part.column("text"), model)],
                                                 ["doc_id", "held_out", "n_tokens", "n_often", "often", "score", "others"])

    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_often long, often double, score double, "
              "others array<struct<word: binary, times: long, spelled: double>>")
    docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/texts")
    scored = spark.read.parquet(f"{folder}/texts")
    others = scored.select("row", F.inline("others"))
    rare = words.where(F.col("n") < least)
    whole = F.when(F.col("n") > 1, F.log(F.exp("spelled") + F.col("n") / (tokens + 1))).otherwise(F.col("spelled"))
    looked_up = others.join(rare, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_rare"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare"),
        F.sum(F.col("times") * whole / math.log(10)).alias("rare_score"))
    norm = math.log10(tokens + 0.5 * (distinct + 1))
    return scored.drop("others").join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_often") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("often") + F.coalesce("rare", F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))
