"""Pack documents into training sequences that never hold parts of two documents.

Each document's ids are cut into pieces whose lengths are powers of two, longest first: as many pieces of the
longest length as fit, then one for each binary digit of the rest. A piece is a sequence by itself, so there is no
padding and no attention across documents. Batches are drawn from buckets of equal length: within each file the
pieces stand in order of length, so ``bucket()`` reads only the row groups that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.token_ids import encoder, slices

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


def binary_lengths(n_tokens: int, longest: int = 2048) -> list[int]:
    """Powers of two, at most ``longest`` and in falling order, that add up to ``n_tokens``."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(longest.bit_length() - 1)) if rest >> bit & 1]


def pack(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Write one row a sequence to the new ``folder`` and return it.

    ``doc_id``; ``start``, the ids of its document before it; ``length``; ``doc_tokens``, the document's ids with
    ``end_id``; ``ids`` as little-endian unsigned 32-bit integers; ``sequence_id``; ``offset`` in the sequence, always 0.
    A null text counts as empty and gives the end id alone; repeated rows are packed each; other columns are ignored.
    """
    if longest < 1 or longest & longest - 1:
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for first, last in slices(texts):
                rows = []
                for doc_id, packed in zip(ids[first:last], encode.encode(texts[first:last])):
                    packed, start = packed + end, 0
                    for length in binary_lengths(len(packed) // 4, longest):
                        rows.append((doc_id, start, length, len(packed) // 4, packed[4 * start:4 * (start + length)]))
                        start += length
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(next(columns), t) for t in (pa.int64(),) * 4 + (pa.binary(),)],
                                                 ["doc_id", "start", "length", "doc_tokens", "ids"])

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE).sortWithinPartitions("length")
    numbered = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    numbered.write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def bucket(spark: SparkSession, folder: str, length: int) -> DataFrame:
    """The sequences of one length."""
    return spark.read.parquet(folder).where(F.col("length") == length)
