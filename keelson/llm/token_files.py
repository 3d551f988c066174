"""Token ids of a corpus as flat binary files that training jobs map into memory.

A part is one range of ascending ``doc_id``. It has three flat files: ``.ids`` (unsigned integers, 16 bits wide
where the vocabulary allows it, else 32), ``.offsets`` (64-bit; where each document starts in the part, and the
part's end) and ``.docs`` (64-bit document ids; null ids come first and are counted in the manifest). The manifest
holds one row a part with its ``base``: the ids in all parts before it, from a prefix sum over the parts' totals.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.token_ids import encoder, slices

PART = "part long, file string, width long, n_docs long, n_null_ids long, n_tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write the ids of every ``text`` with ``end_id`` after each, in ascending ``doc_id`` order; return the manifest.

    ``folder`` is a new folder that all executors reach. A null text counts as empty (it has the end id only); null
    ids come first; rows that share an id stay together, ordered by text; other columns are ignored. A task that
    runs twice writes other file names, and the manifest names the files of the run that counted.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = 2 if max(encode.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        name, end = uuid.uuid4().hex, np.array([end_id], "<u4").tobytes()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        ends, ids, nulls = [0], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                ids.append(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
                nulls += batch.column("doc_id").null_count
                for first, last in slices(texts):
                    for packed in encode.encode(texts[first:last]):
                        out.write(np.frombuffer(packed + end, "<u4").astype(f"<u{width}"))
                        ends.append(ends[-1] + len(packed) // 4 + 1)
        if len(ends) > 1:
            for kind, values in (("offsets", np.array(ends, "<i8")), ("docs", np.concatenate(ids))):
                with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                    out.write(values)
            row = [TaskContext.get().partitionId(), name, width, len(ends) - 1, nulls, ends[-1]]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "file", "width", "n_docs", "n_null_ids", "n_tokens"), row))])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, PART).write.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    parts = docs.sparkSession.read.parquet(f"{folder}/parts")
    parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).coalesce(1).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def map_part(folder: str, file: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A part's ids, offsets and document ids, mapped into memory where the folder is a mounted one."""
    store, path = fs.FileSystem.from_uri(folder)
    local = isinstance(store, fs.LocalFileSystem)

    def read(kind: str, dtype: str) -> np.ndarray:
        source = pa.memory_map(f"{path}/{file}.{kind}") if local else store.open_input_file(f"{path}/{file}.{kind}")
        return np.frombuffer(source.read_buffer(), dtype)

    return read("ids", f"<u{width}"), read("offsets", "<i8"), read("docs", "<i8")


def describe_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place, length and checksum (crc32 of its ids as 32-bit integers), read from the files."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids, ends, docs = map_part(folder, part["file"], part["width"])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, mask=np.arange(len(docs)) < part["n_null_ids"]), pa.array(ends[:-1] + part["base"]),
                    pa.array(np.diff(ends)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(describe, DOCUMENT)
