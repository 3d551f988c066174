"""Streaming sources over landed Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def landed_glob(folder: str, name: str) -> str:
    """Glob for the landed files of table ``name`` in ``folder`` (one file or a folder of parts)."""
    return os.path.join(folder, f"{name}.parquet*")


def read_stream(spark: SparkSession, path_glob: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path_glob)


def run_to_end(query, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, re-raising its failure if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
