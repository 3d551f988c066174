"""Landed Parquet tables: one folder holds one ``<name>.parquet`` per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table. Columns are pruned and filters pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))
