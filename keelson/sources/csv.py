"""Headered CSV files: typed ingest by column name, and export of named reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def ingest_csv(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Load headered CSV files, binding columns by header name rather than position.

    Every field is read as text (no schema inference, so a bad value never changes a column's type);
    ``columns`` maps the wanted names to Spark types, converted with ``try_cast`` so bad values become
    NULL. Without ``columns`` the raw text columns are returned, as a landed feed should stay.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("mode", "PERMISSIVE").csv(path)
    if columns is None:
        return raw
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")
    return raw.select(*[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in columns.items()])


def export_reports(reports: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report as a headered CSV folder named after it; returns the folder per report."""
    paths = {}
    for name, df in reports.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").option("header", True).csv(path)
        paths[name] = path
    return paths
