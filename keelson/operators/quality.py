"""Data-quality checks. Each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.geo import valid_coordinates


def unique_grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once (NULLs group together), with ``row_count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).filter(F.col("row_count") > 1)


def stable_attribute(df: DataFrame, key: str, attribute: str, prefix: str = "amount") -> DataFrame:
    """Keys carrying more than one distinct non-NULL value of ``attribute``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_distinct(attribute).cast("bigint").alias(f"distinct_{prefix}s"),
            F.min(attribute).alias(f"min_{prefix}"),
            F.max(attribute).alias(f"max_{prefix}"),
        )
        .filter(F.col(f"distinct_{prefix}s") > 1)
    )


def bad_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Rows whose latitude or longitude is NULL or outside +-90 / +-180."""
    return df.filter(~valid_coordinates(F.col(lat), F.col(lon)))


def coverage_gaps(universe: DataFrame, assigned: DataFrame, keys: list[str]) -> DataFrame:
    """Members of ``universe`` with no row in ``assigned``."""
    return universe.join(assigned.select(*keys).distinct(), keys, "left_anti")


def range_outliers(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies below ``lo`` or above ``hi``; NULL passes."""
    return df.filter((F.col(col) < lo) | (F.col(col) > hi))
