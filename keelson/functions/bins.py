"""Exact decimal binning helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_bucket(value: Column, width: str = "0.05", lo: float = 0.0, hi: float = 1.0) -> Column:
    """Lower edge of a left-closed bucket of ``width``, computed in decimal so 0.15 lands in [0.15, 0.20).

    Values outside ``[lo, hi)`` get NULL.
    """
    d = value.cast("decimal(20,10)")
    w = F.lit(width).cast("decimal(6,4)")
    edge = (F.floor(d / w) * w).cast("decimal(4,2)")
    return F.when((value >= lo) & (value < hi), edge)


def edge_bin(value: Column, edges: list[float]) -> Column:
    """Lower edge of the left-closed bin among ``edges`` that holds ``value``; NULL outside."""
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = (value >= lo) & (value < hi)
        expr = F.when(cond, F.lit(lo)) if expr is None else expr.when(cond, F.lit(lo))
    return expr
