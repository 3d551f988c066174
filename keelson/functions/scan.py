"""Ordered folds per group, for recurrences whose next state depends on the previous output.

Each group's rows are gathered into one array sorted by the ordering fields and folded with the built-in
``aggregate`` higher-order function, producing one output row per input row. This stays in the JVM and is
meant for groups bounded by their business meaning (one market, one position), not for whole tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    fields: list[str],
    init: dict[str, Column],
    step: Callable[[Column, Column], dict[str, Column]],
    emit: Callable[[dict[str, Column], Column], dict[str, Column]],
    out_type: str,
) -> DataFrame:
    """Fold ``step`` over each group's rows in ``order``; ``emit`` builds the output struct per row.

    ``step(acc, x)`` returns the new state as a dict of Columns over ``acc`` (previous state fields) and
    ``x`` (the row's ``order`` and ``fields``). ``out_type`` is the DDL struct type of ``emit``'s result.
    """
    row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(c) for c in fields])
    g = df.groupBy(*keys).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    state_init = F.struct(*[v.alias(k) for k, v in init.items()], F.array().cast(f"array<{out_type}>").alias("_out"))

    def merge(acc, x):
        new = step(acc, x)
        out = F.struct(*[v.alias(k) for k, v in emit(new, x).items()])
        return F.struct(*[new[k].alias(k) for k in init], F.concat(acc["_out"], F.array(out)).alias("_out"))

    folded = g.select(*keys, F.explode(F.aggregate("_rows", state_init, merge)["_out"]).alias("_r"))
    return folded.select(*keys, "_r.*")
