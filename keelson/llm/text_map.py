"""Columns computed from whole texts by a plain Python function, in Arrow batches without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from keelson.llm.token_ids import slices


def add_text_columns(docs: DataFrame, fields: str, compute: Callable[[str, dict], tuple], earlier: str = "") -> DataFrame:
    """Add ``fields`` (a DDL list) to every row: ``compute(text, row)`` returns their values.

    A null text is passed as "". ``row`` holds the columns named in ``earlier``, comma-separated. Columns of ``docs``
    that have the name of a field are replaced; all others pass through unchanged.
    """
    added = StructType.fromDDL(fields)
    taken = [name for name in earlier.split(",") if name]
    hidden = {name: f"_earlier_{name}" for name in taken}
    docs = docs.withColumnsRenamed(hidden).drop(*added.names)
    kept = [name for name in docs.columns if name not in hidden.values()]
    arrow_types = [to_arrow_type(field.dataType) for field in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for first, last in slices(texts):
                part = batch.slice(first, last - first)
                rows = part.select(list(hidden.values())).to_pylist() if hidden else [{}] * len(part)
                rows = [{name: row[hidden[name]] for name in taken} for row in rows]
                values = zip(*(compute(text or "", row) for text, row in zip(texts[first:last], rows)))
                arrays = [pa.array(column, kind) for column, kind in zip(values, arrow_types)]
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), *arrays], [*kept, *added.names])

    return docs.mapInArrow(run, StructType([*(docs.schema[name] for name in kept), *added]))
