"""Typed access to JSON payloads stored as text.

Payloads may be truncated, empty or hold numbers written as quoted strings. Fields are read as text
first and then converted with ``try_cast`` so a quoted number still counts and a bad value becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_struct(payload: Column, fields: list[str]) -> Column:
    """Parse a JSON object into a struct of string fields (NULL when the text is not valid JSON)."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return F.from_json(payload, schema, {"mode": "PERMISSIVE"})


def as_double(field: Column) -> Column:
    """A numeric field, accepting quoted numbers; non-finite values become NULL."""
    d = F.trim(field).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def as_bool(field: Column) -> Column:
    """A JSON boolean (or its quoted text) as a boolean; anything else is NULL."""
    v = F.lower(F.trim(field))
    return F.when(v.isin("true", "1"), F.lit(True)).when(v.isin("false", "0"), F.lit(False))


def is_object(payload: Column) -> Column:
    """True when the text parses as a JSON object."""
    return F.from_json(payload, "map<string,string>").isNotNull()
