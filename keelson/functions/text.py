"""Text cleansing expressions for landed feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind, tabs and Unicode spaces included.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INTEGER = r"^[+-]?[0-9]+$"


def strip_all(col: Column) -> Column:
    """Remove all leading and trailing white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """Stripped text, with empty text as NULL."""
    s = strip_all(col)
    return F.when(s == "", None).otherwise(s)


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` only splits on spaces, so ``o'harlan`` would stay ``O'harlan``; here the text is split
    after every non-letter and each piece gets its first character upper-cased.
    """
    parts = F.split(F.lower(col), r"(?<=\P{L})")
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), ""
    )


def to_integer(col: Column, dtype: str = "bigint") -> Column:
    """Parse a whole number written in plain digits (an optional sign); anything else is NULL."""
    s = strip_all(col)
    return F.when(s.rlike(_INTEGER), s.try_cast(dtype))


def parse_multi_date(col: Column) -> Column:
    """Parse ISO ``2025-03-14``, US ``03/14/2025`` or ``14-Mar-2025`` dates; NULL otherwise."""
    s = strip_all(col)
    return F.coalesce(
        F.try_to_date(s, "yyyy-M-d"),
        F.try_to_date(s, "M/d/yyyy"),
        F.try_to_date(s, "d-MMM-yyyy"),
    )


def parse_money(col: Column, scale: int = 2) -> Column:
    """Parse a price with an optional leading ``$``: a finite decimal rounded half-up to ``scale`` places.

    A price too large for 18 digits is NULL, as any other text that is no price."""
    s = strip_all(F.regexp_replace(strip_all(col), r"^\$", ""))
    exact = s.try_cast("decimal(38,10)")
    return F.round(exact, scale).try_cast(f"decimal(18,{scale})")


def slugify(col: Column, max_len: int = 30) -> Column:
    """Lower-case key text: runs outside ``a-z0-9`` become ``_``, ends trimmed, cut to ``max_len``."""
    s = F.regexp_replace(F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    s = F.regexp_replace(F.substring(s, 1, max_len), "_+$", "")
    return F.when(s == "", F.lit("unknown")).otherwise(s)
