"""Text folding for category values."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Any run of Unicode white space (Java regex with Unicode classes).
_WS = r"(?U)\s+"


def normalize_type(c: Column | str) -> Column:
    """Fold a category: trim, collapse inner white space, lower-case; empty -> null."""
    c = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(c, _WS, " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.nullif(F.lower(trimmed), F.lit(""))
