"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def na_text(c: Column) -> Column:
    """Value as text with null written as 'NA' (for composite keys)."""
    return F.coalesce(c.cast("string"), F.lit("NA"))


def whole_number(text: Column) -> Column:
    """Trimmed text read as a decimal number, truncated toward zero to int.

    Null for anything that is not a plain number ('X1', '25a01', '2 5 1 0 0')
    or does not fit an int.  The regex guard matters: a bare cast would accept
    forms such as '12d'.
    """
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double").try_cast("int"))
