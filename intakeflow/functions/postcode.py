"""Postcode tests on the free-text 4-digit postcode field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: \A and \z anchor the whole text, so a trailing line break fails.
FOUR_DIGITS = r"\A[0-9]{4}\z"
FIRST_NUMBER = r"-?[0-9]+(\.[0-9]+)?"
SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"


def valid_postcode(pc: Column) -> Column:
    """Exactly four ASCII digits; false for null."""
    return F.coalesce(pc.rlike(FOUR_DIGITS), F.lit(False))


def postcode_first_number(pc: Column) -> Column:
    """The first number in the text as a double; null if there is none."""
    found = F.regexp_extract(pc, FIRST_NUMBER, 0)
    return F.when(found != "", found.try_cast("double"))


def postcode_four(pc: Column) -> Column:
    """Whole-number postcode zero-padded to four characters.

    Null when the text is not an optional sign and digits, or when the padded
    number takes more than four characters ('12345', '-12', '1234AB', ' 1234').
    """
    number = F.when(pc.rlike(SIGNED_INTEGER), pc.try_cast("long"))
    padded = F.when(number >= 0, F.format_string("%04d", number))
    return F.when(F.length(padded) <= 4, padded)
