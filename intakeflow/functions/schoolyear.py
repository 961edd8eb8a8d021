"""School-year repair.

The registered school year ``Y`` is often 0 or off by one.  Two candidates are
derived from dates: ``C`` from the creation time (the calendar year, plus one
from October on) and ``S`` from the intended start (the calendar year, minus
one before August).  The repaired year is the first rule that holds; a rule
whose test is null is skipped, exactly as SQL ``CASE WHEN`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def created_school_year(created: Column) -> Column:
    return (F.year(created) + F.when(F.month(created) >= 10, 1).otherwise(0)).cast("int")


def start_school_year(start: Column) -> Column:
    return (F.year(start) - F.when(F.month(start) < 8, 1).otherwise(0)).cast("int")


def _on_first_october(ts: Column) -> Column:
    return (F.month(ts) == 10) & (F.dayofmonth(ts) == 1)


def repaired_school_year(y: Column, c: Column, s: Column, created: Column,
                         start: Column) -> Column:
    """Eight ordered rules on registered ``y`` and candidates ``c`` and ``s``."""
    return (
        F.when((y == s) & (y == c), y)
        .when(y == 0, c)
        .when((y == s) & (c == y - 1) & F.month(created).isin(8, 9), y)
        .when((y == s) & (c == y + 1) & _on_first_october(created), y)
        .when((y == s) & (c == y + 1) & (F.to_date(created) < start), y)
        .when((y == s) & (c > y + 1) & _on_first_october(created), c - 1)
        .when(c > y, c)
        .otherwise(y)
        .cast("int")
    )


def repaired_school_year_simple(y: Column, c: Column, s_from_status_date: Column,
                                created: Column) -> Column:
    """The shorter variant: rules 1-4, then the first non-null of C and Y."""
    s = s_from_status_date
    return (
        F.when((y == s) & (y == c), y)
        .when(y == 0, c)
        .when((y == s) & (c == y - 1) & F.month(created).isin(8, 9), y)
        .when((y == s) & (c == y + 1) & _on_first_october(created), y)
        .otherwise(F.coalesce(c, y))
        .cast("int")
    )
