"""Calendar arithmetic of the October-based academic year.

Weeks are counted from 1 January in blocks of seven days (not ISO weeks):
``week = (day_of_year - 1) div 7 + 1``.  Because 1 October is always day 274
(or 275 in a leap year), it always falls in week 40, so the academic week is
``week - 39`` from October to December and ``week + 13`` otherwise.  The week
carries no year: 30 September of a leap year is academic week 53.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-letter English month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp or date column."""
    return F.to_date(ts)


def week_of_year(d: Column) -> Column:
    return (F.floor((F.dayofyear(d) - 1) / 7) + 1).cast("int")


def academic_week(d: Column, start_month: int = 10) -> Column:
    """Week within the academic year that starts on 1 ``start_month``."""
    w = week_of_year(d)
    if start_month == 10:
        offset_late, offset_early = 39, 13
        return F.when(F.month(d) >= 10, w - offset_late).otherwise(w + offset_early).cast("int")
    # General start month: weeks since the week holding the 1st of that month.
    first = F.make_date(F.year(d) - F.when(F.month(d) < start_month, 1).otherwise(0),
                        F.lit(start_month), F.lit(1))
    return (F.floor(F.datediff(d, first) / 7) + 1).cast("int")


def academic_month(d: Column, start_month: int = 10) -> Column:
    """1 for ``start_month`` (October by default) up to 12."""
    return (F.pmod(F.month(d) - start_month, F.lit(12)) + 1).cast("int")


def month_label(academic_month_col: Column, start_month: int = 10) -> Column:
    """English month name of an academic month number."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    calendar_month = F.pmod(academic_month_col + (start_month - 2), F.lit(12)) + 1
    return F.element_at(names, calendar_month.cast("int"))
