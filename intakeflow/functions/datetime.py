"""Wall-clock date and time parsing that does not depend on the session
time zone.

Each accepted layout is a regular expression that checks the whole text and
the fixed positions of year, month, day and (optionally) hour, minute and
second, read as substrings once the layout matches.  The parts are assembled with
``try_make_timestamp_ntz``, so impossible values ('2023-02-30') give null and
no time zone is ever consulted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of timestamps in delivered files: a pattern that checks the whole
# text, and the 1-based start of year, month, day, hour, minute and second
# (every layout has fixed widths, so the parts are plain substrings).
TIMESTAMP_LAYOUTS = [
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
     {"y": 1, "m": 6, "d": 9, "h": 12, "i": 15, "s": 18}),
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z",
     {"y": 1, "m": 6, "d": 9, "h": 12, "i": 15, "s": 18}),
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", {"y": 1, "m": 6, "d": 9}),
]
# The same with fractional seconds, as the library's own text exports have them.
STORED_TIMESTAMP_LAYOUTS = [*TIMESTAMP_LAYOUTS, (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
    {"y": 1, "m": 6, "d": 9, "h": 12, "i": 15, "s": 18, "second_width": 9})]
# Layouts of dates: ISO and day-month-year.
DATE_LAYOUTS = [
    (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", {"y": 1, "m": 6, "d": 9}),
    (r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z", {"d": 1, "m": 4, "y": 7}),
]


def _assemble(raw: Column, pattern: str, starts: dict) -> Column:
    def part(letter):
        if letter not in starts:
            return F.lit(0)
        width = 4 if letter == "y" else 2
        return F.substring(raw, starts[letter], width).cast("int")

    seconds = (F.substring(raw, starts["s"], starts["second_width"]) if "second_width" in starts
               else part("s"))
    ts = F.try_make_timestamp_ntz(part("y"), part("m"), part("d"), part("h"), part("i"),
                                  seconds.cast("decimal(16,6)"))
    return F.when(raw.rlike(pattern), ts)


def parse_timestamp(raw: Column, layouts=None) -> Column:
    """First layout that matches, as timestamp_ntz; null when none does."""
    layouts = TIMESTAMP_LAYOUTS if layouts is None else layouts
    return F.coalesce(*[_assemble(raw, p, o) for p, o in layouts])


def parse_date(raw: Column, layouts=None) -> Column:
    layouts = DATE_LAYOUTS if layouts is None else layouts
    return F.coalesce(*[_assemble(raw, p, o) for p, o in layouts]).cast("date")
