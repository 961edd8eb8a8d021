"""Weeks in which the level of an institution's new applications changes."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.operators.enrich import with_school_year
from intakeflow.operators.seasons import SEASON_KEYS
from intakeflow.schema import INSTITUTION

# A Monday; weeks are numbered from it.
FIRST_MONDAY = dt.date(1970, 1, 5)


def steady_stretches(counts: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Cut a series of counts into stretches of one level each.

    The cuts minimise the deviance of the counts from their stretch's mean
    (as counts of independent arrivals) plus ``penalty`` for each stretch.  The
    best cuts of every beginning of the series are found in turn, each from the
    shorter ones, so the result is the optimum.  Returns (start, end) places.
    """
    total = np.r_[0.0, np.cumsum(counts)]
    cost, start = np.zeros(len(total)), np.zeros(len(total), int)
    cost[0] = -penalty
    for end in range(1, len(total)):
        inside = total[end] - total[:end]
        mean = np.maximum(inside, 1e-300) / np.arange(end, 0, -1)
        # Twice the negative log likelihood, without terms that no cut changes.
        options = cost[:end] + penalty - 2 * inside * np.log(mean)
        start[end] = options.argmin()
        cost[end] = options[start[end]]
    stretches, end = [], len(counts)
    while end:
        stretches.append((int(start[end]), end))
        end = int(start[end])
    return stretches[::-1]


def weekly_intake(events: DataFrame) -> DataFrame:
    """New applications by institution and week of their first dated event."""
    first = (with_school_year(events).where("begindatum is not null").groupBy(*SEASON_KEYS)
             .agg(F.min(F.to_date("begindatum")).alias("_first")))
    week = F.floor(F.datediff("_first", F.lit(FIRST_MONDAY)) / 7).cast("int")
    return first.groupBy(INSTITUTION, week.alias("week")).agg(F.count(F.lit(1)).alias("applications"))


def intake_breaks(events: DataFrame, strictness: float = 4.0) -> DataFrame:
    """Stretches of weeks with a steady number of new applications.

    One row for each institution and stretch, from its first to its last week
    with an application; weeks without any count as 0.  ``change`` is the level
    over that of the stretch before, null in the first one or after a stretch
    without applications.  A further stretch must explain the counts better by
    ``strictness`` times the logarithm of the number of weeks.

    Events are counted by week first: an institution's series has one row for
    each week of the log.
    """
    def cut(weekly: pd.DataFrame) -> pd.DataFrame:
        low = int(weekly["week"].min())
        counts = np.bincount(weekly["week"] - low, weights=weekly["applications"])
        ends = steady_stretches(counts, strictness * np.log(len(counts) + 1))
        sums = [int(counts[a:b].sum()) for a, b in ends]
        monday = [FIRST_MONDAY + dt.timedelta(weeks=low + a) for a, _ in ends]
        return pd.DataFrame({INSTITUTION: weekly[INSTITUTION].iloc[0], "from_week": monday,
                             "weeks": [b - a for a, b in ends], "applications": sums})

    stretches = weekly_intake(events).groupBy(INSTITUTION).applyInPandas(
        cut, f"{INSTITUTION} string, from_week date, weeks int, applications long")
    return with_change(stretches)


def with_change(stretches: DataFrame) -> DataFrame:
    """Add the level of each stretch and its ratio to the one before."""
    in_order = Window.partitionBy(INSTITUTION).orderBy("from_week")
    return (stretches.withColumn("per_week", F.col("applications") / F.col("weeks"))
            .withColumn("change", F.try_divide("per_week", F.lag("per_week").over(in_order))))
