"""Courses of statuses that go with enrolment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.status import status_label
from intakeflow.operators.common import attach_one_row, materialise, pct
from intakeflow.operators.enrich import with_school_year
from intakeflow.operators.seasons import SEASON_KEYS


def status_courses(events: DataFrame) -> DataFrame:
    """Distinct courses of statuses before enrolment, with how many applications
    took each (``applications``) and enrolled after it (``enrolled``).

    A status counts once a day, at its first time, so that a course is bounded by
    the days of a season whatever the number of events.  Rows without a student or
    a date belong to no course.
    """
    e = (with_school_year(events).where("bsnhash is not null and begindatum is not null")
         .withColumn("_status", status_label(F.col("status"), "Other")))
    daily = (e.groupBy(*SEASON_KEYS, F.to_date("begindatum").alias("_day"), "_status")
             .agg(F.min("begindatum").alias("_at"), F.min_by("event_seq", F.struct("begindatum", "event_seq"))
                  .alias("_seq")))
    whole = daily.groupBy(*SEASON_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("_at", "_seq", "_status")))["_status"].alias("_whole"))
    enrolled_at = F.array_position("_whole", "Enrolled").cast("int")
    course = F.when(enrolled_at > 0, F.slice("_whole", 1, enrolled_at - 1)).otherwise(F.col("_whole"))
    return (whole.select(course.alias("course"), (enrolled_at > 0).alias("_enrolled")).groupBy("course")
            .agg(F.count(F.lit(1)).alias("applications"), F.count_if("_enrolled").alias("enrolled")))


def frequent_patterns(courses: DataFrame, min_share: float = 0.5, longest: int = 4) -> DataFrame:
    """Statuses in this order, others between them allowed, that at least
    ``min_share`` percent of all applications went through.

    ``enrolled_pct`` is how many of those enrolled, and ``lift`` compares it with
    all applications.  Patterns have up to ``longest`` statuses.

    Patterns grow by one status at a time, from the first place where they are
    complete in a course; a pattern can only be frequent when its beginning is.
    """
    courses = materialise(courses)
    everything = courses.agg(F.sum("applications").alias("_all"), F.sum("enrolled").alias("_all_enrolled"))
    grown = attach_one_row(courses, everything).select(
        "*", F.array().cast("array<string>").alias("pattern"), F.lit(0).alias("_end"))
    found = []
    for _ in range(longest):
        rest = F.slice("course", F.col("_end") + 1, F.size("course"))
        following = F.transform(F.array_distinct(rest), lambda status: F.struct(
            status.alias("_next"), (F.col("_end") + F.array_position(rest, status)).cast("int").alias("_place")))
        grown = (grown.select("*", F.inline(following))
                 .withColumns({"pattern": F.array_append("pattern", F.col("_next")), "_end": F.col("_place")})
                 .drop("_next", "_place"))
        frequent = materialise(
            grown.groupBy("pattern").agg(F.sum("applications").alias("applications"),
                                         F.sum("enrolled").alias("enrolled"), F.first("_all").alias("_all"),
                                         F.first("_all_enrolled").alias("_all_enrolled"))
            .where(pct(F.col("applications"), F.col("_all")) >= min_share))
        found.append(frequent)
        grown = materialise(grown.join(frequent.select("pattern"), "pattern", "left_semi"))
    share = pct(F.col("enrolled"), F.col("applications"))
    return reduce(DataFrame.unionByName, found).select(
        F.array_join("pattern", " > ").alias("pattern"), F.size("pattern").alias("statuses"), "applications",
        "enrolled", share.alias("enrolled_pct"),
        F.try_divide(share, pct(F.col("_all_enrolled"), F.col("_all"))).alias("lift"))


def status_patterns(events: DataFrame, min_share: float = 0.5, longest: int = 4) -> DataFrame:
    """:func:`frequent_patterns` of the log's applications."""
    return frequent_patterns(status_courses(events), min_share, longest)
