"""Applications as they stood at past moments of a season.

All results use the repaired school year.  Each starts by reducing an
application's events to at most one row per week or month, with partial
aggregation, so that a window over an application is small whatever the
number of its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.status import STATUS_RANKS, status_label, status_numeric
from intakeflow.functions.text import whole_number
from intakeflow.operators.common import (DEFAULT_HOT_KEYS, HotKeyRule, attach_one_row, has_rows, join_null_safe,
                                         pct, split_hot)
from intakeflow.operators.enrich import (PROGRAMME_CODE_INT_SQL, SCHOOL_YEAR_SQL_CTE, STATUS_LABEL_SQL,
                                         STATUS_NUMERIC_SQL, with_school_year)
from intakeflow.schema import APP_KEYS, INSTITUTION

YEAR = "schooljaar_afgeleid"
SEASON_KEYS = ["bsnhash", YEAR, "opleidingcode", INSTITUTION]
WEEKS, MONTHS = 52, 12


def _season_start() -> Column:
    """1 October before the school year."""
    return F.make_date(F.col(YEAR) - 1, F.lit(10), F.lit(1))


def _until_next(keys, position: str, end: int) -> Column:
    """Every position from this row's up to the one before the next row's."""
    following = F.lead(position, 1, end + 1).over(Window.partitionBy(*keys).orderBy(position))
    return F.sequence(F.col(position), following - 1)


def status_snapshot(events: DataFrame) -> DataFrame:
    """How many applications stand in each status at the end of every week.

    Week n of a season ends n times seven days after 1 October.  An application
    stands in the status of its latest event before that moment; one without any
    is not counted yet.  Weeks that end after the log's latest event are left out.

    An application's stay in a status is an interval of weeks.  Only where such
    intervals begin and end is counted, and summed up over the season.
    """
    latest = events.agg(F.max("begindatum").alias("_latest"))
    e = with_school_year(events).where(F.col(YEAR).isNotNull() & F.col("begindatum").isNotNull())
    week = F.floor(F.datediff(F.to_date("begindatum"), _season_start()) / 7).cast("int") + 1
    # The status that an application enters each week with.
    entered = (e.withColumn("week", F.greatest(week, F.lit(1))).where(F.col("week") <= WEEKS)
               .groupBy(*SEASON_KEYS, "week")
               .agg(F.max_by(status_label(F.col("status"), "Other"), F.struct("begindatum", "event_seq"))
                    .alias("status")))
    following = F.lead("week").over(Window.partitionBy(*SEASON_KEYS).orderBy("week"))
    ends = entered.withColumn("_left", following).select(INSTITUTION, YEAR, "status", F.inline(F.array(
        F.struct("week", F.lit(1).alias("_change")),
        F.struct(F.col("_left").alias("week"), F.lit(-1).alias("_change"))))).where("week is not null")
    group = [INSTITUTION, YEAR, "status"]
    changes = ends.groupBy(*group, "week").agg(F.sum("_change").alias("_change"))
    # From here on at most 52 rows for each institution, season and status.
    running = Window.partitionBy(*group).orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    stock = (changes.withColumn("applications", F.sum("_change").over(running))
             .withColumn("_weeks", _until_next(group, "week", WEEKS)).withColumn("week", F.explode("_weeks"))
             .where("applications > 0")
             .withColumn("snapshot_date", F.date_add(_season_start(), F.col("week") * 7)))
    known = attach_one_row(stock, latest).where(F.col("snapshot_date").cast("timestamp_ntz") <= F.col("_latest"))
    total = F.sum("applications").over(Window.partitionBy(INSTITUTION, YEAR, "week"))
    return known.select(INSTITUTION, YEAR, "week", "snapshot_date", "status", "applications",
                        pct(F.col("applications"), total).alias("share_pct"))


def _monthly_known(e: DataFrame) -> DataFrame:
    """One row per application and snapshot with what was known by then."""
    month = (F.year("createdat") - F.col(YEAR) + 1) * 12 + F.month("createdat") - 10
    # The first snapshot that knows the event; 13 when none does.
    known_from = F.coalesce(F.greatest(F.least(month + 1, F.lit(MONTHS + 1)), F.lit(1)), F.lit(MONTHS + 1))
    monthly = (e.withColumn("_month", known_from).groupBy(*SEASON_KEYS, "_month")
               .agg(F.max(F.struct("begindatum", "event_seq", "status")).alias("_last"),
                    F.min(F.to_date("begindatum")).alias("_first_day"),
                    F.max(status_numeric(F.col("status"))).alias("_best"),
                    F.max(F.coalesce(F.col("status") == "ENROLLED", F.lit(False))).alias("_enrolled")))
    so_far = Window.partitionBy(*SEASON_KEYS).orderBy("_month").rowsBetween(Window.unboundedPreceding, 0)
    return (monthly.withColumns({
        "_last": F.max("_last").over(so_far), "_first_day": F.min("_first_day").over(so_far),
        "_best": F.max("_best").over(so_far),
        "is_enrolled": F.max("_enrolled").over(Window.partitionBy(*SEASON_KEYS)),
        "_months": _until_next(SEASON_KEYS, "_month", MONTHS + 1)})
        .select(*SEASON_KEYS, F.col("_last.status").alias("last_status"), "_first_day", "_best", "is_enrolled",
                F.explode("_months").alias("_month")).where(F.col("_month") <= MONTHS))


def modelling_snapshots(events: DataFrame, hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """What was known of each application on the first of every month.

    Snapshots run from 1 November before the school year to 1 October in it.  An
    event is known once it was created.  ``is_enrolled``, the outcome to learn,
    alone looks ahead.

    The events of an ordinary student's season are brought together once, and all
    later steps stay there.  Seasons without a student id, or with a very large
    number of events, are spread over tasks by application instead.
    """
    e = with_school_year(events).where(F.col(YEAR).isNotNull()).select(
        *SEASON_KEYS, "event_seq", "status", "begindatum", "createdat")
    ordinary, large = split_hot(e, ["bsnhash", YEAR], hot)
    # How many of the student's applications have each best rank: a fixed number
    # of counts, however many applications share a student id.
    ranks = range(max(STATUS_RANKS.values()) + 1)
    student = ["bsnhash", YEAR, "_month"]
    counts = [F.count_if(F.col("_best") == rank) for rank in ranks]
    same_month = Window.partitionBy(*student)
    joined = _monthly_known(ordinary.repartition("bsnhash", YEAR)).withColumn(
        "_with_rank", F.array(*[count.over(same_month) for count in counts]))
    if has_rows(large):
        known = _monthly_known(large)
        others = known.groupBy(*student).agg(F.array(*counts).alias("_with_rank"))
        joined = joined.unionByName(join_null_safe(known, others, student))
    left = [F.when(F.col("_with_rank")[rank] > (F.col("_best") == rank).cast("int"), rank) for rank in ranks]
    snapshot = F.to_date(F.add_months(_season_start(), F.col("_month")))
    return joined.select(
        *SEASON_KEYS, snapshot.alias("snapshot_date"), "last_status",
        F.datediff(snapshot, "_first_day").alias("days_open"),
        (F.aggregate("_with_rank", F.lit(0).cast("long"), lambda a, b: a + b) - 1).alias("other_applications"),
        F.coalesce(F.greatest(*left), F.lit(0)).alias("best_other_status"), "is_enrolled")


def enrolment_survival(events: DataFrame) -> DataFrame:
    """The chance that an application has led to enrolment after so many days.

    Applications that are still open count among those at risk until the log's
    last day, and then drop out undecided.  One row for each institution and day
    on which an application ended.
    """
    day = F.to_date("begindatum")
    last = events.agg(F.max(day).alias("_last_day"))
    apps = events.where(F.col("begindatum").isNotNull()).groupBy(*APP_KEYS).agg(
        F.min(day).alias("_first"), F.min(F.when(F.col("status") == "ENROLLED", day)).alias("_enrolled"),
        F.min(F.when(F.col("status").isin("WITHDRAWN", "REJECTED"), day)).alias("_lost"))
    end = F.coalesce("_enrolled", "_lost", "_last_day")
    is_enrolled = F.col("_enrolled").isNotNull()
    daily = (attach_one_row(apps, last).withColumn("day", F.datediff(end, "_first"))
             .groupBy(INSTITUTION, "day")
             .agg(F.count(F.lit(1)).alias("_ended_or_open"), F.count_if(is_enrolled).alias("enrolled"),
                  F.count_if(~is_enrolled & F.col("_lost").isNotNull()).alias("lost")))
    # From here on one row for each institution and day.
    by_day = Window.partitionBy(INSTITUTION).orderBy("day")
    from_here = by_day.rowsBetween(0, Window.unboundedFollowing)
    decided = daily.withColumn("at_risk", F.sum("_ended_or_open").over(from_here)).where("enrolled + lost > 0")
    stay = 1 - (F.col("enrolled") + F.col("lost")) / F.col("at_risk")
    before = F.coalesce(F.product(stay).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    step = decided.withColumn("_step", before * F.col("enrolled") / F.col("at_risk"))
    return step.select(INSTITUTION, "day", "at_risk", "enrolled", "lost",
                       F.sum("_step").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
                       .alias("chance_enrolled"))


def application_overlap(events: DataFrame) -> DataFrame:
    """Institutions, and programmes, that draw the same applicants in a season.

    ``lift`` is how much more often than by chance.  Students with the same
    choices are counted first; only distinct sets of choices are paired up, and a
    set holds each code once.
    """
    e = with_school_year(events).where(F.col(YEAR).isNotNull() & F.col("bsnhash").isNotNull())
    codes = e.select(YEAR, "bsnhash", F.inline(F.array(
        F.struct(F.lit("institution").alias("level"), F.col(INSTITUTION).alias("code")),
        F.struct(F.lit("programme").alias("level"),
                 whole_number(F.col("opleidingcode")).cast("string").alias("code"))))).where("code is not null")
    season = [YEAR, "level"]
    choices = (codes.groupBy(*season, "bsnhash").agg(F.array_sort(F.collect_set("code")).alias("_codes"))
               .groupBy(*season, "_codes").agg(F.count(F.lit(1)).alias("_students")))
    each = choices.withColumn("code", F.explode("_codes"))
    applied = each.groupBy(*season, "code").agg(F.sum("_students").alias("_applied"))
    everyone = choices.groupBy(*season).agg(F.sum("_students").alias("_everyone"))
    pairs = (each.where(F.size("_codes") > 1).withColumn("other_code", F.explode("_codes"))
             .where("code <> other_code").groupBy(*season, "code", "other_code")
             .agg(F.sum("_students").alias("students")))
    other = applied.withColumnsRenamed({"code": "other_code", "_applied": "_other_applied"})
    joined = pairs.join(applied, [*season, "code"]).join(other, [*season, "other_code"]).join(everyone, season)
    expected = F.col("_applied").cast("double") * F.col("_other_applied")
    return joined.select(*season, "code", "other_code", "students",
                         pct(F.col("students"), F.col("_applied")).alias("share_pct"),
                         (F.col("students").cast("double") * F.col("_everyone") / expected).alias("lift"))


# Reference SQL (DuckDB dialect, tables as views): every application against
# every week or month, and every student against himself.
_SEASON = "bsnhash, schooljaar_afgeleid, opleidingcode, instellingserkenningscode"
STATUS_SNAPSHOT_SQL = SCHOOL_YEAR_SQL_CTE + f"""
, at_week AS (
  SELECT {_SEASON}, CAST(w AS INT) AS week,
         CAST(make_date(schooljaar_afgeleid - 1, 10, 1) + CAST(7 * w AS INT) AS DATE) AS snapshot_date,
         arg_max_null(coalesce({STATUS_LABEL_SQL}, 'Other'), (begindatum, event_seq)) AS status
  FROM repaired, range(1, 53) AS t(w)
  WHERE schooljaar_afgeleid IS NOT NULL
    AND begindatum < make_date(schooljaar_afgeleid - 1, 10, 1) + CAST(7 * w AS INT)
  GROUP BY {_SEASON}, w)
SELECT instellingserkenningscode, schooljaar_afgeleid, week, snapshot_date, status,
       count(*) AS applications,
       100.0 * count(*) / sum(count(*)) OVER (
         PARTITION BY instellingserkenningscode, schooljaar_afgeleid, week) AS share_pct
FROM at_week WHERE snapshot_date <= (SELECT max(begindatum) FROM status_events)
GROUP BY 1, 2, 3, 4, 5
"""

MODELLING_SNAPSHOTS_SQL = SCHOOL_YEAR_SQL_CTE + f"""
, known AS (
  SELECT {_SEASON}, CAST(make_date(schooljaar_afgeleid - 1, 10, 1) + to_months(CAST(m AS INT)) AS DATE)
           AS snapshot_date,
         arg_max_null(status, (begindatum IS NOT NULL, begindatum, event_seq)) AS last_status,
         min(CAST(begindatum AS DATE)) AS first_day, max({STATUS_NUMERIC_SQL}) AS best
  FROM repaired, range(1, 13) AS t(m)
  WHERE createdat < make_date(schooljaar_afgeleid - 1, 10, 1) + to_months(CAST(m AS INT))
  GROUP BY {_SEASON}, m),
outcome AS (SELECT {_SEASON}, coalesce(bool_or(status = 'ENROLLED'), false) AS is_enrolled
            FROM repaired GROUP BY {_SEASON})
SELECT k.bsnhash, k.schooljaar_afgeleid, k.opleidingcode, k.instellingserkenningscode, k.snapshot_date,
       any_value(k.last_status) AS last_status,
       CAST(date_diff('day', any_value(k.first_day), k.snapshot_date) AS INT) AS days_open,
       count(o.snapshot_date) AS other_applications, coalesce(max(o.best), 0) AS best_other_status,
       any_value(r.is_enrolled) AS is_enrolled
FROM known k
LEFT JOIN known o ON k.bsnhash IS NOT DISTINCT FROM o.bsnhash
  AND k.schooljaar_afgeleid = o.schooljaar_afgeleid AND k.snapshot_date = o.snapshot_date
  AND (k.opleidingcode IS DISTINCT FROM o.opleidingcode
       OR k.instellingserkenningscode IS DISTINCT FROM o.instellingserkenningscode)
JOIN outcome r ON k.bsnhash IS NOT DISTINCT FROM r.bsnhash
  AND k.schooljaar_afgeleid = r.schooljaar_afgeleid AND k.opleidingcode IS NOT DISTINCT FROM r.opleidingcode
  AND k.instellingserkenningscode IS NOT DISTINCT FROM r.instellingserkenningscode
GROUP BY 1, 2, 3, 4, 5
"""

ENROLMENT_SURVIVAL_SQL = """
WITH apps AS (
  SELECT instellingserkenningscode, min(CAST(begindatum AS DATE)) AS first_day,
         min(CAST(begindatum AS DATE)) FILTER (status = 'ENROLLED') AS enrolled_on,
         min(CAST(begindatum AS DATE)) FILTER (status IN ('WITHDRAWN', 'REJECTED')) AS lost_on
  FROM status_events WHERE begindatum IS NOT NULL
  GROUP BY bsnhash, schooljaar, opleidingcode, instellingserkenningscode),
ended AS (
  SELECT instellingserkenningscode AS i, enrolled_on IS NOT NULL AS is_enrolled,
         enrolled_on IS NULL AND lost_on IS NOT NULL AS is_lost,
         CAST(date_diff('day', first_day, coalesce(enrolled_on, lost_on,
              (SELECT max(CAST(begindatum AS DATE)) FROM status_events))) AS INT) AS day
  FROM apps),
days AS (
  SELECT d.i, d.day, count(*) AS at_risk, count(*) FILTER (e.day = d.day AND e.is_enrolled) AS enrolled,
         count(*) FILTER (e.day = d.day AND e.is_lost) AS lost
  FROM (SELECT DISTINCT i, day FROM ended WHERE is_enrolled OR is_lost) d
  JOIN ended e ON e.i IS NOT DISTINCT FROM d.i AND e.day >= d.day GROUP BY 1, 2),
steps AS (
  SELECT *, enrolled / at_risk * coalesce(product(1 - (enrolled + lost) / at_risk) OVER (
           PARTITION BY i ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS step
  FROM days)
SELECT i AS instellingserkenningscode, day, at_risk, enrolled, lost,
       sum(step) OVER (PARTITION BY i ORDER BY day) AS chance_enrolled
FROM steps
"""

APPLICATION_OVERLAP_SQL = SCHOOL_YEAR_SQL_CTE + f"""
, codes AS (
  SELECT DISTINCT schooljaar_afgeleid AS y, 'institution' AS level, bsnhash,
         instellingserkenningscode AS code FROM repaired
  UNION SELECT DISTINCT schooljaar_afgeleid, 'programme', bsnhash,
         CAST({PROGRAMME_CODE_INT_SQL} AS VARCHAR) FROM repaired),
known AS (SELECT * FROM codes WHERE y IS NOT NULL AND bsnhash IS NOT NULL AND code IS NOT NULL),
applied AS (SELECT y, level, code, count(*) AS n FROM known GROUP BY 1, 2, 3),
everyone AS (SELECT y, level, count(DISTINCT bsnhash) AS n FROM known GROUP BY 1, 2)
SELECT a.y AS schooljaar_afgeleid, a.level, a.code, b.code AS other_code, count(*) AS students,
       100.0 * count(*) / any_value(x.n) AS share_pct,
       count(*) * any_value(e.n)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(z.n)) AS lift
FROM known a JOIN known b ON a.y = b.y AND a.level = b.level AND a.bsnhash = b.bsnhash AND a.code <> b.code
JOIN applied x ON x.y = a.y AND x.level = a.level AND x.code = a.code
JOIN applied z ON z.y = b.y AND z.level = b.level AND z.code = b.code
JOIN everyone e ON e.y = a.y AND e.level = a.level
GROUP BY 1, 2, 3, 4
"""
