"""Funnel aggregates: conversion, multiplicity, timing and mixes.

Inputs are either events (the status log) or applications (the output of
:func:`intakeflow.operators.applications.collapse_events`).  Aggregations run
with partial (map-side) aggregation; the small aggregated tables are the only
inputs of the share windows, so no window ever spans the event log.

"Conversion" has several meanings and each function says which one it uses:
per event, per application (three-valued flag, nulls ignored), per student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions import calendar as cal
from intakeflow.operators.applications import APPLICATIONS_SQL_CTE as _APPS
from intakeflow.operators.applications import with_pattern
from intakeflow.operators.common import (attach_one_row, distinct_count, enrolled_rate,
                                         pct, rounded)
from intakeflow.functions.status import STATUS_RANKS, status_numeric
from intakeflow.operators.enrich import SCHOOL_YEAR_SQL_CTE as _REPAIRED
from intakeflow.operators.enrich import STATUS_NUMERIC_SQL
from intakeflow.schema import APP_KEYS, INSTITUTION, require_columns

ENROLLED = "ENROLLED"


def _is_enrolled_event():
    return F.coalesce(F.col("status") == ENROLLED, F.lit(False))


def summary_stats(apps: DataFrame) -> DataFrame:
    """Headline totals over all years (one row)."""
    return apps.agg(
        F.count(F.lit(1)).alias("total_applications"),
        distinct_count("bsnhash").alias("total_students"),
        F.count_if(F.col("is_enrolled")).alias("enrolled_applications"),
        enrolled_rate(F.col("is_enrolled"), 1.0).alias("average_conversion_rate"),
    ).withColumn("applications_per_student",
                 pct(F.col("total_applications"), F.col("total_students"), 1.0))


def institution_stats(apps: DataFrame, by=()) -> DataFrame:
    """Per institution: applications, conversion (fraction) and students."""
    return apps.groupBy(*by, INSTITUTION).agg(
        F.count(F.lit(1)).alias("applications"),
        enrolled_rate(F.col("is_enrolled"), 1.0).alias("conversion_rate"),
        distinct_count("bsnhash").alias("students"),
    )


def conversion_by_pattern(apps: DataFrame, by=()) -> DataFrame:
    """Conversion per multiple-application pattern."""
    require_columns(apps, ["applications_is_multiple_within_institution",
                           "applications_is_multiple_across_institutions"],
                    "conversion_by_pattern")
    return with_pattern(apps).groupBy(*by, "pattern_type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_enrolled")).alias("enrolled"),
        enrolled_rate(F.col("is_enrolled")).alias("conversion_rate"),
    )


def _per_student_year(apps: DataFrame, by=()) -> DataFrame:
    """One row per (schooljaar, bsnhash) with its application count and
    whether any application enrolled.  Applications are partitioned on the
    student-year key already, so this adds no exchange.  With ``by`` only the
    applications within a group (an institution, say) count."""
    number = F.count(F.lit(1)) if by else F.max("applications_total_number")
    return apps.groupBy(*by, "schooljaar", "bsnhash").agg(
        number.alias("applications_total_number"),
        F.bool_or(F.coalesce(F.col("is_enrolled"), F.lit(False))).alias("converted"))


def application_count_distribution(apps: DataFrame, max_count: int = 10) -> DataFrame:
    """Students per year and number of applications, with their share of the
    year's students.  Counts above ``max_count`` are dropped after the share
    is taken."""
    counts = (_per_student_year(apps)
              .groupBy("schooljaar", "applications_total_number")
              .agg(F.count(F.lit(1)).alias("students")))
    year = Window.partitionBy("schooljaar")
    return (counts.withColumn("students_pct",
                              pct(F.col("students"), F.sum("students").over(year)))
            .where(F.col("applications_total_number") <= max_count))


def conversion_by_count(apps: DataFrame, max_count: int = 10, by=()) -> DataFrame:
    """Student- and application-level conversion per number of applications."""
    return (_per_student_year(apps, by)
            .where(F.col("applications_total_number") <= max_count)
            .groupBy(*by, "schooljaar", "applications_total_number")
            .agg(F.count(F.lit(1)).alias("students"),
                 F.count_if("converted").alias("converted_students"))
            .withColumns({
                "student_conversion_rate": pct(F.col("converted_students"), F.col("students")),
                "application_conversion_rate": pct(
                    F.col("converted_students"),
                    F.col("students") * F.col("applications_total_number")),
            }))


def pattern_rates_by_year(apps: DataFrame) -> DataFrame:
    """Conversion per pattern and year plus the pattern's unweighted mean."""
    per_year = conversion_by_pattern(apps, by=("schooljaar",))
    return per_year.withColumn(
        "mean_rate_over_years",
        F.avg("conversion_rate").over(Window.partitionBy("pattern_type")))


def enrolment_contribution(apps: DataFrame) -> DataFrame:
    """Enrolments per year and pattern as a share of all that year's
    applications."""
    per = (with_pattern(apps).groupBy("schooljaar", "pattern_type")
           .agg(F.count_if(F.col("is_enrolled")).alias("enrolled"),
                F.count(F.lit(1)).alias("_apps")))
    year = Window.partitionBy("schooljaar")
    return (per.withColumn("contribution_pct", pct(F.col("enrolled"), F.sum("_apps").over(year)))
            .drop("_apps"))


def monthly_activity(events: DataFrame, start_month: int = 10, by=()) -> DataFrame:
    """Per year and academic month: events, students, enrolment events."""
    d = F.to_date("begindatum")
    return (events.where(F.col("begindatum").isNotNull())
            .withColumn("academic_month", cal.academic_month(d, start_month))
            .groupBy(*by, "schooljaar", "academic_month")
            .agg(F.count(F.lit(1)).alias("applications"),
                 distinct_count("bsnhash").alias("unique_students"),
                 F.count_if(_is_enrolled_event()).alias("conversions"))
            .withColumns({
                "conversion_rate": pct(F.col("conversions"), F.col("applications")),
                "month_label": cal.month_label(F.col("academic_month"), start_month),
            }))


def monthly_cohorts(apps: DataFrame) -> DataFrame:
    """Applications by the month of their first dated event.

    Needs ``first_date`` (``collapse_events(keep_dates=True)``).
    """
    require_columns(apps, ["first_date"], "monthly_cohorts")
    first_month = F.trunc("first_date", "month")
    return (apps.where(F.col("first_date").isNotNull())
            .withColumn("first_month", first_month)
            .withColumn("academic_year", F.when(F.month("first_month") >= 10, F.col("schooljaar"))
                        .otherwise(F.col("schooljaar") - 1))
            .groupBy("academic_year", "first_month")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.count_if(F.col("is_enrolled")).alias("conversions"),
                 enrolled_rate(F.col("is_enrolled")).alias("conversion_rate")))


def enrolment_counts(events: DataFrame) -> DataFrame:
    """ENROLLED events per year, track, institution and programme."""
    return (events.where(F.col("status") == ENROLLED)
            .groupBy("schooljaar", "leertrajectmbo", INSTITUTION, "opleidingcode")
            .agg(F.count(F.lit(1)).alias("enrolled_events")))


def source_mix(events: DataFrame) -> DataFrame:
    return events.groupBy("schooljaar", "statussource").agg(F.count(F.lit(1)).alias("events"))


def track_mix(apps: DataFrame) -> DataFrame:
    """Count and share of each track history, per year and over all years.

    One aggregation per (year, history); the all-years rows re-aggregate that
    small table instead of scanning the applications again.
    """
    per_year = (apps.groupBy("schooljaar", F.col("leertrajectmbo").alias("track_history"))
                .agg(F.count(F.lit(1)).alias("applications")))
    overall = (per_year.groupBy("track_history").agg(F.sum("applications").alias("applications"))
               .withColumns({"scope": F.lit("all"), "schooljaar": F.lit(None).cast("int")}))
    both = per_year.withColumn("scope", F.lit("year")).unionByName(overall)
    w = Window.partitionBy("scope", "schooljaar")
    return (both.withColumn("share_pct", pct(F.col("applications"), F.sum("applications").over(w)))
            .select("scope", "schooljaar", "track_history", "applications", "share_pct"))


def track_switch_rate(apps: DataFrame) -> DataFrame:
    changed = F.coalesce(F.col("leertrajectmbo").contains(","), F.lit(False))
    per = apps.groupBy(changed.alias("track_changed")).agg(F.count(F.lit(1)).alias("applications"))
    total = apps.agg(F.count(F.lit(1)).alias("_all"))
    return (attach_one_row(per, total)
            .withColumn("share_pct", rounded(pct(F.col("applications"), F.col("_all")), 1))
            .drop("_all"))


def yearly_metrics(events: DataFrame) -> DataFrame:
    """Events, students and ENROLLED share per registered and per derived
    year, from a single scan: each event is emitted once per year kind and
    aggregated in one pass."""
    require_columns(events, ["schooljaar", "schooljaar_afgeleid"], "yearly_metrics")
    kinds = F.array(
        F.struct(F.lit("registered").alias("year_kind"), F.col("schooljaar").alias("year")),
        F.struct(F.lit("derived").alias("year_kind"),
                 F.col("schooljaar_afgeleid").alias("year")))
    return (events.select(F.inline(kinds), "bsnhash", "status")
            .groupBy("year_kind", "year")
            .agg(F.count(F.lit(1)).alias("events"),
                 distinct_count("bsnhash").alias("students"),
                 pct(F.count_if(_is_enrolled_event()), F.count(F.lit(1)), 1.0)
                 .alias("enrolled_share")))


def dataset_overview(events: DataFrame) -> DataFrame:
    d = F.to_date("begindatum")
    return events.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("bsnhash").alias("students"),
        F.count_distinct("opleidingcode").alias("programmes"),
        F.count_distinct(INSTITUTION).alias("institutions"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        pct(F.count_if(_is_enrolled_event()), F.count(F.lit(1)), 1.0).alias("enrolled_share"),
    )


def institution_directory(institutions: DataFrame) -> DataFrame:
    """Distinct usable (code, name) pairs, sorted; values are not trimmed."""
    usable = (F.col("BRIN").isNotNull() & F.col("school").isNotNull()
              & (F.trim("BRIN") != "") & (F.trim("school") != ""))
    return (institutions.where(usable)
            .select(F.col("BRIN").alias("brin_code"), F.col("school").alias("school_name"))
            .distinct().orderBy("brin_code", "school_name"))


def active_institutions(events: DataFrame, min_applications: int = 50) -> DataFrame:
    """Institution codes with at least ``min_applications`` events."""
    return (events.where(F.col(INSTITUTION).isNotNull())
            .groupBy(INSTITUTION).agg(F.count(F.lit(1)).alias("events"))
            .where(F.col("events") >= min_applications)
            .orderBy(F.desc("events"), F.asc(INSTITUTION)))


def applications_per_student(events: DataFrame, institutions: DataFrame) -> DataFrame:
    """Per school name: distinct student-years, distinct applications, ratio."""
    from intakeflow.operators.enrich import attach_school

    named = attach_school(events, institutions).where(F.col("school").isNotNull())
    return (named.groupBy("school")
            .agg(distinct_count("bsnhash", "schooljaar", INSTITUTION).alias("students"),
                 distinct_count("bsnhash", "schooljaar", "opleidingcode", INSTITUTION)
                 .alias("applications"))
            .withColumn("ratio", pct(F.col("applications"), F.col("students"), 1.0))
            .orderBy(F.desc("ratio"), F.asc("school")))


def select_institutions(directory: DataFrame, wanted: DataFrame) -> DataFrame:
    """Directory rows for the codes in ``wanted`` (``brin_code``), and the codes that
    are absent.  Repeated codes count once."""
    wanted = wanted.where("brin_code is not null").distinct()
    found = directory.join(wanted, "brin_code", "left_semi").withColumn("found", F.lit(True))
    missing = (wanted.join(directory, "brin_code", "left_anti")
               .withColumns({"school_name": F.lit(None).cast("string"), "found": F.lit(False)}))
    return found.unionByName(missing).select("brin_code", "school_name", "found")


def metrics_long(table: DataFrame, id_columns, metrics=None) -> DataFrame:
    """Reshape metric columns to (metric, value) rows, one per id and metric.

    ``metrics`` defaults to every numeric column that is not an id; values
    become doubles so that counts and rates share one column.
    """
    ids = list(id_columns)
    numeric = ("int", "bigint", "double", "float", "smallint", "tinyint", "decimal")
    if metrics is None:
        metrics = [n for n, t in table.dtypes if n not in ids and t.split("(")[0] in numeric]
    cast = table.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot(ids, list(metrics), "metric", "value")


def filter_institutions(events: DataFrame, codes=None) -> DataFrame:
    """Keep events whose institution code is exactly one of ``codes``.

    Without a list every event stays, those without a code too; an empty list
    keeps none.
    """
    return events if codes is None else events.where(F.col(INSTITUTION).isin(*codes))


def filter_years(events: DataFrame, years=(2023, 2024)):
    """Keep events of the chosen registered years.

    Returns ``(kept_events, report)``: the report is one row with all rows,
    kept rows and the kept share, computed in one pass.
    """
    keep = F.col("schooljaar").isin(*years)
    kept = events.where(keep)
    report = events.agg(F.count(F.lit(1)).alias("rows_total"),
                        F.count_if(F.coalesce(keep, F.lit(False))).alias("rows_kept"))
    report = report.withColumn("share_kept", pct(F.col("rows_kept"), F.col("rows_total"), 1.0))
    return kept, report


# Forward stages of an application, in funnel order.  An application has
# reached a stage when its best status rank is at least that stage's rank, so
# skipping a stage (SUBMITTED straight to OFFERED) still counts as passing it.
FUNNEL_STAGES = ["SUBMITTED", "RECEIVED", "OFFERED", "ENROLLED"]


def status_funnel(events: DataFrame, by=(INSTITUTION, "schooljaar")) -> DataFrame:
    """Per group: applications, and per funnel stage the applications that
    reached it, as a percent of all applications and of the previous stage.

    Two partial aggregations: events to each application's best status rank
    (on the full application key, so no student or institution is one
    task), then applications to per-group stage counts.  The long form comes
    from a per-row ``inline`` of at most four stages, with no window.
    """
    by = list(by)
    require_columns(events, APP_KEYS + ["status"] + by, "status_funnel")
    best = (events.groupBy(*dict.fromkeys(APP_KEYS + by))
            .agg(F.max(status_numeric(F.col("status"))).alias("_best")))
    counts = [F.count_if(F.col("_best") >= STATUS_RANKS[s]).alias(f"_reached_{s}")
              for s in FUNNEL_STAGES]
    per = best.groupBy(*by).agg(F.count(F.lit(1)).alias("applications"), *counts)
    stages = []
    for i, s in enumerate(FUNNEL_STAGES):
        previous = F.col("applications") if i == 0 else F.col(f"_reached_{FUNNEL_STAGES[i - 1]}")
        stages.append(F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"),
                               F.col(f"_reached_{s}").alias("reached"),
                               previous.alias("_previous")))
    out = per.select(*by, "applications", F.inline(F.array(*stages)))
    return out.select(*by, "stage_order", "stage", "applications", "reached",
                      pct(F.col("reached"), F.col("applications")).alias("share_of_applications"),
                      pct(F.col("reached"), F.col("_previous")).alias("share_of_previous_stage"))


# Stage pairs whose lead time is measured: each forward step, and the whole
# way from submission to enrolment.
LEAD_TIME_PAIRS = [("SUBMITTED", "RECEIVED"), ("RECEIVED", "OFFERED"), ("OFFERED", "ENROLLED"),
                   ("SUBMITTED", "ENROLLED")]


def stage_lead_times(events: DataFrame, by=(INSTITUTION, "schooljaar")) -> DataFrame:
    """Per group and stage pair: applications that have both stages, and the
    mean, quartiles and median of the days from the first event of the one
    stage to the first event of the other.

    Quartiles are exact (linear interpolation between ranks).  Spark's
    ``percentile`` keeps a count per distinct value and merges those counts
    map-side, so a large institution costs memory in proportion to its
    distinct day counts (a few hundred), not to its applications.  Negative
    lead times (a later stage dated before an earlier one) are kept: they
    show dirty dates.
    """
    by = list(by)
    require_columns(events, APP_KEYS + ["status", "begindatum"] + by, "stage_lead_times")
    d = F.to_date("begindatum")
    stages = sorted({s for pair in LEAD_TIME_PAIRS for s in pair}, key=FUNNEL_STAGES.index)
    firsts = (events.groupBy(*dict.fromkeys(APP_KEYS + by))
              .agg(*[F.min(F.when(F.col("status") == s, d)).alias(f"_first_{s}")
                     for s in stages]))
    pairs = F.array(*[F.struct(F.lit(a).alias("from_stage"), F.lit(b).alias("to_stage"),
                               F.datediff(F.col(f"_first_{b}"), F.col(f"_first_{a}"))
                               .alias("days"))
                      for a, b in LEAD_TIME_PAIRS])
    steps = firsts.select(*by, F.inline(pairs)).where(F.col("days").isNotNull())
    quartiles = F.percentile(F.col("days"), [0.25, 0.5, 0.75])
    return (steps.groupBy(*by, "from_stage", "to_stage")
            .agg(F.count(F.lit(1)).alias("applications"), F.avg("days").alias("mean_days"),
                 quartiles.alias("_q"))
            .select(*by, "from_stage", "to_stage", "applications", "mean_days",
                    F.col("_q")[0].alias("p25_days"), F.col("_q")[1].alias("median_days"),
                    F.col("_q")[2].alias("p75_days")))


# Reference SQL (DuckDB dialect, tables as views); tests compare the Spark
# operators with it.  Statements over applications continue the collapse.

_RATE = "100.0 * count(*) FILTER (WHERE is_enrolled) / NULLIF(count(is_enrolled), 0)"

SUMMARY_STATS_SQL = _APPS + f"""
SELECT count(*) AS total_applications,
       count(DISTINCT coalesce(bsnhash, chr(0))) AS total_students,
       count(*) FILTER (WHERE is_enrolled) AS enrolled_applications,
       avg(CAST(is_enrolled AS DOUBLE)) AS average_conversion_rate,
       count(*) / count(DISTINCT coalesce(bsnhash, chr(0))) AS applications_per_student
FROM apps_flagged
"""

INSTITUTION_STATS_SQL = _APPS + """
SELECT instellingserkenningscode, count(*) AS applications,
       avg(CAST(is_enrolled AS DOUBLE)) AS conversion_rate,
       count(DISTINCT coalesce(bsnhash, chr(0))) AS students
FROM apps_flagged GROUP BY 1
"""

CONVERSION_BY_PATTERN_SQL = _APPS + f"""
SELECT pattern_type, count(*) AS total, count(*) FILTER (WHERE is_enrolled) AS enrolled,
       {_RATE} AS conversion_rate
FROM apps_flagged GROUP BY 1
"""

APPLICATION_COUNT_DISTRIBUTION_SQL = _APPS + """
, sy AS (SELECT DISTINCT schooljaar, bsnhash, applications_total_number FROM apps_flagged),
c AS (SELECT schooljaar, applications_total_number, count(*) AS students FROM sy GROUP BY 1, 2),
s AS (SELECT *, 100.0 * students / sum(students) OVER (PARTITION BY schooljaar) AS students_pct
      FROM c)
SELECT * FROM s WHERE applications_total_number <= 10
"""

CONVERSION_BY_COUNT_SQL = _APPS + """
, sy AS (SELECT schooljaar, bsnhash, max(applications_total_number) AS n,
                bool_or(coalesce(is_enrolled, false)) AS conv
         FROM apps_flagged GROUP BY 1, 2)
SELECT schooljaar, n AS applications_total_number, count(*) AS students,
       count(*) FILTER (WHERE conv) AS converted_students,
       100.0 * count(*) FILTER (WHERE conv) / count(*) AS student_conversion_rate,
       100.0 * count(*) FILTER (WHERE conv) / (count(*) * n) AS application_conversion_rate
FROM sy WHERE n <= 10 GROUP BY schooljaar, n
"""

PATTERN_RATES_BY_YEAR_SQL = _APPS + f"""
, p AS (SELECT schooljaar, pattern_type, count(*) AS total,
               count(*) FILTER (WHERE is_enrolled) AS enrolled, {_RATE} AS conversion_rate
        FROM apps_flagged GROUP BY 1, 2)
SELECT *, avg(conversion_rate) OVER (PARTITION BY pattern_type) AS mean_rate_over_years FROM p
"""

ENROLMENT_CONTRIBUTION_SQL = _APPS + """
, p AS (SELECT schooljaar, pattern_type, count(*) FILTER (WHERE is_enrolled) AS enrolled,
               count(*) AS n FROM apps_flagged GROUP BY 1, 2)
SELECT schooljaar, pattern_type, enrolled,
       100.0 * enrolled / sum(n) OVER (PARTITION BY schooljaar) AS contribution_pct
FROM p
"""

MONTHLY_ACTIVITY_SQL = """
WITH m AS (
  SELECT *, CAST(CASE WHEN month(begindatum) >= 10 THEN month(begindatum) - 9
                      ELSE month(begindatum) + 3 END AS INT) AS academic_month
  FROM status_events WHERE begindatum IS NOT NULL)
SELECT schooljaar, academic_month,
       strftime(make_date(2000, CAST(CASE WHEN academic_month <= 3 THEN academic_month + 9
                                          ELSE academic_month - 3 END AS BIGINT), 1), '%b')
         AS month_label,
       count(*) AS applications, count(DISTINCT coalesce(bsnhash, chr(0))) AS unique_students,
       count(*) FILTER (WHERE status = 'ENROLLED') AS conversions,
       100.0 * count(*) FILTER (WHERE status = 'ENROLLED') / count(*) AS conversion_rate
FROM m GROUP BY schooljaar, academic_month
"""

MONTHLY_COHORTS_SQL = _APPS + f"""
, c AS (SELECT *, CAST(date_trunc('month', first_date) AS DATE) AS fm
        FROM apps_flagged WHERE first_date IS NOT NULL)
SELECT CAST(CASE WHEN month(fm) >= 10 THEN schooljaar ELSE schooljaar - 1 END AS INT)
         AS academic_year,
       fm AS first_month, count(*) AS applications,
       count(*) FILTER (WHERE is_enrolled) AS conversions, {_RATE} AS conversion_rate
FROM c GROUP BY 1, 2
"""

ENROLMENT_COUNTS_SQL = """
SELECT schooljaar, leertrajectmbo, instellingserkenningscode, opleidingcode,
       count(*) AS enrolled_events
FROM status_events WHERE status = 'ENROLLED' GROUP BY 1, 2, 3, 4
"""

SOURCE_MIX_SQL = """
SELECT schooljaar, statussource, count(*) AS events FROM status_events GROUP BY 1, 2
"""

TRACK_MIX_SQL = _APPS + """
, y AS (SELECT 'year' AS scope, schooljaar, leertrajectmbo AS track_history,
               count(*) AS applications FROM apps_flagged GROUP BY 2, 3),
a AS (SELECT 'all' AS scope, CAST(NULL AS INT) AS schooljaar, leertrajectmbo AS track_history,
             count(*) AS applications FROM apps_flagged GROUP BY 3),
u AS (SELECT * FROM y UNION ALL SELECT * FROM a)
SELECT *, 100.0 * applications / sum(applications) OVER (PARTITION BY scope, schooljaar)
         AS share_pct
FROM u
"""

TRACK_SWITCH_RATE_SQL = _APPS + """
, t AS (SELECT coalesce(contains(leertrajectmbo, ','), false) AS track_changed FROM apps_flagged)
SELECT track_changed, count(*) AS applications,
       round_even(100.0 * count(*) / (SELECT count(*) FROM t), 1) AS share_pct
FROM t GROUP BY 1
"""

YEARLY_METRICS_SQL = _REPAIRED + """
, k AS (SELECT 'registered' AS year_kind, schooljaar AS year, bsnhash, status FROM repaired
        UNION ALL
        SELECT 'derived', schooljaar_afgeleid, bsnhash, status FROM repaired)
SELECT year_kind, year, count(*) AS events, count(DISTINCT coalesce(bsnhash, chr(0))) AS students,
       count(*) FILTER (WHERE status = 'ENROLLED') / count(*) AS enrolled_share
FROM k GROUP BY 1, 2
"""

DATASET_OVERVIEW_SQL = """
SELECT count(*) AS "rows", count(DISTINCT bsnhash) AS students,
       count(DISTINCT opleidingcode) AS programmes,
       count(DISTINCT instellingserkenningscode) AS institutions,
       min(CAST(begindatum AS DATE)) AS first_date, max(CAST(begindatum AS DATE)) AS last_date,
       count(*) FILTER (WHERE status = 'ENROLLED') / count(*) AS enrolled_share
FROM status_events
"""

INSTITUTION_DIRECTORY_SQL = """
SELECT DISTINCT BRIN AS brin_code, school AS school_name FROM institutions
WHERE BRIN IS NOT NULL AND school IS NOT NULL AND trim(BRIN) <> '' AND trim(school) <> ''
"""

ACTIVE_INSTITUTIONS_SQL = """
SELECT instellingserkenningscode, count(*) AS events FROM status_events
WHERE instellingserkenningscode IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
"""

APPLICATIONS_PER_STUDENT_SQL = """
WITH inst AS (SELECT BRIN, min(school) AS school FROM institutions
              WHERE BRIN IS NOT NULL GROUP BY 1),
e AS (SELECT e.*, i.school FROM status_events e
      JOIN inst i ON e.instellingserkenningscode = i.BRIN WHERE i.school IS NOT NULL),
k AS (SELECT school,
             concat_ws(chr(1), coalesce(bsnhash, chr(0)), coalesce(CAST(schooljaar AS VARCHAR), chr(0)),
                       coalesce(instellingserkenningscode, chr(0))) AS sk,
             concat_ws(chr(1), coalesce(bsnhash, chr(0)), coalesce(CAST(schooljaar AS VARCHAR), chr(0)),
                       coalesce(opleidingcode, chr(0)), coalesce(instellingserkenningscode, chr(0)))
               AS ak
      FROM e),
g AS (SELECT school, count(DISTINCT sk) AS students, count(DISTINCT ak) AS applications
      FROM k GROUP BY 1)
SELECT school, students, applications, applications / students AS ratio FROM g
"""

FILTER_YEARS_SQL = """
SELECT count(*) AS rows_total, count(*) FILTER (WHERE schooljaar IN (2023, 2024)) AS rows_kept,
       count(*) FILTER (WHERE schooljaar IN (2023, 2024)) / count(*) AS share_kept
FROM status_events
"""


def _status_funnel_sql() -> str:
    reached = ",\n         ".join(
        f"count(*) FILTER (WHERE best >= {STATUS_RANKS[st]}) AS reached_{i + 1}"
        for i, st in enumerate(FUNNEL_STAGES))
    stages = "\n  UNION ALL ".join(
        f"SELECT instellingserkenningscode, schooljaar, {i + 1} AS stage_order, '{st}' AS stage, "
        f"applications, reached_{i + 1} AS reached, "
        f"{'applications' if i == 0 else f'reached_{i}'} AS previous FROM per"
        for i, st in enumerate(FUNNEL_STAGES))
    return f"""
WITH best AS (
  SELECT instellingserkenningscode, schooljaar, max({STATUS_NUMERIC_SQL}) AS best
  FROM status_events GROUP BY bsnhash, schooljaar, opleidingcode, instellingserkenningscode),
per AS (
  SELECT instellingserkenningscode, schooljaar, count(*) AS applications,
         {reached}
  FROM best GROUP BY 1, 2),
stages AS (
  {stages})
SELECT instellingserkenningscode, schooljaar, stage_order, stage, applications, reached,
       100.0 * reached / NULLIF(applications, 0) AS share_of_applications,
       100.0 * reached / NULLIF(previous, 0) AS share_of_previous_stage
FROM stages
"""


STATUS_FUNNEL_SQL = _status_funnel_sql()


def _stage_lead_times_sql() -> str:
    stages = sorted({s for pair in LEAD_TIME_PAIRS for s in pair}, key=FUNNEL_STAGES.index)
    firsts = ",\n         ".join(
        f"min(CAST(begindatum AS DATE)) FILTER (WHERE status = '{st}') AS first_{st}"
        for st in stages)
    pairs = "\n  UNION ALL ".join(
        f"SELECT instellingserkenningscode, schooljaar, '{a}' AS from_stage, '{b}' AS to_stage, "
        f"date_diff('day', first_{a}, first_{b}) AS days FROM firsts"
        for a, b in LEAD_TIME_PAIRS)
    return f"""
WITH firsts AS (
  SELECT instellingserkenningscode, schooljaar,
         {firsts}
  FROM status_events GROUP BY bsnhash, schooljaar, opleidingcode, instellingserkenningscode),
pairs AS (
  {pairs})
SELECT instellingserkenningscode, schooljaar, from_stage, to_stage, count(*) AS applications,
       avg(days) AS mean_days, quantile_cont(days, 0.25) AS p25_days,
       quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.75) AS p75_days
FROM pairs WHERE days IS NOT NULL GROUP BY 1, 2, 3, 4
"""


STAGE_LEAD_TIMES_SQL = _stage_lead_times_sql()
