"""From events to applications.

An application (APP) is (bsnhash, schooljaar, opleidingcode,
instellingserkenningscode); a student-year (SY) is (bsnhash, schooljaar).
Nulls are values of their own in both keys.

Plan shape: events with a student id are hash-partitioned once on the SY
key.  The groupBy on the APP key (a superset of SY) and every window over SY
or over SY plus institution reuse that partitioning, so collapsing and
counting applications per student-year costs a single exchange of the event
log.  A real student's year holds tens of events at most; the known hot keys
(one institution, school year 0) are never partition keys here.  Events
without a student id, and events of a student-year found hot by a sample
(see :class:`~intakeflow.operators.common.HotKeyRule`), are grouped on the
full application key instead, so they are not all sent to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.operators.common import DEFAULT_HOT_KEYS, HotKeyRule, join_null_safe, split_hot
from intakeflow.schema import APP_KEYS, INSTITUTION, SY_KEYS, require_columns

LEVELS = {
    "full": APP_KEYS,
    "institution": ["bsnhash", "schooljaar", INSTITUTION],
    "student": SY_KEYS,
}

COUNT_COLUMNS = [
    "applications_total_number", "applications_total_number_within_institution",
    "applications_total_number_of_institutions",
]
COLLAPSE_COLUMNS = [
    "application_duration_days", "statusses", "is_enrolled", "leertrajectmbo",
    "statussource", *COUNT_COLUMNS, "applications_is_multiple",
    "applications_is_multiple_within_institution",
    "applications_is_multiple_across_institutions",
]


def _ordered_values(order: Column, value: Column, skip_nulls: bool) -> Column:
    """collect_list of ``value`` sorted by ``order`` (a struct).

    The field is read from the sorted array of structs directly (a
    generated expression, no per-element lambda)."""
    item = F.struct(order.alias("o"), value.alias("v"))
    if skip_nulls:
        item = F.when(value.isNotNull(), item)
    return F.array_sort(F.collect_list(item)).getField("v")


def _joined_or_null(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def three_valued_enrolled(status: Column) -> Column:
    """Aggregate: true if any status is exactly ENROLLED; otherwise null if
    any status is null; otherwise false."""
    any_enrolled = F.bool_or(F.coalesce(status == "ENROLLED", F.lit(False)))
    any_null = F.bool_or(status.isNull())
    return F.when(any_enrolled, True).when(any_null, F.lit(None)).otherwise(False)


def pattern_type(within: Column, across: Column) -> Column:
    """Multiple-application pattern from the two flags."""
    return (F.when(within & across, "within_and_across")
            .when(within, "within").when(across, "across").otherwise("single"))


def collapse_events(events: DataFrame, level: str = "full", extra_keys=(),
                    order_by=("event_seq",), keep_dates: bool = False,
                    hot: HotKeyRule = DEFAULT_HOT_KEYS) -> DataFrame:
    """One row per application (or per institution- or student-level key).

    * ``application_duration_days``: days between the first and last dated event
    * ``statusses``: every status in ``order_by`` order, null written 'NA'
    * ``is_enrolled``: three-valued, see :func:`three_valued_enrolled`
    * ``leertrajectmbo``, ``statussource``: distinct non-null values in order of
      first appearance, joined by ', '
    * multiplicity counts per student-year (see :func:`multiplicity_flags`)

    ``extra_keys`` refine the key (age band, postcode, ...); the student-year
    counts then count groups of the refined key.  ``keep_dates`` adds
    ``first_date`` and ``last_date``.
    """
    if level not in LEVELS:
        raise ValueError(f"unknown grouping level {level!r}; use one of {sorted(LEVELS)}")
    keys = list(LEVELS[level]) + list(extra_keys)
    require_columns(events, keys + ["event_seq", "status", "begindatum"], "collapse_events")
    order = F.struct(*[F.col(c) for c in order_by])
    d = F.to_date("begindatum")
    aggs = [
        F.datediff(F.max(d), F.min(d)).alias("application_duration_days"),
        F.array_join(_ordered_values(order, F.coalesce(F.col("status"), F.lit("NA")), False),
                     ", ").alias("statusses"),
        three_valued_enrolled(F.col("status")).alias("is_enrolled"),
        _joined_or_null(F.array_distinct(_ordered_values(
            order, F.col("leertrajectmbo"), True))).alias("leertrajectmbo"),
        _joined_or_null(F.array_distinct(_ordered_values(
            order, F.col("statussource"), True))).alias("statussource"),
    ]
    if keep_dates:
        aggs += [F.min(d).alias("first_date"), F.max(d).alias("last_date")]
    # Ordinary student-years: one exchange on the student-year serves the
    # groupBy and the student-year windows.  Rows without a student id, and
    # rows of a student-year with a very large number of rows, would all
    # hash to one partition, so they are grouped on the full key instead
    # (with partial aggregation before the exchange).  Their applications
    # number at most programmes x institutions per year, which bounds their
    # student-year windows; extra keys lift that bound, so then the counts are
    # aggregated and joined instead.
    ordinary, hot_rows = split_hot(events, SY_KEYS, hot)
    ordinary_apps = multiplicity_flags(
        ordinary.repartition(*SY_KEYS).groupBy(*keys).agg(*aggs), level)
    hot_apps = multiplicity_flags(hot_rows.groupBy(*keys).agg(*aggs), level,
                                  windows=not extra_keys)
    return ordinary_apps.unionByName(hot_apps)


def _count_by_join(apps: DataFrame, level: str) -> DataFrame:
    """The counts of :func:`multiplicity_flags` for student-years of any size:
    summed with partial aggregation and joined to the applications."""
    total, within, across = COUNT_COLUMNS
    keys = SY_KEYS + ([INSTITUTION] if level == "full" else [])
    per_key = apps.groupBy(*keys).agg(F.count(F.lit(1)).alias(within))
    per_year = per_key.groupBy(*SY_KEYS).agg(F.sum(within).alias(total),
                                             F.count(F.lit(1)).alias(across))
    if level != "full":
        return join_null_safe(apps, per_year.drop(across), SY_KEYS)
    return join_null_safe(apps, join_null_safe(per_key, per_year, SY_KEYS), keys)


def _count_by_window(apps: DataFrame, level: str) -> DataFrame:
    total, within, across = COUNT_COLUMNS
    sy = Window.partitionBy(*SY_KEYS)
    out = apps.withColumn(total, F.count(F.lit(1)).over(sy))
    if level != "full":
        return out
    return out.withColumns({
        within: F.count(F.lit(1)).over(Window.partitionBy(*SY_KEYS, INSTITUTION)),
        across: F.size(F.collect_set(F.struct(F.col(INSTITUTION))).over(sy)).cast("long"),
    })


def multiplicity_flags(apps: DataFrame, level: str = "full", windows: bool = True) -> DataFrame:
    """Applications per student-year, per student-year at the institution,
    institutions per student-year (null counts as one), and the three
    ``> 1`` flags.  Windows over the SY key reuse the SY partitioning; without
    ``windows`` no student-year has to fit into one task."""
    out = (_count_by_window if windows else _count_by_join)(apps, level)
    total, within, across = COUNT_COLUMNS
    if level in ("full", "institution"):
        out = out.withColumn("applications_is_multiple", F.col(total) > 1)
    if level == "full":
        out = out.withColumns({
            "applications_is_multiple_within_institution": F.col(within) > 1,
            "applications_is_multiple_across_institutions": F.col(across) > 1,
        })
    return out


def with_pattern(apps: DataFrame) -> DataFrame:
    require_columns(apps, ["applications_is_multiple_within_institution",
                           "applications_is_multiple_across_institutions"], "with_pattern")
    return apps.withColumn("pattern_type", pattern_type(
        F.col("applications_is_multiple_within_institution"),
        F.col("applications_is_multiple_across_institutions")))


def latest_attributes(events: DataFrame, attributes=("leeftijdscategorie", "postcodecijfers")
                      ) -> DataFrame:
    """Per application, attributes of the event on its latest date.

    Among events on that date the smallest ``event_seq`` wins; undated events
    are used only when the application has no dated event.
    """
    require_columns(events, APP_KEYS + ["event_seq", "begindatum", *attributes],
                    "latest_attributes")
    d = F.to_date("begindatum")
    rank = F.struct(d.isNotNull(), d, -F.col("event_seq"))
    picked = F.max_by(F.struct(*[F.col(a) for a in attributes]), rank).alias("_latest")
    return (events.groupBy(*APP_KEYS).agg(picked)
            .select(*APP_KEYS, *[F.col("_latest")[a].alias(a) for a in attributes]))


def application_school_year(events: DataFrame) -> DataFrame:
    """Per application, its repaired school year (the largest repaired year
    among its events); needs ``schooljaar_afgeleid``."""
    return events.groupBy(*APP_KEYS).agg(F.max("schooljaar_afgeleid").alias("schooljaar_afgeleid"))


# Reference SQL (DuckDB dialect, tables as views) stating what the collapse
# computes; tests compare the Spark operators with it.  Ends with the
# ``apps`` relation so that other statements can continue from it.
APPLICATIONS_SQL_CTE = """
WITH app_base AS (
  SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode,
         CAST(date_diff('day', min(CAST(begindatum AS DATE)), max(CAST(begindatum AS DATE))) AS INT)
           AS application_duration_days,
         string_agg(coalesce(status, 'NA'), ', ' ORDER BY event_seq) AS statusses,
         CASE WHEN bool_or(coalesce(status = 'ENROLLED', false)) THEN true
              WHEN bool_or(status IS NULL) THEN NULL ELSE false END AS is_enrolled,
         min(CAST(begindatum AS DATE)) AS first_date
  FROM status_events GROUP BY 1, 2, 3, 4
), track_first AS (
  SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode, leertrajectmbo AS v,
         min(event_seq) AS s
  FROM status_events WHERE leertrajectmbo IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), tracks AS (
  SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode,
         string_agg(v, ', ' ORDER BY s) AS leertrajectmbo
  FROM track_first GROUP BY 1, 2, 3, 4
), source_first AS (
  SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode, statussource AS v,
         min(event_seq) AS s
  FROM status_events WHERE statussource IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), sources AS (
  SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode,
         string_agg(v, ', ' ORDER BY s) AS statussource
  FROM source_first GROUP BY 1, 2, 3, 4
), app_joined AS (
  SELECT a.*, t.leertrajectmbo, s.statussource
  FROM app_base a
  LEFT JOIN tracks t ON a.bsnhash IS NOT DISTINCT FROM t.bsnhash
    AND a.schooljaar IS NOT DISTINCT FROM t.schooljaar
    AND a.opleidingcode IS NOT DISTINCT FROM t.opleidingcode
    AND a.instellingserkenningscode IS NOT DISTINCT FROM t.instellingserkenningscode
  LEFT JOIN sources s ON a.bsnhash IS NOT DISTINCT FROM s.bsnhash
    AND a.schooljaar IS NOT DISTINCT FROM s.schooljaar
    AND a.opleidingcode IS NOT DISTINCT FROM s.opleidingcode
    AND a.instellingserkenningscode IS NOT DISTINCT FROM s.instellingserkenningscode
), sy_inst AS (
  SELECT bsnhash, schooljaar,
         count(DISTINCT coalesce(instellingserkenningscode, chr(0))) AS n_inst
  FROM app_base GROUP BY 1, 2
), apps AS (
  SELECT j.*,
         count(*) OVER (PARTITION BY j.bsnhash, j.schooljaar) AS applications_total_number,
         count(*) OVER (PARTITION BY j.bsnhash, j.schooljaar, j.instellingserkenningscode)
           AS applications_total_number_within_institution,
         y.n_inst AS applications_total_number_of_institutions
  FROM app_joined j JOIN sy_inst y
    ON j.bsnhash IS NOT DISTINCT FROM y.bsnhash AND j.schooljaar IS NOT DISTINCT FROM y.schooljaar
), apps_flagged AS (
  SELECT *, applications_total_number > 1 AS applications_is_multiple,
         applications_total_number_within_institution > 1
           AS applications_is_multiple_within_institution,
         applications_total_number_of_institutions > 1
           AS applications_is_multiple_across_institutions,
         CASE WHEN applications_total_number_within_institution > 1
                   AND applications_total_number_of_institutions > 1 THEN 'within_and_across'
              WHEN applications_total_number_within_institution > 1 THEN 'within'
              WHEN applications_total_number_of_institutions > 1 THEN 'across'
              ELSE 'single' END AS pattern_type
  FROM apps
)
"""

COLLAPSE_EVENTS_SQL = APPLICATIONS_SQL_CTE + """
SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode, application_duration_days,
       statusses, is_enrolled, leertrajectmbo, statussource, applications_total_number,
       applications_total_number_within_institution, applications_total_number_of_institutions,
       applications_is_multiple, applications_is_multiple_within_institution,
       applications_is_multiple_across_institutions
FROM apps_flagged
"""

LATEST_ATTRIBUTES_SQL = """
SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode,
       arg_max_null(leeftijdscategorie, (begindatum IS NOT NULL, CAST(begindatum AS DATE), -event_seq))
         AS leeftijdscategorie,
       arg_max_null(postcodecijfers, (begindatum IS NOT NULL, CAST(begindatum AS DATE), -event_seq))
         AS postcodecijfers
FROM status_events GROUP BY 1, 2, 3, 4
"""

COLLAPSE_BY_ATTRIBUTES_SQL = """
WITH g AS (
  SELECT bsnhash, schooljaar, opleidingcode, instellingserkenningscode, leeftijdscategorie,
         postcodecijfers,
         CAST(date_diff('day', min(CAST(begindatum AS DATE)), max(CAST(begindatum AS DATE))) AS INT)
           AS application_duration_days,
         CASE WHEN bool_or(coalesce(status = 'ENROLLED', false)) THEN true
              WHEN bool_or(status IS NULL) THEN NULL ELSE false END AS is_enrolled
  FROM status_events GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, count(*) OVER (PARTITION BY bsnhash, schooljaar) AS applications_total_number FROM g
"""
