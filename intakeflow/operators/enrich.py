"""Derived event columns and the lookup joins.

Every function here keeps one row per input row: they are projections and
broadcast joins against the small lookups, so they add no shuffle of the
event log.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.functions import calendar as cal
from intakeflow.functions import postcode as pcf
from intakeflow.functions import schoolyear as syf
from intakeflow.functions import status as stf
from intakeflow.functions.text import whole_number
from intakeflow.schema import require_columns


def with_calendar(events: DataFrame, start_month: int = 10) -> DataFrame:
    """Add begindatum_parsed, created_date_parsed, week_of_year, year_of_date,
    academic_week and academic_month (all null for an undated row)."""
    require_columns(events, ["begindatum", "createdat"], "with_calendar")
    d = F.to_date("begindatum")
    return events.withColumns({
        "begindatum_parsed": d,
        "created_date_parsed": F.col("createdat").cast("timestamp_ntz"),
        "week_of_year": cal.week_of_year(d),
        "year_of_date": F.year(d),
        "academic_week": cal.academic_week(d, start_month),
        "academic_month": cal.academic_month(d, start_month),
    })


def with_status_rank(events: DataFrame) -> DataFrame:
    require_columns(events, ["status"], "with_status_rank")
    return events.withColumns({
        "status_numeric": stf.status_numeric(F.col("status")),
        "status_proper_case": stf.status_label(F.col("status")),
    })


def with_postcode_flags(events: DataFrame) -> DataFrame:
    require_columns(events, ["postcodecijfers"], "with_postcode_flags")
    pc = F.col("postcodecijfers")
    return events.withColumns({
        "valid_postcode": pcf.valid_postcode(pc),
        "postcode_4_numeriek": pcf.postcode_first_number(pc),
    })


def with_school_year(events: DataFrame) -> DataFrame:
    """Add the two candidate years and the repaired ``schooljaar_afgeleid``."""
    require_columns(events, ["schooljaar", "createdat", "startmoment"], "with_school_year")
    created, start = F.col("createdat"), F.col("startmoment")
    c = syf.created_school_year(created)
    s = syf.start_school_year(start)
    return (events
            .withColumns({"schooljaar_afgeleid_created": c,
                          "schooljaar_afgeleid_startmoment": s})
            .withColumn("schooljaar_afgeleid", syf.repaired_school_year(
                F.col("schooljaar"), F.col("schooljaar_afgeleid_created"),
                F.col("schooljaar_afgeleid_startmoment"), created, start)))


def with_school_year_simple(events: DataFrame, name: str = "schooljaar_afgeleid") -> DataFrame:
    """The report's shorter repair, with the status date standing in for the
    intended start date."""
    require_columns(events, ["schooljaar", "createdat", "begindatum"], "with_school_year_simple")
    created = F.col("createdat")
    return events.withColumn(name, syf.repaired_school_year_simple(
        F.col("schooljaar"), syf.created_school_year(created),
        syf.start_school_year(F.col("begindatum")), created))


def unique_programmes(programmes: DataFrame) -> DataFrame:
    """One name per programme code: the smallest non-null name.

    Deduplicating the lookup before the join guarantees the join never
    multiplies events, whatever repeats the lookup holds.
    """
    return (programmes.where(F.col("Opleidingcode").isNotNull())
            .groupBy("Opleidingcode").agg(F.min("Opleidingsnaam").alias("Opleidingsnaam")))


def unique_institutions(institutions: DataFrame) -> DataFrame:
    """One name per institution code (exact text): the smallest non-null name."""
    return (institutions.where(F.col("BRIN").isNotNull())
            .groupBy("BRIN").agg(F.min("school").alias("school")))


def dimension_key_check(programmes: DataFrame, institutions: DataFrame) -> DataFrame:
    """Keys that occur more than once in a lookup, with their name variety."""
    p = (programmes.groupBy(F.col("Opleidingcode").cast("string").alias("key"))
         .agg(F.count(F.lit(1)).alias("rows"),
              F.count_distinct("Opleidingsnaam").alias("distinct_names"))
         .withColumn("lookup", F.lit("programmes")))
    i = (institutions.groupBy(F.col("BRIN").alias("key"))
         .agg(F.count(F.lit(1)).alias("rows"),
              F.count_distinct("school").alias("distinct_names"))
         .withColumn("lookup", F.lit("institutions")))
    return (p.unionByName(i).where(F.col("rows") > 1)
            .select("lookup", "key", "rows", "distinct_names"))


def warn_on_duplicate_keys(programmes: DataFrame, institutions: DataFrame,
                           strict: bool = False) -> DataFrame:
    """Check the lookups before a join uses them.

    The check runs over the lookups only (bounded, fixed-size tables).  With
    ``strict`` a repeated key raises; otherwise it warns and the joins use the
    deduplicated lookups.  Returns the offending keys.
    """
    from intakeflow.sources.tables import DuplicateKeyError

    report = dimension_key_check(programmes, institutions)
    found = report.limit(20).collect()
    if found:
        listing = ", ".join(f"{r['lookup']}:{r['key']}" for r in found)
        if strict:
            raise DuplicateKeyError(f"lookup keys occur more than once: {listing}")
        warnings.warn(f"lookup keys occur more than once (first name kept): {listing}",
                      stacklevel=2)
    return report


def enrich(events: DataFrame, programmes: DataFrame, institutions: DataFrame) -> DataFrame:
    """Attach programme and institution names.

    ``opleidingcode_int`` is the trimmed code read as a number and truncated
    (null when not a number); rows with bad codes stay.  Both lookups are
    deduplicated first, so the row count is unchanged.  They are small and of
    fixed size; Spark broadcasts them when their estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge
    join otherwise.
    """
    require_columns(events, ["opleidingcode", "instellingserkenningscode"], "enrich")
    progs = unique_programmes(programmes).withColumnRenamed("Opleidingcode", "_prog_code")
    insts = unique_institutions(institutions).withColumnRenamed("BRIN", "_brin")
    e = events.withColumn("opleidingcode_int", whole_number(F.col("opleidingcode")))
    e = e.join(progs, e["opleidingcode_int"] == progs["_prog_code"], "left").drop("_prog_code")
    e = e.join(insts, e["instellingserkenningscode"] == insts["_brin"], "left").drop("_brin")
    return e


def enriched_events(events: DataFrame, programmes: DataFrame, institutions: DataFrame,
                    start_month: int = 10) -> DataFrame:
    """The enriched table: names, calendar, status, postcode and school year."""
    return (enrich(events, programmes, institutions)
            .transform(lambda d: with_calendar(d, start_month))
            .transform(with_status_rank)
            .transform(with_postcode_flags)
            .transform(with_school_year))


def attach_school(df: DataFrame, institutions: DataFrame) -> DataFrame:
    """Add ``school`` by exact institution code (smallest name on repeats)."""
    insts = unique_institutions(institutions).withColumnRenamed("BRIN", "_brin")
    return (df.join(insts, df["instellingserkenningscode"] == insts["_brin"], "left")
            .drop("_brin"))


def attach_programme_name(df: DataFrame, programmes: DataFrame) -> DataFrame:
    """Add ``Opleidingsnaam`` by the programme code read as a whole number."""
    progs = unique_programmes(programmes).withColumnRenamed("Opleidingcode", "_prog_code")
    d = df.withColumn("_code_int", whole_number(F.col("opleidingcode")))
    return (d.join(progs, d["_code_int"] == progs["_prog_code"], "left")
            .drop("_prog_code", "_code_int"))


# Reference SQL (DuckDB dialect, tables as views) for the derived columns;
# tests compare the Spark operators with it.
STATUS_NUMERIC_SQL = """CAST(CASE status WHEN 'ENROLLED' THEN 6 WHEN 'OFFERED' THEN 5
  WHEN 'RECEIVED' THEN 4 WHEN 'SUBMITTED' THEN 3 WHEN 'WITHDRAWN' THEN 2 WHEN 'REJECTED' THEN 1
  ELSE 0 END AS INT)"""
STATUS_LABEL_SQL = """CASE status WHEN 'ENROLLED' THEN 'Enrolled' WHEN 'OFFERED' THEN 'Offered'
  WHEN 'RECEIVED' THEN 'Received' WHEN 'SUBMITTED' THEN 'Submitted'
  WHEN 'WITHDRAWN' THEN 'Withdrawn' WHEN 'REJECTED' THEN 'Rejected' END"""
WEEK_SQL = "CAST((dayofyear(begindatum) - 1) // 7 + 1 AS INT)"
ACADEMIC_WEEK_SQL = ("CAST(CASE WHEN month(begindatum) >= 10 THEN (dayofyear(begindatum) - 1) // 7 + 1"
                     " - 39 ELSE (dayofyear(begindatum) - 1) // 7 + 1 + 13 END AS INT)")
ACADEMIC_MONTH_SQL = ("CAST(CASE WHEN month(begindatum) >= 10 THEN month(begindatum) - 9"
                      " ELSE month(begindatum) + 3 END AS INT)")
VALID_POSTCODE_SQL = "coalesce(regexp_full_match(postcodecijfers, '[0-9]{4}'), false)"
PROGRAMME_CODE_INT_SQL = r"""CASE WHEN regexp_full_match(trim(opleidingcode),
  '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN TRY_CAST(trunc(TRY_CAST(trim(opleidingcode) AS DOUBLE)) AS INT) END"""

SCHOOL_YEAR_SQL_CTE = """
WITH candidates AS (
  SELECT *,
    CAST(year(createdat) + CASE WHEN month(createdat) >= 10 THEN 1 ELSE 0 END AS INT)
      AS schooljaar_afgeleid_created,
    CAST(year(startmoment) - CASE WHEN month(startmoment) < 8 THEN 1 ELSE 0 END AS INT)
      AS schooljaar_afgeleid_startmoment
  FROM status_events
), repaired AS (
  SELECT *, CAST(CASE
    WHEN schooljaar = schooljaar_afgeleid_startmoment AND schooljaar = schooljaar_afgeleid_created
      THEN schooljaar
    WHEN schooljaar = 0 THEN schooljaar_afgeleid_created
    WHEN schooljaar = schooljaar_afgeleid_startmoment AND schooljaar_afgeleid_created = schooljaar - 1
      AND month(createdat) IN (8, 9) THEN schooljaar
    WHEN schooljaar = schooljaar_afgeleid_startmoment AND schooljaar_afgeleid_created = schooljaar + 1
      AND month(createdat) = 10 AND day(createdat) = 1 THEN schooljaar
    WHEN schooljaar = schooljaar_afgeleid_startmoment AND schooljaar_afgeleid_created = schooljaar + 1
      AND CAST(createdat AS DATE) < startmoment THEN schooljaar
    WHEN schooljaar = schooljaar_afgeleid_startmoment AND schooljaar_afgeleid_created > schooljaar + 1
      AND month(createdat) = 10 AND day(createdat) = 1 THEN schooljaar_afgeleid_created - 1
    WHEN schooljaar_afgeleid_created > schooljaar THEN schooljaar_afgeleid_created
    ELSE schooljaar END AS INT) AS schooljaar_afgeleid
  FROM candidates
)
"""

SIMPLE_SCHOOL_YEAR_SQL_CTE = """
WITH simple_candidates AS (
  SELECT *,
    CAST(year(createdat) + CASE WHEN month(createdat) >= 10 THEN 1 ELSE 0 END AS INT) AS c_year,
    CAST(year(begindatum) - CASE WHEN month(begindatum) < 8 THEN 1 ELSE 0 END AS INT) AS s_year
  FROM status_events
), simple_repaired AS (
  SELECT *, CAST(CASE
    WHEN schooljaar = s_year AND schooljaar = c_year THEN schooljaar
    WHEN schooljaar = 0 THEN c_year
    WHEN schooljaar = s_year AND c_year = schooljaar - 1 AND month(createdat) IN (8, 9) THEN schooljaar
    WHEN schooljaar = s_year AND c_year = schooljaar + 1 AND month(createdat) = 10
      AND day(createdat) = 1 THEN schooljaar
    ELSE coalesce(c_year, schooljaar) END AS INT) AS schooljaar_afgeleid
  FROM simple_candidates
)
"""

ACADEMIC_CALENDAR_SQL = f"""
SELECT event_seq, CAST(begindatum AS DATE) AS begindatum_parsed, createdat AS created_date_parsed,
       {WEEK_SQL} AS week_of_year, CAST(year(begindatum) AS INT) AS year_of_date,
       {ACADEMIC_WEEK_SQL} AS academic_week, {ACADEMIC_MONTH_SQL} AS academic_month
FROM status_events
"""

STATUS_RANK_SQL = f"""
SELECT event_seq, {STATUS_NUMERIC_SQL} AS status_numeric, {STATUS_LABEL_SQL} AS status_proper_case
FROM status_events
"""

POSTCODE_FLAGS_SQL = rf"""
SELECT event_seq, {VALID_POSTCODE_SQL} AS valid_postcode,
       TRY_CAST(nullif(regexp_extract(postcodecijfers, '-?[0-9]+(\.[0-9]+)?', 0), '') AS DOUBLE)
         AS postcode_4_numeriek
FROM status_events
"""

RECONCILE_SCHOOL_YEAR_SQL = SCHOOL_YEAR_SQL_CTE + """
SELECT event_seq, schooljaar_afgeleid_created, schooljaar_afgeleid_startmoment, schooljaar_afgeleid
FROM repaired
"""

RECONCILE_SCHOOL_YEAR_SIMPLE_SQL = SIMPLE_SCHOOL_YEAR_SQL_CTE + """
SELECT event_seq, schooljaar_afgeleid FROM simple_repaired
"""

PREPARE_ENRICHED_EVENTS_SQL = SCHOOL_YEAR_SQL_CTE + f"""
, prog AS (SELECT Opleidingcode, min(Opleidingsnaam) AS Opleidingsnaam FROM programmes
           WHERE Opleidingcode IS NOT NULL GROUP BY 1)
, inst AS (SELECT BRIN, min(school) AS school FROM institutions WHERE BRIN IS NOT NULL GROUP BY 1)
, coded AS (SELECT *, {PROGRAMME_CODE_INT_SQL} AS opleidingcode_int FROM repaired)
SELECT c.event_seq, c.opleidingcode_int, p.Opleidingsnaam, i.school,
       {WEEK_SQL} AS week_of_year, {ACADEMIC_WEEK_SQL} AS academic_week,
       {ACADEMIC_MONTH_SQL} AS academic_month, {STATUS_NUMERIC_SQL} AS status_numeric,
       {VALID_POSTCODE_SQL} AS valid_postcode, c.schooljaar_afgeleid
FROM coded c
LEFT JOIN prog p ON p.Opleidingcode = c.opleidingcode_int
LEFT JOIN inst i ON i.BRIN = c.instellingserkenningscode
"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'programmes' AS lookup, CAST(Opleidingcode AS VARCHAR) AS "key", count(*) AS "rows",
       count(DISTINCT Opleidingsnaam) AS distinct_names
FROM programmes GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'institutions', BRIN, count(*), count(DISTINCT school)
FROM institutions GROUP BY 2 HAVING count(*) > 1
"""
