"""Data-quality checks and profiling of the status log.

All checks are grouped aggregates with map-side partial aggregation; the
combined score joins nothing: its one-row parts are merged by a union and a
single global aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.postcode import valid_postcode
from intakeflow.operators.enrich import (SCHOOL_YEAR_SQL_CTE, SIMPLE_SCHOOL_YEAR_SQL_CTE,
                                         VALID_POSTCODE_SQL)
from intakeflow.operators.common import (attach_one_row, combine_one_row, join_null_safe, materialise,
                                         pct, rounded)
from intakeflow.schema import require_columns

PROFILE_COLUMNS = ["version", "createdby", "lastmodifiedby", "caketenid", "schooljaar",
                   "leeftijdscategorie", "leertrajectmbo", "statussource"]


def postcode_quality(events: DataFrame, by_group: str | None = "schooljaar", by=()) -> DataFrame:
    """Total, valid and invalid postcode rows per group (or overall)."""
    groups = list(by) + ([by_group] if by_group else [])
    valid = valid_postcode(F.col("postcodecijfers"))
    return (events.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(valid).alias("valid"))
            .withColumn("invalid", F.col("total") - F.col("valid"))
            .withColumn("pct_invalid", rounded(pct(F.col("invalid"), F.col("total")), 2)))


def school_year_crosstab(events: DataFrame, derived: str = "schooljaar_afgeleid") -> DataFrame:
    require_columns(events, ["schooljaar", derived], "school_year_crosstab")
    return (events.groupBy("schooljaar", F.col(derived).alias("schooljaar_afgeleid"))
            .agg(F.count(F.lit(1)).alias("rows")))


def school_year_changes(events: DataFrame, by=()) -> DataFrame:
    """Rows whose registered year the repair changed, per derived year."""
    require_columns(events, ["schooljaar", "schooljaar_afgeleid"], "school_year_changes")
    changed = F.coalesce(F.col("schooljaar") != F.col("schooljaar_afgeleid"), F.lit(False))
    return (events.groupBy(*by, "schooljaar_afgeleid")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(changed).alias("changed"))
            .withColumn("pct_changed", pct(F.col("changed"), F.col("rows"))))


def frequent_invalid_postcodes(events: DataFrame, min_rows: int = 2) -> DataFrame:
    """Invalid postcode texts seen at least ``min_rows`` times."""
    return (events.where(~valid_postcode(F.col("postcodecijfers")))
            .groupBy("postcodecijfers").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= min_rows)
            .orderBy(F.desc("rows"), F.asc("postcodecijfers")))


def _missing_counts(events: DataFrame, by=()) -> DataFrame:
    year = F.col("schooljaar")
    return events.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("postcodecijfers").isNull()).alias("postcodecijfers"),
        F.count_if(year.isNull() | (year == 0)).alias("schooljaar"),
        F.count_if(F.col("opleidingcode").isNull()).alias("opleidingcode"),
        F.count_if(F.col("createdat").isNull()).alias("createdat"))


def missing_values(events: DataFrame, by=()) -> DataFrame:
    """Missing counts for postcode, school year (null or 0), programme code
    and creation time, as one row per field."""
    fields = ["postcodecijfers", "schooljaar", "opleidingcode", "createdat"]
    wide = _missing_counts(events, by)
    return (wide.unpivot([*by, "_rows"], fields, "field", "missing")
            .withColumn("pct_missing", rounded(pct(F.col("missing"), F.col("_rows")), 2))
            .drop("_rows"))


def quality_score(events: DataFrame, by=()) -> DataFrame:
    """Three indicators, their mean, and three issue counts.

    * postcode_quality: 100 minus the unweighted mean over registered years of
      the rounded percent of invalid postcodes
    * completeness: 100 minus the mean of the four rounded missing percents
    * schooljaar_consistency: 100 minus the mean over derived years of the
      percent of changed years
    The score is the mean of the three; all four are rounded to 1 decimal.
    With ``by`` (for example the institution) there is one row per group.
    """
    by = list(by)
    return _score(postcode_quality(events, "schooljaar", by), missing_values(events, by),
                  school_year_changes(events, by), by)


def _score(postcodes: DataFrame, missing: DataFrame, changes: DataFrame, by: list) -> DataFrame:
    """The score from the three tables that it summarises."""
    pq = (postcodes.groupBy(*by)
          .agg((100 - F.avg("pct_invalid")).alias("postcode_quality"),
               F.sum("invalid").alias("invalid_postcodes")))
    mv = (missing.groupBy(*by)
          .agg((100 - F.avg("pct_missing")).alias("completeness"),
               F.sum(F.when(F.col("field").isin("postcodecijfers", "schooljaar"),
                            F.col("missing")).otherwise(0)).alias("missing_key_values")))
    sc = (changes.groupBy(*by)
          .agg((100 - F.avg("pct_changed")).alias("schooljaar_consistency"),
               F.sum("changed").alias("changed_years")))
    if by:
        # Every group occurs in all three parts (they aggregate the same rows).
        merged = join_null_safe(join_null_safe(pq, mv, by, "left"), sc, by, "left")
    else:
        merged = combine_one_row(pq, mv, sc)
    merged = merged.withColumn("overall_score", (F.col("postcode_quality") + F.col("completeness")
                                                 + F.col("schooljaar_consistency")) / 3)
    return merged.select(
        *by,
        rounded(F.col("postcode_quality"), 1).alias("postcode_quality"),
        rounded(F.col("completeness"), 1).alias("completeness"),
        rounded(F.col("schooljaar_consistency"), 1).alias("schooljaar_consistency"),
        rounded(F.col("overall_score"), 1).alias("overall_score"),
        F.col("invalid_postcodes").cast("long").alias("invalid_postcodes"),
        F.col("changed_years").cast("long").alias("changed_years"),
        F.col("missing_key_values").cast("long").alias("missing_key_values"))


def quality_tables(events: DataFrame, by, simple: str = "schooljaar_eenvoudig") -> dict[str, DataFrame]:
    """The quality tables of every group in ``by``, from one count of the events.

    Rows are counted once by group, registered year and both repaired years
    (``simple`` names the shorter repair's): a small table, from which the others
    are summed up.  The school-year tables use the shorter repair.
    """
    by = list(by)
    fields = ["postcodecijfers", "schooljaar", "opleidingcode", "createdat"]
    no_year = F.coalesce(F.col("schooljaar") == 0, F.lit(True))
    cells = materialise(
        events.groupBy(*by, "schooljaar", "schooljaar_afgeleid", simple)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(valid_postcode(F.col("postcodecijfers"))).alias("valid"),
             *[F.count_if(no_year if f == "schooljaar" else F.col(f).isNull()).alias(f"no_{f}") for f in fields]))
    postcodes = (cells.groupBy(*by, "schooljaar").agg(F.sum("rows").alias("total"), F.sum("valid").alias("valid"))
                 .withColumn("invalid", F.col("total") - F.col("valid"))
                 .withColumn("pct_invalid", rounded(pct(F.col("invalid"), F.col("total")), 2)))
    missing = (cells.groupBy(*by).agg(F.sum("rows").alias("_rows"), *[F.sum(f"no_{f}").alias(f) for f in fields])
               .unpivot([*by, "_rows"], fields, "field", "missing")
               .withColumn("pct_missing", rounded(pct(F.col("missing"), F.col("_rows")), 2)).drop("_rows"))
    changed = F.coalesce(F.col("schooljaar") != F.col("schooljaar_afgeleid"), F.lit(False))
    changes = (cells.groupBy(*by, "schooljaar_afgeleid")
               .agg(F.sum("rows").alias("rows"), F.sum(F.when(changed, F.col("rows")).otherwise(0)).alias("changed"))
               .withColumn("pct_changed", pct(F.col("changed"), F.col("rows"))))
    years = cells.groupBy(*by, "schooljaar", F.col(simple).alias("schooljaar_afgeleid")).agg(
        F.sum("rows").alias("rows"))
    shares = _shares(years, by)
    return {"quality": _score(postcodes, missing, changes, by), "postcode_quality": postcodes,
            "missing_values": missing, "school_year_shares": shares,
            "school_year_agreement": school_year_agreement(shares, by)}


def school_year_shares(events: DataFrame, derived: str = "schooljaar_afgeleid") -> DataFrame:
    """Each (registered, derived) cell as a share of both margins."""
    return _shares(school_year_crosstab(events, derived), [])


def _shares(cells: DataFrame, by: list) -> DataFrame:
    reg = Window.partitionBy(*by, "schooljaar")
    der = Window.partitionBy(*by, "schooljaar_afgeleid")
    def na(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("NA"))

    return cells.withColumns({
        "share_of_registered": pct(F.col("rows"), F.sum("rows").over(reg), 1.0),
        "share_of_derived": pct(F.col("rows"), F.sum("rows").over(der), 1.0),
        "cell_key": F.concat_ws("-", na("schooljaar"), na("schooljaar_afgeleid")),
    })


def school_year_agreement(cells: DataFrame, by=()) -> DataFrame:
    """How many cells have equal registered and derived years."""
    differ = F.coalesce(F.col("schooljaar") != F.col("schooljaar_afgeleid"), F.lit(True))
    return (cells.groupBy(*by).agg(F.count(F.lit(1)).alias("cells"), F.count_if(differ).alias("differing"))
            .withColumn("matching", F.col("cells") - F.col("differing"))
            .withColumn("pct_match", rounded(pct(F.col("matching"), F.col("cells")), 1))
            .select(*by, "cells", "differing", "matching", "pct_match"))


def unparsed_dates(events: DataFrame) -> DataFrame:
    return events.agg(F.count_if(F.col("createdat").isNull()).alias("unparsed"))


def frequency_table(events: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Value frequencies of profiling columns, null a value of its own.

    The columns are unpivoted to (column_name, value) and counted in one
    aggregation.  Per-column totals come from a second aggregation with one
    row per profiled column, broadcast back; a column with millions of
    distinct values is never gathered into one task.
    """
    text = events.select(*[F.col(c).cast("string").alias(c) for c in columns])
    counts = (text.unpivot([], list(columns), "column_name", "value")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("column_name").agg(
        F.sum("n").alias("_all"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("_non_null"))
    # One row per profiled column: a bounded broadcast.
    out = counts.join(F.broadcast(totals), "column_name")
    return out.select(
        "column_name", "value", "n",
        pct(F.col("n"), F.col("_all"), 1.0).alias("percent"),
        F.when(F.col("value").isNotNull(), pct(F.col("n"), F.col("_non_null"), 1.0))
        .alias("valid_percent"))


def off_cycle_starts(events: DataFrame) -> DataFrame:
    off = F.col("startmoment").isNotNull() & (F.dayofmonth("startmoment") != 1)
    return (events.agg(F.count_if(off).alias("off_cycle"), F.count(F.lit(1)).alias("_rows"))
            .select("off_cycle",
                    rounded(pct(F.col("off_cycle"), F.col("_rows")), 1).alias("pct_off_cycle")))


def non_numeric_codes(events: DataFrame) -> DataFrame:
    code = F.col("opleidingcode")
    kind = (F.when(code.isNull(), "missing")
            .when(code.rlike(r"\A[0-9]+\z"), "numeric").otherwise("non_numeric"))
    per = events.groupBy(kind.alias("code_kind")).agg(F.count(F.lit(1)).alias("rows"))
    total = events.agg(F.count(F.lit(1)).alias("_all"))
    return (attach_one_row(per, total)
            .withColumn("share", pct(F.col("rows"), F.col("_all"), 1.0)).drop("_all"))


# Reference SQL (DuckDB dialect, tables as views); tests compare the Spark
# operators with it.
POSTCODE_QUALITY_SQL = f"""
WITH v AS (SELECT schooljaar, {VALID_POSTCODE_SQL} AS ok FROM status_events),
g AS (SELECT schooljaar, count(*) AS total, count(*) FILTER (WHERE ok) AS valid FROM v GROUP BY 1)
SELECT schooljaar, total, valid, total - valid AS invalid,
       round_even(100.0 * (total - valid) / total, 2) AS pct_invalid
FROM g
"""

SCHOOL_YEAR_CROSSTAB_SQL = SCHOOL_YEAR_SQL_CTE + """
SELECT schooljaar, schooljaar_afgeleid, count(*) AS "rows" FROM repaired GROUP BY 1, 2
"""

SCHOOL_YEAR_CHANGES_SQL = SCHOOL_YEAR_SQL_CTE + """
, g AS (SELECT schooljaar_afgeleid, count(*) AS n,
               count(*) FILTER (WHERE schooljaar <> schooljaar_afgeleid) AS changed
        FROM repaired GROUP BY 1)
SELECT schooljaar_afgeleid, n AS "rows", changed, 100.0 * changed / n AS pct_changed FROM g
"""

FREQUENT_INVALID_POSTCODES_SQL = f"""
SELECT postcodecijfers, count(*) AS "rows" FROM status_events
WHERE NOT {VALID_POSTCODE_SQL} GROUP BY 1 HAVING count(*) > 1
"""

MISSING_VALUES_SQL = """
WITH m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE postcodecijfers IS NULL) AS pc,
         count(*) FILTER (WHERE schooljaar IS NULL OR schooljaar = 0) AS sj,
         count(*) FILTER (WHERE opleidingcode IS NULL) AS oc,
         count(*) FILTER (WHERE createdat IS NULL) AS ca
  FROM status_events)
SELECT 'postcodecijfers' AS field, pc AS missing, round_even(100.0 * pc / n, 2) AS pct_missing FROM m
UNION ALL SELECT 'schooljaar', sj, round_even(100.0 * sj / n, 2) FROM m
UNION ALL SELECT 'opleidingcode', oc, round_even(100.0 * oc / n, 2) FROM m
UNION ALL SELECT 'createdat', ca, round_even(100.0 * ca / n, 2) FROM m
"""

QUALITY_SCORE_SQL = SCHOOL_YEAR_SQL_CTE + f"""
, pq AS (
  SELECT schooljaar, count(*) AS total, count(*) FILTER (WHERE NOT {VALID_POSTCODE_SQL}) AS invalid
  FROM repaired GROUP BY 1),
pq1 AS (SELECT 100 - avg(round_even(100.0 * invalid / total, 2)) AS postcode_quality,
               sum(invalid) AS invalid_postcodes FROM pq),
m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE postcodecijfers IS NULL) AS pc,
         count(*) FILTER (WHERE schooljaar IS NULL OR schooljaar = 0) AS sj,
         count(*) FILTER (WHERE opleidingcode IS NULL) AS oc,
         count(*) FILTER (WHERE createdat IS NULL) AS ca
  FROM repaired),
m1 AS (SELECT 100 - (round_even(100.0 * pc / n, 2) + round_even(100.0 * sj / n, 2)
                     + round_even(100.0 * oc / n, 2) + round_even(100.0 * ca / n, 2)) / 4
              AS completeness, pc + sj AS missing_key_values FROM m),
sc AS (SELECT schooljaar_afgeleid, count(*) AS n,
              count(*) FILTER (WHERE schooljaar <> schooljaar_afgeleid) AS changed
       FROM repaired GROUP BY 1),
sc1 AS (SELECT 100 - avg(100.0 * changed / n) AS schooljaar_consistency,
               sum(changed) AS changed_years FROM sc)
SELECT round_even(postcode_quality, 1) AS postcode_quality, round_even(completeness, 1) AS completeness,
       round_even(schooljaar_consistency, 1) AS schooljaar_consistency,
       round_even((postcode_quality + completeness + schooljaar_consistency) / 3, 1) AS overall_score,
       CAST(invalid_postcodes AS BIGINT) AS invalid_postcodes,
       CAST(changed_years AS BIGINT) AS changed_years,
       CAST(missing_key_values AS BIGINT) AS missing_key_values
FROM pq1, m1, sc1
"""

SCHOOL_YEAR_SHARES_SQL = SIMPLE_SCHOOL_YEAR_SQL_CTE + """
, cells AS (SELECT schooljaar, schooljaar_afgeleid, count(*) AS n FROM simple_repaired GROUP BY 1, 2)
SELECT schooljaar, schooljaar_afgeleid, n AS "rows",
       n / sum(n) OVER (PARTITION BY schooljaar) AS share_of_registered,
       n / sum(n) OVER (PARTITION BY schooljaar_afgeleid) AS share_of_derived,
       coalesce(CAST(schooljaar AS VARCHAR), 'NA') || '-' ||
         coalesce(CAST(schooljaar_afgeleid AS VARCHAR), 'NA') AS cell_key
FROM cells
"""

SCHOOL_YEAR_AGREEMENT_SQL = SIMPLE_SCHOOL_YEAR_SQL_CTE + """
, cells AS (SELECT DISTINCT schooljaar, schooljaar_afgeleid FROM simple_repaired),
c AS (SELECT count(*) AS cells,
             count(*) FILTER (WHERE coalesce(schooljaar <> schooljaar_afgeleid, true)) AS differing
      FROM cells)
SELECT cells, differing, cells - differing AS matching,
       round_even(100.0 * (cells - differing) / cells, 1) AS pct_match
FROM c
"""

UNPARSED_DATES_SQL = """
SELECT count(*) FILTER (WHERE createdat IS NULL) AS unparsed FROM status_events
"""

FREQUENCY_TABLE_SQL = """
WITH t AS (
  SELECT 'version' AS column_name, CAST(version AS VARCHAR) AS value FROM status_events
  UNION ALL SELECT 'createdby', createdby FROM status_events
  UNION ALL SELECT 'lastmodifiedby', lastmodifiedby FROM status_events
  UNION ALL SELECT 'caketenid', caketenid FROM status_events
  UNION ALL SELECT 'schooljaar', CAST(schooljaar AS VARCHAR) FROM status_events
  UNION ALL SELECT 'leeftijdscategorie', leeftijdscategorie FROM status_events
  UNION ALL SELECT 'leertrajectmbo', leertrajectmbo FROM status_events
  UNION ALL SELECT 'statussource', statussource FROM status_events),
c AS (SELECT column_name, value, count(*) AS n FROM t GROUP BY 1, 2)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS percent,
       CASE WHEN value IS NOT NULL THEN
         n / sum(CASE WHEN value IS NOT NULL THEN n ELSE 0 END) OVER (PARTITION BY column_name)
       END AS valid_percent
FROM c
"""

OFF_CYCLE_STARTS_SQL = """
SELECT count(*) FILTER (WHERE startmoment IS NOT NULL AND day(startmoment) <> 1) AS off_cycle,
       round_even(100.0 * count(*) FILTER (WHERE startmoment IS NOT NULL AND day(startmoment) <> 1)
                  / count(*), 1) AS pct_off_cycle
FROM status_events
"""

NON_NUMERIC_CODES_SQL = """
WITH k AS (
  SELECT CASE WHEN opleidingcode IS NULL THEN 'missing'
              WHEN regexp_full_match(opleidingcode, '[0-9]+') THEN 'numeric'
              ELSE 'non_numeric' END AS code_kind
  FROM status_events)
SELECT code_kind, count(*) AS "rows", count(*) / (SELECT count(*) FROM k) AS share
FROM k GROUP BY 1
"""
