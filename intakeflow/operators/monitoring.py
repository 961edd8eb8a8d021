"""Season monitoring: where applicants went, how intake builds up, whether a
delivery is complete, and how well a forecast made on a past date did.

Every operator aggregates the log once with partial aggregation; what follows
runs on tables of institutions, programmes, years or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.postcode import valid_postcode
from intakeflow.functions.text import whole_number
from intakeflow.operators.common import attach_one_row, join_null_safe, materialise, pct, rounded
from intakeflow.operators.enrich import (PROGRAMME_CODE_INT_SQL, SCHOOL_YEAR_SQL_CTE,
                                         with_school_year)
from intakeflow.schema import INSTITUTION

YEAR = "schooljaar_afgeleid"


def _is_enrolled() -> Column:
    return F.coalesce(F.col("status") == "ENROLLED", F.lit(False))


def applicant_destinations(events: DataFrame) -> DataFrame:
    """Per institution and registered school year, where its applicants
    enrolled: there (``same``), elsewhere (``other``) or nowhere (``none``).

    A student enrolled at several institutions counts for each, so shares can
    add up to more than 100.  One row per student-year holds its institutions,
    so a placeholder id costs no more than the number of institutions.
    """
    place = F.struct(F.col(INSTITUTION).alias("code"))
    students = (events.where(F.col("bsnhash").isNotNull())
                .groupBy("bsnhash", "schooljaar")
                .agg(F.collect_set(place).alias("_applied"),
                     F.collect_set(F.when(_is_enrolled(), place)).alias("_enrolled")))
    moves = (students.select("schooljaar", "_enrolled", F.explode("_applied").alias("_from"))
             .select("schooljaar", "_from", F.posexplode_outer("_enrolled").alias("_pos", "_to")))
    outcome = (F.when(F.col("_to").isNull(), "none")
               .when(F.col("_to.code").eqNullSafe(F.col("_from.code")), "same").otherwise("other"))
    counted = (moves.groupBy("schooljaar", F.col("_from.code").alias("from_institution"),
                             outcome.alias("outcome"), F.col("_to.code").alias("to_institution"))
               .agg(F.count(F.lit(1)).alias("students"),
                    F.count_if(F.coalesce("_pos", F.lit(0)) == 0).alias("_applicants")))
    applicants = F.sum("_applicants").over(Window.partitionBy("schooljaar", "from_institution"))
    return (counted.withColumn("share_pct", pct(F.col("students"), applicants))
            .drop("_applicants"))


def intake_monitor(events: DataFrame) -> DataFrame:
    """Applications and enrolments up to each month of the season (October is
    month 1), beside the same month of the season before.

    Events before the season count in its first month, later ones in none.
    """
    e = with_school_year(events).where(F.col("begindatum").isNotNull() & (F.col(YEAR) != 0))
    month = ((F.year("begindatum") - F.col(YEAR) + 1) * 12 + F.month("begindatum") - 9)
    e = e.withColumn("_month", F.greatest(month, F.lit(1)))
    apps = (e.groupBy(INSTITUTION, YEAR, "bsnhash", "opleidingcode")
            .agg(F.min("_month").alias("_applied"),
                 F.min(F.when(_is_enrolled(), F.col("_month"))).alias("_enrolled")))
    by_month = F.array(*[F.struct(F.lit(m).alias("academic_month"),
                                  F.count_if(F.col("_applied") <= m).alias("applications"),
                                  F.count_if(F.col("_enrolled") <= m).alias("enrolled"))
                         for m in range(1, 13)])
    seasons = apps.groupBy(INSTITUTION, YEAR).agg(by_month.alias("_months"))
    # A row holds a whole season here, so this window spans an institution's years.
    before = F.lag(F.struct(YEAR, "_months")).over(Window.partitionBy(INSTITUTION).orderBy(YEAR))
    return (seasons.withColumn("_before", before)
            .withColumn("_last", F.when(F.col(f"_before.{YEAR}") == F.col(YEAR) - 1,
                                        F.col("_before._months")))
            .select(INSTITUTION, YEAR, "_last", F.inline("_months"))
            .withColumn("_last", F.get("_last", F.col("academic_month") - 1))
            .select(INSTITUTION, YEAR, "academic_month", "applications", "enrolled",
                    F.col("_last.applications").alias("applications_last_year"),
                    F.col("_last.enrolled").alias("enrolled_last_year"),
                    pct(F.col("applications") - F.col("_last.applications"),
                        F.col("_last.applications")).alias("growth_pct")))


def application_chains(events: DataFrame) -> DataFrame:
    """Per institution and chain id, the school years and programmes it was
    used for, and whether it was reused for another of either."""
    year = F.when(F.col(YEAR) != 0, F.col(YEAR))
    chains = (with_school_year(events).where(F.col("ketenid").isNotNull())
              .withColumns({"_year": year, "_programme": whole_number(F.col("opleidingcode"))})
              .groupBy(INSTITUTION, "ketenid")
              .agg(F.array_sort(F.collect_set("_year")).alias("years"),
                   F.array_sort(F.collect_set("_programme")).alias("programmes")))
    return chains.withColumns({"over_years": F.size("years") > 1,
                               "over_programmes": F.size("programmes") > 1})


def recycled_chains(chains: DataFrame) -> DataFrame:
    """The chains used for more than one school year or programme."""
    return chains.where(F.col("over_years") | F.col("over_programmes"))


def recycled_share(chains: DataFrame) -> DataFrame:
    """Per institution, how many of its chains were reused."""
    counted = chains.groupBy(INSTITUTION).agg(
        F.count(F.lit(1)).alias("chains"), F.count_if("over_years").alias("over_years"),
        F.count_if("over_programmes").alias("over_programmes"),
        F.count_if(F.col("over_years") | F.col("over_programmes")).alias("recycled"))
    return counted.withColumn("recycled_pct", pct(F.col("recycled"), F.col("chains")))


def validate_delivery(new: DataFrame, stored: DataFrame, previous_year: int) -> DataFrame:
    """Compare delivered events with the stored ones of the year before, per
    institution: absent, new, without school years, or present."""
    new_row = F.col("_new")
    columns = [INSTITUTION, "bsnhash"]
    delivered = new.select(
        *columns, F.lit(True).alias("_new"),
        (F.coalesce("schooljaar", F.lit(0)) == 0).alias("_no_year"),
        (~valid_postcode(F.col("postcodecijfers"))).alias("_bad_postcode"),
        F.col("opleidingcode").isNull().alias("_no_programme"))
    known = (with_school_year(stored).where(F.col(YEAR) == previous_year)
             .select(*columns, F.lit(False).alias("_new")))
    flags = ["_no_year", "_bad_postcode", "_no_programme"]
    # Students first, so that counting them needs no second pass over the rows.
    students = (delivered.unionByName(known, allowMissingColumns=True).groupBy(*columns)
                .agg(F.count_if(new_row).alias("_new_rows"), F.count_if(~new_row).alias("_old_rows"),
                     *[F.count_if(F.col(f)).alias(f) for f in flags]))
    has_id = F.col("bsnhash").isNotNull()
    t = students.groupBy(INSTITUTION).agg(
        F.sum("_new_rows").alias("new_events"), F.sum("_old_rows").alias("stored_events"),
        F.count_if(has_id & (F.col("_new_rows") > 0)).alias("new_students"),
        F.count_if(has_id & (F.col("_old_rows") > 0)).alias("stored_students"),
        *[F.sum(f).alias(f) for f in flags])
    verdict = (F.when(F.col("new_events") == 0, "absent")
               .when(F.col("_no_year") == F.col("new_events"), "year_missing")
               .when(F.col("stored_events") == 0, "new").otherwise("present"))
    return t.select(INSTITUTION, "new_events", "stored_events", "new_students", "stored_students",
                    pct(F.col("_no_year"), F.col("new_events")).alias("pct_year_missing"),
                    pct(F.col("_bad_postcode"), F.col("new_events")).alias("pct_postcode_invalid"),
                    pct(F.col("_no_programme"), F.col("new_events")).alias("pct_programme_missing"),
                    verdict.alias("verdict"))


def forecast_backtest(events: DataFrame, year: int, as_of: str) -> DataFrame:
    """Forecast the intake of ``year`` from the rows created before ``as_of``,
    beside the real intake and that of the year before.

    Each application known by then counts for the share of applications with
    the same latest status that enrolled a season earlier, seen from the same
    day of that season.  Applications still to come are added in proportion
    to the known ones, as many as enrolled late a season earlier.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    pair = [INSTITUTION, "opleidingcode"]
    e = with_school_year(events)
    season = F.when(F.col(YEAR).isin(year, year - 1), F.col(YEAR))
    # Rows of other years only show that the pair exists.
    e = e.withColumns({"_season": season, "_student": F.when(season.isNotNull(), F.col("bsnhash"))})
    same_day = F.when(F.col("_season") == year, now).otherwise(now - F.make_ym_interval(F.lit(1)))
    seen = F.coalesce(F.col("createdat") < same_day, F.lit(False))
    learned = F.coalesce(F.col("createdat") < now, F.lit(False))
    apps = (e.groupBy(*pair, "_season", "_student")
            .agg(F.bool_or(seen).alias("_known"), F.bool_or(_is_enrolled()).alias("_enrolled"),
                 F.bool_or(_is_enrolled() & learned).alias("_learned"),
                 F.when(F.bool_or(_is_enrolled() & seen), "ENROLLED").otherwise(
                     F.max_by("status", F.when(seen, F.struct("createdat", "event_seq"))))
                 .alias("_state")))
    groups = materialise(
        apps.groupBy(*pair, "_season", "_known", "_state")
        .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_enrolled").alias("_enrolled"),
             F.count_if("_learned").alias("_learned")))
    last = groups.where(F.col("_season") == year - 1)
    chances = (last.where("_known").groupBy("_state")
               .agg((F.sum("_learned") / F.sum("_n")).alias("_chance")))
    late = last.agg(F.coalesce(F.try_divide(
        F.sum(F.when(~F.col("_known"), F.col("_learned"))),
        F.sum(F.when(F.col("_known"), F.col("_n")))), F.lit(0.0)).alias("_late"))
    scored = attach_one_row(join_null_safe(groups, chances, ["_state"], "left"), late)
    this, before = F.col("_season") == year, F.col("_season") == year - 1
    # A status that no application had a season earlier says only whether it is enrolled.
    chance = F.coalesce("_chance", (F.coalesce("_state", F.lit("")) == "ENROLLED").cast("double"))
    known = F.when(this & F.col("_known"), F.col("_n"))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return scored.groupBy(*pair).agg(
        total(known).alias("known"),
        rounded(total(known * (chance + F.col("_late"))), 6).alias("forecast"),
        total(F.when(this, F.col("_enrolled"))).alias("actual"),
        total(F.when(before, F.col("_enrolled"))).alias("last_year"))


# Reference SQL (DuckDB dialect, tables as views); tests compare the Spark
# operators with it.
APPLICANT_DESTINATIONS_SQL = """
WITH a AS (
  SELECT bsnhash, schooljaar, instellingserkenningscode AS code,
         bool_or(coalesce(status = 'ENROLLED', false)) AS enrolled
  FROM status_events WHERE bsnhash IS NOT NULL GROUP BY ALL),
n AS (SELECT schooljaar, code, count(*) AS applicants FROM a GROUP BY ALL),
m AS (
  SELECT f.bsnhash, f.schooljaar, f.code AS from_institution, t.code AS to_institution,
         CASE WHEN t.bsnhash IS NULL THEN 'none'
              WHEN t.code IS NOT DISTINCT FROM f.code THEN 'same' ELSE 'other' END AS outcome
  FROM a f LEFT JOIN (SELECT * FROM a WHERE enrolled) t
    ON t.bsnhash = f.bsnhash AND t.schooljaar IS NOT DISTINCT FROM f.schooljaar)
SELECT m.schooljaar, from_institution, outcome, to_institution,
       count(DISTINCT bsnhash) AS students,
       100.0 * count(DISTINCT bsnhash) / any_value(applicants) AS share_pct
FROM m JOIN n ON n.schooljaar IS NOT DISTINCT FROM m.schooljaar
             AND n.code IS NOT DISTINCT FROM m.from_institution
GROUP BY ALL
"""

INTAKE_MONITOR_SQL = SCHOOL_YEAR_SQL_CTE + """
, e AS (
  SELECT *, schooljaar_afgeleid AS y FROM repaired
  WHERE begindatum IS NOT NULL AND schooljaar_afgeleid <> 0),
grid AS (
  SELECT *, CASE WHEN m < 12 THEN make_timestamp(y - 1 + (m + 9) // 12, (m + 9) % 12 + 1, 1, 0, 0, 0)
                 ELSE make_timestamp(y, 10, 1, 0, 0, 0) END AS month_end
  FROM (SELECT DISTINCT instellingserkenningscode AS code, y FROM e),
       (SELECT CAST(range AS INT) AS m FROM range(1, 13))),
c AS (
  SELECT g.code, g.y, g.m, count(DISTINCT (bsnhash, opleidingcode)) FILTER (e.event_seq IS NOT NULL)
           AS applications,
         count(DISTINCT (bsnhash, opleidingcode)) FILTER (status = 'ENROLLED') AS enrolled
  FROM grid g LEFT JOIN e ON e.instellingserkenningscode IS NOT DISTINCT FROM g.code
                         AND e.y = g.y AND e.begindatum < g.month_end
  GROUP BY ALL)
SELECT c.code AS instellingserkenningscode, c.y AS schooljaar_afgeleid, c.m AS academic_month,
       c.applications, c.enrolled, p.applications AS applications_last_year,
       p.enrolled AS enrolled_last_year,
       100.0 * (c.applications - p.applications) / nullif(p.applications, 0) AS growth_pct
FROM c LEFT JOIN c p ON p.code IS NOT DISTINCT FROM c.code AND p.y = c.y - 1 AND p.m = c.m
"""

RECYCLED_APPLICATIONS_SQL = SCHOOL_YEAR_SQL_CTE + f"""
, c AS (
  SELECT instellingserkenningscode, ketenid,
         count(DISTINCT nullif(schooljaar_afgeleid, 0)) > 1 AS years,
         count(DISTINCT {PROGRAMME_CODE_INT_SQL}) > 1 AS programmes
  FROM repaired WHERE ketenid IS NOT NULL GROUP BY ALL)
SELECT instellingserkenningscode, count(*) AS chains, count_if(years) AS over_years,
       count_if(programmes) AS over_programmes, count_if(years OR programmes) AS recycled,
       100.0 * count_if(years OR programmes) / count(*) AS recycled_pct
FROM c GROUP BY ALL
"""

# All columns of the backtest but the forecast itself, for 2024 seen from April.
FORECAST_BACKTEST_COUNTS_SQL = SCHOOL_YEAR_SQL_CTE + """
, a AS (
  SELECT instellingserkenningscode, opleidingcode, schooljaar_afgeleid AS y, bsnhash,
         bool_or(coalesce(createdat < TIMESTAMP '2024-04-01', false)) AS known,
         bool_or(coalesce(status = 'ENROLLED', false)) AS enrolled
  FROM repaired GROUP BY ALL)
SELECT instellingserkenningscode, opleidingcode, count(*) FILTER (known AND y = 2024) AS known,
       count(*) FILTER (enrolled AND y = 2024) AS actual,
       count(*) FILTER (enrolled AND y = 2023) AS last_year
FROM a GROUP BY ALL
"""
