"""Rankings and top-k lists.

Each list is a ``row_number`` filter over an aggregated table; Spark plans a
per-partition group limit before the final window, so no task sorts more
than k rows per group from each input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.operators.common import enrolled_rate
from intakeflow.operators.enrich import attach_programme_name, attach_school
from intakeflow.operators.geography import latest_year_rows
from intakeflow.operators.applications import APPLICATIONS_SQL_CTE as _APPS
from intakeflow.operators.enrich import PROGRAMME_CODE_INT_SQL
from intakeflow.operators.geography import DISTRIBUTION_SQL_CTE as _DIST
from intakeflow.schema import INSTITUTION


def _best_and_worst(scored: DataFrame, name: str, k: int, worst_name_order: Column,
                    best_name_order: Column) -> DataFrame:
    best = Window.orderBy(F.desc_nulls_last("rate"), best_name_order)
    worst = Window.orderBy(F.asc_nulls_last("rate"), worst_name_order)
    b = (scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
         .withColumn("list", F.lit("best")))
    w = (scored.withColumn("position", F.row_number().over(worst)).where(F.col("position") <= k)
         .withColumn("list", F.lit("worst")))
    return (b.unionByName(w)
            .select("list", F.col("position").cast("int"), name, "applications",
                    "conversions", "rate"))


def _scores(apps: DataFrame, name: str) -> DataFrame:
    return apps.groupBy(name).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("is_enrolled")).alias("conversions"),
        enrolled_rate(F.col("is_enrolled")).alias("rate"))


def programme_ranking(apps: DataFrame, programmes: DataFrame, min_conversions: int = 20,
                      k: int = 5) -> DataFrame:
    """Best and worst ``k`` named programmes by conversion rate among those
    with more than ``min_conversions`` conversions."""
    named = attach_programme_name(apps, programmes).where(F.col("Opleidingsnaam").isNotNull())
    scored = _scores(named, "Opleidingsnaam").where(F.col("conversions") > min_conversions)
    return _best_and_worst(scored, "Opleidingsnaam", k, F.desc("Opleidingsnaam"),
                           F.asc("Opleidingsnaam"))


def institution_ranking(apps: DataFrame, institutions: DataFrame, min_applications: int = 100,
                        k: int = 5, aliases: dict | None = None) -> DataFrame:
    """Best and worst ``k`` schools among those with more than
    ``min_applications`` applications; a null name is a group of its own
    and sorts first.  ``aliases`` shortens display names."""
    named = attach_school(apps, institutions)
    if aliases:
        named = named.replace(aliases, subset=["school"])
    scored = _scores(named, "school").where(F.col("applications") > min_applications)
    return _best_and_worst(scored, "school", k, F.desc_nulls_first("school"),
                           F.asc_nulls_first("school"))


def top_postcodes(dist: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy(INSTITUTION, "schooljaar").orderBy(F.desc("students"), F.asc("postcode_4"))
    return (dist.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(INSTITUTION, "schooljaar", "rank", "postcode_4", "students", "share"))


def leading_postcode(dist: DataFrame) -> DataFrame:
    w = Window.partitionBy(INSTITUTION).orderBy(F.desc("students"), F.asc("postcode_4"))
    return (latest_year_rows(dist).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select(INSTITUTION, "schooljaar", "postcode_4", "students", "share"))


def small_area_strongholds(swp: DataFrame, min_rows: int = 10, min_share: float = 25.0,
                           max_population: int = 5000, k: int = 5) -> DataFrame:
    per = Window.partitionBy(INSTITUTION)
    eligible = (swp.withColumn("_rows", F.count(F.lit(1)).over(per))
                .where(F.col("_rows") > min_rows)
                .where((F.col("share") > min_share) & (F.col("aantal_inwoners") < max_population)))
    w = Window.partitionBy(INSTITUTION).orderBy(F.desc("share"), F.asc("postcode"))
    return (eligible.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(INSTITUTION, "rank", "postcode", "share", "aantal_inwoners"))


def low_share_postcodes(dist: DataFrame, min_students: int = 2, max_share: float = 5.0,
                        k: int = 5) -> DataFrame:
    w = Window.partitionBy(INSTITUTION).orderBy(F.desc("students"), F.asc("postcode_4"))
    return (latest_year_rows(dist)
            .where((F.col("students") >= min_students) & (F.col("share") < max_share))
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(INSTITUTION, "rank", "postcode_4", "students", "share"))


# Reference SQL (DuckDB dialect, tables as views); tests compare the Spark
# operators with it.
_SCORES = """count(*) AS applications, count(*) FILTER (WHERE is_enrolled) AS conversions,
       100.0 * count(*) FILTER (WHERE is_enrolled) / NULLIF(count(is_enrolled), 0) AS rate"""

PROGRAMME_RANKING_SQL = _APPS + f"""
, prog AS (SELECT Opleidingcode, min(Opleidingsnaam) AS nm FROM programmes
           WHERE Opleidingcode IS NOT NULL GROUP BY 1),
coded AS (SELECT *, {PROGRAMME_CODE_INT_SQL} AS code_int FROM apps_flagged),
named AS (SELECT c.*, p.nm AS Opleidingsnaam FROM coded c JOIN prog p ON p.Opleidingcode = c.code_int
          WHERE p.nm IS NOT NULL),
sc AS (SELECT Opleidingsnaam, {_SCORES} FROM named GROUP BY 1
       HAVING count(*) FILTER (WHERE is_enrolled) > 20),
b AS (SELECT 'best' AS list, CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST,
             Opleidingsnaam ASC) AS INT) AS position, * FROM sc),
w AS (SELECT 'worst' AS list, CAST(row_number() OVER (ORDER BY rate ASC NULLS LAST,
             Opleidingsnaam DESC) AS INT) AS position, * FROM sc)
SELECT * FROM b WHERE position <= 5 UNION ALL SELECT * FROM w WHERE position <= 5
"""

INSTITUTION_RANKING_SQL = _APPS + f"""
, inst AS (SELECT BRIN, min(school) AS nm FROM institutions WHERE BRIN IS NOT NULL GROUP BY 1),
named AS (SELECT a.*, i.nm AS school FROM apps_flagged a
          LEFT JOIN inst i ON i.BRIN = a.instellingserkenningscode),
sc AS (SELECT school, {_SCORES} FROM named GROUP BY 1 HAVING count(*) > 100),
b AS (SELECT 'best' AS list, CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST,
             school ASC NULLS FIRST) AS INT) AS position, * FROM sc),
w AS (SELECT 'worst' AS list, CAST(row_number() OVER (ORDER BY rate ASC NULLS LAST,
             school DESC NULLS FIRST) AS INT) AS position, * FROM sc)
SELECT * FROM b WHERE position <= 5 UNION ALL SELECT * FROM w WHERE position <= 5
"""

TOP_POSTCODES_SQL = _DIST + """
SELECT * FROM (
  SELECT instellingserkenningscode, schooljaar,
         CAST(row_number() OVER (PARTITION BY instellingserkenningscode, schooljaar
                                 ORDER BY students DESC, postcode_4 ASC) AS INT) AS "rank",
         postcode_4, students, share
  FROM dist) WHERE "rank" <= 10
"""

LEADING_POSTCODE_SQL = _DIST + """
SELECT instellingserkenningscode, schooljaar, postcode_4, students, share FROM (
  SELECT *, row_number() OVER (PARTITION BY instellingserkenningscode
                               ORDER BY students DESC, postcode_4 ASC) AS r
  FROM latest) WHERE r = 1
"""

LOW_SHARE_POSTCODES_SQL = _DIST + """
SELECT * FROM (
  SELECT instellingserkenningscode,
         CAST(row_number() OVER (PARTITION BY instellingserkenningscode
                                 ORDER BY students DESC, postcode_4 ASC) AS INT) AS "rank",
         postcode_4, students, share
  FROM latest WHERE students >= 2 AND share < 5) WHERE "rank" <= 5
"""

SMALL_AREA_STRONGHOLDS_SQL = _DIST + """
, big AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY instellingserkenningscode) AS n
                         FROM swp) WHERE n > 10)
SELECT * FROM (
  SELECT instellingserkenningscode,
         CAST(row_number() OVER (PARTITION BY instellingserkenningscode
                                 ORDER BY share DESC, postcode ASC) AS INT) AS "rank",
         postcode, share, aantal_inwoners
  FROM big WHERE share > 25 AND aantal_inwoners < 5000) WHERE "rank" <= 5
"""
