"""Postcode catchment, population and area geometry.

The event-level step is one aggregation of ENROLLED events to (institution,
year, postcode) with a distinct student count.  Everything downstream works
on that table, whose size is bounded by institutions x years x 10,000
four-digit postcodes, and on the fixed-size area table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.geo import area_moments_sql, rd_to_wgs84_sql, reproject_geometry_sql
from intakeflow.functions.postcode import postcode_four
from intakeflow.operators.common import (attach_one_row, distinct_count, join_null_safe, pct,
                                         rounded)
from intakeflow.schema import INSTITUTION, require_columns

# Reference SQL (DuckDB dialect, tables as views); tests compare the Spark
# operators with it.  DISTRIBUTION_SQL_CTE ends with the relations ``dist``
# (the postcode distribution) and ``latest`` (its latest year per institution).
ENROLLED_POSTCODES_SQL_CTE = """
WITH ep_num AS (
  SELECT *, CASE WHEN regexp_full_match(postcodecijfers, '[+-]?[0-9]+')
                 THEN TRY_CAST(postcodecijfers AS BIGINT) END AS pc_number
  FROM status_events WHERE status = 'ENROLLED'),
ep_pad AS (SELECT *, CASE WHEN pc_number IS NOT NULL THEN printf('%04d', pc_number) END AS postcode_4
           FROM ep_num),
ep AS (SELECT * FROM ep_pad WHERE postcode_4 IS NOT NULL AND length(postcode_4) <= 4)
"""

ENROLLED_POSTCODES_SQL = ENROLLED_POSTCODES_SQL_CTE + """
SELECT event_seq, bsnhash, schooljaar, instellingserkenningscode, postcode_4 FROM ep
"""

DISTRIBUTION_SQL_CTE = ENROLLED_POSTCODES_SQL_CTE + """
, dist_counts AS (SELECT instellingserkenningscode, schooljaar, postcode_4,
                         count(DISTINCT coalesce(bsnhash, chr(0))) AS students
                  FROM ep GROUP BY 1, 2, 3),
dist_all AS (SELECT *, 100.0 * students / sum(students) OVER
               (PARTITION BY instellingserkenningscode, schooljaar) AS share FROM dist_counts),
dist AS (SELECT * FROM dist_all WHERE students >= 2),
latest AS (SELECT * EXCLUDE (mx) FROM (
             SELECT *, max(schooljaar) OVER (PARTITION BY instellingserkenningscode) AS mx FROM dist)
           WHERE schooljaar = mx),
swp AS (SELECT l.instellingserkenningscode, l.schooljaar, a.postcode, l.students, l.share,
               a.aantal_inwoners
        FROM latest l JOIN areas a ON a.postcode = TRY_CAST(l.postcode_4 AS INT)
        WHERE a.aantal_inwoners > 0 AND l.students > 0)
"""

POSTCODE_DISTRIBUTION_SQL = DISTRIBUTION_SQL_CTE + """
SELECT instellingserkenningscode, schooljaar, postcode_4, students, share FROM dist
"""

POSTCODE_MARKET_SIZE_SQL = ENROLLED_POSTCODES_SQL_CTE + """
SELECT schooljaar, postcode_4, count(DISTINCT coalesce(bsnhash, chr(0))) AS students
FROM ep GROUP BY 1, 2
"""

CATCHMENT_SUMMARY_SQL = DISTRIBUTION_SQL_CTE + """
SELECT instellingserkenningscode, schooljaar,
       count(*) FILTER (WHERE students > 0) AS postcodes_with_students, count(*) AS postcodes,
       avg(share) AS mean_share, max(share) AS max_share, sum(students) AS students
FROM dist GROUP BY 1, 2
"""

CATCHMENT_CONCENTRATION_SQL = DISTRIBUTION_SQL_CTE + """
SELECT instellingserkenningscode, 'all' AS scope,
       count(DISTINCT postcode_4) FILTER (WHERE students > 0) AS postcodes,
       count(*) FILTER (WHERE share > 10) AS above_10, count(*) FILTER (WHERE share > 20) AS above_20
FROM dist GROUP BY 1
UNION ALL
SELECT instellingserkenningscode, 'latest',
       count(DISTINCT postcode_4) FILTER (WHERE students > 0),
       count(*) FILTER (WHERE share > 10), count(*) FILTER (WHERE share > 20)
FROM latest GROUP BY 1
"""

SHARE_WITH_POPULATION_SQL = DISTRIBUTION_SQL_CTE + """
SELECT * FROM swp
"""

POPULATION_CORRELATION_SQL = DISTRIBUTION_SQL_CTE + """
SELECT instellingserkenningscode, count(*) AS "rows",
       round_even(corr(log10(aantal_inwoners), share), 3) AS correlation
FROM swp GROUP BY 1 HAVING count(*) > 10
"""

POPULATION_INDEX_SQL = """
WITH p AS (SELECT postcode, CAST(CASE WHEN aantal_inwoners < 0 THEN 0 ELSE aantal_inwoners END AS INT)
                  AS population FROM areas),
b AS (SELECT min(population) AS lo, max(population) AS hi FROM p)
SELECT postcode, population,
       5 + (population - lo) / NULLIF(CAST(hi - lo AS DOUBLE), 0) * 45 AS size
FROM p, b
"""

AREA_COVERAGE_SQL = DISTRIBUTION_SQL_CTE + """
, insts AS (SELECT DISTINCT instellingserkenningscode FROM dist),
grid AS (SELECT i.instellingserkenningscode, a.postcode FROM insts i CROSS JOIN areas a),
y AS (SELECT instellingserkenningscode, TRY_CAST(postcode_4 AS INT) AS postcode, students, share
      FROM dist WHERE schooljaar = 2024),
best AS (SELECT instellingserkenningscode, max(share) AS m FROM dist GROUP BY 1)
SELECT g.instellingserkenningscode, g.postcode, coalesce(y.students, 0) AS students,
       coalesce(y.share, 0) AS share, coalesce(y.students, 0) > 0 AS has_students,
       b.m AS max_share_all_years
FROM grid g
LEFT JOIN y ON y.instellingserkenningscode IS NOT DISTINCT FROM g.instellingserkenningscode
  AND y.postcode = g.postcode
LEFT JOIN best b ON b.instellingserkenningscode IS NOT DISTINCT FROM g.instellingserkenningscode
"""

ENROLLED = "ENROLLED"


def enrolled_postcodes(events: DataFrame) -> DataFrame:
    """ENROLLED events with a whole-number postcode padded to four digits."""
    require_columns(events, ["status", "postcodecijfers", "bsnhash", "schooljaar", INSTITUTION],
                    "enrolled_postcodes")
    return (events.where(F.col("status") == ENROLLED)
            .withColumn("postcode_4", postcode_four(F.col("postcodecijfers")))
            .where(F.col("postcode_4").isNotNull()))


def postcode_distribution(events: DataFrame, min_students: int = 2, years=None,
                          institutions=None) -> DataFrame:
    """Distinct enrolled students per institution, year and postcode, and
    their share of the institution's students that year (taken before rows
    under ``min_students`` are dropped).  All institutions at once unless
    ``institutions`` narrows it; ``years`` narrows the years."""
    e = enrolled_postcodes(events)
    if institutions is not None:
        e = e.where(F.col(INSTITUTION).isin(*institutions))
    if years is not None:
        e = e.where(F.col("schooljaar").isin(*years))
    counts = (e.groupBy(INSTITUTION, "schooljaar", "postcode_4")
              .agg(distinct_count("bsnhash").alias("students")))
    inst_year = Window.partitionBy(INSTITUTION, "schooljaar")
    return (counts.withColumn("share", pct(F.col("students"), F.sum("students").over(inst_year)))
            .where(F.col("students") >= min_students))


def postcode_market_size(events: DataFrame) -> DataFrame:
    return (enrolled_postcodes(events).groupBy("schooljaar", "postcode_4")
            .agg(distinct_count("bsnhash").alias("students")))


def catchment_summary(dist: DataFrame) -> DataFrame:
    return dist.groupBy(INSTITUTION, "schooljaar").agg(
        F.count_if(F.col("students") > 0).alias("postcodes_with_students"),
        F.count(F.lit(1)).alias("postcodes"),
        F.avg("share").alias("mean_share"),
        F.max("share").alias("max_share"),
        F.sum("students").alias("students"))


def latest_year_rows(dist: DataFrame) -> DataFrame:
    """Rows of each institution's largest school year."""
    w = Window.partitionBy(INSTITUTION)
    return (dist.withColumn("_latest", F.max("schooljaar").over(w))
            .where(F.col("schooljaar") == F.col("_latest")).drop("_latest"))


def catchment_concentration(dist: DataFrame) -> DataFrame:
    def summarise(df, scope):
        return df.groupBy(INSTITUTION).agg(
            F.count_distinct(F.when(F.col("students") > 0, F.col("postcode_4"))).alias("postcodes"),
            F.count_if(F.col("share") > 10).alias("above_10"),
            F.count_if(F.col("share") > 20).alias("above_20")).withColumn("scope", F.lit(scope))
    both = summarise(dist, "all").unionByName(summarise(latest_year_rows(dist), "latest"))
    return both.select(INSTITUTION, "scope", "postcodes", "above_10", "above_20")


def share_with_population(dist: DataFrame, areas: DataFrame) -> DataFrame:
    """Latest-year shares with the area's population (positive populations
    and student counts only)."""
    a = areas.select("postcode", "aantal_inwoners")
    latest = latest_year_rows(dist).withColumn("postcode", F.col("postcode_4").try_cast("int"))
    return (latest.join(a, "postcode", "inner")
            .where((F.col("aantal_inwoners") > 0) & (F.col("students") > 0))
            .select(INSTITUTION, "schooljaar", "postcode", "students", "share", "aantal_inwoners"))


def population_correlation(swp: DataFrame, min_rows: int = 10) -> DataFrame:
    """Pearson correlation of log10(population) with share per institution
    with more than ``min_rows`` rows; null when either side is constant."""
    x, y = F.log10("aantal_inwoners"), F.col("share")
    corr = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return (swp.groupBy(INSTITUTION)
            .agg(F.count(F.lit(1)).alias("rows"), rounded(corr, 3).alias("correlation"))
            .where(F.col("rows") > min_rows))


def population_index(areas: DataFrame, min_size: float = 5.0, max_size: float = 50.0) -> DataFrame:
    """Population clamped at 0 and scaled linearly to [min_size, max_size]."""
    p = F.when(F.col("aantal_inwoners") < 0, 0).otherwise(F.col("aantal_inwoners"))
    base = areas.select("postcode", p.cast("int").alias("population"))
    bounds = base.agg(F.min("population").alias("_lo"), F.max("population").alias("_hi"))
    scaled = F.lit(min_size) + F.try_divide(
        (F.col("population") - F.col("_lo")).cast("double"),
        (F.col("_hi") - F.col("_lo")).cast("double")) * F.lit(max_size - min_size)
    return (attach_one_row(base, bounds).withColumn("size", scaled)
            .select("postcode", "population", "size"))


def reproject_areas(areas: DataFrame) -> DataFrame:
    """Outlines in WGS84 degrees, same nesting and vertex order."""
    return areas.select("postcode", F.expr(reproject_geometry_sql("geometry")).alias("geometry_wgs84"))


def area_centroids(areas: DataFrame) -> DataFrame:
    """Planar area-weighted centroid per area (holes subtract), in grid
    metres and in WGS84."""
    m = areas.where(F.col("geometry").isNotNull()).select(
        "postcode", F.expr(area_moments_sql("geometry")).alias("_m"))
    c = m.select("postcode",
                 F.try_divide(F.col("_m.mx"), F.col("_m.a") * 3).alias("cx"),
                 F.try_divide(F.col("_m.my"), F.col("_m.a") * 3).alias("cy"))
    return (c.withColumn("_ll", F.expr(rd_to_wgs84_sql("cx", "cy")))
            .select("postcode", "cx", "cy", F.col("_ll.lon").alias("lon"),
                    F.col("_ll.lat").alias("lat")))


def area_coverage(dist: DataFrame, areas: DataFrame, year: int = 2024) -> DataFrame:
    """For one year, every area for every institution in the distribution:
    students and share (0 when absent), a has-students flag, and the
    institution's largest share over all years.

    The grid is institutions x areas by definition; institutions come from a
    bounded code list (one array in one row), areas from the fixed-size area
    table.
    """
    # Wrapped in a struct so that a null institution is kept as a group.
    insts = dist.agg(F.collect_set(F.struct(INSTITUTION)).alias("_insts"))
    grid = (attach_one_row(areas.select("postcode"), insts)
            .select(F.explode("_insts").alias("_inst"), "postcode")
            .select(F.col("_inst").getField(INSTITUTION).alias(INSTITUTION), "postcode"))
    year_rows = (dist.where(F.col("schooljaar") == year)
                 .select(INSTITUTION, F.col("postcode_4").try_cast("int").alias("postcode"),
                         "students", "share"))
    best = dist.groupBy(INSTITUTION).agg(F.max("share").alias("max_share_all_years"))
    joined = join_null_safe(join_null_safe(grid, year_rows, [INSTITUTION, "postcode"], "left"),
                            best, [INSTITUTION], "left")
    return (joined
            .select(INSTITUTION, "postcode",
                    F.coalesce("students", F.lit(0)).cast("long").alias("students"),
                    F.coalesce("share", F.lit(0.0)).alias("share"),
                    (F.coalesce("students", F.lit(0)) > 0).alias("has_students"),
                    "max_share_all_years"))
