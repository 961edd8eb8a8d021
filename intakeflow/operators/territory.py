"""Areas near each other: who lives around an area, and which regions an
institution holds.

Distances are between the centres of areas, in metres of the Dutch grid.
Areas are found near each other by grid cells as wide as the distance asked
for: each centre is sent to its own cell and the eight around it, so the join
is on equal cells and no area meets all others.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.common import distinct_count, join_null_safe, materialise, pct
from intakeflow.operators.geography import area_centroids, enrolled_postcodes, postcode_market_size
from intakeflow.schema import INSTITUTION


def area_points(areas: DataFrame) -> DataFrame:
    """``postcode``, centre (``cx``, ``cy``) and ``inhabitants`` of each area.

    Suppressed and unknown populations count as 0.  Areas without an outline
    have no centre and no row.  Of a repeated postcode the row with the most
    inhabitants stays.
    """
    inhabitants = F.greatest(F.coalesce("aantal_inwoners", F.lit(0)), F.lit(0)).cast("long")
    # One row for each row of the table, so that outlines stay with their population.
    keyed = areas.select(F.struct("postcode", inhabitants.alias("inhabitants")).alias("postcode"), "geometry")
    centres = area_centroids(keyed).where("cx is not null")
    best = centres.groupBy("postcode.postcode").agg(
        F.max(F.struct("postcode.inhabitants", "cx", "cy")).alias("_best"))
    return best.where("postcode is not null").select("postcode", "_best.*")


def near_pairs(points: DataFrame, metres: float) -> DataFrame:
    """Every area with each area at most ``metres`` away, itself included:
    ``postcode``, ``near_postcode``, ``metres``."""
    def cell(axis: str) -> Column:
        return F.floor(F.col(axis) / metres)

    around = F.array(*[F.struct((cell("cx") + i).alias("_column"), (cell("cy") + j).alias("_row"))
                       for i in (-1, 0, 1) for j in (-1, 0, 1)])
    reached = points.select("postcode", "cx", "cy", F.inline(around))
    there = points.select(F.col("postcode").alias("near_postcode"), F.col("cx").alias("_x"),
                          F.col("cy").alias("_y"), cell("cx").alias("_column"), cell("cy").alias("_row"))
    distance = F.hypot(F.col("cx") - F.col("_x"), F.col("cy") - F.col("_y"))
    return (reached.join(there, ["_column", "_row"]).withColumn("metres", distance)
            .where(F.col("metres") <= metres).select("postcode", "near_postcode", "metres"))


def population_within_radius(events: DataFrame, areas: DataFrame, year: int = 2024,
                             metres: float = 10_000.0) -> DataFrame:
    """Inhabitants and enrolled students around each area.

    Single areas are often too small for a rate; ``students_per_1000`` takes all
    areas within the distance together.  It is null where nobody lives.
    """
    points = area_points(areas)
    students = (postcode_market_size(events.where(F.col("schooljaar") == year))
                .select(F.col("postcode_4").try_cast("int").alias("near_postcode"), "students"))
    around = points.select(F.col("postcode").alias("near_postcode"), "inhabitants")
    nearby = (near_pairs(points, metres).join(around, "near_postcode").join(students, "near_postcode", "left")
              .groupBy("postcode")
              .agg(F.count(F.lit(1)).alias("areas_nearby"), F.sum("inhabitants").alias("inhabitants_nearby"),
                   F.coalesce(F.sum("students"), F.lit(0)).alias("students_nearby")))
    return points.join(nearby, "postcode").select(
        "postcode", "inhabitants", "areas_nearby", "inhabitants_nearby", "students_nearby",
        pct(F.col("students_nearby"), F.col("inhabitants_nearby"), 1000.0).alias("students_per_1000"))


def _label_regions(links: pd.DataFrame) -> pd.DataFrame:
    """The smallest postcode that each postcode is connected to."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in zip(links["postcode"].tolist(), links["near_postcode"].tolist()):
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return pd.DataFrame({INSTITUTION: links[INSTITUTION].iloc[0], "postcode": list(parent),
                         "region": [root(node) for node in list(parent)]})


def catchment_regions(events: DataFrame, areas: DataFrame, year: int = 2024, min_share: float = 25.0,
                      metres: float = 10_000.0, step: float = 6_000.0) -> DataFrame:
    """Connected regions in which an institution enrols many of the students.

    An institution holds an area when two or more of its students, and at least
    ``min_share`` percent of all enrolled students, live at most ``metres`` away;
    single areas have too few students for a share.  Held areas at most ``step``
    apart belong to one region, and so do areas joined by a chain of such steps.
    A region is named by its smallest postcode; ``students`` and ``share_pct``
    count those who live in it.  Areas without an outline are left out.

    Links are gathered for each institution: at most one for each pair of
    neighbouring areas, whatever the number of students.
    """
    events = events.where(F.col("schooljaar") == year)
    number = F.col("postcode_4").try_cast("int").alias("postcode")
    market = postcode_market_size(events).select(number, F.col("students").alias("all_students"))
    own = (enrolled_postcodes(events).groupBy(INSTITUTION, "postcode_4")
           .agg(distinct_count("bsnhash").alias("students")).select(INSTITUTION, number, "students"))
    points = area_points(areas)
    around = near_pairs(points, metres).select(F.col("postcode").alias("_centre"),
                                               F.col("near_postcode").alias("postcode"))
    own_around = own.join(around, "postcode").groupBy(INSTITUTION, "_centre").agg(F.sum("students").alias("_own"))
    all_around = market.join(around, "postcode").groupBy("_centre").agg(F.sum("all_students").alias("_all"))
    held = materialise(own_around.join(all_around, "_centre")
                       .where((F.col("_own") >= 2) & (pct(F.col("_own"), F.col("_all")) >= min_share))
                       .select(INSTITUTION, F.col("_centre").alias("postcode")))
    neighbours = near_pairs(points, step).where("postcode <= near_postcode").select("postcode", "near_postcode")
    links = join_null_safe(held.join(neighbours, "postcode"), held.withColumnRenamed("postcode", "near_postcode"),
                           [INSTITUTION, "near_postcode"])
    regions = links.groupBy(INSTITUTION).applyInPandas(
        _label_regions, f"{INSTITUTION} string, postcode int, region int")
    counted = (join_null_safe(regions, own, [INSTITUTION, "postcode"], "left").join(market, "postcode", "left")
               .join(points.select("postcode", "inhabitants"), "postcode"))
    return counted.groupBy(INSTITUTION, "region").agg(
        F.sort_array(F.collect_list("postcode")).alias("postcodes"),
        F.coalesce(F.sum("students"), F.lit(0)).alias("students"),
        pct(F.coalesce(F.sum("students"), F.lit(0)), F.sum("all_students")).alias("share_pct"),
        F.sum("inhabitants").alias("inhabitants"))
