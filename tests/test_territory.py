"""Areas near each other against comparing all pairs of areas."""

from __future__ import annotations

import math
import random

import pytest

from intakeflow.operators.territory import area_points, catchment_regions, near_pairs, population_within_radius
from tests.builders import events

AREAS = "postcode int, aantal_inwoners int, geometry array<array<array<struct<x:double,y:double>>>>"


def square(x, y):
    corners = [(x - 1, y - 1), (x + 1, y - 1), (x + 1, y + 1), (x - 1, y + 1), (x - 1, y - 1)]
    return [[[(float(a), float(b)) for a, b in corners]]]


def enrolled(spark, homes):
    """One enrolled student for each (institution, postcode)."""
    return events(spark, [dict(event_seq=i, bsnhash=f"s{i}", schooljaar=2024, status="ENROLLED",
                               instellingserkenningscode=code, postcodecijfers=str(postcode))
                          for i, (code, postcode) in enumerate(homes)])


@pytest.fixture(scope="module")
def places():
    rng = random.Random(4)
    return {1000 + i: (rng.randint(-20, 40), rng.randint(-20, 40)) for i in range(60)}


@pytest.fixture(scope="module")
def areas(spark, places):
    rows = [(p, p % 7 * 100, square(1000 * x, 1000 * y)) for p, (x, y) in places.items()]
    return spark.createDataFrame(rows, AREAS)


def test_near_pairs_equal_all_pairs(areas, places):
    found = {(r[0], r[1]) for r in near_pairs(area_points(areas), 7_500).collect()}
    assert found == {(a, b) for a in places for b in places if math.dist(places[a], places[b]) <= 7.5}


def test_population_equals_all_pairs(spark, areas, places):
    rng = random.Random(5)
    homes = [("X", rng.choice(list(places))) for _ in range(80)] + [("X", 9999)]
    rows = population_within_radius(enrolled(spark, homes), areas).collect()
    assert len(rows) == len(places)
    for row in rows:
        near = [p for p in places if math.dist(places[p], places[row["postcode"]]) <= 10]
        assert row["areas_nearby"] == len(near)
        assert row["inhabitants_nearby"] == sum(p % 7 * 100 for p in near)
        assert row["students_nearby"] == sum(postcode in near for _, postcode in homes)


def test_regions_equal_all_pairs(spark, areas, places):
    rng = random.Random(6)
    homes = [(rng.choice(["X", "Y", "Z", None]), rng.choice(list(places))) for _ in range(150)]
    expected = set()
    for code in {code for code, _ in homes}:
        left = set()
        for p in places:
            near = [c for c, home in homes if math.dist(places[p], places[home]) <= 10]
            if near.count(code) >= 2 and near.count(code) >= 0.3 * len(near):
                left.add(p)
        while left:
            region, edge = set(), {min(left)}
            while edge:
                region |= edge
                edge = {b for a in edge for b in left if math.dist(places[a], places[b]) <= 6} - region
            left -= region
            own = sum(c == code and home in region for c, home in homes)
            expected.add((code, min(region), tuple(sorted(region)), own))
    found = catchment_regions(enrolled(spark, homes), areas, min_share=30.0).collect()
    assert {(r[0], r["region"], tuple(r["postcodes"]), r["students"]) for r in found} == expected
    assert any(len(r["postcodes"]) > 2 for r in found)


def test_odd_areas(spark):
    """Suppressed, unknown and repeated populations; an area without outline."""
    rows = [(1, -99997, square(0, 0)), (2, None, square(5, 5)), (3, 10, square(9, 9)), (3, 30, square(9, 9)),
            (4, 50, None), (None, 70, square(1, 1))]
    table = spark.createDataFrame(rows, AREAS)
    found = {r["postcode"]: r["inhabitants_nearby"]
             for r in population_within_radius(enrolled(spark, []), table).collect()}
    assert found == {1: 30, 2: 30, 3: 30}
    assert catchment_regions(enrolled(spark, []), table).count() == 0
    assert population_within_radius(enrolled(spark, []), table.limit(0)).count() == 0
