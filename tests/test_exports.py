"""Text exports, verdicts at their thresholds, requested codes, map coordinates."""

from __future__ import annotations

import math

import pytest

from intakeflow.operators import funnel, geography, masking, quality
from intakeflow.operators.common import HotKeyRule
from intakeflow.operators.enrich import with_school_year, with_school_year_simple
from intakeflow.plans import queries, reports
from intakeflow.schema import AREA_SCHEMA, INSTITUTION
from intakeflow.sources import load_events, table_path
from intakeflow.sources.tables import read_delimited, write_delimited

FLAGS = ["applications_is_multiple_within_institution", "applications_is_multiple_across_institutions",
         "applications_is_multiple"]


def test_texts_survive_an_export(spark, tmp_path):
    texts = ['he said "hi", ok', " blanks ", "1234\n", "a\r\nb", "", None, "NA", "\\NA", "\\", '"', ",;", "NULL", "é\t"]
    table = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "n int, first string, last string")
    write_delimited(table.coalesce(1), str(tmp_path / "out"))
    read = read_delimited(spark, str(tmp_path / "out"), sep=",", schema=table.schema, decimal=".", grouping=None,
                          exact=True)
    assert sorted(map(tuple, read.collect())) == [(i, t, t) for i, t in enumerate(texts)]


def test_scorecard_verdicts_at_their_thresholds(spark):
    """Each figure once on its limit and once just beyond it."""
    # Applications, enrolled ones, students and quality score of each institution.
    cases = {"A": (1000, 700, 500, 80.0), "B": (1000, 701, 501, 79.9), "C": (100, 50, 100, 100.0),
             "D": (1000, 501, 101, None)}
    rows = [(code, f"{code}{i % students}", i < enrolled, False, False, False)
            for code, (count, enrolled, students, _) in cases.items() for i in range(count)]
    # At E two of three multiple applications enrol, and one of two single ones.
    rows += [("E", f"m{i}", i < 2, True, False, True) for i in range(3)]
    rows += [("E", f"s{i}", i < 1, False, False, False) for i in range(2)]
    flags = ", ".join(f"{flag} boolean" for flag in FLAGS)
    apps = spark.createDataFrame(rows, f"{INSTITUTION} string, bsnhash string, is_enrolled boolean, {flags}")
    scores = spark.createDataFrame([(c, q) for c, (*_, q) in cases.items()],
                                   f"{INSTITUTION} string, overall_score double")
    events = spark.createDataFrame([], "schooljaar_afgeleid int")
    found = {r[INSTITUTION]: (r["quality_verdict"], r["conversion_verdict"], r["size_verdict"],
                              r["multiple_converts_better"])
             for r in reports.institution_scorecard(events, apps, scores=scores).collect()}
    assert found == {"A": ("good", "medium", "medium", None), "B": ("needs_attention", "high", "large", None),
                     "C": ("good", "low", "small", None), "D": (None, "medium", "medium", None),
                     "E": (None, "medium", "small", True)}


def test_quality_tables_equal_the_single_ones(spark, odd_dir):
    events = load_events(spark, table_path(odd_dir, "status_events"))
    e = with_school_year(with_school_year_simple(events, "schooljaar_eenvoudig"))
    tables = quality.quality_tables(e, [INSTITUTION])

    def rows(table, columns):
        return sorted((tuple(r) for r in table.select(*columns).collect()), key=str)

    for name, single in {"quality": quality.quality_score(e, [INSTITUTION]),
                         "postcode_quality": quality.postcode_quality(e, by=[INSTITUTION]),
                         "missing_values": quality.missing_values(e, [INSTITUTION])}.items():
        assert rows(tables[name], single.columns) == rows(single, single.columns)
    one = e.groupBy(INSTITUTION).count().orderBy("count", ascending=False).first()[0]
    shares = quality.school_year_shares(e.where(e[INSTITUTION] == one), "schooljaar_eenvoudig")
    found = tables["school_year_shares"].where(f"{INSTITUTION} = '{one}'")
    assert rows(found, shares.columns) == rows(shares, shares.columns)
    agreement = quality.school_year_agreement(shares)
    found = tables["school_year_agreement"].where(f"{INSTITUTION} = '{one}'")
    assert rows(found, agreement.columns) == rows(agreement, agreement.columns)


def test_requested_institutions(spark, sf0001):
    table = spark.createDataFrame([("A", "School A"), ("A", "Other A"), ("B", " ")], "brin_code string, school_name string")
    wanted = spark.createDataFrame([("A",), ("A",), ("a",), ("Z",), (None,)], "brin_code string")
    found = sorted(map(tuple, funnel.select_institutions(table, wanted).collect()), key=str)
    assert found == [("A", "Other A", True), ("A", "School A", True), ("Z", None, False), ("a", None, False)]
    known = queries.institution_directory(spark, sf0001).count()
    assert queries.select_institutions(spark, sf0001).where("found").count() == known
    assert [r["found"] for r in queries.select_institutions(spark, sf0001, ["??"]).collect()] == [False]


# Two church towers near the borders of the grid's use, with their published
# positions: x, y, latitude, longitude.
TOWERS = {"Amsterdam": (120700.723, 487525.501, 52.37453253, 4.88352559),
          "Groningen": (233883.131, 582065.167, 53.21938317, 6.56820053)}


@pytest.mark.parametrize("tower", TOWERS)
def test_coordinates_away_from_the_reference_point(spark, tower):
    x, y, lat, lon = TOWERS[tower]
    table = spark.createDataFrame([(1, 1, [[[(x, y)]]])], AREA_SCHEMA)
    found = geography.reproject_areas(table).first()["geometry_wgs84"][0][0][0]
    metres = math.hypot((found["lat"] - lat) * 111_250, (found["lon"] - lon) * 111_320 * math.cos(math.radians(lat)))
    assert metres < 1


def test_large_groups_are_shuffled_like_others(spark):
    rows = [(None if i % 3 == 0 else "placeholder" if i % 3 == 1 else f"s{i % 40}", f"p{i}") for i in range(600)]
    table = spark.createDataFrame(rows, "bsnhash string, pc string")
    out = masking.shuffle_attributes(table, "bsnhash", ["pc"], hot=HotKeyRule(rows=50, fraction=1.0))
    drawn = {}
    for r in out.collect():
        drawn.setdefault(r["bsnhash"], []).append(r["pc"])
    assert len(drawn[None]) == len(set(drawn[None])) == 200
    assert len(drawn["placeholder"]) == len(set(drawn["placeholder"])) == 200
    assert sum(map(len, drawn.values())) == 600
