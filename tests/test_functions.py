"""Column functions on worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import enrich
from tests.builders import day, events, ts


def test_calendar_weeks_and_months(spark):
    cases = [
        ("2023-09-30", 39, 52, 12), ("2023-10-01", 40, 1, 1), ("2023-10-07", 40, 1, 1),
        ("2023-12-31", 53, 14, 3), ("2024-01-01", 1, 14, 4), ("2024-01-31", 5, 18, 4),
        ("2024-02-01", 5, 18, 5), ("2024-09-30", 40, 53, 12), ("2024-10-07", 41, 2, 1),
    ]
    rows = [dict(event_seq=i, begindatum=ts(d + "T08:00:00")) for i, (d, *_rest) in enumerate(cases)]
    rows.append(dict(event_seq=99, begindatum=None))
    out = {r["event_seq"]: r for r in enrich.with_calendar(events(spark, rows)).collect()}
    for i, (d, week, aweek, amonth) in enumerate(cases):
        r = out[i]
        assert (r["week_of_year"], r["academic_week"], r["academic_month"]) == (week, aweek, amonth), d
        assert r["begindatum_parsed"] == day(d)
    undated = out[99]
    assert undated["week_of_year"] is None and undated["academic_week"] is None


SCHOOL_YEAR_CASES = [
    # registered, created, start, expected
    (2024, "2024-03-01", "2024-08-01", 2024),
    (0, "2023-11-05", None, 2024),
    (0, None, None, None),
    (2024, "2023-09-10", "2024-08-01", 2024),
    (2023, "2023-10-01", "2023-08-01", 2023),
    (2023, "2023-11-15", "2024-02-01", 2023),
    (2022, "2023-10-01", "2022-08-01", 2023),
    (2023, "2023-11-15", "2023-08-01", 2024),
    (2024, "2023-05-01", "2024-08-01", 2024),
    (None, "2024-03-01", "2024-08-01", None),
]


def test_school_year_rules(spark):
    rows = [dict(event_seq=i, schooljaar=y, createdat=ts(c + "T09:00:00") if c else None,
                 startmoment=day(s) if s else None,
                 begindatum=ts(c + "T09:00:00") if c else None)
            for i, (y, c, s, _) in enumerate(SCHOOL_YEAR_CASES)]
    out = {r["event_seq"]: r["schooljaar_afgeleid"]
           for r in enrich.with_school_year(events(spark, rows)).collect()}
    for i, case in enumerate(SCHOOL_YEAR_CASES):
        assert out[i] == case[3], case


def test_simple_school_year_uses_status_date(spark):
    rows = [dict(event_seq=i, schooljaar=y, createdat=ts(c + "T09:00:00"),
                 begindatum=ts(c + "T09:00:00"), startmoment=day(s))
            for i, (y, c, s, _) in enumerate(SCHOOL_YEAR_CASES[-2:])]
    out = sorted(enrich.with_school_year_simple(events(spark, rows)).collect(),
                 key=lambda r: r["event_seq"])
    assert [r["schooljaar_afgeleid"] for r in out] == [2023, 2024]


@pytest.mark.parametrize("text,valid,number,padded", [
    ("3811", True, 3811.0, "3811"), ("0123", True, 123.0, "0123"), ("123", False, 123.0, "0123"),
    ("12345", False, 12345.0, None), ("3811AB", False, 3811.0, None), (None, False, None, None),
    (" 1234", False, 1234.0, None), ("1234\n", False, 1234.0, None), ("12.5", False, 12.5, None),
    ("ONBEKEND", False, None, None),
])
def test_postcode_rules(spark, text, valid, number, padded):
    from intakeflow.functions.postcode import postcode_four

    df = events(spark, [dict(event_seq=1, postcodecijfers=text)])
    r = (enrich.with_postcode_flags(df)
         .withColumn("p4", postcode_four(F.col("postcodecijfers"))).collect()[0])
    assert r["valid_postcode"] is valid
    assert r["postcode_4_numeriek"] == number
    assert r["p4"] == padded


def test_status_rank_is_exact(spark):
    statuses = ["ENROLLED", "OFFERED", "RECEIVED", "SUBMITTED", "WITHDRAWN", "REJECTED",
                "enrolled", " OFFERED", "PAUSED", None]
    df = events(spark, [dict(event_seq=i, status=s) for i, s in enumerate(statuses)])
    out = sorted(enrich.with_status_rank(df).collect(), key=lambda r: r["event_seq"])
    assert [r["status_numeric"] for r in out] == [6, 5, 4, 3, 2, 1, 0, 0, 0, 0]
    assert out[0]["status_proper_case"] == "Enrolled"
    assert out[6]["status_proper_case"] is None


def test_programme_code_reading(spark):
    from intakeflow.functions.text import whole_number

    codes = ["25123", "25123.0", " 25123 ", "X1", "25a01", " 2 5 1 0 0", "keuzedeel", "12d", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(whole_number(F.col("c"))).collect()]
    assert got == [25123, 25123, 25123, None, None, None, None, None, None]
