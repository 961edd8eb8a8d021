"""Property tests of the column rules against plain-Python versions, and a
run of every query without reference SQL on the dirty tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from intakeflow.operators import enrich
from intakeflow.plans import queries as q
from tests.builders import events

DATES = st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2027, 12, 31))


def py_week(d):
    return (d.timetuple().tm_yday - 1) // 7 + 1


def py_academic(d):
    w = py_week(d)
    return (w - 39 if d.month >= 10 else w + 13), (d.month - 9 if d.month >= 10 else d.month + 3)


def py_school_year(y, created, start):
    c = None if created is None else created.year + (1 if created.month >= 10 else 0)
    s = None if start is None else start.year - (1 if start.month < 8 else 0)

    def eq(a, b):
        return None if a is None or b is None else a == b

    def gt(a, b):
        return None if a is None or b is None else a > b

    def both(*xs):
        if any(x is False for x in xs):
            return False
        return None if any(x is None for x in xs) else True

    first_oct = None if created is None else (created.month == 10 and created.day == 1)
    aug_sep = None if created is None else created.month in (8, 9)
    before = None if created is None or start is None else created.date() < start
    rules = [
        (both(eq(y, s), eq(y, c)), lambda: y),
        (eq(y, 0), lambda: c),
        (both(eq(y, s), eq(c, None if y is None else y - 1), aug_sep), lambda: y),
        (both(eq(y, s), eq(c, None if y is None else y + 1), first_oct), lambda: y),
        (both(eq(y, s), eq(c, None if y is None else y + 1), before), lambda: y),
        (both(eq(y, s), gt(c, None if y is None else y + 1), first_oct), lambda: c - 1),
        (gt(c, y), lambda: c),
    ]
    for test, value in rules:
        if test is True:
            return value()
    return y


@settings(max_examples=15, deadline=None)
@given(st.lists(DATES, min_size=1, max_size=40))
def test_calendar_matches_python(spark, days):
    rows = [dict(event_seq=i, begindatum=dt.datetime.combine(d, dt.time(12))) for i, d in
            enumerate(days)]
    out = {r["event_seq"]: r for r in enrich.with_calendar(events(spark, rows)).collect()}
    for i, d in enumerate(days):
        assert out[i]["week_of_year"] == py_week(d)
        assert (out[i]["academic_week"], out[i]["academic_month"]) == py_academic(d)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from([0, 2021, 2022, 2023, 2024, 2025])),
                          st.one_of(st.none(), DATES), st.one_of(st.none(), DATES)),
                min_size=1, max_size=40))
def test_school_year_matches_python(spark, cases):
    rows = [dict(event_seq=i, schooljaar=y,
                 createdat=None if c is None else dt.datetime.combine(c, dt.time(9)),
                 startmoment=s) for i, (y, c, s) in enumerate(cases)]
    out = {r["event_seq"]: r["schooljaar_afgeleid"]
           for r in enrich.with_school_year(events(spark, rows)).collect()}
    for i, (y, c, s) in enumerate(cases):
        created = None if c is None else dt.datetime.combine(c, dt.time(9))
        assert out[i] == py_school_year(y, created, s), (y, c, s)


def test_queries_without_sql_run_on_dirty_tables(spark, odd_dir):
    for fn in [q.ingest_yearly_extract, q.merge_extract_into_events, q.institution_report_tables,
               q.institution_scorecard, q.intake_forecast, q.process_map_discovery,
               q.prune_process_map, q.variant_comparison, q.status_flow_report,
               q.shuffle_attributes, q.approx_students_per_institution, q.duration_quantiles,
               q.reproject_areas, q.area_centroids, q.prepare_student_context, q.select_institutions]:
        assert fn(spark, odd_dir).count() >= 0, fn.__name__
