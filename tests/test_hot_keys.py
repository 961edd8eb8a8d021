"""Hot group keys take the sort-based paths and give the same rows as the
windows: every key forced hot, and one placeholder student holding most of
the log."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import context, flow, process
from intakeflow.operators.common import HotKeyRule, split_hot
from intakeflow.operators.enrich import with_school_year
from intakeflow.operators.seasons import modelling_snapshots
from intakeflow.sources.tables import load_events, table_path
from tests.builders import events

ALL_HOT = HotKeyRule(rows=1, fraction=1.0)


def _key(row):
    return tuple((v is not None, str(v)) for v in row)


def same_rows(a, b):
    cols = sorted(a.columns)
    assert sorted(a.columns) == sorted(b.columns)
    left = sorted((tuple(r) for r in a.select(*cols).collect()), key=_key)
    right = sorted((tuple(r) for r in b.select(*cols).collect()), key=_key)
    assert left == right


def one_loud_student(spark):
    # Made-up log: a placeholder id with 400 events over 20 applications,
    # a few ordinary students and rows without an id.
    rows, n = [], 0
    start = dt.datetime(2024, 1, 1, 9)
    statuses = ["SUBMITTED", "RECEIVED", "OFFERED", "WITHDRAWN", "ENROLLED"]
    for student, count in [("placeholder", 400), ("s1", 4), ("s2", 3), (None, 30)]:
        for i in range(count):
            n += 1
            rows.append(dict(event_seq=n, bsnhash=student, schooljaar=2024,
                             opleidingcode=str(i % 20), instellingserkenningscode="X",
                             onderwijslocatiecode="L1", ketenid=f"K{i % 20}",
                             status=statuses[i % 5],
                             begindatum=start + dt.timedelta(days=i % 37, hours=i % 5),
                             createdat=start, startmoment=dt.date(2024, 8, 1)))
    return events(spark, rows)


def test_split_finds_the_loud_student(spark):
    e = one_loud_student(spark)
    ordinary, hot = split_hot(e, ["bsnhash", "schooljaar"], HotKeyRule(rows=100, fraction=0.5))
    assert ordinary.count() + hot.count() == e.count()
    assert {r["bsnhash"] for r in hot.select("bsnhash").distinct().collect()} == \
        {"placeholder", None}


@pytest.mark.parametrize("which", ["loud", "odd"])
def test_context_on_hot_path_equals_windows(spark, odd_dir, which):
    e = (one_loud_student(spark) if which == "loud"
         else load_events(spark, table_path(odd_dir, "status_events")))
    same_rows(context.with_context(e, ALL_HOT), context.with_context(e))


@pytest.mark.parametrize("which", ["loud", "odd"])
def test_transitions_and_closures_on_hot_path_equal_windows(spark, odd_dir, which):
    e = (one_loud_student(spark) if which == "loud"
         else load_events(spark, table_path(odd_dir, "status_events")))
    f = flow.flow_events(with_school_year(e), 2024)
    same_rows(flow.status_transitions(f, ["instellingserkenningscode"], ALL_HOT),
              flow.status_transitions(f, ["instellingserkenningscode"]))
    log = process.process_log(process.case_key(e))
    hot_added = process.close_cases(log, hot=ALL_HOT).added
    same_rows(hot_added, process.close_cases(log).added)
    assert hot_added.where(F.col("closure_reason") == "switch").count() > 0 or which == "odd"


@pytest.mark.parametrize("which", ["loud", "odd"])
def test_collapse_on_hot_path_equals_windows(spark, odd_dir, which):
    from intakeflow.operators import applications

    e = (one_loud_student(spark) if which == "loud"
         else load_events(spark, table_path(odd_dir, "status_events")))
    same_rows(applications.collapse_events(e, hot=ALL_HOT), applications.collapse_events(e))
    same_rows(applications.collapse_events(e, level="institution", hot=ALL_HOT),
              applications.collapse_events(e, level="institution"))
    extra = ["leeftijdscategorie", "postcodecijfers"]
    same_rows(applications.collapse_events(e, extra_keys=extra, hot=ALL_HOT),
              applications.collapse_events(e, extra_keys=extra))


@pytest.mark.parametrize("which", ["loud", "odd"])
def test_case_steps_on_hot_path_equal_windows(spark, odd_dir, which):
    e = (one_loud_student(spark) if which == "loud"
         else load_events(spark, table_path(odd_dir, "status_events")))
    log = process.process_log(process.case_key(e))
    same_rows(process.activity_log(log, ALL_HOT), process.activity_log(log))
    same_rows(process.process_edges(log, ALL_HOT), process.process_edges(log))


def test_snapshots_on_hot_path_equal_windows(spark):
    e = one_loud_student(spark)
    same_rows(modelling_snapshots(e), modelling_snapshots(e, ALL_HOT))


def test_snapshots_move_ordinary_students_once(spark):
    e = one_loud_student(spark).where("bsnhash is not null")
    plan = modelling_snapshots(e)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange\b", plan)) == 1
