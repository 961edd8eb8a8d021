"""Worked examples for context, funnel, flow, closure, quality and catchment."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from intakeflow.operators import applications, context, flow, funnel, geography, process, quality
from intakeflow.schema import MissingColumnsError
from tests.builders import day, events, six_rows, ts


def by_seq(df):
    return {r["event_seq"]: r for r in df.collect()}


def test_context_columns(spark):
    e = six_rows(spark)
    prog = by_seq(context.status_progression(e))
    seq = by_seq(context.student_sequence(e))
    best = by_seq(context.student_best_status(e))
    assert [prog[i]["days_since_first_application"] for i in range(1, 7)] == [0, 0, 7, 14, 0, 14]
    assert [seq[i]["applications_so_far"] for i in range(1, 7)] == [1, 2, 3, 4, 1, 2]
    # Row 2 sees row 3 of the same day: a range frame, not a row frame.
    assert [best[i]["student_max_status_numeric"] for i in range(1, 7)] == [3, 5, 5, 6, 3, 3]
    assert seq[1]["student_other_applications_exist"] and not seq[5]["student_other_applications_exist"]
    assert prog[3]["prev_status"] == "SUBMITTED" and prog[3]["is_status_upgrade"]
    assert prog[6]["is_status_upgrade"] is False


def test_same_day_ties_do_not_depend_on_partitioning(spark):
    e = six_rows(spark)
    one = sorted(context.student_best_status(e.coalesce(1)).collect())
    many = sorted(context.student_best_status(e.repartition(7)).collect())
    assert one == many


def test_applications_and_patterns(spark):
    apps = applications.collapse_events(six_rows(spark))
    assert apps.count() == 3
    pat = {r["pattern_type"]: r for r in funnel.conversion_by_pattern(apps).collect()}
    assert (pat["across"]["total"], pat["across"]["enrolled"], pat["across"]["conversion_rate"]) \
        == (2, 1, 50.0)
    assert (pat["single"]["total"], pat["single"]["enrolled"], pat["single"]["conversion_rate"]) \
        == (1, 0, 0.0)
    s = funnel.summary_stats(apps).collect()[0]
    assert s["total_students"] == 2
    assert s["average_conversion_rate"] == pytest.approx(1 / 3)
    assert s["applications_per_student"] == pytest.approx(1.5)
    x = [r for r in apps.collect() if r["bsnhash"] == "s1" and r["opleidingcode"] == "1"][0]
    assert x["statusses"] == "SUBMITTED, OFFERED, ENROLLED"
    assert x["is_enrolled"] is True and x["application_duration_days"] == 14


def test_enrolled_flag_is_three_valued(spark):
    rows = [dict(event_seq=1, bsnhash="a", status="SUBMITTED", begindatum=ts("2024-01-01T00:00:00")),
            dict(event_seq=2, bsnhash="a", status=None, begindatum=ts("2024-01-02T00:00:00")),
            dict(event_seq=3, bsnhash="b", status="SUBMITTED", begindatum=None)]
    apps = {r["bsnhash"]: r for r in applications.collapse_events(events(spark, rows)).collect()}
    assert apps["a"]["is_enrolled"] is None and apps["a"]["statusses"] == "SUBMITTED, NA"
    assert apps["b"]["is_enrolled"] is False and apps["b"]["application_duration_days"] is None


def _stock(spark, e):
    f = flow.flow_events(e.withColumn("schooljaar_afgeleid", e["schooljaar"]), 2024)
    return flow.weekly_status_stock(flow.weekly_status_entries(f), flow.status_transitions(f))


def test_weekly_stock(spark):
    out = {(r["academic_week"], r["status"]): r for r in _stock(spark, six_rows(spark)).collect()}
    expect = {15: (2, 0, 0, 0, 2), 16: (2, 1, 0, 0, 3), 17: (1, 0, 1, 1, 3)}
    for week, (sub, off, enr, rej, total) in expect.items():
        got = tuple(out[(week, s)]["count"] for s in ["Submitted", "Offered", "Enrolled", "Rejected"])
        assert got == (sub, off, enr, rej)
        assert out[(week, "Submitted")]["total"] == total


def test_week_spanning_two_months_gives_one_row(spark):
    rows = [dict(event_seq=1, bsnhash="a", schooljaar=2024, opleidingcode="1",
                 instellingserkenningscode="X", status="SUBMITTED",
                 begindatum=ts("2024-01-31T10:00:00")),
            dict(event_seq=2, bsnhash="b", schooljaar=2024, opleidingcode="1",
                 instellingserkenningscode="X", status="SUBMITTED",
                 begindatum=ts("2024-02-01T10:00:00"))]
    out = _stock(spark, events(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["count"], r["total"], r["percentage"], r["academic_month"]) == (2, 2, 100.0, 4)


def test_repeated_status_adds_again(spark):
    rows = [dict(event_seq=1, bsnhash="a", schooljaar=2024, opleidingcode="1",
                 instellingserkenningscode="X", status="SUBMITTED",
                 begindatum=ts("2024-01-08T10:00:00")),
            dict(event_seq=2, bsnhash="a", schooljaar=2024, opleidingcode="1",
                 instellingserkenningscode="X", status="SUBMITTED",
                 begindatum=ts("2024-01-15T10:00:00"))]
    out = {r["academic_week"]: r["count"] for r in _stock(spark, events(spark, rows)).collect()}
    assert out[16] == 2


def test_closure_of_open_cases(spark):
    log = process.process_log(process.case_key(six_rows(spark)))
    closed = process.close_cases(log)
    added = closed.added.collect()
    y = [r for r in added if "_2_Y_" in r["case_id"]]
    reasons = sorted((r["closure_reason"], r["begindatum"]) for r in y)
    # The switch closes Y at the student's next pair in (time, case) order.
    assert reasons == [("cutoff", ts("2024-10-01T00:00:00")), ("switch", ts("2024-01-22T10:00:00"))]
    assert all("_2_Y_" in r["case_id"] for r in added)
    assert closed.log.count() == 6 + 2


def test_closures_group_the_cases_once(spark, tmp_path):
    six_rows(spark).write.parquet(str(tmp_path / "log"))
    log = process.process_log(process.case_key(spark.read.parquet(str(tmp_path / "log"))))
    plan = process.close_cases(log).added._jdf.queryExecution().optimizedPlan().toString()
    # One pass groups events by case, the other orders them by student.
    assert plan.count("Relation [") == 2


def test_closure_of_a_case_with_repeated_events_and_two_students(spark):
    # A missing student and one called NA get the same case.
    case = dict(schooljaar=2024, createdat=ts("2024-01-05"), startmoment=day("2024-08-01"), opleidingcode="1",
                instellingserkenningscode="X")
    rows = [dict(case, event_seq=seq, bsnhash=student, status=status, begindatum=ts(f"2024-01-{at}"))
            for seq, student, status, at in [(1, None, "ENROLLED", "08"), (2, "NA", "SUBMITTED", "09"),
                                             (3, None, "SUBMITTED", "09"), (4, "NA", "RECEIVED", "09")]]
    rows += [dict(row, event_seq=row["event_seq"] + 4) for row in rows]
    rows.append(dict(case, event_seq=9, bsnhash="NA", opleidingcode="2", status="ENROLLED", begindatum=ts("2024-01-10")))
    added = process.close_cases(process.process_log(process.case_key(events(spark, rows)))).added.collect()
    assert sorted((r["closure_reason"], r["begindatum"]) for r in added) == [
        ("cutoff", ts("2024-10-01")), ("switch", ts("2024-01-10"))]


def test_a_cutoff_names_the_first_student_of_a_shared_case(spark):
    case = dict(schooljaar=2024, createdat=ts("2024-01-05"), startmoment=day("2024-08-01"), opleidingcode="1",
                instellingserkenningscode="X", status="SUBMITTED")
    for first, last in [(None, "NA"), ("NA", None)]:
        log = events(spark, [dict(case, event_seq=1, bsnhash=first, begindatum=ts("2024-01-08")),
                             dict(case, event_seq=2, bsnhash=last, begindatum=ts("2024-01-09"))]).coalesce(1)
        added = process.close_cases(process.process_log(process.case_key(log))).added.collect()
        assert [(r["closure_reason"], r["bsnhash"]) for r in added] == [("cutoff", first)]


def test_variants_are_counted_in_one_pass(spark, tmp_path):
    # The repaired year joins the cases of the two registered years; rows without a status or time don't count.
    case = dict(bsnhash="a", createdat=ts("2024-01-05"), startmoment=day("2024-08-01"), opleidingcode="1",
                instellingserkenningscode="X", status="SUBMITTED", begindatum=ts("2024-01-08"))
    rows = [dict(case, event_seq=1, schooljaar=2024), dict(case, event_seq=2, schooljaar=0),
            dict(case, event_seq=3, schooljaar=2024, bsnhash=None), dict(case, event_seq=4, schooljaar=2024, status=None),
            dict(case, event_seq=5, schooljaar=2024, begindatum=None)]
    events(spark, rows).write.parquet(str(tmp_path / "log"))
    found = process.variant_comparison(spark.read.parquet(str(tmp_path / "log")))
    assert {tuple(r) for r in found.collect()} == {("registered", 3, 3, 1.0), ("derived", 2, 3, 1.5), ("closed", 2, 5, 2.5)}
    # One pass counts; the other two find the closures (rows without a student are searched apart).
    known = process.variant_comparison(spark.read.parquet(str(tmp_path / "log")).where("bsnhash is not null"))
    assert known._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 3


def test_process_graph_and_pruning(spark):
    e = six_rows(spark).withColumn("instellingserkenningscode", F.lit("X"))
    log = process.process_log(process.case_key(e))
    edges = {(r["from_activity"], r["to_activity"]): r["case_fraction"]
             for r in process.process_edges(log).collect()}
    assert edges[("Start", "SUBMITTED")] == 1.0
    for pair in [("SUBMITTED", "OFFERED"), ("SUBMITTED", "REJECTED"), ("SUBMITTED", "End"),
                 ("OFFERED", "ENROLLED"), ("ENROLLED", "End"), ("REJECTED", "End")]:
        assert edges[pair] == pytest.approx(1 / 3)
    pruned = process.prune_process_map(process.process_edges(log), process.process_nodes(log), 0.5)
    kinds = sorted((r["kind"], r["from_activity"]) for r in pruned.collect())
    assert kinds == sorted([("edge", "Start"), ("node", "Start"), ("node", "SUBMITTED")])


def test_quality_score_example(spark):
    base = dict(schooljaar=2024, createdat=ts("2024-03-01T09:00:00"),
                startmoment=day("2024-08-01"), opleidingcode="25000", postcodecijfers="3811")
    rows = [dict(base, event_seq=i) for i in range(1, 4)]
    rows.append(dict(base, event_seq=4, schooljaar=0, postcodecijfers=None))
    from intakeflow.operators.enrich import with_school_year

    r = quality.quality_score(with_school_year(events(spark, rows))).collect()[0]
    assert (r["postcode_quality"], r["completeness"], r["schooljaar_consistency"],
            r["overall_score"]) == (50.0, 87.5, 75.0, 70.8)
    assert (r["invalid_postcodes"], r["changed_years"], r["missing_key_values"]) == (1, 1, 2)


def test_catchment_shares(spark):
    rows, seq = [], 0
    for pc, n in [("1001", 3), ("1002", 2), ("1003", 1)]:
        for k in range(n):
            seq += 1
            rows.append(dict(event_seq=seq, bsnhash=f"{pc}-{k}", schooljaar=2024,
                             instellingserkenningscode="X", status="ENROLLED", postcodecijfers=pc))
    seq += 1
    rows.append(dict(event_seq=seq, bsnhash="1001-0", schooljaar=2024,
                     instellingserkenningscode="X", status="ENROLLED", postcodecijfers="1001"))
    out = {r["postcode_4"]: r for r in geography.postcode_distribution(events(spark, rows)).collect()}
    assert sorted(out) == ["1001", "1002"]
    assert out["1001"]["share"] == pytest.approx(50.0)
    assert out["1002"]["share"] == pytest.approx(100 * 2 / 6)


def test_unknown_institution_gives_empty_result(spark):
    df = geography.postcode_distribution(six_rows(spark), institutions=["NOPE"])
    assert df.count() == 0 and "share" in df.columns


def test_error_paths(spark):
    with pytest.raises(ValueError, match="unknown grouping level"):
        applications.collapse_events(six_rows(spark), level="programme")
    apps = applications.collapse_events(six_rows(spark), level="student")
    with pytest.raises(MissingColumnsError, match="applications_is_multiple_within_institution"):
        funnel.conversion_by_pattern(apps)
    with pytest.raises(MissingColumnsError, match="postcodecijfers"):
        geography.postcode_distribution(six_rows(spark).drop("postcodecijfers"))


def test_status_funnel_counts_best_stage_reached(spark):
    spec = [
        (1, "s1", "p1", "SUBMITTED"), (2, "s1", "p1", "OFFERED"),
        (3, "s1", "p2", "SUBMITTED"), (4, "s1", "p2", "RECEIVED"), (5, "s1", "p2", "ENROLLED"),
        (6, "s2", "p1", "WITHDRAWN"),
        (7, None, "p1", None),
        (8, "s3", "p1", "SUBMITTED"),
    ]
    rows = [dict(event_seq=n, bsnhash=b, schooljaar=2023 if n == 8 else 2024, opleidingcode=p,
                 instellingserkenningscode="X", status=st) for n, b, p, st in spec]
    out = funnel.status_funnel(events(spark, rows))
    got = {(r["schooljaar"], r["stage"]): (r["stage_order"], r["applications"], r["reached"],
                                           r["share_of_applications"],
                                           r["share_of_previous_stage"])
           for r in out.collect()}
    assert got[(2024, "SUBMITTED")] == (1, 4, 2, 50.0, 50.0)
    # Application p1 of s1 went straight to OFFERED: it passed RECEIVED too.
    assert got[(2024, "RECEIVED")] == (2, 4, 2, 50.0, 100.0)
    assert got[(2024, "OFFERED")] == (3, 4, 2, 50.0, 100.0)
    assert got[(2024, "ENROLLED")] == (4, 4, 1, 25.0, 50.0)
    assert got[(2023, "RECEIVED")] == (2, 1, 0, 0.0, 0.0)
    assert got[(2023, "ENROLLED")] == (4, 1, 0, 0.0, None)
    assert len(got) == 8


def test_stage_lead_times_use_first_dates_of_each_stage(spark):
    spec = [
        (1, "s1", "p1", "2024-01-01", "SUBMITTED"), (2, "s1", "p1", "2024-01-05", "SUBMITTED"),
        (3, "s1", "p1", "2024-01-11", "OFFERED"), (4, "s1", "p1", "2024-02-01", "ENROLLED"),
        (5, "s2", "p1", "2024-01-10", "SUBMITTED"), (6, "s2", "p1", "2024-01-12", "RECEIVED"),
        (7, "s2", "p1", "2024-01-20", "OFFERED"), (8, "s2", "p1", "2024-01-30", "ENROLLED"),
        # Dirty order: offered before submitted gives a negative lead time.
        (9, "s3", "p1", "2024-01-10", "OFFERED"), (10, "s3", "p1", "2024-01-13", "SUBMITTED"),
        (11, "s3", "p1", "2024-01-13", "ENROLLED"), (12, None, "p1", None, "SUBMITTED"),
    ]
    rows = [dict(event_seq=n, bsnhash=b, schooljaar=2024, opleidingcode=p,
                 instellingserkenningscode="X",
                 begindatum=ts(dt + "T09:00:00") if dt else None, status=st)
            for n, b, p, dt, st in spec]
    out = funnel.stage_lead_times(events(spark, rows))
    got = {(r["from_stage"], r["to_stage"]): r for r in out.collect()}
    assert set(got) == {("SUBMITTED", "RECEIVED"), ("RECEIVED", "OFFERED"),
                        ("OFFERED", "ENROLLED"), ("SUBMITTED", "ENROLLED")}
    whole = got[("SUBMITTED", "ENROLLED")]
    # 31, 20 and 0 days from the first submission to enrolment.
    assert whole["applications"] == 3 and whole["mean_days"] == 17.0
    assert (whole["p25_days"], whole["median_days"], whole["p75_days"]) == (10.0, 20.0, 25.5)
    offer = got[("OFFERED", "ENROLLED")]
    assert offer["applications"] == 3 and offer["median_days"] == 10.0
    assert got[("SUBMITTED", "RECEIVED")]["applications"] == 1
