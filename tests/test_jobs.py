"""Composite jobs, dense numbering, shuffling, estimates and geometry."""

from __future__ import annotations

import math
import os
import warnings

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from intakeflow.operators import applications, estimates, geography, masking
from intakeflow.operators.common import sequential_ids
from intakeflow.operators.enrich import with_school_year
from intakeflow.plans.prepare import prepare
from intakeflow.sources.tables import load_events, read_delimited, table_path
from tests.builders import six_rows


def test_prepare_writes_skips_and_forces(spark, sf0001, tmp_path):
    out = str(tmp_path / "prepared")
    first = prepare(spark, sf0001, out)
    assert len(first.written) == 2
    enriched = spark.read.parquet(first.enriched_path)
    context = spark.read.parquet(first.context_path)
    n = load_events(spark, table_path(sf0001, "status_events")).count()
    assert enriched.count() == n and context.count() == n
    assert any(p.startswith("schooljaar=") for p in os.listdir(first.enriched_path))
    assert prepare(spark, sf0001, out).written == []
    forced = prepare(spark, sf0001, out, force=True)
    assert len(forced.written) == 2
    assert forced.enriched_path != first.enriched_path
    assert spark.read.parquet(forced.context_path).count() == n
    # The first run's tables are left as they were.
    assert spark.read.parquet(first.enriched_path).count() == n


def test_sequential_ids_equal_dense_rank(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).distinct()
    got = sequential_ids(df.repartition(9), [F.col("k").asc()], "n")
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_shuffle_keeps_group_sizes_and_draws_from_table(spark, sf0001):
    events = load_events(spark, table_path(sf0001, "status_events"))
    cols = ["postcodecijfers", "onderwijsaanbiedercode", "instellingserkenningscode",
            "onderwijslocatiecode"]
    out = masking.shuffle_attributes(events, "bsnhash", cols, seed=7)
    assert out.count() == events.count()

    def sizes(df):
        return sorted(df.select("bsnhash", *cols).distinct().groupBy("bsnhash").count().collect())
    assert sizes(out) == sizes(events)
    seen = events.select(*cols).distinct()
    assert out.select(*cols).distinct().join(seen, [seen[c].eqNullSafe(out[c]) for c in cols],
                                            "left_anti").count() == 0
    again = masking.shuffle_attributes(events, "bsnhash", cols, seed=7)
    assert sorted(again.collect()) == sorted(out.collect())


def test_shuffle_without_ids_keeps_combination_counts(spark):
    # Rows without a student id share one group; it must still get as many
    # distinct combinations as it had, without repeats, drawn from the table.
    rows = ([(None, f"p{i % 7}", f"L{i % 3}") for i in range(40)]
            + [("s1", "p1", "L0"), ("s1", "p2", "L1"), ("s2", "p9", None), (None, None, None)])
    df = spark.createDataFrame(rows, "bsnhash string, pc string, loc string").repartition(3)
    out = masking.shuffle_attributes(df, "bsnhash", ["pc", "loc"], seed=3).cache()
    assert out.count() == len(rows)

    def combos(frame, ids):
        return frame.where(ids).select("pc", "loc").distinct().count()
    null_id = F.col("bsnhash").isNull()
    assert combos(out, null_id) == combos(df, null_id)
    for sid in ["s1", "s2"]:
        assert combos(out, F.col("bsnhash") == sid) == combos(df, F.col("bsnhash") == sid)
    seen = df.select("pc", "loc").distinct()
    drawn = out.select("pc", "loc").distinct()
    assert drawn.join(seen, [seen[c].eqNullSafe(drawn[c]) for c in ["pc", "loc"]],
                      "left_anti").count() == 0
    out.unpersist()


def test_approximate_students_within_bound(spark, sf001):
    events = load_events(spark, table_path(sf001, "status_events"))
    approx = estimates.approx_students_per_institution(events)
    exact = events.groupBy("instellingserkenningscode", "schooljaar").agg(
        F.count_distinct("bsnhash").alias("exact"))
    rows = approx.join(exact, ["instellingserkenningscode", "schooljaar"]).collect()
    within = [abs(r["students_approx"] - r["exact"]) <= 0.05 * r["exact"] for r in rows]
    assert sum(within) >= 0.95 * len(rows)


def test_duration_quartiles_rank_error(spark, sf001):
    apps = applications.collapse_events(load_events(spark, table_path(sf001, "status_events")))
    q = {r["instellingserkenningscode"]: r for r in estimates.duration_quantiles(apps).collect()}
    values = {}
    for r in apps.where(F.col("application_duration_days").isNotNull()).select(
            "instellingserkenningscode", "application_duration_days").collect():
        values.setdefault(r[0], []).append(r[1])
    for inst, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[inst]["n"] == n
        for p, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = q[inst][name]
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (inst, name)


def test_forecast_beats_overall_rate_on_held_out_year(spark, sf001):
    events = with_school_year(load_events(spark, table_path(sf001, "status_events")))
    apps = applications.collapse_events(events)
    years = (applications.application_school_year(events)
             .withColumnsRenamed({c: f"_y_{c}" for c in applications.APP_KEYS}))
    apps = apps.join(years, [apps[c].eqNullSafe(years[f"_y_{c}"]) for c in applications.APP_KEYS],
                     "left").drop(*[f"_y_{c}" for c in applications.APP_KEYS])
    year = F.col("schooljaar_afgeleid")
    train = apps.where(year.isin(2022, 2023))
    test = apps.where(year == 2024)
    model = estimates.enrolment_model(train)
    scored = estimates.score_applications(test, model)
    brier = estimates.brier_score(scored).collect()[0]["brier"]
    base_rate = train.where(F.col("is_enrolled").isNotNull()).agg(
        F.avg(F.col("is_enrolled").cast("double"))).collect()[0][0]
    baseline = estimates.brier_score(test.withColumn("p_enrolled", F.lit(base_rate))) \
        .collect()[0]["brier"]
    assert brier < baseline
    forecast = estimates.intake_forecast(apps, 2024).agg(
        F.sum("expected_enrolments"), F.sum("applications")).collect()[0]
    assert 0 < forecast[0] < forecast[1]


def test_reference_point_and_centroid(spark):
    square = [[[{"x": 155000.0, "y": 463000.0}, {"x": 155100.0, "y": 463000.0},
                {"x": 155100.0, "y": 463100.0}, {"x": 155000.0, "y": 463100.0},
                {"x": 155000.0, "y": 463000.0}],
               [{"x": 155000.0, "y": 463000.0}, {"x": 155050.0, "y": 463000.0},
                {"x": 155050.0, "y": 463050.0}, {"x": 155000.0, "y": 463050.0},
                {"x": 155000.0, "y": 463000.0}]]]
    areas = spark.createDataFrame(
        [(1, 10, square), (2, 5, None)],
        "postcode int, aantal_inwoners int, "
        "geometry array<array<array<struct<x:double,y:double>>>>")
    wgs = {r["postcode"]: r for r in geography.reproject_areas(areas).collect()}
    v = wgs[1]["geometry_wgs84"][0][0][0]
    assert v["lon"] == pytest.approx(5.38720621, abs=1e-9)
    assert v["lat"] == pytest.approx(52.15517440, abs=1e-9)
    assert wgs[2]["geometry_wgs84"] is None
    c = geography.area_centroids(areas).collect()
    assert len(c) == 1
    # Square of 100 m minus its lower-left quarter: centroid by brute force.
    cx = (100 * 100 * 50 - 50 * 50 * 25) / (100 * 100 - 50 * 50) + 155000
    cy = (100 * 100 * 50 - 50 * 50 * 25) / (100 * 100 - 50 * 50) + 463000
    assert math.isclose(c[0]["cx"], cx, rel_tol=1e-9) and math.isclose(c[0]["cy"], cy, rel_tol=1e-9)


def test_centroids_on_area_table(spark, sf0001):
    import numpy as np

    areas = spark.read.parquet(table_path(sf0001, "areas")).where(F.col("geometry").isNotNull())
    sample = {r["postcode"]: r["geometry"] for r in areas.orderBy("postcode").limit(50).collect()}
    got = {r["postcode"]: r for r in geography.area_centroids(areas).collect()}
    for pc, geom in sample.items():
        a = mx = my = 0.0
        for polygon in geom:
            for j, ring in enumerate(polygon):
                x = np.array([v["x"] for v in ring])
                y = np.array([v["y"] for v in ring])
                cross = x[:-1] * y[1:] - x[1:] * y[:-1]
                s = (-1 if j else 1) * np.sign(cross.sum())
                a += s * cross.sum()
                mx += s * ((x[:-1] + x[1:]) * cross).sum()
                my += s * ((y[:-1] + y[1:]) * cross).sum()
        assert math.isclose(got[pc]["cx"], mx / (3 * a), rel_tol=1e-9)
        assert math.isclose(got[pc]["cy"], my / (3 * a), rel_tol=1e-9)


def test_demo_extract_round_trip(spark, sf001, tmp_path):
    from intakeflow.plans.reports import demo_extract

    events = load_events(spark, table_path(sf001, "status_events"))
    back = demo_extract(spark, events, str(tmp_path / "demo"))
    sampled = masking.sample_students(events)
    assert back.count() == sampled.count()
    assert sorted(r[0] for r in back.select("event_seq").collect()) == \
        sorted(r[0] for r in sampled.select("event_seq").collect())


def test_delimited_reader_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_delimited(spark, str(tmp_path / "absent.csv"))
    header_only = tmp_path / "header.csv"
    header_only.write_text("a;b\n")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        df = read_delimited(spark, str(header_only))
    assert df.count() == 0 and any("no rows" in str(w.message) for w in caught)
    data = tmp_path / "eu.csv"
    # Invented numbers in the European format: decimal comma, grouping dot.
    data.write_text("n;t\n1.234,5; x \nNA;NULL\n")
    schema = T.StructType([T.StructField("n", T.DoubleType()), T.StructField("t", T.StringType())])
    rows = read_delimited(spark, str(data), schema=schema).collect()
    assert rows[0]["n"] == 1234.5 and rows[0]["t"] == "x"
    assert rows[1]["n"] is None and rows[1]["t"] is None


def test_six_rows_sample_is_empty_but_typed(spark):
    out = masking.sample_students(six_rows(spark), years=(2024,), step=100)
    assert out.count() == 0 and "bsnhash" in out.columns


def test_with_context_equals_separate_operators_on_dirty_rows(spark, odd_dir):
    from intakeflow.operators import context

    events = load_events(spark, table_path(odd_dir, "status_events"))
    assert events.where(F.col("bsnhash").isNull()).count() > 0
    cols = ["prev_status", "is_status_upgrade", "days_since_first_application",
            "applications_so_far", "student_other_applications_exist",
            "student_max_status_numeric", "student_is_max_status"]
    whole = context.with_context(events).select("event_seq", "group_id", *cols)
    parts = (context.status_progression(events)
             .join(context.student_sequence(events).select(
                 "event_seq", "applications_so_far", "student_other_applications_exist"),
                 "event_seq")
             .join(context.student_best_status(events).select(
                 "event_seq", "student_max_status_numeric", "student_is_max_status"),
                 "event_seq")
             .select("event_seq", *cols))
    assert whole.count() == events.count()
    assert sorted(whole.drop("group_id").collect()) == sorted(parts.collect())
    ids = whole.select("group_id").distinct().count()
    assert ids == events.select(*applications.APP_KEYS).distinct().count()


def test_per_institution_stock_equals_single_institution_run(spark, sf001):
    from intakeflow.operators import flow

    events = with_school_year(load_events(spark, table_path(sf001, "status_events")))
    f = flow.flow_events(events, 2024)
    by = ["instellingserkenningscode"]
    all_at_once = flow.weekly_status_stock(flow.weekly_status_entries(f),
                                           flow.status_transitions(f, by=by), by=by)
    code = (f.groupBy(*by).count().orderBy(F.desc("count")).first()[0])
    one = f.where(F.col("instellingserkenningscode") == code)
    alone = flow.weekly_status_stock(flow.weekly_status_entries(one), flow.status_transitions(one))
    got = sorted(all_at_once.where(F.col("instellingserkenningscode") == code)
                 .drop("instellingserkenningscode").collect())
    assert got == sorted(alone.collect())


def test_metrics_long_round_trip(spark):
    from intakeflow.operators import funnel

    wide = spark.createDataFrame([(2023, 10, 0.5), (2024, 20, 0.25)],
                                 "schooljaar int, events bigint, share double")
    long = funnel.metrics_long(wide, ["schooljaar"])
    assert sorted(long.collect()) == sorted([
        (2023, "events", 10.0), (2023, "share", 0.5), (2024, "events", 20.0),
        (2024, "share", 0.25)])


def test_csv_events_numbered_in_file_order(spark, tmp_path):
    from intakeflow.schema import EVENT_PAYLOAD_COLUMNS

    folder = tmp_path / "delivery"
    folder.mkdir()
    header = ",".join(EVENT_PAYLOAD_COLUMNS)
    # Invented rows: student ids and dates are made up for the test.
    for f, students in [("a.csv", ["s3", "s1", "s2"]), ("b.csv", ["s9", "s0"])]:
        body = "\n".join(
            ",".join([s, "K1", "2024", "25000", "X1", "P1", "L1", "SUBMITTED", "STUDENT",
                      "2024-01-08 10:00:00", "2024-01-08 11:00:00", "2024-08-01", "1234",
                      "BOL", "16-17", "0", "NA", "NA", "NA"]) for s in students)
        (folder / f).write_text(header + "\n" + body + "\n")
    events = load_events(spark, str(folder), fmt="csv")
    got = [(r["event_seq"], r["bsnhash"]) for r in events.orderBy("event_seq").collect()]
    assert got == [(1, "s3"), (2, "s1"), (3, "s2"), (4, "s9"), (5, "s0")]
    row = events.where(F.col("bsnhash") == "s3").collect()[0]
    assert row["schooljaar"] == 2024 and row["startmoment"].isoformat() == "2024-08-01"
    assert row["createdby"] is None and row["postcodecijfers"] == "1234"


def test_report_tables_written_per_institution(spark, sf001, tmp_path):
    from intakeflow.plans import reports
    from intakeflow.sources.tables import load_areas

    events = load_events(spark, table_path(sf001, "status_events"))
    tables = reports.institution_report_tables(events, load_areas(spark, table_path(sf001, "areas")))
    out = str(tmp_path / "report")
    reports.write_report_tables({"totals": tables["totals"], "status_flow": tables["status_flow"]},
                                out)
    folders = os.listdir(os.path.join(out, "totals"))
    assert any(f.startswith("instellingserkenningscode=") for f in folders)
    back = spark.read.parquet(os.path.join(out, "totals"))
    assert back.count() == tables["totals"].count()


def test_strict_key_check_raises_before_joins(spark, sf001, tmp_path):
    from intakeflow.plans.prepare import prepare
    from intakeflow.sources.tables import DuplicateKeyError

    with pytest.raises(DuplicateKeyError):
        prepare(spark, sf001, str(tmp_path / "out"), strict_keys=True)
    assert not os.path.exists(str(tmp_path / "out" / "enriched"))
