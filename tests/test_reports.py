"""Reports, exports and reruns: values, keys and steps that must not lose rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from intakeflow.operators import funnel, masking
from intakeflow.plans import queries, reports
from intakeflow.plans.prepare import prepare
from intakeflow.schema import EVENT_SCHEMA, INSTITUTION
from intakeflow.sources import load_events, table_path
from intakeflow.sources.extract import ingest_extract, merge_extract
from intakeflow.sources.tables import read_delimited, write_delimited


def rows(df):
    return sorted(map(str, df.collect()))


def test_text_export_keeps_every_typed_value(spark, sf0001, tmp_path):
    events = load_events(spark, table_path(sf0001, "status_events")).where("event_seq % 9 = 0").withColumn(
        "createdat", F.col("createdat") + F.expr("INTERVAL 0.123457 SECOND"))
    typed = ["event_seq", "schooljaar", "version", "begindatum", "createdat", "startmoment"]
    path = str(tmp_path / "events")
    write_delimited(events, path)
    read = read_delimited(spark, path, sep=",", schema=EVENT_SCHEMA, decimal=".", grouping=None, exact=True)
    assert rows(read.select(typed)) == rows(events.select(typed))


def test_numbers_are_read_strictly(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("x\n1.234,5\n12,5\n7\n12d\n1.2.3\nNaN\n")
    read = read_delimited(spark, str(path), schema=T.StructType([T.StructField("x", T.DoubleType())]))
    assert [r["x"] for r in read.collect()] == [1234.5, 12.5, 7.0, None, None, None]


def test_demo_extract_has_the_dates_of_its_events(spark, sf0001):
    demo = queries.demo_extract(spark, sf0001, step=5)
    events = load_events(spark, table_path(sf0001, "status_events"))
    kept = events.join(demo.select("event_seq"), "event_seq", "left_semi")
    columns = ["event_seq", "bsnhash", "status", "begindatum", "createdat", "startmoment"]
    assert rows(demo.select(columns)) == rows(kept.select(columns))
    assert demo.where("begindatum is not null").count() > 0


def test_report_rows_have_unique_keys(spark, sf0001):
    long = queries.institution_report_tables(spark, sf0001).cache()
    keys = [INSTITUTION, "table_name", "row_key", "metric"]
    assert long.groupBy(*keys).count().where("count > 1").count() == 0
    stats = {(r[INSTITUTION], r["students"]) for r in queries.institution_stats(spark, sf0001).collect()}
    found = long.where("table_name = 'totals' and metric = 'students'").collect()
    assert {(r[INSTITUTION], r["value"]) for r in found} == stats


def test_status_flow_report_holds_all_four_tables(spark, sf0001):
    report = queries.status_flow_report(spark, sf0001)
    for name, single in {"transitions": queries.status_transitions, "stock": queries.weekly_status_stock,
                         "month_start_weeks": queries.month_start_weeks}.items():
        expected = single(spark, sf0001)
        part = report.where(F.col("table_name") == name)
        assert rows(part.select(expected.columns)) == rows(expected)
    entries = report.where("table_name = 'entries'").agg(F.sum("count")).first()[0]
    assert entries == queries.weekly_status_entries(spark, sf0001).count()


def test_preparation_resumes_and_keeps_forced_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "prepared")
    os.makedirs(os.path.join(out, "enriched", "unfinished"))
    first = prepare(spark, sf0001, out)
    assert len(first.written) == 2
    again = prepare(spark, sf0001, out)
    assert (again.written, again.enriched_path, again.context_path) == (
        [], first.enriched_path, first.context_path)
    forced = prepare(spark, sf0001, out, force=True)
    after = prepare(spark, sf0001, out)
    assert (after.written, after.enriched_path, after.context_path) == (
        [], forced.enriched_path, forced.context_path)


def test_events_a_microsecond_apart_are_both_kept(spark, sf0001):
    stored = load_events(spark, table_path(sf0001, "status_events")).where("createdat is not null").limit(1)
    row = stored.first()
    stored = spark.createDataFrame([row], stored.schema)
    later = row.asDict() | {"createdat": row["createdat"] + dt.timedelta(microseconds=1)}
    delivered = spark.createDataFrame([row, tuple(later.values())], stored.schema).withColumns(
        {"file_name": F.lit("f"), "line_no": F.monotonically_increasing_id()})
    merged, added = merge_extract(stored, delivered)
    assert added.count() == 1 and merged.count() == 2
    assert merge_extract(merged, delivered)[1].count() == 0


def test_lines_without_a_header_are_quarantined(spark):
    lines = spark.createDataFrame(
        [("a", 2, "x,y"), ("a", 3, "z"), ("b", 1, "bsnhash,status"), ("c", 1, "bsnhash,status"),
         ("c", 2, "s,ENROLLED")], "file_name string, line_no int, line string")
    result = ingest_extract(lines)
    assert {(r["file_name"], r["line_no"], r["reason"]) for r in result.quarantine.collect()} == {
        ("a", 2, "no_header"), ("a", 3, "no_header")}
    assert rows(result.file_counts.select("file_name", "good_lines", "bad_lines")) == [
        "Row(file_name='a', good_lines=0, bad_lines=2)", "Row(file_name='b', good_lines=0, bad_lines=0)",
        "Row(file_name='c', good_lines=1, bad_lines=0)"]


def test_institutions_are_filtered_exactly(spark):
    events = spark.createDataFrame([("X1AB",), ("x1ab",), (None,), ("X2CD",)], f"{INSTITUTION} string")
    assert funnel.filter_institutions(events).count() == 4
    assert funnel.filter_institutions(events, []).count() == 0
    assert [r[0] for r in funnel.filter_institutions(events, ["X1AB", "X1AB", "?"]).collect()] == ["X1AB"]


def test_long_metrics_equal_their_tables(spark, sf0001):
    long = {(r["group_kind"], r["group_value"], r["metric"]): r["value"]
            for r in queries.metrics_long(spark, sf0001).collect()}
    years, patterns = queries.yearly_metrics(spark, sf0001), queries.conversion_by_pattern(spark, sf0001)
    expected = {(r["year_kind"], None if r["year"] is None else str(r["year"]), m): r[m]
                for r in years.collect() for m in ("events", "students")}
    expected |= {("pattern", r["pattern_type"], m): r[m]
                 for r in patterns.collect() for m in ("total", "enrolled")}
    assert long == expected


def test_process_map_discovery_on_a_worked_example(spark):
    """Two cases at one institution: one goes on to enrolment, one is withdrawn."""
    day = dt.datetime(2023, 1, 2)
    steps = {"a": ["SUBMITTED", "OFFERED", "ENROLLED"], "b": ["SUBMITTED", "WITHDRAWN"]}
    base = dict.fromkeys(EVENT_SCHEMA.fieldNames())
    events = [base | {"event_seq": 10 * i + n, "bsnhash": student, "ketenid": student, "schooljaar": 2023,
                      "opleidingcode": "25000", INSTITUTION: "X1AB", "status": status,
                      "begindatum": day + dt.timedelta(days=n), "createdat": day + dt.timedelta(days=n),
                      "startmoment": dt.date(2023, 8, 1)}
              for i, (student, path) in enumerate(steps.items()) for n, status in enumerate(path)]
    table = spark.createDataFrame([tuple(e.values()) for e in events], EVENT_SCHEMA)
    found = reports.process_map_discovery(table, threshold=0.6)
    edges = {(r["from_activity"], r["to_activity"]): r["case_fraction"] for r in found.edges.collect()}
    assert edges == {("Start", "SUBMITTED"): 1.0, ("SUBMITTED", "OFFERED"): 0.5, ("OFFERED", "ENROLLED"): 0.5,
                     ("ENROLLED", "End"): 0.5, ("SUBMITTED", "WITHDRAWN"): 0.5, ("WITHDRAWN", "End"): 0.5}
    kept = {(r["kind"], r["from_activity"], r["to_activity"]) for r in found.pruned.collect()}
    assert kept == {("edge", "Start", "SUBMITTED"), ("node", "Start", None), ("node", "SUBMITTED", None)}


def test_shuffled_combinations_are_drawn_independently(spark):
    """Students with two combinations each do not share the same pairs."""
    rows_ = [(f"s{i}", f"p{i * 2 + k}") for i in range(300) for k in range(2)]
    out = masking.shuffle_attributes(spark.createDataFrame(rows_, "bsnhash string, pc string"), "bsnhash", ["pc"])
    drawn = {}
    for r in out.collect():
        drawn.setdefault(r["bsnhash"], set()).add(r["pc"])
    assert all(len(pair) == 2 for pair in drawn.values())
    partners = {}
    for pair in map(sorted, drawn.values()):
        partners.setdefault(pair[0], set()).add(pair[1])
        partners.setdefault(pair[1], set()).add(pair[0])
    assert max(map(len, partners.values())) > 2
