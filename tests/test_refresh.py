"""The modelling table after a delivery equals a full rebuild."""

from __future__ import annotations

import os

import pytest

from intakeflow.operators.context import student_context
from intakeflow.operators.enrich import enriched_events
from intakeflow.plans.refresh import create_table, read_table, refresh_table
from intakeflow.schema import EVENT_COLUMNS, INSTITUTION_SCHEMA, PROGRAMME_SCHEMA
from tests.builders import events, ts

COMPARED = ["bsnhash", "schooljaar", "begindatum", "status", "prev_status", "is_status_upgrade",
            "days_since_first_application", "applications_so_far", "student_other_applications_exist",
            "student_max_status_numeric", "student_is_max_status", "Opleidingsnaam", "schooljaar_afgeleid"]


def event(seq, student, year, day, status, programme="1"):
    return dict(event_seq=seq, bsnhash=student, schooljaar=year, opleidingcode=programme,
                instellingserkenningscode="X", begindatum=ts(f"2024-{day}T10:00:00"), createdat=ts("2024-01-01"),
                status=status)


@pytest.fixture()
def lookups(spark):
    return (spark.createDataFrame([(1, "Koken"), (2, "Bakken")], PROGRAMME_SCHEMA),
            spark.createDataFrame([("X", "School X")], INSTITUTION_SCHEMA))


def files_of(path, part):
    found = []
    for folder, _, names in os.walk(os.path.join(path, "rows")):
        found += [os.path.join(folder, n) for n in names if folder.endswith(part) and n.endswith(".parquet")]
    return sorted(found)


def rows_of(table, columns=COMPARED):
    return sorted((tuple(r) for r in table.select(*columns).collect()), key=str)


def test_refreshing_equals_a_full_rebuild(spark, lookups, tmp_path):
    stored = [event(1, "a", 2024, "01-02", "SUBMITTED"), event(2, "a", 2024, "01-05", "OFFERED"),
              event(3, "b", 2024, "01-03", "SUBMITTED"), event(4, "a", 0, "01-03", "SUBMITTED"),
              event(5, None, None, "01-03", "SUBMITTED"), event(6, "b", 2023, "01-03", "ENROLLED"),
              event(6, "b", 2023, "01-03", "ENROLLED")]
    new = [event(None, "a", 2024, "01-03", "RECEIVED", "2"), event(None, "c", 2025, "02-01", "SUBMITTED"),
           event(None, None, None, "01-04", "REJECTED"), event(None, "b", 2024, "01-03", "SUBMITTED")]
    path = str(tmp_path / "table")
    create_table(events(spark, stored), *lookups, path, buckets=1)
    assert not read_table(spark, path).where("refreshed").count()
    untouched = files_of(path, "table_part=y2023-b0") + files_of(path, "table_part=y0-b0")

    delivered = events(spark, new).selectExpr("*", "'f.csv' as file_name", "cast(day(begindatum) as int) as line_no")
    refresh_table(delivered, *lookups, path, buckets=1)
    once = read_table(spark, path)
    # The event of student b was stored before.
    merged = events(spark, stored + [{**row, "event_seq": 10 + i} for i, row in enumerate(new[:3])])
    rebuilt = student_context(enriched_events(merged.select(*EVENT_COLUMNS), *lookups))
    assert rows_of(once) == rows_of(rebuilt)
    refreshed = {(r["bsnhash"], r["schooljaar"]) for r in once.where("refreshed").collect()}
    assert refreshed == {("a", 2024), ("c", 2025), (None, None)}
    assert {r["event_seq"] for r in once.where("file_name is not null").collect()} == {None}
    assert len(untouched) == 2
    assert files_of(path, "table_part=y2023-b0") + files_of(path, "table_part=y0-b0") == untouched

    # A run that stopped before it finished its list of parts changes nothing.
    (tmp_path / "table" / "parts" / "v999999-stopped").mkdir()
    assert rows_of(read_table(spark, path)) == rows_of(rebuilt)
    refresh_table(delivered, *lookups, path, buckets=1)
    again = read_table(spark, path)
    assert rows_of(again, [*COMPARED, "event_seq", "file_name"]) == rows_of(once, [*COMPARED, "event_seq", "file_name"])
    assert not again.where("refreshed").count()
