"""Streams: restart without double counting, late rows update results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from intakeflow.operators.process import case_key, close_cases, process_log
from intakeflow.plans import queries
from intakeflow.sources.tables import load_events, table_path
from intakeflow.streaming.case_closures import case_states_stream, closed_by_cutoff
from intakeflow.streaming.status_stream import (open_applications_stream,
                                                open_applications_summary, read_event_stream,
                                                read_latest, status_counts_stream)

KEYS = ["instellingserkenningscode", "schooljaar", "status"]


def test_restart_resumes_without_double_counting(spark, sf0001, tmp_path):
    events = load_events(spark, table_path(sf0001, "status_events"))
    src = str(tmp_path / "incoming")
    first = events.where(F.col("event_seq") % 2 == 0)
    second = events.where(F.col("event_seq") % 2 == 1)
    first.coalesce(1).write.parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = read_event_stream(spark, src)
    status_counts_stream(stream, out, ckpt).awaitTermination()
    # A rerun with nothing new adds nothing.
    status_counts_stream(read_event_stream(spark, src), out, ckpt).awaitTermination()
    second.coalesce(1).write.mode("append").parquet(src)
    status_counts_stream(read_event_stream(spark, src), out, ckpt).awaitTermination()
    got = {tuple(r[k] for k in KEYS): r["events"]
           for r in read_latest(spark, out, KEYS, ["events"]).collect()}
    want = {tuple(r[k] for k in KEYS): r["count"] for r in events.groupBy(*KEYS).count().collect()}
    assert got == want


def test_late_rows_update_open_applications(spark, tmp_path):
    from tests.builders import events, ts

    base = dict(bsnhash="a", schooljaar=2024, opleidingcode="1", instellingserkenningscode="X")
    early = events(spark, [dict(base, event_seq=1, status="SUBMITTED",
                                begindatum=ts("2024-01-01T10:00:00"))])
    late = events(spark, [dict(base, event_seq=2, status="ENROLLED",
                               begindatum=ts("2024-02-01T10:00:00"))])
    src = str(tmp_path / "incoming")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    early.coalesce(1).write.parquet(src)
    open_applications_stream(read_event_stream(spark, src), out, ckpt).awaitTermination()
    keys = ["bsnhash", "schooljaar", "opleidingcode", "instellingserkenningscode"]
    r = open_applications_summary(read_latest(spark, out, keys, ["latest_status"])).collect()[0]
    assert (r["applications"], r["open_applications"]) == (1, 1)
    late.coalesce(1).write.mode("append").parquet(src)
    open_applications_stream(read_event_stream(spark, src), out, ckpt).awaitTermination()
    r = open_applications_summary(read_latest(spark, out, keys, ["latest_status"])).collect()[0]
    assert (r["applications"], r["open_applications"]) == (1, 0)


def test_replayed_batch_adds_an_attempt_and_keeps_results(spark, tmp_path):
    from intakeflow.streaming.status_stream import _batch_writer

    out = str(tmp_path / "out")
    write = _batch_writer(out)
    batch = spark.createDataFrame([("X", 2024, "ENROLLED", 3), ("Y", 2024, "OFFERED", 1)],
                                  KEYS + ["events"])
    write(batch, 0)
    later = spark.createDataFrame([("X", 2024, "ENROLLED", 5)], KEYS + ["events"])
    write(later, 1)
    # The same batch written again, as after a failure before its commit.
    write(later, 1)
    got = sorted(tuple(r) for r in read_latest(spark, out, KEYS, ["events"]).collect())
    assert got == [("X", 2024, "ENROLLED", 5), ("Y", 2024, "OFFERED", 1)]


@pytest.mark.parametrize("parts", [0, 1, 3])
def test_stream_queries_read_a_folder_of_parts(spark, odd_dir, tmp_path, parts):
    """The log may be one file or a folder of any number of them."""
    events = load_events(spark, table_path(odd_dir, "status_events"))
    folder = tmp_path / "status_events.parquet"
    if parts:
        events.repartition(parts).write.parquet(str(folder))
    else:
        folder.mkdir()
    counted = queries.stream_status_counts(spark, str(tmp_path))
    assert counted.columns == [*KEYS, "events"]
    assert (counted.agg(F.sum("events")).first()[0] or 0) == (events.count() if parts else 0)
    assert bool(queries.stream_open_applications(spark, str(tmp_path)).count()) == bool(parts)


def closures(table):
    return sorted(tuple(r) for r in table.collect())


def test_case_closures_equal_those_of_the_whole_log(spark, odd_dir, tmp_path):
    """In any order of arrival, with a restart between deliveries."""
    events = load_events(spark, table_path(odd_dir, "status_events"))
    now = events.agg(F.max("begindatum")).first()[0]
    log = process_log(case_key(events))
    wanted = close_cases(log).added.where((F.col("closure_reason") == "cutoff") & (F.col("begindatum") <= F.lit(now)))
    source, out, checkpoint = (str(tmp_path / name) for name in ("incoming", "out", "checkpoint"))
    values = ["begindatum", "event_seq", "status", "case_year"]
    for part in (2, 0, 1):
        events.where(F.crc32(F.col("event_seq").cast("string").cast("binary")) % 3 == part).coalesce(2).write.mode(
            "append").parquet(source)
        stream = read_event_stream(spark, source, max_files_per_trigger=1)
        case_states_stream(stream, out, checkpoint).awaitTermination()
    found = closures(closed_by_cutoff(read_latest(spark, out, ["case_id"], values)))
    assert [(r[0], r[3]) for r in found] == closures(wanted.select("case_id", "begindatum"))
    assert found


def test_late_row_withdraws_a_closure(spark, tmp_path):
    from tests.builders import events, ts

    def arrive(seq, student, day, status):
        row = dict(event_seq=seq, bsnhash=student, schooljaar=2024, opleidingcode="1", status=status,
                   instellingserkenningscode="X", begindatum=ts(day), createdat=ts("2024-01-01"))
        events(spark, [row]).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        case_states_stream(read_event_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"),
                           str(tmp_path / "checkpoint")).awaitTermination()
        states = read_latest(spark, str(tmp_path / "out"), ["case_id"],
                             ["begindatum", "event_seq", "status", "case_year"])
        return [r["last_status"] for r in closed_by_cutoff(states).collect()]

    assert arrive(1, "a", "2024-02-01", "SUBMITTED") == []
    assert arrive(2, "b", "2024-10-01", "ENROLLED") == ["SUBMITTED"]
    assert arrive(3, "a", "2024-03-01", "OFFERED") == ["OFFERED"]
    assert arrive(4, "a", "2024-04-01", "WITHDRAWN") == []
