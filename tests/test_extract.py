"""Extract ingestion against a plain-Python parser, and the merge."""

from __future__ import annotations

import datetime as dt
import os
import re
import warnings

import pytest
from pyspark.sql import functions as F

from intakeflow.sources.extract import ingest_extract, merge_extract, read_extract_lines
from intakeflow.sources.tables import load_events, table_path
from tests.builders import events

INT_COLS = {"schooljaar", "version"}
TS_COLS = {"begindatum", "createdat"}
DATE_COLS = {"startmoment"}


def split_line(line: str):
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        t = f.strip()
        if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
            t = t[1:-1].replace('""', '"').strip()
        out.append(None if t in ("", "NA", "NULL") else t)
    return out


def parse_value(name, raw):
    if raw is None:
        return True, None
    if name in INT_COLS:
        return (True, int(raw)) if re.fullmatch(r"[+-]?[0-9]+", raw) else (False, None)
    if name in TS_COLS:
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d"):
            try:
                if fmt == "%Y-%m-%d" and not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", raw):
                    continue
                return True, dt.datetime.strptime(raw, fmt)
            except ValueError:
                pass
        return False, None
    if name in DATE_COLS:
        for fmt, rx in (("%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                        ("%d-%m-%Y", r"[0-9]{2}-[0-9]{2}-[0-9]{4}")):
            if re.fullmatch(rx, raw):
                try:
                    return True, dt.datetime.strptime(raw, fmt).date()
                except ValueError:
                    pass
        return False, None
    return True, raw


def brute_force(rows):
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    good, bad = {}, set()
    for fname, lines in by_file.items():
        header_line = lines.get(1)
        if header_line is None:
            continue
        header = [h.strip() for h in header_line.split(",")]
        for no, line in lines.items():
            if no == 1 or line.strip() == "" or line.strip() == header_line.strip():
                continue
            fields = split_line(line)
            if len(fields) != len(header):
                bad.add((fname, no))
                continue
            rec, ok = {}, True
            for name, raw in zip(header, fields):
                fine, value = parse_value(name, raw)
                ok = ok and fine
                rec[name] = value
            if ok:
                good[(fname, no)] = rec
            else:
                bad.add((fname, no))
    return good, bad


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ingest_matches_plain_parser(spark, which):
    d = os.path.join(os.environ["TEST_DATA_DIR"], which)
    compare_with_plain_parser(spark.read.parquet(table_path(d, "extract_lines")))


def test_ingest_of_odd_lines_matches_plain_parser(spark):
    # Made-up extract lines: white space around fields (blanks, tabs, a
    # carriage return), null words, a quoted comma, blank fields, an
    # impossible date, a short line, a bad number, a blank line and a
    # repeated header.  The header names a subset of the fields, in its own
    # order.
    header = "bsnhash,status,schooljaar,begindatum,createdat,startmoment,version"
    body = [
        "s1 , ENROLLED ,\t2024,2024-03-01 10:00:00 , 2024-02-01,01-08-2024,3\r",
        "s2,SUBMITTED,NA,,NULL,2024-08-01,",
        's3,"OFF,ERED",2024,2024-03-01T10:00:00Z,2024-03-01,2024-08-01,1',
        's4," quoted ",2024,2024-03-01,"2024-03-01 08:00:00",2024-08-01," 2 "',
        "s5,ENROLLED,2024,2024-02-30 10:00:00,,,",
        "s6,ENROLLED,2024",
        "   ",
        header,
        "s7,  ,  ,2024-03-01,2024-03-01 00:00:00,2024-08-01, 7 ",
        "s8,ENROLLED,20x4,,,,",
        "s9,ENROLLED,2024,,,31-02-2024,",
    ]
    rows = [("odd.csv", 1, header)] + [("odd.csv", i + 2, line) for i, line in enumerate(body)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    good, bad = compare_with_plain_parser(lines)
    assert len(good) == 5 and len(bad) == 4


def compare_with_plain_parser(lines):
    result = ingest_extract(lines)
    good, bad = brute_force(lines.collect())
    got = {(r["file_name"], r["line_no"]): r for r in result.events.collect()}
    assert set(got) == set(good)
    for key, rec in good.items():
        row = got[key]
        for name in ("bsnhash", "schooljaar", "opleidingcode", "status", "begindatum",
                     "createdat", "startmoment", "postcodecijfers", "version"):
            assert row[name] == rec.get(name), (key, name)
    quarantined = {(r["file_name"], r["line_no"]) for r in result.quarantine.collect()}
    assert quarantined == bad
    counts = {r["file_name"]: (r["good_lines"], r["bad_lines"]) for r in result.file_counts.collect()}
    assert sum(g for g, _ in counts.values()) == len(good)
    assert sum(b for _, b in counts.values()) == len(bad)
    return good, bad


def test_missing_and_empty_extract(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_extract_lines(spark, str(tmp_path / "absent"))
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], "file_name string, line_no int, line string").write.parquet(empty)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        assert read_extract_lines(spark, empty).count() == 0
    assert any("no lines" in str(w.message) for w in caught)


def test_columns_are_looked_up_once_for_a_file(spark):
    # Searching the header for every column of every line took most of the parsing time.
    lines = spark.createDataFrame([("f.csv", 1, "begindatum,bsnhash"), ("f.csv", 2, "2024-01-02,a")],
                                  "file_name string, line_no int, line string")
    found = ingest_extract(lines).events
    per_line = [step for step in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate" in step]
    assert per_line and not any("array_position" in step for step in per_line)
    assert [tuple(r) for r in found.select("bsnhash", "begindatum", "status").collect()] == [
        ("a", dt.datetime(2024, 1, 2), None)]


def test_merge_does_not_deal_the_log_out_by_year(spark):
    # A school year's events would all go to one task.
    stored = events(spark, [dict(event_seq=i, bsnhash=f"s{i}", schooljaar=2024) for i in range(3)])
    delivered = stored.selectExpr("*", "'f.csv' as file_name", "cast(event_seq as int) + 2 as line_no")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _, added = merge_extract(stored, delivered)
        plan = added._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not re.search(r"hashpartitioning\(coalesce\(schooljaar", plan)
    assert added.count() == 0


def test_merge_reads_the_largest_number_once_and_only_the_delivered_years(spark, tmp_path):
    rows = [dict(event_seq=i, bsnhash=f"s{i}", schooljaar=year) for i, year in enumerate([2023, 2024, 2024, None, 0])]
    events(spark, rows).write.parquet(str(tmp_path / "log"))
    stored = spark.read.parquet(str(tmp_path / "log"))
    new = [dict(bsnhash="s1", schooljaar=2024), dict(bsnhash="s3", schooljaar=None), dict(bsnhash="s0", schooljaar=2024)]
    delivered = events(spark, new).selectExpr("*", "'f.csv' as file_name", "cast(substr(bsnhash, 2) as int) + 2 as line_no")
    _, added = merge_extract(stored, delivered)
    assert added._jdf.queryExecution().optimizedPlan().toString().count("max(event_seq") == 1
    filters = re.findall(r"PushedFilters: \[(.*)\]", added._jdf.queryExecution().executedPlan().toString())
    assert any("schooljaar,2024" in found and "IsNull(schooljaar)" in found for found in filters)
    assert [(r["bsnhash"], r["event_seq"]) for r in added.collect()] == [("s0", 5)]


def test_merge_compares_any_number_of_years(spark):
    # Made-up years, more than a filter names.
    stored = events(spark, [dict(event_seq=i, bsnhash="a", schooljaar=i or None) for i in range(60)])
    delivered = (events(spark, [dict(bsnhash="a", schooljaar=i or None) for i in range(61)])
                 .selectExpr("*", "'f.csv' as file_name", "coalesce(schooljaar, 0) + 2 as line_no"))
    _, added = merge_extract(stored, delivered)
    assert [(r["schooljaar"], r["event_seq"]) for r in added.collect()] == [(60, 60)]


def test_merge_is_idempotent(spark, sf0001):
    stored = load_events(spark, table_path(sf0001, "status_events"))
    extract = ingest_extract(spark.read.parquet(table_path(sf0001, "extract_lines"))).events
    merged, added = merge_extract(stored, extract)
    merged = merged.cache()
    n_stored, n_added = stored.count(), added.count()
    assert merged.count() == n_stored + n_added
    top = stored.agg({"event_seq": "max"}).collect()[0][0]
    seqs = [r["event_seq"] for r in added.select("event_seq").collect()]
    assert sorted(seqs) == list(range(top + 1, top + 1 + n_added))
    again, added_again = merge_extract(merged, extract)
    assert added_again.count() == 0
    assert again.count() == merged.count()
    merged.unpersist()


def test_load_into_log_twice_adds_nothing_the_second_time(spark, sf0001, tmp_path):
    from intakeflow.plans.loading import ingest, load_into_log
    from intakeflow.sources.tables import write_partitioned

    log = str(tmp_path / "log")
    manifest = str(tmp_path / "manifest")
    stored = load_events(spark, table_path(sf0001, "status_events"))
    write_partitioned(stored, log)
    before = {p for p in os.listdir(log) if p.startswith("schooljaar=")}
    lines = spark.read.parquet(table_path(sf0001, "extract_lines"))
    first = load_into_log(spark, lines, log, manifest)
    assert first.added_rows > 0
    assert spark.read.parquet(log).count() == stored.count() + first.added_rows
    second = load_into_log(spark, lines, log, manifest)
    assert second.added_rows == 0
    assert spark.read.parquet(log).count() == stored.count() + first.added_rows
    runs = spark.read.parquet(manifest)
    assert runs.select("loaded_at").distinct().count() == 2
    assert runs.agg({"added_lines": "sum"}).collect()[0][0] == first.added_rows
    after = {p for p in os.listdir(log) if p.startswith("schooljaar=")}
    assert before <= after
    out = str(tmp_path / "ingested")
    ingest(lines, out)
    assert {"events", "quarantine", "file_counts"} <= set(os.listdir(out))
    assert any(p.startswith("schooljaar=") for p in os.listdir(os.path.join(out, "events")))


def test_numbering_in_file_order_matches_a_sort(spark):
    from intakeflow.sources.extract import number_in_file_order

    # Files of very different sizes, gaps in line numbers, and blocks of
    # three lines so that every file spans several blocks.
    rows = [(f, n) for f, lines in [("a.csv", [2, 3, 4, 9, 10, 11, 12, 40]),
                                    ("b.csv", list(range(5, 31, 2))),
                                    ("c.csv", [7])]
            for n in lines]
    df = spark.createDataFrame(rows, "file_name string, line_no int").repartition(5)
    got = number_in_file_order(df, "n", F.lit(100), block_lines=3).collect()
    want = {key: 100 + i + 1 for i, key in enumerate(sorted(rows))}
    assert {(r["file_name"], r["line_no"]): r["n"] for r in got} == want
    assert len(got) == len(rows)
