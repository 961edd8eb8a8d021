"""Survival by hand, conformance against trying all alignments."""

from __future__ import annotations

import random

import pytest

from intakeflow.operators.conformance import UsualProcess, process_conformance, steps_between
from intakeflow.operators.seasons import enrolment_survival
from tests.builders import events, ts


def test_survival_worked_example(spark):
    # Days until the end: enrolled on 2 and 4, lost on 3, open until day 9 and day 5.
    spec = [("a", "01", "SUBMITTED"), ("a", "03", "ENROLLED"), ("b", "01", "SUBMITTED"), ("b", "05", "ENROLLED"),
            ("b", "06", "WITHDRAWN"), ("c", "02", "SUBMITTED"), ("c", "05", "REJECTED"), ("d", "01", "OFFERED"),
            ("e", "05", "SUBMITTED"), ("e", "10", "OFFERED")]
    rows = [dict(event_seq=i, bsnhash=s, schooljaar=2024, opleidingcode="1", instellingserkenningscode="X",
                 status=status, begindatum=ts(f"2024-01-{day}")) for i, (s, day, status) in enumerate(spec)]
    found = enrolment_survival(events(spark, rows)).orderBy("day").collect()
    assert [tuple(r)[1:5] for r in found] == [(2, 5, 1, 0), (3, 4, 0, 1), (4, 3, 1, 0)]
    chances = [1 / 5, 1 / 5, 1 / 5 + (4 / 5) * (3 / 4) / 3]
    assert [r["chance_enrolled"] for r in found] == pytest.approx(chances)


def fewest_deviations(trace, edges):
    """Try the courses reached by ever more single removals and insertions."""
    names = {name for edge in edges for name in edge} - {"Start", "End"}
    tried, courses = set(), {tuple(trace)}
    for deviations in range(8):
        for course in courses:
            steps = ["Start", *course, "End"]
            if all(step in edges for step in zip(steps, steps[1:])):
                return deviations
        tried |= courses
        courses = ({c[:i] + c[i + 1:] for c in courses for i in range(len(c))}
                   | {c[:i] + (n,) + c[i:] for c in courses for i in range(len(c) + 1) for n in names
                      if len(c) < 5}) - tried
    return None


def test_alignment_equals_trying_all():
    rng = random.Random(2)
    for _ in range(60):
        edges = {(a, b) for a in ("Start", *"xyz") for b in (*"xyz", "End") if rng.random() < 0.35}
        process, trace = UsualProcess(list(edges)), [rng.choice("xyzq") for _ in range(rng.randint(1, 3))]
        costs = (("Start", 0),)
        for activity in trace:
            costs = process.after(costs, activity)
        found = process.cheapest(costs, "End") if process.leads_to_end else None
        assert found == fewest_deviations(trace, edges), (trace, edges)


def test_steps_count_edges():
    assert steps_between([("Start", "a"), ("a", "b"), ("b", "a"), ("b", "End")])["a"] == {"b": 1, "a": 2, "End": 2}


def test_conformance_of_small_log(spark):
    usual = [("SUBMITTED", 1), ("OFFERED", 2), ("ENROLLED", 3)]
    cases = {f"c{i}": usual for i in range(30)} | {"odd": [("SUBMITTED", 1), ("ENROLLED", 2), ("ENROLLED", 2)]}
    rows = [(seq, case, "s", 2024, activity, ts(f"2024-01-0{day}"), "X", 0)
            for case, steps in cases.items() for seq, (activity, day) in enumerate(steps)]
    log = spark.createDataFrame(rows, "event_seq long, case_id string, bsnhash string, case_year int, "
                                      "activity string, start timestamp_ntz, resource string, is_added int")
    found = {r["case_id"]: (r["events"], r["deviations"]) for r in process_conformance(log.repartition(5)).collect()}
    assert found == dict.fromkeys([f"c{i}" for i in range(30)], (3, 0)) | {"odd": (3, 2)}
