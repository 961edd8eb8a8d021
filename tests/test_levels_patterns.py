"""Levels of intake against all cuts, patterns against all subsequences."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from intakeflow.operators.levels import intake_breaks, steady_stretches
from intakeflow.operators.patterns import frequent_patterns, status_courses
from tests.builders import events, ts


def deviance(counts):
    total = sum(counts)
    return -2 * total * math.log(total / len(counts)) if total else 0.0


def test_stretches_equal_trying_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        counts = [rng.choice([0, 1, 2, 9, 20]) for _ in range(rng.randint(1, 8))]
        penalty = rng.choice([1.0, 5.0, 20.0])
        options = []
        for n in range(len(counts)):
            for cuts in itertools.combinations(range(1, len(counts)), n):
                ends = list(zip((0, *cuts), (*cuts, len(counts))))
                options.append(sum(deviance(counts[a:b]) for a, b in ends) + penalty * n)
        found = steady_stretches(np.array(counts, float), penalty)
        assert [a for a, _ in found] == [0] + [b for _, b in found[:-1]] and found[-1][1] == len(counts)
        cost = sum(deviance(counts[a:b]) for a, b in found) + penalty * (len(found) - 1)
        assert cost == pytest.approx(min(options), abs=1e-6)


def test_breaks_of_small_log(spark):
    # Ten weeks with one application each, then five with twelve each.
    weeks = [1] * 10 + [12] * 5
    monday = dt.datetime(2023, 10, 2, 9)
    starts = [monday + dt.timedelta(weeks=week) for week, n in enumerate(weeks) for _ in range(n)]
    rows = [dict(event_seq=2 * i + late, bsnhash=f"s{i}", schooljaar=2024, opleidingcode="1", status="SUBMITTED",
                 instellingserkenningscode="X", createdat=monday, begindatum=at + dt.timedelta(days=30 * late))
            for i, at in enumerate(starts) for late in (0, 1)]
    found = intake_breaks(events(spark, rows)).orderBy("from_week").collect()
    assert [(r["from_week"], r["weeks"], r["applications"]) for r in found] == [
        (dt.date(2023, 10, 2), 10, 10), (dt.date(2023, 12, 11), 5, 60)]
    assert found[0]["change"] is None and found[1]["change"] == pytest.approx(12)
    assert intake_breaks(events(spark, [])).count() == 0


def test_patterns_equal_all_subsequences(spark):
    rng = random.Random(1)
    rows = [([rng.choice("abcd") for _ in range(rng.randint(0, 6))], n := rng.randint(1, 9), rng.randint(0, n))
            for _ in range(40)]
    applications, enrolled = Counter(), Counter()
    for course, n, won in rows:
        for pattern in {p for size in (1, 2, 3) for p in itertools.combinations(course, size)}:
            applications[" > ".join(pattern)] += n
            enrolled[" > ".join(pattern)] += won
    everyone = sum(n for _, n, _ in rows)
    courses = spark.createDataFrame(rows, "course array<string>, applications long, enrolled long")
    found = {r["pattern"]: (r["applications"], r["enrolled"]) for r in frequent_patterns(courses, 10.0, 3).collect()}
    assert found == {p: (n, enrolled[p]) for p, n in applications.items() if n >= 0.1 * everyone}
    assert frequent_patterns(courses.limit(0)).count() == 0


def test_courses_end_before_enrolment(spark):
    spec = [("a", "01", "SUBMITTED"), ("a", "01", "SUBMITTED"), ("a", "02", "OFFERED"), ("a", "03", "ENROLLED"),
            ("a", "04", "WITHDRAWN"), ("b", "01", "SUBMITTED"), ("b", "02", "OFFERED"), ("c", "01", "paused"),
            (None, "01", "OFFERED")]
    rows = [dict(event_seq=i, bsnhash=s, schooljaar=2024, opleidingcode="1", instellingserkenningscode="X",
                 status=status, createdat=ts("2024-01-01"), begindatum=ts(f"2024-01-{day}"))
            for i, (s, day, status) in enumerate(spec)]
    found = {tuple(r["course"]): (r["applications"], r["enrolled"]) for r in status_courses(events(spark, rows)).collect()}
    assert found == {("Submitted", "Offered"): (2, 1), ("Other",): (1, 0)}
