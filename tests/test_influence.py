"""Influence of institutions against the exact solution and a small log."""

from __future__ import annotations

import numpy as np
import pytest

from intakeflow.operators.influence import institution_influence, stationary_shares
from tests.builders import events, ts


def solved(weights: np.ndarray, follow: float) -> np.ndarray:
    """The stationary distribution from the whole transition matrix."""
    size = len(weights)
    step = np.full((size, size), 1 / size)
    for node, row in enumerate(weights):
        if row.sum():
            step[node] = follow * row / row.sum() + (1 - follow) / size
    equations = np.vstack([step.T - np.eye(size), np.ones(size)])
    return np.linalg.lstsq(equations, np.r_[np.zeros(size), 1.0], rcond=None)[0]


def test_shares_equal_the_exact_solution():
    rng = np.random.default_rng(5)
    for size in (1, 2, 5, 12):
        for follow in (0.0, 0.5, 0.85):
            weights = rng.integers(0, 9, (size, size)) * (rng.random((size, size)) < 0.4)
            np.fill_diagonal(weights, 0)
            source, target = np.nonzero(weights)
            found = stationary_shares(source, target, weights[source, target].astype(float), size, follow)
            assert found == pytest.approx(solved(weights, follow), abs=1e-9)


def moved(spark, students):
    """Each student applies at the first institution and enrols at the last."""
    rows = []
    for n, (applied, enrolled) in enumerate(students):
        for code, status in ((applied, "SUBMITTED"), (enrolled, "ENROLLED")):
            rows.append(dict(event_seq=len(rows), bsnhash=f"s{n}", schooljaar=2024, opleidingcode="1",
                             instellingserkenningscode=code, status=status, begindatum=ts("2024-02-01T10:00:00")))
    return events(spark, rows)


def test_students_of_strong_institutions_count_for_more(spark):
    # B and D win two students each, B from A, which wins five itself.
    log = moved(spark, [("C", "A")] * 5 + [("A", "B")] * 2 + [("E", "D")] * 2 + [("F", "F")] + [(None, "F")])
    found = {row["institution"]: row for row in institution_influence(log).collect()}
    assert set(found) == set("ABCDEF")
    assert {k: (row["won"], row["lost"]) for k, row in found.items()} == {
        "A": (5, 2), "B": (2, 0), "C": (0, 5), "D": (2, 0), "E": (0, 2), "F": (0, 0)}
    assert found["B"]["influence"] > found["D"]["influence"] > found["C"]["influence"]
    assert sum(row["influence"] for row in found.values()) == pytest.approx(6)


def test_an_empty_log_has_no_ranking(spark):
    assert institution_influence(events(spark, [])).count() == 0


def test_every_lost_student_is_won(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/status_events.parquet")
    seasons = institution_influence(log).groupBy("schooljaar_afgeleid").sum("won", "lost").collect()
    assert all(row["sum(won)"] == row["sum(lost)"] for row in seasons)
    assert sum(row["sum(won)"] for row in seasons) > 0
