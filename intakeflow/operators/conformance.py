"""How far process cases depart from their institution's usual process."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.process import process_edges

START, END = "Start", "End"
# Positions reached so far: the cost at each activity last kept.
Costs = tuple[tuple[str, int], ...]


def steps_between(edges: list[tuple[str, str]]) -> dict[str, dict[str, int]]:
    """For each activity, the fewest edges to every one that can be reached."""
    following: dict[str, list[str]] = {}
    for source, target in edges:
        following.setdefault(source, []).append(target)
    found = {}
    for source in following:
        steps, reached = {}, [source]
        while reached:
            ahead = [target for last in reached for target in following.get(last, [])]
            reached = [target for target in dict.fromkeys(ahead) if target not in steps]
            steps.update(dict.fromkeys(reached, max(steps.values(), default=0) + 1))
        found[source] = steps
    return found


class UsualProcess:
    """The usual steps of one institution, and the cases aligned with them.

    A case is followed event by event.  For each activity that may be the last
    one kept, only the fewest deviations so far matter, so a case of any length
    needs a few numbers.  Cases mostly take the same few courses: what an event
    does to those numbers is remembered.
    """

    def __init__(self, edges: list[tuple[str, str]]):
        self.steps = steps_between(edges)
        self.leads_to_end = END in self.steps.get(START, {})
        self.known: dict[tuple[Costs, str], Costs] = {}

    def cheapest(self, costs: Costs, activity: str) -> int | None:
        """Fewest deviations when ``activity`` is the next one kept: activities
        that the process has in between are inserted."""
        return min((cost + self.steps[last][activity] - 1 for last, cost in costs
                    if activity in self.steps.get(last, {})), default=None)

    def after(self, costs: Costs, activity: str) -> Costs:
        """The costs after one more event, which is either removed or kept."""
        key = costs, activity
        if key not in self.known:
            new = {last: cost + 1 for last, cost in costs}
            kept = self.cheapest(costs, activity)
            if kept is not None:
                new[activity] = min(kept, new.get(activity, kept))
            self.known[key] = tuple(sorted(new.items()))
        return self.known[key]


def process_conformance(log: DataFrame, threshold: float = 0.05) -> DataFrame:
    """The fewest activities to remove from or insert into each case so that it
    follows the usual process of its resource.

    The usual process has the steps from one activity to the next, from Start to
    End, that at least ``threshold`` of the resource's cases take.  Returns
    ``resource``, ``case_id``, ``events`` and ``deviations``: 0 for a usual course,
    null where no usual steps lead from Start to End.

    ``log`` is a process log (:func:`~intakeflow.operators.process.process_log`).
    The driver sees the usual steps only: at most ``1 / threshold`` times a case's
    average number of steps for each resource.
    """
    usual: dict[str | None, list[tuple[str, str]]] = {}
    for row in process_edges(log).where(F.col("case_fraction") >= threshold).collect():
        usual.setdefault(row["resource"], []).append((row["from_activity"], row["to_activity"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processes = {resource: UsualProcess(edges) for resource, edges in usual.items()}
        nothing = UsualProcess([])
        case, events, base, costs, done = None, 0, 0, (), []

        def finish() -> None:
            if case is not None:
                process = processes.get(case[0], nothing)
                deviations = base + process.cheapest(costs, END) if process.leads_to_end else None
                done.append((*case, events, deviations))

        for batch in batches:
            for resource, case_id, activity in zip(*(column.to_pylist() for column in batch.columns)):
                if case != (resource, case_id):
                    finish()
                    case, events, base, costs = (resource, case_id), 0, 0, ((START, 0),)
                events += 1
                costs = processes.get(resource, nothing).after(costs, activity)
                # Kept small, so that long cases meet known costs again.
                least = min(cost for _, cost in costs)
                if least:
                    base, costs = base + least, tuple((last, cost - least) for last, cost in costs)
            yield _rows(done)
            done.clear()
        finish()
        yield _rows(done)

    ordered = log.repartition("resource", "case_id").sortWithinPartitions(
        "resource", "case_id", "start", "is_added", F.col("event_seq").asc_nulls_last())
    return ordered.select("resource", "case_id", "activity").mapInArrow(
        run, "resource string, case_id string, events long, deviations int")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                      ["resource", "case_id", "events", "deviations"])
