"""Repair conversations whose turns are missing, repeated, cut off or out of order."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.common import materialise

# A repaired conversation: perhaps a system turn, then user and assistant in turn.
ROLES = {"s": "system", "u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
# The last role so far ("" at the start), and where a conversation may end.
STATES, ENDS = ("", "s", "u", "a"), ("", "a")
BLANKS = " \t\n\v\f\r"
COSTLY = 1 << 60


def next_role(last: str) -> str:
    """The role that an inserted or relabelled turn gets after ``last``."""
    return "a" if last == "u" else "u"


def fits(last: str, role: str) -> bool:
    """Whether a turn may keep its role after ``last``."""
    return last + role in LEGAL or (not last and role in ("s", "u"))


def edits(turn: str, last: str) -> Iterator[tuple[str, int, str]]:
    """Letter, cost and resulting last role of each edit of one turn, by letter.

    ``turn`` is its role's initial, in upper case when the text is cut off, or
    ``-`` when it must go.
    """
    yield "D", DELETE, last
    if turn != "-":
        extra, role = TRUNCATED if turn.isupper() else 0, turn.lower()
        if fits(last, role):
            yield "K", extra, role
        yield "R", REROLE + extra, next_role(last)


def least_costs(turns: str) -> list[int]:
    """For each turn, a lower bound of what it and all later ones cost.

    It holds whatever came before, so it is at most ``INSERT`` below the true
    cost from the start.
    """
    after = {last: 0 if last in ENDS else COSTLY for last in STATES}
    bounds = []
    for turn in [*reversed(turns), None]:
        for _ in range(2):  # two insertions lead from any role to any other
            for last in STATES:
                after[last] = min(after[last], INSERT + after[next_role(last)])
        bounds.append(min(after.values()))
        if turn is not None:
            after = {last: min(cost + after[new] for _, cost, new in edits(turn, last)) for last in STATES}
    return bounds


def search(turns: str) -> tuple[int, str]:
    """Cheapest edits of a conversation: their cost, and a letter for each.

    ``K`` keeps a turn, ``R`` changes its role, ``D`` deletes it and ``I``
    inserts an empty one; of equally cheap edits the first in ASCII order wins.

    Depth-first branch and bound.  Branches are tried in ASCII order, so a
    prefix that reaches the same turn and role later, or a repair found later,
    must be cheaper to count.
    """
    bounds = least_costs(turns)[::-1]
    # Turn costs were gathered from the end: bounds[i] covers turns i and later.
    best_cost, best = bounds[0] + INSERT + 1, ""
    reached: dict[tuple[int, str], int] = {}
    path, stack = bytearray(), [(0, 0, "", 0, "")]
    while stack:
        cost, at, last, depth, letter = stack.pop()
        if cost + bounds[at] >= best_cost or cost >= reached.get((at, last), COSTLY):
            continue
        reached[at, last] = cost
        del path[depth:]
        path += letter.encode()
        if at == len(turns) and last in ENDS:
            best_cost, best = cost, path.decode()
            continue
        branches = [("I", INSERT, next_role(last), at)]
        if at < len(turns):
            branches += [(*edit, at + 1) for edit in edits(turns[at], last)]
        for name, extra, new, place in sorted(branches, reverse=True):
            stack.append((cost + extra, place, new, len(path), name))
    return best_cost, best


_short_search = lru_cache(maxsize=1 << 16)(search)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """:func:`search`, which remembers the results of short conversations."""
    return _short_search(turns) if len(turns) <= 64 else search(turns)


@dataclass
class Conversation:
    """What is known of a conversation while its turns pass by.

    It holds some hundred bytes for each turn, but no text."""

    conv_id: int | None
    turns: list[str] = field(default_factory=list)
    seen: set[tuple[str, str]] = field(default_factory=set)
    counts: dict[str, int] = field(default_factory=lambda: dict(blank=0, duplicate=0, truncated=0, illegal=0))
    numbers: int = 0
    lowest: int | None = None
    highest: int | None = None
    initial: str | None = None

    def add(self, turn: int | None, role: str, digest: str, ending: str) -> None:
        """Take the next turn; ``ending`` is the text's last visible character."""
        if turn is not None and turn != self.highest:
            self.numbers, self.highest = self.numbers + 1, turn
            self.lowest = turn if self.lowest is None else self.lowest
        initial = role[:1]
        self.counts["illegal"] += self.initial is not None and self.initial + initial not in LEGAL
        self.initial = initial
        known = initial if initial in ROLES else "x"
        fault = ("blank" if not ending else "duplicate" if (role, digest) in self.seen
                 else "truncated" if ending not in ".!?" else None)
        self.seen.add((role, digest))
        if fault:
            self.counts[fault] += 1
        self.turns.append(known if fault is None else known.upper() if fault == "truncated" else "-")

    def report(self) -> dict:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        cost, audit = cheapest_edits("".join(self.turns))
        return dict(conv_id=self.conv_id, gaps=gaps, **self.counts, cost=cost, audit=audit)


REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()),
                      ("text", pa.string()), ("edit", pa.string())])


def _ordered(turns: DataFrame) -> DataFrame:
    """The columns in use, nulls in texts as empty ones, and a digest of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.md5(text.cast("binary")).alias("digest"), text.alias("text"))


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, null numbers first; those with equal
    numbers by role, then by a digest of the text.  Returns ``conv_id``, ``gaps``
    (numbers missing between the first and the last), the number of turns whose
    first fault is ``blank`` (no visible character; null texts too),
    ``duplicate`` (role and text as before) or ``truncated`` (no final ``.``,
    ``!`` or ``?``), ``illegal`` (neighbours whose roles may not follow each
    other), ``cost`` and ``audit`` (see :func:`search`).  Null ids form one
    conversation.  An empty table gives an empty table.

    Texts are not shuffled here, only a digest and the last character of each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if held is None or held.conv_id != conv_id:
                    if held:
                        done.append(held.report())
                    held = Conversation(conv_id)
                held.add(*turn)
            yield pa.RecordBatch.from_pylist(done, REPORT)
            done = []
        if held:
            yield pa.RecordBatch.from_pylist([held.report()], REPORT)

    rows = _ordered(turns).select("conv_id", "turn", "role", "digest",
                                  F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("ending"))
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "digest").mapInArrow(
        run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
             "cost long, audit string")


def repair(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Apply the edits in ``reports`` (from :func:`diagnose`) to ``turns``.

    Returns the repaired turns: ``conv_id``, ``position`` (from 0), ``role``,
    ``text`` and ``edit`` (``K``, ``R`` or ``I``).  Turns of a conversation stand
    one after the other in one partition.  A conversation of which nothing is
    left has no row.

    A conversation's edits are sorted before its turns, which then pass by one
    at a time: memory does not grow with its texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, audit, at, position, last, out = None, "", 0, 0, "", []

        def put(letter: str, role: str, text: str) -> None:
            nonlocal position, last
            out.append((conv_id, position, role, text, letter))
            position, last = position + 1, role[:1]

        def insert() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put("I", ROLES[next_role(last)], "")
                at += 1

        for batch in batches:
            for new_id, new_audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if new_audit is not None:
                    insert()
                    conv_id, audit, at, position, last = new_id, new_audit, 0, 0, ""
                    continue
                insert()
                letter, at = audit[at], at + 1
                if letter != "D":
                    put(letter, role if letter == "K" else ROLES[next_role(last)], text)
            yield _batch(out)
            out.clear()
        insert()
        yield _batch(out)

    texts = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    edited = reports.select("conv_id", "audit")
    both = texts.unionByName(edited, allowMissingColumns=True)
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").asc_nulls_last(), "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(run, "conv_id long, position long, role string, text string, edit string"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(REPAIRED)
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(columns, REPAIRED)],
                                      schema=REPAIRED)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each conversation's report (:func:`diagnose`) and all repaired turns
    (:func:`repair`)."""
    reports = materialise(diagnose(turns))
    return reports, repair(turns, reports)
