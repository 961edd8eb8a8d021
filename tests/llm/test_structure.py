"""Conversation repair against trying all edits, on made-up turns."""

import random
import re

from intakeflow.llm import structure

SCHEMA = "conv_id long, turn int, role string, text string, audit string, cost string"
LEGAL_ROLES = re.compile(r"(s?(ua)+)?\Z")


def cheapest_of_all(turns):
    """Every way to edit the turns, with up to two insertions in each gap."""
    ways = [(0, "", "")]
    for turn in [*turns, None]:
        grown = list(ways)
        for cost, audit, roles in ways:
            grown += [(cost + 3, audit + "I", roles + r) for r in "ua"]
            grown += [(cost + 6, audit + "II", roles + r + q) for r in "ua" for q in "ua"]
        if turn is None:
            return min((cost, audit) for cost, audit, roles in grown if LEGAL_ROLES.match(roles))
        ways = [(cost + 4, audit + "D", roles) for cost, audit, roles in grown]
        if turn != "-":
            extra = 3 if turn.isupper() else 0
            ways += [(cost + extra, audit + "K", roles + turn.lower()) for cost, audit, roles in grown]
            ways += [(cost + extra + 3, audit + "R", roles + r) for cost, audit, roles in grown for r in "ua"]


def test_search_equals_trying_all_edits():
    rng = random.Random(4)
    cases = ["", "s", "u", "a", "-", "x", "U", "uua", "saa"]
    cases += ["".join(rng.choice("suaxSUA-") for _ in range(rng.randint(1, 3))) for _ in range(60)]
    for turns in cases:
        assert structure.search(turns) == cheapest_of_all(turns), turns


def test_long_conversation_is_searched_in_reasonable_time():
    cost, audit = structure.search("u" * 20_000)
    assert (cost, audit) == (30_000, "KR" * 10_000)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut of"), (2, 4, "user", " \t\n"),
        (3, None, "user", None), (3, 5, None, "lost role."),
        (None, 1, "assistant", "Alone?"),
    ]
    turns = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(4)
    reports, repaired = structure.repair_conversations(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    #                gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 1, 11, "KDKD"),
                     3: (0, 1, 0, 0, 1, 8, "DD"), None: (0, 0, 0, 0, 0, 3, "IK")}
    turns = sorted(map(tuple, repaired.collect()), key=str)
    assert turns == sorted([
        (1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Hello!", "K"),
        (2, 0, "user", "One.", "K"), (2, 1, "assistant", "cut of", "K"),
        (None, 0, "user", "", "I"), (None, 1, "assistant", "Alone?", "K")], key=str)


def test_empty_table(spark):
    reports, repaired = structure.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (reports.count(), repaired.count()) == (0, 0)
