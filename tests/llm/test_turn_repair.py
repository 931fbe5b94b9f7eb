"""Conversation repair against a search over all lists of edits."""

import random
import re

import pytest

from reviewlake.llm.turn_repair import (BLANK, DUPLICATE, TRUNCATED, apply_edits, cheapest_edits, find_faults,
                                        repair_conversations)

LEGAL = re.compile(r"(s?(ua)+)?\Z")


def least_by_trying_all(turns, insertions=2):
    """Every list of edits with up to two insertions, by price and then alphabet."""
    found = []

    def go(i, inserted, cost, edits, roles):
        if i == len(turns) and LEGAL.match(roles):
            found.append((cost, edits))
        if inserted < insertions:
            for role in "ua":
                go(i, inserted + 1, cost + 5, edits + "I", roles + role)
        if i < len(turns):
            role, fault = turns[i]
            go(i + 1, inserted, cost + 2, edits + "D", roles)
            if fault not in (BLANK, DUPLICATE):
                cost += 5 * (fault == TRUNCATED)
                go(i + 1, inserted, cost, edits + "K", roles + (role or "-"))
                for role in "ua":
                    go(i + 1, inserted, cost + 1, edits + "R", roles + role)

    go(0, 0, 0, "", "")
    return min(found)


def test_edits_are_the_cheapest():
    draw = random.Random(7)
    for _ in range(300):
        turns = [(draw.choice(["s", "u", "a", "u", "a", "", "x"]), draw.choice([None] * 3 + [BLANK, DUPLICATE, TRUNCATED]))
                 for _ in range(draw.randint(0, 5))]
        assert cheapest_edits(turns) == least_by_trying_all(turns), turns


def test_long_conversation_takes_time_in_proportion():
    turns = [("u" if i % 2 else "a", None if i % 7 else TRUNCATED) for i in range(60_000)]
    cost, audit = cheapest_edits(turns)
    assert len(audit) == len(turns) and cost > 0


def test_faults():
    said = [("user", "Hi."), ("user", "Hi."), ("assistant", "Hi."), ("user", " \t"), ("user", " \t"), ("user", "so\n"),
            ("user", "so! \n"), ("user", " ")]  # a no-break space counts as text
    assert find_faults(said) == [None, DUPLICATE, None, BLANK, BLANK, TRUNCATED, None, TRUNCATED]


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
    (2, 5, "user", "A?"), (2, 5, "user", "A?"), (2, 9, "assistant", "B."), (2, None, None, None),
    (3, 1, "assistant", "Alone."), (4, 2, "user", ""), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
]


@pytest.fixture(scope="module")
def repaired(spark):
    turns = spark.createDataFrame([(*t, 0, "x") for t in TURNS],
                                  "conv_id long, turn int, role string, text string, cost int, audit string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    return {r.conv_id: r for r in repair_conversations(turns.repartition(5), ids).collect()}


def test_table(repaired):
    assert set(repaired) == {1, 2, 3, 4, 9, None}
    assert (repaired[1].audit, repaired[1].cost, repaired[1].illegal) == ("KKK", 0, 0)
    two = repaired[2]
    assert (two.turns_before, two.gaps, two.blank, two.duplicate, two.illegal) == (4, 3, 1, 1, 2)
    assert (two.audit, two.cost) == ("DKDK", 4)
    assert [tuple(t) for t in two.turns] == [("user", "A?"), ("assistant", "B.")]
    assert (repaired[3].audit, repaired[3].turns) == ("D", [])
    assert (repaired[4].gaps, repaired[4].blank, repaired[4].turns) == (0, 1, [])
    assert (repaired[9].turns_before, repaired[9].cost, repaired[9].audit, repaired[9].turns) == (0, 0, "", [])
    assert repaired[None].audit == "KK"


def test_edits_leave_legal_roles():
    turns = [("assistant", "a."), ("user", "b."), ("user", "c."), ("system", "d.")]
    cost, audit = cheapest_edits([(r[:1], f) for (r, _), f in zip(turns, find_faults(turns))])
    assert LEGAL.match("".join(role[0] for role, _ in apply_edits(turns, audit)))


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair_conversations(none, none).collect() == []
