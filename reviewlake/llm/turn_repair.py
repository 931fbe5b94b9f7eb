"""Repair of conversations whose turns got lost, doubled, cut off or mislabelled.

A usable conversation is an optional system turn followed by pairs of one user
and one assistant turn, or nothing at all.  Each row is kept, given another
role or deleted, and empty turns may be inserted; every edit has a price.  The
cheapest list of edits is found by depth-first branch and bound:

* a node is a row and the role of the last turn that stays;
* edits are tried in the alphabetical order of their letters, from an explicit
  stack, so of equally cheap lists the first one found is the least;
* the bound of a node is the price of the rest if a conversation might end
  after any turn, which never exceeds the true price and is at most two
  deletions below it;
* the incumbent starts just above that gap, and a table of the least price at
  which each node was reached cuts off every later, no cheaper way there.

The small gap leaves few prices for each node, so the work grows in proportion
to a conversation's rows.  Spark shuffles rows by conversation and sorts them;
a task reads them as a stream and holds one conversation at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5

#: States by the last turn that stays: none, system, user, assistant.  FOLLOWING is the state that a new user or
#: assistant turn leads to, and LEGAL the pairs of initials that may stand side by side.
NONE, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

BLANKS = " \t\n\x0b\x0c\r"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def _kept_state(state: int, initial: str) -> int | None:
    """The state after keeping a turn as it is, or None where it must not stand."""
    if initial == "s":
        return SYSTEM if state == NONE else None
    follows = FOLLOWING[state]
    return follows if ROLES[follows][0] == initial else None


def _choices(state: int, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """(edit, price, next state) for a row, in the alphabetical order of the edits."""
    out = [(DELETE, DELETE_COST, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (kept := _kept_state(state, initial)) is not None:
            out.append((KEEP, extra, kept))
        out.append((REROLE, REROLE_COST + extra, FOLLOWING[state]))
    return out


#: Every case of ``_choices``, for each state.
CHOICES = {(initial, fault): [_choices(state, initial, fault) for state in range(4)]
           for initial in ("s", "u", "a", "") for fault in (None, *FAULTS)}


def _suffix_bounds(rows: list[list]) -> list[list[int]]:
    """For each row and state the least price of the rest, if it may end after any turn."""
    bounds = [[0] * 4]
    for by_state in reversed(rows):
        after = bounds[-1]
        now = [min(price + after[to] for _, price, to in choices) for choices in by_state]
        for _ in range(2):  # an insertion before the row, or two
            now = [min(now[s], INSERT_COST + now[FOLLOWING[s]]) for s in range(4)]
        bounds.append(now)
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """(price, edits) that repair a conversation, given each row's role initial and fault.

    Of equally cheap edits the alphabetically least are returned.
    """
    rows = [CHOICES[initial if initial in ("s", "u", "a") else "", fault] for initial, fault in turns]
    bounds, n = _suffix_bounds(rows), len(rows)
    best_cost, best_edits = bounds[0][NONE] + 2 * DELETE_COST + 1, ""
    reached = [[best_cost] * 4 for _ in range(n + 1)]
    path = bytearray()
    stack = [(0, NONE, 0, 0, 0)]
    while stack:
        i, state, cost, depth, edit = stack.pop()
        if cost + bounds[i][state] >= best_cost or cost >= reached[i][state]:
            continue
        reached[i][state] = cost
        del path[max(0, depth - 1):]
        if depth:
            path.append(edit)
        if i == n and state in (NONE, ASSISTANT):
            best_cost, best_edits = cost, path.decode()
            continue
        edits = [(i + 1, to, cost + price, depth + 1, ord(e)) for e, price, to in (rows[i][state] if i < n else ())]
        edits.insert(1, (i, FOLLOWING[state], cost + INSERT_COST, depth + 1, ord(INSERT)))
        stack.extend(reversed(edits))
    return best_cost, best_edits


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, said before in that role, or without an end mark."""
    seen, out = set(), []
    for role, text in turns:
        said = text.rstrip(BLANKS)
        digest = hashlib.blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        out.append(BLANK if not said else DUPLICATE if digest in seen
                   else None if said[-1] in ".!?" else TRUNCATED)
        seen.add(digest)
    return out


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The turns that ``edits`` leave, with their roles."""
    out, state, rows = [], NONE, iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        state = _kept_state(state, role[:1]) if edit == KEEP else FOLLOWING[state]
        out.append((role if edit == KEEP else ROLES[state], text))
    return out


COUNTS = ("turns_before", "gaps", *FAULTS, "illegal", "cost")
NAMES = ["conv_id", *COUNTS, "audit", "turns"]
ARROW_TYPES = [*[pa.int64()] * len(COUNTS), pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
REPORT = ", ".join([*(f"{c} long" for c in COUNTS), "audit string", "turns array<struct<role: string, text: string>>"])


def repair(rows: list[tuple]) -> tuple:
    """The columns of REPORT for one conversation, given (turn, role, text) in order."""
    turns = [(role or "", text or "") for _, role, text in rows]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    faults = find_faults(turns)
    cost, audit = cheapest_edits([(role[:1], fault) for (role, _), fault in zip(turns, faults)])
    illegal = sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in zip(turns, turns[1:]))
    return (len(rows), max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in FAULTS), illegal, cost, audit,
            [{"role": role, "text": text} for role, text in apply_edits(turns, audit)])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong, the edits and their price, and the repaired turns.

    ``turns`` has conv_id, turn (a whole number), role and text; other columns
    are ignored.  Rows are taken by turn, null first, then by role and text.
    A null role or text counts as empty, and an empty text is a blank row.
    Repeated rows are duplicates to delete.  A conversation whose rows all go
    has no turns.  Ids in ``conversations`` without any row get such a result
    with zeros and an empty audit.  A null conv_id is a conversation of its own.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.lit(True).alias("said"), F.col("turn").cast("long").alias("turn"), "role", "text")
    if conversations is not None:
        empty = [F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))]
        rows = rows.unionByName(conversations.select("conv_id").distinct().select(
            "conv_id", F.lit(False).alias("said"), *empty))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, types = None, [], []

        def table(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names=NAMES)

        for batch in batches:
            types, found = [batch.schema.field("conv_id").type, *ARROW_TYPES], []
            for conv, said, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv != current[0]:
                    if current is not None:
                        found.append((current[0], *repair(held)))
                    current, held = (conv,), []
                if said:
                    held.append(tuple(row))
            if found:
                yield table(found)
        if current is not None:
            yield table([(current[0], *repair(held))])

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "role", "text").mapInArrow(
        run, f"conv_id {kind}, {REPORT}")
