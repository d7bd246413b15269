"""Repair the structure of conversations with the fewest and mildest edits.

A repaired conversation is empty, or it alternates between user and assistant,
begins with the user, ends with the assistant and may have one system turn first.
Turns may be kept (K), deleted (D) or given the role of user or assistant (R), and
empty turns of either may be inserted (I).  Blank and repeated turns must go.

The edits are a shortest path.  Its nodes say how many turns are dealt with and what
stands last in the repaired conversation; their prices come from an auction:
a path grows along the cheapest arc from its last node while that arc is tight (the
price of its tail is its cost and the price of its head), else the node's price rises
to that amount and the path shrinks by the node.  The auction is held for the nodes
behind the last turn first, so a path ends where it meets prices that are settled.
With settled prices every cheapest repair runs along tight arcs, of which the one with
the least letter is followed: of equally cheap repairs the least in ASCII order wins.

A conversation is one chain in which each turn depends on those after it, so one
Python worker repairs it and holds its turns; workers get one conversation after another.

Missing roles and texts count as one space, a missing turn number comes first, equal
numbers are in order of role and text, and rows without a ``conv_id`` are one
conversation.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5  # costs; the last is for a truncated turn that stays
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What stands last in the repaired conversation, and what may follow it.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
COMPLETE = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}

_last_letter = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)").search
OUT_ROWS = 1000


class Arc(NamedTuple):
    letter: str  # the edit; none at the end of the conversation
    cost: int
    to: int
    stays: bool  # before the same turn


def arcs(initial: str | None, fault: str | None, state: int) -> list[Arc]:
    """What can be done in a state before a turn; behind the last turn ``initial`` is None."""
    found = [Arc("I", INSERT, to, True) for to in FOLLOWS[state].values() if to in ROLES]
    if initial is None:
        return found + [Arc("", 0, START, False)] * (state in COMPLETE)
    found.append(Arc("D", DELETE, state, False))
    if fault not in (BLANK, DUPLICATE):
        more = UNFINISHED if fault == TRUNCATED else 0
        found += [Arc("R", REROLE + more, to, False) for to in FOLLOWS[state].values() if to in ROLES]
        if initial in FOLLOWS[state]:
            found.append(Arc("K", more, FOLLOWS[state][initial], False))
    return found


@cache  # prices differ by a few insertions at most, so few cases exist
def settle(initial: str | None, fault: str | None, later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[Arc, ...]]:
    """Prices of the four nodes before a turn, and the tight arc to follow from each.

    ``later`` has the settled prices before the next turn.
    """
    leaving = [arcs(initial, fault, state) for state in range(4)]
    price = [0] * 4

    def through(arc: Arc) -> int:
        return arc.cost + (price if arc.stays else later)[arc.to]

    for origin in range(4):
        path = [origin]
        while True:
            best = min(leaving[path[-1]], key=through)
            if price[path[-1]] < through(best):
                price[path[-1]] = through(best)
                if len(path) > 1:
                    path.pop()
            elif best.stays:
                path.append(best.to)
            else:
                break
    tight = tuple(min(a for a in leaving[s] if through(a) == price[s]) for s in range(4))
    return tuple(price), tight


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, list[tuple[str, int]]]:
    """Cost and edits, as (letter, state after it), for turns given by initial of the role and fault."""
    cost, later, columns = 0, (0,) * 4, []
    for initial, fault in [(None, None), *reversed(turns)]:
        price, tight = settle(initial, fault, later)
        columns.append(tight)
        cost += min(price)
        later = tuple(p - min(price) for p in price)
    edits, state = [], START
    arc = columns[-1][state]
    while arc.letter:
        edits.append((arc.letter, arc.to))
        if not arc.stays:
            columns.pop()
        arc = columns[-1][arc.to]
    return cost + later[START], edits


class Repair(NamedTuple):
    faults: list[str | None]
    cost: int
    audit: str
    turns: list[tuple[str, str, str]]  # edit, role and text of what is left


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: no text, an earlier turn's role and text, or no end of sentence."""
    seen, faults = set(), []
    for turn in turns:
        last = _last_letter(turn[1])
        faults.append(BLANK if not last else DUPLICATE if turn in seen
                      else None if last[0] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def repair(turns: list[tuple[str, str]]) -> Repair:
    """Repair one conversation, given by role and text of its turns."""
    faults = find_faults(turns)
    initials = [role[:1] if role[:1] in ("s", "u", "a") else "" for role, _ in turns]
    cost, edits = cheapest_edits(list(zip(initials, faults)))
    rest, left = iter(turns), []
    for letter, state in edits:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter != "D":
            left.append((letter, role if letter == "K" else ROLES[state], text))
    return Repair(faults, cost, "".join(letter for letter, _ in edits), left)


def _by_conversation(turns: DataFrame, make: Callable[[int | None, list[tuple]], list[tuple]],
                     schema: StructType) -> DataFrame:
    """What ``make`` returns for each conversation, given by its id and its (turn, role, text)."""
    named = to_arrow_schema(schema)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), named)], schema=named)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out: list[tuple] = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            out += make(conv_id, [row[1:] for row in own])
            if len(out) >= OUT_ROWS:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return (filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(work, schema))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.

    A conversation of which nothing is left has no rows.
    """
    def rows(conv_id: int | None, own: list[tuple]) -> list[tuple]:
        return [(conv_id, place, *turn) for place, turn in enumerate(repair([t[1:] for t in own]).turns)]

    schema = StructType([turns.schema["conv_id"]]).add("place", "long").add("edit", "string")
    return _by_conversation(turns, rows, schema.add("role", "string").add("text", "string"))


COUNTS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, and what its repair did.

    ``gaps`` are the turn numbers missing between the least and the greatest, ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, and ``illegal``
    counts neighbours whose roles may not follow each other.  ``audit`` has the letters of
    the edits and ``repaired_sha256`` the digest of the repaired turns, written as
    ``role:text`` on lines.
    """
    def row(conv_id: int | None, own: list[tuple]) -> list[tuple]:
        numbers = {turn for turn, _, _ in own} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        done = repair([t[1:] for t in own])
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(own))
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for _, role, text in done.turns).encode())
        faults = [done.faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)]
        return [(conv_id, gaps, *faults, illegal, done.cost, done.audit, digest.hexdigest())]

    schema = StructType([turns.schema["conv_id"]])
    for name in COUNTS:
        schema.add(name, "long")
    return _by_conversation(turns, row, schema.add("audit", "string").add("repaired_sha256", "string"))
