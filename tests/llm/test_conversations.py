"""Repair of conversations, on turns made up for the test."""

import hashlib
import itertools
import random
import re

from aquaqc.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def plain_repair(turns):
    """(cost, audit, roles left) by trying every edit of every turn, with up to two insertions a gap."""
    faults, best = conv.find_faults(turns), None
    inserts = [()] + [((role, 5),) for role in "ua"] + [((a, 5), (b, 5)) for a in "ua" for b in "ua"]
    steps = []
    for (role, _), fault in zip(turns, faults):
        more = 5 if fault == "truncated" else 0
        mine = [("D", "", 2)]
        if fault in (None, "truncated"):
            mine += [("K", role[:1] or "?", more), ("R", "u", 1 + more), ("R", "a", 1 + more)]
        steps.append(mine)
    for chosen in itertools.product(*steps):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            cost = sum(c for _, _, c in chosen) + sum(5 * len(g) for g in gaps)
            if best and cost > best[0]:
                continue
            audit, left = "I" * len(gaps[0]), "".join(r for r, _ in gaps[0])
            for (letter, initial, _), gap in zip(chosen, gaps[1:]):
                audit += letter + "I" * len(gap)
                left += initial + "".join(r for r, _ in gap)
            if re.fullmatch("(s?(ua)+)?", left):
                best = min(best or (cost, audit, left), (cost, audit, left))
    return best


def test_cheapest_edits_equal_trying_all():
    rnd = random.Random(1)
    texts = ["One.", "Two!", "cut off", " ", "Three?", "four"]
    for n in [0, 1, 1, 2, 2, 2] + [3] * 25 + [4] * 4:
        turns = [(rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rnd.choice(texts))
                 for _ in range(n)]
        done = conv.repair(turns)
        assert (done.cost, done.audit, "".join(r[0] for _, r, _ in done.turns)) == plain_repair(turns), turns


def test_long_conversation_is_repaired_in_one_pass():
    turns = [(["user", "assistant"][i % 2], f"Turn {i}.") for i in range(100_000)]
    turns[50_001] = ("user", "Misattributed.")
    done = conv.repair(turns)
    assert done.cost == 1 and done.audit == "K" * 50_001 + "R" + "K" * 49_998


def test_repair_of_odd_rows(spark):
    rows = [
        (1, 3, "assistant", "Yes.", "x"), (1, 0, "user", "Is it?", "x"), (1, 0, "user", "Is it?", "x"),
        (2, None, "system", "Be kind.", None), (2, 1, "user", None, None), (2, 2, None, "Hello there.", None),
        (2, 5, "assistant", "Good day", None), (3, None, None, None, None),
        (None, 1, "user", "Who?", None), (None, 2, "assistant", "é 漢.\n", None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: tuple(r)[1:-1] for r in conv.audit_conversations(turns).collect()}
    # Gaps, blank, repeated, cut off, neighbours that may not follow each other, cost, edits.
    assert found == {
        1: (2, 0, 1, 0, 1, 2, "KDK"),
        2: (2, 1, 0, 1, 2, 6, "RDRD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    left = {}
    for r in conv.repair_conversations(turns).orderBy("conv_id", "place").collect():
        left.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert left == {1: ["user:Is it?", "assistant:Yes."], 2: ["user:Be kind.", "assistant:Hello there."],
                    None: ["user:Who?", "assistant:é 漢.\n"]}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conv.audit_conversations(turns).collect()}
    assert all(d == hashlib.sha256("\n".join(left.get(i, [])).encode()).hexdigest() for i, d in digests.items())
    none = turns.where("false")
    assert conv.audit_conversations(none).count() == conv.repair_conversations(none).count() == 0
