"""Conversation repair equals a search through all edits."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from dealflow.llm.conversations import audit_conversations, repair

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def searched(rows: list[tuple[str, str, str]]) -> tuple[int, str, str]:
    """Cheapest edits, then least audit, by trying every edit at every turn.
    ``due`` holds what may come next: a first turn, then user and assistant."""

    @lru_cache(None)
    def best(i: int, due: str, inserts: int):
        ways = [(0, "", ())] if i == len(rows) and due in ("first", "u") else []
        nexts = {"first": {"s": "u1", "u": "a"}, "u1": {"u": "a"}, "a": {"a": "u"}, "u": {"u": "a"}}[due]
        steps = []
        if i < len(rows):
            role, text, fault = rows[i]
            steps.append((2, "D", None, i + 1, due, inserts))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                for initial, then in nexts.items():
                    if role[:1] == initial:
                        steps.append((extra, "K", f"{role}:{text}", i + 1, then, 2))
                    if initial != "s":
                        steps.append((1 + extra, "R", f"{NAMES[initial]}:{text}", i + 1, then, 2))
        if inserts:
            steps += [(5, "I", f"{NAMES[x]}:", i, then, inserts - 1) for x, then in nexts.items() if x != "s"]
        for cost, edit, line, *then in steps:
            rest = best(*then)
            if rest:
                ways.append((cost + rest[0], edit + rest[1], ((line,) if line is not None else ()) + rest[2]))
        return min(ways, default=None)

    cost, audit, lines = best(0, "first", 2)
    return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repair_is_the_cheapest():
    """Turns made up for the test, in any order of roles and faults."""
    draw = random.Random(3)
    for n in [*range(1, 12)] * 25 + [16, 17, 33, 50, 80]:
        expected = "ua" * n
        rows = [(draw.choice(["system", "user", "assistant", "tool", ""]) if draw.random() < 0.3 else NAMES[expected[i]],
                 f"text {i}", draw.choice(["", "", "", "", "blank", "duplicate", "truncated"])) for i in range(n)]
        assert repair(iter(rows)) == searched(rows), rows


def test_audit_of_made_up_conversations(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "Cut off"), (2, 1, "user", " \n"), (2, None, "assistant", "Odd."),
        (3, None, None, None), (None, 1, "user", "No id?"),
    ]
    turns = spark.createDataFrame([(*t, "x") for t in turns], "conv_id int, turn int, role string, text string, audit string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id int")
    got = {r["conv_id"]: tuple(r)[1:8] for r in audit_conversations(turns, ids).collect()}
    assert got == {
        1: (0, 0, 1, 0, 1, 2, "KKKD"),
        2: (3, 1, 0, 1, 1, 6, "DDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert audit_conversations(turns.limit(0)).collect() == []
