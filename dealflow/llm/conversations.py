"""Repair of conversations in which turns are missing, repeated or mislabelled.

A well-formed conversation may begin with a system turn and then alternates
between user and assistant, ending with the assistant. Each conversation is
aligned to every feasible length of that pattern by the Wagner-Fischer table of
edit costs. The cheapest alignment so far limits the next tables to a band
around their diagonal (Ukkonen), since each step away from it costs an edit.
Of equally cheap alignments the one whose audit, the initials of its edits,
comes first is taken.

Long conversations are aligned ``BLOCK`` turns at a time. For each role that may
be due before a block and after it, the cheapest repair is kept, so memory and
time for a turn don't grow with the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLOCK = 16
ROLES = {"s": "system", "u": "user", "a": "assistant"}
# What may be due: the beginning, the first user turn after a system turn, an
# assistant turn, or a user turn after a complete pair.
START, OPENED, ANSWER, CLOSED = range(4)
COMPLETE = (START, CLOSED)
ALTERNATES = {"su", "ua", "au"}


def pattern(state: int, length: int) -> Iterator[tuple[str, int]]:
    """The role initials of ``length`` turns that may follow ``state``, with the
    state after them."""
    if not length:
        yield "", state
        return
    turns = ("au" if state == ANSWER else "ua") * (length // 2 + 1)
    yield turns[:length], ANSWER if turns[length - 1] == "u" else CLOSED
    if state == START:
        last = (turns[:length - 1] or "s")[-1]
        yield "s" + turns[:length - 1], {"s": OPENED, "u": ANSWER, "a": CLOSED}[last]


def align(turns: list[tuple[str, str]], target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that give ``turns`` (role initial, fault) the roles of
    ``target``: their cost and audit, or None if they cost more than ``limit``."""
    n, m = len(turns), len(target)
    far = limit + 1

    def drift(deleted: int) -> int:
        return DELETE * deleted if deleted > 0 else -INSERT * deleted

    # cost[i][j]: the cheapest way from turn i and target place j to the end.
    cost: list[dict[int, int]] = [{} for _ in range(n + 1)]
    for i in range(n, -1, -1):
        row, below = cost[i], cost[i + 1] if i < n else {}
        role, fault = turns[i] if i < n else ("", "")
        extra = TRUNCATED if fault == "truncated" else 0
        for j in range(m, -1, -1):
            if drift(i - j) + drift((n - i) - (m - j)) > limit:
                continue
            best = 0 if i == n and j == m else far
            if i < n:
                best = min(best, DELETE + below.get(j, far))
            if j < m and target[j] != "s":
                best = min(best, INSERT + row.get(j + 1, far))
            if i < n and j < m and fault in ("", "truncated"):
                if role == target[j]:
                    best = min(best, KEEP + extra + below.get(j + 1, far))
                if target[j] != "s":
                    best = min(best, REROLE + extra + below.get(j + 1, far))
            if best < far:
                row[j] = best
    if 0 not in cost[0]:
        return None
    audit, i, j = [], 0, 0
    while i < n or j < m:
        left = cost[i][j]
        role, fault = turns[i] if i < n else ("", "")
        extra = TRUNCATED if fault == "truncated" else 0
        # In the order of their initials, so the first way that fits is the least.
        if i < n and DELETE + cost[i + 1].get(j, far) == left:
            audit.append("D")
            i += 1
        elif j < m and target[j] != "s" and INSERT + cost[i].get(j + 1, far) == left:
            audit.append("I")
            j += 1
        elif fault in ("", "truncated") and role == target[j] and KEEP + extra + cost[i + 1].get(j + 1, far) == left:
            audit.append("K")
            i, j = i + 1, j + 1
        else:
            audit.append("R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(audit)


def repairs(turns: list[tuple[str, str]], state: int, final: bool) -> dict[int, tuple[int, str, str]]:
    """The cheapest repair of some turns that follow ``state``, for each state it
    can end in: cost, audit and the roles' initials. ``final``: the conversation
    ends here, so only complete ones count."""
    n = len(turns)
    lengths = sorted(range(n + 2 * n // INSERT + 4), key=lambda m: (abs(m - n), m))
    best: dict[int, tuple[int, str, str]] = {}
    # Deleting all turns and then inserting what is missing is always possible.
    most = DELETE * n + 2 * INSERT
    for m in lengths:
        for target, end in pattern(state, m):
            if final and end not in COMPLETE:
                continue
            # All complete ends of a conversation compete with each other.
            rival = min((b[0] for b in best.values()), default=most) if final else best.get(end, (most,))[0]
            if DELETE * max(0, n - m) + INSERT * max(0, m - n) > rival:
                continue
            found = align(turns, target, rival)
            if found and (end not in best or found < best[end][:2]):
                best[end] = (*found, target)
    return best


@dataclass
class Repair:
    """A conversation's repair up to some turn."""

    cost: int = 0
    audit: str = ""
    turns: int = 0
    digest: object = field(default_factory=hashlib.sha256)

    def followed(self, cost: int, audit: str, target: str, rows: list[tuple[str, str]]) -> Repair:
        digest, turns, at, place = self.digest.copy(), self.turns, 0, 0
        for edit in audit:
            if edit != "D":
                role, text = (ROLES[target[place]], "") if edit == "I" else rows[at]
                role = ROLES[target[place]] if edit == "R" else role
                digest.update(("\n" * (turns > 0) + f"{role}:{text}").encode())
                turns, place = turns + 1, place + 1
            at += edit != "I"
        return Repair(self.cost + cost, self.audit + audit, turns, digest)


def _followed(states: dict[int, Repair], rows: list[tuple[str, str, str]], final: bool) -> dict[int, Repair]:
    """The repairs up to here, for each state, after some more turns (role,
    text, fault)."""
    turns = [(role[:1], fault) for role, _, fault in rows]
    best: dict[int, tuple] = {}
    for state, before in states.items():
        for end, (cost, audit, target) in repairs(turns, state, final).items():
            total = (before.cost + cost, before.audit + audit)
            if end not in best or total < best[end][0]:
                best[end] = (total, before, cost, audit, target)
    texts = [(role, text) for role, text, _ in rows]
    return {end: before.followed(cost, audit, target, texts) for end, (_, before, cost, audit, target) in best.items()}


def repair(rows: Iterator[tuple[str, str, str]]) -> tuple[int, str, str]:
    """Cost, audit and SHA-256 of the repaired ``role:text`` lines of one
    conversation, given as role, text and fault of each turn in order."""
    states, held = {START: Repair()}, []
    for row in rows:
        if len(held) == BLOCK:
            states, held = _followed(states, held, final=False), []
        held.append(row)
    states = _followed(states, held, final=True)
    done = min((states[s] for s in COMPLETE if s in states), key=lambda r: (r.cost, r.audit))
    return done.cost, done.audit, done.digest.hexdigest()


def fault(text: Column, copy: Column) -> Column:
    """A turn's first fault: ``blank``, ``duplicate``, ``truncated`` or ""."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return (F.when(last == "", "blank").when(copy > 1, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))


AUDIT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
         "audit string, repaired_sha256 string")


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: how many turn numbers are missing between
    its first and last, its faulty turns by kind, neighbouring roles that may
    not follow each other, and its repair: cost, audit (K keep, R change the
    role, D delete, I insert an empty turn) and the repaired lines' SHA-256.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns come in order of number, role and text, null numbers first.
    Null roles and texts count as one space. Blank and repeated turns must go;
    a turn without its closing mark costs more if it stays. Null ids are one
    conversation. ``conversations`` (``conv_id``) names those that must have a
    row even if no turn is left; theirs has zeros and an empty repair.

    A conversation's turns pass through one task in order, since the digest
    needs them so; only its audit is held there."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    said = Window.partitionBy("conv_id", "role", F.md5("text")).orderBy(*order)
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    rows = rows.withColumn("copy", F.row_number().over(said)).withColumn("fault", fault(F.col("text"), F.col("copy")))
    rows = rows.sortWithinPartitions("conv_id", *order)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault"))))
        waiting = next(flat, None)

        def conversation(counts: dict) -> Iterator[tuple[str, str, str]]:
            """The turns of the next conversation; counts its faults."""
            nonlocal waiting
            conv_id, before, number = waiting[0], None, None
            while waiting is not None and waiting[0] == conv_id:
                _, turn, role, text, kind = waiting
                if turn is not None and turn != number:
                    counts["gaps"] += 0 if number is None else turn - number - 1
                    number = turn
                if kind:
                    counts[kind] += 1
                if before is not None and before[:1] + role[:1] not in ALTERNATES:
                    counts["illegal"] += 1
                before = role
                waiting = next(flat, None)
                yield role, text, kind

        found = []
        while waiting is not None:
            counts = {"conv_id": waiting[0], **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)}
            cost, edits, digest = repair(conversation(counts))
            found.append({**counts, "cost": cost, "audit": edits, "repaired_sha256": digest})
            if len(found) == 1000:
                yield pa.RecordBatch.from_pylist(found, schema=kinds)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema=kinds)

    names = [part.split() for part in AUDIT.split(", ")]
    kinds = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in names])
    audits = rows.select("conv_id", "turn", "role", "text", "fault").mapInArrow(audit, AUDIT)
    if conversations is None:
        return audits
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    known = conversations.select(F.col("conv_id").cast("bigint").alias("_id")).distinct()
    return known.join(audits, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(F.col(n), nothing.get(n, F.lit(0))).alias(n) for n, _ in names[1:]])
