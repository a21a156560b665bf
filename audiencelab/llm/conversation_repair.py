"""Repair damaged conversations with the fewest and lightest edits.

A sound conversation has an optional system turn and then user and assistant
turns by turns. Turns can be kept, given another role, deleted or inserted. How
the turns from some place on can be made sound is an item; each edit deduces one
item from others, as an edge of a weighted hypergraph. Items leave an agenda
lightest first (Knuth's generalisation of Dijkstra's algorithm), so the first
value of an item is its best, and the work ends when the goal, the whole
conversation, leaves the agenda.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
STRETCH = 1000  # turns that share one agenda
START, SYSTEM, USER, ASSISTANT = range(4)
#: (what was said last, initial of the next role) -> what was said last then.
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
INTO = {state: [(before, role) for (before, role), after in STEPS.items() if after == state] for state in range(4)}
SOUND_END = {START: (0, ""), ASSISTANT: (0, "")}

_BLANK = re.compile(r"[\x20\x09-\x0D]*")
_CUT = re.compile(r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\Z")


class Audit:
    """Edits of this stretch, followed by those of the stretches after it; compared as one text."""

    __slots__ = "edits", "later"

    def __init__(self, edits: str, later: str = ""):
        self.edits, self.later = edits, later

    def __lt__(self, other: Audit) -> bool:
        both = min(len(self.edits), len(other.edits))
        mine, theirs = self.edits[:both], other.edits[:both]
        if mine != theirs:
            return mine < theirs
        if len(self.edits) == len(other.edits):
            return self.later < other.later
        return self.edits[both:] + self.later < other.edits[both:] + other.later


def lightest_edits(turns: list[tuple[str, bool, int]], ends: dict[int, tuple[int, str]], goals: set[int]) -> dict[int, tuple[int, str]]:
    """``{state: (cost, audit)}``: the best way through ``turns`` and all after them, for every state in ``goals``.

    Each turn is its role's initial, whether it has to go, and what it costs to
    leave it in; ``ends`` holds the best way on from each state behind the last
    turn. Among equal costs the smallest audit wins. The value of an item is
    (cost, turns covered, audit). Edits stand in front of the audit they extend,
    so no edge makes a value smaller or changes the order of two ways to an item.
    """
    agenda = [(cost, 0, Audit("", audit), (len(turns), state)) for state, (cost, audit) in ends.items()]
    for i, (initial, must_go, extra) in enumerate(turns):
        if not must_go:
            agenda += [(extra, 1, Audit("K"), (i, "s"))] if initial == "s" else []
            agenda += [(extra, 1, Audit("K"), (i, r)) if initial == r else (extra + REROLE, 1, Audit("R"), (i, r)) for r in "ua"]
    heapq.heapify(agenda)
    done: dict[tuple, tuple] = {}
    missing = {(0, state) for state in goals}

    def join(turn: tuple, rest: tuple, item: tuple) -> None:
        if item not in done:
            heapq.heappush(agenda, (turn[0] + rest[0], turn[1] + rest[1], Audit(turn[2].edits + rest[2].edits, rest[2].later), item))

    while missing:
        cost, covered, audit, item = heapq.heappop(agenda)
        if item in done:
            continue
        value = done[item] = cost, covered, audit
        missing.discard(item)
        i, what = item
        if isinstance(what, str):  # turn i as a turn of role ``what``
            for (before, role), after in STEPS.items():
                if role == what and (i + 1, after) in done:
                    join(value, done[i + 1, after], (i, before))
            continue
        for before, role in INTO[what]:
            if role != "s":
                join((INSERT, 0, Audit("I")), value, (i, before))
            if (i - 1, role) in done:
                join(done[i - 1, role], value, (i - 1, before))
        if i:
            join((DELETE, 1, Audit("D")), value, (i - 1, what))
    return {state: (done[0, state][0], done[0, state][2].edits + done[0, state][2].later) for state in goals}


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults, cost, audit and repaired turns of one conversation, from its ``(turn, role, text)`` in order."""
    seen: set[tuple[str, str]] = set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    judged = []
    for _, role, text in turns:
        fault = "blank" if _BLANK.fullmatch(text) else "duplicate" if (role, text) in seen else "truncated" if _CUT.search(text) else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        judged.append((role[:1], fault in ("blank", "duplicate"), TRUNCATED if fault == "truncated" else 0))

    best = SOUND_END
    for first in reversed(range(0, len(turns), STRETCH)):
        best = lightest_edits(judged[first : first + STRETCH], best, {START} if first == 0 else set(range(4)))
    cost, audit = best[START]

    repaired, rows, last = [], iter(turns), START
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == USER else "user"
        repaired.append({"role": role, "text": text})
        last = STEPS[last, role[0]]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
        "cost": cost, "audit": audit, "repaired": repaired,
    }


COLUMNS = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired array<struct<role: string, text: string>>"


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    said = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()), ("repaired", said)])
    current, turns = None, []
    for batch in batches:
        done = []
        for conv, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if conv != current and turns:
                done.append({"conv_id": current} | repair(turns))
                turns = []
            current = conv
            turns.append(turn)
        yield pa.RecordBatch.from_pylist(done, schema)
    if turns:
        yield pa.RecordBatch.from_pylist([{"conv_id": current} | repair(turns)], schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns (conv_id, turn, role, text)``: its faults, the edits and the repaired turns.

    Turns are taken by number, those without one first, and by role and text
    where numbers are equal. A turn's first fault counts: ``blank``,
    ``duplicate`` (of any earlier turn) or ``truncated`` (no full stop, question
    or exclamation mark at the end). ``gaps`` counts missing numbers and
    ``illegal`` neighbours whose roles don't follow each other. Blank and
    duplicate turns are deleted; truncated ones cost extra to keep. ``audit``
    has one letter per edit: Keep, Rerole, Delete, Insert.

    Null roles and texts are empty, other columns are ignored, turns without a
    conversation id form one conversation, and an empty table has no rows. A
    task holds one conversation at a time; the time for it grows in proportion
    to its turns.
    """
    dealt = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    return dealt.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").mapInArrow(_repaired, COLUMNS)
