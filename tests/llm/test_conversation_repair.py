"""Repairs of conversations: against every possible sequence of edits, and on odd rows."""

import random
import re

import pytest

from audiencelab.llm import conversation_repair
from audiencelab.llm.conversation_repair import repair, repair_conversations

# Invented turns, damaged on purpose.
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", ""]
TEXTS = ["a.", "b.", "c", "", " ", "d!", "e?\n", "f. x"]


def cheapest(turns):
    """The least (cost, audit) over all edits, tried one by one."""
    seen, judged, found = set(), [], []
    for _, role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        fault = "gone" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role[:1] or "?", fault))

    def edit(i, roles, cost, audit):
        if cost > 4 * len(turns):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for role in "ua":
            edit(i, roles + role, cost + 3, audit + "I")
        if i < len(turns):
            edit(i + 1, roles, cost + 4, audit + "D")
            initial, fault = judged[i]
            if fault != "gone":
                extra = 3 if fault == "cut" else 0
                edit(i + 1, roles + initial, cost + extra, audit + "K")
                for role in "ua":
                    edit(i + 1, roles + role, cost + extra + 3, audit + "R")

    edit(0, "", 0, "")
    return min(found)


@pytest.mark.parametrize("stretch", [1, 2, 1000])
def test_repair_is_the_cheapest(monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    random.seed(stretch)
    for _ in range(150):
        turns = [(i, random.choice(ROLES), random.choice(TEXTS)) for i in range(random.randint(0, 4))]
        got = repair(turns)
        assert (got["cost"], got["audit"]) == cheapest(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(t["role"][0] for t in got["repaired"]))


def test_long_conversation_is_repaired_in_stretches():
    turns = [(i, "assistant" if i % 2 else "user", f"Line {i}.") for i in range(20_000)]
    turns[7001] = (7001, "user", "Line 7001.")
    got = repair(turns)
    assert (got["cost"], got["audit"]) == (3, "K" * 7001 + "R" + "K" * 12_998)


def test_odd_turns(spark):
    rows = [
        (1, 3, "assistant", "Yes."), (1, 1, "user", "Is it?"), (1, 1, "user", "Is it?"), (1, None, "system", "Be kind."), (1, 9, None, None),
        (2, None, None, ""), (None, 0, "user", "Who"), (None, 1, "assistant", "w" * 300_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (6, 1, 1, 0, 2, 8, "KKDKD")
    assert [(t.role, t.text) for t in one.repaired] == [("system", "Be kind."), ("user", "Is it?"), ("assistant", "Yes.")]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit, got[2].repaired) == (0, 1, 4, "D", [])
    assert (got[None].truncated, got[None].cost, got[None].audit) == (1, 3, "KK")
    assert repair_conversations(turns.limit(0)).count() == 0
