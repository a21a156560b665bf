"""Frequent paths against a search of every session, and their use over the event table."""

import itertools
import os
import random
import re
from collections import Counter

import pytest

from audiencelab.plans import paths
from audiencelab.plans.paths import frequent_paths, session_category_paths
from audiencelab.plans.sessions import SESSION_GAP
from audiencelab.session import materialize
from audiencelab.sources import tables as T


def contained(clicks, longest=6):
    """Every path that a session's clicks (sets of categories, in order) contain."""
    paths = set()
    for n in range(2, longest + 1):
        for chosen in itertools.combinations(clicks, n):
            paths |= set(itertools.product(*chosen))
    return paths


def test_paths_equal_a_search_of_every_session(spark):
    random.seed(7)
    sessions = {s: [set(random.choices("aabcde", k=random.choice([1, 1, 2]))) for _ in range(random.randint(1, 6))] for s in range(60)}
    sessions[99] = [{"a"}, {"b"}] * 300
    rows = [(s, pos * 3, c) for s, clicks in sessions.items() for pos, click in enumerate(clicks) for c in click]
    got = {tuple(r.path): r.sessions for r in frequent_paths(spark.createDataFrame(rows * 2, "session long, pos long, category string"), 4).collect()}
    sessions[99] = sessions[99][:12]
    counts = Counter(p for clicks in sessions.values() for p in contained(clicks))
    assert got == {p: n for p, n in counts.items() if n >= 4} and max(map(len, got)) >= 4


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_paths_of_event_sessions(spark, data_root, size):
    tables = os.path.join(data_root, size)
    users = {}
    for r in {r.event_id: r for r in T.read_table(spark, tables, T.TRAINING_EVENTS).collect()}.values():
        users.setdefault(r.userid, []).append((r.timestamp, r.event_id, r.label, {f[3:] for f in r.features or () if f and f.startswith("ct:")}))
    sessions, before = [], None
    for events in users.values():
        before = None
        for at, _, label, categories in sorted(events, key=lambda e: e[:2]):
            if before is None or at - before >= SESSION_GAP:
                sessions.append([])
            before = at
            if label == 1 and categories:
                sessions[-1].append(categories)
    sessions = [s for s in sessions if len(s) > 1]

    def holds(clicks, path):
        rest = iter(clicks)
        return all(any(c in click for click in rest) for c in path)

    # All paths grow from frequent ones, so extending those finds every one.
    names, enough, want, level = sorted({c for s in sessions for k in s for c in k}), max(10, -(-len(sessions) // 20)), {}, [()]
    while level:
        counts = {(*p, c): sum(holds(s, (*p, c)) for s in sessions) for p in level for c in names}
        level = [p for p, n in counts.items() if n >= enough]
        want |= {p: counts[p] for p in level if len(p) > 1}
    got = {tuple(r.path): (r.sessions, r.share) for r in session_category_paths(spark, tables).collect()}
    assert got == {p: (n, n / len(sessions)) for p, n in want.items()}


def test_only_clicks_are_joined_with_their_categories(spark, data_root, monkeypatch):
    joined = []
    monkeypatch.setattr(paths, "materialize", lambda df: joined.append(df) or materialize(df))
    session_category_paths(spark, os.path.join(data_root, "sf0.001"))
    left = joined[0]._jdf.queryExecution().optimizedPlan().toString().split("Join Inner", 1)[1]
    assert re.search(r"Filter .*label#\d+ = 1\b", left.split("LogicalRDD", 1)[0])
