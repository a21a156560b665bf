"""Weights at event time: against SQL, and against a nested loop on made-up rows."""

import os
import re

import pytest

from audiencelab.plans.event_weights import TRAINING_EVENT_WEIGHTS_SQL, training_event_weights, weights_at_event_time
from tests.oracle import assert_matches_sql

BAG = "user_id string, p_day string, user_headfea_off array<struct<facet: string, interest: string, mean: double>>"
DAY = 86_400


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_weights_equal_sql(spark, data_root, size):
    tables = os.path.join(data_root, size)
    assert_matches_sql(training_event_weights(spark, tables), tables, TRAINING_EVENT_WEIGHTS_SQL)


def test_only_earlier_days_count(spark):
    profiles = [("u", "1970-01-03", [("cs_ct", "a", 1.0), ("cs_ct", "a", 2.0), ("cs_keyword", "x:y", None)]), ("u", "1970-01-03", [("cs_ct", "a", 4.0)]),
                ("u", "1970-01-05", None), ("u", "1970-01-09x", [("cs_ct", "a", 9.0)]), ("u", "1970-13-01", [("cs_ct", "a", 9.0)])]
    events = [(k, "u", k * DAY, 1, ["ct:a", None, "kw:x:y", "CT:a", "a"]) for k in range(6)] + [(9, "new", 9 * DAY, None, ["ct:a"]), (10, "u", DAY, 0, [])]
    frame = spark.createDataFrame(events, "event_id long, userid string, timestamp long, label int, features array<string>")

    def rows(profiles):
        return {(r.event_id, r.pos): (r.snapshot, r.weight) for r in weights_at_event_time(frame, spark.createDataFrame(profiles, BAG)).collect()}

    got = rows(profiles)
    assert len(got) == 25
    assert [got[k, 0] for k in range(6)] == [(None, None)] * 3 + [("1970-01-03", 7.0)] * 2 + [("1970-01-05", None)]
    assert {got[4, pos] for pos in (2, 3, 4)} == {("1970-01-03", None)} and got[9, 0] == (None, None)
    assert rows([p for p in profiles if p[1] != "1970-01-05"])[4, 0] == got[4, 0]


def test_events_are_joined_before_their_interests_are_listed(spark, sf001):
    plan = training_event_weights(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"(?:SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin) \[([^\]]*)\]", plan)
    assert keys and not any("interest" in k or "name" in k for k in keys)


def test_events_without_user_or_time_and_repeated_rows(spark):
    profiles = [("u", "1970-01-01", [("cs_ct", "", 1.0), ("cs_sct", "a", None), ("cs_keyword", None, 5.0), (None, "a", 5.0)])] * 2 + [(None, "1970-01-01", [("cs_ct", "", 1.0)])]
    events = [(1, None, 2 * DAY, 1, ["ct:"]), (2, "u", None, 1, ["ct:"]), (3, "u", 2 * DAY, None, ["ct:", "sct:a", "kw:", "ct:", ":a"]), (4, "u", 2 * DAY, 1, None)]
    frame = spark.createDataFrame(events, "event_id long, userid string, timestamp long, label int, features array<string>")
    got = sorted((r.event_id, r.pos, r.snapshot, r.weight) for r in weights_at_event_time(frame, spark.createDataFrame(profiles, BAG)).collect())
    day = "1970-01-01"
    assert got == [(1, 0, None, None), (2, 0, None, None), (3, 0, day, 2.0), (3, 1, day, None), (3, 2, day, None), (3, 3, day, 2.0), (3, 4, day, None)]
