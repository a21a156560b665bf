import pytest

from audiencelab.operators.sequence import event_positions
from audiencelab.plans import sessions as SS
from tests.oracle import assert_matches_sql

CASES = [
    (SS.user_event_index, SS.USER_EVENT_INDEX_SQL),
    (SS.user_session_position, SS.USER_SESSION_POSITION_SQL),
    (SS.user_session_summary, SS.USER_SESSION_SUMMARY_SQL),
    (SS.segment_session_activity, SS.SEGMENT_SESSION_ACTIVITY_SQL),
    (SS.training_events_dedup, SS.TRAINING_EVENTS_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, sql)


def test_positions_and_sessions_hand_case(spark):
    ev = spark.createDataFrame(
        [("u", 1, 0), ("u", 2, 10), ("u", 3, 40), ("u", 4, 69), ("u", 5, 200), ("v", 9, 5)],
        "userid string, event_id bigint, timestamp bigint",
    )
    rows = sorted((r.userid, r.idx, r.session_pos) for r in event_positions(ev, gap=30).collect())
    assert rows == [("u", 0, 0), ("u", 1, 1), ("u", 2, 0), ("u", 3, 1), ("u", 4, 0), ("v", 0, 0)]


def test_exact_gap_breaks_and_equal_times_do_not(spark):
    ev = spark.createDataFrame(
        [("u", 1, 100), ("u", 2, 100), ("u", 2, 100), ("u", 3, 130), ("u", 4, 159)],
        "userid string, event_id bigint, timestamp bigint",
    )
    rows = sorted((r.idx, r.event_id, r.session_pos) for r in event_positions(ev, gap=30).collect())
    assert rows == [(0, 1, 0), (1, 2, 1), (2, 2, 2), (3, 3, 0), (4, 4, 1)]


def test_dedup_rerun_adds_nothing(spark, sf001, tmp_path):
    table = str(tmp_path / "events")
    first = SS.training_events_dedup(spark, sf001, table=table).count()
    second = SS.training_events_dedup(spark, sf001, table=table).count()
    assert first == second == spark.read.parquet(f"{sf001}/training_events.parquet").select("event_id").distinct().count()


def test_segment_activity_keeps_segments_without_user_ids(spark):
    members = spark.createDataFrame([("A", "u"), ("A", "u"), ("B", None), (None, "u")], "segment string, userid string")
    sessions = spark.createDataFrame([("u", 0, 10, 3, 1)], "userid string, session_start bigint, session_end bigint, events bigint, clicks bigint")
    got = {r.segment: (r.active_users, r.sessions, r.events) for r in SS.segment_activity(members, sessions).collect()}
    assert got == {"A": (1, 1, 3), "B": (0, 0, 0)}


def test_positions_of_a_heavily_replayed_event(spark, monkeypatch):
    from audiencelab.operators import sequence

    monkeypatch.setattr(sequence, "COPY_CHUNK", 4)
    rows = [("u", 1, 10)] * 11 + [("u", 2, 10), ("u", 0, 5), ("v", 1, 10)]
    ev = spark.createDataFrame(rows, "userid string, event_id bigint, timestamp bigint")
    got = sorted((r.userid, r.idx, r.event_id) for r in sequence.event_positions(ev).collect())
    assert got == sorted([("u", 0, 0)] + [("u", i, 1) for i in range(1, 12)] + [("u", 12, 2), ("v", 0, 1)])


def test_burst_seconds_are_ordered_by_event_id(spark):
    from audiencelab.operators import sequence

    ids = [5, -7, 1 << 40, (1 << 40) + 3, 70000, 2, -(1 << 50), 70000, 1 << 17]
    rows = [("u", i, 100) for i in ids] + [("u", 9, 99), ("u", 4, 101), ("v", 1, 100), ("v", 0, 100)]
    ev = spark.createDataFrame(rows, "userid string, event_id bigint, timestamp bigint")
    got = sorted((r.userid, r.idx, r.event_id) for r in sequence.event_positions(ev).collect())
    want = []
    for user in ("u", "v"):
        mine = sorted(((t, e) for u, e, t in rows if u == user))
        want += [(user, i, e) for i, (_, e) in enumerate(mine)]
    assert got == sorted(want)


def test_position_plan_reads_the_events_once(spark, sf001):
    events = spark.read.parquet(f"{sf001}/training_events.parquet")
    plan = event_positions(events)._jdf.queryExecution().toString()
    assert plan.count("FileScan parquet") <= 2


def test_positions_of_a_user_over_several_partitions(spark):
    rows = [("u", i, i // 7) for i in range(2000)] + [(f"v{i % 50}", i, i % 13) for i in range(2000)]
    events = spark.createDataFrame(rows, "userid string, event_id bigint, timestamp bigint")
    got = sorted((r.userid, r.idx, r.event_id) for r in event_positions(events).collect())
    want = []
    for user in {u for u, _, _ in rows}:
        want += [(user, i, e) for i, (_, e) in enumerate(sorted((t, e) for u, e, t in rows if u == user))]
    assert got == sorted(want)


@pytest.fixture
def small_partitions(spark):
    """Keeps Spark from joining the few rows of a test into one partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_sessions_of_users_over_several_partitions(spark, small_partitions):
    gap, rows = 30, []
    for user, step in (("long", 1), ("broken", 29), ("apart", 30), ("burst", 0)):
        rows += [(user, i, i * step + i // 500 * 40) for i in range(1500)]
    rows += [(f"v{i % 50}", i, i % 13 * 10) for i in range(1000)] + [("long", 7, 7)] * 20
    rows += [(None, 1, 5), (None, 2, 90), ("broken", 1, None), ("broken", 2, None), ("v1", 3, None)]
    events = spark.createDataFrame(rows, "userid string, event_id bigint, timestamp bigint")
    got = sorted((r.userid, r.idx, r.event_id, r.session_start, r.session_pos) for r in event_positions(events, gap=gap).collect())
    want = []
    for user in {u for u, _, _ in rows if u}:
        before = None
        for i, (t, e) in enumerate(sorted(((t, e) for u, e, t in rows if u == user), key=lambda x: (x[0] is not None, x))):
            if t is None:
                continue
            if before is None or t - before >= gap:
                start, first = t, i
            before = t
            want.append((user, i, e, start, i - first))
    assert got == sorted(want)


def test_gap_of_zero_keeps_equal_times_together(spark):
    events = spark.createDataFrame([("u", i, i // 3) for i in range(9)], "userid string, event_id bigint, timestamp bigint")
    assert sorted((r.idx, r.session_pos) for r in event_positions(events, gap=0).collect()) == [(i, i % 3) for i in range(9)]


def test_sessions_need_no_second_read_of_the_events(spark, sf001):
    events = spark.read.parquet(f"{sf001}/training_events.parquet")
    plan = event_positions(events, gap=SS.SESSION_GAP)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "FileScan parquet" not in plan


def test_positions_keep_named_columns(spark, small_partitions):
    labels = [1, 0, None]
    events = spark.createDataFrame([("u", i, i // 4, labels[i % 3]) for i in range(300)] * 2, "userid string, event_id bigint, timestamp bigint, label int")
    for gap in (None, 30):
        got = sorted((r.idx, r.event_id, r.label) for r in event_positions(events, gap=gap, keep=["label"]).collect() if r.label != 0)
        assert [x[:2] for x in got] == [(i, i // 2) for i in range(600) if i // 2 % 3 != 1]
        assert all(label == labels[event % 3] for _, event, label in got)
