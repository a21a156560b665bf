"""Labelled event sequences: positions, sessions, activity per segment, clean event table.

Positions and sessions come from :mod:`audiencelab.operators.sequence`, which
never gathers one user's whole history into a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.operators.sequence import event_positions, session_summary
from audiencelab.session import run_folder
from audiencelab.sources import tables as T

SESSION_GAP = 1800

EVENT_COLUMNS = ["event_id", "userid", "timestamp", "label", "weight", "pos_bias", "item_bias", "item_var", "features"]


# --------------------------------------------------------------------------
# operators


def user_sessions(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """One row per user session: start, end, events and clicks (label 1)."""
    clicks = events.select("userid", "timestamp", (F.col("label") == 1).alias("click"))
    return session_summary(clicks, "userid", "timestamp", gap, "click").select(
        "userid", "session_start", "session_end", "events", F.col("flagged").alias("clicks")
    )


def segment_activity(members: DataFrame, sessions: DataFrame) -> DataFrame:
    """Active members, sessions and events per non-null segment (zeros when none is active)."""
    per_user = sessions.groupBy("userid").agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"))
    pairs = members.where(F.col("segment").isNotNull()).select("segment", "userid").distinct()
    joined = pairs.join(per_user, "userid", "left")
    return joined.groupBy("segment").agg(
        F.count("sessions").alias("active_users"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
    )


def merge_events(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Rows of ``incoming`` whose event id is new: one copy per id, none already stored."""
    fresh = incoming.repartition("event_id").dropDuplicates(["event_id"])
    if existing is None:
        return fresh
    return fresh.join(existing.select("event_id"), "event_id", "left_anti")


# --------------------------------------------------------------------------
# jobs


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return T.read_table(spark, tables, T.TRAINING_EVENTS)


def user_event_index(spark: SparkSession, tables: str) -> DataFrame:
    """0-based position of each event in its user's (timestamp, event_id) order."""
    ev = _events(spark, tables).select("userid", "event_id", "timestamp")
    return event_positions(ev).select("userid", "idx", "event_id", "timestamp")


def user_session_position(spark: SparkSession, tables: str, gap: int = SESSION_GAP) -> DataFrame:
    """Position of each event within its user's session (a gap of ``gap`` seconds or more breaks)."""
    ev = _events(spark, tables).select("userid", "event_id", "timestamp")
    return event_positions(ev, gap=gap).select("userid", "idx", "event_id", "timestamp", "session_pos")


def user_session_summary(spark: SparkSession, tables: str, gap: int = SESSION_GAP) -> DataFrame:
    """One row per user session with its span, events and clicks."""
    return user_sessions(_events(spark, tables), gap)


def segment_session_activity(spark: SparkSession, tables: str, gap: int = SESSION_GAP) -> DataFrame:
    """Active members, sessions and events of each segment in the labelled event log."""
    sessions = user_sessions(_events(spark, tables), gap)
    return segment_activity(T.read_table(spark, tables, T.SEGMENT_MEMBERS), sessions).select(
        "segment", "active_users", "sessions", "events"
    )


def training_events_dedup(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Merge the labelled events into a table keyed by event id and return the table.

    Only ids not yet stored are appended, so rerunning the merge, or merging
    the same rows in several batches, leaves the table unchanged.
    """
    path = table or run_folder(spark, "training_events_dedup")
    incoming = _events(spark, tables).select(*EVENT_COLUMNS)
    schema = incoming.schema
    try:
        existing = spark.read.schema(schema).parquet(path)
        existing.limit(1).collect()
    except Exception as err:  # nothing stored yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        existing = None
    merge_events(existing, incoming).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


# --------------------------------------------------------------------------
# SQL statements (DuckDB).

_SECONDS_SQL = """
WITH ev AS (SELECT * FROM training_events),
r AS (
  SELECT userid, event_id, timestamp, label,
         row_number() OVER (PARTITION BY userid ORDER BY timestamp, event_id) - 1 AS idx,
         lag(timestamp) OVER (PARTITION BY userid ORDER BY timestamp, event_id) AS prev_ts
  FROM ev
), s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR timestamp - prev_ts >= 1800 THEN 1 ELSE 0 END)
            OVER (PARTITION BY userid ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM r
), t AS (
  SELECT *, idx - min(idx) OVER (PARTITION BY userid, sid) AS session_pos,
         min(timestamp) OVER (PARTITION BY userid, sid) AS session_start
  FROM s
)
"""

USER_EVENT_INDEX_SQL = _SECONDS_SQL + "SELECT userid, idx, event_id, timestamp FROM t"

USER_SESSION_POSITION_SQL = _SECONDS_SQL + "SELECT userid, idx, event_id, timestamp, session_pos FROM t"

USER_SESSION_SUMMARY_SQL = _SECONDS_SQL + """
SELECT userid, session_start, max(timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE label = 1) AS clicks
FROM t GROUP BY userid, session_start
"""

SEGMENT_SESSION_ACTIVITY_SQL = _SECONDS_SQL + """,
u AS (SELECT userid, count(DISTINCT session_start) AS sessions, count(*) AS events FROM t GROUP BY userid),
p AS (SELECT DISTINCT segment, userid FROM segment_members WHERE segment IS NOT NULL)
SELECT p.segment, count(u.userid) AS active_users, coalesce(sum(u.sessions), 0)::BIGINT AS sessions,
       coalesce(sum(u.events), 0)::BIGINT AS events
FROM p LEFT JOIN u ON u.userid = p.userid GROUP BY p.segment
"""

TRAINING_EVENTS_DEDUP_SQL = """
SELECT event_id, any_value(userid) AS userid, any_value(timestamp) AS timestamp, any_value(label) AS label,
       any_value(weight) AS weight, any_value(pos_bias) AS pos_bias, any_value(item_bias) AS item_bias,
       any_value(item_var) AS item_var, any_value(features) AS features
FROM training_events GROUP BY event_id
"""
