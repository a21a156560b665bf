"""User sessions maintained while labelled events stream in, out of order.

Per user, the state is the event count per second (seconds sorted), not the
events themselves, so it grows with the distinct seconds a user was active.
When a batch brings events for a user, they are merged into the state and
that user's sessions are recomputed, so late events can merge or split
sessions. Many users share one stored state and are updated together. Each
emission carries a version, and the current sessions of a user are those of its
newest version.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from audiencelab.plans.sessions import SESSION_GAP
from audiencelab.session import run_folder
from audiencelab.sources import tables as T
from audiencelab.streaming.runner import by_user_group, run_until_caught_up, table_stream

OUTPUT_SCHEMA = "userid string, session_start bigint, session_end bigint, events bigint, clicks bigint, version bigint"
STATE_SCHEMA = "users array<string>, counts binary, version bigint"


def merge_counts(parts: list[np.ndarray]) -> np.ndarray:
    """Rows ``user, second, events, clicks`` of all parts as one, each (user, second) once and in order."""
    counts = np.hstack(parts)
    counts = counts[:, np.lexsort((counts[1], counts[0]))]
    first = np.flatnonzero(np.append(True, (np.diff(counts[:2]) != 0).any(0)))
    return np.vstack([counts[:2, first], np.add.reduceat(counts[2:], first, axis=1)])


def sessions_from_counts(counts: np.ndarray, gap: int) -> tuple[np.ndarray, ...]:
    """``(user, start, end, events, clicks)`` of every session in merged counts."""
    user, second = counts[:2]
    first = np.flatnonzero(np.append(True, (np.diff(user) != 0) | (np.diff(second) >= gap)))
    last = np.append(first[1:], len(user)) - 1
    return user[first], second[first], second[last], *np.add.reduceat(counts[2:], first, axis=1)


def _update(gap: int, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    places: dict = {}
    parts, merged, waiting, version = [], 0, 0, 0
    if state.exists:
        users, stored, version = state.get
        places = {u: i for i, u in enumerate(users)}
        parts = [np.frombuffer(stored, np.int64).reshape(4, -1)]
        merged = parts[0].shape[1]
    touched: set = set()
    for pdf in batches:
        user = [places.setdefault(u, len(places)) for u in pdf["userid"].tolist()]
        touched.update(user)
        parts.append(np.array([user, pdf["timestamp"].to_numpy(), np.ones(len(user)), pdf["click"].to_numpy()], np.int64))
        waiting += len(user)
        if waiting > merged + 100_000:  # repeats are merged before they take more room than the state
            parts = [merge_counts(parts)]
            merged, waiting = parts[0].shape[1], 0
    counts = merge_counts(parts)
    version += 1
    state.update((list(places), counts.tobytes(), version))
    user, start, end, events, clicks = sessions_from_counts(counts[:, np.isin(counts[0], list(touched))], gap)
    names = np.array(list(places), object)
    yield pd.DataFrame({"userid": names[user], "session_start": start, "session_end": end, "events": events, "clicks": clicks, "version": version})


def current_sessions(emitted: DataFrame) -> DataFrame:
    """The sessions of each user's newest emission."""
    # The newest version per user is a small aggregate joined back, rather than a
    # window over all of a user's emissions (a busy user emits many rows per batch).
    newest_version = emitted.groupBy("userid").agg(F.max("version").alias("version"))
    newest = emitted.join(newest_version, ["userid", "version"])
    return newest.select("userid", "session_start", "session_end", "events", "clicks")


def stream_user_sessions(
    spark: SparkSession,
    tables: str,
    gap: int = SESSION_GAP,
    out: str | None = None,
    files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Per-user sessions over every labelled event received so far."""
    root = out or run_folder(spark, "stream_user_sessions")
    events = table_stream(spark, tables, T.TRAINING_EVENTS, files_per_trigger, source).select(
        "userid", "timestamp", F.coalesce(F.col("label") == 1, F.lit(False)).cast("int").alias("click")
    ).where("timestamp is not null")
    updated = by_user_group(events).applyInPandasWithState(
        functools.partial(_update, gap), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = (
        updated.writeStream.format("parquet")
        .option("path", f"{root}/emitted")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    run_until_caught_up(writer)
    return current_sessions(spark.read.schema(OUTPUT_SCHEMA).parquet(f"{root}/emitted"))
