"""Ordered per-user sequences: event positions and gap-based sessions.

A per-user window over raw events would send a hot user's whole history to
one task. Instead, events are first counted per ``(user, second, event)``
and per ``(user, second)`` (partial aggregates, safe under skew). Per-user
windows run over the per-second table, whose size per user is bounded by the
distinct seconds in the time span, not by the number of events. Positions are
summed over range partitions, and those of exact repeats are generated.

Sessions follow the same idea: a session breaks before an event when its time
minus the previous event's time is at least ``gap`` seconds. Events in the same
second never break, so breaks can be found on the per-second table. Positions
within sessions need that table only for users whose events go on from one
range partition to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.session import materialize


def second_table(
    events: DataFrame, key: str, ts: str, gap: int | None = None, flag: str | None = None, weight: str | None = None
) -> DataFrame:
    """Per ``(key, ts)``: rows ``n`` (and flagged rows), with running offsets and session ids.

    Columns: ``key, ts, n, [flagged], before`` (rows of the user at earlier
    seconds) and, with ``gap``, ``session_start`` (first second of the
    session) and ``session_before`` (rows of the user before the session).
    ``weight`` names a column that already counts rows (pre-aggregated input).
    """
    aggs = [(F.sum(weight) if weight else F.count(F.lit(1))).cast("bigint").alias("n")]
    if flag is not None:
        aggs.append(F.count_if(F.col(flag)).alias("flagged"))
    sec = events.groupBy(key, ts).agg(*aggs)
    w = Window.partitionBy(key).orderBy(ts)
    sec = sec.withColumn("before", F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if gap is None:
        return sec
    prev = F.lag(ts).over(w)
    sec = sec.withColumn("_brk", (prev.isNull() | ((F.col(ts) - prev) >= F.lit(gap))).cast("int"))
    sec = sec.withColumn("_sid", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy(key, "_sid").orderBy(ts)
    sec = sec.withColumn("session_start", F.first(ts).over(ws)).withColumn("session_before", F.first("before").over(ws))
    return sec.drop("_brk", "_sid")


COPY_CHUNK = 1 << 16


def event_positions(
    events: DataFrame, key: str = "userid", ts: str = "timestamp", tie: str = "event_id", gap: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """``(key, ts, tie, idx)`` per event: its 0-based position in the user's (ts, tie) order.

    With ``gap``, also ``session_start`` and ``session_pos`` (position within
    its session); events without user or time are left out. ``keep`` names more
    columns to return with each event.

    Exact repeats are counted first and take adjacent positions. The counts, in
    chunks of ``COPY_CHUNK`` copies, are range-partitioned by user, time and
    event and summed up inside each partition; a user who goes on in the next
    partition gets the sum of the earlier ones added. A busy user, a burst
    second and an event replayed very often all spread over partitions. Sessions
    are found in the same pass; only users who go on in a next partition need
    their seconds counted to tell where their sessions began.
    """
    copies = events.groupBy(key, ts, tie, *keep).agg(F.count(F.lit(1)).alias("_c"))
    chunk = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_c") - 1) / COPY_CHUNK)))
    chunks = copies.select(key, ts, tie, *keep, "_c", chunk.alias("_chunk"))
    chunks = chunks.select(key, ts, tie, *keep, "_chunk", F.least(F.lit(COPY_CHUNK), F.col("_c") - F.col("_chunk") * COPY_CHUNK).alias("_n"))
    ranged = materialize(chunks.repartitionByRange(key, ts, tie, "_chunk").withColumn("_part", F.spark_partition_id()))

    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(key, "_part").agg(F.sum("_n").alias("_sum"), F.min(ts).alias("_from")).withColumn("_base", F.sum("_sum").over(earlier))
    bases = materialize(parts.where(F.col("_base") > 0).select(key, "_part", "_base", "_from"))  # at most one user a partition, so always small

    inside = Window.partitionBy("_part", key).orderBy(ts, tie, "_chunk")
    placed = ranged.withColumn("_first", F.coalesce(F.sum("_n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    base = F.coalesce("_base", F.lit(0))
    idx = F.explode(F.sequence(base + F.col("_first"), base + F.col("_first") + F.col("_n") - 1)).alias("idx")
    if gap is None:
        return placed.join(F.broadcast(bases), [key, "_part"], "left").select(key, ts, tie, *keep, idx)

    # A session that starts in a partition is found there: its first second and the user's rows before it.
    previous, so_far = F.lag(ts).over(inside), inside.rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("_starts", previous.isNull() | ((F.col(ts) > previous) & (F.col(ts) - previous >= gap)))
    placed = placed.withColumn("_second", F.last(F.when(F.col("_starts"), F.col(ts)), ignorenulls=True).over(so_far))
    placed = placed.withColumn("_skip", F.last(F.when(F.col("_starts"), F.col("_first")), ignorenulls=True).over(so_far))

    # Where a user goes on from an earlier partition, the first session may have started there.
    divided = ranged.join(F.broadcast(bases.select(key).distinct()), key, "left_semi")
    seconds = second_table(divided, key, ts, gap, weight="_n").withColumnRenamed(ts, "_from")
    opened = bases.join(seconds.select(key, "_from", "session_start", "session_before"), [key, "_from"]).drop("_from")
    placed = placed.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).join(F.broadcast(opened), [key, "_part"], "left")
    goes_on = F.col("_base").isNotNull() & (F.col("_skip") == 0)
    out = placed.select(
        key, ts, tie, *keep, idx, F.when(goes_on, F.col("session_start")).otherwise(F.col("_second")).alias("session_start"),
        F.when(goes_on, F.col("session_before")).otherwise(base + F.col("_skip")).alias("session_before"))
    return out.select(key, ts, tie, *keep, "idx", "session_start", (F.col("idx") - F.col("session_before")).cast("bigint").alias("session_pos"))


def session_summary(events: DataFrame, key: str, ts: str, gap: int, flag: str) -> DataFrame:
    """One row per session: ``key, session_start, session_end, events, <flag count>``."""
    sec = second_table(events, key, ts, gap, flag)
    return sec.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.sum("n").alias("events"), F.sum("flagged").alias("flagged")
    )
