"""Paths through a session: the sequences of categories that users often click one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.operators.sequence import event_positions
from audiencelab.plans.sessions import SESSION_GAP
from audiencelab.session import materialize
from audiencelab.sources import tables as T

CATEGORY = "ct:"


def frequent_paths(clicks: DataFrame, min_sessions: int) -> DataFrame:
    """``(path, sessions)``: category sequences of two or more clicks that at least ``min_sessions`` sessions contain.

    ``clicks`` has ``(session, pos, category)``, one row per category of a
    click. Paths grow click by click. For each session and path only the
    earliest click that completes it is kept, since any continuation of a later
    one also continues that one. A path's start is at least as frequent as the
    path, so only frequent ones are continued. A session has one row per
    category with its sorted positions, so a long one isn't paired with itself.
    """
    places = materialize(clicks.groupBy("session", "category").agg(F.array_sort(F.collect_set("pos")).alias("places")))
    often = places.groupBy("category").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_sessions).select("category")
    places = materialize(places.join(often, "category", "left_semi"))
    ends = places.select("session", F.array("category").alias("path"), F.element_at("places", 1).alias("pos"))
    found = []
    while True:
        later = F.get(F.filter("places", lambda p: p > F.col("pos")), F.lit(0))
        longer = ends.join(places, "session").select("session", F.concat("path", F.array("category")).alias("path"), later.alias("pos"))
        longer = materialize(longer.where("pos is not null"))
        frequent = materialize(longer.groupBy("path").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_sessions))
        found.append(frequent)
        if frequent.isEmpty():
            break
        ends = longer.join(frequent.select("path"), "path", "left_semi")
    paths = found[0]
    for more in found[1:]:
        paths = paths.union(more)
    return paths


def session_category_paths(spark: SparkSession, tables: str, gap: int = SESSION_GAP, min_sessions: int = 10, min_percent: int = 5) -> DataFrame:
    """Category paths in at least ``min_sessions`` sessions and ``min_percent`` percent of those with two clicks or more."""
    events = T.read_table(spark, tables, T.TRAINING_EVENTS).select("event_id", "userid", "timestamp", "label", "features").dropDuplicates(["event_id"])
    placed = event_positions(events.select("userid", "event_id", "timestamp", "label"), gap=gap, keep=["label"]).where("label = 1")
    categories = F.array_distinct(F.transform(F.filter("features", lambda f: f.startswith(CATEGORY)), lambda f: F.substring(f, len(CATEGORY) + 1, 1 << 30)))
    clicked = events.where("label = 1").select("event_id", categories.alias("categories")).where(F.size("categories") > 0)
    clicks = placed.join(clicked, "event_id").select(F.struct("userid", "session_start").alias("session"), F.col("session_pos").alias("pos"), "categories")
    clicks = materialize(clicks)
    several = materialize(clicks.groupBy("session").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("session"))
    total = several.count()
    enough = max(min_sessions, -(-total * min_percent // 100))
    paths = frequent_paths(clicks.join(several, "session", "left_semi").select("session", "pos", F.explode("categories").alias("category")), enough)
    return paths.select("path", "sessions", (F.col("sessions") / F.lit(float(max(total, 1)))).alias("share"))
