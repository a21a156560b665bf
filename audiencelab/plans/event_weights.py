"""The interest weights that were known when each labelled event happened, for training without looking ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.profiles import interest_triples, keep_facets
from audiencelab.functions.time import epoch_s_date
from audiencelab.plans.learning import FACET_OF_PREFIX
from audiencelab.sources import tables as T

DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def weights_at_event_time(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per event and listed interest with its weight in the user's last profile before the event's day.

    ``events`` has one row per event; ``snapshot`` names the profile's day and
    is null, like the weight, if there is none. The profile is looked up once
    per user and day, with its weights in one map, and events are joined to it
    before their interests are listed. So an event moves once, not once per
    interest, and no join has to bring all events of a user to one task.
    """
    events = events.withColumn("day", epoch_s_date(F.col("timestamp")))

    dated = profiles.where(F.col("p_day").rlike(DATE) & F.col("p_day").try_cast("date").isNotNull())
    days = dated.groupBy(F.col("user_id").alias("userid")).agg(F.collect_set("p_day").alias("days"))
    earlier = F.array_max(F.filter("days", lambda d: d < F.col("day")))
    asked = events.select("userid", "day").distinct().join(days, "userid").select("userid", "day", earlier.alias("snapshot"))

    held = dated.select("user_id", "p_day", F.inline(keep_facets(interest_triples(), FACET_OF_PREFIX.values()))).where("interest is not null")
    sums = held.groupBy(F.col("user_id").alias("userid"), F.col("p_day").alias("snapshot"), "facet", "interest").agg(F.sum("mean").alias("weight"))
    prefix = F.element_at(F.create_map(*[F.lit(x) for prefix, facet in FACET_OF_PREFIX.items() for x in (facet, prefix)]), F.col("facet"))
    entry = F.struct(F.concat(prefix, F.lit(":"), "interest"), "weight")
    weights = sums.groupBy("userid", "snapshot").agg(F.map_from_entries(F.collect_list(entry)).alias("weights"))
    answers = asked.join(weights, ["userid", "snapshot"], "left")

    listed = events.join(answers, ["userid", "day"], "left").select("*", F.posexplode("features").alias("pos", "interest")).where("interest is not null")
    return listed.select("event_id", "pos", "userid", "timestamp", "label", "interest", "snapshot", F.col("weights")[F.col("interest")].alias("weight"))


def training_event_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Each labelled event's interests with their weights in the user's last full profile before that day."""
    events = T.read_table(spark, tables, T.TRAINING_EVENTS).select("event_id", "userid", "timestamp", "label", "features").dropDuplicates(["event_id"])
    profiles = T.read_table(spark, tables, T.USER_PROFILES).where("p_type = 'full'")
    return weights_at_event_time(events, profiles)


TRAINING_EVENT_WEIGHTS_SQL = """
WITH ev AS (
  SELECT event_id, any_value(userid) AS userid, any_value(timestamp) AS timestamp, any_value(label) AS label, any_value(features) AS features
  FROM training_events GROUP BY event_id
), listed AS (
  SELECT * EXCLUDE features, unnest(features) AS interest, generate_subscripts(features, 1) - 1 AS pos,
         strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d') AS day
  FROM ev
), full_rows AS (
  SELECT user_id, p_day, user_headfea_off AS bag FROM user_profiles WHERE p_type = 'full' AND try_cast(p_day AS DATE) IS NOT NULL
), latest AS (
  SELECT event_id, max(p_day) AS snapshot FROM ev JOIN full_rows ON user_id = userid
    AND p_day < strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d') GROUP BY event_id
), weights AS (
  SELECT user_id, p_day, CASE e.facet WHEN 'cs_ct' THEN 'ct:' WHEN 'cs_sct' THEN 'sct:' ELSE 'kw:' END || e.interest AS interest, sum(e.mean) AS weight
  FROM (SELECT user_id, p_day, unnest(bag) AS e FROM full_rows) WHERE e.facet IN ('cs_ct', 'cs_sct', 'cs_keyword') GROUP BY ALL
)
SELECT event_id, pos::INT AS pos, userid, timestamp, label, listed.interest, snapshot, weight
FROM listed LEFT JOIN latest USING (event_id)
LEFT JOIN weights ON weights.user_id = userid AND weights.p_day = snapshot AND weights.interest = listed.interest
WHERE listed.interest IS NOT NULL
"""
