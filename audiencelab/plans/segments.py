"""Segment reports: interest profile, demographics, device tiers, sizes, top-N.

A segment is a list of member user ids (``segment_members``), often with one
very large segment and users that belong to many segments. Each report joins
the members with one day of the profile or dimension snapshot. Members are
first reduced to one row per ``(segment, userid)`` with a repeat count and the
snapshot side to one row per user and value, so the join on the user id moves
no repeated rows and no hot key; the per-segment size is a small aggregate
joined back at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.profiles import (
    DEFAULT_FACETS,
    DEVICE_TIER_PREFIX,
    interest_triples,
    keep_facets,
    nonempty,
    tags_with_prefix,
)
from audiencelab.operators.aggregate import (
    any_not_null,
    count_by_dimension,
    join_on_segment,
    member_pairs,
    segment_size_table,
    stack_dimensions,
)
from audiencelab.operators.sketches import approx_distinct, estimates, sketch_table
from audiencelab.operators.topk import top_n
from audiencelab.plans.run_days import SNAPSHOT_DAY
from audiencelab.session import run_folder
from audiencelab.sources import tables as T

# Demographic attributes of the user dimension table, in report order.
DIMENSIONS = ("city", "province", "region", "depth", "age", "gender", "platform")

PROFILE_COLUMNS = ["segment", "facet", "interest", "mean", "var", "pos", "count"]
BREAKDOWN_COLUMNS = ["segment", "type", "detail", "cnt"]


# --------------------------------------------------------------------------
# operators over DataFrames


def trimmed_bags(profiles: DataFrame, facets: Sequence[str] = DEFAULT_FACETS) -> DataFrame:
    """``(user_id, interests)``: each profile row's bag kept to ``facets``, empty bags dropped."""
    bag = keep_facets(interest_triples(), facets)
    return profiles.select("user_id", bag.alias("interests")).where(nonempty(F.col("interests")))


def user_interest_weights(bags: DataFrame) -> DataFrame:
    """``(user_id, facet, interest, w)``: summed weight of each user's interest over all rows and elements."""
    flat = bags.select("user_id", F.inline("interests"))
    return flat.groupBy("user_id", "facet", "interest").agg(F.sum("mean").alias("w"))


def interest_profile(
    members: DataFrame,
    bags: DataFrame,
    segment_pred: Column | None = None,
    segment: str = "segment",
) -> DataFrame:
    """Mean interest weight per segment: summed weights divided by the segment size.

    ``members`` has ``(segment, userid)``; ``bags`` is :func:`trimmed_bags`
    output. The size counts member rows with a user id, repeats included, and
    is taken before the join, so members without a profile dilute the mean.
    ``segment_pred`` may filter on ``segment``, ``userid`` and ``count`` (the
    segment size) before the join.
    """
    seg = members.select(F.col(segment).alias("segment"), "userid")
    sizes = seg.groupBy("segment").agg(F.count("userid").cast("double").alias("count"))
    pairs = member_pairs(seg)
    if segment_pred is not None:
        pairs = join_on_segment(pairs, sizes).where(segment_pred).drop("count")
    weights = user_interest_weights(bags)
    joined = pairs.join(weights, pairs["userid"] == weights["user_id"])
    sums = joined.groupBy("segment", "facet", "interest").agg(F.sum(F.col("m") * F.col("w")).alias("pos"))
    out = join_on_segment(sums, sizes).select(
        "segment",
        "facet",
        "interest",
        F.try_divide(F.col("pos"), F.col("count")).alias("mean"),
        F.lit(0.0).alias("var"),
        "pos",
        "count",
    )
    return out.withColumnRenamed("segment", segment) if segment != "segment" else out


def population_weights(bags: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(facet, interest, population_mean)``: total weight over all profiled users divided by their number.

    ``profiles`` gives the users counted (every profile row's ``user_id``).
    """
    weights = user_interest_weights(bags)
    users = profiles.select(F.count_distinct("user_id").cast("double").alias("n"))
    totals = weights.groupBy("facet", "interest").agg(F.sum("w").alias("total"))
    return totals.select("facet", "interest", F.try_divide(F.col("total"), users.scalar()).alias("population_mean"))


def interest_lift(profile: DataFrame, population: DataFrame) -> DataFrame:
    """Each profile row's mean divided by the population mean of the same interest (null when that is 0)."""
    p = population.withColumnRenamed("facet", "_f").withColumnRenamed("interest", "_i")
    cond = profile["facet"].eqNullSafe(p["_f"]) & profile["interest"].eqNullSafe(p["_i"])
    joined = profile.join(p, cond, "left").drop("_f", "_i")
    lift = F.when(F.col("population_mean") != 0, F.try_divide(F.col("mean"), F.col("population_mean")))
    return joined.select("segment", "facet", "interest", "mean", "population_mean", lift.alias("lift"))


def lookalike_users(members: DataFrame, bags: DataFrame, n: int = 1000) -> DataFrame:
    """``(segment, rank, user_id, score)``: the ``n`` users outside each segment whose interests are most like its members'.

    The score is the cosine of the user's weights and the segment's summed
    weights. Each user's weights are scaled to length 1 before the join, so a
    score is one sum over shared interests. A null segment gets no rows.
    """

    def scaled(weights: DataFrame, owner: str, value: str) -> DataFrame:
        weights = weights.where(F.col("interest").isNotNull() & F.col(value).isNotNull())
        length = weights.groupBy(owner).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("length")).where("length > 0")
        return weights.join(length, owner).select(owner, "facet", "interest", (F.col(value) / F.col("length")).alias(f"{owner}_share"))

    named = members.where(F.col("segment").isNotNull())
    segments = scaled(interest_profile(named, bags), "segment", "pos")
    users = scaled(user_interest_weights(bags), "user_id", "w")
    dots = users.join(segments, ["facet", "interest"]).groupBy("segment", "user_id").agg(
        F.round(F.sum(F.col("segment_share") * F.col("user_id_share")), 6).alias("score"))
    own = named.select("segment", F.col("userid").alias("user_id")).distinct()
    outside = dots.where("score > 0").join(own, ["segment", "user_id"], "left_anti")
    return top_n(outside, ["segment"], [F.col("score").desc(), F.col("user_id")], n).select("segment", "rank", "user_id", "score")


def sort_profile(profile: DataFrame, segment: str = "segment") -> DataFrame:
    """Total order of a profile report: segment, facet, mean descending, interest."""
    return profile.orderBy(F.col(segment), F.col("facet"), F.col("mean").desc(), F.col("interest"))


def demographics(members: DataFrame, dims: DataFrame, attributes: Sequence[str] = DIMENSIONS, segment: str = "segment") -> DataFrame:
    """Member counts per segment and attribute value (``type``, ``detail``, ``cnt``).

    Rows are de-duplicated over segment, user and all attributes, so a user
    with two differing dimension rows counts twice for the values they share.
    """
    pairs = members.where(F.col(segment).isNotNull() & F.col("userid").isNotNull()).select(segment, "userid").distinct()
    rows = dims.select("user_id", *attributes).where(any_not_null(attributes)).distinct()
    joined = pairs.join(rows, pairs["userid"] == rows["user_id"]).select(segment, *attributes)
    stacked = stack_dimensions(joined, [segment], attributes)
    return count_by_dimension(stacked, [segment])


def device_tier(members: DataFrame, profiles: DataFrame, prefix: str = DEVICE_TIER_PREFIX, segment: str = "segment") -> DataFrame:
    """Distinct members per segment and device-tier tag; ``type`` is ``dlevel``."""
    tags = profiles.select("user_id", F.explode(tags_with_prefix(F.col("dims"), prefix)).alias("detail")).distinct()
    pairs = members.where(F.col("userid").isNotNull()).select(segment, "userid").distinct()
    joined = pairs.join(tags, pairs["userid"] == tags["user_id"])
    return joined.groupBy(segment, "detail").agg(F.count(F.lit(1)).alias("cnt")).select(
        segment, F.lit("dlevel").alias("type"), "detail", "cnt"
    )


def top_breakdown_values(breakdowns: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` values per (segment, type) by count, then detail, both descending."""
    ranked = top_n(breakdowns, ["segment", "type"], [F.col("cnt").desc(), F.col("detail").desc()], n)
    return ranked.select("segment", "type", F.col("rank").cast("int"), "detail", "cnt")


def top_profile_interests(profile: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` interests per (segment, facet) by mean descending, then interest."""
    order = [F.col("mean").desc_nulls_last(), F.col("interest").asc_nulls_last()]
    ranked = top_n(profile, ["segment", "facet"], order, n)
    return ranked.select("segment", "facet", F.col("rank").cast("int"), "interest", "mean", "pos")


def attribute_rows(dims: DataFrame, attributes: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Each dimension row as one row per attribute: ``(user_id, p_day, position, attribute, value)``."""
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
            for i, a in enumerate(attributes)
        ]
    )
    return dims.select("user_id", "p_day", F.inline(entries))


def interest_counts(profiles: DataFrame) -> DataFrame:
    """Users, elements and total weight per (facet, interest) over every bag element."""
    flat = profiles.select("user_id", F.inline(interest_triples()))
    per_user = flat.groupBy("facet", "interest", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mean").alias("w")
    )
    return per_user.groupBy("facet", "interest").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("n").alias("elements"),
        F.sum("w").alias("weight"),
    )


# --------------------------------------------------------------------------
# jobs


def _members(spark: SparkSession, tables: str) -> DataFrame:
    return T.read_table(spark, tables, T.SEGMENT_MEMBERS)


def _full_profiles(spark: SparkSession, tables: str, day: str) -> DataFrame:
    return T.scan_snapshot(spark, tables, T.USER_PROFILES, day, "full")


def report_bags(
    spark: SparkSession, tables: str, day: str, facets: Sequence[str] = DEFAULT_FACETS, trimmed: str | None = None
) -> DataFrame:
    """The trimmed interest bags of a snapshot: from a table stored by
    :func:`profile_trim_facets` when ``trimmed`` names one, else from the snapshot."""
    if trimmed is None:
        return trimmed_bags(_full_profiles(spark, tables, day), facets)
    stored = spark.read.parquet(trimmed)
    return stored.select("user_id", keep_facets(F.col("interests"), facets).alias("interests")).where(nonempty(F.col("interests")))


def segment_interest_profile(
    spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, facets: Sequence[str] = DEFAULT_FACETS, trimmed: str | None = None
) -> DataFrame:
    """Mean interest weight per segment, facet and interest for one full snapshot, totally ordered.

    ``trimmed`` may name the snapshot's stored trimmed bags (see
    :func:`profile_trim_facets`), which several reports can share.
    """
    return sort_profile(profile_report(spark, tables, day, facets, trimmed)).select(*PROFILE_COLUMNS)


def profile_report(
    spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, facets: Sequence[str] = DEFAULT_FACETS, trimmed: str | None = None
) -> DataFrame:
    """The interest profile rows without the final sort, for writers that order it themselves."""
    bags = report_bags(spark, tables, day, facets, trimmed)
    return interest_profile(_members(spark, tables), bags).select(*PROFILE_COLUMNS)


def segment_interest_lift(
    spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, facets: Sequence[str] = DEFAULT_FACETS
) -> DataFrame:
    """Each segment's mean interest weight against the whole profiled population's.

    The population mean divides an interest's total weight by the number of
    distinct users in the snapshot; a lift above 1 marks what sets the segment
    apart.
    """
    snapshot = _full_profiles(spark, tables, day)
    bags = trimmed_bags(snapshot, facets)
    profile = interest_profile(_members(spark, tables), bags)
    return interest_lift(profile, population_weights(bags, snapshot))


def segment_lookalike_users(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, n: int = 1000) -> DataFrame:
    """For each segment the users outside it who are most like its members, for extending a campaign."""
    return lookalike_users(_members(spark, tables), report_bags(spark, tables, day), n)


def segment_demographics(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Member counts per segment by city, province, region, city tier, age, gender and platform."""
    dims = T.scan_snapshot(spark, tables, T.USER_DIMS, day)
    return demographics(_members(spark, tables), dims).select(*BREAKDOWN_COLUMNS)


def segment_device_tier(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, prefix: str = DEVICE_TIER_PREFIX) -> DataFrame:
    """Distinct members per segment and device-tier tag from one full snapshot."""
    return device_tier(_members(spark, tables), _full_profiles(spark, tables, day), prefix).select(*BREAKDOWN_COLUMNS)


def segment_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Size of each segment (member rows with a user id) and its distinct member count."""
    return segment_size_table(_members(spark, tables)).select("segment", "size", "distinct_users")


def approx_segment_distinct_users(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based distinct member count per segment, for sizing very large segments."""
    sketches = sketch_table(_members(spark, tables), ["segment"], "userid")
    return estimates(sketches, ["segment"], "approx_users")


def top_dimension_values(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, n: int = 5) -> DataFrame:
    """Top ``n`` values per segment and type from the demographic and device-tier breakdowns."""
    both = segment_demographics(spark, tables, day).unionByName(segment_device_tier(spark, tables, day))
    return top_breakdown_values(both, n)


def top_segment_interests(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, n: int = 10, trimmed: str | None = None) -> DataFrame:
    """Top ``n`` interests per segment and facet from the interest profile."""
    bags = report_bags(spark, tables, day, DEFAULT_FACETS, trimmed)
    return top_profile_interests(interest_profile(_members(spark, tables), bags), n)


def user_dim_attribute_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every user dimension row unpivoted to one row per attribute, nulls kept."""
    return attribute_rows(T.read_table(spark, tables, T.USER_DIMS))


def interest_popularity(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Users holding, elements of and total weight of each (facet, interest) in one full snapshot."""
    return interest_counts(_full_profiles(spark, tables, day)).select("facet", "interest", "users", "elements", "weight")


def approx_interest_popularity(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Sketch-based count of users per (facet, interest) in one full snapshot."""
    flat = _full_profiles(spark, tables, day).select("user_id", F.inline(interest_triples()))
    return flat.groupBy("facet", "interest").agg(approx_distinct(F.col("user_id")).alias("approx_users"))


def profile_trim_facets(
    spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, facets: Sequence[str] = DEFAULT_FACETS, out: str | None = None
) -> DataFrame:
    """Store the snapshot trimmed to the report facets as a Parquet table and return it.

    Several reports read the same trimmed bags; storing them once also cuts
    the lineage of the snapshot scan.
    """
    path = out or run_folder(spark, "profile_trim_facets")
    trimmed_bags(_full_profiles(spark, tables, day), facets).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# SQL statements (DuckDB) stating what the jobs above return for the default
# parameters; the test suite compares each job with its statement.

SEGMENT_INTEREST_PROFILE_SQL = """
WITH sizes AS (
  SELECT segment, CAST(count(userid) AS DOUBLE) AS count FROM segment_members GROUP BY segment
), elems AS (
  SELECT p.user_id, e.facet, e.interest, e.mean
  FROM user_profiles p, unnest(p.user_headfea_off) AS u(e)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full'
    AND e.facet IN ('cs_ct', 'cs_sct', 'cs_fromid', 'cs_keyword', 'ens_gender', 'xiaomi_age')
), sums AS (
  SELECT m.segment, e.facet, e.interest, sum(e.mean) AS pos
  FROM segment_members m JOIN elems e ON m.userid = e.user_id
  GROUP BY ALL
)
SELECT s.segment, s.facet, s.interest, s.pos / z.count AS mean, CAST(0.0 AS DOUBLE) AS var, s.pos, z.count
FROM sums s JOIN sizes z ON s.segment IS NOT DISTINCT FROM z.segment
"""

SEGMENT_LOOKALIKE_USERS_SQL = "WITH prof AS (" + SEGMENT_INTEREST_PROFILE_SQL + """), s AS (
  SELECT segment, facet, interest, pos FROM prof WHERE segment IS NOT NULL AND interest IS NOT NULL AND pos IS NOT NULL
), u AS (
  SELECT p.user_id, e.facet, e.interest, sum(e.mean) AS w
  FROM user_profiles p, unnest(p.user_headfea_off) AS x(e)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full' AND e.interest IS NOT NULL AND e.mean IS NOT NULL
    AND e.facet IN ('cs_ct', 'cs_sct', 'cs_fromid', 'cs_keyword', 'ens_gender', 'xiaomi_age')
  GROUP BY ALL
), sl AS (SELECT segment, sqrt(sum(pos * pos)) AS l FROM s GROUP BY segment),
ul AS (SELECT user_id, sqrt(sum(w * w)) AS l FROM u GROUP BY user_id),
d AS (SELECT s.segment, u.user_id, sum(s.pos * u.w) AS dot FROM s JOIN u USING (facet, interest) GROUP BY ALL),
c AS (
  SELECT d.segment, d.user_id, round(d.dot / (sl.l * ul.l), 6) AS score
  FROM d JOIN sl USING (segment) JOIN ul USING (user_id) WHERE sl.l > 0 AND ul.l > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY segment ORDER BY score DESC, user_id) AS rank FROM c
  WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM segment_members m WHERE m.segment = c.segment AND m.userid = c.user_id)
)
SELECT segment, CAST(rank AS INTEGER) AS rank, user_id, score FROM r WHERE rank <= 1000
"""

SEGMENT_DEMOGRAPHICS_SQL = """
WITH rows AS (
  SELECT DISTINCT m.segment, m.userid, d.city, d.province, d.region, d.depth, d.age, d.gender, d.platform
  FROM segment_members m LEFT JOIN user_dims d ON d.user_id = m.userid AND d.p_day = '2026-03-07'
  WHERE m.segment IS NOT NULL AND m.userid IS NOT NULL
    AND (d.city IS NOT NULL OR d.province IS NOT NULL OR d.region IS NOT NULL OR d.depth IS NOT NULL
         OR d.age IS NOT NULL OR d.gender IS NOT NULL OR d.platform IS NOT NULL)
), long AS (
  SELECT segment, 'city' AS type, city AS detail FROM rows
  UNION ALL SELECT segment, 'province', province FROM rows
  UNION ALL SELECT segment, 'region', region FROM rows
  UNION ALL SELECT segment, 'depth', CAST(depth AS VARCHAR) FROM rows
  UNION ALL SELECT segment, 'age', CAST(age AS VARCHAR) FROM rows
  UNION ALL SELECT segment, 'gender', gender FROM rows
  UNION ALL SELECT segment, 'platform', platform FROM rows
)
SELECT segment, type, detail, count(*) AS cnt FROM long WHERE detail IS NOT NULL GROUP BY ALL
"""

SEGMENT_DEVICE_TIER_SQL = """
WITH tags AS (
  SELECT DISTINCT p.user_id, t AS tag
  FROM user_profiles p, unnest(p.dims) AS u(t)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full' AND starts_with(t, 'demo:dlevel')
)
SELECT m.segment, 'dlevel' AS type, t.tag AS detail, count(DISTINCT m.userid) AS cnt
FROM segment_members m JOIN tags t ON m.userid = t.user_id
GROUP BY ALL
"""

SEGMENT_SIZES_SQL = """
SELECT segment, CAST(count(userid) AS DOUBLE) AS size, count(DISTINCT userid) AS distinct_users
FROM segment_members GROUP BY segment
"""

TOP_DIMENSION_VALUES_SQL = (
    "WITH b AS (("
    + SEGMENT_DEMOGRAPHICS_SQL
    + ") UNION ALL ("
    + SEGMENT_DEVICE_TIER_SQL
    + """)), r AS (
  SELECT *, row_number() OVER (PARTITION BY segment, type ORDER BY cnt DESC, detail DESC) AS rank FROM b
)
SELECT segment, type, CAST(rank AS INTEGER) AS rank, detail, cnt FROM r WHERE rank <= 5
"""
)

TOP_SEGMENT_INTERESTS_SQL = (
    "WITH p AS ("
    + SEGMENT_INTEREST_PROFILE_SQL
    + """), r AS (
  SELECT *, row_number() OVER (PARTITION BY segment, facet
                               ORDER BY mean DESC NULLS LAST, interest ASC NULLS LAST) AS rank FROM p
)
SELECT segment, facet, CAST(rank AS INTEGER) AS rank, interest, mean, pos FROM r WHERE rank <= 10
"""
)

USER_DIM_ATTRIBUTE_ROWS_SQL = """
SELECT user_id, p_day, 0 AS position, 'city' AS attribute, city AS value FROM user_dims
UNION ALL SELECT user_id, p_day, 1, 'province', province FROM user_dims
UNION ALL SELECT user_id, p_day, 2, 'region', region FROM user_dims
UNION ALL SELECT user_id, p_day, 3, 'depth', CAST(depth AS VARCHAR) FROM user_dims
UNION ALL SELECT user_id, p_day, 4, 'age', CAST(age AS VARCHAR) FROM user_dims
UNION ALL SELECT user_id, p_day, 5, 'gender', gender FROM user_dims
UNION ALL SELECT user_id, p_day, 6, 'platform', platform FROM user_dims
"""

SEGMENT_INTEREST_LIFT_SQL = (
    "WITH prof AS ("
    + SEGMENT_INTEREST_PROFILE_SQL
    + """), snap AS (
  SELECT * FROM user_profiles WHERE p_day = '2026-03-07' AND p_type = 'full'
), pop AS (
  SELECT e.facet, e.interest, sum(e.mean) / (SELECT count(DISTINCT user_id) FROM snap) AS population_mean
  FROM snap p, unnest(p.user_headfea_off) AS u(e)
  WHERE e.facet IN ('cs_ct', 'cs_sct', 'cs_fromid', 'cs_keyword', 'ens_gender', 'xiaomi_age')
  GROUP BY ALL
)
SELECT prof.segment, prof.facet, prof.interest, prof.mean, pop.population_mean,
       CASE WHEN pop.population_mean <> 0 THEN prof.mean / pop.population_mean END AS lift
FROM prof LEFT JOIN pop ON prof.facet IS NOT DISTINCT FROM pop.facet AND prof.interest IS NOT DISTINCT FROM pop.interest
"""
)

INTEREST_POPULARITY_SQL = """
SELECT e.facet, e.interest, count(DISTINCT p.user_id) AS users, count(*) AS elements, sum(e.mean) AS weight
FROM user_profiles p, unnest(p.user_headfea_off) AS u(e)
WHERE p.p_day = '2026-03-07' AND p.p_type = 'full'
GROUP BY ALL
"""


# --------------------------------------------------------------------------
# profile bag export

# Fields of an interest bag element, in schema order.
BAG_FIELDS = ("facet", "interest", "mean", "variance", "poscnt", "negcnt", "update_date")


def _text_value(v) -> str:
    if v is None:
        return "None"
    if isinstance(v, float):
        return repr(v)
    return str(v)


def _bag_text_batches(batches, tuple_sep: str, field_sep: str):
    import pyarrow as pa

    for batch in batches:
        ids = batch.column(0).to_pylist()
        texts = []
        for bag in batch.column(1).to_pylist():
            if bag is None:
                texts.append(None)
                continue
            texts.append(tuple_sep.join(
                "None" if e is None else field_sep.join(_text_value(e[f]) for f in BAG_FIELDS) for e in bag
            ))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(texts, pa.string())], names=["user_id", "text"])


def bag_text(profiles: DataFrame, bag: str = "user_headfea_off", tuple_sep: str = ",", field_sep: str = ":") -> DataFrame:
    """``(user_id, text)``: each profile row's bag as delimited text.

    Elements are joined by ``tuple_sep`` and their fields by ``field_sep``; a
    null field is written ``None`` and a double in its shortest round-trip
    form (``1.0``, ``1e-05``). The formatting runs on Arrow batches inside
    each task, row order and partitioning unchanged.
    """
    import functools

    fn = functools.partial(_bag_text_batches, tuple_sep=tuple_sep, field_sep=field_sep)
    return profiles.select("user_id", bag).mapInArrow(fn, "user_id string, text string")


def profile_interest_bag_text(
    spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, p_type: str = "full", tuple_sep: str = ",", field_sep: str = ":"
) -> DataFrame:
    """Each profile row's offline interest bag as one delimited text value."""
    profiles = T.scan_snapshot(spark, tables, T.USER_PROFILES, day, p_type)
    return bag_text(profiles, "user_headfea_off", tuple_sep, field_sep)

PROFILE_TRIM_FACETS_SQL = """
WITH t AS (
  SELECT user_id,
    list_transform(
      list_filter(user_headfea_off, lambda e: e.facet IN ('cs_ct', 'cs_sct', 'cs_fromid', 'cs_keyword', 'ens_gender', 'xiaomi_age')),
      lambda e: {'facet': e.facet, 'interest': e.interest, 'mean': e.mean}) AS interests
  FROM user_profiles WHERE p_day = '2026-03-07' AND p_type = 'full'
)
SELECT user_id, interests FROM t WHERE len(interests) > 0
"""
