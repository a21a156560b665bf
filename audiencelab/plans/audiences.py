"""Keyword and interest audiences, their sizes and overlaps.

An audience is the set of users whose offline interest bag holds a keyword
(facet ``cs_keyword``) or the channel id that the channel dictionary gives
for that keyword (facet ``cs_fromid``). The keyword lists and the dictionary
are small lookup tables; each keyword becomes at most two ``(facet,
interest)`` match terms, so the profile side is matched by one equi-join
(broadcast when the term table is small, which Spark decides from its size)
instead of an OR condition, and never shuffled by user.

Pair reports work on distinct ``(keyword, user)`` rows: the intersection of
every left/right pair comes from one equi-join on the user id (each joined row
is an output row), and union and difference sizes follow from set identities.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.profiles import DEFAULT_FACETS, interest_triples, keep_facets, split_interest_list
from audiencelab.operators import sketches
from audiencelab.operators.topk import top_n
from audiencelab.plans import segments
from audiencelab.plans.run_days import SNAPSHOT_DAY
from audiencelab.session import materialize, run_folder, work_dir
from audiencelab.sources import sinks
from audiencelab.sources import tables as T

KEYWORD_FACET = "cs_keyword"
CHANNEL_FACET = "cs_fromid"
LEFT_LIST = "keywords_left"
RIGHT_LIST = "keywords_right"


# --------------------------------------------------------------------------
# operators


def channel_ids(keywords: DataFrame, channel_dict: DataFrame) -> DataFrame:
    """``(keyword, from_id)``: the smallest non-null id among dictionary rows named exactly like the keyword."""
    ids = channel_dict.where(F.col("from_id").isNotNull()).groupBy("channel_name").agg(F.min("from_id").alias("from_id"))
    return keywords.join(ids, keywords["keyword"] == ids["channel_name"], "left").select("keyword", "from_id")


def match_terms(keywords: DataFrame, channel_dict: DataFrame) -> DataFrame:
    """``(keyword, facet, interest)``: the keyword itself and its channel id, as equi-join keys."""
    ids = channel_ids(keywords, channel_dict)
    by_name = ids.select("keyword", F.lit(KEYWORD_FACET).alias("facet"), F.col("keyword").alias("interest"))
    by_id = ids.where(F.col("from_id").isNotNull()).select(
        "keyword", F.lit(CHANNEL_FACET).alias("facet"), F.col("from_id").alias("interest")
    )
    return by_name.unionByName(by_id)


def audience_matches(keywords: DataFrame, channel_dict: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(keyword, user_id)`` for each profile element that is the keyword or its channel id; users may repeat."""
    terms = match_terms(keywords, channel_dict)
    elems = profiles.select(
        "user_id", F.inline(keep_facets(interest_triples(), [KEYWORD_FACET, CHANNEL_FACET]))
    ).select("user_id", "facet", "interest")
    return elems.join(terms, ["facet", "interest"]).select("keyword", "user_id")


def audience_members(keywords: DataFrame, channel_dict: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct ``(keyword, user_id)``: users holding the keyword or its channel id."""
    return audience_matches(keywords, channel_dict, profiles).distinct()


def audience_sizes(keywords: DataFrame, audience: DataFrame) -> DataFrame:
    """``(keyword, size)`` for every keyword, 0 when nobody holds it."""
    counts = audience.groupBy("keyword").agg(F.count(F.lit(1)).alias("size"))
    return keywords.join(counts, "keyword", "left").select("keyword", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))


def keyword_grid(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every (left, right) keyword pair.

    The report has one row per pair by definition, so the pair table is the
    product of the two keyword lists; both are lookup lists, never user data.
    """
    return left.select(F.col("keyword").alias("left_keyword")).crossJoin(
        right.select(F.col("keyword").alias("right_keyword"))
    )


def intersection_members(left_aud: DataFrame, right_aud: DataFrame) -> DataFrame:
    """``(left_keyword, right_keyword, user_id)`` for users in both audiences."""
    lft = left_aud.select(F.col("keyword").alias("left_keyword"), "user_id")
    rgt = right_aud.select(F.col("keyword").alias("right_keyword"), "user_id")
    return lft.join(rgt, "user_id").select("left_keyword", "right_keyword", "user_id")


def union_members(left_aud: DataFrame, right_aud: DataFrame, left_kw: DataFrame, right_kw: DataFrame) -> DataFrame:
    """``(left_keyword, right_keyword, user_id)`` for users in either audience of the pair."""
    from_left = left_aud.select(F.col("keyword").alias("left_keyword"), "user_id").crossJoin(
        right_kw.select(F.col("keyword").alias("right_keyword"))
    )
    from_right = right_aud.select(F.col("keyword").alias("right_keyword"), "user_id").crossJoin(
        left_kw.select(F.col("keyword").alias("left_keyword"))
    )
    cols = ["left_keyword", "right_keyword", "user_id"]
    return from_left.select(*cols).unionByName(from_right.select(*cols)).distinct()


def difference_members(left_aud: DataFrame, right_aud: DataFrame, right_kw: DataFrame) -> DataFrame:
    """``(left_keyword, right_keyword, user_id)`` for users in the left audience only."""
    cols = ["left_keyword", "right_keyword", "user_id"]
    candidates = left_aud.select(F.col("keyword").alias("left_keyword"), "user_id").crossJoin(
        right_kw.select(F.col("keyword").alias("right_keyword"))
    )
    both = intersection_members(left_aud, right_aud)
    return candidates.join(both, cols, "left_anti").select(*cols)


def overlap_sizes(left_aud: DataFrame, right_aud: DataFrame, left_kw: DataFrame, right_kw: DataFrame) -> DataFrame:
    """Sizes of both audiences, their union, intersection and difference, for every pair."""
    ls = audience_sizes(left_kw, left_aud).select(F.col("keyword").alias("left_keyword"), F.col("size").alias("left_size"))
    rs = audience_sizes(right_kw, right_aud).select(F.col("keyword").alias("right_keyword"), F.col("size").alias("right_size"))
    inter = intersection_members(left_aud, right_aud).groupBy("left_keyword", "right_keyword").agg(
        F.count(F.lit(1)).alias("intersection_size")
    )
    grid = keyword_grid(left_kw, right_kw).join(ls, "left_keyword").join(rs, "right_keyword")
    out = grid.join(inter, ["left_keyword", "right_keyword"], "left").withColumn(
        "intersection_size", F.coalesce("intersection_size", F.lit(0)).cast("bigint")
    )
    return out.select(
        "left_keyword",
        "right_keyword",
        "left_size",
        "right_size",
        (F.col("left_size") + F.col("right_size") - F.col("intersection_size")).alias("union_size"),
        "intersection_size",
        (F.col("left_size") - F.col("intersection_size")).alias("difference_size"),
    )


def approx_overlap(matches: DataFrame, left_kw: DataFrame, right_kw: DataFrame) -> DataFrame:
    """Estimated Jaccard similarity of every pair from per-keyword HLL sketches.

    ``matches`` holds ``(keyword, user_id)``, users repeated or not. Each audience is reduced to one sketch; a pair needs only a sketch union,
    so the cost does not depend on how many users two audiences share.
    """
    by_keyword = materialize(sketches.sketch_table(matches, ["keyword"], "user_id").withColumnRenamed("sketch", "sk"))

    def sk(kw, side):
        return kw.join(by_keyword, "keyword", "left").select(F.col("keyword").alias(f"{side}_keyword"), F.col("sk").alias(f"{side}_sk"))

    grid = keyword_grid(left_kw, right_kw).join(sk(left_kw, "left"), "left_keyword").join(
        sk(right_kw, "right"), "right_keyword"
    )
    ls = F.coalesce(sketches.estimate(F.col("left_sk")), F.lit(0.0))
    rs = F.coalesce(sketches.estimate(F.col("right_sk")), F.lit(0.0))
    both = F.when(F.col("left_sk").isNull(), F.col("right_sk")).when(F.col("right_sk").isNull(), F.col("left_sk")).otherwise(
        F.hll_union(F.col("left_sk"), F.col("right_sk"), True)
    )
    us = F.coalesce(sketches.estimate(both), F.lit(0.0))
    inter = F.greatest(ls + rs - us, F.lit(0.0))
    jaccard = (
        F.when(us <= 0, F.lit(0.0))
        .when(F.col("left_keyword") == F.col("right_keyword"), F.lit(1.0))
        .otherwise(F.least(inter / us, F.lit(1.0)))
    )
    return grid.select("left_keyword", "right_keyword", jaccard.cast("double").alias("jaccard"))


def keyword_lifts(profiles: DataFrame, min_common: int = 5) -> DataFrame:
    """``(keyword, related, common_users, lift)`` for pairs of keywords that enough users hold both.

    A lift of 2 means that twice as many users hold both as if the keywords
    had nothing to do with each other. Keywords with fewer than ``min_common``
    users are left out before pairing, and each pair is counted once.
    """
    bag = keep_facets(interest_triples(), [KEYWORD_FACET])
    held = profiles.select("user_id", F.inline(bag)).where(F.col("interest").isNotNull())
    held = materialize(held.select("user_id", F.col("interest").alias("keyword")).distinct())
    everyone = held.select(F.count_distinct("user_id").cast("decimal(19,0)").alias("n"))
    sizes = held.groupBy("keyword").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_common)
    often = held.join(sizes.select("keyword"), "keyword", "left_semi")
    a, b = often.withColumnRenamed("keyword", "a"), often.withColumnRenamed("keyword", "b")
    common = a.join(b, "user_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common_users"))
    common = common.where(F.col("common_users") >= min_common)
    both_ways = F.inline(F.array(F.struct(F.col("a").alias("keyword"), F.col("b").alias("related")),
                                 F.struct(F.col("b").alias("keyword"), F.col("a").alias("related"))))
    pairs = common.select("common_users", both_ways)
    pairs = pairs.join(sizes, "keyword").join(sizes.select(F.col("keyword").alias("related"), F.col("users").alias("related_users")), "related")
    expected = F.col("users").cast("decimal(19,0)") * F.col("related_users").cast("decimal(19,0)")
    lift = F.round(F.col("common_users").cast("decimal(19,0)") * everyone.scalar() / expected, 6)
    return pairs.select("keyword", "related", "common_users", lift.cast("double").alias("lift"))


def interest_allow_list(terms: DataFrame) -> DataFrame:
    """Allowed interests from list entries joined by commas: ``(item)``, empty items dropped, nothing trimmed."""
    return terms.select(F.explode(F.split(F.col("term"), ",", -1)).alias("item")).where(F.col("item") != "").distinct()


def interest_users_of(profiles: DataFrame, facet: str, allowed: DataFrame | str) -> DataFrame:
    """``(interest, user_id, value)`` per bag element of ``facet`` whose interest is allowed.

    ``allowed`` is an ``(item)`` table (see :func:`interest_allow_list`) or
    the list as one comma-separated string. An empty allow-list passes every
    element, null interests included.
    """
    elems = profiles.select("user_id", F.inline(interest_triples())).where(F.col("facet") == F.lit(facet))
    if isinstance(allowed, str):
        items = split_interest_list(allowed)
        kept = elems.where(F.col("interest").isin(items)) if items else elems
        return kept.select("interest", "user_id", F.col("mean").alias("value"))
    list_size = allowed.select(F.count(F.lit(1))).scalar()
    flagged = allowed.select(F.col("item"), F.lit(True).alias("_hit"))
    joined = elems.join(flagged, elems["interest"] == flagged["item"], "left")
    return joined.where(F.col("_hit").isNotNull() | (list_size == 0)).select(
        "interest", "user_id", F.col("mean").alias("value")
    )


# --------------------------------------------------------------------------
# jobs


def _keywords(spark: SparkSession, tables: str, list_name: str) -> DataFrame:
    return T.term_list(spark, tables, list_name).select(F.col("term").alias("keyword")).distinct()


def _profiles(spark: SparkSession, tables: str, day: str) -> DataFrame:
    return T.scan_snapshot(spark, tables, T.USER_PROFILES, day, "full")


def _dict(spark: SparkSession, tables: str) -> DataFrame:
    return T.read_table(spark, tables, T.CHANNEL_DICT)


def _audience(spark: SparkSession, tables: str, list_names: Sequence[str], day: str) -> DataFrame:
    kws = _keywords(spark, tables, list_names[0])
    for name in list_names[1:]:
        kws = kws.unionByName(_keywords(spark, tables, name)).distinct()
    return audience_members(kws, _dict(spark, tables), _profiles(spark, tables, day))


def _pair_inputs(spark: SparkSession, tables: str, day: str):
    left_kw = _keywords(spark, tables, LEFT_LIST)
    right_kw = _keywords(spark, tables, RIGHT_LIST)
    both = materialize(_audience(spark, tables, [LEFT_LIST, RIGHT_LIST], day))
    left_aud = both.join(left_kw, "keyword", "left_semi")
    right_aud = both.join(right_kw, "keyword", "left_semi")
    return left_aud, right_aud, left_kw, right_kw


def channel_id_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Each keyword of both keyword lists with its channel id (null when the dictionary lacks it)."""
    kws = _keywords(spark, tables, LEFT_LIST).unionByName(_keywords(spark, tables, RIGHT_LIST)).distinct()
    return channel_ids(kws, _dict(spark, tables))


def keyword_audience(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, list_name: str = LEFT_LIST, out: str | None = None) -> DataFrame:
    """Users of each keyword's audience, stored as one user list per keyword folder and read back."""
    path = out or run_folder(spark, "keyword_audience")
    aud = _audience(spark, tables, [list_name], day)
    # A range shuffle on (keyword, user) gives each task one or two keywords'
    # users, so every keyword folder holds few files, while a very large
    # audience still spreads over several tasks.
    ranged = aud.repartitionByRange("keyword", "user_id")
    sinks.sink_partitioned_tsv(ranged.select("user_id", "keyword"), path, "keyword")
    return sinks.scan_tsv(spark, path, "user_id string, keyword string", partition_cols=("keyword",)).select("keyword", "user_id")


def keyword_audience_sizes(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Audience size of every keyword of both lists, zero when nobody holds it."""
    aud = materialize(_audience(spark, tables, [LEFT_LIST, RIGHT_LIST], day))
    out = []
    for name in (LEFT_LIST, RIGHT_LIST):
        kws = _keywords(spark, tables, name)
        out.append(audience_sizes(kws, aud.join(kws, "keyword", "left_semi")).select(F.lit(name).alias("list_name"), "keyword", "size"))
    return out[0].unionByName(out[1])


def approx_keyword_audience_sizes(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Sketch-based audience size of every keyword of both lists."""
    kws = None
    for name in (LEFT_LIST, RIGHT_LIST):
        k = _keywords(spark, tables, name).select(F.lit(name).alias("list_name"), "keyword")
        kws = k if kws is None else kws.unionByName(k)
    terms = match_terms(kws.select("keyword").distinct(), _dict(spark, tables))
    elems = _profiles(spark, tables, day).select(
        "user_id", F.inline(keep_facets(interest_triples(), [KEYWORD_FACET, CHANNEL_FACET]))
    )
    hits = elems.join(terms, ["facet", "interest"])
    est = hits.groupBy("keyword").agg(sketches.approx_distinct(F.col("user_id")).alias("approx_size"))
    return kws.join(est, "keyword", "left").select(
        "list_name", "keyword", F.coalesce("approx_size", F.lit(0)).cast("bigint").alias("approx_size")
    )


def keyword_audience_overlap_report(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, log: str | None = None) -> DataFrame:
    """Sizes of both audiences, union, intersection and difference for every left/right keyword pair.

    The pair sizes are also appended to a running count log (Parquet) with
    the snapshot day and the time of the run.
    """
    left_aud, right_aud, left_kw, right_kw = _pair_inputs(spark, tables, day)
    report = overlap_sizes(left_aud, right_aud, left_kw, right_kw)
    path = run_folder(spark, "keyword_audience_overlap_report")
    report.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    log_path = log or os.path.join(work_dir(spark), "audiencelab", "audience_count_log")
    sinks.sink_append_parquet(
        stored.withColumn("day", F.lit(day)).withColumn("logged_at", F.current_timestamp()), log_path
    )
    return stored


def audience_union_members(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Members of the union of the left and right audience, for every keyword pair."""
    left_aud, right_aud, left_kw, right_kw = _pair_inputs(spark, tables, day)
    return union_members(left_aud, right_aud, left_kw, right_kw)


def audience_intersection_members(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Members common to the left and right audience, for every keyword pair."""
    left_aud, right_aud, _, _ = _pair_inputs(spark, tables, day)
    return intersection_members(left_aud, right_aud)


def audience_difference_members(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Members of the left audience outside the right audience, for every keyword pair."""
    left_aud, right_aud, _, right_kw = _pair_inputs(spark, tables, day)
    return difference_members(left_aud, right_aud, right_kw)


def approx_audience_overlap(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Estimated Jaccard similarity of every left/right keyword audience pair."""
    left_kw, right_kw = _keywords(spark, tables, LEFT_LIST), _keywords(spark, tables, RIGHT_LIST)
    both = left_kw.select("keyword").unionByName(right_kw.select("keyword")).distinct()
    return approx_overlap(audience_matches(both, _dict(spark, tables), _profiles(spark, tables, day)), left_kw, right_kw)


def related_keywords(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, min_common: int = 5, n: int = 20) -> DataFrame:
    """For every keyword the ``n`` others that its users hold far more often than users at large."""
    lifts = keyword_lifts(_profiles(spark, tables, day), min_common).where("lift > 1")
    ranked = top_n(lifts, ["keyword"], [F.col("lift").desc(), F.col("common_users").desc(), F.col("related")], n)
    return ranked.select("keyword", "rank", "related", "common_users", "lift")


def approx_segment_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated Jaccard similarity of every pair of segments, to find near-duplicate segments."""
    members = T.read_table(spark, tables, T.SEGMENT_MEMBERS).where(F.col("segment").isNotNull())
    members = members.select(F.col("segment").alias("keyword"), F.col("userid").alias("user_id"))
    names = materialize(members.select("keyword").distinct())
    pairs = approx_overlap(members, names, names).where("left_keyword < right_keyword")
    return pairs.select(F.col("left_keyword").alias("segment_a"), F.col("right_keyword").alias("segment_b"), "jaccard")


def keyword_audience_demographics(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Demographic breakdown of each left-list keyword audience, the keyword acting as segment."""
    aud = _audience(spark, tables, [LEFT_LIST], day).select("keyword", F.col("user_id").alias("userid"))
    dims = T.scan_snapshot(spark, tables, T.USER_DIMS, day)
    return segments.demographics(aud, dims, segment="keyword").select("keyword", "type", "detail", "cnt")


def keyword_audience_device_tier(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Distinct members per left-list keyword audience and device-tier tag, the keyword acting as segment."""
    aud = _audience(spark, tables, [LEFT_LIST], day).select("keyword", F.col("user_id").alias("userid"))
    tiers = segments.device_tier(aud, _profiles(spark, tables, day), segment="keyword")
    return tiers.select("keyword", "type", "detail", "cnt")


def keyword_audience_interest_profile(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY, trimmed: str | None = None) -> DataFrame:
    """Mean interest weights of each left-list keyword audience, the keyword acting as segment."""
    aud = _audience(spark, tables, [LEFT_LIST], day).select("keyword", F.col("user_id").alias("userid"))
    bags = segments.report_bags(spark, tables, day, DEFAULT_FACETS, trimmed)
    prof = segments.interest_profile(aud, bags, segment="keyword")
    return prof.select("keyword", "facet", "interest", "mean", "var", "pos", "count")


def segment_keyword_overlap(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Distinct members of each segment and how many of them fall in each left-list keyword audience."""
    m = T.read_table(spark, tables, T.SEGMENT_MEMBERS)
    named = m.where(F.col("segment").isNotNull())
    pairs = named.where(F.col("userid").isNotNull()).select("segment", "userid").distinct()
    members = named.groupBy("segment").agg(F.count_distinct("userid").alias("members"))
    kws = _keywords(spark, tables, LEFT_LIST)
    aud = _audience(spark, tables, [LEFT_LIST], day)
    hits = pairs.join(aud, pairs["userid"] == aud["user_id"]).groupBy("segment", "keyword").agg(
        F.count(F.lit(1)).alias("overlap")
    )
    grid = members.crossJoin(kws)
    out = grid.join(hits, ["segment", "keyword"], "left")
    return out.select("segment", "keyword", "members", F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap"))


def build_interest_user_lists(
    spark: SparkSession,
    tables: str,
    day: str = SNAPSHOT_DAY,
    facet: str = "cs_ct",
    list_name: str = "categories",
    out: str | None = None,
) -> tuple[str, str]:
    """Write the scored interest users and the distinct (interest, user) list; return both paths.

    The snapshot is read once: the distinct list is derived from the stored
    scored list.
    """
    root = out or run_folder(spark, "interest_users")
    scored_path, users_path = f"{root}/scored", f"{root}/users"
    allowed = interest_allow_list(T.term_list(spark, tables, list_name))
    scored = interest_users_of(_profiles(spark, tables, day), facet, allowed)
    sinks.sink_tsv(scored, scored_path)
    stored = sinks.scan_tsv(spark, scored_path, "interest string, user_id string, value double")
    sinks.sink_tsv(stored.select("interest", "user_id").distinct(), users_path)
    return scored_path, users_path


def interest_users_scored(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Users holding a listed category, with their weight; repeats kept."""
    scored_path, _ = build_interest_user_lists(spark, tables, day)
    return sinks.scan_tsv(spark, scored_path, "interest string, user_id string, value double")


def interest_users(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Distinct (interest, user) pairs of the scored interest user list."""
    _, users_path = build_interest_user_lists(spark, tables, day)
    return sinks.scan_tsv(spark, users_path, "interest string, user_id string")


# --------------------------------------------------------------------------
# SQL statements (DuckDB) for the default parameters.

_AUDIENCE_CTE = """
kw AS (SELECT DISTINCT term AS keyword, list_name FROM term_lists WHERE list_name IN ('keywords_left', 'keywords_right')),
ids AS (
  SELECT k.keyword, min(c.from_id) AS from_id
  FROM (SELECT DISTINCT keyword FROM kw) k LEFT JOIN channel_dict c ON c.channel_name = k.keyword AND c.from_id IS NOT NULL
  GROUP BY k.keyword
),
elems AS (
  SELECT p.user_id, e.facet, e.interest
  FROM user_profiles p, unnest(p.user_headfea_off) AS u(e)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full'
),
aud AS (
  SELECT DISTINCT i.keyword, e.user_id
  FROM ids i JOIN elems e
    ON (e.facet = 'cs_keyword' AND e.interest = i.keyword) OR (e.facet = 'cs_fromid' AND e.interest = i.from_id)
),
la AS (SELECT * FROM aud WHERE keyword IN (SELECT keyword FROM kw WHERE list_name = 'keywords_left')),
ra AS (SELECT * FROM aud WHERE keyword IN (SELECT keyword FROM kw WHERE list_name = 'keywords_right')),
lk AS (SELECT DISTINCT keyword FROM kw WHERE list_name = 'keywords_left'),
rk AS (SELECT DISTINCT keyword FROM kw WHERE list_name = 'keywords_right')
"""

CHANNEL_ID_LOOKUP_SQL = "WITH " + _AUDIENCE_CTE + "SELECT keyword, from_id FROM ids"

KEYWORD_AUDIENCE_SQL = "WITH " + _AUDIENCE_CTE + "SELECT keyword, user_id FROM la"

KEYWORD_AUDIENCE_SIZES_SQL = "WITH " + _AUDIENCE_CTE + """
SELECT k.list_name, k.keyword, count(a.user_id) AS size
FROM kw k LEFT JOIN aud a ON a.keyword = k.keyword
GROUP BY ALL
"""

KEYWORD_AUDIENCE_OVERLAP_REPORT_SQL = "WITH " + _AUDIENCE_CTE + """,
ls AS (SELECT k.keyword, count(a.user_id) AS n FROM lk k LEFT JOIN la a USING (keyword) GROUP BY ALL),
rs AS (SELECT k.keyword, count(a.user_id) AS n FROM rk k LEFT JOIN ra a USING (keyword) GROUP BY ALL),
i AS (SELECT l.keyword AS lkw, r.keyword AS rkw, count(*) AS n FROM la l JOIN ra r USING (user_id) GROUP BY ALL)
SELECT ls.keyword AS left_keyword, rs.keyword AS right_keyword, ls.n AS left_size, rs.n AS right_size,
       ls.n + rs.n - coalesce(i.n, 0) AS union_size, coalesce(i.n, 0) AS intersection_size,
       ls.n - coalesce(i.n, 0) AS difference_size
FROM ls CROSS JOIN rs LEFT JOIN i ON i.lkw = ls.keyword AND i.rkw = rs.keyword
"""

AUDIENCE_UNION_MEMBERS_SQL = "WITH " + _AUDIENCE_CTE + """
SELECT DISTINCT lk.keyword AS left_keyword, rk.keyword AS right_keyword, a.user_id
FROM lk CROSS JOIN rk JOIN aud a ON (a.keyword = lk.keyword OR a.keyword = rk.keyword)
"""

AUDIENCE_INTERSECTION_MEMBERS_SQL = "WITH " + _AUDIENCE_CTE + """
SELECT l.keyword AS left_keyword, r.keyword AS right_keyword, l.user_id FROM la l JOIN ra r USING (user_id)
"""

AUDIENCE_DIFFERENCE_MEMBERS_SQL = "WITH " + _AUDIENCE_CTE + """
SELECT l.keyword AS left_keyword, rk.keyword AS right_keyword, l.user_id
FROM la l CROSS JOIN rk
WHERE NOT EXISTS (SELECT 1 FROM ra r WHERE r.keyword = rk.keyword AND r.user_id = l.user_id)
"""

SEGMENT_KEYWORD_OVERLAP_SQL = "WITH " + _AUDIENCE_CTE + """,
pairs AS (SELECT DISTINCT segment, userid FROM segment_members WHERE segment IS NOT NULL AND userid IS NOT NULL),
mem AS (SELECT segment, count(DISTINCT userid) AS members FROM segment_members WHERE segment IS NOT NULL GROUP BY ALL),
hits AS (SELECT p.segment, a.keyword, count(*) AS n FROM pairs p JOIN la a ON a.user_id = p.userid GROUP BY ALL)
SELECT m.segment, k.keyword, m.members, coalesce(h.n, 0) AS overlap
FROM mem m CROSS JOIN lk k LEFT JOIN hits h ON h.segment = m.segment AND h.keyword = k.keyword
"""

INTEREST_USERS_SCORED_SQL = """
WITH items AS (
  SELECT DISTINCT item FROM (
    SELECT unnest(string_split(string_agg(term, ',' ORDER BY ord), ',')) AS item
    FROM term_lists WHERE list_name = 'categories'
  ) WHERE item <> ''
), elems AS (
  SELECT e.interest, p.user_id, e.mean AS value
  FROM user_profiles p, unnest(p.user_headfea_off) AS u(e)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full' AND e.facet = 'cs_ct'
)
SELECT interest, user_id, value FROM elems
WHERE interest IN (SELECT item FROM items) OR (SELECT count(*) FROM items) = 0
"""

INTEREST_USERS_SQL = "SELECT DISTINCT interest, user_id FROM (" + INTEREST_USERS_SCORED_SQL + ")"

KEYWORD_AUDIENCE_DEMOGRAPHICS_SQL = "WITH " + _AUDIENCE_CTE + """,
rows AS (
  SELECT DISTINCT a.keyword, a.user_id, d.city, d.province, d.region, d.depth, d.age, d.gender, d.platform
  FROM la a JOIN user_dims d ON d.user_id = a.user_id AND d.p_day = '2026-03-07'
  WHERE d.city IS NOT NULL OR d.province IS NOT NULL OR d.region IS NOT NULL OR d.depth IS NOT NULL
     OR d.age IS NOT NULL OR d.gender IS NOT NULL OR d.platform IS NOT NULL
), long AS (
  SELECT keyword, 'city' AS type, city AS detail FROM rows
  UNION ALL SELECT keyword, 'province', province FROM rows
  UNION ALL SELECT keyword, 'region', region FROM rows
  UNION ALL SELECT keyword, 'depth', CAST(depth AS VARCHAR) FROM rows
  UNION ALL SELECT keyword, 'age', CAST(age AS VARCHAR) FROM rows
  UNION ALL SELECT keyword, 'gender', gender FROM rows
  UNION ALL SELECT keyword, 'platform', platform FROM rows
)
SELECT keyword, type, detail, count(*) AS cnt FROM long WHERE detail IS NOT NULL GROUP BY ALL
"""

KEYWORD_AUDIENCE_DEVICE_TIER_SQL = "WITH " + _AUDIENCE_CTE + """,
tags AS (
  SELECT DISTINCT p.user_id, t AS tag
  FROM user_profiles p, unnest(p.dims) AS u(t)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full' AND starts_with(t, 'demo:dlevel')
)
SELECT a.keyword, 'dlevel' AS type, t.tag AS detail, count(DISTINCT a.user_id) AS cnt
FROM la a JOIN tags t ON t.user_id = a.user_id GROUP BY ALL
"""

KEYWORD_AUDIENCE_INTEREST_PROFILE_SQL = "WITH " + _AUDIENCE_CTE + """,
sizes AS (SELECT keyword, CAST(count(*) AS DOUBLE) AS count FROM la GROUP BY keyword),
pe AS (
  SELECT p.user_id, e.facet, e.interest, e.mean
  FROM user_profiles p, unnest(p.user_headfea_off) AS u(e)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full'
    AND e.facet IN ('cs_ct', 'cs_sct', 'cs_fromid', 'cs_keyword', 'ens_gender', 'xiaomi_age')
),
sums AS (SELECT a.keyword, pe.facet, pe.interest, sum(pe.mean) AS pos FROM la a JOIN pe ON pe.user_id = a.user_id GROUP BY ALL)
SELECT s.keyword, s.facet, s.interest, s.pos / z.count AS mean, CAST(0.0 AS DOUBLE) AS var, s.pos, z.count
FROM sums s JOIN sizes z USING (keyword)
"""

RELATED_KEYWORDS_SQL = """
WITH held AS (
  SELECT DISTINCT p.user_id, e.interest AS keyword
  FROM user_profiles p, unnest(p.user_headfea_off) AS u(e)
  WHERE p.p_day = '2026-03-07' AND p.p_type = 'full' AND e.facet = 'cs_keyword' AND e.interest IS NOT NULL
), sizes AS (SELECT keyword, count(*) AS users FROM held GROUP BY keyword),
pairs AS (
  SELECT a.keyword, b.keyword AS related, count(*) AS common_users
  FROM held a JOIN held b ON a.user_id = b.user_id AND a.keyword <> b.keyword GROUP BY ALL HAVING count(*) >= 5
), lifts AS (
  SELECT p.*, round(p.common_users * (SELECT count(DISTINCT user_id) FROM held) / (k.users * r.users), 6) AS lift
  FROM pairs p JOIN sizes k ON k.keyword = p.keyword JOIN sizes r ON r.keyword = p.related
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY lift DESC, common_users DESC, related) AS rank FROM lifts WHERE lift > 1
)
SELECT keyword, CAST(rank AS INTEGER) AS rank, related, common_users, lift FROM ranked WHERE rank <= 20
"""
