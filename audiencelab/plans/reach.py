"""How many users a campaign reaches that targets two keywords and leaves out a segment.

Each keyword audience is reduced to a sample of its users, chosen by a hash of the
user id, so samples of different audiences choose alike. Small audiences are kept
whole. Whether a sampled user belongs to a segment is looked up in the segment
itself: the error depends on the audiences alone, however large the segment is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.operators import sketches
from audiencelab.plans import audiences
from audiencelab.plans.run_days import SNAPSHOT_DAY
from audiencelab.session import materialize
from audiencelab.sources import tables as T

SAMPLE_USERS = 16_384


def _drawn() -> Column:
    """Whether the user is among the one in ``every`` that a sample keeps."""
    return F.pmod(F.xxhash64("user_id"), F.col("every")) == 0


def _thinning(users: Column, least: int) -> Column:
    """The greatest power of two by which ``users`` can be divided and leave ``least``."""
    return F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(users / least, F.lit(1.0))))).cast("bigint")


def audience_samples(matches: DataFrame, least: int = SAMPLE_USERS) -> DataFrame:
    """``(keyword, every, user_id)``: one in ``every`` users of each audience, about ``least`` to twice as many.

    ``matches`` holds ``(keyword, user_id)``, users repeated or not. Audiences
    of fewer than about twice ``least`` users are kept whole.
    """
    sizes = matches.groupBy("keyword").agg(sketches.approx_distinct(F.col("user_id")).alias("users"))
    rates = sizes.select("keyword", _thinning(F.col("users"), least).alias("every"))
    return matches.join(rates, "keyword").where(_drawn()).select("keyword", "every", "user_id").distinct()


def merge_samples(samples: Sequence[DataFrame], least: int = SAMPLE_USERS) -> DataFrame:
    """One sample per keyword from the stored samples of separately processed batches, with the same error as a single pass."""
    rows = reduce(DataFrame.unionByName, samples)
    rates = rows.groupBy("keyword").agg(F.max("every").alias("every"))
    alike = rows.drop("every").join(rates, "keyword").where(_drawn()).distinct()
    counts = alike.groupBy("keyword").agg(_thinning(F.count(F.lit(1)), least).alias("more"))
    return alike.join(counts, "keyword").withColumn("every", F.col("every") * F.col("more")).where(_drawn()).select("keyword", "every", "user_id")


def campaign_reach(samples: DataFrame, members: DataFrame, left_kw: DataFrame, right_kw: DataFrame) -> DataFrame:
    """``(left_keyword, right_keyword, segment, reach_any, reach_both)`` for every keyword pair and segment.

    ``members`` holds ``(segment, userid)``. A pair is counted on the coarser of
    its two samples, so it takes part with a bounded number of users.
    """
    rates = samples.select("keyword", "every").distinct()
    pairs = audiences.keyword_grid(left_kw, right_kw)
    for side in ("left", "right"):
        pairs = pairs.join(rates.select(F.col("keyword").alias(f"{side}_keyword"), F.col("every").alias(side)), f"{side}_keyword", "left")
    pairs = materialize(pairs.select("left_keyword", "right_keyword", F.coalesce(F.greatest("left", "right"), F.lit(1)).alias("every")))

    pair = ["left_keyword", "right_keyword"]
    held = [pairs.join(samples.select(F.col("keyword").alias(side), "user_id"), side).where(_drawn()).select(*pair, "user_id") for side in pair]
    reached = materialize(held[0].union(held[1]).groupBy(*pair, "user_id").agg((F.count(F.lit(1)) - 1).alias("both")))

    named = members.where("segment is not null")
    sampled = samples.select(F.col("user_id").alias("userid")).distinct()
    inside = named.join(sampled, "userid", "left_semi").select("segment", F.col("userid").alias("user_id")).distinct()
    total = reached.groupBy(*pair).agg(F.count(F.lit(1)).alias("any"), F.sum("both").alias("both"))
    left_out = reached.join(inside, "user_id").groupBy(*pair, "segment").agg(F.count(F.lit(1)).alias("any_out"), F.sum("both").alias("both_out"))
    # The report has a row for each pair and segment by definition.
    grid = pairs.join(total, pair, "left").crossJoin(named.select("segment").distinct()).join(left_out, [*pair, "segment"], "left").fillna(0, ["any", "both", "any_out", "both_out"])
    return grid.select(*pair, "segment", ((F.col("any") - F.col("any_out")) * F.col("every")).alias("reach_any"),
                       ((F.col("both") - F.col("both_out")) * F.col("every")).alias("reach_both"))


def approx_campaign_reach(spark: SparkSession, tables: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """Estimated users with either or both of two keywords who aren't in a segment, for every combination."""
    left_kw, right_kw = (T.term_list(spark, tables, name).select(F.col("term").alias("keyword")).distinct() for name in (audiences.LEFT_LIST, audiences.RIGHT_LIST))
    profiles = T.scan_snapshot(spark, tables, T.USER_PROFILES, day, "full")
    matches = audiences.audience_matches(left_kw.union(right_kw).distinct(), T.read_table(spark, tables, T.CHANNEL_DICT), profiles)
    return campaign_reach(materialize(audience_samples(matches)), T.read_table(spark, tables, T.SEGMENT_MEMBERS), left_kw, right_kw)
