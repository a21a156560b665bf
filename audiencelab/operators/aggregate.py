"""Grouping operators shared by the segment and audience reports.

Membership lists are heavily skewed (one segment can hold a third of all rows,
one user can sit in many segments). Every operator here therefore reduces
member rows to one row per ``(segment, userid)`` with a multiplicity before any
join on the user id, and relies on Spark's map-side partial aggregation, so no
hot key is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def member_pairs(members: DataFrame, segment: str = "segment", user: str = "userid") -> DataFrame:
    """``(segment, userid, m)``: each member pair once, ``m`` its repeat count.

    Null user ids never join anything and are dropped here.
    """
    return members.where(F.col(user).isNotNull()).groupBy(segment, user).agg(F.count(F.lit(1)).alias("m"))


def segment_size_table(members: DataFrame, segment: str = "segment", user: str = "userid") -> DataFrame:
    """``(segment, size, distinct_users)``; size counts rows with a user id, repeats included."""
    return members.groupBy(segment).agg(
        F.count(user).cast("double").alias("size"),
        F.count_distinct(user).alias("distinct_users"),
    )


def join_on_segment(left: DataFrame, right: DataFrame, segment: str = "segment", how: str = "inner") -> DataFrame:
    """Join two per-segment tables treating a null segment as a value of its own."""
    r = right.withColumnRenamed(segment, "_seg")
    return left.join(r, left[segment].eqNullSafe(r["_seg"]), how).drop("_seg")


def any_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return cond


def stack_dimensions(df: DataFrame, ids: Sequence[str], dims: Sequence[str], name: str = "type", value: str = "detail") -> DataFrame:
    """One row per input row and dimension: ``(*ids, name, value)``, values as text, nulls kept.

    A single ``unpivot`` replaces one scan per dimension.
    """
    as_text = df.select(*ids, *[F.col(d).cast("string").alias(d) for d in dims])
    return as_text.unpivot(list(ids), list(dims), name, value)


def count_by_dimension(stacked: DataFrame, keys: Sequence[str], name: str = "type", value: str = "detail", out: str = "cnt") -> DataFrame:
    """Rows per ``(*keys, name, value)`` over non-null values."""
    return stacked.where(F.col(value).isNotNull()).groupBy(*keys, name, value).agg(F.count(F.lit(1)).alias(out))
