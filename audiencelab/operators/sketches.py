"""Mergeable distinct-count sketches (HyperLogLog, Apache DataSketches).

A sketch is a few kilobytes whatever the number of users, partial sketches
from separate tasks or batches merge exactly, and small cardinalities are
counted exactly (the sketch keeps a plain list until it fills). ``LG_K = 14``
gives a relative standard error near 0.8%, well inside a 5% bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_K = 14


def sketch(col: Column, lg_k: int = LG_K) -> Column:
    """Aggregate: the HLL sketch (binary) of the non-null values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def merged(sketch_col: Column) -> Column:
    """Aggregate: union of HLL sketches, for combining batches or groups."""
    return F.hll_union_agg(sketch_col, True)


def estimate(sketch_col: Column) -> Column:
    return F.hll_sketch_estimate(sketch_col)


def approx_distinct(col: Column, lg_k: int = LG_K) -> Column:
    """Aggregate: estimated number of distinct non-null values (0 for none)."""
    return F.coalesce(estimate(sketch(col, lg_k)), F.lit(0)).cast("bigint")


def sketch_table(df: DataFrame, keys: Sequence[str], col: str, lg_k: int = LG_K) -> DataFrame:
    """``(*keys, sketch)``: one HLL sketch of ``col`` per key, to store and merge later."""
    return df.groupBy(*keys).agg(sketch(F.col(col), lg_k).alias("sketch"))


def merge_sketch_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union of sketch tables from separately processed batches: one merged sketch per key."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy(*keys).agg(merged(F.col("sketch")).alias("sketch"))


def estimates(sketches: DataFrame, keys: Sequence[str], out: str = "approx") -> DataFrame:
    """``(*keys, out)``: the estimate of each key's sketch (0 for an empty one)."""
    return sketches.select(*keys, F.coalesce(estimate(F.col("sketch")), F.lit(0)).cast("bigint").alias(out))
