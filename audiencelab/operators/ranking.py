"""Positions in a total order over a whole table, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelab.session import materialize


def with_global_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` over the whole table.

    Rows are range-partitioned by the order, stored with their partition's
    number, and numbered inside each partition; the row counts of the earlier
    partitions (one small row per partition) are added. Rows that tie in the
    whole order share a partition, so repeated rows should be counted before.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    return (
        ranged.withColumn("_inside", inside)
        .join(starts, "_part")
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_part", "_inside", "_start")
    )
