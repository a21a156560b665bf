"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    Later steps read the table instead of computing it again, a lost executor
    takes nothing with it, and Spark knows the table's size when it plans a join.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_stored(spark: SparkSession, path: str) -> None:
    """Delete a table that this run has written to a ``run_folder``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def briefly_stored(df: DataFrame, job: str) -> Iterator[DataFrame]:
    """As ``stored``, for a large table that only the steps inside the ``with`` block read; it is deleted afterwards."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        delete_stored(spark, path)


def packed(docs: DataFrame) -> DataFrame:
    """All columns in one struct ``row``, so an operator's own names never clash with them."""
    return docs.select(F.expr("struct(*)").alias("row"))


def unpacked(df: DataFrame, *new: str) -> DataFrame:
    """The packed columns and the ``new`` ones, which replace packed columns of the same name."""
    kept = [n for n in df.schema["row"].dataType.names if n not in new]
    return df.select(*[F.col("row").getField(n).alias(n) for n in kept], *new)


def uniform(*cols: Column | str, seed: int) -> Column:
    """A reproducible number in [0, 1) drawn from the values of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 40)) / F.lit(float(1 << 40))
