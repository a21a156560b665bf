"""Readers for raw text inputs: segment lists, billing logs, side files, term lists.

Each reader returns the same columns as the corresponding warehouse table, so
the jobs run unchanged on files as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "segment string, userid string"


def scan_segments(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated ``(segment, userid)`` lists.

    No quoting and no trimming; empty or missing fields are null and extra
    fields are ignored.
    """
    return (
        spark.read.schema(SEGMENT_SCHEMA)
        .option("sep", "\t")
        .option("quote", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of large log files as ``(log_offset, line)``.

    The offset is a unique, increasing id in file and line order (files are
    read in name order); it is not dense across files.
    """
    lines = spark.read.text(path)
    return lines.select(F.monotonically_increasing_id().alias("log_offset"), F.col("value").alias("line"))


def scan_small_file_lines(spark: SparkSession, path: str, number: str = "line_no", first: int = 1) -> DataFrame:
    """Numbered lines of one small side file: ``(line_no, line)`` (or ``ord`` from 0).

    The file is read whole and split natively, which keeps line numbers exact;
    one final line break ends the last line rather than starting an empty one.
    """
    whole = spark.read.text(path, wholetext=True).where(F.col("value") != "")
    body = F.regexp_replace(F.col("value"), "\\r?\\n$", "")
    exploded = whole.select(F.posexplode(F.split(body, "\\r?\\n", -1)).alias("i", "line"))
    return exploded.select((F.col("i") + F.lit(first)).cast("int").alias(number), "line")


def scan_term_list(spark: SparkSession, path: str) -> DataFrame:
    """A term list file, one term per line, as ``(ord, term)`` with ``ord`` from 0."""
    return scan_small_file_lines(spark, path, number="ord", first=0).withColumnRenamed("line", "term")


def scan_feature_schema(spark: SparkSession, path: str) -> DataFrame:
    """The feature schema side file as ``(line_no, line)``, ready for ``plans.logs.schema_positions``."""
    return scan_small_file_lines(spark, path)
