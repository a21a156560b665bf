"""Streaming log jobs: ten-minute tagging, per-bucket line counts, feature extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.logs import BILLING_LOG_FIELDS
from audiencelab.functions.time import TEN_MINUTES_MS
from audiencelab.plans import logs as LG
from audiencelab.session import run_folder
from audiencelab.sources import tables as T
from audiencelab.streaming.runner import changelog_writer, latest_rows, read_changelog, run_until_caught_up, table_stream

TAGGED_SCHEMA = "log_offset bigint, " + ", ".join(f"{f} string" for f in BILLING_LOG_FIELDS) + ", ten_minute bigint"


def stream_ten_minute_bucket(
    spark: SparkSession, tables: str, out: str | None = None, files_per_trigger: int | None = None, source: str | None = None
) -> DataFrame:
    """Tag billing log lines with their ten-minute bucket as they arrive (append only, no state).

    Returns the rows stored so far. Rerunning with the same ``out`` resumes
    from its checkpoint without repeating lines.
    """
    root = out or run_folder(spark, "stream_ten_minute_bucket")
    lines = table_stream(spark, tables, T.BILLING_LOG_LINES, files_per_trigger, source)
    writer = (
        LG.tag_billing_log(lines)
        .writeStream.format("parquet")
        .option("path", f"{root}/rows")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    run_until_caught_up(writer)
    return spark.read.schema(TAGGED_SCHEMA).parquet(f"{root}/rows")


def stream_billing_ten_minute_counts(
    spark: SparkSession, tables: str, out: str | None = None, files_per_trigger: int | None = None, source: str | None = None
) -> DataFrame:
    """Running line count per ten-minute bucket; late lines still count in their bucket."""
    root = out or run_folder(spark, "stream_billing_ten_minute_counts")
    lines = table_stream(spark, tables, T.BILLING_LOG_LINES, files_per_trigger, source)
    counts = (
        LG.tag_billing_log(lines)
        .where(F.col("ten_minute").isNotNull())
        .groupBy("ten_minute")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{root}/changes"))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    run_until_caught_up(writer)
    current = latest_rows(read_changelog(spark, f"{root}/changes", "ten_minute bigint, lines bigint"), ["ten_minute"])
    return current.select("ten_minute", (F.col("ten_minute") * F.lit(TEN_MINUTES_MS)).alias("bucket_start_ms"), "lines")


def _positions_at_start(spark: SparkSession, tables: str, names: Sequence[str]) -> dict:
    """Positions of ``names`` read once from the side file when the stream starts."""
    return LG.resolve_positions(LG.schema_positions(T.read_table(spark, tables, T.FEATURE_SCHEMA)), names)


def stream_feature_log_extract(
    spark: SparkSession,
    tables: str,
    names: Sequence[str] = LG.EXTRACT_NAMES,
    out: str | None = None,
    files_per_trigger: int | None = None,
    source: str | None = None,
) -> DataFrame:
    """Feature log extraction run continuously on behaviour log lines; the schema is read once at start."""
    root = out or run_folder(spark, "stream_feature_log_extract")
    positions = _positions_at_start(spark, tables, names)
    lines = table_stream(spark, tables, T.EVENT_LINES, files_per_trigger, source)
    events = LG.parse_event_log(lines, weighted=True)
    writer = (
        LG.extract_features(events, positions)
        .writeStream.format("parquet")
        .option("path", f"{root}/rows")
        .option("checkpointLocation", f"{root}/checkpoint")
        .outputMode("append")
    )
    run_until_caught_up(writer)
    schema = "log_offset bigint, timestamp bigint, userid string, docid string, label int, weight double, " + ", ".join(
        f"{n} string" for n in names
    )
    return spark.read.schema(schema).parquet(f"{root}/rows")
