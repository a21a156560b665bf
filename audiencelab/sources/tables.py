"""Readers for the warehouse tables.

Every table is stored as Parquet under a tables folder, one ``<name>.parquet``
per table. Filters and projections written after these readers reach the
Parquet scan (partition and row-group pruning, nested column pruning), so the
readers only name the table and leave the plan to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_MEMBERS = "segment_members"
USER_PROFILES = "user_profiles"
USER_DIMS = "user_dims"
AD_BILLING = "ad_billing"
BILLING_LOG_LINES = "billing_log_lines"
EVENT_LINES = "event_lines"
FEATURE_SCHEMA = "feature_schema"
TRAINING_EVENTS = "training_events"
INTEREST_PRIORS = "interest_priors"
CHANNEL_DICT = "channel_dict"
WORD_VECTORS = "word_vectors"
TERM_LISTS = "term_lists"


def table_path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One warehouse table from the tables folder."""
    return spark.read.parquet(table_path(tables, name))


def scan_snapshot(spark: SparkSession, tables: str, name: str, day: str, p_type: str | None = None) -> DataFrame:
    """One day of a day-sliced table; profiles also select the snapshot type.

    The ``p_day``/``p_type`` predicates are pushed to the scan, so only the
    requested slice is read.
    """
    df = read_table(spark, tables, name).where(F.col("p_day") == F.lit(day))
    if p_type is not None:
        df = df.where(F.col("p_type") == F.lit(p_type))
    return df


def term_list(spark: SparkSession, tables: str, list_name: str) -> DataFrame:
    """An ordered term list: ``(ord, term)``."""
    return read_table(spark, tables, TERM_LISTS).where(F.col("list_name") == F.lit(list_name)).select("ord", "term")
