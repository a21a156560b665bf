"""Copy the channel name dictionary between SQL databases over JDBC.

The dictionary is read from the source table and written to the target
table in the given save mode (``overwrite`` replaces the target's rows,
``append`` keeps them). Rows are copied unchanged, repeats and nulls
included. Connection details are arguments; nothing is built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sync_channel_dict(
    spark: SparkSession,
    source_url: str,
    target_url: str,
    source_table: str = "channel_dict",
    target_table: str = "channel_dict",
    mode: str = "overwrite",
    source_properties: dict | None = None,
    target_properties: dict | None = None,
) -> DataFrame:
    """Copy ``source_table`` into ``target_table``; return the target read back."""
    src = spark.read.jdbc(source_url, source_table, properties=source_properties or {})
    src.select("channel_name", "from_id").write.jdbc(target_url, target_table, mode=mode, properties=target_properties or {})
    return spark.read.jdbc(target_url, target_table, properties=target_properties or {}).select("channel_name", "from_id")
