"""Shared plumbing of the streaming jobs: sources, sinks and the run loop.

Sources are Parquet tables read as file streams. Running aggregates are kept
in Structured Streaming state and emitted in update mode to a *changelog*:
each micro-batch writes its changed rows to its own ``batch=<id>`` folder, so
a batch replayed after a restart overwrites itself instead of adding rows,
and the current table is the newest row per key. Progress (offsets, commits,
state) lives in the query's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from audiencelab.sources import tables as T

# State in RocksDB lies on disk, so it may outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

# Every call of a Python state function costs about as much as updating dozens of users, so users
# share their states: this many, each with its part of the users. A batch rewrites the states of its users whole.
USER_GROUPS = 16_384


def table_stream(spark: SparkSession, tables: str, name: str, files_per_trigger: int | None = None, source: str | None = None) -> DataFrame:
    """A table read as a stream of its Parquet files.

    By default this is ``<tables>/<name>.parquet``, a file or a folder of part
    files (a pattern, since a stream's source may otherwise be no single file);
    ``source`` names a folder of Parquet files instead (a
    landing folder where new files keep arriving).
    """
    schema = T.read_table(spark, tables, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if source is not None:
        return reader.parquet(source)
    return reader.parquet(f"{T.table_path(tables, name)[:-1]}[t]")


def by_user_group(rows: DataFrame) -> GroupedData:
    """Rows with a ``userid``, grouped by the state that keeps their user."""
    return rows.withColumn("user_group", F.pmod(F.xxhash64("userid"), F.lit(USER_GROUPS))).groupBy("user_group")


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop (the same query resumes from its checkpoint)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside the ``with`` block keep their state in RocksDB; the session's own choice comes back after it."""
    previous = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.set(STATE_STORE_KEY, STATE_STORE)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, previous)


def changelog_writer(path: str):
    """``foreachBatch`` function writing each micro-batch's changed rows to ``path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_rows(changes: DataFrame, keys: Sequence[str], version: str = "batch") -> DataFrame:
    """The newest row per key of a changelog (null keys group together)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", version)


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All changes written so far; none when nothing has arrived yet."""
    schema += ", batch bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
