"""When each value of a user attribute held, kept as a history that grows by a day at a time.

The history is a folder of numbered parts. A part holds the runs that its day ended
and the runs open on that day; ``versions`` lists the parts that are complete. A new
day reads the last open runs and adds one part. Nothing is rewritten, and a part whose
job stopped early isn't listed and doesn't count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from audiencelab.plans.segments import attribute_rows
from audiencelab.session import run_folder
from audiencelab.sources import tables as T

RUN = ["user_id", "attribute", "value"]
ENDED = "user_id string, attribute string, value string, valid_from string, valid_to string"
OPEN = "user_id string, attribute string, value string, valid_from string"


def _held(dims: DataFrame) -> DataFrame:
    """Distinct ``(user_id, attribute, value, p_day)`` of the values that aren't null."""
    return attribute_rows(dims).where("value is not null").select(*RUN, "p_day").distinct()


def value_runs(dims: DataFrame) -> DataFrame:
    """``(user_id, attribute, value, valid_from, valid_to)``: unbroken runs over the snapshot days of ``dims``.

    ``valid_to`` is null for runs that reach the latest day. Days follow each
    other in text order; one without the user ends the user's runs.
    """
    days = dims.select("p_day").distinct().withColumn("n", F.row_number().over(Window.orderBy("p_day")))  # one row per day
    latest = days.agg(F.max("p_day").alias("latest"))
    place = F.row_number().over(Window.partitionBy(*RUN).orderBy("n"))
    runs = _held(dims).join(days, "p_day").withColumn("run", F.col("n") - place).groupBy(*RUN, "run").agg(
        F.min("p_day").alias("valid_from"), F.max("p_day").alias("last"))
    return runs.join(F.broadcast(latest)).select(*RUN, "valid_from", F.when(F.col("last") < F.col("latest"), F.col("last")).alias("valid_to"))


def _versions(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(day, part)`` of the complete parts by day: one row for each day added."""
    return sorted((r["day"], r["part"]) for r in spark.read.schema("day string, part string").parquet(f"{root}/versions").collect())


def _add_part(spark: SparkSession, root: str, day: str, ended: DataFrame, still_open: DataFrame) -> None:
    part = uuid.uuid4().hex
    ended.write.parquet(f"{root}/{part}/ended")
    still_open.write.parquet(f"{root}/{part}/open")
    spark.createDataFrame([(day, part)], "day string, part string").coalesce(1).write.mode("append").parquet(f"{root}/versions")


def start_history(dims: DataFrame, root: str) -> None:
    """Write the history of all snapshot days of ``dims``, which has at least one row, to the new folder ``root``."""
    runs = value_runs(dims)
    day = dims.agg(F.max("p_day")).first()[0]
    _add_part(dims.sparkSession, root, day, runs.where("valid_to is not null"), runs.where("valid_to is null").drop("valid_to"))


def extend_history(snapshot: DataFrame, root: str, day: str) -> None:
    """Add the snapshot of a later ``day`` to the history in ``root``.

    A day that the history has already is left as it is, so a repeated call
    changes nothing. An earlier day that it lacks is an error.
    """
    spark, versions = snapshot.sparkSession, _versions(snapshot.sparkSession, root)
    last, part = versions[-1]
    if day in {d for d, _ in versions}:
        return
    if day < last:
        raise ValueError(f"the history already reaches {last}; {day} can't be added")
    before = spark.read.schema(OPEN).parquet(f"{root}/{part}/open")
    now = _held(snapshot.where(F.col("p_day") == day)).drop("p_day")
    ended = before.join(now, RUN, "left_anti").select("*", F.lit(last).alias("valid_to"))
    still_open = now.join(before, RUN, "left").select(*RUN, F.coalesce("valid_from", F.lit(day)).alias("valid_from"))
    _add_part(spark, root, day, ended, still_open)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, attribute, value, valid_from, valid_to)``; ``valid_to`` is null for what holds on the latest day."""
    parts = [part for _, part in _versions(spark, root)]
    ended = spark.read.schema(ENDED).parquet(*[f"{root}/{part}/ended" for part in parts])
    latest = spark.read.schema(OPEN).parquet(f"{root}/{parts[-1]}/open")
    return ended.union(latest.withColumn("valid_to", F.lit(None).cast("string")))


def user_dim_history(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """When each attribute value of each user held, written as a history that later days extend."""
    dims, root = T.read_table(spark, tables, T.USER_DIMS), out or run_folder(spark, "user_dim_history")
    if dims.isEmpty():
        return spark.createDataFrame([], ENDED)
    start_history(dims, root)
    return read_history(spark, root)


USER_DIM_HISTORY_SQL = """
WITH days AS (SELECT p_day, row_number() OVER (ORDER BY p_day) AS n FROM (SELECT DISTINCT p_day FROM user_dims)
), held AS (
  SELECT DISTINCT user_id, attribute, value, n
  FROM (UNPIVOT (SELECT user_id, p_day, city, province, region, depth::VARCHAR AS depth, age::VARCHAR AS age, gender, platform FROM user_dims)
        ON city, province, region, depth, age, gender, platform INTO NAME attribute VALUE value) JOIN days USING (p_day)
), runs AS (
  SELECT user_id, attribute, value, min(n) AS a, max(n) AS b
  FROM (SELECT *, n - row_number() OVER (PARTITION BY user_id, attribute, value ORDER BY n) AS run FROM held) GROUP BY user_id, attribute, value, run
)
SELECT user_id, attribute, value, f.p_day AS valid_from, CASE WHEN b < (SELECT max(n) FROM days) THEN t.p_day END AS valid_to
FROM runs JOIN days f ON f.n = a JOIN days t ON t.n = b
"""
