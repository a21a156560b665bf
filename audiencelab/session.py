"""Session helpers: a local session for development and the shared work folder.

Jobs that store intermediate or final tables write them below the work folder,
which is the cluster's checkpoint directory (``spark.checkpoint.dir``). On a
cluster that folder is shared storage, so a lost executor never loses a stored
table. Only a local session without a configured directory gets a fresh
temporary one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "audiencelab") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). A local-mode session without one gets a new
    temporary folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Connect) session has no SparkContext
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="audiencelab-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work folder."""
    return os.path.join(work_dir(spark), "audiencelab", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (reliable checkpoint in the work folder).

    For intermediate tables that later steps read several times: the source
    is scanned once, and a lost executor re-reads the stored table instead of
    recomputing it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
