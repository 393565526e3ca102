"""Session settings and the shared work folder of a job.

Jobs that write intermediate or output tables put them under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system, never a machine-local temporary folder), in a
fresh sub-folder per run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Rows of the log for one task of a step that gathers them by key and may give several rows for each.
ROWS_PER_TASK = 500_000


def build_session(master: str | None = None, app_name: str = "nextbuy", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    A cluster must name one. A local session without one gets a fresh private folder, which is
    recorded in the session so that later jobs of the same session share it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
        folder = tempfile.mkdtemp(prefix="nextbuy-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:  # set once, as parallel fits share it
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_folder(spark), "nextbuy-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` rows to, so that a task holds no more of a larger table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def gathered(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Bring rows of equal ``keys`` together in one of ``tasks`` tasks (default: the session's shuffle partitions)."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def reuse(df: DataFrame) -> DataFrame:
    """Keep a table that several later stages read; lost blocks are rebuilt from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that later stages start from its files."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
