"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  The UTC helpers do not depend on the
# session zone, but UTC keeps collected timestamps readable.  AQE re-plans
# joins at runtime, splits skewed partitions and coalesces small ones after
# each shuffle.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Post-shuffle partitions of about 256 MB; large scan splits for Parquet.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by the session's checkpoint setting.

    Jobs that must materialise data (landed batches, lineage cuts, scratch
    tables) write below this folder so that every executor can read it back
    after a loss.  The setting is read, never invented: a session without a
    checkpoint directory is a configuration error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/strata-{purpose}-{uuid.uuid4().hex[:12]}"


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run got from ``new_scratch_dir`` and no longer reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
