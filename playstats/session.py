"""Session settings and the shared storage folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: a fixed session time zone (timestamps are
# stored without a zone and must never shift), adaptive execution for
# runtime broadcast decisions, partition coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

LAKE_CONF = "spark.playstats.lakeDir"


def build_session(master: str | None = None, app_name: str = "playstats",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Pin the runtime settings that change results (time zone) or plans."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, RECOMMENDED_CONF[key])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a fresh
    folder of its own; a cluster session without one is a configuration
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise ValueError("spark.checkpoint.dir must name a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="playstats-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_dir(spark: SparkSession) -> str:
    """Root folder for raw, processed, bronze and warehouse outputs.

    ``spark.playstats.lakeDir`` when set, otherwise a folder inside the
    shared checkpoint folder of this application.
    """
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lake"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the lake for one run of a job."""
    return f"{lake_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")
