"""Session settings the jobs rely on, and the shared work folder of the cluster."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings every job needs whatever the cluster: UTC (the port's own zone, and the zone that
# naive timestamps are read in), adaptive execution with skew handling and partition
# coalescing, and dynamic partition overwrite for day replacement. Python workers get their rows in
# batches of at most 4 MB, so that a task with many saved pages takes no more memory than one with few.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session supplied by the caller."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "quayside",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from `spark.checkpoint.dir`; jobs never fall back to a machine-local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            value = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:
            value = None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's intermediate output."""
    return posixpath.join(shared_dir(spark), "quayside", f"{label}-{uuid.uuid4().hex[:12]}")
