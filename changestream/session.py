"""Session settings and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or report tables put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach and which survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads the session's checkpoint folder.  Only a local session without one
    gets a fresh folder of its own; on a cluster an unset folder is an error,
    because a machine-local folder would not be visible to other executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) "
            "before running jobs that write intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="changestream-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def builder(app_name: str = "changestream", master: str | None = None):
    """A session builder with the settings these jobs are tuned for: adaptive
    execution (partition coalescing and skew-join splitting), UTC session
    time and no web UI.  Callers add cluster-specific settings."""
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b
