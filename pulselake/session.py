"""Session settings the analyses rely on.

All day, hour and minute boundaries are UTC.  The expressions in
``pulselake.functions`` compute them from epoch microseconds so they do not
depend on the session zone, but results that print timestamps still read best
with the session pinned to UTC, which ``build_session`` does.
"""

from __future__ import annotations

import os
import warnings
from datetime import datetime, timezone
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# The default clock of the saved queries: time windows such as "the last
# 24 hours" end here unless the caller passes another ``now``.
DEFAULT_NOW = datetime(2026, 5, 31, 0, 0, 0, tzinfo=timezone.utc)

# Folder of checkpoints under the output root, for sessions that name none.
OWN_CHECKPOINTS = "_checkpoints"

# Settings every job wants: UTC, adaptive execution with skew-join splitting
# and partition coalescing, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove a checkpoint once nothing refers to it, so that continuous jobs do not fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pulselake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster leave ``master`` as None so spark-submit decides; extra
    ``conf`` entries (shuffle partitions, checkpoint folder) override the
    defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there.  The folder must be visible to
    every executor; when the setting is missing the library falls back to a
    folder under the output root.  That is the SQL warehouse unless set, so on
    a cluster one of the three settings must name shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/{OWN_CHECKPOINTS}"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Where jobs that store results write when the caller names no folder.

    ``spark.pulselake.output.dir`` if set, else the SQL warehouse folder.  By
    default that lies in the working folder of the driver, where a cluster's
    executors would each write to their own disk.  There, results go to the shared
    checkpoint folder, with a warning.  If none is set, the warehouse is all that is
    left, and the warning says that executors must share it.
    """
    root = spark.conf.get("spark.pulselake.output.dir", None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if runs_on_one_machine(spark.sparkContext.master) or not is_default_warehouse(spark, warehouse):
        return warehouse
    shared = _named_checkpoint_dir(spark)
    root = f"{shared}/pulselake" if shared else warehouse
    warnings.warn(f"results go to {root}, which all executors must share; set spark.pulselake.output.dir or "
                  "spark.sql.warehouse.dir to shared storage to keep them elsewhere", stacklevel=2)
    return root


def _named_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder that the session's settings or its user named, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    # Spark makes a folder of its own for each session inside the one that was named.
    folder = os.path.dirname(spark.sparkContext.getCheckpointDir() or "")
    return folder if folder and os.path.basename(folder) != OWN_CHECKPOINTS else None


def runs_on_one_machine(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def is_default_warehouse(spark: SparkSession, folder: str) -> bool:
    # Spark takes the folder its JVM started in, which Python may have left since.
    started_in = spark.sparkContext._jvm.System.getProperty("user.dir")
    return urlsplit(folder).path == os.path.join(started_in, "spark-warehouse")
