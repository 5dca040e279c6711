"""Keeping an intermediate result in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from pulselake.session import checkpoint_dir


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, computing it once.

    Spark runs a plan twice to checkpoint it, once for the result and once for
    the files.  Holding the rows meanwhile avoids that; the held copy is
    dropped afterwards, and a lost executor only costs its part of it.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.DISK_ONLY)
    saved = held.checkpoint()
    held.unpersist()
    return saved
