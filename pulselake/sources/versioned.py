"""Bucketed tables whose buckets are replaced without ever being incomplete.

New rows of a bucket are written as a new version beside the old one.  The list
of switches, appended last in one commit, puts them in force.  A job that stops
in between leaves the old rows in force, and a repeated run writes a version of
its own.  Earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.sources.tables import read_if_exists


def current_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The version in force of each bucket (one entry per bucket)."""
    switches = read_if_exists(spark, f"{path}/switches")
    if switches is None:
        return {}
    return {r.bucket: r.version for r in switches.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def rows_in_force(spark: SparkSession, path: str, versions: dict[int, str]) -> DataFrame | None:
    """The rows in force; folders of versions that no bucket uses any more are not opened."""
    used = ",".join(sorted(set(versions.values())))
    rows = read_if_exists(spark, f"{path}/rows/version={{{used}}}", f"{path}/rows") if versions else None
    if rows is None:
        return None
    in_force = [f"{bucket}/{version}" for bucket, version in versions.items()]
    return rows.where(F.concat_ws("/", F.col("bucket").cast("string"), "version").isin(in_force))


def replace_buckets(spark: SparkSession, rows: DataFrame, path: str, buckets: list[int],
                    versions: dict[int, str]) -> dict[int, str]:
    """Make ``rows`` (with their ``bucket``) all that the given buckets hold; returns the versions now in force."""
    number = max((int(version.split("-")[0]) for version in versions.values()), default=0) + 1
    version = f"{number:012d}-{uuid.uuid4().hex}"
    (rows.withColumn("version", F.lit(version)).hint("rebalance", "bucket")
     .write.mode("append").partitionBy("version", "bucket").parquet(f"{path}/rows"))
    put_in_force(spark, path, buckets, version)
    return versions | dict.fromkeys(buckets, version)


def put_in_force(spark: SparkSession, path: str, buckets: list[int], version: str) -> None:
    switches = spark.createDataFrame([(bucket, version) for bucket in buckets], "bucket int, version string")
    switches.coalesce(1).write.mode("append").parquet(f"{path}/switches")
