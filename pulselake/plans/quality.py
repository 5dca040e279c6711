"""Runnable data-quality jobs.  Validation jobs store clean and quarantined rows in one pass and return the failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions import one_per_id
from pulselake.operators import quality as ops
from pulselake.sources import tables
from pulselake.sources.sinks import new_run_folder, write_new


def _store_checked(spark: SparkSession, checked: DataFrame, out: str, key: str, time_col: str) -> DataFrame:
    """Write checked rows once, split into ``outcome=clean`` and ``outcome=quarantine``; return the failures."""
    write_new(ops.with_outcome(checked), f"{out}/checked", partition_by=["outcome"])
    stored = spark.read.parquet(f"{out}/checked")
    return ops.failures_of(stored.where(F.col("outcome") == "quarantine"), key, time_col)


def validate_sensor_readings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store sensor documents passing every check under ``checked/outcome=clean`` and the failing ones,
    with their reasons, under ``checked/outcome=quarantine``.  Returns one row per (_id, reason)."""
    docs = one_per_id(tables(spark, location).sensor_readings_ts)
    checked = docs.withColumn("reasons", ops.sensor_reading_reasons())
    out = output or new_run_folder(spark, "validate_sensor_readings")
    return _store_checked(spark, checked, out, "_id", "timestamp")


def validate_health_records(spark: SparkSession, location: str, output: str | None = None,
                            **params) -> DataFrame:
    """Store health records passing every check under ``checked/outcome=clean`` and the failing ones,
    with all their reasons, under ``checked/outcome=quarantine``.  Returns one row per (record_id, reason)."""
    t = tables(spark, location)
    checked = ops.health_record_checked(t.health_record, t.users, t.health_monitor_device, **params)
    out = output or new_run_folder(spark, "validate_health_records")
    return _store_checked(spark, checked, out, "record_id", "record_time")


def dedupe_sensor_readings(spark: SparkSession, location: str) -> DataFrame:
    return ops.dedupe_sensor_readings(tables(spark, location).sensor_readings_ts)


def sensor_quality_report(spark: SparkSession, location: str) -> DataFrame:
    return ops.sensor_quality_report(tables(spark, location).sensor_readings_ts)


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    return ops.orphan_references(tables(spark, location))
