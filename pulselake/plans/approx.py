"""Runnable jobs for approximate aggregates and care-network components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import approx as ops
from pulselake.operators import graph
from pulselake.session import output_root
from pulselake.sources import quantiles, tables
from pulselake.sources.ingest import location_key

# A week, a month and a quarter.
REPORTED_WINDOWS = (("2026-03-02", "2026-03-08"), ("2026-05-01", "2026-05-30"), ("2026-03-02", "2026-05-30"))


def approx_distinct_devices_by_status(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.approx_distinct_devices_by_status(tables(spark, location).device_status_ts, **params)


def heart_rate_percentiles(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.heart_rate_percentiles(tables(spark, location).sensor_readings_ts, **params)


def approx_daily_active_patients(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.approx_daily_active_patients(tables(spark, location).sensor_readings_ts, **params)


def caregiver_components(spark: SparkSession, location: str) -> DataFrame:
    return graph.caregiver_components(spark, tables(spark, location).user_caregiver_mapping)


def vitals_quantiles_any_window(spark: SparkSession, location: str, windows=REPORTED_WINDOWS, folder: str | None = None) -> DataFrame:
    """Quantiles of every vital sign per window of days; first renews the stored summaries of days that changed."""
    folder = folder or f"{output_root(spark)}/vitals_summaries/{location_key(location)}"
    quantiles.refresh_day_summaries(spark, tables(spark, location).sensor_readings_ts, folder)
    return quantiles.window_quantiles(spark, folder, windows)
