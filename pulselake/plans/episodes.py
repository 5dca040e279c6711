"""Runnable jobs for the ordered per-device and per-patient analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import episodes as ops
from pulselake.sources import tables


def derive_status_changes(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.derive_status_changes(tables(spark, location).device_status_ts, **params)


def device_offline_episodes(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.device_offline_episodes(tables(spark, location).device_status_ts, **params)


def battery_drain_rate(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.battery_drain_rate(tables(spark, location).device_status_ts, **params)


def spo2_desaturation_events(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.spo2_desaturation_events(tables(spark, location).sensor_readings_ts, **params)


def wear_sessions(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.wear_sessions(tables(spark, location).sensor_readings_ts, **params)


def reading_gaps(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.reading_gaps(tables(spark, location).sensor_readings_ts, **params)


def records_with_device_state(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.records_with_device_state(t.health_record, t.device_status_ts, **params)


def device_battery_cycles(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.device_battery_cycles(tables(spark, location).device_status_ts, **params)


def device_handover_history(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.device_handover_history(tables(spark, location).health_record, **params)


def battery_health_trend(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.battery_health_trend(tables(spark, location).device_status_ts, **params)
