"""Runnable time-series jobs: ``job(spark, location, **params)`` over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import levels, overlaps, patterns, similarity, survival
from pulselake.operators import telemetry as ops
from pulselake.sources import tables


def minutely_heart_rate(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.minutely_heart_rate(tables(spark, location).sensor_readings_ts, **params)


def daily_battery(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.daily_battery(tables(spark, location).device_status_ts, **params)


def fleet_daily_battery(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.fleet_daily_battery(tables(spark, location).device_status_ts, **params)


def low_spo2_alerts(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.low_spo2_alerts(tables(spark, location).sensor_readings_ts, **params)


def network_status_distribution(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.network_status_distribution(tables(spark, location).device_status_ts, **params)


def network_status_share(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.network_status_share(tables(spark, location).device_status_ts, **params)


def latest_readings(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.latest_readings(tables(spark, location).sensor_readings_ts, **params)


def latest_readings_per_patient(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.latest_readings_per_patient(tables(spark, location).sensor_readings_ts, **params)


def hourly_reading_rollup(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.hourly_reading_rollup(tables(spark, location).sensor_readings_ts, **params)


def device_uptime_daily(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.device_uptime_daily(tables(spark, location).device_status_ts, **params)


def heart_rate_anomaly_scores(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.heart_rate_anomaly_scores(tables(spark, location).sensor_readings_ts, **params)


def heart_rate_hour_heatmap(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.heart_rate_hour_heatmap(tables(spark, location).sensor_readings_ts, **params)


def patient_daily_sensor_pivot(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.patient_daily_sensor_pivot(tables(spark, location).sensor_readings_ts, **params)


def arrival_delay_stats(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.arrival_delay_stats(tables(spark, location).sensor_readings_ts, **params)


def similar_patients(spark: SparkSession, location: str, **params) -> DataFrame:
    return similarity.similar_patients(tables(spark, location).sensor_readings_ts, **params)


def heart_rate_level_shifts(spark: SparkSession, location: str, **params) -> DataFrame:
    return levels.heart_rate_level_shifts(tables(spark, location).sensor_readings_ts, **params)


def concurrent_sensor_sessions(spark: SparkSession, location: str, **params) -> DataFrame:
    return overlaps.concurrent_sensor_sessions(tables(spark, location).sensor_readings_ts, **params)


def device_survival_curves(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return survival.device_survival_curves(t.device_status_ts, t.health_monitor_device, **params)


def status_patterns_before_offline(spark: SparkSession, location: str, **params) -> DataFrame:
    return patterns.status_patterns_before_offline(tables(spark, location).device_status_ts, **params)
