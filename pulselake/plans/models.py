"""Runnable predictive jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import models as ops
from pulselake.sources import tables


def hypertension_risk_model(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return ops.hypertension_risk_model(t.users, t.health_record)


def battery_depletion_forecast(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.battery_depletion_forecast(t.device_status_ts, t.health_monitor_device, **params)


def device_offline_prediction(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.device_offline_prediction(t.device_status_ts, t.health_monitor_device, **params)


def vitals_clustering(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.vitals_clustering(t.sensor_readings_ts, t.health_record, **params)


def heart_rate_forecast(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.heart_rate_forecast(tables(spark, location).sensor_readings_ts, **params)
