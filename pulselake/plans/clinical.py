"""Runnable clinical jobs: ``job(spark, location, **params)`` over a folder of tables.

Each job reads only the tables its analysis needs, with declared schemas,
and returns the lazy result; the caller decides whether to show, collect or
write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import clinical as ops
from pulselake.sources import tables


def recent_vitals(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.recent_vitals(t.health_record, t.health_monitor_device, **params)


def daily_heart_rate(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.daily_heart_rate(t.health_record, t.health_monitor_device, **params)


def bound_device_status(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.bound_device_status(tables(spark, location).health_monitor_device, **params)


def assigned_patients(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.assigned_patients(t.users, t.user_caregiver_mapping, **params)


def unread_notifications(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.unread_notifications(t.notification, t.users, **params)


def patient_device_changes(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.patient_device_changes(t.device_status_log, t.health_monitor_device, t.users,
                                      t.user_caregiver_mapping, **params)


def doctor_patient_records(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.doctor_patient_records(t.health_record, t.users, **params)


def patient_history(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.patient_history(t.users, t.doctor, **params)


def hypertensive_patients(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.hypertensive_patients(t.health_record, t.users, **params)


def hypertensive_patients_by_id(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.hypertensive_patients_by_id(t.health_record, t.users, **params)


def low_battery_devices(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.low_battery_devices(t.health_monitor_device, t.users, **params)


def device_status_changes(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.device_status_changes(tables(spark, location).device_status_log, **params)
