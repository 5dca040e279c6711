"""Runnable care-team jobs that combine clinical tables with each other and with telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators import accounts, assignment
from pulselake.operators import care as ops
from pulselake.sources import tables, text_index
from pulselake.sources.sinks import new_run_folder


def patient_daily_vitals(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.patient_daily_vitals(tables(spark, location).health_record, **params)


def ownership_mismatch(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.ownership_mismatch(t.health_record, t.health_monitor_device, **params)


def caregiver_unread_backlog(spark: SparkSession, location: str, **params) -> DataFrame:
    return ops.caregiver_unread_backlog(tables(spark, location).notification, **params)


def doctor_caseload(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.doctor_caseload(t.doctor, t.users, t.health_record, **params)


def caregiver_alert_routing(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.caregiver_alert_routing(t.sensor_readings_ts, t.user_caregiver_mapping, **params)


def doctor_spo2_alerts(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.doctor_spo2_alerts(t.sensor_readings_ts, t.users, **params)


def cross_store_patient_profile(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.cross_store_patient_profile(t.users, t.doctor, t.health_monitor_device, t.sensor_readings_ts,
                                           **params)


def patient_user_link(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.patient_user_link(t.users, t.sensor_readings_ts, **params)


def stale_devices(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.stale_devices(t.health_monitor_device, t.device_status_ts, **params)


def care_hierarchy_totals(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.care_hierarchy_totals(t.users, t.doctor, **params)


def caregiver_daily_workload(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.caregiver_daily_workload(t.caregivers, t.user_caregiver_mapping, t.notification,
                                        t.sensor_readings_ts, **params)


def notification_response_time(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.notification_response_time(t.sensor_readings_ts, t.user_caregiver_mapping, t.notification,
                                          t.notification_read, **params)


def alert_delivery_audit(spark: SparkSession, location: str, **params) -> DataFrame:
    t = tables(spark, location)
    return ops.alert_delivery_audit(t.sensor_readings_ts, t.user_caregiver_mapping, t.notification,
                                    t.notification_read, **params)


def care_assignment_plan(spark: SparkSession, location: str) -> DataFrame:
    t = tables(spark, location)
    return assignment.care_assignment_plan(spark, t.user_caregiver_mapping, t.caregivers)


def duplicate_patient_accounts(spark: SparkSession, location: str) -> DataFrame:
    return accounts.duplicate_patient_accounts(tables(spark, location).users)


def clinical_text_search(spark: SparkSession, location: str,
                         searches=("chronic kidney disease", "fall detected", "blood oxygen 85"), index: str | None = None) -> DataFrame:
    """The best 20 histories and notifications for each search, from ``index`` or from a new one."""
    if index is None:
        t = tables(spark, location)
        index = text_index.build_text_index(text_index.clinical_documents(t.users, t.notification),
                                            new_run_folder(spark, "clinical_text_index"))
    return text_index.search_text_index(spark, index, [searches] if isinstance(searches, str) else searches)
