"""Saved analyses over the clinical tables, one per dashboard question.

Each function takes the input DataFrames and parameters and returns a lazy
DataFrame.  Filters on the parameters and the time window come first so they
reach the Parquet scan; the small filtered side of every join (a user's
devices, a caregiver's mappings, a doctor's patients) is left to adaptive
execution, which broadcasts it when it turns out small and falls back to a
sort-merge join when it does not.  Nothing is broadcast by hint: users and
devices grow with the fleet.

Each analysis has an SQL statement of its result (DuckDB dialect, tables as
views of the same names, default parameters) that the tests run as an
independent check.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions import since, utc_date

HOURS_2 = timedelta(hours=2)
HOURS_24 = timedelta(hours=24)
DAYS_7 = timedelta(days=7)
DAYS_30 = timedelta(days=30)

# Systolic pressure above which a seven-day mean counts as hypertensive.
HYPERTENSIVE_SYSTOLIC = 140
# Battery percentage under which a device counts as low.
LOW_BATTERY_PERCENT = 20

_NOW_SQL = "TIMESTAMPTZ '2026-05-31 00:00:00+00'"


def _owned_records(records: DataFrame, devices: DataFrame, user_id: str) -> DataFrame:
    """Records made on devices the user currently owns; the record's own user_id is ignored."""
    owned = devices.where(F.col("user_id") == F.lit(user_id)).select("device_id")
    return records.join(owned, "device_id", "left_semi")


def recent_vitals(records: DataFrame, devices: DataFrame, user_id: str = "U001",
                  now: datetime | str | None = None, window: timedelta = HOURS_2) -> DataFrame:
    """A patient's vital signs of the last two hours from the devices the patient owns, newest first."""
    recent = records.where(since("record_time", window, now))
    return (_owned_records(recent, devices, user_id)
            .select("heart_rate", "systolic_bp", "diastolic_bp", "temperature", "record_time")
            .orderBy(F.desc("record_time")))


RECENT_VITALS_SQL = f"""
SELECT r.heart_rate, r.systolic_bp, r.diastolic_bp, r.temperature, r.record_time
FROM health_record r
WHERE r.record_time >= {_NOW_SQL} - INTERVAL 2 HOUR
  AND r.device_id IN (SELECT device_id FROM health_monitor_device WHERE user_id = 'U001')
ORDER BY r.record_time DESC
"""


def daily_heart_rate(records: DataFrame, devices: DataFrame, user_id: str = "U001",
                     now: datetime | str | None = None, window: timedelta = DAYS_7) -> DataFrame:
    """Mean heart rate per UTC calendar day over a rolling window, from the devices the patient owns."""
    recent = records.where(since("record_time", window, now)).select("device_id", "record_time", "heart_rate")
    return (_owned_records(recent, devices, user_id)
            .groupBy(utc_date("record_time").alias("record_date"))
            .agg(F.avg("heart_rate").alias("avg_heart_rate"))
            .orderBy("record_date"))


DAILY_HEART_RATE_SQL = f"""
SELECT CAST(timezone('UTC', r.record_time) AS DATE) AS record_date,
       AVG(r.heart_rate) AS avg_heart_rate
FROM health_record r
WHERE r.record_time >= {_NOW_SQL} - INTERVAL 7 DAY
  AND r.device_id IN (SELECT device_id FROM health_monitor_device WHERE user_id = 'U001')
GROUP BY 1
ORDER BY 1
"""


def bound_device_status(devices: DataFrame, user_id: str = "U001", device_id: str = "D001") -> DataFrame:
    """A device's state, returned only when the given patient currently owns it (zero or one row)."""
    return (devices.where((F.col("user_id") == F.lit(user_id)) & (F.col("device_id") == F.lit(device_id)))
            .select("device_type", "battery_level", "network_status", "activation_time"))


BOUND_DEVICE_STATUS_SQL = """
SELECT device_type, battery_level, network_status, activation_time
FROM health_monitor_device
WHERE user_id = 'U001' AND device_id = 'D001'
"""


def assigned_patients(users: DataFrame, mappings: DataFrame, caregiver_id: str = "C001") -> DataFrame:
    """A caregiver's roster; a patient mapped twice appears twice.  Names sort in binary order, nulls last."""
    mine = mappings.where(F.col("caregiver_id") == F.lit(caregiver_id)).select("user_id")
    return (mine.join(users, "user_id")
            .select("user_id", "user_name", "user_age", "medical_history", "user_phone")
            .orderBy(F.asc_nulls_last("user_name")))


ASSIGNED_PATIENTS_SQL = """
SELECT u.user_id, u.user_name, u.user_age, u.medical_history, u.user_phone
FROM users u JOIN user_caregiver_mapping m ON u.user_id = m.user_id
WHERE m.caregiver_id = 'C001'
ORDER BY u.user_name ASC NULLS LAST
"""


def unread_notifications(notifications: DataFrame, users: DataFrame, caregiver_id: str = "C001",
                         notification_id: str | None = None, now: datetime | str | None = None,
                         window: timedelta = HOURS_24) -> DataFrame:
    """Notifications a caregiver has not read from the last 24 hours, with the patient's name.

    Only the exact status ``unread`` matches.
    """
    cond = ((F.col("caregiver_id") == F.lit(caregiver_id)) & (F.col("read_status") == F.lit("unread"))
            & since("send_time", window, now))
    if notification_id is not None:
        cond = cond & (F.col("notification_id") == F.lit(notification_id))
    return (notifications.where(cond)
            .join(users.select("user_id", "user_name"), "user_id")
            .select("notification_id", "notification_type", "content", "send_time", "user_name")
            .orderBy(F.desc("send_time")))


UNREAD_NOTIFICATIONS_SQL = f"""
SELECT n.notification_id, n.notification_type, n.content, n.send_time, u.user_name
FROM notification n JOIN users u ON n.user_id = u.user_id
WHERE n.caregiver_id = 'C001' AND n.read_status = 'unread'
  AND n.send_time >= {_NOW_SQL} - INTERVAL 24 HOUR
ORDER BY n.send_time DESC
"""


def patient_device_changes(logs: DataFrame, devices: DataFrame, users: DataFrame, mappings: DataFrame,
                           caregiver_id: str = "C001", mapping_id: str | None = None,
                           now: datetime | str | None = None, window: timedelta = DAYS_7) -> DataFrame:
    """Status changes of the last seven days on devices owned by a caregiver's patients.

    The chain starts from the caregiver's mappings, the most selective side, and
    reaches the time-filtered log last.  Repeated mappings repeat rows.
    """
    cond = F.col("caregiver_id") == F.lit(caregiver_id)
    if mapping_id is not None:
        cond = cond & (F.col("mapping_id") == F.lit(mapping_id))
    mine = mappings.where(cond).select("user_id")
    patients = mine.join(users.select("user_id", "user_name"), "user_id")
    patient_devices = patients.join(devices.select("device_id", "user_id"), "user_id")
    recent = logs.where(since("status_change_time", window, now))
    return (recent.join(patient_devices, "device_id")
            .select("log_id", "device_id", "old_status", "new_status", "status_change_time", "user_name")
            .orderBy(F.desc("status_change_time")))


PATIENT_DEVICE_CHANGES_SQL = f"""
SELECT l.log_id, l.device_id, l.old_status, l.new_status, l.status_change_time, u.user_name
FROM device_status_log l
JOIN health_monitor_device d ON l.device_id = d.device_id
JOIN users u ON d.user_id = u.user_id
JOIN user_caregiver_mapping m ON m.user_id = u.user_id
WHERE m.caregiver_id = 'C001' AND l.status_change_time >= {_NOW_SQL} - INTERVAL 7 DAY
ORDER BY l.status_change_time DESC
"""


def _doctor_patients(users: DataFrame, doctor_id: str | None) -> DataFrame:
    if doctor_id is None:
        return users.where(F.col("doctor_id").isNotNull())
    return users.where(F.col("doctor_id") == F.lit(doctor_id))


def doctor_patient_records(records: DataFrame, users: DataFrame, doctor_id: str = "Doc001",
                           record_id: str | None = None, now: datetime | str | None = None,
                           window: timedelta = DAYS_30) -> DataFrame:
    """Records of the last 30 days for a doctor's patients, credited by the record's own user_id."""
    cond = since("record_time", window, now)
    if record_id is not None:
        cond = cond & (F.col("record_id") == F.lit(record_id))
    patients = _doctor_patients(users, doctor_id).select("user_id", "user_name")
    return (records.where(cond).join(patients, "user_id")
            .select("user_name", "heart_rate", "systolic_bp", "diastolic_bp", "record_time")
            .orderBy(F.desc("record_time")))


DOCTOR_PATIENT_RECORDS_SQL = f"""
SELECT u.user_name, r.heart_rate, r.systolic_bp, r.diastolic_bp, r.record_time
FROM health_record r JOIN users u ON r.user_id = u.user_id
WHERE u.doctor_id = 'Doc001' AND r.record_time >= {_NOW_SQL} - INTERVAL 30 DAY
ORDER BY r.record_time DESC
"""


def patient_history(users: DataFrame, doctors: DataFrame, user_id: str = "U001",
                    doctor_id: str = "Doc001") -> DataFrame:
    """A patient's medical history with the doctor's details, only if the patient is that doctor's."""
    patient = users.where((F.col("user_id") == F.lit(user_id)) & (F.col("doctor_id") == F.lit(doctor_id)))
    return (patient.join(doctors, "doctor_id")
            .select("user_name", "medical_history", "doctor_name", "doctor_specialty",
                    "hospital_affiliation"))


PATIENT_HISTORY_SQL = """
SELECT u.user_name, u.medical_history, d.doctor_name, d.doctor_specialty, d.hospital_affiliation
FROM users u JOIN doctor d ON u.doctor_id = d.doctor_id
WHERE u.user_id = 'U001' AND u.doctor_id = 'Doc001'
"""


def hypertensive_patients(records: DataFrame, users: DataFrame, doctor_id: str = "Doc001",
                          now: datetime | str | None = None, window: timedelta = DAYS_7,
                          threshold: float = HYPERTENSIVE_SYSTOLIC) -> DataFrame:
    """A doctor's patients whose mean systolic pressure over the window is above the threshold.

    Groups by name as exact text, so namesakes merge; see
    ``hypertensive_patients_by_id`` for one row per patient.
    """
    patients = _doctor_patients(users, doctor_id).select("user_id", "user_name")
    recent = records.where(since("record_time", window, now)).select("user_id", "systolic_bp")
    # Pre-aggregate per patient so a patient with a flood of records reaches the
    # join as one row; integer sums keep the merged mean exact.
    per_user = (recent.join(patients.select("user_id"), "user_id", "left_semi")
                .groupBy("user_id")
                .agg(F.sum("systolic_bp").alias("bp_sum"), F.count("systolic_bp").alias("bp_n")))
    return (per_user.join(patients, "user_id")
            .groupBy("user_name")
            .agg((F.sum("bp_sum") / F.sum("bp_n")).alias("avg_systolic_bp"))
            .where(F.col("avg_systolic_bp") > F.lit(threshold))
            .orderBy(F.desc("avg_systolic_bp")))


HYPERTENSIVE_PATIENTS_SQL = f"""
SELECT u.user_name, AVG(r.systolic_bp) AS avg_systolic_bp
FROM health_record r JOIN users u ON r.user_id = u.user_id
WHERE u.doctor_id = 'Doc001' AND r.record_time >= {_NOW_SQL} - INTERVAL 7 DAY
GROUP BY u.user_name
HAVING AVG(r.systolic_bp) > 140
ORDER BY avg_systolic_bp DESC
"""


def hypertensive_patients_by_id(records: DataFrame, users: DataFrame, doctor_id: str | None = None,
                                now: datetime | str | None = None, window: timedelta = DAYS_7,
                                threshold: float = HYPERTENSIVE_SYSTOLIC) -> DataFrame:
    """Like ``hypertensive_patients`` but one row per patient; namesakes stay apart.

    With no ``doctor_id`` it covers every patient who has a doctor.  The
    aggregate runs on ``user_id`` before the name join, so that join sees one
    row per patient instead of one per record.
    """
    patients = _doctor_patients(users, doctor_id).select("user_id", "user_name", "doctor_id")
    recent = records.where(since("record_time", window, now) & F.col("user_id").isNotNull())
    if doctor_id is not None:
        recent = recent.join(patients.select("user_id"), "user_id", "left_semi")
    per_user = (recent.groupBy("user_id")
                .agg(F.avg("systolic_bp").alias("avg_systolic_bp"),
                     F.count(F.lit(1)).alias("record_count"))
                .where(F.col("avg_systolic_bp") > F.lit(threshold)))
    return (per_user.join(patients, "user_id")
            .select("user_id", "user_name", "doctor_id", "avg_systolic_bp", "record_count"))


HYPERTENSIVE_PATIENTS_BY_ID_SQL = f"""
SELECT u.user_id, u.user_name, u.doctor_id, AVG(r.systolic_bp) AS avg_systolic_bp,
       COUNT(*) AS record_count
FROM health_record r JOIN users u ON r.user_id = u.user_id
WHERE u.doctor_id IS NOT NULL AND r.record_time >= {_NOW_SQL} - INTERVAL 7 DAY
GROUP BY u.user_id, u.user_name, u.doctor_id
HAVING AVG(r.systolic_bp) > 140
"""


def low_battery_devices(devices: DataFrame, users: DataFrame, device_id: str | None = None,
                        threshold: int = LOW_BATTERY_PERCENT) -> DataFrame:
    """Devices with battery strictly under the threshold, with the owner's contact, lowest first."""
    cond = F.col("battery_level") < F.lit(threshold)
    if device_id is not None:
        cond = cond & (F.col("device_id") == F.lit(device_id))
    return (devices.where(cond)
            .join(users.select("user_id", "user_name", "user_phone"), "user_id")
            .select("device_id", "device_type", "battery_level", "user_name", "user_phone")
            .orderBy("battery_level"))


LOW_BATTERY_DEVICES_SQL = """
SELECT d.device_id, d.device_type, d.battery_level, u.user_name, u.user_phone
FROM health_monitor_device d JOIN users u ON d.user_id = u.user_id
WHERE d.battery_level < 20
ORDER BY d.battery_level
"""


def device_status_changes(logs: DataFrame, device_id: str = "D001", now: datetime | str | None = None,
                          window: timedelta = HOURS_24) -> DataFrame:
    """One device's logged status changes of the last 24 hours, newest first."""
    return (logs.where((F.col("device_id") == F.lit(device_id)) & since("status_change_time", window, now))
            .select("device_id", "old_status", "new_status", "status_change_time")
            .orderBy(F.desc("status_change_time")))


DEVICE_STATUS_CHANGES_SQL = f"""
SELECT device_id, old_status, new_status, status_change_time
FROM device_status_log
WHERE device_id = 'D001' AND status_change_time >= {_NOW_SQL} - INTERVAL 24 HOUR
ORDER BY status_change_time DESC
"""
