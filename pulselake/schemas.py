"""Declared schemas of the nine input tables.

IDs are text, times are UTC timestamps.  The clinical tables come from a
relational store; the two ``*_ts`` tables are document exports in which a
field may be absent (read as null) and a document may appear more than once
under the same ``_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("user_id", S), ("user_name", S), ("user_age", I),
                ("medical_history", S), ("user_phone", S), ("doctor_id", S))

DOCTOR = _schema(("doctor_id", S), ("doctor_name", S), ("doctor_specialty", S),
                 ("hospital_affiliation", S))

HEALTH_MONITOR_DEVICE = _schema(("device_id", S), ("user_id", S), ("device_type", S),
                                ("battery_level", I), ("network_status", S),
                                ("activation_time", TS))

USER_CAREGIVER_MAPPING = _schema(("mapping_id", S), ("user_id", S), ("caregiver_id", S))

HEALTH_RECORD = _schema(("record_id", S), ("user_id", S), ("device_id", S),
                        ("heart_rate", I), ("systolic_bp", I), ("diastolic_bp", I),
                        ("temperature", D), ("record_time", TS))

NOTIFICATION = _schema(("notification_id", S), ("user_id", S), ("caregiver_id", S),
                       ("notification_type", S), ("content", S), ("send_time", TS),
                       ("read_status", S))

CAREGIVERS = _schema(("caregiver_id", S), ("caregiver_name", S), ("caregiver_phone", S), ("organisation", S))

NOTIFICATION_READ = _schema(("notification_id", S), ("read_time", TS))

DEVICE_STATUS_LOG = _schema(("log_id", S), ("device_id", S), ("old_status", S),
                            ("new_status", S), ("status_change_time", TS))

SENSOR_READINGS_TS = _schema(("_id", S), ("timestamp", TS), ("patient_id", S),
                             ("sensor_id", S), ("data_type", S), ("reading_value", D),
                             ("unit", S), ("quality_score", D))

DEVICE_STATUS_TS = _schema(("_id", S), ("timestamp", TS), ("device_id", S),
                           ("battery_level", I), ("network_status", S))

CLINICAL_TABLES = {
    "users": USERS,
    "doctor": DOCTOR,
    "health_monitor_device": HEALTH_MONITOR_DEVICE,
    "user_caregiver_mapping": USER_CAREGIVER_MAPPING,
    "health_record": HEALTH_RECORD,
    "notification": NOTIFICATION,
    "device_status_log": DEVICE_STATUS_LOG,
}

TIME_SERIES_TABLES = {
    "sensor_readings_ts": SENSOR_READINGS_TS,
    "device_status_ts": DEVICE_STATUS_TS,
}

# Tables of the care organisations: who their caregivers are and when they read notifications.
CARE_TABLES = {"caregivers": CAREGIVERS, "notification_read": NOTIFICATION_READ}

ALL_TABLES = {**CLINICAL_TABLES, **CARE_TABLES, **TIME_SERIES_TABLES}

# Time column of each time series, used for day partitioning.
TIME_COLUMN = {"sensor_readings_ts": "timestamp", "device_status_ts": "timestamp"}
