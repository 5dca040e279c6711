"""Erasure, research extracts, export import, chart points and the alert audit on rows made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from pulselake import schemas
from pulselake.operators import care
from pulselake.plans.charts import dashboard_chart_data

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def table(spark, name, rows):
    """Rows given as dicts; fields left out are null."""
    schema = schemas.ALL_TABLES[name]
    return spark.createDataFrame([tuple(row.get(field) for field in schema.fieldNames()) for row in rows], schema)


def reading(doc_id, minutes, patient, value, kind="blood_oxygen"):
    return {"_id": doc_id, "timestamp": at(minutes), "patient_id": patient, "data_type": kind, "reading_value": value}


def test_audit_gives_each_notification_to_the_latest_episode(spark):
    readings = table(spark, "sensor_readings_ts", [
        reading("a1", 0, "PAT_001", 90.0), reading("a1", 0, "PAT_001", 90.0), reading("a2", 1, "PAT_001", 92.0),
        reading("a3", 10, "PAT_001", 91.9), reading("b1", 0, "PAT_1", 80.0), reading("x1", 5, "guest", 85.0)])
    mappings = table(spark, "user_caregiver_mapping", [
        {"mapping_id": str(i), "user_id": user, "caregiver_id": caregiver}
        for i, (user, caregiver) in enumerate([("U001", "C1"), ("U001", "C1"), ("U001", "C2"), ("U1", None)])])
    sent = [("n1", "C1", -1, "low_spo2"), ("n2", "C1", 3, "LOW_SpO2"), ("n3", "C1", 3, "low_spo2"), ("n4", "C1", 2, "battery"),
            ("n5", "C2", 10, "low_spo2"), ("n6", "C1", 9.99, "low_spo2")]
    notifications = table(spark, "notification", [
        {"notification_id": name, "user_id": "U001", "caregiver_id": caregiver, "send_time": at(minutes),
         "notification_type": kind} for name, caregiver, minutes, kind in sent])
    reads = table(spark, "notification_read", [{"notification_id": "n2", "read_time": at(20)}])
    rows = care.alert_delivery_audit(readings, mappings, notifications, reads).collect()
    assert sorted((r.start_id, r.caregiver_id or "", r.notification_id, r.read_time is not None) for r in rows) == [
        ("a1", "C1", "n2", True), ("a1", "C2", None, False), ("a3", "C1", None, False), ("a3", "C2", "n5", False),
        ("b1", "", None, False), ("x1", "", None, False)]


def test_chart_points(spark, sf0001):
    rows = dashboard_chart_data(spark, sf0001).collect()
    by_type = {kind: [r for r in rows if r.chart_type == kind] for kind in ("line", "bar", "pie")}
    assert sum(r.share for r in by_type["pie"]) == pytest.approx(1)
    assert all(r.x_time is not None and r.label is None and r.share is None for r in by_type["line"])
    assert all(r.x_time is None and r.series is None for r in by_type["bar"] + by_type["pie"])
    assert {r.series for r in rows if r.query_name == "daily_battery"} == {"D001"}
