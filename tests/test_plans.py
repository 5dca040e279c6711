"""Physical plans: built-in expressions only, filters at the scan, no pairwise joins, top-k where it belongs."""

import pytest

from pulselake.plans import approx, care, clinical, episodes, telemetry

JOBS = {
    **{n: getattr(clinical, n) for n in ["recent_vitals", "daily_heart_rate", "bound_device_status",
                                         "assigned_patients", "unread_notifications", "patient_device_changes",
                                         "doctor_patient_records", "patient_history", "hypertensive_patients",
                                         "hypertensive_patients_by_id", "low_battery_devices",
                                         "device_status_changes"]},
    **{n: getattr(telemetry, n) for n in ["minutely_heart_rate", "daily_battery", "fleet_daily_battery",
                                          "low_spo2_alerts", "network_status_distribution", "network_status_share",
                                          "latest_readings", "latest_readings_per_patient", "hourly_reading_rollup",
                                          "device_uptime_daily", "heart_rate_anomaly_scores",
                                          "heart_rate_hour_heatmap", "patient_daily_sensor_pivot",
                                          "arrival_delay_stats"]},
    **{n: getattr(episodes, n) for n in ["derive_status_changes", "device_offline_episodes", "battery_drain_rate",
                                         "spo2_desaturation_events", "wear_sessions", "reading_gaps",
                                         "records_with_device_state"]},
    **{n: getattr(care, n) for n in ["patient_daily_vitals", "ownership_mismatch", "caregiver_unread_backlog",
                                     "doctor_caseload", "caregiver_alert_routing", "doctor_spo2_alerts",
                                     "cross_store_patient_profile", "patient_user_link", "stale_devices",
                                     "care_hierarchy_totals"]},
    **{n: getattr(approx, n) for n in ["approx_distinct_devices_by_status", "heart_rate_percentiles",
                                       "approx_daily_active_patients"]},
}


def plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_pairwise_join(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_time_window_reaches_the_scan(spark, sf0001):
    text = plan_text(clinical.recent_vitals(spark, sf0001))
    assert "PushedFilters: [IsNotNull(record_time), GreaterThanOrEqual(record_time," in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(telemetry.minutely_heart_rate(spark, sf0001))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "quality_score" not in schema and "sensor_id" not in schema and "unit" not in schema


def test_latest_readings_is_a_top_k(spark, sf0001):
    assert "TakeOrderedAndProject(limit=100" in plan_text(telemetry.latest_readings(spark, sf0001))


@pytest.mark.parametrize("job", [telemetry.network_status_distribution, telemetry.latest_readings_per_patient])
def test_group_limit_applies_before_the_shuffle(spark, sf0001, job):
    assert "WindowGroupLimit" in plan_text(job(spark, sf0001))


def test_category_share_has_no_pairwise_join(spark):
    from pulselake.operators import shaping

    df = spark.createDataFrame([("a", 1), ("b", 3), ("a", 4)], "k string, n int")
    assert "NestedLoopJoin" not in plan_text(shaping.category_share(df, "k", "n"))
