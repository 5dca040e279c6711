"""Stored tables: ingestion holds each document once across reruns; the device merge is idempotent."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pulselake.sources import versioned
from pulselake.sources import ingest, versioned

from oracle import assert_same_rows


def test_load_sensor_readings_once_per_id_across_reruns(spark, sf0001, scratch):
    path = os.path.join(scratch, "ingest-sensor")
    first = ingest.load_sensor_readings(spark, sf0001, path)
    n_first = first.count()
    src = spark.read.parquet(f"{sf0001}/sensor_readings_ts.parquet")
    assert n_first == src.select("_id").distinct().count()
    again = ingest.load_sensor_readings(spark, sf0001, path)
    assert again.count() == n_first
    assert again.groupBy("_id").count().where("count > 1").count() == 0
    assert set(again.columns) == set(src.columns) | {"reading_date"}
    wrong = again.where(F.col("reading_date") != F.to_date("timestamp")).count()
    assert wrong == 0


def test_rerun_after_partial_load_fills_the_gap(spark, sf0001, scratch):
    path = os.path.join(scratch, "ingest-status")
    src = spark.read.parquet(f"{sf0001}/device_status_ts.parquet")
    # A first run that stopped part-way: only some documents were stored.
    partial = src.where(F.col("_id") < F.lit("69b"))
    ingest.ingest_documents(spark, partial, path, "status_date")
    stored = ingest.load_device_status(spark, sf0001, path)
    assert stored.count() == src.select("_id").distinct().count()
    assert stored.select("_id").distinct().count() == stored.count()


def test_load_clinical_tables_report(spark, sf001):
    report = ingest.load_clinical_tables(spark, sf001, database="clinical_test")
    assert_same_rows(report, sf001, ingest.LOAD_CLINICAL_TABLES_SQL)
    assert spark.table("clinical_test.users").count() == spark.read.parquet(f"{sf001}/users.parquet").count()


def test_dataset_overview(spark, sf001):
    row = ingest.dataset_overview(spark, sf001).collect()[0]
    docs = sum(spark.read.parquet(f"{sf001}/{t}.parquet").select("_id").distinct().count()
               for t in ("sensor_readings_ts", "device_status_ts"))
    size = sum(os.path.getsize(f"{sf001}/{t}.parquet") for t in ("sensor_readings_ts", "device_status_ts"))
    assert row.collections == 2
    assert row.total_docs == docs
    assert row.storage_mb == round(size / 1024 / 1024, 1)


def test_upsert_device_state_matches_sql_and_is_idempotent(spark, sf001, scratch):
    path = os.path.join(scratch, "device-state")
    merged = ingest.upsert_device_state(spark, sf001, path)
    assert_same_rows(merged, sf001, ingest.UPSERT_DEVICE_STATE_SQL)
    files_before = sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs)
    again = ingest.upsert_device_state(spark, sf001, path)
    files_after = sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs)
    assert files_before == files_after
    assert_same_rows(again, sf001, ingest.UPSERT_DEVICE_STATE_SQL)


def _device_merge(spark, path, devices, reports):
    devices = spark.createDataFrame(devices, "device_id string, user_id string, device_type string, battery_level int, "
                                             "network_status string, activation_time timestamp")
    status = spark.createDataFrame(reports, "_id string, timestamp timestamp, device_id string, battery_level int, "
                                            "network_status string")
    merged = ingest.merge_device_state(spark, devices, status, path, buckets=4)
    return {r.device_id: (r.user_id, r.battery_level, r.network_status, r.status_time) for r in merged.collect()}


def test_device_merge_follows_owners_and_ignores_older_exports(spark, scratch):
    path = os.path.join(scratch, "device-merge")
    old, new = datetime(2026, 5, 1), datetime(2026, 5, 11)
    first = _device_merge(spark, path, [("D1", "U1", "watch", 50, None, None)], [("b", new, "D1", 80, None)])
    assert first == {"D1": ("U1", 80, None, new)}
    # The owner changed, D2 is new, and the older export adds a status but no newer battery.
    second = _device_merge(spark, path, [("D1", "U2", "watch", 50, None, None), ("D2", "U1", None, 7, "online", None)],
                           [("a", old, "D1", 30, "offline"), ("c", old, "D3", None, "online")])
    assert second == {"D1": ("U2", 80, "offline", new), "D2": ("U1", 7, "online", None),
                      "D3": (None, None, "online", old)}


def test_device_merge_stopped_before_the_switch_keeps_the_old_table(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "device-merge-stop")
    t0 = datetime(2026, 5, 1)
    device = [("D1", "U1", "watch", 50, None, None)]
    _device_merge(spark, path, device, [("a", t0, "D1", 80, "online")])
    before = versioned.current_versions(spark, path)
    with monkeypatch.context() as stop:
        real = spark.createDataFrame

        def fail_at_switch(data, schema):
            if schema == "bucket int, version string":
                raise RuntimeError("stopped")
            return real(data, schema)

        stop.setattr(spark, "createDataFrame", fail_at_switch)
        with pytest.raises(RuntimeError):
            _device_merge(spark, path, device, [("b", datetime(2026, 5, 2), "D1", 60, "online")])
    assert versioned.current_versions(spark, path) == before
    assert [r.battery_level for r in versioned.rows_in_force(spark, path, before).collect()] == [80]
    rerun = _device_merge(spark, path, device, [("b", datetime(2026, 5, 2), "D1", 60, "online")])
    assert rerun == {"D1": ("U1", 60, "online", datetime(2026, 5, 2))}


def test_new_documents_are_looked_up_only_in_their_own_days(spark, sf0001, scratch):
    path = os.path.join(scratch, "ingest-pruned")
    stored = ingest.load_device_status(spark, sf0001, path)
    day = stored.where("status_date = date'2026-04-01'")
    plan = ingest.not_stored(day, spark.read.parquet(path), "status_date")._jdf.queryExecution().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert len(filters) >= 2 and all("2026-04-01" in line for line in filters)
    assert ingest.not_stored(day, spark.read.parquet(path), "status_date").isEmpty()


def test_loaded_readings_match_reference_sql(spark, sf001, scratch):
    stored = ingest.load_sensor_readings(spark, sf001, os.path.join(scratch, "ingest-sensor-001"))
    assert_same_rows(stored, sf001, ingest.LOAD_SENSOR_READINGS_SQL)


def test_validation_stores_clean_and_quarantined_parts(spark, sf001, scratch):
    from pulselake.plans import quality

    out = os.path.join(scratch, "validate-records")
    failures = quality.validate_health_records(spark, sf001, output=out)
    checked = spark.read.parquet(os.path.join(out, "checked"))
    records = spark.read.parquet(f"{sf001}/health_record.parquet")
    assert checked.count() == records.count()
    clean = checked.where("outcome = 'clean'")
    assert clean.where(F.size("reasons") > 0).count() == 0
    failing_ids = failures.select("record_id").distinct()
    assert failing_ids.count() == checked.where("outcome = 'quarantine'").count()
    assert clean.join(failing_ids, "record_id").count() == 0


def test_json_export_reads_absent_fields_as_null(spark, scratch):
    from pulselake.operators import telemetry
    from pulselake.sources import load_collection

    folder = os.path.join(scratch, "export", "sensor_readings_ts")
    os.makedirs(folder)
    # Made-up documents for the test; the second lacks reading_value and unit entirely.
    docs = [
        '{"_id": "6a000001a15c00003e000001", "timestamp": "2026-05-01T10:00:05Z", "patient_id": "PAT_001",'
        ' "sensor_id": "HR_SENSOR_001", "data_type": "heart_rate", "reading_value": 80, "unit": "bpm",'
        ' "quality_score": 0.9}',
        '{"_id": "6a000002a15c00003e000002", "timestamp": "2026-05-01T10:00:25Z", "patient_id": "PAT_001",'
        ' "sensor_id": "HR_SENSOR_001", "data_type": "heart_rate", "quality_score": 0.8}',
        '{"_id": "6a000003a15c00003e000003", "timestamp": "2026-05-01T10:00:45Z", "patient_id": "PAT_001",'
        ' "sensor_id": "HR_SENSOR_001", "data_type": "heart_rate", "reading_value": 90, "unit": "bpm",'
        ' "quality_score": null}',
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(docs) + "\n")
    readings = load_collection(spark, os.path.join(scratch, "export"), "sensor_readings_ts", fmt="json")
    assert readings.where(F.col("reading_value").isNull()).count() == 1
    row = telemetry.minutely_heart_rate(readings, "PAT_001").collect()[0]
    assert (row.avg_hr, row.data_count) == (85.0, 2)


def test_raw_documents_count_explicit_nulls_but_not_absent_fields(spark, scratch):
    from pulselake.operators import telemetry
    from pulselake.sources import load_raw_documents

    folder = os.path.join(scratch, "raw-export")
    os.makedirs(folder)
    # Made-up documents for the test, all in one minute: 80, 90, an explicit null, and no reading_value field.
    head = '"patient_id": "PAT_001", "sensor_id": "S1", "data_type": "heart_rate", "unit": "bpm"'
    docs = [f'{{"_id": "6a00000{i}a15c00003e00000{i}", "timestamp": "2026-05-01T10:00:0{i}Z", {head}{extra}}}'
            for i, extra in enumerate([', "reading_value": 80', ', "reading_value": 90', ', "reading_value": null', ''])]
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(docs) + "\n")
    raw = load_raw_documents(spark, folder, "sensor_readings_ts")
    row = telemetry.minutely_heart_rate_raw(raw, "PAT_001").collect()[0]
    assert (row.avg_hr, row.data_count) == (85.0, 3)
    typed = telemetry.minutely_heart_rate(raw.drop("doc"), "PAT_001").collect()[0]
    assert (typed.avg_hr, typed.data_count) == (85.0, 2)


def test_declared_schema_check_fails_on_missing_or_unreadable_column(spark, sf0001, scratch):
    import pytest

    from pulselake.sources.ingest import read_declared

    bad = os.path.join(scratch, "bad-tables")
    users = spark.read.parquet(f"{sf0001}/users.parquet")
    users.drop("user_phone").write.parquet(os.path.join(bad, "users.parquet"))
    users.withColumn("user_age", F.col("user_age").cast("string")).write.parquet(os.path.join(bad, "x", "users.parquet"))
    with pytest.raises(ValueError, match="user_phone is missing"):
        read_declared(spark, bad, "users")
    with pytest.raises(ValueError, match="user_age is string"):
        read_declared(spark, os.path.join(bad, "x"), "users")
    assert read_declared(spark, sf0001, "users").count() == users.count()


def test_ingested_folder_is_a_location_for_unique_analyses(spark, sf001, scratch):
    from pulselake.operators.telemetry import LOW_SPO2_ALERTS_SQL, NETWORK_STATUS_DISTRIBUTION_SQL
    from pulselake.plans import telemetry

    lake = os.path.join(scratch, "lake")
    ingest.load_sensor_readings(spark, sf001, os.path.join(lake, "sensor_readings_ts.parquet"))
    ingest.load_device_status(spark, sf001, os.path.join(lake, "device_status_ts.parquet"))
    alerts = telemetry.low_spo2_alerts(spark, lake, unique=True)
    assert "Exchange hashpartitioning(_id" not in alerts._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(alerts, sf001, LOW_SPO2_ALERTS_SQL)
    assert_same_rows(telemetry.network_status_distribution(spark, lake, unique=True), sf001,
                     NETWORK_STATUS_DISTRIBUTION_SQL)


def test_time_window_prunes_day_partitions_of_ingested_tables(spark, sf0001, scratch):
    from datetime import datetime, timezone

    from pulselake.functions import time_window

    path = os.path.join(scratch, "lake-prune", "sensor_readings_ts.parquet")
    stored = ingest.load_sensor_readings(spark, sf0001, path)
    start = datetime(2026, 5, 20, tzinfo=timezone.utc)
    window = time_window(spark.read.parquet(path), "timestamp", start)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_date" in plan and "reading_date" in plan.split("PartitionFilters")[1][:200]
    assert window.count() == stored.where(F.col("timestamp") >= F.lit(start)).count()


def test_only_versions_in_force_are_opened(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = lambda value, *buckets: spark.createDataFrame([(value, b) for b in buckets], "value string, bucket int")
    versions = versioned.replace_buckets(spark, rows("first", 1, 2), path, [1, 2], {})
    for value in ("second", "third"):
        versions = versioned.replace_buckets(spark, rows(value, 2, 3), path, [2, 3], versions)
    current = versioned.rows_in_force(spark, path, versioned.current_versions(spark, path))
    assert sorted((r.bucket, r.value) for r in current.collect()) == [(1, "first"), (2, "third"), (3, "third")]
    assert not any(f"version=0{'0' * 10}2-" in file for file in current.inputFiles())
    # A bucket may be left without rows.
    versions = versioned.replace_buckets(spark, rows("none", 9).limit(0), path, [1, 2, 3], versions)
    left = versioned.rows_in_force(spark, path, versions)
    assert left is None or left.isEmpty()
