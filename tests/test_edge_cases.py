"""Boundary cases on tiny hand-built tables: windows, ownership paths, exact text, ties, nulls.

All tables here are tiny and made up for the tests (names, IDs and readings are invented).
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.functions import format_id, patient_to_user, user_to_patient
from pulselake.operators import clinical, episodes, telemetry

NOW = datetime(2026, 5, 31, tzinfo=timezone.utc)


def naive(t):
    """Spark hands back timestamps as naive values in the (UTC) session zone."""
    return None if t is None else t.astimezone(timezone.utc).replace(tzinfo=None)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def record(rid, user, device, hr=70, sys_bp=120, dia=80, temp=36.6, t=NOW):
    return (rid, user, device, hr, sys_bp, dia, temp, t)


def device(did, user, battery=50, status="online"):
    return (did, user, "watch", battery, status, NOW - timedelta(days=100))


def user(uid, name, doctor="Doc001", phone="555-0000"):
    return (uid, name, 70, "none reported", phone, doctor)


def test_recent_vitals_window_is_inclusive_without_upper_bound(spark):
    recs = frame(spark, schemas.HEALTH_RECORD, [
        record("R1", "U001", "D001", t=NOW - timedelta(hours=2)),
        record("R2", "U001", "D001", t=NOW - timedelta(hours=2, microseconds=1)),
        record("R3", "U001", "D001", t=NOW + timedelta(hours=1)),
        record("R4", "U002", "D001", hr=99, t=NOW - timedelta(minutes=5)),   # made by someone else on U001's device
        record("R5", "U001", "D009", t=NOW),                                 # U001's record on another's device
        record("R6", "U001", None, t=NOW)])
    devs = frame(spark, schemas.HEALTH_MONITOR_DEVICE, [device("D001", "U001"), device("D009", "U002")])
    out = clinical.recent_vitals(recs, devs, "U001", NOW).collect()
    assert [r.record_time for r in out] == [naive(NOW + timedelta(hours=1)), naive(NOW - timedelta(minutes=5)),
                                           naive(NOW - timedelta(hours=2))]


def test_device_owner_and_record_owner_paths_differ(spark):
    recs = frame(spark, schemas.HEALTH_RECORD, [record("R1", "U002", "D001", sys_bp=150, t=NOW - timedelta(hours=1))])
    devs = frame(spark, schemas.HEALTH_MONITOR_DEVICE, [device("D001", "U001")])
    users = frame(spark, schemas.USERS, [user("U001", "Ann"), user("U002", "Bob")])
    assert clinical.daily_heart_rate(recs, devs, "U001", NOW).count() == 1
    assert clinical.daily_heart_rate(recs, devs, "U002", NOW).count() == 0
    names = [r.user_name for r in clinical.doctor_patient_records(recs, users, "Doc001", now=NOW).collect()]
    assert names == ["Bob"]


def test_bound_device_and_history_are_empty_with_full_schema(spark):
    devs = frame(spark, schemas.HEALTH_MONITOR_DEVICE, [device("D001", "U002")])
    out = clinical.bound_device_status(devs, "U001", "D001")
    assert out.count() == 0
    assert out.columns == ["device_type", "battery_level", "network_status", "activation_time"]
    users = frame(spark, schemas.USERS, [user("U001", "Ann", doctor="Doc002")])
    docs = frame(spark, schemas.DOCTOR, [("Doc001", "Dr A", "Cardiology", "H1"), ("Doc002", "Dr B", "Geriatrics", "H2")])
    hist = clinical.patient_history(users, docs, "U001", "Doc001")
    assert hist.count() == 0 and len(hist.columns) == 5


def test_roster_repeats_double_mappings_and_puts_null_names_last(spark):
    users = frame(spark, schemas.USERS, [user("U001", "Zed"), user("U002", None), user("U003", "amy")])
    maps = frame(spark, schemas.USER_CAREGIVER_MAPPING, [("M1", "U001", "C001"), ("M2", "U001", "C001"),
                                                        ("M3", "U002", "C001"), ("M4", "U003", "C001"),
                                                        ("M5", "U404", "C001"), ("M6", "U003", "C002")])
    names = [r.user_name for r in clinical.assigned_patients(users, maps, "C001").collect()]
    assert names == ["Zed", "Zed", "amy", None]   # binary order: upper case sorts before lower case


def test_only_exact_unread_counts(spark):
    users = frame(spark, schemas.USERS, [user("U001", "Ann")])
    rows = [(f"N{i}", "U001", "C001", "alert", "text", NOW - timedelta(hours=1), s)
            for i, s in enumerate(["unread", "Unread", "read", None, "unread ", "UNREAD"])]
    notes = frame(spark, schemas.NOTIFICATION, rows)
    out = clinical.unread_notifications(notes, users, "C001", now=NOW).collect()
    assert [r.notification_id for r in out] == ["N0"]


def test_hypertension_threshold_is_strict_and_namesakes_merge(spark):
    users = frame(spark, schemas.USERS, [user("U001", "Ann"), user("U002", "Sam"), user("U003", "Sam")])
    recs = frame(spark, schemas.HEALTH_RECORD, [
        record("R1", "U001", "D1", sys_bp=140, t=NOW - timedelta(days=1)),
        record("R2", "U002", "D2", sys_bp=150, t=NOW - timedelta(days=1)),
        record("R3", "U003", "D3", sys_bp=120, t=NOW - timedelta(days=1)),
        record("R4", "U001", "D1", sys_bp=None, t=NOW - timedelta(days=2))])
    assert clinical.hypertensive_patients(recs, users, "Doc001", NOW).count() == 0
    by_id = {r.user_id: r.record_count for r in clinical.hypertensive_patients_by_id(recs, users, now=NOW).collect()}
    assert by_id == {"U002": 1}


def test_low_battery_is_strict_and_needs_an_owner(spark):
    devs = frame(spark, schemas.HEALTH_MONITOR_DEVICE, [device("D1", "U001", 19), device("D2", "U001", 20),
                                                      device("D3", "U001", None), device("D4", None, 19),
                                                      device("D5", "U001", -1)])
    users = frame(spark, schemas.USERS, [user("U001", "Ann")])
    out = [r.device_id for r in clinical.low_battery_devices(devs, users).collect()]
    assert out == ["D5", "D1"]


def reading(_id, t, value, dtype="heart_rate", patient="PAT_001"):
    return (_id, t, patient, "S1", dtype, value, "bpm", 0.9)


def test_minute_mean_skips_null_values_and_counts_documents_once(spark):
    t = datetime(2026, 5, 1, 10, 0, 5, tzinfo=timezone.utc)
    later = t + timedelta(seconds=10)
    rows = [reading("a", t, 80.0), reading("b", later, 90.0), reading("b", later, 90.0),
            reading("c", t + timedelta(seconds=20), None), reading("d", t, 70.0, dtype="Heart_Rate")]
    out = telemetry.minutely_heart_rate(frame(spark, schemas.SENSOR_READINGS_TS, rows), "PAT_001").collect()
    assert [(r.minute, r.avg_hr, r.data_count) for r in out] == [(datetime(2026, 5, 1, 10, 0), 85.0, 2)]


def test_last_status_of_a_day_breaks_time_ties_by_id(spark):
    t = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)
    rows = [("id3", t, "D001", 50, "offline"), ("id9", t, "D001", 40, "online"),
            ("id1", t - timedelta(hours=1), "D001", 60, "intermittent"), ("id5", t, "D001", None, "maintenance")]
    out = telemetry.daily_battery(frame(spark, schemas.DEVICE_STATUS_TS, rows), "D001").collect()
    assert [(r.avg_battery, r.last_network_status) for r in out] == [(50.0, "online")]


def test_low_spo2_threshold_is_strict(spark):
    t = datetime(2026, 5, 1, tzinfo=timezone.utc)
    rows = [reading("a", t, 91.9, "blood_oxygen"), reading("b", t, 92.0, "blood_oxygen"),
            reading("c", t, None, "blood_oxygen"), reading("d", t, 0.0, "blood oxygen")]
    out = telemetry.low_spo2_alerts(frame(spark, schemas.SENSOR_READINGS_TS, rows)).collect()
    assert [(r.patient_id, r.alert_count) for r in out] == [("PAT_001", 1)]


def test_status_distribution_counts_documents_and_lists_five_devices(spark):
    t = datetime(2026, 5, 1, tzinfo=timezone.utc)
    rows = [(f"x{d}{k}", t + timedelta(minutes=k), f"D00{d}", 50, "online") for d in range(1, 8) for k in range(2)]
    rows += [("m1", t, "D001", 50, "maintenance"), ("o1", t, "D001", 50, "Online"),
             ("x11", t + timedelta(minutes=1), "D001", 50, "online")]
    out = telemetry.network_status_distribution(frame(spark, schemas.DEVICE_STATUS_TS, rows)).collect()
    assert [(r.network_status, r.device_count, r.affected_devices) for r in out] == [
        ("online", 14, ["D001", "D002", "D003", "D004", "D005"])]


def test_latest_readings_cut_is_the_same_on_any_partitioning(spark):
    t = datetime(2026, 5, 1, tzinfo=timezone.utc)
    rows = [reading(f"id{i:03d}", t + timedelta(seconds=i // 2), float(i)) for i in range(101)]
    df = frame(spark, schemas.SENSOR_READINGS_TS, rows)
    first = [r._id for r in telemetry.latest_readings(df).collect()]
    again = [r._id for r in telemetry.latest_readings(df.repartition(7, "_id")).collect()]
    assert first == again and len(first) == 100 and "id000" not in first


def test_status_changes_follow_time_then_id_and_exact_text(spark):
    t = datetime(2026, 5, 1, tzinfo=timezone.utc)
    rows = [("a", t, "D1", 50, "online"), ("c", t + timedelta(hours=1), "D1", 50, "offline"),
            ("b", t + timedelta(hours=1), "D1", 50, "online"), ("d", t + timedelta(hours=2), "D1", 50, "Online"),
            ("e", t + timedelta(hours=3), "D1", 50, None), ("f", t + timedelta(hours=4), "D1", 50, "Online")]
    out = episodes.derive_status_changes(frame(spark, schemas.DEVICE_STATUS_TS, rows), bucket_seconds=3600).collect()
    assert sorted((r._id, r.old_status, r.new_status) for r in out) == [("c", "online", "offline"),
                                                                       ("d", "offline", "Online")]


def test_runs_and_sessions_cross_bucket_boundaries(spark):
    t = datetime(2026, 5, 1, 9, 55, tzinfo=timezone.utc)
    rows = [("a", t, "D1", 50, "offline"), ("b", t + timedelta(minutes=10), "D1", 50, "offline"),
            ("c", t + timedelta(hours=2), "D1", 50, "offline"), ("d", t + timedelta(hours=3), "D1", 50, "online"),
            ("e", t + timedelta(hours=4), "D1", 50, "offline")]
    out = episodes.device_offline_episodes(frame(spark, schemas.DEVICE_STATUS_TS, rows), bucket_seconds=600).collect()
    assert sorted((r.start_id, r.doc_count) for r in out) == [("a", 3), ("e", 1)]
    minutes = [("r1", 0), ("r2", 10), ("r3", 20), ("r4", 31), ("r5", 40)]
    readings = [reading(i, t + timedelta(minutes=m), 70.0) for i, m in minutes]
    sess = episodes.wear_sessions(frame(spark, schemas.SENSOR_READINGS_TS, readings), bucket_seconds=300).collect()
    assert sorted((r.session_start, r.doc_count) for r in sess) == [(naive(t), 3), (naive(t + timedelta(minutes=31)), 2)]


def test_id_formats(spark):
    df = spark.createDataFrame([(1,), (8316,), (None,)], "n long")
    got = [r[0] for r in df.select(format_id("PAT_", "n")).collect()]
    assert got == ["PAT_001", "PAT_8316", None]
    ids = spark.createDataFrame([("PAT_001",), ("PAT_8316",), ("DEVICE_004",), (None,)], "p string")
    assert [r[0] for r in ids.select(patient_to_user("p")).collect()] == ["U001", "U8316", None, None]
    assert [r[0] for r in spark.createDataFrame([("U20001",), ("X1",)], "u string")
            .select(user_to_patient("u")).collect()] == ["PAT_20001", None]


def test_as_of_join_takes_status_at_the_same_instant(spark):
    t = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)
    recs = frame(spark, schemas.HEALTH_RECORD, [record("R1", "U1", "D1", t=t),
                                               record("R2", "U1", "D1", t=t - timedelta(days=1)),
                                               record("R3", "U1", "D2", t=t)])
    status = frame(spark, schemas.DEVICE_STATUS_TS, [("s1", t - timedelta(hours=5), "D1", 10, "online"),
                                                     ("s2", t, "D1", 20, None), ("s0", t, "D1", 30, "offline"),
                                                     ("s3", t + timedelta(seconds=1), "D1", 40, "online")])
    out = {r.record_id: (r.battery_level, r.network_status, r.status_time)
           for r in episodes.records_with_device_state(recs, status).collect()}
    assert out == {"R1": (20, None, naive(t)), "R2": (None, None, None), "R3": (None, None, None)}


def test_results_do_not_depend_on_input_partitioning(spark, sf0001):
    status = spark.read.parquet(f"{sf0001}/device_status_ts.parquet")
    shuffled = status.repartition(13).orderBy(F.rand(3))
    for fn in (telemetry.fleet_daily_battery, telemetry.network_status_distribution):
        assert sorted(map(tuple, fn(status).collect())) == sorted(map(tuple, fn(shuffled).collect()))


def test_hot_key_is_split_and_matches_brute_force(spark):
    from pulselake.operators.sequences import hot_keys

    t = datetime(2026, 5, 1, tzinfo=timezone.utc)
    statuses = ["online", "online", "offline", "intermittent", "offline"]
    rows = [(f"h{i:04d}", t + timedelta(minutes=17 * i), "D1", 50, statuses[(i * i) % 5]) for i in range(300)]
    rows += [(f"c{d}{i}", t + timedelta(minutes=45 * i), f"D{d}", 50, statuses[(d + i) % 5])
             for d in range(2, 9) for i in range(4)]
    df = frame(spark, schemas.DEVICE_STATUS_TS, rows)
    assert [r.device_id for r in hot_keys(df, ["device_id"]).collect()] == ["D1"]
    got = sorted((r._id, r.old_status, r.new_status) for r in episodes.derive_status_changes(df).collect())
    want = []
    by_device = {}
    for _id, ts, dev, _, status in sorted(rows, key=lambda r: (r[2], r[1], r[0])):
        prev = by_device.get(dev)
        if prev is not None and prev != status:
            want.append((_id, prev, status))
        by_device[dev] = status
    assert got == sorted(want)
    # Readings every 7 minutes for 35 hours: one session that spans many hour buckets.
    worn = [reading(f"w{i:04d}", t + timedelta(minutes=7 * i), 70.0, patient="PAT_001") for i in range(300)]
    worn += [reading(f"o{i}", t + timedelta(minutes=30 * i), 70.0, patient=f"PAT_00{2 + i % 5}") for i in range(20)]
    sess = episodes.wear_sessions(frame(spark, schemas.SENSOR_READINGS_TS, worn)).where("patient_id = 'PAT_001'")
    assert [(r.doc_count, r.session_end - r.session_start) for r in sess.collect()] == [
        (300, timedelta(minutes=7 * 299))]


def test_one_key_forms_equal_the_full_answer_filtered(spark, sf001):
    from pulselake.sources import tables

    t = tables(spark, sf001)
    full = clinical.unread_notifications(t.notification, t.users, "C001")
    for row in full.select("notification_id").limit(3).collect():
        one = clinical.unread_notifications(t.notification, t.users, "C001", notification_id=row.notification_id)
        assert one.collect() == full.where(F.col("notification_id") == row.notification_id).collect()
    records = clinical.doctor_patient_records(t.health_record, t.users, "Doc001")
    ids = t.health_record.where(F.col("record_time") >= F.lit(NOW - timedelta(days=30))).select("record_id").limit(50)
    for row in ids.collect():
        one = clinical.doctor_patient_records(t.health_record, t.users, "Doc001", record_id=row.record_id)
        assert one.count() <= 1
    devices = clinical.low_battery_devices(t.health_monitor_device, t.users)
    for row in devices.limit(3).collect():
        one = clinical.low_battery_devices(t.health_monitor_device, t.users, device_id=row.device_id).collect()
        assert one == [row]
    changes = clinical.patient_device_changes(t.device_status_log, t.health_monitor_device, t.users,
                                              t.user_caregiver_mapping, "C001")
    mine = t.user_caregiver_mapping.where(F.col("caregiver_id") == "C001")
    total = 0
    for row in mine.select("mapping_id").collect():
        total += clinical.patient_device_changes(t.device_status_log, t.health_monitor_device, t.users,
                                                 t.user_caregiver_mapping, "C001", mapping_id=row.mapping_id).count()
    assert total == changes.count()


def test_as_of_join_on_a_hot_device_matches_brute_force(spark):
    t = datetime(2026, 5, 1, tzinfo=timezone.utc)
    status_rows = [(f"s{i:04d}", t + timedelta(minutes=13 * i), "D1", i % 100, ["online", None, "offline"][i % 3])
                   for i in range(400)]
    status_rows += [(f"q{i}", t + timedelta(hours=i), f"D{2 + i % 6}", 50, "online") for i in range(12)]
    record_rows = [record(f"R{i:04d}", "U1", "D1", t=t + timedelta(minutes=29 * i - 5)) for i in range(150)]
    record_rows += [record(f"X{i}", "U2", f"D{2 + i % 6}", t=t + timedelta(hours=i, minutes=30)) for i in range(12)]
    status = frame(spark, schemas.DEVICE_STATUS_TS, status_rows)
    got = {r.record_id: (r.battery_level, r.network_status, r.status_time)
           for r in episodes.records_with_device_state(frame(spark, schemas.HEALTH_RECORD, record_rows), status).collect()}
    want = {}
    for rid, _, dev, *_rest, rt in record_rows:
        before = [s for s in status_rows if s[2] == dev and s[1] <= rt]
        last = max(before, key=lambda s: (s[1], s[0])) if before else None
        want[rid] = (last[3], last[4], naive(last[1])) if last else (None, None, None)
    assert got == want
