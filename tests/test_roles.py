"""The per-role batch stores every query of the role, empty results included, with one clock."""

import os

from pulselake.plans import roles

from oracle import assert_same_rows


def test_role_batch_matches_single_queries(spark, sf001, scratch):
    out = os.path.join(scratch, "roles")
    report = roles.role_query_batch(spark, sf001, output=out)
    assert_same_rows(report, sf001, roles.ROLE_QUERY_BATCH_SQL)
    for role, names in roles.CATALOGUE.items():
        for name in names:
            stored = spark.read.parquet(os.path.join(out, role, name))
            assert len(stored.columns) > 0


def test_failing_query_is_reported_and_others_run(spark, sf001, scratch):
    out = os.path.join(scratch, "roles-failing")
    # The patient folder of one query already exists, so writing it fails.
    os.makedirs(os.path.join(out, "patient", "recent_vitals"))
    with open(os.path.join(out, "patient", "recent_vitals", "keep.txt"), "w") as fh:
        fh.write("occupied")
    rows = {r.query_name: r.row_count for r in roles.role_query_batch(spark, sf001, role="patient", output=out).collect()}
    assert rows["recent_vitals"] is None
    assert rows["latest_readings"] == 100


def test_empty_results_are_stored_with_their_schema(spark, sf001, scratch):
    out = os.path.join(scratch, "roles-empty")
    # A patient ID that owns nothing: every patient query but the telemetry ones comes back empty.
    rows = {r.query_name: r.row_count
            for r in roles.role_query_batch(spark, sf001, role="patient", output=out, user_id="U999999").collect()}
    assert rows["bound_device_status"] == 0 and rows["recent_vitals"] == 0
    stored = spark.read.parquet(os.path.join(out, "patient", "bound_device_status"))
    assert stored.columns == ["device_type", "battery_level", "network_status", "activation_time"]
    assert stored.count() == 0
