"""Nearest weekly courses against comparing everybody with everybody."""

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
from pulselake.plans import telemetry


def _plain_courses(path):
    sums, seen = defaultdict(lambda: [0.0, 0]), set()
    for r in pq.read_table(path).to_pylist():
        if (r["_id"] in seen or r["patient_id"] is None or r["data_type"] != "heart_rate" or r["reading_value"] is None
                or not 20 <= r["reading_value"] <= 250 or not "2026-01-01" <= r["timestamp"].isoformat() <= "2026-05-31T00:00:00.000001"):
            continue
        seen.add(r["_id"])
        for part in (("day", r["timestamp"].weekday()), ("quarter", r["timestamp"].hour // 6), "all"):
            own = sums[r["patient_id"], part]
            own[0], own[1] = own[0] + r["reading_value"], own[1] + 1
    parts = [("day", d) for d in range(7)] + [("quarter", q) for q in range(4)]
    mean = lambda patient, part: sums[patient, part][0] / sums[patient, part][1]
    patients = {patient for patient, part in list(sums) if part == "all"}
    return {p: [mean(p, part) - mean(p, "all") for part in parts] for p in patients if all((p, part) in sums for part in parts)}


def _nearest(courses, patient, k):
    return sorted(math.dist(courses[patient], course) for other, course in courses.items() if other != patient)[:k]


def test_neighbours_on_tables_are_exact(spark, sf001):
    courses = _plain_courses(f"{sf001}/sensor_readings_ts.parquet")
    found = defaultdict(list)
    for r in telemetry.similar_patients(spark, sf001).orderBy("patient_id", "rank").collect():
        assert r.neighbour_id != r.patient_id and r.rank == len(found[r.patient_id]) + 1
        assert math.isclose(r.distance, math.dist(courses[r.patient_id], courses[r.neighbour_id]), abs_tol=1e-9)
        found[r.patient_id].append(r.distance)
    assert set(found) == set(courses) and len(found) > 50
    for patient, distances in found.items():
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(distances, _nearest(courses, patient, 10), strict=True))
