"""Level shifts against trying every way to cut a patient's days."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pyarrow.parquet as pq

from pulselake.operators.levels import heart_rate_level_shifts
from pulselake.plans import telemetry

SCHEMA = "_id string, timestamp timestamp, patient_id string, data_type string, reading_value double"
START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _spread(days):
    values = [v for day in days for v in day]
    mean = sum(values) / len(values)
    return sum((v - mean) ** 2 for v in values)


def _cheapest(days, most_cuts=3):
    """Cost and cuts of the cheapest way to cut ``days`` into periods of at least seven."""
    price = 8 * _spread(days) / sum(map(len, days))
    ways = [cuts for n in range(most_cuts + 1) for cuts in combinations(range(7, len(days) - 6), n)
            if all(b - a >= 7 for a, b in zip(cuts, cuts[1:]))]
    costs = [(sum(_spread(days[a:b]) for a, b in zip((0, *cuts), (*cuts, len(days)))) + price * len(cuts), len(cuts), cuts) for cuts in ways]
    low = min(costs)[0]
    return min((n, cuts) for cost, n, cuts in costs if cost <= low + 1e-6)[1]


def _table(spark, patients, repeat=1):
    rows = [(f"{p}-{d}-{i}", START + timedelta(days=3 * d, minutes=i), p, "heart_rate", float(v))
            for p, days in patients.items() for d, day in enumerate(days) for i, v in enumerate(day)]
    return spark.createDataFrame(rows * repeat, SCHEMA)


def test_periods_are_the_cheapest(spark):
    rng = random.Random(5)
    patients = {}
    for number in range(60):
        level, days = 70.0, []
        for day in range(rng.randint(1, 33)):
            level += rng.choice([0] * 9 + [25, -20])
            days.append([min(max(rng.gauss(level, 3), 20), 250) for _ in range(rng.randint(1, 4))])
        patients[f"P{number}"] = days
    patients["constant"] = [[72.3]] * 30
    patients["one reading"] = [[61.0]]
    found = defaultdict(list)
    for r in heart_rate_level_shifts(_table(spark, patients, repeat=2)).orderBy("patient_id", "start_day").collect():
        found[r.patient_id].append(r)
    assert set(found) == set(patients) and len(found["constant"]) == 1
    assert sum(len(periods) > 1 for periods in found.values()) > 15
    for patient, days in patients.items():
        edges, before = (0, *_cheapest(days), len(days)), None
        assert len(found[patient]) == len(edges) - 1
        for row, a, b in zip(found[patient], edges, edges[1:]):
            values = [v for day in days[a:b] for v in day]
            mean = sum(values) / len(values)
            assert (row.start_day, row.end_day) == tuple((START + timedelta(days=3 * d)).date() for d in (a, b - 1))
            assert row.reading_count == len(values) and math.isclose(row.mean_value, mean)
            assert row.level_change is None if before is None else math.isclose(row.level_change, mean - before, abs_tol=1e-9)
            before = mean


def test_every_plausible_reading_is_in_one_period(spark, sf001):
    want = defaultdict(set)
    for r in pq.read_table(f"{sf001}/sensor_readings_ts.parquet").to_pylist():
        if (r["patient_id"] is not None and r["data_type"] == "heart_rate" and r["reading_value"] is not None
                and 20 <= r["reading_value"] <= 250 and "2026-01-01" <= r["timestamp"].isoformat() < "2026-05-31T00:00:00.000001"):
            want[r["patient_id"]].add(r["_id"])
    got = defaultdict(int)
    for r in telemetry.heart_rate_level_shifts(spark, sf001).collect():
        got[r.patient_id] += r.reading_count
    assert got == {patient: len(ids) for patient, ids in want.items()}
