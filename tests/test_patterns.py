"""Patterns before outages against a plain count over each device's documents."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from pulselake.operators import patterns
from pulselake.plans import telemetry


def _plain_patterns(path):
    devices, seen = defaultdict(list), set()
    for r in pq.read_table(path).to_pylist():
        if (r["_id"] not in seen and r["device_id"] is not None and r["network_status"] is not None
                and "2026-01-01" <= r["timestamp"].isoformat() < "2026-05-31T00:00:00.000001"):
            seen.add(r["_id"])
            low = r["battery_level"] is not None and r["battery_level"] < 20
            devices[r["device_id"]].append((r["timestamp"], r["_id"], r["network_status"], r["network_status"] + " low" * low))
    counts, totals = defaultdict(Counter), Counter()
    for docs in devices.values():
        docs.sort()
        for at in range(1, len(docs)):
            if docs[at - 1][2] != "offline":
                outage, history = docs[at][2] == "offline", [d[3] for d in docs[max(0, at - 5):at]]
                totals[outage] += 1
                counts[outage].update({" > ".join(states) for n in (1, 2, 3) for states in combinations(history, n)})
    return {p: (n, n / totals[True], counts[False][p] / totals[False]) for p, n in counts[True].items() if n / totals[True] >= 0.01}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patterns_equal_a_plain_count(spark, data_root, folder):
    want = _plain_patterns(f"{data_root}/{folder}/device_status_ts.parquet")
    got = {r.pattern: r[1:] for r in telemetry.status_patterns_before_offline(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(want) and len(want) > 20
    assert all(math.isclose(a, b) for p in want for a, b in zip(got[p], want[p], strict=True))


def test_histories_do_not_depend_on_blocks(spark, data_root):
    status = spark.read.parquet(f"{data_root}/odd/device_status_ts.parquet")
    whole, cut = (Counter((r.status, r.previous_status, tuple(r.history)) for r in patterns.status_histories(status, block=size).collect())
                  for size in (10 ** 9, 7))
    assert whole == cut


def test_no_outages_and_no_controls(spark):
    schema = "_id string, timestamp timestamp, device_id string, network_status string, battery_level int"
    assert patterns.status_patterns_before_offline(spark.createDataFrame([], schema)).count() == 0
    docs = spark.sql("SELECT * FROM VALUES ('1', TIMESTAMP '2026-03-01', 'D', 'online', 5), ('2', TIMESTAMP '2026-03-02', 'D', 'offline', null)"
                     " AS t(_id, timestamp, device_id, network_status, battery_level)")
    assert [tuple(r) for r in patterns.status_patterns_before_offline(docs).collect()] == [("online low", 1, 1.0, None)]
