"""Approximate aggregates stay inside their error bounds; components equal a brute-force answer."""

import duckdb
import pandas as pd

from pulselake.operators import graph
from pulselake.operators.approx import APPROX_DAILY_ACTIVE_PATIENTS_SQL, APPROX_DISTINCT_DEVICES_BY_STATUS_SQL
from pulselake.plans import approx as PA

from oracle import assert_same_rows, duckdb_rows


def _within(got, want, rel=0.05):
    return abs(got - want) <= rel * want


def test_distinct_devices_within_five_percent(spark, sf001):
    got = {r.network_status: r.distinct_devices for r in PA.approx_distinct_devices_by_status(spark, sf001).collect()}
    want = dict(duckdb_rows(sf001, APPROX_DISTINCT_DEVICES_BY_STATUS_SQL))
    assert got.keys() == want.keys()
    assert all(_within(got[k], want[k]) for k in want)


def test_daily_active_patients_within_five_percent(spark, data_root):
    loc = f"{data_root}/odd"
    got = {r.reading_date: (r.doc_count, r.active_patients)
           for r in PA.approx_daily_active_patients(spark, loc).collect()}
    want = {d: (n, p) for d, n, p in duckdb_rows(loc, APPROX_DAILY_ACTIVE_PATIENTS_SQL)}
    assert got.keys() == want.keys()
    for day, (n, p) in want.items():
        assert got[day][0] == n
        assert _within(got[day][1], p)


def test_percentiles_rank_within_one_percent(spark, data_root):
    loc = f"{data_root}/odd"
    got = PA.heart_rate_percentiles(spark, loc).toPandas()
    con = duckdb.connect()
    values = con.execute(f"""
        SELECT DISTINCT _id, patient_id, reading_value FROM read_parquet('{loc}/sensor_readings_ts.parquet')
        WHERE patient_id IS NOT NULL AND data_type = 'heart_rate' AND reading_value IS NOT NULL""").df()
    by_patient = {p: sorted(g.reading_value) for p, g in values.groupby("patient_id")}
    assert set(got.patient_id) == set(by_patient)
    for row in got.itertuples():
        vals = by_patient[row.patient_id]
        n = len(vals)
        assert row.reading_count == n
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = q * n
            assert v in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(members), len(members)) for members in comps.values() for n in members}


def test_components_equal_union_find(spark, data_root):
    loc = f"{data_root}/odd"
    got = {r.node_id: (r.node_kind, r.component_id, r.component_size)
           for r in PA.caregiver_components(spark, loc).collect()}
    m = pd.read_parquet(f"{loc}/user_caregiver_mapping.parquet")
    users = set(m.user_id.dropna())
    carers = set(m.caregiver_id.dropna())
    pairs = m.dropna(subset=["user_id", "caregiver_id"])[["user_id", "caregiver_id"]].itertuples(index=False)
    want = _union_find(list(pairs), users | carers)
    assert set(got) == set(want)
    for node, (comp, size) in want.items():
        kind = "user" if node in users else "caregiver"
        assert got[node] == (kind, comp, size)


def test_components_on_a_long_chain(spark):
    # A path graph needs many rounds of naive label propagation; star rewriting needs few.
    n = 200
    edges = spark.createDataFrame([(f"N{i:04d}", f"N{i + 1:04d}") for i in range(n)], "lo string, hi string")
    labels = graph.component_labels(spark, edges)
    rows = labels.collect()
    assert len(rows) == n + 1
    assert {r.label for r in rows} == {"N0000"}


def test_components_match_reference_sql(spark, sf001):
    assert_same_rows(PA.caregiver_components(spark, sf001), sf001, graph.CAREGIVER_COMPONENTS_SQL)
