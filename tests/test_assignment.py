"""Balanced assignments: every law on real tables, and the fewest moves by trying all assignments on small ones."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from pulselake.operators import assignment
from pulselake.plans import care


def _check_laws(rows, staff):
    """``staff`` maps caregivers to organisations.  Returns the number of moves."""
    assert len({(r.user_id, r.new_caregiver_id) for r in rows}) == len(rows)
    loads = defaultdict(Counter)
    for caregiver, organisation in staff.items():
        loads[organisation][caregiver] = 0
    for r in rows:
        assert r.organisation == staff.get(r.caregiver_id)
        if r.organisation is None:
            assert r.new_caregiver_id == r.caregiver_id
        else:
            assert staff[r.new_caregiver_id] == r.organisation
            loads[r.organisation][r.new_caregiver_id] += 1
    assert all(max(counts.values()) - min(counts.values()) <= 1 for name, counts in loads.items() if name is not None)
    return sum(r.new_caregiver_id != r.caregiver_id for r in rows)


def _fewest_moves(pairs, staff):
    best = len(pairs)
    for chosen in itertools.product(staff, repeat=len(pairs)):
        loads = Counter(chosen)
        if len({(u, c) for (u, _), c in zip(pairs, chosen)}) == len(pairs) and max(loads.values()) - min(loads[c] for c in staff) <= 1:
            best = min(best, sum(old != new for (_, old), new in zip(pairs, chosen)))
    return best


@pytest.mark.parametrize("any_patient_rounds", [2, 0])
def test_moves_are_the_fewest(spark, monkeypatch, any_patient_rounds):
    monkeypatch.setattr(assignment, "ANY_PATIENT_ROUNDS", any_patient_rounds)
    rng = random.Random(9)
    staff, pairs, fewest = {}, [], 0
    for number in range(25):  # organisations of their own, planned together
        own = [f"C{number}-{i}" for i in range(rng.choice((1, 2, 3, 4)))]
        staff |= dict.fromkeys(own, f"org{number}")
        users = [f"U{number}-{i}" for i in range(rng.choice((2, 3, 6)))]
        choices = list(itertools.product(users, own[:rng.choice((1, 2, 4))]))
        chosen = rng.sample(choices, min(len(choices), rng.randrange(1, 7)))
        pairs += chosen
        fewest += _fewest_moves(chosen, own)
    mapping = spark.createDataFrame([*pairs, pairs[0], (None, "C0-0"), ("U", None), ("U", "unknown")], "user_id string, caregiver_id string")
    caregivers = spark.createDataFrame(list(staff.items()), "caregiver_id string, organisation string")
    rows = assignment.care_assignment_plan(spark, mapping, caregivers).collect()
    assert len(rows) == len(pairs) + 1
    assert _check_laws(rows, staff) == fewest


def test_plan_on_tables_and_again_on_its_result(spark, sf001):
    plan = care.care_assignment_plan(spark, sf001).cache()
    caregivers = spark.read.parquet(f"{sf001}/caregivers.parquet")
    staff = {r.caregiver_id: r.organisation for r in caregivers.collect()}
    assert _check_laws(plan.collect(), staff) > 0
    again = assignment.care_assignment_plan(spark, plan.selectExpr("user_id", "new_caregiver_id AS caregiver_id"), caregivers)
    assert again.where("new_caregiver_id <> caregiver_id").isEmpty()
