"""Pairs of accounts that are one person. All people are made up for the test."""

from pulselake.operators.accounts import duplicate_patient_accounts

SCHEMA = "user_id string, user_name string, user_age int, medical_history string, user_phone string, doctor_id string"


def _pairs(spark, people):
    # Accounts of other people, so that frequencies mean something.
    others = [(f"N{i}", f"{chr(97 + i % 26)}{i:o}ar {chr(97 + i // 26)}elb{i}", 20 + i % 70, None if i % 3 else f"illness {i % 11}",
               f"555-{i:03d}-0000", f"Doc{i % 12}") for i in range(400)]
    rows = duplicate_patient_accounts(spark.createDataFrame([*others, *people], SCHEMA)).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    return {(r.first_id, r.second_id) for r in rows}


def test_misspelt_names_and_new_numbers_are_found(spark):
    second_names = ["Zoé Marquimdor", "Zoé Tarquindor", "Zoé Marqundor", "Zoé Marqiundor", "Zoe Marquindor", "Zoe\u0301 Marquindor",
                    " ZOÉ MARQUINDOR ", "Marquindor Zoé"]
    for new_number in (False, True):
        people = []
        for i, name in enumerate(second_names):
            rest = (f"asthma; illness {i}", f"Doc{i}")
            people += [(f"A{i}", "Zoé Marquindor", 50 + i, rest[0], f"(555) 192-637{i}", rest[1]),
                       (f"B{i}", name, 50 + i + i % 2, rest[0], f"555-000-111{i}" if new_number else f"+1 555 192 637{i}", rest[1])]
        assert _pairs(spark, people) == {(f"A{i}", f"B{i}") for i in range(len(second_names))}


def test_missing_values_and_repeated_rows(spark):
    nameless = [("A", None, 50, "asthma", "555-192-6373", "Doc1"), ("B", None, 50, "asthma", "+1 555 192 6373", "Doc1")]
    empty = [("C", None, None, None, None, None), ("D", None, None, None, None, None), ("E", "", None, "", "", ""), (None, "Zoé M", 1, None, None, None)]
    assert _pairs(spark, nameless + empty + nameless) == {("A", "B")}
    assert duplicate_patient_accounts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_different_people_stay_apart(spark):
    people = [("A", "Zoé Marquindor", 50, "asthma", "555-192-6373", "Doc1"),
              ("namesake", "Zoé Marquindor", 50, "asthma", "555-192-0000", "Doc2"),
              ("child", "Zoé Marquindor", 20, "asthma", "555-192-6373", "Doc1"),
              ("twin", "Ida Marquindor", 50, "asthma", "555-192-6373", "Doc1")]
    assert _pairs(spark, people) == set()


def test_common_values_prove_nothing(spark):
    # A third of all accounts agree in everything, as those of a test system would.
    assert _pairs(spark, [(f"T{i}", "test user", 50, None, "555-000-0000", "Doc1") for i in range(200)]) == set()
