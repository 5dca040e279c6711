"""Stored quantile summaries and the stored text index against plain answers from the raw tables."""

import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pulselake.plans import approx, care
from pulselake.sources import quantiles, text_index


def _values(path, first, last):
    rows = {r["_id"]: r for r in pq.read_table(path).to_pylist() if r["data_type"] is not None and r["reading_value"] is not None
            and first <= r["timestamp"].date().isoformat() <= last}
    found = defaultdict(list)
    for r in rows.values():
        found[r["data_type"]].append(r["reading_value"])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_window_quantiles_are_within_one_percent(spark, data_root, folder):
    windows = [*approx.REPORTED_WINDOWS, ("2026-04-01", "2026-04-01"), ("2020-01-01", "2020-01-02")]
    got = defaultdict(dict)
    for r in approx.vitals_quantiles_any_window(spark, f"{data_root}/{folder}", windows + windows).collect():
        got[r.first_day.isoformat(), r.last_day.isoformat()][r.data_type, r.quantile] = r
    for window in windows:
        want = _values(f"{data_root}/{folder}/sensor_readings_ts.parquet", *window)
        assert set(got[window]) == {(kind, q) for kind in want for q in (0.05, 0.5, 0.95)}
        for (kind, q), r in got[window].items():
            values = want[kind]
            assert r.value_count == len(values) and r.value in values
            assert sum(v < r.value for v in values) / len(values) <= q + 0.01
            assert sum(v <= r.value for v in values) / len(values) >= q - 0.01


def test_a_late_document_renews_its_own_day(spark, tmp_path):
    schema = "_id string, timestamp timestamp, data_type string, reading_value double"
    rows = [(f"{d}-{i}", f"2026-03-{d:02d} 12:00:00", "steps", float(i)) for d in range(1, 6) for i in range(10)]
    table = lambda rows: spark.createDataFrame(rows, "_id string, at string, data_type string, reading_value double").selectExpr(
        "_id", "CAST(at AS timestamp) AS timestamp", "data_type", "reading_value").to(spark.createDataFrame([], schema).schema)
    path = str(tmp_path / "summaries")
    assert len(quantiles.refresh_day_summaries(spark, table(rows), path)) == 5
    assert quantiles.refresh_day_summaries(spark, table(rows), path) == []
    late = [*rows, ("late", "2026-03-03 23:59:59", "steps", 99.0)]
    assert [d.day for d in quantiles.refresh_day_summaries(spark, table(late), path)] == [3]
    # A day that lost its documents counts no more.
    left = [r for r in late if not r[0].startswith("5-")]
    assert [d.day for d in quantiles.refresh_day_summaries(spark, table(left), path)] == [5]
    result = quantiles.window_quantiles(spark, path, [("2026-03-01", "2026-03-31")], [1.0]).first()
    assert (result.value_count, result.value) == (41, 99.0)


def _words(text):
    text, found, word = unicodedata.normalize("NFC", text.lower()), [], ""
    for c in text + " ":
        if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd":
            word += c
        elif word:
            found.append(word)
            word = ""
    return found


def _plain_search(documents, search):
    counted = {key: Counter(_words(text)) for key, text in documents.items() if text and _words(text)}
    mean = sum(c.total() for c in counted.values()) / len(counted)
    scores = defaultdict(float)
    for word in set(_words(search)):
        n = sum(word in c for c in counted.values())
        for key, c in counted.items():
            if word in c:
                scores[key] += (math.log(1 + (len(counted) - n + 0.5) / (n + 0.5)) * 2.2 * c[word]
                                / (c[word] + 0.3 + 0.9 * c.total() / mean))
    return sorted(((-round(s, 6), *key) for key, s in scores.items()))[:20]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_plain_scores(spark, data_root, folder):
    location = f"{data_root}/{folder}"
    documents = {("history", r["user_id"]): r["medical_history"] for r in pq.read_table(f"{location}/users.parquet").to_pylist()}
    documents |= {("notification", r["notification_id"]): r["content"] for r in pq.read_table(f"{location}/notification.parquet").to_pylist()}
    searches = ["chronic kidney disease", "fall detected", "blood oxygen 85", "ASTHMA asthma!", "nowhereword", ""]
    found = defaultdict(list)
    for r in care.clinical_text_search(spark, location, searches).orderBy("search", "rank").collect():
        assert r["rank"] == len(found[r.search]) + 1
        found[r.search].append((-r.score, r.source, r.doc_id))
    for search in searches:
        want = _plain_search(documents, search)
        assert [x[0] for x in found[search]] == pytest.approx([x[0] for x in want], abs=2e-6)
        assert len({x[1:] for x in found[search]} & {x[1:] for x in want}) >= len(want) - 1
    assert found["chronic kidney disease"]


def test_words_in_any_script(spark, tmp_path):
    texts = ["Café café, CAFÉ", "naïve_x2 2½ ३", None, "", "—", "हिन्दी हिन्दी"]
    docs = spark.createDataFrame([("note", str(i), t) for i, t in enumerate(texts)], "source string, doc_id string, text string")
    index = text_index.build_text_index(docs, str(tmp_path / "index"))
    got = {(r.search, r.doc_id) for r in text_index.search_text_index(spark, index, ["CAFÉ", "हिन्दी", "३", "½", "x2"]).collect()}
    assert got == {("CAFÉ", "0"), ("हिन्दी", "5"), ("३", "1"), ("x2", "1")}
