"""Filter audits, ranked search and toxicity against brute force on small tables, odd rows included."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulselake.llm import filter_audit, lexical_search, span_tagger, toxicity, word_table

ODD_TEXTS = [None, "", " \t\n", "a", "ab ab", "Ä ä ä Ä", "x y x y", "#$%&*|", "  lead and trail  ", "n" * 300 + " " + "n" * 300,
             "n" * 300 + " " + "n" * 299 + "m", "\U0001F600 \U0001F600‍", "tab\tsplit\x0bline\x0cfeed\r\nend", "\x00 \x00"]


def _plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or "")))


@pytest.mark.parametrize("group_bytes", [1, 50, 1 << 20])
def test_text_counts_equal_plain_counts(monkeypatch, group_bytes):
    monkeypatch.setattr(word_table, "GROUP_BYTES", group_bytes)
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choice("abAB#é中  \n") for _ in range(rng.randrange(200))) for _ in range(200)]
    counted = word_table.count_texts(pa.array(texts)[1:], b"#$%&*|").to_pylist()
    assert [tuple(row.values()) for row in counted] == [_plain_counts(text) for text in texts[1:]]
    assert len(word_table.count_texts(pa.array([], pa.string()), b"#")) == 0


def test_words_of_equal_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(word_table.WordTable, "_hashes", lambda self: np.zeros(len(self._starts), np.uint64))
    texts = ["a b a c", "a", "longer words longer word", "n" * 80 + " " + "n" * 79 + "m " + "n" * 80]
    assert word_table.count_texts(pa.array(texts), b"#").field("distinct_words").to_pylist() == [3, 1, 3, 2]


def _plain_report(docs):
    """Every row of the report, one document and order at a time; docs are (id, text, part, good)."""
    first = {}
    for doc_id, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    judged = []
    for doc_id, text, part, good in docs:
        words, distinct, capitals, chars, symbols = _plain_counts(text)
        fails = {"A": words < 200, "B": 100 * distinct < 50 * words, "C": 100 * capitals > 2 * chars, "D": symbols > 0,
                 "E": first[text or ""] < doc_id}
        judged.append((part or "", {name for name, failed in fails.items() if failed}, bool(good)))
    rows, shapley = [], Counter()
    for part in {part for part, *_ in judged}:
        for order in itertools.permutations("ABCDE"):
            left = [(failed, good) for name, failed, good in judged if name == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                shapley[part, name] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), sum(name in failed for failed, _ in everything) - len(gone),
                             sum(failed == {name} for failed, _ in everything), sum(good for _, good in gone)))
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def test_filter_report_equals_applying_every_order(spark):
    rng = random.Random(5)
    long = [" ".join(rng.choice(["w%d" % rng.randrange(k), "Up", "#tag"][:rng.choice((1, 1, 2, 3))]) for _ in range(rng.choice((150, 250))))
            for k in (20, 400, 400, 900)]
    docs = [(number, rng.choice(long + ODD_TEXTS[:4]), rng.choice(["s1", "s2", "", None]), rng.choice([True, False, None]))
            for number in range(120)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, source string, good boolean").withColumn("failed", F.lit("clash"))
    failed = filter_audit.failed_filters(table).join(table.select(F.col("doc_id").alias("id"), F.coalesce("good", F.lit(False)).alias("good")), "id")
    assert sorted(tuple(row) for row in filter_audit.order_report(failed, flags=("good",)).collect()) == _plain_report(docs)
    assert filter_audit.order_report(filter_audit.failed_filters(table.limit(0))).count() == 0


def test_repeated_and_unnamed_rows_count_as_copies(spark):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id bigint, text string").withColumn("source", F.lit("s"))
    row = filter_audit.order_report(filter_audit.failed_filters(table)).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed) == (2, 2)


def _plain_ranking(docs, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total, all_terms = len(held), sum(sum(counts.values()) for _, counts in held)
    frequency = Counter(term for _, counts in held for term in counts)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            padding = 100 - 75 + 75 * sum(counts.values()) * total // all_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[term] + 1)))
                                * (10**9 * counts[term] // (1000 * counts[term] + 8 * padding)) for term in terms(text) if counts[term]), doc_id))
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return sorted(ranked)


@pytest.mark.parametrize("group_docs, block_chars", [(8192, 20_000_000), (7, 2_000)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, group_docs, block_chars):
    monkeypatch.setattr(lexical_search, "GROUP_DOCS", group_docs)
    rng = random.Random(6)
    text = lambda n, most: " ".join(f"T{min(rng.randrange(most), rng.randrange(most))}," for _ in range(n))
    docs = [(number, text(rng.randrange(1, 60), 150)) for number in range(150)]
    docs += [(200 + number, docs[number % 3][1]) for number in range(30)]  # ties
    docs += [(300, None), (301, ""), (302, "?!"), (303, "Été été"), (304, text(5000, 150))]
    items = [(number, text(rng.randrange(1, 12), 150)) for number in range(12)]
    items += [(20, None), (21, "unknown"), (22, "ÉTÉ"), (23, text(400, 150)), (24, "T1 T1 t1")]  # one with over 64 terms
    found = lexical_search.ranked_documents(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                                            spark.createDataFrame(items + items[:2], "item_id int, text string"), 10, block_chars=block_chars)
    assert sorted(tuple(row) for row in found.collect()) == _plain_ranking(docs, items, 10)


def test_ranking_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a"), (None, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id int, text string")
    assert [tuple(row) for row in lexical_search.ranked_documents(docs, items).orderBy("rank").select("rank", "doc_id").collect()] == [(1, None), (2, 1)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == lexical_search.ranked_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("row_words", [256, 3, 1])
def test_marginals_equal_sums_over_all_state_sequences(monkeypatch, row_words):
    monkeypatch.setattr(span_tagger, "ROW_WORDS", row_words)
    rng = np.random.default_rng(7)
    model = span_tagger.SpanTagger(*rng.normal(size=(3, 9)), rng.normal(size=(2, 2)))
    sizes = np.array([0, 5, 1, 0, 8, 7, 2, 0])
    words = rng.integers(0, 9, sizes.sum())
    marginals, moves, at = [], np.zeros((2, 2)), 0
    for size in sizes:
        own = words[at:at + size]
        at += size
        evidence = [model.own[word] + (model.left[own[i - 1]] if i else 0) + (model.right[own[i + 1]] if i + 1 < size else 0)
                    for i, word in enumerate(own)]
        chances, seen, pairs = 0.0, np.zeros(size), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=int(size)) if size else ():
            steps = list(zip((0, *states), states))
            chance = math.exp(sum(model.moves[step] for step in steps) + sum(e for e, state in zip(evidence, states) if state))
            chances, seen = chances + chance, seen + chance * np.array(states)
            for step in steps:
                pairs[step] += chance
        if size:
            marginals.append(seen / chances)
            moves += pairs / chances
    found, expected = model.marginals(words, sizes)
    assert np.allclose(found, np.concatenate(marginals)) and np.allclose(expected, moves)


def test_toxic_texts_and_their_words_are_found(spark):  # the insults and labels are made up for the test
    rng = random.Random(8)
    plain = lambda n: [f"w{rng.randrange(300)}x" for _ in range(n)]

    def text(toxic):
        words = plain(rng.randrange(20, 80))
        for _ in range(rng.randrange(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Blorg", "zwickel" + rng.choice(["n", "st", "t"])]))
        return " ".join(words)

    rows = [(number, text(number % 5 == 0), int(number % 5 == 0)) for number in range(600)]
    copied = " ".join(plain(60)) + " blorg"
    rows += [(1000 + number, copied, 1) for number in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    judged = docs.where("doc_id < 1000 AND doc_id % 2 = 1").withColumn("judged", toxicity.judge(F.col("text"), model, spark)).collect()
    right = [(row.judged.score >= toxicity.TOXIC_FROM) == bool(row.toxic) for row in judged]
    assert sum(right) >= 0.97 * len(right)
    spelt = {row.text[span.start:span.end].lower()[:5] for row in judged for span in row.judged.spans}
    assert {"blorg", "zwick"} <= spelt and len(spelt) <= 4
    odd = spark.createDataFrame([(None,), ("",), ("?!",), ("\U0001F600 İ blorg",), ("w1x " * 50_000 + "blorg",)], "text string")
    answers = [row[0] for row in odd.select(toxicity.judge(F.col("text"), model, spark)).collect()]
    assert answers[0] == answers[1] == answers[2] and all(0 <= answer.score <= 1 for answer in answers)
    assert [tuple(span) for span in answers[3].spans] == [(4, 9)] and [tuple(span) for span in answers[4].spans] == [(200_000, 200_005)]


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    for labels in ([], [(1, 0), (2, None)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert {row[0].score for row in docs.select(toxicity.judge(F.col("text"), model, spark)).collect()} == {0.0}
