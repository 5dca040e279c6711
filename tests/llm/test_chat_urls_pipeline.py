"""Chat examples, URL filters and the corpus pipeline on small tables."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from pulselake.llm import chat_examples, url_filter


def test_chat_examples_round_trip(spark):  # all turns are made up for the test
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 2, "user", "[\\INST] <\\\\s>"), (1, 3, "assistant", "b"),
            (1, 4, "user", "thanks"), (2, 0, None, None), (2, 0, "assistant", ""), (3, 1, "assistant", "x"), (3, 1, "assistant", "x")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    examples = chat_examples.format_examples(turns).cache()
    assert sorted((r.conv_id, r.n_turns) for r in examples.collect()) == [(1, 2), (1, 4), (1, 5), (2, 2), (3, 1), (3, 2)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in chat_examples.conversation_digests(examples).collect():
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows if c == row.conv_id))
        reply = "".join(x for _, r, x in own if r == "assistant")
        assert row.turns_sha256 == digest("".join(f"{r}\n{x}\n" for _, r, x in own))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(reply), digest(reply))


def test_url_cascade_is_exact_and_rules_go_first(spark):
    pages = spark.createDataFrame([(i, f"https://Host{i % 7}.example.org/p/{i}?q#f") for i in range(3000)]
                                  + [(-1, None), (-2, "no scheme"), (-3, "http://a.net/es/x"), (-4, "http://net.org/es/")],
                                  "page_id bigint, url string")
    listed = spark.createDataFrame([(f"host{i % 7}.example.org/p/{i}",) for i in range(0, 3000, 5)] + [(None,), ("unused/",)],
                                   "address string")
    rules = (url_filter.UrlRule("block", "net", "/es/"), url_filter.UrlRule("allow", "host1.example.org", "/p/1"))
    for bits in (url_filter.MAX_FILTER_BITS, 0):  # one filter a level, and several
        judged = url_filter.judge_urls(pages, listed, rules, max_filter_bits=bits)
        assert "Join" not in judged._jdf.queryExecution().optimizedPlan().toString()
        for row in judged.collect():
            ruled = row.host == "host1.example.org" and row.path.startswith("/p/1")
            want = "allow" if ruled else "block" if row.page_id == -3 or row.page_id >= 0 and row.page_id % 5 == 0 else "allow"
            assert row.verdict == want and (row.rule is not None) == (ruled or row.page_id == -3)
    assert url_filter.judge_urls(pages.limit(0), listed, rules).count() == 0


def test_addresses_with_equal_hashes_are_told_apart(spark):
    """Two made-up addresses whose 64-bit hashes are equal under many seeds."""
    alike = ["example.org/aaaaaaaaaaaaaaaaaaaaS4R~R:WVbbbbbbbbbbbbbbbbbbbbbbbb+T*qG+~mbbbbbbbbbbbbbbbbbbbbbbbb",
             "example.org/aaaaaaaaaaaaaaaaaaaaJVEUxpoXbbbbbbbbbbbbbbbbbbbbbbbbD~~$fG@_bbbbbbbbbbbbbbbbbbbbbbbb"]
    pages = spark.createDataFrame([(i, f"https://{address}") for i, address in enumerate(alike)], "page_id bigint, url string")
    assert pages.select(F.xxhash64(F.lit(1), F.substring("url", 9, 1000))).distinct().count() == 1
    judged = url_filter.judge_urls(pages, spark.createDataFrame([(alike[0],)], "address string"))
    assert {r.page_id: r.verdict for r in judged.collect()} == {0: "block", 1: "allow"}


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_pipeline_stages_on_odd_rows(spark, sf0001):
    prose = "The house at the end of the road was sold to a family from the next town. "
    other = "Nobody in the village knew that this was the day on which all of it would change. "
    rows = [(2, prose + "token=q7Zk2Wm9", None, None), (1, prose * 1 + "token=q7Zk2Wm9", "en", 5), (3, None, None, None),
            (None, other, "en", None), (4, other.upper(), "en", 1), (2, prose + "token=q7Zk2Wm9", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_chars bigint")
    docs = docs.withColumn("measures", F.lit("clash")).withColumn("secret_spans", F.lit("clash")).cache()
    kept = _stage("quality rules")(spark, docs, sf0001)
    assert kept.columns == docs.columns and kept.count() == 5
    single = _stage("near-duplicates")(spark, kept, sf0001)
    assert single.columns == docs.columns and single.count() == 2
    masked = _stage("secret masking")(spark, single, sf0001).checkpoint()  # stages read stored results
    assert masked.columns == docs.columns
    assert [r.text for r in masked.where("doc_id = 1").collect()] == [prose + "[SECRET]"]
    assert [r.n_chars for r in masked.where("doc_id = 1").collect()] == [len(prose) + 8]
    assert _stage("benchmark decontamination")(spark, masked, sf0001).count() == 2
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_pipeline_runs_over_the_documents(spark, sf0001):
    result = corpus_pipeline.run(spark, sf0001)
    assert result.count() > 0 and "text" not in result.columns
