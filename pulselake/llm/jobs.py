"""Jobs over a folder of corpus tables: each applies one operator to its whole table.

Tables are Parquet under one location: ``documents`` (doc_id, text, lang),
``benchmark`` (item_id, text), ``labels`` (doc_id, quality, toxic).  Tokenizer files come from the folder given, by
default the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import (byte_bpe, decontamination, filter_audit, language_id, lexical_search, quality_rules,
                           secret_scan, simhash_dedup, token_store, toxicity, wordpiece_counts)
from pulselake.session import output_root


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, kept out of training to measure models on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def corpus_token_ids(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the corpus as token IDs and read back each document's place, length and checksum."""
    folder = f"{output_root(spark)}/token_store/{uuid.uuid4().hex}"
    token_store.write_token_store(_table(spark, location, "documents"), folder,
                                  _tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    stored = token_store.read_token_store(spark, folder)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    return decontamination.contaminated_documents(_table(spark, location, "documents"),
                                                  _table(spark, location, "benchmark"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones."""
    docs = _table(spark, location, "documents")
    held_out = _held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"),
                            language_id.predict(F.col("text"), model, spark).alias("predicted"))
    return predicted.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"),
                            F.col("predicted.score").alias("score"))


def document_token_counts(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of greedy longest-match tokens per document, for budgets and sampling weights."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return _table(spark, location, "documents").select(
        "doc_id", wordpiece_counts.token_count(F.col("text"), ranks).alias("n_tokens"))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(_table(spark, location, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document: counts by known form, a digest of those and all spans."""
    found = secret_scan.secret_spans(_table(spark, location, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter(
        "base_spans", lambda span: span["rank"] == secret_scan.KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(secret_scan.span_text(F.col("base_spans")), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secret_spans")).alias("spans"))


def document_bpe_ids(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = _table(spark, location, "documents").select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = quality_rules.measures(_table(spark, location, "documents").select("doc_id", "text"))
    m = F.col("measures")
    return judged.select("doc_id", *[m[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality_rules.base_failed(m).alias("base_failed"), quality_rules.keeps(m).alias("kept"))


def filter_interactions(spark: SparkSession, location: str) -> DataFrame:
    """What five common filters remove from every source in each order, and how much labelled text is lost or caught."""
    labels = _table(spark, location, "labels").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost"))
    failed = filter_audit.failed_filters(_table(spark, location, "documents")).join(labels, "id", "left")
    return filter_audit.order_report(failed.fillna(False, ["good_lost", "toxic_lost"]), flags=("good_lost", "toxic_lost"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document with its offending spans, learnt from two thirds of the labelled ones."""
    docs = _table(spark, location, "documents")
    labels = _table(spark, location, "labels").where(~_held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    judged = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                         toxicity.judge(F.col("text"), model, spark).alias("judged"))
    return judged.select("doc_id", "held_out", F.col("judged.score").alias("score"),
                         (F.col("judged.score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
                         F.col("judged.spans").alias("spans"))


def benchmark_sources(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_table(spark, location, "documents"), _table(spark, location, "benchmark"))
