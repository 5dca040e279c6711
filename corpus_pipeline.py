"""Corpus preparation: from raw documents to token IDs in five stages.

Each stage takes what its predecessor kept and returns documents with the same
columns; the last one returns them with their token IDs instead of the text.
Every result is stored as Parquet before the next stage reads it, so a failure
repeats one stage at most.

Stages accept nulls in any column, empty tables and extra columns of any name.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import byte_bpe, decontamination, quality_rules, secret_scan, simhash_dedup
from pulselake.llm.columns import free_name
from pulselake.session import output_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that the quality rules reject; null and blank texts are among them."""
    name = free_name(docs, "measures")
    return quality_rules.measures(docs, name=name).where(quality_rules.keeps(F.col(name))).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the document of the smallest ID of each near-duplicate group; of repeated rows, keep one."""
    text_hash = F.xxhash64("text")
    rows = docs.select(F.struct(F.col("doc_id"), text_hash.alias("text_hash")).alias("row"), "text")
    groups = simhash_dedup.near_duplicates(rows, id_col="row")
    first = F.col("row").eqNullSafe(F.col("component_id"))
    dropped = groups.where(~first).select("row.*").distinct().withColumnsRenamed(
        {"doc_id": "dropped_id", "text_hash": "dropped_hash"})
    same_row = docs["doc_id"].eqNullSafe(dropped["dropped_id"]) & (text_hash == dropped["dropped_hash"])
    kept = docs.join(dropped, same_row, "left_anti")
    if groups.where(first).groupBy("row").count().where("count > 1").isEmpty():
        return kept
    name = free_name(docs, "text_hash")
    return kept.withColumn(name, text_hash).dropDuplicates(["doc_id", name]).drop(name)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    items = spark.read.parquet(f"{location.rstrip('/')}/benchmark.parquet")
    return decontamination.without_items(docs, items)


def mask_secrets(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace secrets in texts by a placeholder; a changed text gets its new length in ``n_chars``."""
    base, found = free_name(docs, "base_spans"), free_name(docs, "secret_spans")
    scanned = secret_scan.secret_spans(docs, base_name=base, all_name=found)
    changed = F.size(found) > 0
    masked = secret_scan.mask_spans(F.col("text"), F.col(found))
    new = {"text": masked}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed, F.length(masked)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return scanned.withColumns(new).select(*[F.col(f"`{name}`") for name in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace each text by its token IDs (little-endian unsigned 32-bit integers) and their number."""
    ids, count = (free_name(docs, name) for name in ("token_ids", "n_tokens"))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = docs.withColumn(ids, byte_bpe.encode(F.col("text"), ranks)).drop("text")
    return encoded.withColumn(count, (F.octet_length(ids) / 4).cast("bigint"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{output_root(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage_{number}")
        docs = spark.read.parquet(f"{folder}/stage_{number}")
    return docs
