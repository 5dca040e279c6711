"""Full-text search over medical histories and notifications, from a stored index.

The index holds one row per word and document, in folders by word.  A search opens
only the folders of its own words, so its cost follows the documents that hold them,
not the size of the collection.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pulselake.sources.sinks import write_new

FOLDERS = 64
RESULTS = 20
# How soon repeated words stop adding to a score, and how much long documents are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


@F.arrow_udf(StringType())
def composed(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFC")


def words(text: str) -> Column:
    """Runs of letters, marks and digits in lower case and composed form."""
    return F.regexp_extract_all(composed(F.lower(text)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def _folder(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int").alias("folder")


def clinical_documents(users: DataFrame, notifications: DataFrame) -> DataFrame:
    """The searchable texts of both tables: ``source``, ``doc_id`` and ``text``."""
    histories = users.select(F.lit("history").alias("source"), F.col("user_id").alias("doc_id"), F.col("medical_history").alias("text"))
    return histories.unionByName(notifications.select(
        F.lit("notification").alias("source"), F.col("notification_id").alias("doc_id"), F.col("content").alias("text")))


def build_text_index(documents: DataFrame, path: str) -> str:
    """Write the index of ``documents`` (``source``, ``doc_id``, ``text``) to a new folder and return it."""
    split = documents.where(F.col("text").isNotNull()).select("source", "doc_id", words("text").alias("words"))
    split = split.withColumn("length", F.size("words")).where("length > 0")
    entries = (split.select("source", "doc_id", "length", F.explode("words").alias("word"))
               .groupBy("word", "source", "doc_id", "length").agg(F.count(F.lit(1)).alias("occurrences")))
    write_new(entries.select("*", _folder("word")).hint("rebalance", "folder").sortWithinPartitions("folder", "word"),
              f"{path}/entries", ["folder"])
    # A document's length is the sum of its words' occurrences.
    stored = documents.sparkSession.read.parquet(f"{path}/entries")
    sizes = stored.groupBy("source", "doc_id").agg(F.sum("occurrences").alias("length"))
    write_new(sizes.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")), f"{path}/sizes")
    return path


def search_text_index(spark: SparkSession, path: str, searches: Iterable[str], results: int = RESULTS) -> DataFrame:
    """The best documents of each search, ranked by BM25 over its distinct words."""
    texts = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = texts.select("search", F.explode(F.array_distinct(words("search"))).alias("word")).select("*", _folder("word")).collect()
    wanted = spark.createDataFrame([(r.search, r.word) for r in asked], "search string, word string")
    size = spark.read.parquet(f"{path}/sizes").first()
    entries = spark.read.parquet(f"{path}/entries").where(
        F.col("folder").isin(sorted({r.folder for r in asked})) & F.col("word").isin(sorted({r.word for r in asked})))
    holding = entries.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (size.documents - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    occurrences = F.col("occurrences")
    length = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (size.mean_length or math.inf))
    score = F.sum(rarity * (SATURATION + 1) * occurrences / (occurrences + length))
    # As small as the searches themselves; without it all entries of a frequent word would meet in one task.
    rarities = F.broadcast(wanted.join(holding, "word"))
    scores = (entries.join(rarities, "word").groupBy("search", "source", "doc_id")
              .agg(F.round(score, 6).alias("score")))
    rank = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "source", "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= results).select("search", "rank", "source", "doc_id", "score")
