"""Token-ID output: encode a corpus once and keep the IDs in a compact, ordered store.

Documents are range-partitioned by ID, encoded with a byte-level tokenizer and
written as one shard per task.  A row of the store is a segment: some whole
documents, their lengths, and their IDs as patched frame-of-reference blocks
(``pulselake.llm.id_blocks``).  Spark commits the shards, so a lost executor
only repeats its own shard.

The position of a document in the corpus is its shard's offset (a running sum
over shard totals, one row per shard) plus its place in the shard, so no task
ever sees more than its own documents.

Null texts count as empty and yield just the end ID; rows without an ID come
first; rows that repeat an ID stay side by side, ordered by text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulselake.llm.id_blocks import pack, unpack
from pulselake.llm.text_chunks import ChunkEncoder

SEGMENT_IDS = 1 << 16


@lru_cache(maxsize=4)
def _encoder(tokenizer_path: str) -> ChunkEncoder:
    """One encoder per Python worker, kept across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True  # a text that spells a special token is ordinary text

    def encode_many(texts: list[str]) -> list[bytes]:
        # The batch call leaves out character offsets, which nothing here reads.
        encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(each.ids, "<u4").tobytes() for each in encoded]

    return ChunkEncoder(encode_many)


def write_token_store(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every document, append ``end_id`` to each, and write the IDs in ascending document order."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = _encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.uint32(end_id).astype("<u4").tobytes()
        names, lengths, parts, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            values = pa.array([names], pa.list_(id_arrow))
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([held], pa.int64()), values,
                 pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([pack(np.frombuffer(b"".join(parts), "<u4"))], pa.binary())],
                ["shard", "first", "n_ids", "docs", "lengths", "blocks"])

        for batch in batches:
            id_arrow = batch.column(0).type
            texts = (text.as_py() for text in batch.column(1))
            for name, encoded in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids = encoded + end
                names.append(name)
                lengths.append(len(ids) // 4)
                parts.append(ids)
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    yield segment()
                    first, names, lengths, parts, held = first + held, [], [], [], 0
        if names:
            yield segment()

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    ordered.mapInArrow(segments, f"shard int, first bigint, n_ids bigint, docs array<{id_type}>, "
                                 "lengths array<bigint>, blocks binary").write.parquet(folder)


def read_token_store(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: its ID, ``start`` (IDs of all documents before it) and its ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, the end ID included.
    """
    store = spark.read.parquet(folder)
    id_type = store.schema["docs"].dataType.elementType.simpleString()
    totals = store.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, lengths, blocks = (batch.column(i)[row] for i in range(4))
                bounds = np.concatenate(([0], np.cumsum(lengths.values.to_numpy())))
                ids = unpack(blocks.as_py()).astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + bounds[:-1], pa.int64()),
                     pa.array([ids[4 * a:4 * b] for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    [id_col, "start", "ids"])

    # One offset per shard, so the broadcast side has as many rows as the store has files.
    placed = store.join(F.broadcast(offsets), "shard").select(
        (F.col("offset") + F.col("first")).alias("start"), "docs", "lengths", "blocks")
    return placed.mapInArrow(documents, f"`{id_col}` {id_type}, start bigint, ids binary")
