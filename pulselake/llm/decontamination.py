"""Benchmark decontamination: find test items that a document contains.

An item counts as contained when at least 80 % of its distinct five-word
shingles occur in the document, however long the document is.  The search has
two steps:

* Items are partitioned by their number of shingles.  Each partition has its own
  MinHash sketch size, one more than the shingles its largest item may lack and
  still be contained.  A document that contains an item therefore always holds
  at least one of the item's sketch shingles, so no contained item is missed.
* Every item whose sketch is hit is verified by exact shingle containment.

Documents are only scanned, and no pair is built except for sketch hits.  The test
items are a stated query set.  They are taken in blocks of bounded text length, one
block per pass over the documents, and each pass's outcome is stored before the next
block is read.  So neither the driver nor an executor ever holds more than one block.

Words are runs of letters, digits and underscores in lower case, so punctuation
and case do not hide a copy.  An item of three or four words is one shingle.  Shorter
ones, which any text may hold, never match, and null texts contain nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from pulselake.llm.lineage import cut_lineage

SHINGLE_WORDS = 5
MIN_ITEM_WORDS = 3
MIN_CONTAINMENT = 0.8
BLOCK_CHARS = 20_000_000

_WORD = re.compile(r"\w+")
_FILTER_BITS = 22


def _shingle_hashes(words: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` word numbers."""
    mixed = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        mixed = (mixed ^ words[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class ItemIndex:
    """Sketches and shingles of one block of test items."""

    def __init__(self, items: list[tuple[object, str | None]], min_containment: float = MIN_CONTAINMENT):
        self.min_containment = min_containment
        self.vocabulary: dict[str, int] = {}
        self.shingles: list[set[tuple[int, ...]]] = []
        self.ids = []
        self.lengths: set[int] = set()
        by_hash = defaultdict(list)
        for item_id, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _WORD.findall((text or "").lower())]
            if len(words) < MIN_ITEM_WORDS:
                continue
            length = min(len(words), SHINGLE_WORDS)
            self.lengths.add(length)
            shingles = set(zip(*(words[i:] for i in range(length))))
            largest = (1 << len(shingles).bit_length()) - 1  # of the item's size partition
            sketch_size = largest - int(np.ceil(min_containment * largest - 1e-9)) + 1
            for value in np.unique(_shingle_hashes(np.array(words, np.uint64), length))[:sketch_size].tolist():
                by_hash[value].append(len(self.ids))
            self.shingles.append(shingles)
            self.ids.append(item_id)
        self.by_hash = dict(by_hash)
        self.hit = np.zeros(1 << _FILTER_BITS, bool)
        self.hit[np.array(list(self.by_hash), np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, text: str | None) -> list[dict]:
        """Items that the text contains, with the share of their shingles found."""
        words = _WORD.findall((text or "").lower())
        if len(words) < MIN_ITEM_WORDS or not self.ids:
            return []
        numbers = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.uint64, len(words))
        hashes = np.concatenate([_shingle_hashes(numbers, length) for length in self.lengths])
        hits = set(hashes[self.hit[hashes >> np.uint64(64 - _FILTER_BITS)]].tolist())
        candidates = sorted({item for value in hits for item in self.by_hash.get(value, ())})
        if not candidates:
            return []
        numbers = numbers.tolist()
        present = set().union(*(zip(*(numbers[i:] for i in range(length))) for length in self.lengths))
        found = ((item, len(self.shingles[item] & present) / len(self.shingles[item])) for item in candidates)
        return [{"item_id": self.ids[item], "containment": share} for item, share in found
                if share >= self.min_containment - 1e-9]


def _item_blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> tuple[int, Iterator[list[tuple]]]:
    """The number of blocks, and the blocks in turn, each read when its turn comes and at most about ``block_chars`` long."""
    total = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = -(-2 * total // block_chars) if total > block_chars else 1
    of_block = F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks))
    return blocks, ([tuple(row) for row in items.where(of_block == block).select(id_col, text_col).collect()] for block in range(blocks))


def _contained(text: Column, index: Broadcast, id_type: DataType) -> Column:
    """For each text, an array of the block's items it contains: ``item_id`` and ``containment``."""
    result = StructType().add("item_id", id_type).add("containment", "double")
    arrow_result = to_arrow_type(ArrayType(result))

    @F.arrow_udf(ArrayType(result))
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.search(value.as_py()) for value in texts], arrow_result)

    return found(text)


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  min_containment: float = MIN_CONTAINMENT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that contain none of the test items."""
    blocks, contents = _item_blocks(items, item_id, item_text, block_chars)
    for block in contents:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, min_containment))
        docs = docs.where(F.size(_contained(F.col(text_col), index, items.schema[item_id].dataType)) == 0)
        if blocks > 1:
            docs = cut_lineage(docs)
            index.destroy()
    return docs


def contaminated_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id: str = "item_id", item_text: str = "text", min_containment: float = MIN_CONTAINMENT,
                           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document that contains a test item: the document, the best containment and the items' IDs.

    Rows that repeat both ID and text are one document.
    """
    blocks, contents = _item_blocks(items, item_id, item_text, block_chars)
    hits = []
    for block in contents:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, min_containment))
        found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                            _contained(F.col(text_col), index, items.schema[item_id].dataType).alias("found")).where(F.size("found") > 0)
        hits.append(found if blocks == 1 else cut_lineage(found))
        if blocks > 1:
            index.destroy()
    merged = reduce(DataFrame.unionByName, hits).groupBy("id", "text_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
    return merged.select(F.col("id").alias(id_col), F.array_max("found.containment").alias("containment"),
                         F.col("found.item_id").alias("item_ids"))
