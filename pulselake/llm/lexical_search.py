"""Ranked lexical search: the best documents for each of a set of queries, by term weights.

The queries are a stated set, taken in blocks of bounded text length, and all
documents are searched for each block:

1. One pass over the texts keeps, for each group of documents, which holds which
   query term how often.  The index goes to shared storage.
2. Its totals give the terms' weights.
3. Each group is searched for every query.  Bitmaps of the terms are transposed
   into one presence mask per document, and documents of equal masks form a
   class.  The most that any document of a class can score follows from its mask.
   Classes are scored in descending order of that bound until the worst of the
   best ``k`` documents beats the next bound, so most documents are never scored.
4. The groups' best are merged; every query has at most ``k`` rows per group.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case.  Null texts have none.  Equal scores are ordered by
ascending document ID, null first.  Rows of a query that repeat both ID and text
count once; texts that share an ID are ranked apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.lineage import cut_lineage

BEST = 10
BLOCK_CHARS = 20_000_000
# Documents searched together, and the postings after which a group of long ones ends early.
GROUP_DOCS = 8192
GROUP_POSTINGS = 4_000_000

_WEIGHT_SCALE, _TERM_SCALE = 1000, 1_000_000_000
_TF_FACTOR, _LENGTH_FACTOR, _LENGTH_PERCENT = 1000, 8, 75

_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_TERMS = bytes.maketrans(_SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz")

_INDEX = ("docs array<{id_type}>, lengths binary, terms binary, counts binary, holders binary, times binary, "
          "n_filled bigint, n_terms bigint")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode().translate(_TO_TERMS).split()


class QueryBlock:
    """Numbered terms of some queries, and for each query its terms with their repeats."""

    def __init__(self, texts: list[str | None]):
        self.numbers: dict[bytes, int] = {}
        self.queries = []
        for text in texts:
            terms = [self.numbers.setdefault(term, len(self.numbers)) for term in terms_of(text)]
            self.queries.append(np.unique(np.array(terms, np.int64), return_counts=True))


def _postings(numbers: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Terms that occur in a group of documents, how many hold each, and who holds it how often, term by term."""
    sizes = np.fromiter(map(len, numbers), np.int64, len(numbers))
    pairs = np.concatenate(numbers).astype(np.int64) * len(numbers) + np.repeat(np.arange(len(numbers)), sizes)
    pairs, times = np.unique(pairs, return_counts=True)
    terms, counts = np.unique(pairs // len(numbers), return_counts=True)
    return terms.astype("<i4"), counts.astype("<i4"), (pairs % len(numbers)).astype("<u2"), times.astype("<u4")


def _index(docs: DataFrame, numbers: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """One row per group of documents with its postings of the query terms."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names, lengths, found, held = shared.value, [], [], [], 0

        def group() -> pa.RecordBatch:
            parts = (np.array(lengths, "<i8"), *_postings(found))
            return pa.RecordBatch.from_arrays(
                [pa.array([names], pa.list_(id_type)), *[pa.array([part.tobytes()], pa.binary()) for part in parts],
                 pa.array([np.count_nonzero(parts[0])], pa.int64()), pa.array([sum(lengths)], pa.int64())],
                ["docs", "lengths", "terms", "counts", "holders", "times", "n_filled", "n_terms"])

        for batch in batches:
            id_type = batch.column(0).type
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                own = np.fromiter(map(known.get, terms, repeat(-1)), np.int32, len(terms))
                names.append(name)
                lengths.append(len(terms))
                found.append(own[own >= 0])
                held += len(found[-1])
                if len(names) == GROUP_DOCS or held >= GROUP_POSTINGS:
                    yield group()
                    names, lengths, found, held = [], [], [], 0
        if names:
            yield group()

    return docs.select(id_col, text_col).mapInArrow(
        index, _INDEX.format(id_type=docs.schema[id_col].dataType.simpleString()))


def _document_frequencies(index: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each query term; one row per term reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms, counts in zip(batch.column(0), batch.column(1)):
                totals[np.frombuffer(terms.as_py(), "<i4")] += np.frombuffer(counts.as_py(), "<i4")
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen], pa.int64())], ["term", "n"])

    held = np.zeros(n_terms, np.int64)
    for row in index.select("terms", "counts").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row.term] = row.n
    return held


class DocumentGroup:
    """Postings of a group of documents with the score of each."""

    def __init__(self, parts: list[bytes], weights: np.ndarray, n_filled: int, n_terms: int):
        lengths, terms, counts, holders, times = (np.frombuffer(part, kind) for part, kind in zip(
            parts, ("<i8", "<i4", "<i4", "<u2", "<u4")))
        self.size = len(lengths)
        self.holders, times = holders.astype(np.int64), times.astype(np.int64)
        padding = 100 - _LENGTH_PERCENT + _LENGTH_PERCENT * lengths * n_filled // max(1, n_terms)
        self.scores = np.repeat(weights[terms], counts) * (
            _TERM_SCALE * times // (_TF_FACTOR * times + _LENGTH_FACTOR * padding[self.holders]))
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts
        self.row = np.full(len(weights), -1, np.int64)
        self.row[terms] = np.arange(len(terms))
        self.most = np.maximum.reduceat(self.scores, self.starts) if len(terms) else np.zeros(0, np.int64)
        present = np.zeros((len(terms), self.size), bool)
        present[np.repeat(np.arange(len(terms)), counts), self.holders] = True
        self.bitmaps = np.packbits(present, axis=1)

    def _classes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct presence masks, a row of bits over ``rows`` each, and every document's class."""
        bits = np.unpackbits(self.bitmaps[rows], axis=1, count=self.size)
        words = -(-len(rows) // 64)
        masks = np.zeros((self.size, 8 * words), np.uint8)
        masks[:, :-(-len(rows) // 8)] = np.packbits(bits, axis=0).T
        keys = masks.view(np.uint64)[:, 0] if words == 1 else masks.view(np.dtype((np.void, 8 * words)))[:, 0]
        _, first, of_doc = np.unique(keys, return_index=True, return_inverse=True)
        return np.unpackbits(masks[first], axis=1, count=len(rows)), of_doc

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, names: list) -> list[tuple[int, int]]:
        """The ``k`` documents of highest score above zero, as (score, place); ties go to the smaller name."""
        rows = self.row[terms]
        rows, repeats = rows[rows >= 0], repeats[rows >= 0]
        if not len(rows):
            return []
        masks, of_doc = self._classes(rows)
        bounds = masks @ (self.most[rows] * repeats)
        order = np.argsort(-bounds, kind="stable")
        members = np.argsort(of_doc, kind="stable")
        ends = np.cumsum(np.bincount(of_doc, minlength=len(bounds)))
        found: list[tuple[int, int]] = []
        first, step = 0, 1
        while first < len(order) and bounds[order[first]] > 0:
            if len(found) == k and found[-1][0] > bounds[order[first]]:
                break
            classes = order[first:first + step]
            docs = np.sort(np.concatenate([members[ends[c - 1] if c else 0:ends[c]] for c in classes]))
            scores = self._score(docs, rows, repeats)
            if len(found) == k:
                docs, scores = docs[scores >= found[-1][0]], scores[scores >= found[-1][0]]
            elif len(scores) > k:
                least = np.partition(scores, -k)[-k]
                docs, scores = docs[scores >= least], scores[scores >= least]
            found += [(int(score), int(doc)) for score, doc in zip(scores, docs) if score > 0]
            found = sorted(found, key=lambda hit: (-hit[0], names[hit[1]] is not None, names[hit[1]]))[:k]
            first, step = first + step, 2 * step
        return found

    def _score(self, docs: np.ndarray, rows: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Whole scores of some documents, given in ascending order."""
        scores = np.zeros(len(docs), np.int64)
        for row, times in zip(rows, repeats):
            holders = self.holders[self.starts[row]:self.ends[row]]
            at = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
            scores += np.where(holders[at] == docs, times * self.scores[self.starts[row] + at], 0)
        return scores


def _search(docs: DataFrame, block: QueryBlock, k: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of every group for each query of a block: ``query``, ``doc_id`` and ``score``."""
    session = docs.sparkSession
    index = cut_lineage(_index(docs, block.numbers, id_col, text_col))
    totals = index.agg(F.sum("n_filled"), F.sum("n_terms")).first()
    n_filled, n_terms = (int(total or 0) for total in totals)
    held = _document_frequencies(index, len(block.numbers))
    weights = np.array([math.floor(_WEIGHT_SCALE * math.log((2 * n_filled + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    shared = session.sparkContext.broadcast((block.queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        for batch in batches:
            for at in range(batch.num_rows):
                names, *parts = (batch.column(i)[at].as_py() for i in range(6))
                group = DocumentGroup(parts, weights, n_filled, n_terms)
                hits = [(number, names[doc], score) for number, (terms, repeats) in enumerate(queries)
                        for score, doc in group.best(terms, repeats, k, names)]
                columns = list(zip(*hits)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], batch.column(0).type.value_type),
                     pa.array(columns[2], pa.int64())], ["query", "doc_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = index.select("docs", "lengths", "terms", "counts", "holders", "times").mapInArrow(
        search, f"query bigint, doc_id {id_type}, score bigint")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = BEST, id_col: str = "doc_id", text_col: str = "text",
                     query_id: str = "item_id", query_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents for each query: ``query_id``, ``rank`` from 1, ``doc_id`` and ``score``."""
    session, asked = docs.sparkSession, queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    total = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-2 * total // block_chars)) if total > block_chars else 1
    of_block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    kind = queries.schema[query_id].dataType.simpleString()
    found = []
    for number in range(blocks):
        rows = asked.where(of_block == number).collect()
        hits = _search(docs, QueryBlock([row.text for row in rows]), k, id_col, text_col)
        names = session.createDataFrame([(at, row.id) for at, row in enumerate(rows)], f"query bigint, id {kind}")
        hits = hits.join(F.broadcast(names), "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score")
        found.append(hits if blocks == 1 else cut_lineage(hits))  # the next block's index takes this one's place
    return reduce(DataFrame.unionByName, found)
