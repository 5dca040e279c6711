"""SimHash near-duplicates: fingerprints that differ in at most two bits, at corpus scale.

A text's 64-bit fingerprint is the bitwise majority of the hashes of its word
shingles.  To find close fingerprints without comparing all of them, each is cut
into two 32-bit segments.  Two fingerprints within two bits agree on one segment
up to at most one bit, so they share a signature "segment with this bit deleted".
Every distinct fingerprint is indexed under its 64 deletion variants, equal
variants meet in one sorted pass, and each meeting is verified on all 64 bits.

Where more than ``MAX_BUCKET`` distinct fingerprints share a variant (a huge
group of near copies), comparing them pairwise would be quadratic.  Those
fingerprints are indexed again under all 2,016 deletions of two bits instead.  Two
fingerprints share such a signature exactly when they are within two bits, so
linking each signature's members in a chain loses no link.

Exact copies share one fingerprint and are collapsed before the search, links
are chains and spanning trees rather than all pairs, and groups come from
connected components over the distinct fingerprints.

Null, empty and blank texts have fingerprint zero and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.lineage import cut_lineage
from pulselake.operators.graph import component_labels

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BUCKET = 4096

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of one text.

    Words are separated by ASCII white space and A-Z is lower-cased; a text of
    fewer words than a shingle is one shingle.  A bit is set when more than
    half of the shingle hashes, repeats included, have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes())


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.array([text_fingerprint(value.as_py(), shingle_words) for value in texts], np.uint64)
        return pa.array(values.view(np.int64))

    return fingerprints(text)


def _deletions(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64 one-bit deletion variants: an index (segment and bit) and the segment's other bits, as one key."""
    keys, owners = [], []
    for segment in range(2):
        part = (values >> np.uint64(32 * segment)) & np.uint64(0xFFFFFFFF)
        for bit in range(32):
            keys.append((part & ~np.uint64(1 << bit)) | np.uint64((32 * segment + bit) << 32))
            owners.append(values)
    return np.concatenate(keys), np.concatenate(owners)


def _spanning_links(members: np.ndarray, key: int, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all members within ``max_bits`` of each other, as few as possible."""
    bit = key >> 32
    segment = np.uint64(0xFFFFFFFF << (32 * (bit // 32)) & 0xFFFFFFFFFFFFFFFF)
    # Members equal on the whole segment meet under all its 32 variants; only the first one need link them.
    first = bit % 32 == 0
    links, left = [], np.arange(len(members))
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            at, frontier = frontier[0], frontier[1:]
            apart = members[left] ^ members[at]
            near = np.bitwise_count(apart) <= max_bits
            if not first:
                near &= (apart & segment) != 0
            links += [(members[at], members[other]) for other in left[near]]
            frontier, left = np.concatenate((frontier, left[near])), left[~near]
    return links


def _links(index: DataFrame, max_bits: int, max_bucket: int) -> DataFrame:
    """Read the index in key order: links of ordinary buckets, and members of oversized ones with a null partner."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, oversized = None, [], False

        def flush() -> list[tuple[int, int | None]]:
            if oversized or sum(map(len, members)) < 2:
                return []
            return _spanning_links(np.concatenate(members), int(key), max_bits)

        for batch in batches:
            keys = batch.column(0).to_numpy()
            values = batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))
            # Keys that occur once inside the batch link nothing; only its first and last may go on elsewhere.
            shared = ends - starts > 1
            shared[[0, -1]] = True
            found: list[tuple[int, int | None]] = []
            for start, end in zip(starts[shared], ends[shared]):
                if keys[start] != key:
                    found += flush()
                    key, members, oversized = keys[start], [], False
                members.append(values[start:end])
                if oversized or sum(map(len, members)) > max_bucket:
                    found += [(value, None) for part in members for value in part]
                    members, oversized = [], True
            yield _link_batch(found)
        yield _link_batch(flush())

    return index.mapInArrow(scan, "lo bigint, hi bigint")


def _link_batch(found: list[tuple[int, int | None]]) -> pa.RecordBatch:
    signed = [[None if v is None else int(np.uint64(v).view(np.int64)) for v in side] for side in zip(*found)] or [[], []]
    return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in signed], ["lo", "hi"])


def close_fingerprints(distinct: DataFrame, max_bits: int = 2, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (lo, hi) that connect all fingerprints of column ``fp`` within ``max_bits`` (two at most) bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("two segments find fingerprints that differ in at most two bits")

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = _deletions(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64))], ["k", "fp"])

    index = distinct.select("fp").mapInArrow(variants, "k bigint, fp bigint").repartition("k").sortWithinPartitions("k")
    found = cut_lineage(_links(index, max_bits, max_bucket))
    crowded = found.where(F.col("hi").isNull()).select(F.col("lo").alias("fp")).distinct()
    pairs = [(1 << a) | (1 << b) for a, b in combinations(range(64), 2)]

    def double_deletions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0).to_numpy().view(np.uint64):
                keys = value & ~np.array(pairs, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pairs)), pa.int32()), pa.array(keys.view(np.int64)),
                     pa.array(np.full(len(pairs), value).view(np.int64))], ["bits", "k", "fp"])

    # At most four fingerprints share a two-bit deletion; each links to the smallest of them.
    cliques = (crowded.mapInArrow(double_deletions, "bits int, k bigint, fp bigint").groupBy("bits", "k")
               .agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)
               .select(F.array_min("fps").alias("lo"), F.explode("fps").alias("hi")))
    near = F.bit_count(F.col("lo").bitwiseXOR(F.col("hi"))) <= max_bits
    return found.where(F.col("hi").isNotNull()).unionByName(cliques.where("lo <> hi").where(near))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = 2, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """One row per document: its ID, fingerprint ``fp``, ``group_fp`` and ``component_id``.

    ``group_fp`` names the group of documents linked through close
    fingerprints; ``component_id`` is the smallest document ID in it.
    """
    session = docs.sparkSession
    marked = cut_lineage(docs.select(F.col(id_col), fingerprint(F.col(text_col), shingle_words).alias("fp")))
    distinct = marked.groupBy("fp").agg(F.min(id_col).alias("first_id"))
    labels = component_labels(session, close_fingerprints(distinct, max_bits, max_bucket))
    grouped = distinct.join(labels, distinct.fp == labels.node, "left").select(
        "fp", "first_id", F.coalesce("label", "fp").alias("group_fp"))
    smallest = grouped.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    of_fingerprint = grouped.select("fp", "group_fp").join(smallest, "group_fp")
    return marked.join(of_fingerprint, "fp").select(id_col, "fp", "group_fp", "component_id")
