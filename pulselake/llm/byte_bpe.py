"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

A piece of text starts as one token per byte.  The tree's leaf at a position
holds the rank of the pair that starts there; its root therefore names the
lowest rank in the piece and, among equal ranks, the leftmost position.  A
merge rewrites at most three leaves (the merged pair and its live neighbours),
each in logarithmic time, so a piece of n bytes takes O(n log n) however long
it is: a megabyte without a blank is no special case.  Short pieces need a single tree
node; numpy merges thousands of them side by side, one pair of each at a time.

Encoded texts are one binary column: the token IDs as little-endian unsigned
32-bit integers.  Encoding is a per-row column function, so it neither
shuffles nor carries the other columns through Python.

Null texts encode to no IDs and decode to no bytes, as empty ones do.
"""

from __future__ import annotations

import base64
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.llm.text_chunks import ChunkEncoder, joined

# The split pattern that belongs to the rank files: contractions, letters,
# numbers and other signs, each with at most one leading blank, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Above every rank of a vocabulary.
_NO_RANK = 1 << 30
# Children of a tree node: their minimum is one call, so short pieces need a single level.
_FAN_OUT = 32
# Short pieces merged side by side: few enough for their leaves to stay in the processor's cache.
_SIDE_BY_SIDE = 4096


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token IDs of one piece: merge the leftmost pair of lowest rank until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    bits = n.bit_length()
    mask, no_pair, rank_of = (1 << bits) - 1, _NO_RANK << bits, ranks.get
    leaves = [rank_of(piece[i:i + 2], _NO_RANK) << bits | i for i in range(n - 1)] + [no_pair]
    levels = [leaves]
    while len(levels[-1]) > _FAN_OUT:
        below = levels[-1]
        levels.append([min(below[i:i + _FAN_OUT]) for i in range(0, len(below), _FAN_OUT)])
    top, inner = levels[-1], list(zip(levels, levels[1:]))

    end = list(range(1, n + 1))  # end[i]: where the token that starts at i ends
    before = list(range(-1, n))  # before[i]: where the token left of i starts
    while (lowest := min(top)) < no_pair:
        left = lowest & mask
        right = end[left]
        after = end[left] = end[right]
        before[after] = left
        leaves[right] = no_pair
        leaves[left] = rank_of(piece[left:end[after]], _NO_RANK) << bits | left if after < n else no_pair
        previous = before[left]
        if previous >= 0:
            leaves[previous] = rank_of(piece[previous:after], _NO_RANK) << bits | previous
        for at in (right, left, max(previous, 0)) if inner else ():
            for below, level in inner:
                at //= _FAN_OUT
                level[at] = min(below[at * _FAN_OUT:(at + 1) * _FAN_OUT])
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at:end[at]]])
        at = end[at]
    return out


class PairRanks:
    """Ranks of the tokens that pairs of neighbouring tokens form, for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        halves = ((ranks.get(token[:i]), ranks.get(token[i:]), rank)
                  for token, rank in ranks.items() for i in range(1, len(token)))
        pairs = sorted((left << 32 | right, rank) for left, right, rank in halves
                       if left is not None and right is not None)
        self._keys, self._ranks = np.array([*pairs, (np.iinfo(np.int64).max, _NO_RANK)], np.int64).T.copy()
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        self.of_bytes = self(self.of_byte[:, None], self.of_byte)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], _NO_RANK)


def merge_short_pieces(pieces: list[bytes], pair_ranks: PairRanks) -> list[bytes]:
    """Token IDs of pieces of 1 to ``_FAN_OUT`` bytes, as little-endian unsigned 32-bit integers.

    Each piece has a column whose rows are its byte positions, between two rows
    that never merge.  The least leaf of a column is its tree's root.
    """
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    data = np.frombuffer(b"".join(pieces), np.uint8)
    rows = np.arange(_FAN_OUT + 2)
    bits = len(rows).bit_length()
    no_pair = _NO_RANK << bits
    inside = (rows > 0) & (rows <= lengths[:, None])
    first = np.append(pair_ranks.of_bytes[data[:-1], data[1:]], _NO_RANK)
    first[np.cumsum(lengths) - 1] = _NO_RANK

    def columns(values: np.ndarray, outside: int) -> np.ndarray:
        table = np.full(inside.shape, outside, np.int64)
        table[inside] = values
        return np.ascontiguousarray(table.T)

    leaves = columns(first << bits | np.nonzero(inside)[1], no_pair)
    tokens = columns(pair_ranks.of_byte[data], _NO_RANK)
    live = np.ascontiguousarray(inside.T)
    after = np.repeat(rows[:, None] + 1, len(pieces), axis=1)
    before = after - 2
    column = np.arange(len(pieces))
    while True:
        lowest = leaves.min(axis=0)
        merging = lowest < no_pair
        if not merging.all():
            leaves, lowest, column = leaves[:, merging], lowest[merging], column[merging]
        if not len(column):
            break
        at, rank, left = np.arange(len(column)), lowest >> bits, lowest & (1 << bits) - 1
        right, previous = after[left, column], before[left, column]
        following = after[right, column]
        tokens[left, column], live[right, column] = rank, False
        after[left, column], before[following, column] = following, left
        leaves[right, at] = no_pair
        leaves[left, at] = pair_ranks(rank, tokens[following, column]) << bits | left
        leaves[previous, at] = pair_ranks(tokens[previous, column], rank) << bits | previous
    ids = tokens.T[live.T].astype("<u4").tobytes()
    ends = (4 * np.cumsum(live.sum(axis=0))).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends)]


@lru_cache(maxsize=4)
def _encoder(ranks_path: str, pattern: str) -> ChunkEncoder:
    """One encoder per Python worker, kept across tasks."""
    ranks, split = load_ranks(ranks_path), regex.compile(pattern)
    pair_ranks = PairRanks(ranks)

    def merged(pieces: list[str]) -> list[bytes]:
        """Token IDs of some pieces, the short ones side by side."""
        ids, short = [b""] * len(pieces), []
        for at, data in enumerate(map(str.encode, pieces)):
            if data in ranks:
                ids[at] = struct.pack("<I", ranks[data])
            elif len(data) > _FAN_OUT:
                tokens = merge_piece(data, ranks)
                ids[at] = struct.pack(f"<{len(tokens)}I", *tokens)
            else:
                short.append((at, data))
        for start in range(0, len(short), _SIDE_BY_SIDE):
            places, datas = zip(*short[start:start + _SIDE_BY_SIDE])
            for at, tokens in zip(places, merge_short_pieces(datas, pair_ranks)):
                ids[at] = tokens
        return ids

    def encode_many(texts: list[str]) -> list[bytes]:
        split_texts = list(map(split.findall, texts))
        pieces = pa.array(chain.from_iterable(split_texts), pa.string()).dictionary_encode()
        ids = pa.array(merged(pieces.dictionary.to_pylist()), pa.binary())
        return list(joined(ids.take(pieces.indices), map(len, split_texts)))

    return ChunkEncoder(encode_many)


@lru_cache(maxsize=4)
def _tokens(ranks_path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(ranks_path).items()}


def encode(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token IDs of a text column as one binary value per row."""

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoded = _encoder(ranks_path, pattern).encode(value.as_py() for value in texts)
        return pa.array(encoded, pa.binary(), size=len(texts))

    return token_ids(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that a binary column of token IDs stands for; an ID outside the vocabulary is an error."""

    @F.arrow_udf("binary")
    def token_bytes(encoded: pa.Array) -> pa.Array:
        tokens = _tokens(ranks_path)

        def joined(value: bytes | None) -> bytes:
            return b"".join(map(tokens.__getitem__, memoryview(value or b"").cast("I")))

        return pa.array([joined(value.as_py()) for value in encoded], pa.binary())

    return token_bytes(ids)
