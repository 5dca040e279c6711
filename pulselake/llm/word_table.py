"""Counting words and characters of many UTF-8 texts in one table-driven pass.

A finite-state transducer reads the bytes of a whole batch of texts.  It has two
states, outside and inside a word, and a table gives each byte's next state and
what it counts as.  The next state depends on the byte alone, so numpy looks up
all bytes of a batch at once; only a text's first byte starts outside a word.

The word spans that the pass finds go into a hash table, one text's words apart
from another's.  A span joins an entry only after its bytes were compared with
the entry's, so equal hashes of different words never merge them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# What a byte counts as.  Bytes of 0x80 and above belong to words; 0x80 to 0xBF continue a code point.
_INSIDE, _CAPITAL, _CONTINUES, _SYMBOL = 1, 2, 4, 8
_BLANKS = b" \t\n\x0b\x0c\r"

# Texts read together: few enough bytes for the tables to stay in the processor's cache.
GROUP_BYTES = 1 << 20
# Spans are compared eight bytes at a time up to this length, longer ones whole.
_BY_EIGHT = 64

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)

COUNTS = ("words", "distinct_words", "capitals", "code_points", "symbols")


def byte_table(symbols: bytes) -> np.ndarray:
    """The transducer's table: for each byte, flags of the next state and of what the byte counts as."""
    table = np.full(256, _INSIDE, np.uint8)
    table[list(_BLANKS)] = 0
    table[ord("A"):ord("Z") + 1] |= _CAPITAL
    table[0x80:0xC0] |= _CONTINUES
    table[list(symbols)] |= _SYMBOL
    return table


class WordTable:
    """Distinct words per text, found by hash and verified by their bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray):
        """``data`` has the texts' bytes, and each span lies in the text that ``owners`` numbers."""
        self._data, self._starts, self._sizes, self._owners = data, starts, ends - starts, owners
        padded = np.append(data, np.zeros(8, np.uint8))
        self._eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position on
        self._padded = padded

    def _hashes(self) -> np.ndarray:
        """Polynomial hashes from running sums, so that a span costs the same at any length."""
        n = len(self._data) + 1
        powers = _powers(_BASE, n)
        sums = np.zeros(n, np.uint64)
        np.cumsum((self._data + np.uint64(1)) * powers[:-1], out=sums[1:])
        ends = self._starts + self._sizes
        own = (sums[ends] - sums[self._starts]) * _powers(pow(_BASE, -1, 1 << 64), n)[self._starts]
        own = (own ^ self._owners.astype(np.uint64) * np.uint64(_BASE)) * _MIX
        return (own ^ own >> np.uint64(32)) * _MIX

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether spans ``a`` and ``b`` are the same word of the same text."""
        same = (self._sizes[a] == self._sizes[b]) & (self._owners[a] == self._owners[b])
        open_pairs = np.flatnonzero(same)
        for at in range(0, _BY_EIGHT, 8):
            left, right = a[open_pairs], b[open_pairs]
            rest = np.minimum(self._sizes[left] - at, 8).astype(np.uint64)
            differ = self._eights[self._starts[left] + at] ^ self._eights[self._starts[right] + at]
            equal = differ << (np.uint64(64) - np.uint64(8) * rest) == 0
            same[open_pairs[~equal]] = False
            open_pairs = open_pairs[equal & (self._sizes[left] > at + 8)]
            if not len(open_pairs):
                return same
        for pair in open_pairs:
            size = self._sizes[a[pair]]
            left, right = (self._data[start:start + size] for start in (self._starts[a[pair]], self._starts[b[pair]]))
            same[pair] = np.array_equal(left, right)
        return same

    def distinct(self) -> np.ndarray:
        """The span that each distinct word of each text has in the table."""
        bits = max(1, int(2 * len(self._starts)).bit_length())
        slots = (self._hashes() >> np.uint64(64 - bits)).astype(np.int64)
        table = np.full(1 << bits, -1, np.int64)
        entered, pending = [], np.arange(len(slots))
        while len(pending):
            at = slots[pending]
            free = table[at] < 0
            table[at[free]] = pending[free]  # of several spans for one free slot, one stays
            holders = table[at]
            new = holders == pending
            entered.append(pending[new])
            other = ~new
            pending, holders = pending[other], holders[other]
            pending = pending[~self._equal(holders, pending)]
            slots[pending] = (slots[pending] + 1) & ((1 << bits) - 1)
        return np.concatenate(entered) if entered else np.array([], np.int64)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64; those of a usual group's length are kept."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, GROUP_BYTES + 1), base & (1 << 64) - 1, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= GROUP_BYTES + 1:
            _POWERS[base] = known
    return known[:n]


def _count_group(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Counts of the texts between neighbouring ``bounds`` of ``data``, one row each."""
    classes = table[data]
    inside = (classes & _INSIDE).astype(bool)
    filled = bounds[:-1] < bounds[1:]
    outside_before = np.append(True, ~inside[:-1])
    outside_before[bounds[:-1][filled]] = True
    outside_after = np.append(~inside[1:], True)
    outside_after[bounds[1:][filled] - 1] = True
    starts, ends = np.flatnonzero(inside & outside_before), np.flatnonzero(inside & outside_after) + 1

    def per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, bounds))

    words = per_text(starts)
    owners = np.repeat(np.arange(len(words)), words)
    distinct = np.bincount(owners[WordTable(data, starts, ends, owners).distinct()], minlength=len(words))
    capitals, continued, symbols = (per_text(np.flatnonzero(classes & flag)) for flag in (_CAPITAL, _CONTINUES, _SYMBOL))
    return np.stack([words, distinct, capitals, np.diff(bounds) - continued, symbols], axis=1)


def count_texts(texts: pa.Array, symbols: bytes) -> pa.StructArray:
    """``COUNTS`` of each text; a null text counts as empty."""
    whole = texts.fill_null("").cast(pa.large_string())
    _, offsets, values = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64)[whole.offset:whole.offset + len(whole) + 1] if len(whole) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.array([], np.uint8)
    table, counts, first = byte_table(symbols), [np.zeros((0, len(COUNTS)), np.int64)], 0
    while first < len(whole):
        # At least one text, and as many more as fit the group.
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + GROUP_BYTES, "right")) - 1)
        group = bounds[first:last + 1]
        counts.append(_count_group(data[group[0]:group[-1]], group - group[0], table))
        first = last
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in np.concatenate(counts).T], COUNTS)
