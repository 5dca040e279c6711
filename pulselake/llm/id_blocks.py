"""Patched frame-of-reference blocks: a compact binary form of token-ID arrays.

An array is cut into blocks of 128 IDs.  Each block stores its minimum and the
differences from it, packed at the smallest width that holds 90 % of them.  The
few differences that need more bits keep their low bits in place and their high
bits in the block's exception list.  An index of block starts lets a reader
decode any range without touching the rest.

Layout, little-endian: uint32 number of IDs; per block uint32 minimum, uint8
width and uint8 number of exceptions; per block uint32 start in the body; then
the body, where a block is its packed bits, the exceptions' positions (uint8)
and their high bits (uint32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
PACKED_SHARE = 0.9


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _spread(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def pack(ids: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit IDs."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[:count] = ids
    if count:
        padded[count:] = ids[-1]
    rows = padded.reshape(blocks, BLOCK)
    low = rows.min(axis=1) if blocks else np.zeros(0, np.uint32)
    delta = rows - low[:, None]
    lengths = _bit_lengths(delta)
    rank = int(PACKED_SHARE * BLOCK)
    width = np.partition(lengths, rank, axis=1)[:, rank] if blocks else np.zeros(0, np.uint8)
    is_exception = lengths > width[:, None]
    exceptions = is_exception.sum(axis=1)
    packed_size = width.astype(np.int64) * (BLOCK // 8)
    starts = np.zeros(blocks + 1, np.int64)
    np.cumsum(packed_size + 5 * exceptions, out=starts[1:])
    body = np.zeros(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(delta[own].astype("<u4").view(np.uint8).reshape(len(own), BLOCK, 4), axis=2,
                             bitorder="little")[:, :, :w]
        body[_spread(starts[own], int(w) * BLOCK // 8)] = np.packbits(bits.reshape(len(own), -1), axis=1,
                                                                      bitorder="little")
    block, position = np.nonzero(is_exception)
    if len(block):
        nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        lists = starts[block] + packed_size[block]
        body[lists + nth] = position
        high = (delta[block, position] >> width[block]).astype("<u4").view(np.uint8).reshape(-1, 4)
        body[_spread(lists + exceptions[block] + 4 * nth, 4)] = high
    return b"".join((np.uint32(count).astype("<u4").tobytes(), low.astype("<u4").tobytes(), width.tobytes(),
                     exceptions.astype(np.uint8).tobytes(), starts[:-1].astype("<u4").tobytes(), body.tobytes()))


def unpack(data: bytes, first: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the IDs ``first`` up to ``stop`` (default: all), reading only the blocks that hold them."""
    count = int(np.frombuffer(data, "<u4", 1)[0])
    blocks = -(-count // BLOCK)
    stop = count if stop is None else min(stop, count)
    if first >= stop:
        return np.zeros(0, np.uint32)
    b0, b1 = first // BLOCK, -(-stop // BLOCK)
    low = np.frombuffer(data, "<u4", blocks, 4)[b0:b1]
    width = np.frombuffer(data, np.uint8, blocks, 4 + 4 * blocks)[b0:b1]
    exceptions = np.frombuffer(data, np.uint8, blocks, 4 + 5 * blocks)[b0:b1].astype(np.int64)
    starts = np.frombuffer(data, "<u4", blocks, 4 + 6 * blocks)[b0:b1].astype(np.int64)
    body = np.frombuffer(data, np.uint8, offset=4 + 10 * blocks) if len(data) > 4 + 10 * blocks else np.zeros(0, np.uint8)
    delta = np.zeros((b1 - b0, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = body[_spread(starts[own], int(w) * BLOCK // 8)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        delta[own] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    block = np.repeat(np.arange(b1 - b0), exceptions)
    if len(block):
        nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        lists = starts[block] + width[block].astype(np.int64) * (BLOCK // 8)
        high = body[_spread(lists + exceptions[block] + 4 * nth, 4)].copy().view("<u4")[:, 0]
        delta[block, body[lists + nth]] |= high << width[block]
    return (delta + low[:, None]).reshape(-1)[first - b0 * BLOCK:stop - b0 * BLOCK]
