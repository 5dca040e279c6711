"""Encoding whole texts through a cache of their chunks.

Byte-level tokenizers split a text into pieces before they merge.  A run of white
space is one piece, except that its last character stands apart if a word follows.
A text may therefore be cut before a blank or newline that starts or ends such a run,
and each chunk encoded by itself: the concatenated IDs equal those of the whole text.
Natural text repeats its words, so most chunks are cache hits.  New ones are encoded
together, as the lines of one text: a newline between two words is a piece of its own.

Chunks and their IDs stay in Arrow columns, which take a few bytes besides the text
and are looked up, joined and cut without a Python object for each word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A blank or newline inside a run of white space: there a cut before each is not safe, and only runs are cut off.
_INSIDE_RUN = re.compile(r"\s[ \n](?:\s|\Z)")
_WORD_END = re.compile(r"(?<=\S)(?=[ \n])")

GROUP_CHARS = 4_000_000
CACHE_BYTES = 32_000_000


def joined(ids: pa.BinaryArray, counts: Iterable[int]) -> Iterator[bytes]:
    """The IDs of each text, given those of all its parts one after another and its number of parts."""
    _, offsets, data = ids.buffers()
    # All IDs lie in one buffer, so those of a text are one slice.
    data = memoryview(data or b"")
    starts = np.append(0, np.cumsum(np.fromiter(counts, np.int64)))
    ends = np.frombuffer(offsets, np.int32)[starts].tolist() if len(ids) else [0] * len(starts)
    for start, end in zip(ends, ends[1:]):
        yield data[start:end].tobytes()


class ChunkEncoder:
    """Encode texts chunk by chunk with a bounded cache.

    ``encode_many`` maps a list of strings to their IDs as little-endian
    unsigned 32-bit bytes.  Once the cache holds ``cache_bytes``, all chunks but those
    last asked for are forgotten; that bounds its memory and never changes a result.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], cache_bytes: int = CACHE_BYTES):
        self._encode_many = encode_many
        self._cache_bytes = cache_bytes
        self._newline = np.frombuffer(encode_many(["\n"])[0], "<u4")[0]
        self._chunks, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """IDs of each text; null counts as empty.

        Texts are taken in groups of about ``GROUP_CHARS`` characters, so that
        new chunks are encoded many at a time and in bounded memory.
        """
        group, held = [], 0
        for text in texts:
            group.append(text or "")
            held += len(group[-1])
            if held >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, held = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        in_runs = [text[:2].isspace() or _INSIDE_RUN.search(text) is not None for text in texts]
        lines = pc.replace_substring(pa.array([text for text, runs in zip(texts, in_runs) if not runs], pa.string()), "\n", " \n")
        # A newline before each text makes its first chunk one like those at the start of a line.
        split = pc.split_pattern(pc.binary_join_element_wise("\n", lines, ""), " ")
        words = split.flatten().dictionary_encode()
        chunks = pc.if_else(pc.starts_with(words.dictionary, "\n"), words.dictionary,
                            pc.binary_join_element_wise("", words.dictionary, " "))
        usual = joined(self._ids_of(chunks).take(words.indices), pc.list_value_length(split))
        # Other texts are only cut where their runs of white space start.
        parts = [_WORD_END.split(text) for text, runs in zip(texts, in_runs) if runs]
        words = pa.array(chain.from_iterable(parts), pa.string()).dictionary_encode()
        others = joined(self._ids_of(words.dictionary).take(words.indices), map(len, parts))
        for runs in in_runs:
            yield next(others) if runs else next(usual)[4:]

    def _ids_of(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """The IDs of different chunks, from the cache where it has them."""
        if not len(chunks):
            return pa.array([], pa.binary())
        at = pc.index_in(chunks, self._chunks)
        missing = at.is_null().to_numpy(zero_copy_only=False)
        new = chunks.filter(at.is_null())
        at = at.fill_null(0).to_numpy().copy()
        at[missing] = len(self._chunks) + np.arange(len(new))
        self._chunks = pa.concat_arrays([self._chunks, new])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(new)])
        found = self._ids.take(pa.array(at))
        if self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            fits = chunks.nbytes + found.nbytes <= self._cache_bytes // 2
            self._chunks, self._ids = (chunks, found) if fits else (chunks[:0], found[:0])
        return found

    def _encode_new(self, chunks: pa.StringArray) -> pa.BinaryArray:
        """Encode chunks: a word after a blank or newline as a line of one text, any other by itself."""
        first, word = pc.utf8_slice_codeunits(chunks, 0, 1), pc.utf8_slice_codeunits(chunks, 1)
        starts_line = pc.equal(first, "\n")
        # Printable characters are no white space, except the blank.
        is_line = pc.and_(pc.or_(starts_line, pc.equal(first, " ")), pc.and_(pc.not_equal(word, ""), pc.and_(
            pc.utf8_is_printable(word), pc.invert(pc.match_substring(word, " ")))))
        lines, starts_line = chunks.filter(is_line), starts_line.filter(is_line)
        text = "".join(pc.if_else(starts_line, lines, pc.binary_join_element_wise("", lines, "\n")).to_pylist())
        of_text, *of_others = self._encode_many([text, *chunks.filter(pc.invert(is_line)).to_pylist()])

        ids = np.frombuffer(of_text, "<u4")
        kept, newlines = np.ones(len(ids), bool), np.flatnonzero(ids == self._newline)
        kept[newlines] = starts_line.to_numpy(zero_copy_only=False)
        ends = 4 * np.append(0, np.cumsum(kept))[np.append(newlines, len(ids))]
        of_lines = pa.Array.from_buffers(pa.binary(), len(lines), [
            None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(ids[kept])])
        is_line = is_line.to_numpy(zero_copy_only=False)
        place = np.where(is_line, np.cumsum(is_line) - 1, len(lines) + np.cumsum(~is_line) - 1)
        return pa.concat_arrays([of_lines, pa.array(of_others, pa.binary())]).take(pa.array(place))
