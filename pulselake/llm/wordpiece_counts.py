"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie with failure links.  Where a word leaves the trie, the
failure link leads to the node for what remains after the longest matches so
far, and a number stored at the node says how many pieces those matches were.
Each byte is read once, and counts come out without building a single piece.

A word is a run of non-blank characters with one blank before it: pieces that
start with a blank open words, all others continue them.  The vocabulary holds
every single byte, so every word can be matched.  Null and blank texts have no
words and no tokens.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.llm.byte_bpe import load_ranks

CACHED_WORDS = 400_000


class LongestMatchCounter:
    """A vocabulary trie whose nodes carry a failure link and the number of pieces it stands for."""

    def __init__(self, vocabulary: set[bytes]):
        self.step: list[dict[int, int]] = [{}]
        is_piece = [False]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self.step[node]:
                    self.step[node][byte] = len(self.step)
                    self.step.append({})
                    is_piece.append(False)
                node = self.step[node][byte]
            is_piece[node] = node > 0
        if not all(is_piece[self.step[0].get(byte, 0)] for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        self.fail, self.popped = [0] * len(self.step), [0] * len(self.step)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.step[parent].items():
                queue.append(node)
                if is_piece[node]:
                    self.popped[node] = 1
                    continue
                # The longest pieces of the parent's text are popped; what remains plus this byte is a shorter path.
                at, count = self.fail[parent], self.popped[parent]
                while byte not in self.step[at]:
                    at, count = self.fail[at], count + self.popped[at]
                self.fail[node], self.popped[node] = self.step[at][byte], count

    def count(self, text: bytes) -> int:
        """Number of pieces of the greedy longest match."""
        step, fail, popped, node, total = self.step, self.fail, self.popped, 0, 0
        for byte in text:
            while byte not in step[node]:
                total += popped[node]
                node = fail[node]
            node = step[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
        return total


@lru_cache(maxsize=2)
def _counter(ranks_path: str) -> tuple[LongestMatchCounter, dict[str, int]]:
    """The automaton and the counts of words seen, one per Python worker, kept across tasks."""
    return LongestMatchCounter(set(load_ranks(ranks_path))), {}


def token_count(text: Column, ranks_path: str) -> Column:
    """Number of greedy longest-match pieces in each text, with the vocabulary of a rank file."""

    @F.arrow_udf("bigint")
    def counts(texts: pa.Array) -> pa.Array:
        automaton, known = _counter(ranks_path)

        def total(text: str | None) -> int:
            words = (text or "").split()
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in set(words):
                if word not in known:
                    known[word] = automaton.count(b" " + word.encode())
            return sum(map(known.__getitem__, words))

        return pa.array([total(value.as_py()) for value in texts], pa.int64())

    return counts(text)
