"""A linear-chain conditional random field that marks words as offending or not.

Every word is in one of two states, plain or offending.  Weights of the word and
of its two neighbours say how much it speaks for the second state, and a table
of transitions says how states follow each other.  Forward and backward sums over
all state sequences give each word's exact marginal probability.

Many texts are worked through side by side: their words are cut into rows, numpy
takes one column of all rows at a time, and the rows of a long text are chained
by their 2 x 2 products.  A text of any length thus costs the same per word.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ROW_WORDS = 256


@dataclass
class _Rows:
    """Words cut into rows of at most ``ROW_WORDS``, the longest first, and arranged column by column."""

    order: np.ndarray    # place of each word in the texts, column by column
    bounds: np.ndarray   # where each column starts
    lengths: np.ndarray  # words per row
    chains: list[np.ndarray]  # rows that come first in their text, second, and so on
    row_of: dict[int, np.ndarray] = field(default_factory=dict)


def _arrange(sizes: np.ndarray) -> _Rows:
    """Rows for texts of the given numbers of words."""
    per_text = -(-sizes // ROW_WORDS)
    text = np.repeat(np.arange(len(sizes)), per_text)
    number = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = (np.cumsum(sizes) - sizes)[text] + number * ROW_WORDS
    lengths = np.minimum(sizes[text] - number * ROW_WORDS, ROW_WORDS)
    longest = np.argsort(-lengths, kind="stable")
    starts, lengths, number, text = starts[longest], lengths[longest], number[longest], text[longest]
    column = (np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint16)
    by_column = np.argsort(column, kind="stable")
    order = (np.repeat(starts, lengths) + column)[by_column]
    bounds = np.append(0, np.cumsum(np.bincount(column)))
    # Rows of equal number, by text; the texts that go on are a subset of those before.
    ranked = np.lexsort((text, number))
    cuts = np.flatnonzero(np.diff(number[ranked])) + 1
    chains = np.split(ranked, cuts) if len(ranked) else []
    return _Rows(order, bounds, lengths, chains, {at: text[rows] for at, rows in enumerate(chains)})


@dataclass
class SpanTagger:
    """Weights of numbered words; number 0 stands for every word that training did not keep."""

    own: np.ndarray
    left: np.ndarray
    right: np.ndarray
    moves: np.ndarray  # log weight of state j after state i

    @classmethod
    def untrained(cls, n_words: int) -> SpanTagger:
        return cls(np.zeros(n_words), np.zeros(n_words), np.zeros(n_words), np.log([[0.99, 0.01], [0.5, 0.5]]))

    def _evidence(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How much each word and its neighbours speak for the offending state."""
        total = self.own[words].copy()
        inner = np.ones(len(words), bool)
        inner[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
        follows = np.flatnonzero(inner)  # words with one before them in their text
        total[follows] += self.left[words[follows - 1]]
        total[follows - 1] += self.right[words[follows]]
        return total

    def marginals(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of being offending, and the expected number of each transition.

        ``words`` has the texts' word numbers one text after another, ``sizes`` the words per text.
        """
        if not len(words):
            return np.zeros(0), np.zeros((2, 2))
        rows, moves = _arrange(sizes), np.exp(self.moves)
        odds = np.exp(np.clip(self._evidence(words, sizes), -30, 30))[rows.order]
        weight = np.stack([1 / (1 + odds), odds / (1 + odds)])
        columns = list(zip(rows.bounds, rows.bounds[1:]))

        # Products of the steps from each row's start: [state before the row, state now, word].
        ahead = np.empty((2, 2, len(words)))
        product = np.broadcast_to(np.eye(2)[:, :, None], (2, 2, len(rows.lengths)))
        for start, end in columns:
            product = product[:, :, :end - start]
            product = product[:, :1] * moves[0][:, None] + product[:, 1:] * moves[1][:, None]
            product = product * weight[:, start:end]
            product /= product.sum((0, 1))
            ahead[:, :, start:end] = product

        # Chain the rows of each text: what is known before a row, and what follows it.
        last = rows.bounds[rows.lengths - 1] + np.arange(len(rows.lengths))
        whole = ahead[:, :, last]
        before, behind = np.ones((2, len(rows.lengths))), np.ones((2, len(rows.lengths)))
        before[1, rows.chains[0]] = 0  # a text starts after a plain word
        for at in range(1, len(rows.chains)):
            previous = rows.chains[at - 1][np.searchsorted(rows.row_of[at - 1], rows.row_of[at])]
            reached = before[0, previous] * whole[0][:, previous] + before[1, previous] * whole[1][:, previous]
            before[:, rows.chains[at]] = reached / reached.sum(0)
        for at in range(len(rows.chains) - 1, 0, -1):
            previous = rows.chains[at - 1][np.searchsorted(rows.row_of[at - 1], rows.row_of[at])]
            rest = (whole[:, :, rows.chains[at]] * behind[:, rows.chains[at]]).sum(1)
            behind[:, previous] = rest / rest.sum(0)

        # Then the backward pass, with the forward sums at hand.
        found, expected = np.empty(len(words)), np.zeros((2, 2))
        for at in range(len(columns) - 1, -1, -1):
            start, end = columns[at]
            here, rest = slice(0, end - start), behind[:, :end - start]
            forward = before[0, here] * ahead[0, :, start:end] + before[1, here] * ahead[1, :, start:end]
            joint = forward * rest
            found[start:end] = joint[1] / joint.sum(0)
            step = weight[:, start:end] * rest
            if at:
                earlier = columns[at - 1][0]
                reached = (before[0, here] * ahead[0, :, earlier:earlier + end - start]
                           + before[1, here] * ahead[1, :, earlier:earlier + end - start])
            else:
                reached = before
            pairs = reached[:, None] * moves[:, :, None] * step
            expected += (pairs / pairs.sum((0, 1))).sum(2)
            rest = (moves[:, :, None] * step).sum(1)
            behind[:, :end - start] = rest / rest.sum(0)
        marginal = np.empty(len(words))
        marginal[rows.order] = found
        return marginal, expected

    @classmethod
    def fit(cls, words: np.ndarray, sizes: np.ndarray, labels: np.ndarray, n_words: int, rounds: int = 120,
            penalty: float = 0.01, neighbour_penalty: float = 2.0) -> SpanTagger:
        """Raise the likelihood of the labelled words step by step, with a penalty on large weights.

        Neighbours have the higher penalty: a few chance neighbours must not explain what the words do.
        """
        model = cls.untrained(n_words)
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        before = np.append(0, labels[:-1]).astype(np.int64) if len(labels) else labels
        before[starts] = 0
        seen = np.bincount(2 * before + labels, minlength=4).reshape(2, 2)
        inner = np.ones(len(words), bool)
        inner[starts] = False
        follows = np.flatnonzero(inner)
        parts = ("own", "left", "right", "moves")
        penalties = {"own": penalty, "left": neighbour_penalty, "right": neighbour_penalty, "moves": penalty}
        speed = {part: np.full(getattr(model, part).shape, 1e-8) for part in parts}
        for _ in range(rounds):
            marginal, expected = model.marginals(words, sizes)
            missing = labels - marginal
            count = lambda at, value: np.bincount(at, value, minlength=n_words)
            slopes = {"own": count(words, missing), "left": count(words[follows - 1], missing[follows]),
                      "right": count(words[follows], missing[follows - 1]), "moves": seen - expected}
            for part in parts:
                weights = getattr(model, part)
                slope = slopes[part] - penalties[part] * weights
                speed[part] += slope ** 2
                setattr(model, part, weights + 0.5 * slope / np.sqrt(speed[part]))
        return model
