"""Toxicity: find offending words in context and judge texts by them.

Labels say which texts are toxic, not which words.  Training goes in three steps,
all on bounded samples of the labelled texts:

1. A stem, which is a whole word or how words begin, is offensive if it stands in far
   more different surroundings in toxic texts than in clean ones.  Stems cover the
   forms of inflected words.  Copies of a passage repeat their surroundings, so a
   much-copied toxic text does not make all its words offensive.
2. Words with offensive stems in toxic texts are the labelled tokens from which a
   linear-chain conditional random field learns (``pulselake.llm.span_tagger``).
3. The expected number of offending words, the sum of the field's marginals, and the
   length become a probability by logistic regression.  Its weights are fitted on a
   third of the texts, with stems and field learnt from the others, as unseen texts
   show fewer findings than those learnt from.  Then the first two steps use all texts.

Judging reads whole texts and nothing else, and never shuffles.  Null texts count
as empty; texts without words get the lowest score.  Without labels of both kinds
there is nothing to learn, and every text scores 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.span_tagger import SpanTagger

MAX_TEXTS = 10_000         # labelled texts of each kind
MAX_WINDOWS = 2_000        # stretches of text with and without an offensive word that the field learns from
WINDOW_WORDS = 64
MAX_STEMS = 20_000         # offensive stems, the surest first
MAX_NEIGHBOURS = 5_000     # other words whose presence beside a word may matter, the most frequent ones
TOXIC_FROM = 0.7

STEM_LENGTHS = range(4, 9)
MIN_SURROUNDINGS = 3       # in toxic texts
MIN_LOG_RATIO = 1.0        # of the shares in toxic and clean texts, after taking off the standard deviations below
DEVIATIONS = 2.0

_WORD_END = "_"
_LEAST = 1e-3

_WORD = re.compile(r"\w+")
_GROUP_CHARS = 4_000_000
_CACHED_WORDS = 500_000


class _Numbers(dict):
    """Numbers of words as texts spell them: that of the surest stem, which is the lowest, or 0."""

    def __init__(self, stems: dict[str, int]):
        super().__init__()
        self._stems = stems

    def __missing__(self, word: str) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        whole = word.lower()
        stems = [whole + _WORD_END, *(whole[:length] for length in STEM_LENGTHS if length <= len(whole))]
        number = self[word] = min((self._stems[stem] for stem in stems if stem in self._stems), default=0)
        return number


@dataclass
class ToxicityModel:
    """Numbered stems, the field that tags words by them, and the weights that turn its findings into a score."""

    stems: dict[str, int]
    tagger: SpanTagger
    weights: np.ndarray | None = None
    numbers: _Numbers | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "numbers": None}

    def tag(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Marginal of every word of the texts, one text after another, and the number of words of each text."""
        if self.numbers is None:
            self.numbers = _Numbers(self.stems)
        found = [_WORD.findall(text) for text in texts]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        numbers = np.fromiter((self.numbers[word] for words in found for word in words), np.int64, sizes.sum())
        return self.tagger.marginals(numbers, sizes)[0], sizes

    def judge(self, texts: list[str]) -> list[dict]:
        """Score and offending spans of each text; a span is a run of words more likely offending than not."""
        marginals, sizes = self.tag(texts)
        ends = np.cumsum(sizes)
        scores = self.score(_sums(marginals, sizes), sizes)
        answers = [{"score": float(score), "spans": []} for score in scores]
        offending = marginals >= 0.5
        for at in np.unique(np.searchsorted(ends, np.flatnonzero(offending), "right")).tolist():
            own = offending[ends[at] - sizes[at]:ends[at]].tolist()
            spans, last = answers[at]["spans"], -2
            for number, word in enumerate(_WORD.finditer(texts[at])):
                if own[number]:
                    start = spans.pop()["start"] if last == number - 1 else word.start()
                    spans.append({"start": start, "end": word.end()})
                    last = number
        return answers

    def score(self, expected: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of being toxic from the expected number of offending words and the number of words."""
        if self.weights is None:
            return np.zeros(len(expected))
        return 1 / (1 + np.exp(-(_findings(expected, sizes) @ self.weights)))


def _sums(marginals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), marginals, minlength=len(sizes))


def _findings(expected: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What the score is a line of, one row per text."""
    return np.stack([np.ones(len(expected)), np.log(expected + _LEAST), np.log(sizes + 1.0)], axis=1)


def _groups(texts: Iterator[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about ``_GROUP_CHARS`` characters."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= _GROUP_CHARS:
            yield group
            group, held = [], 0
    if group:
        yield group


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> tuple[DataFrame, dict]:
    """Labelled texts (text, toxic), at most ``most`` of each kind and copies once, and how many documents each stands for."""
    judged = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col) > 0).alias("toxic"))
    totals = {row.toxic: row.n for row in judged.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = reduce(DataFrame.unionByName, [
        judged.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(most) for kind in (True, False)])
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # At most twice ``most`` IDs are broadcast, whatever the number of labels.
    sampled = texts.join(F.broadcast(chosen), "id").select("text", "toxic").distinct()
    return sampled, {kind: max(1.0, n / most) for kind, n in totals.items()}


def _word_surroundings(sample: DataFrame) -> DataFrame:
    """For each word, the number of different pairs of neighbours it has in toxic and in clean texts."""
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                words = _WORD.findall(text.as_py().lower())
                triples = iter(set(zip(["", *words], words, [*words[1:], ""])))
                while part := list(islice(triples, 100_000)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([word for _, word, _ in part]), pa.array([toxic] * len(part)),
                         pa.array([xxhash.xxh64_intdigest(f"{a} {b}") - (1 << 63) for a, _, b in part], pa.int64())],
                        ["word", "toxic", "around"])

    found = sample.select("text", "toxic").mapInArrow(surroundings, "word string, toxic boolean, around bigint").distinct()
    return found.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))


def _stem_table(words: DataFrame) -> tuple[dict[str, int], int]:
    """Numbered stems, and how many of them, the first ones, are offensive."""
    toxic_total, clean_total = (float(total or 1) for total in words.agg(F.sum("toxic"), F.sum("clean")).first())
    whole = F.concat("word", F.lit(_WORD_END))
    starts = [F.when(F.length("word") >= length, F.left("word", F.lit(length))) for length in STEM_LENGTHS]
    stems = (words.where("toxic > 0 OR clean > 0").select(F.explode(F.array_compact(F.array(whole, *starts))).alias("stem"), "toxic", "clean")
             .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    clean = F.col("clean") + 0.5
    certainty = (F.log(F.col("toxic") / toxic_total) - F.log(clean / clean_total)
                 - DEVIATIONS * F.sqrt(1 / F.col("toxic") + 1 / clean))
    offensive = [row.stem for row in stems.where(F.col("toxic") >= MIN_SURROUNDINGS).withColumn("certainty", certainty)
                 .where(F.col("certainty") > MIN_LOG_RATIO).orderBy(F.desc("certainty"), F.desc(F.length("stem")), "stem")
                 .limit(MAX_STEMS).collect()]
    frequent = [row.stem for row in words.select(whole.alias("stem"), (F.col("toxic") + F.col("clean")).alias("n"))
                .orderBy(F.desc("n"), "stem").limit(MAX_NEIGHBOURS).collect()]
    return {stem: number for number, stem in enumerate(dict.fromkeys(offensive + frequent), 1)}, len(offensive)


def _labelled_windows(sample: DataFrame, stems: dict[str, int], n_offensive: int, most: int) -> list:
    """Stretches of numbered words with a label each, at most ``most`` of those with a label and of those without."""
    shared = sample.sparkSession.sparkContext.broadcast(stems)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Numbers(shared.value)
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                numbers = np.array([known[word] for word in _WORD.findall(text.as_py())], "<i4")
                labels = (numbers > 0) & (numbers <= n_offensive) & toxic
                cuts = range(0, len(numbers), WINDOW_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers[at:at + WINDOW_WORDS].tobytes() for at in cuts], pa.binary()),
                     pa.array([labels[at:at + WINDOW_WORDS].tobytes() for at in cuts], pa.binary()),
                     pa.array([bool(labels[at:at + WINDOW_WORDS].any()) for at in cuts], pa.bool_())],
                    ["numbers", "labels", "offends"])

    found = sample.mapInArrow(windows, "numbers binary, labels binary, offends boolean").distinct()
    order = F.xxhash64("numbers", "labels")
    return [row for offends in (True, False)
            for row in found.where(F.col("offends") == offends).orderBy(order, "numbers").limit(most).collect()]


def _fit_field(sample: DataFrame, max_windows: int) -> ToxicityModel:
    """Stems and the field that tags words by them, without weights for a score."""
    words = _word_surroundings(sample).persist()
    stems, n_offensive = _stem_table(words)
    words.unpersist()
    windows = _labelled_windows(sample, stems, n_offensive, max_windows)
    numbers, marked = (np.concatenate([np.zeros(0, kind), *(np.frombuffer(row[at], kind) for row in windows)]).astype(np.int64)
                       for at, kind in enumerate(("<i4", "?")))
    sizes = np.array([len(row.labels) for row in windows], np.int64)
    return ToxicityModel(stems, SpanTagger.fit(numbers, sizes, marked, len(stems) + 1))


def _fit_weights(findings: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; each text counts as often as ``counts`` says."""
    weights = np.zeros(findings.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(findings @ weights, -30, 30)))
        slope = findings.T @ (counts * (toxic - chance)) - 0.1 * weights
        bend = (findings * (counts * chance * (1 - chance))[:, None]).T @ findings + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_texts: int = MAX_TEXTS, max_windows: int = MAX_WINDOWS) -> ToxicityModel:
    """Learn from ``docs`` with a label in ``labels``, where 0 means clean and anything above toxic."""
    sample, stands_for = _sample(docs, labels, id_col, text_col, label_col, max_texts)
    if len(stands_for) < 2:
        return ToxicityModel({}, SpanTagger.untrained(1))
    sample = sample.persist()
    for_score = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    shared = docs.sparkSession.sparkContext.broadcast(_fit_field(sample.where(~for_score), max_windows))

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(_sums(*found), found[1]) for found in map(shared.value.tag, _groups(text.as_py() for text in batch.column(0)))]
            expected, words = (np.concatenate(part) for part in zip((np.zeros(0), np.zeros(0, np.int64)), *parts))
            yield pa.RecordBatch.from_arrays([pa.array(expected), pa.array(words), batch.column(1)], ["expected", "words", "toxic"])

    found = sample.where(for_score).mapInArrow(tagged, "expected double, words bigint, toxic boolean").toPandas()
    model = _fit_field(sample, max_windows)
    sample.unpersist()
    model.weights = _fit_weights(_findings(found["expected"].to_numpy(), found["words"].to_numpy()),
                                 found["toxic"].to_numpy(float), found["toxic"].map(stands_for).to_numpy(float))
    return model


def judge(text: Column, model: ToxicityModel, session) -> Column:
    """Struct of a text's ``score`` from 0 to 1 and its offending ``spans`` (``start``, ``end``), in code points."""
    shared = session.sparkContext.broadcast(model)
    kind = pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("struct<score:double,spans:array<struct<start:int,end:int>>>")
    def judged(texts: pa.Array) -> pa.Array:
        groups = _groups(value.as_py() for value in texts)
        return pa.array([answer for group in groups for answer in shared.value.judge(group)], kind)

    return judged(text)
