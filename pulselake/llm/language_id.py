"""Language identification by word frequencies with a back-off to character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word backs off to its character n-grams, longest first: the first length
with a known n-gram scores the word.  A text's language is the one with the
highest total, its score that language's share of the probability.

The tables are counted by Spark over a bounded sample of the labelled texts and
keep the most frequent entries, so the model that is broadcast has a fixed
maximum size.  Prediction reads only the text and never shuffles.

Texts that are null or have no letters are ``und`` with score 0.  Languages
that tie go to the alphabetically first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
MAX_TRAINING_TEXTS = 20_000
MAX_ENTRIES = 50_000  # of each table and language
LONGEST_GRAM = 5

_LETTERS = r"\p{L}+"
_WORD = regex.compile(_LETTERS)
_CACHED_WORDS = 200_000


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of character n-grams by length."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: list[dict[str, tuple[float, ...]]]
    unseen: dict[str, tuple[float, ...]] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "unseen": {}}

    def _back_off(self, word: str) -> tuple[float, ...]:
        padded = f"_{word}_"
        for length in range(LONGEST_GRAM, 0, -1):
            table = self.grams[length - 1]
            known = [table[gram] for i in range(len(padded) - length + 1) if (gram := padded[i:i + length]) in table]
            if known:
                return tuple(sum(column) / len(known) for column in zip(*known))
        return (0.0,) * len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language of a text and its probability."""
        words = _WORD.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(self.unseen) > _CACHED_WORDS:
            self.unseen.clear()
        for word in set(words):
            if word not in self.words and word not in self.unseen:
                self.unseen[word] = self._back_off(word)
        scores = np.array([self.words.get(word) or self.unseen[word] for word in words]).sum(axis=0)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def _log_frequencies(counts: DataFrame, languages: list[str]) -> dict[int, dict[str, tuple[float, ...]]]:
    """Counts (length, entry, lang, n) as smoothed log frequencies, the most frequent entries of each table only."""
    rank = F.row_number().over(Window.partitionBy("length", "lang").orderBy(F.desc("n"), "entry"))
    totals = {(row.length, row.lang): row.n for row in counts.groupBy("length", "lang").agg(F.sum("n").alias("n")).collect()}
    kept = (counts.withColumn("rank", rank).where(F.col("rank") <= MAX_ENTRIES).groupBy("length", "entry")
            .agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")))
    tables: dict[int, dict[str, tuple[float, ...]]] = {}
    for row in kept.collect():
        tables.setdefault(row.length, {})[row.entry] = tuple(
            math.log((row.by_lang.get(lang, 0) + 0.5) / (totals.get((row.length, lang), 0) + MAX_ENTRIES))
            for lang in languages)
    return tables


def sample_threshold(most: int, total: int) -> int:
    """Of ``total`` rows, about ``most`` have a 63-bit hash below this, however many there are."""
    return min((1 << 63) - 1, most * (1 << 63) // max(1, total))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Learn the tables from labelled texts; above ``max_texts`` of them, from a sample of about that size.

    The hash that samples covers ``id_col`` too, so a much-copied text enters with its share of copies, not with all.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    total = usable.count()
    if total > max_texts:
        place = F.shiftrightunsigned(F.xxhash64(id_col, text_col), 1)
        usable = usable.where(place < sample_threshold(max_texts, total))
    words = (usable.select(F.col(lang_col).alias("lang"),
                           F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(_LETTERS), F.lit(0))).alias("entry"))
             .groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")).persist())
    padded = F.concat(F.lit("_"), F.col("entry"), F.lit("_"))
    lengths = F.sequence(F.lit(1), F.lit(LONGEST_GRAM))
    grams = (words.select("lang", "n", padded.alias("word"), F.explode(lengths).alias("length"))
             .where(F.length("word") >= F.col("length"))
             .select("lang", "n", "length", "word",
                     F.explode(F.sequence(F.lit(1), F.length("word") - F.col("length") + 1)).alias("at"))
             .groupBy("length", F.expr("substring(word, at, length)").alias("entry"), "lang")
             .agg(F.sum("n").alias("n")))
    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    by_length = _log_frequencies(grams, languages)
    by_word = _log_frequencies(words.where("n > 1").select(F.lit(0).alias("length"), "entry", "lang", "n"), languages)
    words.unpersist()
    return LanguageModel(languages, by_word.get(0, {}), [by_length.get(n, {}) for n in range(1, LONGEST_GRAM + 1)])


def predict(text: Column, model: LanguageModel, session) -> Column:
    """Struct column with ``lang`` and ``score`` for each text."""
    shared = session.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        answers = [shared.value.predict(value.as_py()) for value in texts]
        return pa.StructArray.from_arrays([pa.array([a for a, _ in answers], pa.string()),
                                           pa.array([b for _, b in answers], pa.float64())], ["lang", "score"])

    return predicted(text)
