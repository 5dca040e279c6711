"""Quality rules: a threshold table compiled into one Spark projection.

Each rule bounds one measure of a text.  ``compile_rules`` turns a table of
rules into a single boolean expression, so judging a corpus is one scan inside
Spark's own code with no user function and no shuffle.

Words are runs of characters other than ASCII white space.  Null and blank texts
have no words and are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20

_BLANKS = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "it", "was", "for", "on", "with", "are", "this",
              "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein",
              "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "dans",
              "el", "y", "los", "se", "del", "las", "por", "con", "no", "una", "su", "para", "es", "al")
_PUNCTUATION = ".,;:!?…\"'()[]{}«»„“”‚‘’¿¡*_-–—"

# A word list has hardly any stop words and no sentences.  Shorter texts may lack stop words by chance, and prose in
# other languages has none of these but still has sentences of a usual length.
WORD_LIST_MIN_WORDS = 50
WORD_LIST_STOP_SHARE = 0.01
SENTENCE_WORDS = (4, 50)
_SENTENCE_END = r"""[.!?…。！？।؟۔։።]["'”’»)\]]*+(?=[\x20\x09-\x0D]|$)"""


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``measure`` lies between ``least`` and ``most``, both included."""

    measure: str
    least: float | None = None
    most: float | None = None


# What prose passes and page furniture, symbol noise, shouting and boilerplate do not.
RULES = (
    Rule("mean_word_chars", 2, 20),
    Rule("symbols_per_word", most=0.1),
    Rule("exclamations_per_word", most=0.5),
    Rule("letter_word_share", least=0.6),
    Rule("word_list", most=0),
    Rule("duplicate_line_share", most=0.4),
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text, its first copy included."""
    def covered(sorted_windows: Column) -> Column:
        same = lambda a, b: F.get(sorted_windows, a)["hash"] == F.get(sorted_windows, b)["hash"]
        repeated = F.filter(sorted_windows, lambda window, i: F.coalesce(same(i, i - 1), F.lit(False))
                            | F.coalesce(same(i, i + 1), F.lit(False)))
        # Each window in text order covers its words up to the next window's start.
        return _let(F.array_sort(F.transform(repeated, lambda window: window["at"])), lambda starts: F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("last")),
            lambda state, at: F.struct((state["n"] + F.least(at - state["last"], F.lit(REPEAT_WINDOW))).alias("n"),
                                       at.alias("last")),
            lambda state: state["n"]))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda at: F.struct(F.xxhash64(*[F.get(words, at + i) for i in range(REPEAT_WINDOW)]).alias("hash"),
                            at.alias("at")))
    return F.when(F.size(words) > REPEAT_WINDOW, _let(F.array_sort(windows), covered)).otherwise(0)


def measures(docs: DataFrame, text_col: str = "text", name: str = "measures") -> DataFrame:
    """Add a struct with every measure the rules may bound."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, _BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.withColumn(name, F.struct(words.alias("words"), lines.alias("lines")))
    words, lines = F.col(name)["words"], F.col(name)["lines"]
    size = lambda column: F.size(column).cast("bigint")
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    base = base.withColumn(name, F.struct(
        size(words).alias("n_words"), size(lines).alias("n_lines"),
        without("\x20\x09\x0a\x0b\x0c\x0d").alias("n_blanks"), F.length(text).alias("n_chars"),
        without(_SYMBOLS).cast("bigint").alias("n_symbols"), without("!").alias("n_exclamations"),
        (size(lines) - size(F.array_distinct(lines))).alias("n_dup_lines"),
        _let(words, _repeated_words).cast("bigint").alias("n_repeat_words"),
        size(F.filter(words, lambda word: word.rlike(r"\p{L}"))).alias("n_letter_words"),
        size(F.filter(words, lambda word: F.lower(F.btrim(word, F.lit(_PUNCTUATION))).isin(*STOP_WORDS))).alias("n_stop_words")))
    m = F.col(name)
    per_word = lambda count: m[count] / F.greatest(m["n_words"], F.lit(1))
    word_chars = (m["n_chars"] - m["n_blanks"]).cast("bigint")
    sentences = F.regexp_count(text, F.lit(_SENTENCE_END))
    has_sentences = m["n_words"].between(sentences * SENTENCE_WORDS[0], sentences * SENTENCE_WORDS[1])
    few_stop_words = (m["n_words"] >= WORD_LIST_MIN_WORDS) & (per_word("n_stop_words") < WORD_LIST_STOP_SHARE)
    return base.withColumn(name, F.struct(
        m["n_words"].alias("n_words"), word_chars.alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        (word_chars / F.greatest(m["n_words"], F.lit(1))).alias("mean_word_chars"),
        per_word("n_symbols").alias("symbols_per_word"), per_word("n_exclamations").alias("exclamations_per_word"),
        per_word("n_letter_words").alias("letter_word_share"), per_word("n_stop_words").alias("stop_word_share"),
        F.when(few_stop_words, (~has_sentences).cast("int")).otherwise(0).alias("word_list"),
        (m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1))).alias("duplicate_line_share")))


def base_failed(m: Column) -> Column:
    """Too short, or more than a fifth of the words lie in repeated five-word windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def compile_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the measures: whether a text passes every rule."""
    bounds = [m[rule.measure] >= rule.least for rule in rules if rule.least is not None]
    bounds += [m[rule.measure] <= rule.most for rule in rules if rule.most is not None]
    return reduce(lambda a, b: a & b, bounds, F.lit(True))


def keeps(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The verdict on a text: past the base checks and every rule."""
    return ~base_failed(m) & compile_rules(m, rules)
