"""Secret scans: find and mask credentials with Spark's own functions.

Three kinds follow from their form: assignments to a password-like name, access
key IDs, and long hexadecimal runs.  A fourth kind, ``entropy``, finds random
strings of no known form: each long run of key characters is slid over with a
window of 20 characters, and the run is a secret from its first to its last
window whose Shannon entropy reaches the threshold of the window's character
class.  Random keys of few different characters have less entropy than those of
many, so each class has its own.  Counts are kept incrementally, and long runs are scanned in overlapping
pieces, so a step costs the same for any length.
An allow list suppresses the pieces of a run that only look random, but not the
keys beside them.  Runs inside a secret of a known form are not reported again.

Positions are in code points, the end exclusive.  Null texts count as empty and
have no spans.  Everything is one projection per row: nothing is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

WINDOW = 20
STRETCH = 256  # windows scanned together
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Least entropy in bits per character of a window, by the characters it is made of; the first class that fits counts.
# At least 99 of 100 random windows of a class reach its threshold.
CLASS_ENTROPY = (
    (r"^[0-9]+$", 2.4),
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 2.8),
    (r"^(?=.*[2-7])(?:[A-Z2-7]+|[a-z2-7]+)$", 3.25),
    (r"^(?=.*[0-9])(?:[A-Z0-9]+|[a-z0-9]+)$", 3.3),
)
# Names and paths reach the entropy of random keys: one letter case with separators, or nothing but words and numbers.
WORDS = r"^(?:[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+|[a-z]*(?:[A-Z]?[a-z]{2,}|[A-Z]{3,}|[0-9]+|[+/_=-]+)*+[A-Z]{0,2}[a-z]?)$"
WORDS_ENTROPY = 3.9
MIXED_ENTROPY = 3.6
# Pieces of a run that look random and are not secrets: UUIDs, alphabets written out, and placeholders of documentation.
UUID = r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})"
SAMPLE_KEY = "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
ALLOW = (rf"^{UUID}$", r"(?i)abcdefgh|01234567|12345678", r"(?i)example|sample|placeholder|x{6}")
# A run's pieces are what stands between separators; the first two forms have separators of their own.
PIECE = rf"(?<![A-Za-z0-9])(?:{UUID}|{SAMPLE_KEY})(?![A-Za-z0-9])|[A-Za-z0-9]+|[+/_=-]"


def _each_match(text: Column, pattern: str, value_group: int = 2) -> Column:
    """Array of (gap, size, value): code points since the last match, of the match, and of one group in it.

    The last alternative takes the text behind the last match, so the scan stays linear.
    """
    split = F.lit(rf"(?s)(.*?)({pattern})|.+")

    def sizes(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, split, F.lit(group)), F.length)

    return F.filter(F.arrays_zip(sizes(1).alias("gap"), sizes(2).alias("size"), sizes(value_group).alias("value")),
                    lambda match: match["size"] > 0)


def _span(start: Column, end: Column, kind: str) -> Column:
    return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.cast("int").alias("end"))


_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _known_form(text: Column, pattern: str, kind: str, value_group: int = 2, min_value: int = 1) -> Column:
    """Spans of all leftmost, non-overlapping matches whose value is long enough."""
    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        own = F.array(_span(start, end, kind))
        return F.struct(end.alias("at"), F.when(match["value"] >= min_value, F.concat(state["spans"], own))
                        .otherwise(state["spans"]).cast(_SPANS).alias("spans"))

    found = F.aggregate(_each_match(text, pattern, value_group),
                        F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), add,
                        lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _n_log_n(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))


def _least_entropy(window: Column) -> Column:
    """The threshold of a window's character class."""
    classes = (*CLASS_ENTROPY, (WORDS, WORDS_ENTROPY))
    return F.coalesce(*[F.when(window.rlike(pattern), F.lit(least)) for pattern, least in classes], F.lit(MIXED_ENTROPY))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``."""
    return F.transform(F.array(value), body)[0]


def _high_windows(stretch: Column) -> Column:
    """Where the first window of high entropy starts and the last one ends in a short text; null when there are none."""
    def slide(state: Column, step: Column) -> Column:
        """Count the entering character in and the one that leaves the window out."""
        at, entering, leaving = step["at"], step["entering"], step["leaving"]
        n = F.element_at(state["counts"], entering)
        gone = F.when(leaving > 0, F.element_at(state["counts"], F.greatest(leaving, F.lit(1))))
        grown = F.when(entering == leaving, F.lit(0.0)).otherwise(
            _n_log_n(n + 1) - _n_log_n(n) + F.coalesce(_n_log_n(gone - 1) - _n_log_n(gone), F.lit(0.0)))
        total = state["total"] + grown
        counts = F.transform(state["counts"], lambda count, i: count + (i + 1 == entering).cast("int")
                             - (i + 1 == leaving).cast("int"))
        window = F.substring(stretch, at - WINDOW + 1, F.lit(WINDOW))
        high = (at >= WINDOW) & ~window.contains(" ") & (F.lit(math.log2(WINDOW)) - total / WINDOW >= _least_entropy(window))
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.coalesce(state["start"], F.when(high, at - WINDOW)).alias("start"),
                        F.when(high, at).otherwise(state["end"]).alias("end"))

    start = F.struct(F.array_repeat(F.lit(0), 129).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))
    codes = F.transform(F.sequence(F.lit(1), F.length(stretch)), lambda at: F.ascii(F.substring(stretch, at, F.lit(1))) + 1)
    steps = _let(codes, lambda codes: F.transform(codes, lambda code, i: F.struct(
        (i + 1).alias("at"), code.alias("entering"), F.coalesce(F.get(codes, i - WINDOW), F.lit(0)).alias("leaving"))))
    return F.aggregate(steps, start, slide, lambda state: F.struct(state["start"].alias("start"), state["end"].alias("end")))


def _random_part(run: Column) -> Column:
    """Start and end within a run of its windows of high entropy; start is null when there are none."""
    def scanned(chunks: Column) -> Column:
        """Each chunk with as much of the next one as the windows that start in it reach."""
        return F.transform(chunks, lambda chunk, i: _let(
            F.concat(chunk, F.left(F.coalesce(F.get(chunks, i + 1), F.lit("")), F.lit(WINDOW - 1))),
            lambda stretch: _let(_high_windows(stretch), lambda part: F.struct(
                (part["start"] + i * STRETCH).alias("start"), (part["end"] + i * STRETCH).alias("end")))))

    parts = _let(F.regexp_extract_all(run, F.lit(f".{{1,{STRETCH}}}"), F.lit(0)), scanned)
    return _let(parts, lambda parts: F.struct(F.array_min(parts["start"]).alias("start"), F.array_max(parts["end"]).alias("end")))


def _high_entropy(text: Column, allow: tuple[str, ...]) -> Column:
    """Spans of the random parts of all candidate runs, outside the pieces that the allow list suppresses."""
    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["match"]["gap"]
        part = pair["part"]
        own = F.array(_span(start + part["start"], start + part["end"], "entropy"))
        return F.struct((start + pair["match"]["size"]).alias("at"),
                        F.when(part["start"].isNotNull(), F.concat(state["spans"], own))
                        .otherwise(state["spans"]).cast(_SPANS).alias("spans"))

    def benign(piece: Column) -> Column:
        return reduce(lambda a, b: a | b, [piece.rlike(pattern) for pattern in allow], F.lit(False))

    def judged(run: Column) -> Column:
        """The random part of a run with blanks for its benign pieces; words and paths without a digit have none."""
        pieces = F.transform(F.regexp_extract_all(run, F.lit(PIECE), F.lit(0)),
                             lambda piece: F.when(benign(piece), F.repeat(F.lit(" "), F.length(piece))).otherwise(piece))
        return F.transform(F.array(F.array_join(pieces, "")), lambda rest: F.when(rest.rlike("[0-9]"), _random_part(rest)))[0]

    runs = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), judged)
    pairs = F.arrays_zip(_each_match(text, CANDIDATE).alias("match"), runs.alias("part"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), place,
                        lambda state: state["spans"])
    return F.when(text.rlike(CANDIDATE), found).otherwise(F.array().cast(_SPANS))


def secret_spans(docs: DataFrame, text_col: str = "text", base_name: str = "base_spans",
                 all_name: str = "secret_spans", allow: tuple[str, ...] = ALLOW) -> DataFrame:
    """Add two arrays of (start, rank, end), in text order: secrets of a known form, and all secrets.

    ``rank`` is the kind's place in ``KINDS``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.array_sort(F.concat(_known_form(text, ASSIGN, "assign", value_group=4, min_value=MIN_ASSIGNED),
                                  _known_form(text, ACCESS, "access"), _known_form(text, HEX, "hex")))
    found = docs.withColumn(base_name, known).withColumn(all_name, _high_entropy(text, allow))
    inside = lambda span: F.exists(base_name, lambda base: (base["start"] <= span["start"]) & (span["end"] <= base["end"]))
    return found.withColumn(all_name, F.array_sort(F.concat(base_name, F.filter(all_name, lambda span: ~inside(span)))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def mask_spans(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by ``mask``."""
    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(new, F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
        lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))))
