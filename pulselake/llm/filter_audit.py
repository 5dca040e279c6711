"""Filter interaction audit: what every filter of a cleaning chain removes, in every order.

Filters overlap, so what one removes depends on which ran before it.  The audit
finds every document's failures once, whichever filter would have removed it.
Documents then shrink to counts per part of the corpus and set of failed filters,
and those few counts answer for all orders.

Words and characters are counted by ``pulselake.llm.word_table``.  Copies are
recognised by a SHA-256 digest of the text: of each text the row with the
smallest ID passes, all its other rows are copies.  Counts are merged before
they move, so a text that fills a third of the corpus is no hot key.

Null texts count as empty, a null part as the empty string, and rows without an
ID come after all others.  An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.word_table import COUNTS, count_texts

SYMBOLS = "#$%&*|"

# Each filter's condition of failure over the counts of a text, in bit order.
FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": lambda n: n["words"] < 200,
    "B": lambda n: 100 * n["distinct_words"] < 50 * n["words"],
    "C": lambda n: 100 * n["capitals"] > 2 * n["code_points"],
    "D": lambda n: n["symbols"] > 0,
}
COPIES = "E"


def text_counts(text: Column, symbols: str = SYMBOLS) -> Column:
    """Struct of the number of words, distinct words, capitals A-Z, code points and ``symbols`` (ASCII) in a text."""
    counted = symbols.encode("ascii")

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        return count_texts(texts, counted)

    return counts(text)


def failed_filters(docs: DataFrame, filters: dict[str, Callable[[Column], Column]] = FILTERS, id_col: str = "doc_id",
                   text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One narrow row per document: ``id``, ``part``, ``digest`` of the text and ``failed``, a bit per filter."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                          F.unhex(F.sha2(text, 256)).alias("digest"), text_counts(F.col(text_col)).alias("counts"))
    bits = [F.when(fails(F.col("counts")), 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())]
    return counted.select("id", "part", "digest", reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0)).alias("failed"))


def _failure_counts(failed: DataFrame, copies_bit: int, flags: list[str]) -> DataFrame:
    """Documents per part and set of failures, copies included, with those that have each flag."""
    alike = failed.groupBy("digest", "part", "failed", *flags).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    # One row per text, part and set of flags is left here, however many copies there are.
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first"), "part", *flags)
    passing = (F.row_number().over(order) == 1).cast("bigint")
    split = alike.withColumn("passing", passing).select(
        "part", *flags, F.explode(F.array(
            F.struct(F.col("failed").alias("failed"), F.col("passing").alias("n")),
            F.struct(F.col("failed").bitwiseOR(F.lit(copies_bit)).alias("failed"), (F.col("n") - F.col("passing")).alias("n")))).alias("of"))
    return split.groupBy("part", F.col("of.failed").alias("failed")).agg(
        F.sum("of.n").alias("n"), *[F.sum(F.when(F.col(flag), F.col("of.n")).otherwise(0)).alias(flag) for flag in flags])


def order_report(failed: DataFrame, names: str = "".join(FILTERS), copies: str = COPIES,
                 flags: tuple[str, ...] = ()) -> DataFrame:
    """One row per part, order of the filters and step in it, zeros included.

    ``failed`` comes from ``failed_filters``, with a boolean column for each of
    ``flags``.  ``names`` has a letter per filter in bit order, and ``copies``
    names the filter that drops copies.  Counts are of documents in the part:

    * ``kept`` after the step, ``removed`` by it
    * ``redundant``: fail the step's filter but were removed before it
    * ``unique_fails``: fail this filter and no other
    * each flag: removed by the step and flagged
    * ``shapley``: removed by this filter, summed over all orders
    """
    letters, size = names + copies, len(names) + 1
    entries = (_failure_counts(failed, 1 << len(names), list(flags)).groupBy("part")
               .agg(F.collect_list(F.struct("failed", "n", *flags)).alias("entries")))  # at most one per set of failures
    orders = F.lit(["".join(order) for order in permutations(letters)])
    bits = F.lit([1 << bit for bit in range(size)])
    bit_at = lambda step: F.get(bits, F.position(F.substring("filter_order", step, F.lit(1)), F.lit(letters)) - 1)
    steps = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda step: F.struct(
        step.alias("step"), bit_at(step).alias("own"),
        F.aggregate(F.sequence(F.lit(0), step - 1), F.lit(0), lambda gone, before: F.when(
            before > 0, gone.bitwiseOR(bit_at(before))).otherwise(gone)).alias("earlier")))
    rows = (entries.select("part", "entries", F.explode(orders).alias("filter_order"))
            .select("*", F.explode(steps).alias("at")).select("part", "entries", "filter_order", "at.*"))

    def total(condition: Callable[[Column], Column], value: Callable[[Column], Column] = lambda e: e["n"]) -> Column:
        return F.aggregate(F.filter("entries", condition), F.lit(0).cast("bigint"), lambda n, e: n + value(e))

    own, earlier = F.col("own"), F.col("earlier")
    fails = lambda e: e["failed"].bitwiseAND(own) > 0
    gone = lambda e: e["failed"].bitwiseAND(earlier) > 0
    removed = lambda e: fails(e) & ~gone(e)
    # In one of k of all orders the filter comes first among the k that a document fails.
    in_orders = F.lit([0, *[factorial(size) // k for k in range(1, size + 1)]])
    return rows.select(
        "part", "filter_order", "step", total(lambda e: ~fails(e) & ~gone(e)).alias("kept"), total(removed).alias("removed"),
        total(lambda e: fails(e) & gone(e)).alias("redundant"), total(lambda e: e["failed"] == own).alias("unique_fails"),
        *[total(removed, lambda e, flag=flag: e[flag]).alias(flag) for flag in flags],
        total(fails, lambda e: e["n"] * F.get(in_orders, F.bit_count(e["failed"]))).alias("shapley"))
