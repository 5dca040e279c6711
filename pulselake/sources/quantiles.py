"""Quantiles of vital signs over any range of days, from stored daily summaries.

A summary is a mergeable quantile sketch per day and data type.  Its size depends on
the accuracy only, so a window over years reads a few rows per day instead of all
readings.  Refreshing rewrites the days whose documents changed since the last time.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.functions import one_per_id, utc_date
from pulselake.sources.versioned import current_versions, replace_buckets, rows_in_force

# Accuracy of a sketch: at 1,000 a quantile's rank is off by about 0.3 %, and a sketch takes some 25 KB.
ACCURACY = 1000
QUANTILES = (0.05, 0.5, 0.95)


def refresh_day_summaries(spark: SparkSession, readings: DataFrame, path: str) -> list[date]:
    """Bring the summaries under ``path`` up to date with ``readings``; returns the days that were renewed.

    Changed days are found by count and checksum of their rows, without a shuffle of documents.
    """
    docs = readings.where(F.col("data_type").isNotNull() & F.col("reading_value").isNotNull())
    day = F.unix_date(utc_date("timestamp"))
    mark = F.sum(F.xxhash64("_id", "data_type", "reading_value").cast("decimal(20,0)"))
    found = docs.groupBy(day.alias("bucket")).agg(F.concat_ws("/", F.count(F.lit(1)), mark).alias("state"))
    versions = current_versions(spark, path)
    stored = rows_in_force(spark, path, versions)
    if stored is not None:
        known = stored.groupBy("bucket").agg(F.first("day_state").alias("known"))
        found = found.join(known, "bucket", "full").where(~F.col("state").eqNullSafe(F.col("known")))
    changed = {r.bucket: r.state for r in found.select("bucket", "state").collect()}
    if not changed:
        return []
    days = [date.fromordinal(date(1970, 1, 1).toordinal() + bucket) for bucket in sorted(changed)]
    if "reading_date" in docs.columns:  # the partition column of ingested tables
        docs = docs.where(F.col("reading_date").isin(days))
    docs = docs.where(day.isin(list(changed))).select("_id", day.alias("bucket"), "data_type", "reading_value")
    states = spark.createDataFrame([(b, s) for b, s in changed.items() if s is not None], "bucket int, day_state string")
    summaries = one_per_id(docs).groupBy("bucket", "data_type").agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("reading_value", ACCURACY).alias("sketch"))
    replace_buckets(spark, summaries.join(states, "bucket"), path, sorted(changed), versions)
    return days


def window_quantiles(spark: SparkSession, path: str, windows: Iterable[tuple[date | str, date | str]],
                     quantiles: Iterable[float] = QUANTILES) -> DataFrame:
    """Each window's quantiles per data type, from the stored summaries alone.

    A window is its first and last UTC day, both included.
    """
    wanted = sorted({tuple(date.fromisoformat(str(day)) for day in window) for window in windows})
    spans = spark.createDataFrame([w for w in wanted if w[0] <= w[1]], "first_day date, last_day date")
    days = spans.select("*", F.explode(F.sequence(F.unix_date("first_day"), F.unix_date("last_day"))).alias("bucket"))
    versions = current_versions(spark, path)
    inside = {b: v for b, v in versions.items() if any((a - date(1970, 1, 1)).days <= b <= (z - date(1970, 1, 1)).days for a, z in wanted)}
    stored = rows_in_force(spark, path, inside)
    if stored is None:
        stored = spark.createDataFrame([], "bucket int, data_type string, value_count bigint, sketch binary")
    merged = days.join(stored, "bucket").groupBy("first_day", "last_day", "data_type").agg(
        F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch"))
    value = F.explode(F.array(*[F.struct(F.lit(float(q)).alias("quantile"), F.kll_sketch_get_quantile_double("sketch", F.lit(float(q))).alias("value"))
                                for q in quantiles])).alias("at")
    return merged.select("first_day", "last_day", "data_type", "value_count", value).select(
        "first_day", "last_day", "data_type", "at.quantile", "value_count", "at.value")
