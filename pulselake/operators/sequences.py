"""Ordered per-key computations that stay parallel when one key is huge.

Questions such as "the previous status of this device", "the run of offline
reports this one belongs to" or "the last battery report before this record"
are prefix computations over each key's rows in time order.  A window
partitioned by the key alone sends every row of a key to one task, and a
single patient or device may hold a third of all rows.

``prefix_max`` therefore splits the *hot* keys' histories into fixed-width
time buckets and computes in two levels:

1. a window partitioned by (key, bucket) gives the running max inside each
   bucket, so a hot key is spread over as many tasks as it has buckets;
2. for hot keys only, a per-(key, bucket) aggregate (one row per bucket,
   partially aggregated map-side) and a window over those rows carry the max
   of all earlier buckets forward; it is joined back on (key, bucket).

A key is hot when it holds more rows than a fair share of one shuffle
partition (total rows / the initial shuffle partition count: adaptive
execution's ``initialPartitionNum`` if set, else ``spark.sql.shuffle.partitions``).  There can be at
most that many hot keys, so their list has a proven size bound and is
broadcast.  Other keys keep a single bucket: one shuffle, no carry.  Passing
``bucket_seconds`` explicitly splits every key.

The value is a struct that leads with the ordering columns, so a later row's
value is always greater than an earlier row's and the running max is "the
latest value so far".  Rows whose value is null are skipped, which turns the
same primitive into "latest marked row so far" (run starts, status reports).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions import time_bucket

# Bucket width for hot keys: one hour keeps a hot key's rows per task bounded
# by one hour of that key's traffic.
DEFAULT_BUCKET_SECONDS = 3600


def hot_keys(data: DataFrame, keys: list[str]) -> DataFrame:
    """Keys holding more than total rows / shuffle partitions, with ``_hot`` = true (at most that many rows)."""
    conf = data.sparkSession.conf
    partitions = int(conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
                     or conf.get("spark.sql.shuffle.partitions"))
    counts = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") * F.lit(partitions) > total).select(*keys, F.lit(True).alias("_hot"))


def prefix_max(df: DataFrame, keys: list[str], time_col: str, order: list[str | Column],
               value: Column, out: str, inclusive: bool = False,
               bucket_seconds: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the max of ``value`` over the same key's earlier rows in ``order``.

    ``order`` must start with ``time_col`` so buckets follow the order.  With
    ``inclusive`` the row itself counts.  ``value`` should be a struct whose
    leading fields are the ordering columns.  With ``bucket_seconds`` every
    key is split into buckets of that width; by default only hot keys are,
    into hour buckets.  ``hot`` passes a ``hot_keys`` result computed once
    for several passes over the same rows.
    """
    bucket, local_val, carry = "_pm_bucket", "_pm_local", "_pm_carry"
    data = df.withColumn("_pm_value", value)
    if bucket_seconds is None:
        hot = F.broadcast(hot if hot is not None else hot_keys(data, keys))
        data = data.join(hot, keys, "left").withColumn("_hot", F.coalesce("_hot", F.lit(False)))
        width = DEFAULT_BUCKET_SECONDS
    else:
        data = data.withColumn("_hot", F.lit(True))
        width = bucket_seconds
    data = data.withColumn(bucket, F.when(F.col("_hot"), time_bucket(time_col, width)).otherwise(F.lit(0)))
    upper = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*keys, bucket).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    data = data.withColumn(local_val, F.max("_pm_value").over(w_local))

    per_bucket = (data.where(F.col("_hot")).groupBy(*keys, bucket)
                  .agg(F.max("_pm_value").alias("_pm_bucket_max")))
    w_buckets = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = (per_bucket.withColumn(carry, F.max("_pm_bucket_max").over(w_buckets))
               .select(*keys, bucket, carry))

    joined = data.join(carried, [*keys, bucket], "left")
    return (joined.withColumn(out, F.coalesce(F.col(local_val), F.col(carry)))
            .drop(bucket, local_val, carry, "_pm_value", "_hot"))


def with_previous(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str],
                  fields: list[str], prefix: str = "prev_",
                  bucket_seconds: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Add ``prev_<field>`` columns from the same key's previous row by (time, tiebreak...).

    Null where the row is its key's first.  Keys are compared with null-safe
    equality only if the caller keeps null keys; normally they are filtered out.
    """
    order_cols = [time_col, *tiebreak]
    value = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
                     *[F.col(c).alias(f"_f_{c}") for c in fields])
    out = prefix_max(df, keys, time_col, order_cols, value, "_prev", inclusive=False,
                     bucket_seconds=bucket_seconds, hot=hot)
    for c in fields:
        out = out.withColumn(prefix + c, F.col("_prev").getField(f"_f_{c}"))
    return out.drop("_prev")


def with_run_start(df: DataFrame, keys: list[str], time_col: str, tiebreak: list[str],
                   is_start: Column, out: str = "run_start",
                   bucket_seconds: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Label every row with the (time, tiebreak...) struct of the latest run-start row at or before it.

    ``is_start`` marks the first row of each run; rows before any start get null.
    """
    order_cols = [time_col, *tiebreak]
    marker = F.when(is_start, F.struct(*[F.col(c).alias(c) for c in order_cols]))
    return prefix_max(df, keys, time_col, order_cols, marker, out, inclusive=True,
                      bucket_seconds=bucket_seconds, hot=hot)
