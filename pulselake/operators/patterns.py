"""Which sequences of device states tend to come before an outage.

Each status document is seen with the states of the few documents before it.  Equal
histories are counted first; only the distinct ones are searched for patterns.

A device's documents are numbered in time order and dealt to blocks of bounded size.
The last documents of a block are also copied to the next one, so every document finds
its whole history in its block and no device has to fit into one task.
"""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions import as_utc, one_per_id, time_bucket
from pulselake.operators.episodes import OFFLINE
from pulselake.operators.quality import EARLIEST_VALID_TIME
from pulselake.session import checkpoint_dir

HISTORY = 5
LONGEST_PATTERN = 3
LOW_BATTERY_PERCENT = 20
# Patterns before fewer outages than this share are left out.
SMALLEST_SHARE = 0.01
BLOCK = 10_000
_HOUR = 3600


def _in_order(docs: DataFrame) -> DataFrame:
    """Number each device's documents from 0 by time and ``_id``, hour by hour."""
    docs = docs.withColumn("hour", time_bucket("timestamp", _HOUR))
    hours = docs.groupBy("device_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.select("device_id", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("device_id", "hour").orderBy("timestamp", "_id")) - 1
    return docs.withColumn("place", place).join(starts, ["device_id", "hour"]).withColumn("number", F.col("start") + F.col("place"))


def status_histories(status: DataFrame, now: datetime | str | None = None, unique: bool = False, block: int = BLOCK) -> DataFrame:
    """Each document's ``status`` and ``history``: the states of up to five earlier documents of its device, oldest first."""
    docs = status.where(F.col("device_id").isNotNull() & F.col("network_status").isNotNull()
                        & F.col("timestamp").between(F.lit(EARLIEST_VALID_TIME), F.lit(as_utc(now))))
    docs = _in_order(one_per_id(docs.select("_id", "timestamp", "device_id", "network_status", "battery_level"), unique))
    low = F.coalesce(F.col("battery_level") < LOW_BATTERY_PERCENT, F.lit(False))
    state = F.concat("network_status", F.when(low, " low").otherwise(""))
    own = F.floor(F.col("number") / block)
    blocks = F.array_distinct(F.array(own, F.floor((F.col("number") + HISTORY) / block)))
    dealt = docs.select("device_id", "number", "network_status", state.alias("state"), own.alias("own"), F.explode(blocks).alias("block"))
    before = Window.partitionBy("device_id", "block").orderBy("number")
    earlier = [F.lag("state", back).over(before) for back in range(HISTORY, 0, -1)]
    return (dealt.select("own", "block", F.col("network_status").alias("status"), F.lag("network_status").over(before).alias("previous_status"),
                         F.array_compact(F.array(*earlier)).alias("history"))
            .where("own = block").drop("own", "block"))


def status_patterns_before_offline(status: DataFrame, now: datetime | str | None = None, unique: bool = False) -> DataFrame:
    """Patterns of one to three states before outages, with their share among outages and among other documents.

    An outage is an offline document after one that wasn't.  A pattern's states occur in this
    order, adjacent or not.
    """
    checkpoint_dir(status.sparkSession)
    histories = (status_histories(status, now, unique).where(F.col("previous_status") != OFFLINE)
                 .groupBy("history").agg(F.count_if(F.col("status") == OFFLINE).alias("outages"),
                                         F.count_if(F.col("status") != OFFLINE).alias("controls")).checkpoint())
    picks = [F.array(*[F.get("history", F.lit(at)) for at in chosen])
             for size in range(1, LONGEST_PATTERN + 1) for chosen in combinations(range(HISTORY), size)]
    whole = F.filter(F.array(*picks), lambda states: ~F.exists(states, F.isnull))
    patterns = F.array_distinct(F.transform(whole, lambda states: F.array_join(states, " > ")))
    counts = (histories.select("outages", "controls", F.explode(patterns).alias("pattern")).groupBy("pattern")
              .agg(F.sum("outages").alias("outage_count"), F.sum("controls").alias("control_count")))
    total = lambda name: histories.agg(F.sum(name)).scalar()
    return counts.select("pattern", "outage_count", (F.col("outage_count") / total("outages")).alias("outage_share"),
                         F.try_divide("control_count", total("controls")).alias("control_share")).where(
        (F.col("outage_count") > 0) & (F.col("outage_share") >= SMALLEST_SHARE))
