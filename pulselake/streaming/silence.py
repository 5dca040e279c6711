"""Alarms for devices that stop reporting, raised while status documents stream in.

No document announces a silence.  Time is therefore the latest arrival of any
document, and every batch, whatever devices it holds, raises the alarms of all that
have been quiet for too long by then.  The next document of a device completes its
alarm.

Two tables hold all state, so a restart loses nothing and a repeated batch changes
nothing.  ``spans`` has each device's first and last arrival per day, which is enough,
as no silence of 24 hours fits between two arrivals of one day.  ``alarms`` has the
silences by the day they began.  A batch reads the spans from a day before its own
earliest arrival, and the alarms that were open then.  Documents may be read in any
order: one that shows a device was not silent withdraws the alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulselake.functions import arrival_time, utc_date
from pulselake.sources.tables import read_if_exists, table_path
from pulselake.streaming.common import document_stream, prepare, replace_partitions, run_until_caught_up, stream_folder

SILENT_SECONDS = 24 * 3600

_ALARMS = "device_id string, last_arrival timestamp, back_time timestamp, standing boolean, began date"


def silences(spans: DataFrame, clock: int) -> DataFrame:
    """Silences between a device's spans (device_id, first, last), and since its last one, up to ``clock`` (epoch seconds)."""
    following = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    quiet = F.coalesce(F.unix_seconds(following), F.lit(clock)) - F.unix_seconds("last")
    return (spans.select("device_id", F.col("last").alias("last_arrival"), following.alias("back_time"), quiet.alias("quiet"))
            .where(F.col("quiet") > SILENT_SECONDS).drop("quiet"))


def _update_alarms(spark: SparkSession, base: str, first_day, clocks: tuple[int, int]) -> None:
    """Bring the alarms up to date after arrivals from ``first_day`` on; ``clocks`` are the time before and after them."""
    before, now = clocks
    stored = read_if_exists(spark, f"{base}/alarms")
    stored = spark.createDataFrame([], _ALARMS) if stored is None else stored
    start = F.least(F.lit(first_day), utc_date(F.timestamp_seconds(F.lit(before))))
    # What was silent when the new arrivals begin, and what began to be silent later, is decided anew.
    since = F.date_sub(start, 1)
    open_then = stored.where(F.col("standing") & (F.col("began") < since) & (F.col("back_time").isNull() | (utc_date("back_time") >= start)))
    recent = spark.read.parquet(f"{base}/spans").where(F.col("day") >= since).groupBy("device_id", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))
    spans = recent.select("device_id", "first", "last").unionByName(
        open_then.select("device_id", F.col("last_arrival").alias("first"), F.col("last_arrival").alias("last")))
    found = silences(spans, now).withColumn("standing", F.lit(True))
    decided = stored.where(F.col("began") >= since).unionByName(open_then).drop("began")
    key = ["device_id", "last_arrival"]
    both = found.alias("new").join(decided.alias("old"), key, "full_outer")
    standing = F.coalesce("new.standing", F.lit(False))
    same = standing.eqNullSafe(F.col("old.standing")) & F.col("new.back_time").eqNullSafe(F.col("old.back_time"))
    changed = both.where(~same).select(*key, F.col("new.back_time").alias("back_time"), standing.alias("standing"),
                                       utc_date("last_arrival").alias("began")).checkpoint()
    if changed.isEmpty():
        return
    days = [row.began for row in changed.select("began").distinct().collect()]
    kept = stored.where(F.col("began").isin(days)).join(changed, key, "left_anti")
    replace_partitions(spark, kept.unionByName(changed), f"{base}/alarms", "began")


def stream_silent_devices(spark: SparkSession, location: str, source: str | None = None, folder: str | None = None,
                          max_files_per_trigger: int | None = None, continuous: bool = False) -> DataFrame | StreamingQuery:
    """One row per time that a device sent nothing for more than 24 hours.

    ``last_arrival`` is its arrival before the silence, ``alarm_time`` 24 hours after that, and
    ``back_time`` its next arrival, null while it is still silent.
    """
    prepare(spark)
    src = source or table_path(location, "device_status_ts")
    base = stream_folder(spark, src, "silent_devices", folder)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = arrival_time("_id")
        spans = (batch.groupBy("device_id", utc_date(arrived).alias("day"))
                 .agg(F.min(arrived).alias("first"), F.max(arrived).alias("last")).where("day IS NOT NULL").checkpoint())
        known = read_if_exists(spark, f"{base}/clock")
        # A repeated batch must see the time as it was before the batch.
        before = None if known is None else known.where(F.col("batch") < batch_id).agg(F.max("clock")).first()[0]
        first_day, latest = spans.agg(F.min("day"), F.max(F.unix_seconds("last"))).first()
        if latest is None:
            return
        spans.where("device_id IS NOT NULL").write.mode("append").partitionBy("day").parquet(f"{base}/spans")
        now = max(latest, before or latest)
        _update_alarms(spark, base, first_day, (latest if before is None else before, now))
        spark.createDataFrame([(batch_id, now)], "batch bigint, clock bigint").write.mode("append").parquet(f"{base}/clock")

    query = run_until_caught_up(document_stream(spark, src, "device_status_ts", max_files_per_trigger), on_batch,
                                f"{base}/_checkpoint", continuous)
    if continuous:
        return query
    alarms = read_if_exists(spark, f"{base}/alarms")
    alarms = spark.createDataFrame([], _ALARMS) if alarms is None else alarms
    due = F.timestamp_seconds(F.unix_seconds("last_arrival") + SILENT_SECONDS)
    return alarms.where("standing").select("device_id", "last_arrival", due.alias("alarm_time"), "back_time")


STREAM_SILENT_DEVICES_SQL = """
WITH a AS (SELECT DISTINCT device_id, to_timestamp(CAST('0x' || substr(_id, 1, 8) AS BIGINT)) AS arrived FROM device_status_ts),
n AS (SELECT device_id, arrived, lead(arrived) OVER (PARTITION BY device_id ORDER BY arrived) AS back
      FROM a WHERE device_id IS NOT NULL)
SELECT device_id, arrived AS last_arrival, arrived + INTERVAL 24 HOUR AS alarm_time, back AS back_time
FROM n WHERE coalesce(back, (SELECT max(arrived) FROM a)) > arrived + INTERVAL 24 HOUR
"""
