"""Ordered analyses over each device's or patient's documents: changes, runs, sessions, gaps.

All of them are built on ``sequences.prefix_max``, which orders each key's
rows in time without sending a hot key to one task.  Runs and sessions are
then plain aggregates on (key, run start), partially aggregated map-side, so
even one session holding a third of the data reaches the final step as one
row per task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions import as_utc, one_per_id, order_key, utc_date
from pulselake.operators.quality import EARLIEST_VALID_TIME
from pulselake.operators.sequences import hot_keys, prefix_max, with_previous, with_run_start
from pulselake.operators.telemetry import BLOOD_OXYGEN, LOW_SPO2_PERCENT

OFFLINE = "offline"
# A pause longer than this ends a wear session.
WEAR_GAP = timedelta(minutes=10)
# A pause longer than this between a sensor's readings is a data gap.
READING_GAP = timedelta(hours=1)
# A battery level this many points above the previous report means a recharge.
RECHARGE_RISE = 10
# A device silent for longer may have been recharged meanwhile, so its cycle ends.
CYCLE_SILENCE = timedelta(hours=24)
# A worn battery drains this many times as fast as the device's earlier cycles.
WORN_DRAIN_RATIO = 1.25

_DOCS_SENSOR = "(SELECT DISTINCT * FROM sensor_readings_ts)"
_DOCS_STATUS = "(SELECT DISTINCT * FROM device_status_ts)"


def _status_docs(status: DataFrame, unique: bool) -> DataFrame:
    docs = status.where(F.col("device_id").isNotNull() & F.col("network_status").isNotNull())
    return one_per_id(docs.select("_id", "timestamp", "device_id", "network_status"), unique)


def derive_status_changes(status: DataFrame, unique: bool = False,
                          bucket_seconds: int | None = None) -> DataFrame:
    """A status-change log from telemetry: one row per document whose status differs from the previous one.

    Statuses compare as exact text; a device's first document yields no row.
    """
    docs = with_previous(_status_docs(status, unique), ["device_id"], "timestamp", ["_id"],
                         ["network_status"], bucket_seconds=bucket_seconds)
    return (docs.where(F.col("prev_network_status").isNotNull()
                       & (F.col("prev_network_status") != F.col("network_status")))
            .select("_id", "device_id", F.col("prev_network_status").alias("old_status"),
                    F.col("network_status").alias("new_status"),
                    F.col("timestamp").alias("status_change_time")))


DERIVE_STATUS_CHANGES_SQL = f"""
SELECT _id, device_id, old_status, new_status, status_change_time FROM (
  SELECT _id, device_id, lag(network_status) OVER w AS old_status, network_status AS new_status,
         "timestamp" AS status_change_time
  FROM {_DOCS_STATUS} d
  WHERE device_id IS NOT NULL AND network_status IS NOT NULL
  WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", _id)
) WHERE old_status IS NOT NULL AND old_status <> new_status
"""


def _hot_once(docs: DataFrame, keys: list[str], bucket_seconds: int | None) -> DataFrame | None:
    """Hot keys for two passes over the same rows, counted once (None when every key is split anyway)."""
    return hot_keys(docs, keys) if bucket_seconds is None else None


def _runs(docs: DataFrame, key: str, in_run: F.Column, bucket_seconds: int) -> DataFrame:
    """Label rows that are in a run with the (timestamp, _id) of the run's first row."""
    docs = docs.withColumn("_in", in_run)
    hot = _hot_once(docs, [key], bucket_seconds)
    docs = with_previous(docs, [key], "timestamp", ["_id"], ["_in"], bucket_seconds=bucket_seconds, hot=hot)
    starts = F.col("_in") & ~F.coalesce(F.col("prev__in"), F.lit(False))
    docs = with_run_start(docs, [key], "timestamp", ["_id"], starts, "_run", bucket_seconds=bucket_seconds,
                          hot=hot)
    return docs.where(F.col("_in"))


def device_offline_episodes(status: DataFrame, unique: bool = False,
                            bucket_seconds: int | None = None) -> DataFrame:
    """Maximal runs of consecutive ``offline`` reports per device, with start, end and length."""
    docs = _runs(_status_docs(status, unique), "device_id", F.col("network_status") == F.lit(OFFLINE),
                 bucket_seconds)
    return (docs.groupBy("device_id", "_run")
            .agg(F.max("timestamp").alias("end_time"), F.count(F.lit(1)).alias("doc_count"))
            .select(F.col("_run._id").alias("start_id"), "device_id",
                    F.col("_run.timestamp").alias("start_time"), "end_time", "doc_count"))


DEVICE_OFFLINE_EPISODES_SQL = f"""
WITH d AS (
  SELECT *, network_status = 'offline' AS off,
         lag(network_status = 'offline') OVER (PARTITION BY device_id ORDER BY "timestamp", _id) AS prev_off
  FROM {_DOCS_STATUS} x WHERE device_id IS NOT NULL AND network_status IS NOT NULL),
g AS (
  SELECT *, SUM(CASE WHEN off AND NOT coalesce(prev_off, false) THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY "timestamp", _id) AS run_no
  FROM d)
SELECT arg_min(_id, ("timestamp", _id)) AS start_id, device_id, MIN("timestamp") AS start_time,
       MAX("timestamp") AS end_time, COUNT(*) AS doc_count
FROM g WHERE off GROUP BY device_id, run_no
"""


def battery_drain_rate(status: DataFrame, unique: bool = False,
                       bucket_seconds: int | None = None) -> DataFrame:
    """Per device, the mean discharge rate in percent per hour over consecutive discharging pairs.

    Only readings between 0 and 100 count; a pair needs a lower later level and
    a strictly later time.  The rate is total drop over total time.
    """
    docs = status.where(F.col("device_id").isNotNull() & F.col("battery_level").between(0, 100))
    docs = one_per_id(docs.select("_id", "timestamp", "device_id", "battery_level"), unique)
    docs = with_previous(docs, ["device_id"], "timestamp", ["_id"], ["battery_level", "timestamp"],
                         bucket_seconds=bucket_seconds)
    pairs = docs.where((F.col("battery_level") < F.col("prev_battery_level"))
                       & (F.col("timestamp") > F.col("prev_timestamp")))
    hours = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / 3_600_000_000.0
    drop = F.col("prev_battery_level") - F.col("battery_level")
    return (pairs.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("pair_count"), F.sum(drop).alias("_drop"), F.sum(hours).alias("_hours"))
            .select("device_id", "pair_count", (F.col("_drop") / F.col("_hours")).alias("drain_pct_per_hour")))


BATTERY_DRAIN_RATE_SQL = f"""
WITH d AS (
  SELECT device_id, "timestamp" AS ts, battery_level AS b,
         lag(battery_level) OVER w AS pb, lag("timestamp") OVER w AS pts
  FROM {_DOCS_STATUS} x
  WHERE device_id IS NOT NULL AND battery_level BETWEEN 0 AND 100
  WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", _id))
SELECT device_id, COUNT(*) AS pair_count,
       SUM(pb - b) / SUM((epoch_us(ts) - epoch_us(pts)) / 3600000000.0) AS drain_pct_per_hour
FROM d WHERE b < pb AND ts > pts GROUP BY device_id
"""


def device_battery_cycles(status: DataFrame, now: datetime | str | None = None, unique: bool = False,
                          bucket_seconds: int | None = None) -> DataFrame:
    """Discharge cycles per device: from one recharge or long silence to the next, with a real drop.

    Reports with a battery between 0 and 100 and a time from 2026 to ``now``
    count (others come from wrong clocks), ordered by (timestamp, _id).  A new
    cycle starts where the level rises by more than ``RECHARGE_RISE`` points or
    a device was silent for more than ``CYCLE_SILENCE``.  One row per cycle
    that drops over some time: start_id, device_id, start_time, end_time,
    start_level, end_level, depth (percentage points), doc_count.
    """
    docs = status.where(F.col("device_id").isNotNull() & F.col("battery_level").between(0, 100)
                        & F.col("timestamp").between(F.lit(EARLIEST_VALID_TIME), F.lit(as_utc(now))))
    docs = one_per_id(docs.select("_id", "timestamp", "device_id", "battery_level"), unique)
    hot = _hot_once(docs, ["device_id"], bucket_seconds)
    docs = with_previous(docs, ["device_id"], "timestamp", ["_id"], ["battery_level", "timestamp"],
                         bucket_seconds=bucket_seconds, hot=hot)
    silence_us = int(CYCLE_SILENCE.total_seconds() * 1_000_000)
    starts = (F.col("prev_timestamp").isNull()
              | (F.col("battery_level") - F.col("prev_battery_level") > RECHARGE_RISE)
              | (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp") > silence_us))
    docs = with_run_start(docs, ["device_id"], "timestamp", ["_id"], starts, "_run", bucket_seconds=bucket_seconds,
                          hot=hot)
    order = order_key("timestamp", "_id")
    cycles = (docs.groupBy("device_id", "_run")
              .agg(F.max("timestamp").alias("end_time"), F.min_by("battery_level", order).alias("start_level"),
                   F.max_by("battery_level", order).alias("end_level"), F.count(F.lit(1)).alias("doc_count")))
    return (cycles.where((F.col("start_level") > F.col("end_level")) & (F.col("end_time") > F.col("_run.timestamp")))
            .select(F.col("_run._id").alias("start_id"), "device_id", F.col("_run.timestamp").alias("start_time"),
                    "end_time", "start_level", "end_level",
                    (F.col("start_level") - F.col("end_level")).alias("depth"), "doc_count"))


DEVICE_BATTERY_CYCLES_SQL = f"""
WITH d AS (
  SELECT _id, device_id, "timestamp" AS ts, battery_level AS b,
         lag(battery_level) OVER (PARTITION BY device_id ORDER BY "timestamp", _id) AS pb,
         lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", _id) AS pts
  FROM {_DOCS_STATUS} x WHERE device_id IS NOT NULL AND battery_level BETWEEN 0 AND 100
    AND "timestamp" BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-05-31 00:00:00+00'),
g AS (
  SELECT *, SUM(CASE WHEN pb IS NULL OR b - pb > 10 OR epoch_us(ts) - epoch_us(pts) > 86400000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY ts, _id) AS run_no
  FROM d),
c AS (
  SELECT arg_min(_id, (ts, _id)) AS start_id, device_id, MIN(ts) AS start_time, MAX(ts) AS end_time,
         arg_min(b, (ts, _id)) AS start_level, arg_max(b, (ts, _id)) AS end_level, COUNT(*) AS doc_count
  FROM g GROUP BY device_id, run_no)
SELECT start_id, device_id, start_time, end_time, start_level, end_level, start_level - end_level AS depth, doc_count
FROM c WHERE start_level > end_level AND end_time > start_time
"""


def cycle_hours() -> Column:
    """Length of a discharge cycle in hours."""
    return (F.unix_micros("end_time") - F.unix_micros("start_time")) / 3_600_000_000.0


def battery_health_trend(status: DataFrame, now: datetime | str | None = None, unique: bool = False,
                         bucket_seconds: int | None = None) -> DataFrame:
    """Per device and week (from Monday, UTC): number, mean depth and mean length of its discharge cycles.

    A cycle belongs to the week it starts in.  ``wearing_out`` marks a week
    whose cycles drained ``WORN_DRAIN_RATIO`` times as fast as all the device's
    earlier cycles together; a device's first week is never marked.
    """
    day = utc_date("start_time")
    weeks = (device_battery_cycles(status, now, unique, bucket_seconds)
             .groupBy("device_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
             .agg(F.count(F.lit(1)).alias("cycle_count"), F.sum("depth").alias("_depth"),
                  F.sum(cycle_hours()).alias("_hours")))
    earlier = Window.partitionBy("device_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, -1)
    usual = F.sum("_depth").over(earlier) / F.sum("_hours").over(earlier)
    worn = F.col("_depth") / F.col("_hours") >= usual * WORN_DRAIN_RATIO
    return weeks.select("device_id", "week_start", "cycle_count",
                        (F.col("_depth") / F.col("cycle_count")).alias("mean_depth"),
                        (F.col("_hours") / F.col("cycle_count")).alias("mean_duration_h"),
                        F.coalesce(worn, F.lit(False)).alias("wearing_out"))


def device_handover_history(records: DataFrame, now: datetime | str | None = None,
                            bucket_seconds: int | None = None) -> DataFrame:
    """Who used each device when: maximal runs of a device's health records credited to the same patient.

    Records with a device, a patient and a time from 2026 to ``now`` (others
    come from wrong clocks), ordered by (record_time, record_id);
    a record credited to a different patient than the previous one starts a
    new run.  One row per run: start_record_id, device_id, user_id,
    first_record_time, last_record_time, record_count.
    """
    recs = (records.where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull()
                          & F.col("record_time").between(F.lit(EARLIEST_VALID_TIME), F.lit(as_utc(now))))
            .select(F.col("record_id").alias("_id"), F.col("record_time").alias("timestamp"), "device_id", "user_id"))
    hot = _hot_once(recs, ["device_id"], bucket_seconds)
    recs = with_previous(recs, ["device_id"], "timestamp", ["_id"], ["user_id"], bucket_seconds=bucket_seconds,
                         hot=hot)
    starts = F.col("prev_user_id").isNull() | (F.col("prev_user_id") != F.col("user_id"))
    recs = with_run_start(recs, ["device_id"], "timestamp", ["_id"], starts, "_run", bucket_seconds=bucket_seconds,
                          hot=hot)
    return (recs.groupBy("device_id", "_run")
            .agg(F.max("user_id").alias("user_id"), F.max("timestamp").alias("last_record_time"),
                 F.count(F.lit(1)).alias("record_count"))
            .select(F.col("_run._id").alias("start_record_id"), "device_id", "user_id",
                    F.col("_run.timestamp").alias("first_record_time"), "last_record_time", "record_count"))


DEVICE_HANDOVER_HISTORY_SQL = """
WITH d AS (
  SELECT record_id, device_id, user_id, record_time,
         lag(user_id) OVER (PARTITION BY device_id ORDER BY record_time, record_id) AS pu
  FROM health_record WHERE device_id IS NOT NULL AND user_id IS NOT NULL
    AND record_time BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-05-31 00:00:00+00'),
g AS (
  SELECT *, SUM(CASE WHEN pu IS NULL OR pu <> user_id THEN 1 ELSE 0 END)
            OVER (PARTITION BY device_id ORDER BY record_time, record_id) AS run_no
  FROM d)
SELECT arg_min(record_id, (record_time, record_id)) AS start_record_id, device_id, MAX(user_id) AS user_id,
       MIN(record_time) AS first_record_time, MAX(record_time) AS last_record_time, COUNT(*) AS record_count
FROM g GROUP BY device_id, run_no
"""


def spo2_desaturation_events(readings: DataFrame, unique: bool = False, threshold: float = LOW_SPO2_PERCENT,
                             bucket_seconds: int | None = None) -> DataFrame:
    """Runs of consecutive blood-oxygen readings under the threshold, per patient."""
    docs = readings.where(F.col("patient_id").isNotNull() & (F.col("data_type") == F.lit(BLOOD_OXYGEN))
                          & F.col("reading_value").isNotNull())
    docs = one_per_id(docs.select("_id", "timestamp", "patient_id", "reading_value"), unique)
    docs = _runs(docs, "patient_id", F.col("reading_value") < F.lit(threshold), bucket_seconds)
    return (docs.groupBy("patient_id", "_run")
            .agg(F.max("timestamp").alias("end_time"), F.count(F.lit(1)).alias("reading_count"),
                 F.min("reading_value").alias("min_value"))
            .select(F.col("_run._id").alias("start_id"), "patient_id",
                    F.col("_run.timestamp").alias("start_time"), "end_time", "reading_count", "min_value"))


SPO2_DESATURATION_EVENTS_SQL = f"""
WITH d AS (
  SELECT *, reading_value < 92 AS low,
         lag(reading_value < 92) OVER (PARTITION BY patient_id ORDER BY "timestamp", _id) AS prev_low
  FROM {_DOCS_SENSOR} x
  WHERE patient_id IS NOT NULL AND data_type = 'blood_oxygen' AND reading_value IS NOT NULL),
g AS (
  SELECT *, SUM(CASE WHEN low AND NOT coalesce(prev_low, false) THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY "timestamp", _id) AS run_no
  FROM d)
SELECT arg_min(_id, ("timestamp", _id)) AS start_id, patient_id, MIN("timestamp") AS start_time,
       MAX("timestamp") AS end_time, COUNT(*) AS reading_count, MIN(reading_value) AS min_value
FROM g WHERE low GROUP BY patient_id, run_no
"""


def sessions(docs: DataFrame, key: str, gap: timedelta = WEAR_GAP,
             bucket_seconds: int | None = None) -> DataFrame:
    """Split each key's documents into sessions wherever the time since the previous one exceeds ``gap``.

    ``docs`` needs ``_id``, ``timestamp`` and ``key``.  Returns key,
    session_start, session_end, doc_count.
    """
    hot = _hot_once(docs, [key], bucket_seconds)
    docs = with_previous(docs, [key], "timestamp", ["_id"], ["timestamp"], bucket_seconds=bucket_seconds, hot=hot)
    gap_us = int(gap.total_seconds() * 1_000_000)
    starts = (F.col("prev_timestamp").isNull()
              | ((F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) > F.lit(gap_us)))
    docs = with_run_start(docs, [key], "timestamp", ["_id"], starts, "_run", bucket_seconds=bucket_seconds,
                          hot=hot)
    return (docs.groupBy(key, "_run")
            .agg(F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("doc_count"))
            .select(key, F.col("_run.timestamp").alias("session_start"), "session_end", "doc_count"))


def wear_sessions(readings: DataFrame, unique: bool = False, gap: timedelta = WEAR_GAP,
                  bucket_seconds: int | None = None) -> DataFrame:
    """Periods of continuous wear per patient, split where readings pause more than ten minutes."""
    docs = one_per_id(readings.where(F.col("patient_id").isNotNull()).select("_id", "timestamp", "patient_id"),
                      unique)
    return sessions(docs, "patient_id", gap, bucket_seconds)


WEAR_SESSIONS_SQL = f"""
WITH d AS (
  SELECT patient_id, _id, "timestamp" AS ts,
         lag("timestamp") OVER (PARTITION BY patient_id ORDER BY "timestamp", _id) AS pts
  FROM {_DOCS_SENSOR} x WHERE patient_id IS NOT NULL),
g AS (
  SELECT *, SUM(CASE WHEN pts IS NULL OR epoch_us(ts) - epoch_us(pts) > 600000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id ORDER BY ts, _id ROWS UNBOUNDED PRECEDING) AS sno
  FROM d)
SELECT patient_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS doc_count
FROM g GROUP BY patient_id, sno
"""


def reading_gaps(readings: DataFrame, unique: bool = False, gap: timedelta = READING_GAP,
                 bucket_seconds: int | None = None) -> DataFrame:
    """Gaps longer than ``gap`` between consecutive distinct timestamps of each patient's sensor."""
    docs = readings.where(F.col("patient_id").isNotNull() & F.col("sensor_id").isNotNull())
    times = docs.select("patient_id", "sensor_id", "timestamp").distinct()
    times = with_previous(times, ["patient_id", "sensor_id"], "timestamp", [], ["timestamp"],
                          bucket_seconds=bucket_seconds)
    minutes = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")) / 60_000_000.0
    gap_min = gap.total_seconds() / 60.0
    return (times.withColumn("gap_minutes", minutes)
            .where(F.col("gap_minutes") > F.lit(gap_min))
            .select("patient_id", "sensor_id", F.col("prev_timestamp").alias("gap_start"),
                    F.col("timestamp").alias("gap_end"), "gap_minutes"))


READING_GAPS_SQL = """
SELECT patient_id, sensor_id, pts AS gap_start, ts AS gap_end,
       (epoch_us(ts) - epoch_us(pts)) / 60000000.0 AS gap_minutes
FROM (
  SELECT patient_id, sensor_id, ts, lag(ts) OVER (PARTITION BY patient_id, sensor_id ORDER BY ts) AS pts
  FROM (SELECT DISTINCT patient_id, sensor_id, "timestamp" AS ts FROM sensor_readings_ts
        WHERE patient_id IS NOT NULL AND sensor_id IS NOT NULL) x)
WHERE epoch_us(ts) - epoch_us(pts) > 3600000000
"""


def records_with_device_state(records: DataFrame, status: DataFrame, unique: bool = False,
                              bucket_seconds: int | None = None) -> DataFrame:
    """As-of join: each record with its device's last status document at or before the record's time.

    Records and status documents are merged into one time line per device;
    status rows sort before records at the same instant, and the latest status
    so far is a prefix max over that line.  Nothing is paired by a range
    condition, so the work is linear in the two inputs.
    """
    recs = records.where(F.col("device_id").isNotNull()).select(
        F.col("device_id"), F.col("record_time").alias("_t"), F.lit(1).alias("_kind"),
        F.col("record_id").alias("_tb"), F.col("record_id"), F.col("record_time"),
        F.lit(None).cast("struct<_t:timestamp,_id:string,battery_level:int,network_status:string>").alias("_v"))
    docs = one_per_id(status.where(F.col("device_id").isNotNull())
                      .select("_id", "timestamp", "device_id", "battery_level", "network_status"), unique)
    stats = docs.select(
        F.col("device_id"), F.col("timestamp").alias("_t"), F.lit(0).alias("_kind"), F.col("_id").alias("_tb"),
        F.lit(None).cast("string").alias("record_id"), F.lit(None).cast("timestamp").alias("record_time"),
        F.struct(F.col("timestamp").alias("_t"), F.col("_id"), F.col("battery_level"),
                 F.col("network_status")).alias("_v"))
    line = recs.unionByName(stats)
    line = prefix_max(line, ["device_id"], "_t", ["_t", "_kind", "_tb"], F.col("_v"), "_last",
                      inclusive=True, bucket_seconds=bucket_seconds)
    return (line.where(F.col("_kind") == 1)
            .select("record_id", "device_id", "record_time", F.col("_last.battery_level").alias("battery_level"),
                    F.col("_last.network_status").alias("network_status"),
                    F.col("_last._t").alias("status_time")))


RECORDS_WITH_DEVICE_STATE_SQL = f"""
SELECT r.record_id, r.device_id, r.record_time, s.battery_level, s.network_status, s."timestamp" AS status_time
FROM health_record r
LEFT JOIN LATERAL (
  SELECT * FROM {_DOCS_STATUS} d
  WHERE d.device_id = r.device_id AND d."timestamp" <= r.record_time
  ORDER BY d."timestamp" DESC, d._id DESC LIMIT 1) s ON TRUE
WHERE r.device_id IS NOT NULL
"""
