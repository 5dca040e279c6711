"""Analyses over the two sensor time series: readings and device status documents.

Both exports may hold a document several times under one ``_id``; every
analysis filters first and then keeps one row per ``_id`` (a shuffle on
``_id``, evenly spread) unless the caller says the input is already unique.
Aggregations are partial map-side, so a patient or device holding a large
share of the rows reaches the final aggregate as one row per task.

Status and data-type values are compared as exact text: ``Heart_Rate`` or
``Online`` are other values, not spellings of the known ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions import (arrival_time, field_present, one_per_id, order_key, utc_date, utc_floor,
                                 utc_hour_of_day)

HEART_RATE = "heart_rate"
BLOOD_OXYGEN = "blood_oxygen"
TEMPERATURE = "temperature"
STEPS = "steps"

# Blood-oxygen percentage under which a reading raises an alert.
LOW_SPO2_PERCENT = 92
# Network statuses shown in the status distribution, in display order.
TRACKED_STATUSES = ["online", "offline", "intermittent"]
# Number of example devices listed per status.
AFFECTED_DEVICES_SHOWN = 5
# Number of raw readings returned for checking by eye.
LATEST_READINGS_SHOWN = 100

_DOCS_SENSOR = "(SELECT DISTINCT * FROM sensor_readings_ts)"
_DOCS_STATUS = "(SELECT DISTINCT * FROM device_status_ts)"


def minutely_heart_rate(readings: DataFrame, patient_id: str = "PAT_001", unique: bool = False) -> DataFrame:
    """A patient's heart-rate readings as mean and document count per UTC minute, over all history."""
    hr = readings.where((F.col("patient_id") == F.lit(patient_id)) & (F.col("data_type") == F.lit(HEART_RATE))
                        & F.col("reading_value").isNotNull())
    docs = one_per_id(hr.select("_id", "timestamp", "reading_value"), unique)
    return (docs.groupBy(utc_floor("timestamp", "minute").alias("minute"))
            .agg(F.avg("reading_value").alias("avg_hr"), F.count(F.lit(1)).alias("data_count"))
            .orderBy("minute"))


def minutely_heart_rate_raw(raw: DataFrame, patient_id: str = "PAT_001") -> DataFrame:
    """``minutely_heart_rate`` over raw documents (``sources.load_raw_documents``) with field-presence counting.

    A document counts when it has a ``reading_value`` field at all, even an
    explicit null; the mean still skips nulls.
    """
    hr = raw.where((F.col("patient_id") == F.lit(patient_id)) & (F.col("data_type") == F.lit(HEART_RATE))
                   & field_present("doc", "reading_value"))
    docs = one_per_id(hr.select("_id", "timestamp", "reading_value"))
    return (docs.groupBy(utc_floor("timestamp", "minute").alias("minute"))
            .agg(F.avg("reading_value").alias("avg_hr"), F.count(F.lit(1)).alias("data_count"))
            .orderBy("minute"))


MINUTELY_HEART_RATE_SQL = f"""
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', "timestamp"))) AS minute,
       AVG(reading_value) AS avg_hr, COUNT(*) AS data_count
FROM {_DOCS_SENSOR} d
WHERE patient_id = 'PAT_001' AND data_type = 'heart_rate' AND reading_value IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def _battery_days(status: DataFrame, unique: bool) -> DataFrame:
    usable = status.where(F.col("device_id").isNotNull() & F.col("battery_level").isNotNull()
                          & F.col("network_status").isNotNull())
    docs = one_per_id(usable.select("_id", "timestamp", "device_id", "battery_level", "network_status"), unique)
    return (docs.groupBy(utc_floor("timestamp", "day").alias("day"), "device_id")
            .agg(F.avg("battery_level").alias("avg_battery"),
                 F.max_by("network_status", order_key("timestamp", "_id")).alias("last_network_status")))


def daily_battery(status: DataFrame, device_id: str = "D001", unique: bool = False) -> DataFrame:
    """Per UTC day and device: mean battery and the day's last network status by (timestamp, _id)."""
    one = status.where(F.col("device_id") == F.lit(device_id))
    return _battery_days(one, unique).orderBy("day", "device_id")


DAILY_BATTERY_SQL = f"""
SELECT timezone('UTC', date_trunc('day', timezone('UTC', "timestamp"))) AS day, device_id,
       AVG(battery_level) AS avg_battery,
       arg_max(network_status, ("timestamp", _id)) AS last_network_status
FROM {_DOCS_STATUS} d
WHERE device_id = 'D001' AND battery_level IS NOT NULL AND network_status IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def fleet_daily_battery(status: DataFrame, unique: bool = False) -> DataFrame:
    """``daily_battery`` for every device, ordered as one series per device."""
    return (_battery_days(status, unique)
            .select("device_id", "day", "avg_battery", "last_network_status")
            .orderBy("device_id", "day"))


FLEET_DAILY_BATTERY_SQL = f"""
SELECT device_id, timezone('UTC', date_trunc('day', timezone('UTC', "timestamp"))) AS day,
       AVG(battery_level) AS avg_battery,
       arg_max(network_status, ("timestamp", _id)) AS last_network_status
FROM {_DOCS_STATUS} d
WHERE device_id IS NOT NULL AND battery_level IS NOT NULL AND network_status IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def low_spo2_documents(readings: DataFrame, threshold: float = LOW_SPO2_PERCENT,
                       unique: bool = False) -> DataFrame:
    """Blood-oxygen documents strictly under the threshold with a patient (one per ``_id``)."""
    low = readings.where((F.col("data_type") == F.lit(BLOOD_OXYGEN)) & (F.col("reading_value") < F.lit(threshold))
                         & F.col("patient_id").isNotNull())
    return one_per_id(low.select("_id", "patient_id", "timestamp"), unique)


def low_spo2_counts(readings: DataFrame, threshold: float = LOW_SPO2_PERCENT, unique: bool = False) -> DataFrame:
    """Per patient: alert_count and latest_alert_time of low blood-oxygen documents (unordered)."""
    return (low_spo2_documents(readings, threshold, unique)
            .groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("alert_count"), F.max("timestamp").alias("latest_alert_time")))


def low_spo2_alerts(readings: DataFrame, threshold: float = LOW_SPO2_PERCENT, unique: bool = False) -> DataFrame:
    """Per patient, the number of blood-oxygen readings under 92 % and the latest one's time, most first."""
    return low_spo2_counts(readings, threshold, unique).orderBy(F.desc("alert_count"))


LOW_SPO2_ALERTS_SQL = f"""
SELECT patient_id, COUNT(*) AS alert_count, MAX("timestamp") AS latest_alert_time
FROM {_DOCS_SENSOR} d
WHERE data_type = 'blood_oxygen' AND reading_value < 92 AND patient_id IS NOT NULL
GROUP BY patient_id ORDER BY alert_count DESC
"""


def _tracked_status_docs(status: DataFrame, unique: bool) -> DataFrame:
    tracked = status.where(F.col("network_status").isin(*TRACKED_STATUSES) & F.col("device_id").isNotNull())
    return one_per_id(tracked.select("_id", "device_id", "network_status"), unique)


def network_status_distribution(status: DataFrame, unique: bool = False,
                                shown: int = AFFECTED_DEVICES_SHOWN) -> DataFrame:
    """For online, offline and intermittent: document count and the five smallest device IDs reporting it.

    The device list never collects a status's whole fleet: distinct (status,
    device) pairs are ranked with ``row_number() <= shown``, which Spark plans
    as a group limit applied before the shuffle, so each task sends at most
    ``shown`` devices per status.
    """
    docs = _tracked_status_docs(status, unique)
    counts = docs.groupBy("network_status").agg(F.count(F.lit(1)).alias("device_count"))
    pairs = docs.select("network_status", "device_id").distinct()
    w = Window.partitionBy("network_status").orderBy("device_id")
    first = (pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= shown)
             .groupBy("network_status")
             .agg(F.sort_array(F.collect_list("device_id")).alias("affected_devices")))
    return counts.join(first, "network_status").orderBy(F.desc("device_count"))


NETWORK_STATUS_DISTRIBUTION_SQL = f"""
SELECT network_status, COUNT(*) AS device_count,
       list_slice(list_sort(list_distinct(list(device_id))), 1, 5) AS affected_devices
FROM {_DOCS_STATUS} d
WHERE network_status IN ('online', 'offline', 'intermittent') AND device_id IS NOT NULL
GROUP BY network_status ORDER BY device_count DESC
"""


def network_status_share(status: DataFrame, unique: bool = False) -> DataFrame:
    """Pie data: documents per tracked status and its share of the total."""
    counts = (_tracked_status_docs(status, unique)
              .groupBy("network_status").agg(F.count(F.lit(1)).alias("device_count")))
    total = counts.agg(F.sum("device_count")).scalar()
    return counts.withColumn("share", F.col("device_count") / total).orderBy(F.desc("device_count"))


NETWORK_STATUS_SHARE_SQL = f"""
SELECT network_status, COUNT(*) AS device_count,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {_DOCS_STATUS} d
WHERE network_status IN ('online', 'offline', 'intermittent') AND device_id IS NOT NULL
GROUP BY network_status ORDER BY device_count DESC
"""


def latest_readings(readings: DataFrame, patient_id: str = "PAT_001", unique: bool = False,
                    limit: int = LATEST_READINGS_SHOWN) -> DataFrame:
    """A patient's newest heart-rate and blood-oxygen documents as stored, newest first (top-k)."""
    mine = readings.where((F.col("patient_id") == F.lit(patient_id))
                          & F.col("data_type").isin(HEART_RATE, BLOOD_OXYGEN))
    return (one_per_id(mine, unique)
            .orderBy(F.desc("timestamp"), F.desc("_id"))
            .limit(limit)
            .select("_id", "timestamp", "patient_id", "sensor_id", "data_type", "reading_value", "unit",
                    "quality_score"))


LATEST_READINGS_SQL = f"""
SELECT _id, "timestamp", patient_id, sensor_id, data_type, reading_value, unit, quality_score
FROM {_DOCS_SENSOR} d
WHERE patient_id = 'PAT_001' AND data_type IN ('heart_rate', 'blood_oxygen')
ORDER BY "timestamp" DESC, _id DESC LIMIT 100
"""


def latest_readings_per_patient(readings: DataFrame, unique: bool = False,
                                limit: int = LATEST_READINGS_SHOWN) -> DataFrame:
    """For every patient, the newest heart-rate and blood-oxygen documents with their rank.

    ``row_number() <= limit`` is planned with a per-task group limit before the
    shuffle, so a patient with millions of readings ships at most ``limit``
    rows per task.
    """
    docs = readings.where(F.col("patient_id").isNotNull() & F.col("data_type").isin(HEART_RATE, BLOOD_OXYGEN))
    docs = one_per_id(docs.select("_id", "timestamp", "patient_id", "data_type", "reading_value"), unique)
    w = Window.partitionBy("patient_id").orderBy(F.desc("timestamp"), F.desc("_id"))
    return (docs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
            .select("patient_id", "rank", "_id", "timestamp", "data_type", "reading_value"))


LATEST_READINGS_PER_PATIENT_SQL = f"""
SELECT patient_id, CAST(rank AS INTEGER) AS rank, _id, "timestamp", data_type, reading_value FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY "timestamp" DESC, _id DESC) AS rank
  FROM {_DOCS_SENSOR} d
  WHERE patient_id IS NOT NULL AND data_type IN ('heart_rate', 'blood_oxygen')
) WHERE rank <= 100
"""


def hourly_reading_rollup(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Per patient, exact data type and UTC hour: documents, non-null values, mean, min and max."""
    docs = readings.where(F.col("patient_id").isNotNull() & F.col("data_type").isNotNull())
    docs = one_per_id(docs.select("_id", "timestamp", "patient_id", "data_type", "reading_value"), unique)
    return (docs.groupBy("patient_id", "data_type", utc_floor("timestamp", "hour").alias("hour"))
            .agg(F.count(F.lit(1)).alias("doc_count"), F.count("reading_value").alias("value_count"),
                 F.avg("reading_value").alias("avg_value"), F.min("reading_value").alias("min_value"),
                 F.max("reading_value").alias("max_value")))


HOURLY_READING_ROLLUP_SQL = f"""
SELECT patient_id, data_type, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour,
       COUNT(*) AS doc_count, COUNT(reading_value) AS value_count, AVG(reading_value) AS avg_value,
       MIN(reading_value) AS min_value, MAX(reading_value) AS max_value
FROM {_DOCS_SENSOR} d
WHERE patient_id IS NOT NULL AND data_type IS NOT NULL
GROUP BY 1, 2, 3
"""


def device_uptime_daily(status: DataFrame, unique: bool = False) -> DataFrame:
    """Per device and UTC date: documents, documents with a status, and the share exactly ``online``."""
    docs = status.where(F.col("device_id").isNotNull())
    docs = one_per_id(docs.select("_id", "timestamp", "device_id", "network_status"), unique)
    online = F.count(F.when(F.col("network_status") == F.lit("online"), 1))
    return (docs.groupBy("device_id", utc_date("timestamp").alias("status_date"))
            .agg(F.count(F.lit(1)).alias("doc_count"), F.count("network_status").alias("status_count"),
                 F.try_divide(online, F.count("network_status").cast("double")).alias("online_share")))


DEVICE_UPTIME_DAILY_SQL = f"""
SELECT device_id, CAST(timezone('UTC', "timestamp") AS DATE) AS status_date, COUNT(*) AS doc_count,
       COUNT(network_status) AS status_count,
       CASE WHEN COUNT(network_status) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE network_status = 'online') / COUNT(network_status) END AS online_share
FROM {_DOCS_STATUS} d
WHERE device_id IS NOT NULL
GROUP BY 1, 2
"""


def heart_rate_documents(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Heart-rate documents with a patient and a value, one per ``_id``."""
    hr = readings.where(F.col("patient_id").isNotNull() & (F.col("data_type") == F.lit(HEART_RATE))
                        & F.col("reading_value").isNotNull())
    return one_per_id(hr.select("_id", "patient_id", "timestamp", "reading_value"), unique)


def heart_rate_anomaly_scores(readings: DataFrame, unique: bool = False, z_limit: float = 3.0) -> DataFrame:
    """Heart-rate readings more than ``z_limit`` population standard deviations from the patient's mean.

    Per-patient mean and deviation are a partial aggregate joined back on
    patient_id (one row per patient), not a window: a window would pull all of
    a hot patient's readings into one task.
    """
    docs = heart_rate_documents(readings, unique)
    stats = docs.groupBy("patient_id").agg(F.avg("reading_value").alias("_mean"),
                                           F.stddev_pop("reading_value").alias("_sd"))
    z = (F.col("reading_value") - F.col("_mean")) / F.col("_sd")
    return (docs.join(stats.where(F.col("_sd") > 0), "patient_id")
            .withColumn("z_score", z)
            .where(F.abs(F.col("z_score")) > F.lit(z_limit))
            .select("_id", "patient_id", "timestamp", "reading_value", "z_score"))


HEART_RATE_ANOMALY_SCORES_SQL = f"""
WITH d AS (SELECT * FROM {_DOCS_SENSOR} x
           WHERE patient_id IS NOT NULL AND data_type = 'heart_rate' AND reading_value IS NOT NULL),
s AS (SELECT patient_id, AVG(reading_value) AS m, STDDEV_POP(reading_value) AS sd FROM d GROUP BY 1)
SELECT d._id, d.patient_id, d."timestamp", d.reading_value, (d.reading_value - s.m) / s.sd AS z_score
FROM d JOIN s USING (patient_id)
WHERE s.sd > 0 AND ABS((d.reading_value - s.m) / s.sd) > 3
"""


def heart_rate_hour_heatmap(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Heatmap matrix: one row per patient, columns h00..h23 with the mean heart rate in that UTC hour.

    The 24 hour columns are listed up front, so the pivot needs no extra job
    to discover them.
    """
    docs = heart_rate_documents(readings, unique).withColumn("_h", utc_hour_of_day("timestamp"))
    wide = docs.groupBy("patient_id").pivot("_h", list(range(24))).agg(F.avg("reading_value"))
    return wide.select("patient_id", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])


HEART_RATE_HOUR_HEATMAP_SQL = f"""
SELECT patient_id,
""" + ",\n".join(
    f"  AVG(reading_value) FILTER (WHERE hour(timezone('UTC', \"timestamp\")) = {h}) AS h{h:02d}"
    for h in range(24)) + f"""
FROM {_DOCS_SENSOR} d
WHERE patient_id IS NOT NULL AND data_type = 'heart_rate' AND reading_value IS NOT NULL
GROUP BY patient_id
"""


def patient_daily_sensor_pivot(readings: DataFrame, unique: bool = False) -> DataFrame:
    """Per patient and UTC date: mean heart rate, blood oxygen and temperature side by side."""
    types = [HEART_RATE, BLOOD_OXYGEN, TEMPERATURE]
    docs = readings.where(F.col("patient_id").isNotNull() & F.col("reading_value").isNotNull()
                          & F.col("data_type").isin(*types))
    docs = one_per_id(docs.select("_id", "timestamp", "patient_id", "data_type", "reading_value"), unique)
    return (docs.groupBy("patient_id", utc_date("timestamp").alias("reading_date"))
            .pivot("data_type", types).agg(F.avg("reading_value")))


PATIENT_DAILY_SENSOR_PIVOT_SQL = f"""
SELECT patient_id, CAST(timezone('UTC', "timestamp") AS DATE) AS reading_date,
       AVG(reading_value) FILTER (WHERE data_type = 'heart_rate') AS heart_rate,
       AVG(reading_value) FILTER (WHERE data_type = 'blood_oxygen') AS blood_oxygen,
       AVG(reading_value) FILTER (WHERE data_type = 'temperature') AS temperature
FROM {_DOCS_SENSOR} d
WHERE patient_id IS NOT NULL AND reading_value IS NOT NULL
  AND data_type IN ('heart_rate', 'blood_oxygen', 'temperature')
GROUP BY 1, 2
"""


def arrival_delay_stats(readings: DataFrame, unique: bool = False, late_seconds: int = 3600) -> DataFrame:
    """Per UTC hour of arrival (from the ``_id``): documents, mean and max delay, and late documents."""
    docs = one_per_id(readings.select("_id", "timestamp"), unique)
    arrived = arrival_time("_id")
    delay = (F.unix_micros(arrived) - F.unix_micros("timestamp")) / 1_000_000.0
    docs = docs.withColumn("_arrived", arrived).withColumn("_delay", delay)
    return (docs.groupBy(utc_floor("_arrived", "hour").alias("arrival_hour"))
            .agg(F.count(F.lit(1)).alias("doc_count"), F.avg("_delay").alias("avg_delay_s"),
                 F.max("_delay").alias("max_delay_s"),
                 F.count(F.when(F.col("_delay") > F.lit(late_seconds), 1)).alias("late_count")))


ARRIVAL_DELAY_STATS_SQL = f"""
WITH d AS (
  SELECT to_timestamp(CAST(('0x' || substr(_id, 1, 8)) AS BIGINT)) AS arrived,
         (CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) * 1000000 - epoch_us("timestamp")) / 1e6 AS delay
  FROM (SELECT DISTINCT _id, "timestamp" FROM sensor_readings_ts) x)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', arrived))) AS arrival_hour, COUNT(*) AS doc_count,
       AVG(delay) AS avg_delay_s, MAX(delay) AS max_delay_s, COUNT(*) FILTER (WHERE delay > 3600) AS late_count
FROM d GROUP BY 1
"""
