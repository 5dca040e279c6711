"""Sensors that measured the same thing together, to find those that disagree.

Each sensor's readings form sessions.  Two sessions overlap if they share an
instant.  Comparing all sessions of a patient would grow with the square of their
number, so sessions are laid out over the hours they cover and meet there: a sensor
has at most two sessions in an hour, as longer pauses part them.  A session covers
about as many hours as it has readings at most, so the layout never exceeds the data.
A patient with a large share of all readings is spread over as many groups as hours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions import one_per_id, time_bucket
from pulselake.operators.episodes import sessions
from pulselake.session import checkpoint_dir

# A longer pause ends a sensor's session.
SESSION_GAP = timedelta(hours=1)


def _hours(start: str, end: str, width: int) -> Column:
    return F.sequence(time_bucket(start, width), time_bucket(end, width))


def concurrent_sensor_sessions(readings: DataFrame, unique: bool = False, gap: timedelta = SESSION_GAP) -> DataFrame:
    """When two sensors of a patient measured the same type together, with each one's mean over that time.

    A mean is null where the sensor has a session but no reading within the overlap.
    """
    width = int(gap.total_seconds())
    docs = readings.where("patient_id IS NOT NULL AND sensor_id IS NOT NULL AND data_type IS NOT NULL AND reading_value IS NOT NULL")
    docs = one_per_id(docs.select("_id", "timestamp", "patient_id", "data_type", "sensor_id", "reading_value"), unique)
    tracks = docs.select("_id", "timestamp", F.struct("patient_id", "data_type", "sensor_id").alias("track"))
    # Both sides of the join read the stored sessions instead of deriving them twice.
    checkpoint_dir(readings.sparkSession)
    laid_out = sessions(tracks, "track", gap).checkpoint().select(
        "track.*", F.col("session_start").alias("start"), F.col("session_end").alias("end"),
        F.explode(_hours("session_start", "session_end", width)).alias("hour"))

    a, b = laid_out.alias("a"), laid_out.alias("b")
    start, end = F.greatest("a.start", "b.start"), F.least("a.end", "b.end")
    pairs = a.join(b, ["patient_id", "data_type", "hour"]).where(
        (F.col("a.sensor_id") < F.col("b.sensor_id")) & (start <= end)
        # Sessions that share several hours meet in each; the first one counts.
        & (F.col("hour") == time_bucket(start, width)))
    overlaps = pairs.select("patient_id", "data_type", F.col("a.sensor_id").alias("sensor_a"), F.col("b.sensor_id").alias("sensor_b"),
                            start.alias("overlap_start"), end.alias("overlap_end"))

    key = ["patient_id", "data_type", "sensor_a", "sensor_b", "overlap_start", "overlap_end"]
    sides = F.explode(F.array("sensor_a", "sensor_b")).alias("sensor_id")
    wanted = overlaps.select(*key, sides).withColumn("hour", F.explode(_hours("overlap_start", "overlap_end", width)))
    measured = docs.select("patient_id", "data_type", "sensor_id", time_bucket("timestamp", width).alias("hour"), "timestamp", "reading_value")
    # The left join keeps overlaps in which neither sensor has a reading.
    inside = F.when(F.col("timestamp").between(F.col("overlap_start"), F.col("overlap_end")), F.col("reading_value"))
    return (wanted.join(measured, ["patient_id", "data_type", "sensor_id", "hour"], "left").groupBy(*key)
            .agg(F.avg(F.when(F.col("sensor_id") == F.col("sensor_a"), inside)).alias("mean_a"),
                 F.avg(F.when(F.col("sensor_id") == F.col("sensor_b"), inside)).alias("mean_b")))


CONCURRENT_SENSOR_SESSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT _id, "timestamp" AS ts, patient_id, data_type, sensor_id, reading_value FROM sensor_readings_ts
  WHERE patient_id IS NOT NULL AND data_type IS NOT NULL AND sensor_id IS NOT NULL AND reading_value IS NOT NULL),
g AS (
  SELECT *, lag(ts) OVER (PARTITION BY patient_id, data_type, sensor_id ORDER BY ts, _id) AS pts FROM d),
n AS (
  SELECT *, SUM(CASE WHEN pts IS NULL OR ts - pts > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY patient_id, data_type, sensor_id ORDER BY ts, _id ROWS UNBOUNDED PRECEDING) AS sno FROM g),
s AS (
  SELECT patient_id, data_type, sensor_id, sno, MIN(ts) AS t0, MAX(ts) AS t1 FROM n GROUP BY ALL),
o AS (
  SELECT a.patient_id, a.data_type, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
         greatest(a.t0, b.t0) AS overlap_start, least(a.t1, b.t1) AS overlap_end
  FROM s a JOIN s b
    ON a.patient_id = b.patient_id AND a.data_type = b.data_type AND a.sensor_id < b.sensor_id AND a.t0 <= b.t1 AND b.t0 <= a.t1)
SELECT o.*,
  (SELECT avg(reading_value) FROM d WHERE d.patient_id = o.patient_id AND d.data_type = o.data_type
     AND d.sensor_id = o.sensor_a AND ts BETWEEN overlap_start AND overlap_end) AS mean_a,
  (SELECT avg(reading_value) FROM d WHERE d.patient_id = o.patient_id AND d.data_type = o.data_type
     AND d.sensor_id = o.sensor_b AND ts BETWEEN overlap_start AND overlap_end) AS mean_b
FROM o
"""
