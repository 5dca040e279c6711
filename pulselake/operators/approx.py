"""Approximate aggregates with bounded memory per group: distinct counts and percentiles.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (mergeable
quantile summaries) are partial aggregates: each task keeps a small sketch per
group and only sketches cross the shuffle, so a patient or status holding a
third of the rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions import one_per_id, utc_date
from pulselake.operators.telemetry import TRACKED_STATUSES, heart_rate_documents

# Relative standard deviation asked of HyperLogLog++; the answers stay well inside 5 %.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_devices_by_status(status: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct devices per tracked network status; repeated rows do not change it."""
    rows = status.where(F.col("device_id").isNotNull() & F.col("network_status").isin(*TRACKED_STATUSES))
    return (rows.groupBy("network_status")
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("distinct_devices")))


APPROX_DISTINCT_DEVICES_BY_STATUS_SQL = """
SELECT network_status, CAST(COUNT(DISTINCT device_id) AS DOUBLE) AS distinct_devices
FROM device_status_ts
WHERE device_id IS NOT NULL AND network_status IN ('online', 'offline', 'intermittent')
GROUP BY network_status
"""


def heart_rate_percentiles(readings: DataFrame, unique: bool = False,
                           accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per patient: exact heart-rate reading count and approximate median and 95th percentile."""
    docs = heart_rate_documents(readings, unique)
    pct = F.percentile_approx("reading_value", [0.5, 0.95], accuracy)
    return (docs.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("reading_count"), pct.alias("_p"))
            .select("patient_id", "reading_count", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


def approx_daily_active_patients(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC date: exact distinct documents and estimated distinct patients sending readings."""
    # Documents first (copies share an _id), then one plain aggregate: mixing an
    # exact distinct count with the sketch would make Spark keep a sketch per _id.
    rows = one_per_id(readings.where(F.col("patient_id").isNotNull()).select("_id", "timestamp", "patient_id"))
    return (rows.groupBy(utc_date("timestamp").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("doc_count"),
                 F.approx_count_distinct("patient_id", rsd).cast("double").alias("active_patients")))


APPROX_DAILY_ACTIVE_PATIENTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS reading_date, COUNT(DISTINCT _id) AS doc_count,
       CAST(COUNT(DISTINCT patient_id) AS DOUBLE) AS active_patients
FROM sensor_readings_ts WHERE patient_id IS NOT NULL GROUP BY 1
"""


def exact_daily_active_patients(readings: DataFrame) -> DataFrame:
    """The exact counterpart of ``approx_daily_active_patients``, for checking the estimate."""
    rows = one_per_id(readings.where(F.col("patient_id").isNotNull()))
    return (rows.groupBy(utc_date("timestamp").alias("reading_date"))
            .agg(F.count(F.lit(1)).alias("doc_count"),
                 F.count_distinct("patient_id").cast("double").alias("active_patients")))
