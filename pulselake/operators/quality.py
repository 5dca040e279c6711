"""Data-quality checks: validation with quarantine reasons, duplicate collapse, referential integrity.

Validation returns one row per failing (key, reason); a row may fail several
checks.  The reasons are built as an array of conditional literals, all
inside generated code, so a check costs one pass however many reasons there
are.  ``plans.quality`` stores each checked table once, partitioned by outcome
(clean or quarantine), and derives the failure rows from the quarantine part.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions import arrival_time, as_utc, one_per_id, patient_to_user

# Known measurement types with their unit and plausible value range (inclusive).
SENSOR_TYPES = {
    "heart_rate": ("bpm", 20.0, 250.0),
    "blood_oxygen": ("%", 50.0, 100.0),
    "temperature": ("C", 30.0, 45.0),
    "steps": ("count", 0.0, 100000.0),
}
# Measurements dated before this are clock errors.
EARLIEST_VALID_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Plausible ranges of clinical vital signs (inclusive).
HEART_RATE_RANGE = (20, 250)
PRESSURE_RANGE = (30, 300)
TEMPERATURE_RANGE = (30.0, 45.0)


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def _outside(c: str, low, high) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).between(low, high)


def sensor_reading_reasons() -> Column:
    """Array of the checks a sensor document fails (empty when it passes), as one expression."""
    dtype, unit, value = F.col("data_type"), F.col("unit"), F.col("reading_value")
    known = dtype.isin(*SENSOR_TYPES)
    expected_unit = F.create_map(*[x for t, (u, _, _) in SENSOR_TYPES.items() for x in (F.lit(t), F.lit(u))])[dtype]
    low = F.create_map(*[x for t, (_, lo, _) in SENSOR_TYPES.items() for x in (F.lit(t), F.lit(lo))])[dtype]
    high = F.create_map(*[x for t, (_, _, hi) in SENSOR_TYPES.items() for x in (F.lit(t), F.lit(hi))])[dtype]
    one_day_after_arrival = F.timestamp_seconds(F.unix_seconds(arrival_time("_id")) + 86400)
    return _reasons([
        ("missing_field", F.col("patient_id").isNull() | F.col("sensor_id").isNull() | dtype.isNull()
         | value.isNull()),
        ("unknown_type", dtype.isNotNull() & ~known),
        ("unit_mismatch", known & ~unit.eqNullSafe(expected_unit)),
        ("value_range", known & value.isNotNull() & ((value < low) | (value > high))),
        ("time_range", (F.col("timestamp") < F.lit(EARLIEST_VALID_TIME))
         | (F.col("timestamp") > one_day_after_arrival)),
    ])


def sensor_reading_failures(readings: DataFrame, unique: bool = False) -> DataFrame:
    """One row per failing (_id, reason) of the sensor documents; columns _id, reason, timestamp."""
    docs = one_per_id(readings, unique)
    return (docs.select("_id", "timestamp", F.explode(sensor_reading_reasons()).alias("reason"))
            .select("_id", "reason", "timestamp"))


VALIDATE_SENSOR_READINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings_ts),
c AS (SELECT _id, "timestamp",
  patient_id IS NULL OR sensor_id IS NULL OR data_type IS NULL OR reading_value IS NULL AS missing_field,
  data_type IS NOT NULL AND data_type NOT IN ('heart_rate', 'blood_oxygen', 'temperature', 'steps') AS unknown_type,
  (data_type = 'heart_rate' AND unit IS DISTINCT FROM 'bpm')
    OR (data_type = 'blood_oxygen' AND unit IS DISTINCT FROM '%')
    OR (data_type = 'temperature' AND unit IS DISTINCT FROM 'C')
    OR (data_type = 'steps' AND unit IS DISTINCT FROM 'count') AS unit_mismatch,
  (data_type = 'heart_rate' AND reading_value NOT BETWEEN 20 AND 250)
    OR (data_type = 'blood_oxygen' AND reading_value NOT BETWEEN 50 AND 100)
    OR (data_type = 'temperature' AND reading_value NOT BETWEEN 30 AND 45)
    OR (data_type = 'steps' AND reading_value NOT BETWEEN 0 AND 100000) AS value_range,
  "timestamp" < TIMESTAMPTZ '2026-01-01 00:00:00+00'
    OR epoch_us("timestamp") > (CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) + 86400) * 1000000 AS time_range
  FROM d)
SELECT _id, 'missing_field' AS reason, "timestamp" FROM c WHERE missing_field
UNION ALL SELECT _id, 'unknown_type', "timestamp" FROM c WHERE unknown_type
UNION ALL SELECT _id, 'unit_mismatch', "timestamp" FROM c WHERE unit_mismatch
UNION ALL SELECT _id, 'value_range', "timestamp" FROM c WHERE value_range
UNION ALL SELECT _id, 'time_range', "timestamp" FROM c WHERE time_range
"""


def health_record_checked(records: DataFrame, users: DataFrame, devices: DataFrame,
                          now: datetime | str | None = None) -> DataFrame:
    """Every health record with a ``reasons`` array of the checks it fails (empty when it passes).

    Referential checks join the records with the distinct user and device keys
    (left joins that only add a flag), so duplicate keys in the clinical tables
    cannot multiply records.
    """
    user_keys = (users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
                 .withColumn("_user_ok", F.lit(True)))
    device_keys = (devices.select("device_id").where(F.col("device_id").isNotNull()).distinct()
                   .withColumn("_device_ok", F.lit(True)))
    flagged = records.join(user_keys, "user_id", "left").join(device_keys, "device_id", "left")
    vitals = ["heart_rate", "systolic_bp", "diastolic_bp", "temperature"]
    sys_bp, dia_bp = F.col("systolic_bp"), F.col("diastolic_bp")
    reasons = _reasons([
        ("unknown_user", F.col("_user_ok").isNull()),
        ("unknown_device", F.col("_device_ok").isNull()),
        ("no_vitals", F.col(vitals[0]).isNull() & F.col(vitals[1]).isNull() & F.col(vitals[2]).isNull()
         & F.col(vitals[3]).isNull()),
        ("heart_rate_range", _outside("heart_rate", *HEART_RATE_RANGE)),
        ("pressure_range", _outside("systolic_bp", *PRESSURE_RANGE) | _outside("diastolic_bp", *PRESSURE_RANGE)
         | (sys_bp.isNotNull() & dia_bp.isNotNull() & (sys_bp <= dia_bp))),
        ("temperature_range", _outside("temperature", *TEMPERATURE_RANGE)),
        ("time_range", (F.col("record_time") < F.lit(EARLIEST_VALID_TIME))
         | (F.col("record_time") > F.lit(as_utc(now)))),
    ])
    return flagged.select(*records.columns, reasons.alias("reasons"))


def health_record_failures(records: DataFrame, users: DataFrame, devices: DataFrame,
                           now: datetime | str | None = None) -> DataFrame:
    """One row per failing (record_id, reason); columns record_id, reason, record_time."""
    checked = health_record_checked(records, users, devices, now)
    return (checked.select("record_id", "record_time", F.explode("reasons").alias("reason"))
            .select("record_id", "reason", "record_time"))


VALIDATE_HEALTH_RECORDS_SQL = """
WITH c AS (SELECT r.record_id, r.record_time,
  r.user_id IS NULL OR r.user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL) AS unknown_user,
  r.device_id IS NULL OR r.device_id NOT IN (SELECT device_id FROM health_monitor_device WHERE device_id IS NOT NULL)
    AS unknown_device,
  r.heart_rate IS NULL AND r.systolic_bp IS NULL AND r.diastolic_bp IS NULL AND r.temperature IS NULL AS no_vitals,
  coalesce(r.heart_rate NOT BETWEEN 20 AND 250, false) AS heart_rate_range,
  coalesce(r.systolic_bp NOT BETWEEN 30 AND 300, false) OR coalesce(r.diastolic_bp NOT BETWEEN 30 AND 300, false)
    OR coalesce(r.systolic_bp <= r.diastolic_bp, false) AS pressure_range,
  coalesce(r.temperature NOT BETWEEN 30 AND 45, false) AS temperature_range,
  r.record_time < TIMESTAMPTZ '2026-01-01 00:00:00+00' OR r.record_time > TIMESTAMPTZ '2026-05-31 00:00:00+00'
    AS time_range
  FROM health_record r)
SELECT record_id, 'unknown_user' AS reason, record_time FROM c WHERE unknown_user
UNION ALL SELECT record_id, 'unknown_device', record_time FROM c WHERE unknown_device
UNION ALL SELECT record_id, 'no_vitals', record_time FROM c WHERE no_vitals
UNION ALL SELECT record_id, 'heart_rate_range', record_time FROM c WHERE heart_rate_range
UNION ALL SELECT record_id, 'pressure_range', record_time FROM c WHERE pressure_range
UNION ALL SELECT record_id, 'temperature_range', record_time FROM c WHERE temperature_range
UNION ALL SELECT record_id, 'time_range', record_time FROM c WHERE time_range
"""


def with_outcome(checked: DataFrame) -> DataFrame:
    """Add ``outcome``: ``clean`` when ``reasons`` is empty, else ``quarantine``."""
    return checked.withColumn("outcome", F.when(F.size("reasons") == 0, "clean").otherwise("quarantine"))


def failures_of(quarantined: DataFrame, key: str, time_col: str) -> DataFrame:
    """One row per (key, reason) of quarantined rows that carry a ``reasons`` array."""
    return (quarantined.select(key, time_col, F.explode("reasons").alias("reason"))
            .select(key, "reason", time_col))


def dedupe_sensor_readings(readings: DataFrame) -> DataFrame:
    """One row per measurement: rows equal in all seven value columns collapse to the smallest ``_id``.

    Grouping treats nulls as equal, as the measurement identity needs, and
    the min is partially aggregated, so a burst of resends costs one row per task.
    """
    values = ["timestamp", "patient_id", "sensor_id", "data_type", "reading_value", "unit", "quality_score"]
    return (readings.groupBy(*values).agg(F.min("_id").alias("_id"))
            .select("_id", *values))


DEDUPE_SENSOR_READINGS_SQL = """
SELECT MIN(_id) AS _id, "timestamp", patient_id, sensor_id, data_type, reading_value, unit, quality_score
FROM sensor_readings_ts
GROUP BY "timestamp", patient_id, sensor_id, data_type, reading_value, unit, quality_score
"""


def sensor_quality_report(readings: DataFrame) -> DataFrame:
    """Per sensor, over rows as stored: rows, repeated rows, missing values, low-quality rows, mean quality.

    Copies of a document are identical, so rows are first counted per
    (sensor, _id); the per-sensor totals then weight each document by its copies.
    """
    per_doc = (readings.where(F.col("sensor_id").isNotNull())
               .groupBy("sensor_id", "_id")
               .agg(F.count(F.lit(1)).alias("_n"), F.first("reading_value").alias("_v"),
                    F.first("quality_score").alias("_q")))
    n = F.col("_n")
    return (per_doc.groupBy("sensor_id")
            .agg(F.sum(n).alias("row_count"), (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
                 F.sum(F.when(F.col("_v").isNull(), n).otherwise(0)).alias("null_value_count"),
                 F.sum(F.when(F.col("_q") < 0.5, n).otherwise(0)).alias("low_quality_count"),
                 (F.sum(F.col("_q") * n) / F.sum(F.when(F.col("_q").isNotNull(), n))).alias("mean_quality")))


SENSOR_QUALITY_REPORT_SQL = """
SELECT sensor_id, COUNT(*) AS row_count, COUNT(*) - COUNT(DISTINCT _id) AS repeated_rows,
       COUNT(*) FILTER (WHERE reading_value IS NULL) AS null_value_count,
       COUNT(*) FILTER (WHERE quality_score < 0.5) AS low_quality_count, AVG(quality_score) AS mean_quality
FROM sensor_readings_ts WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""

# (table, column, target table, target column) of every reference checked.
REFERENCES = [
    ("users", "doctor_id", "doctor", "doctor_id"),
    ("health_monitor_device", "user_id", "users", "user_id"),
    ("health_record", "user_id", "users", "user_id"),
    ("user_caregiver_mapping", "user_id", "users", "user_id"),
    ("notification", "user_id", "users", "user_id"),
    ("health_record", "device_id", "health_monitor_device", "device_id"),
    ("device_status_log", "device_id", "health_monitor_device", "device_id"),
    ("device_status_ts", "device_id", "health_monitor_device", "device_id"),
    ("sensor_readings_ts", "patient_id", "users", "user_id"),
]


def orphan_references(t) -> DataFrame:
    """Referential-integrity report: per reference column, stored rows, nulls and values pointing at nothing.

    ``t`` maps table names to DataFrames.  Each column is first counted per
    distinct value (partial aggregation), so the join with the target keys
    sees one row per value whatever the skew.
    """
    parts = []
    for table, column, target, target_col in REFERENCES:
        per_value = t[table].groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        if table == "sensor_readings_ts":
            per_value = per_value.withColumn("_k", patient_to_user("_v"))
        else:
            per_value = per_value.withColumn("_k", F.col("_v"))
        keys = (t[target].select(F.col(target_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
                .withColumn("_hit", F.lit(True)))
        checked = per_value.join(keys, "_k", "left")
        parts.append(checked.agg(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_count"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("orphan_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _orphan_sql(table: str, column: str, target: str, target_col: str) -> str:
    key = column
    if table == "sensor_readings_ts":
        key = f"coalesce(CASE WHEN regexp_full_match({column}, 'PAT_[0-9]+') THEN 'U' || substr({column}, 5) END, '')"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE {column} IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {key} NOT IN
         (SELECT {target_col} FROM {target} WHERE {target_col} IS NOT NULL)) AS orphan_count
FROM {table}"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)
