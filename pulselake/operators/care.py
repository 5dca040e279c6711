"""Care-team views that combine clinical tables with each other and with telemetry.

Clinical users (``U<digits>``) and telemetry patients (``PAT_<digits>``) are
the same people; the link is made with the ID expressions in
``pulselake.functions``.  Telemetry is always reduced to one row per patient
(or per patient and day) before it meets a clinical table, so the joins see
aggregates rather than raw documents and a patient with a flood of readings
costs no more at the join than any other.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions import as_utc, format_id, id_number, one_per_id, order_key, patient_to_user, since
from pulselake.functions import user_to_patient, utc_date
from pulselake.operators.clinical import DAYS_7, HOURS_24, HYPERTENSIVE_SYSTOLIC
from pulselake.operators.episodes import spo2_desaturation_events
from pulselake.operators.quality import EARLIEST_VALID_TIME
from pulselake.operators.sequences import prefix_max
from pulselake.operators.telemetry import BLOOD_OXYGEN, HEART_RATE, LOW_SPO2_PERCENT, low_spo2_counts

_NOW_SQL = "TIMESTAMPTZ '2026-05-31 00:00:00+00'"
_DOCS_SENSOR = "(SELECT DISTINCT * FROM sensor_readings_ts)"
_LOW_SPO2_SQL = f"""(SELECT patient_id, COUNT(*) AS alert_count, MAX("timestamp") AS latest_alert_time
  FROM {_DOCS_SENSOR} d WHERE data_type = 'blood_oxygen' AND reading_value < 92 AND patient_id IS NOT NULL
  GROUP BY patient_id)"""


def patient_daily_vitals(records: DataFrame) -> DataFrame:
    """Per patient (the record's own user_id) and UTC date: record count and vital-sign summaries."""
    return (records.where(F.col("user_id").isNotNull())
            .groupBy("user_id", utc_date("record_time").alias("record_date"))
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.avg("heart_rate").alias("avg_heart_rate"), F.min("heart_rate").alias("min_heart_rate"),
                 F.max("heart_rate").alias("max_heart_rate"), F.avg("systolic_bp").alias("avg_systolic_bp"),
                 F.avg("diastolic_bp").alias("avg_diastolic_bp"), F.avg("temperature").alias("avg_temperature")))


PATIENT_DAILY_VITALS_SQL = """
SELECT user_id, CAST(timezone('UTC', record_time) AS DATE) AS record_date, COUNT(*) AS record_count,
       AVG(heart_rate) AS avg_heart_rate, MIN(heart_rate) AS min_heart_rate, MAX(heart_rate) AS max_heart_rate,
       AVG(systolic_bp) AS avg_systolic_bp, AVG(diastolic_bp) AS avg_diastolic_bp,
       AVG(temperature) AS avg_temperature
FROM health_record WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def ownership_mismatch(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Records whose own patient differs from the current owner of the device that made them."""
    owners = devices.where(F.col("user_id").isNotNull()).select("device_id", F.col("user_id").alias("owner_user_id"))
    return (records.where(F.col("user_id").isNotNull() & F.col("device_id").isNotNull())
            .join(owners, "device_id")
            .where(F.col("user_id") != F.col("owner_user_id"))
            .select("record_id", "device_id", F.col("user_id").alias("record_user_id"), "owner_user_id",
                    "record_time"))


OWNERSHIP_MISMATCH_SQL = """
SELECT r.record_id, r.device_id, r.user_id AS record_user_id, d.user_id AS owner_user_id, r.record_time
FROM health_record r JOIN health_monitor_device d ON r.device_id = d.device_id
WHERE d.user_id IS NOT NULL AND r.user_id IS NOT NULL AND r.user_id <> d.user_id
"""


def caregiver_unread_backlog(notifications: DataFrame) -> DataFrame:
    """Per caregiver, the number of notifications exactly ``unread`` and the oldest and newest of them."""
    return (notifications.where(F.col("caregiver_id").isNotNull() & (F.col("read_status") == F.lit("unread")))
            .groupBy("caregiver_id")
            .agg(F.count(F.lit(1)).alias("unread_count"), F.min("send_time").alias("oldest_unread"),
                 F.max("send_time").alias("newest_unread")))


CAREGIVER_UNREAD_BACKLOG_SQL = """
SELECT caregiver_id, COUNT(*) AS unread_count, MIN(send_time) AS oldest_unread, MAX(send_time) AS newest_unread
FROM notification WHERE caregiver_id IS NOT NULL AND read_status = 'unread' GROUP BY caregiver_id
"""


def doctor_caseload(doctors: DataFrame, users: DataFrame, records: DataFrame,
                    now: datetime | str | None = None, window: timedelta = DAYS_7,
                    threshold: float = HYPERTENSIVE_SYSTOLIC) -> DataFrame:
    """Per doctor: number of patients and number whose mean systolic pressure over the window exceeds 140."""
    hyper_users = (records.where(since("record_time", window, now) & F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.avg("systolic_bp").alias("_avg"))
                   .where(F.col("_avg") > F.lit(threshold)).select("user_id"))
    patients = users.where(F.col("doctor_id").isNotNull()).select("user_id", "doctor_id")
    per_doctor = (patients.join(hyper_users.withColumn("_hyper", F.lit(1)), "user_id", "left")
                  .groupBy("doctor_id")
                  .agg(F.count(F.lit(1)).alias("patient_count"), F.count("_hyper").alias("hypertensive_count")))
    return (doctors.select("doctor_id", "doctor_name").join(per_doctor, "doctor_id", "left")
            .select("doctor_id", "doctor_name",
                    F.coalesce("patient_count", F.lit(0)).alias("patient_count"),
                    F.coalesce("hypertensive_count", F.lit(0)).alias("hypertensive_count")))


DOCTOR_CASELOAD_SQL = f"""
WITH h AS (SELECT user_id FROM health_record
           WHERE record_time >= {_NOW_SQL} - INTERVAL 7 DAY AND user_id IS NOT NULL
           GROUP BY user_id HAVING AVG(systolic_bp) > 140)
SELECT d.doctor_id, d.doctor_name,
       (SELECT COUNT(*) FROM users u WHERE u.doctor_id = d.doctor_id) AS patient_count,
       (SELECT COUNT(*) FROM users u JOIN h ON u.user_id = h.user_id WHERE u.doctor_id = d.doctor_id)
         AS hypertensive_count
FROM doctor d
"""


def caregiver_alert_routing(readings: DataFrame, mappings: DataFrame, unique: bool = False,
                            threshold: float = LOW_SPO2_PERCENT) -> DataFrame:
    """Low blood-oxygen alerts per patient, routed to every caregiver mapped to that patient.

    Alerts are counted per patient first; repeated mappings collapse to one
    (caregiver, user) pair before the join.
    """
    alerts = (low_spo2_counts(readings, threshold, unique)
              .withColumn("user_id", patient_to_user("patient_id")).where(F.col("user_id").isNotNull()))
    pairs = (mappings.where(F.col("caregiver_id").isNotNull() & F.col("user_id").isNotNull())
             .select("caregiver_id", "user_id").distinct())
    return (alerts.join(pairs, "user_id")
            .select("caregiver_id", "patient_id", "user_id", "alert_count", "latest_alert_time"))


CAREGIVER_ALERT_ROUTING_SQL = f"""
SELECT DISTINCT m.caregiver_id, a.patient_id, m.user_id, a.alert_count, a.latest_alert_time
FROM {_LOW_SPO2_SQL} a
JOIN user_caregiver_mapping m ON m.user_id = 'U' || substr(a.patient_id, 5)
WHERE regexp_full_match(a.patient_id, 'PAT_[0-9]+') AND m.caregiver_id IS NOT NULL
"""


def _low_spo2_documents(readings: DataFrame, unique: bool, threshold: float) -> DataFrame:
    """Low blood-oxygen documents of patients that are clinical users: user_id and timestamp."""
    low = readings.where((F.col("data_type") == BLOOD_OXYGEN) & (F.col("reading_value") < threshold))
    docs = one_per_id(low.select("_id", "timestamp", "patient_id"), unique)
    return docs.select(patient_to_user("patient_id").alias("user_id"), "timestamp").where(F.col("user_id").isNotNull())


def _care_pairs(mappings: DataFrame) -> DataFrame:
    return (mappings.where(F.col("caregiver_id").isNotNull() & F.col("user_id").isNotNull())
            .select("caregiver_id", "user_id").distinct())


def caregiver_daily_workload(caregivers: DataFrame, mappings: DataFrame, notifications: DataFrame,
                             readings: DataFrame, unique: bool = False,
                             threshold: float = LOW_SPO2_PERCENT) -> DataFrame:
    """Per caregiver and day: patients mapped, unread notifications received, low blood-oxygen alerts routed.

    Every caregiver named in any of the tables has a row for every day on
    which some caregiver had work, so idle caregivers show up with zeros.
    Alerts are counted per patient and day before they meet the mappings.
    """
    pairs = _care_pairs(mappings)
    unread = (notifications.where(F.col("caregiver_id").isNotNull() & (F.col("read_status") == "unread")
                                  & F.col("send_time").isNotNull())
              .groupBy("caregiver_id", utc_date("send_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("unread_count")).withColumn("alert_count", F.lit(0)))
    alerts = (_low_spo2_documents(readings, unique, threshold)
              .groupBy("user_id", utc_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("alert_count"))
              .join(pairs, "user_id").select("caregiver_id", "day", F.lit(0).alias("unread_count"), "alert_count"))
    work = (unread.unionByName(alerts).groupBy("caregiver_id", "day")
            .agg(F.sum("unread_count").alias("unread_count"), F.sum("alert_count").alias("alert_count")))
    # The calendar bounds this array: one entry per day, however many documents a day has.
    days = work.agg(F.collect_set("day")).scalar()
    named = (caregivers.select("caregiver_id").union(mappings.select("caregiver_id"))
             .union(notifications.select("caregiver_id")).where(F.col("caregiver_id").isNotNull()).distinct())
    patients = pairs.groupBy("caregiver_id").agg(F.count(F.lit(1)).alias("patient_count"))
    roster = (named.join(caregivers.select("caregiver_id", "caregiver_name", "organisation"), "caregiver_id", "left")
              .join(patients, "caregiver_id", "left").withColumn("day", F.explode(days)))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("patient_count", "unread_count", "alert_count")]
    return (roster.join(work, ["caregiver_id", "day"], "left")
            .select("caregiver_id", "caregiver_name", "organisation", "day", *counts))


CAREGIVER_DAILY_WORKLOAD_SQL = f"""
WITH p AS (SELECT DISTINCT caregiver_id, user_id FROM user_caregiver_mapping
           WHERE caregiver_id IS NOT NULL AND user_id IS NOT NULL),
u AS (SELECT caregiver_id, CAST(timezone('UTC', send_time) AS DATE) AS day, COUNT(*) AS n FROM notification
      WHERE read_status = 'unread' AND caregiver_id IS NOT NULL AND send_time IS NOT NULL GROUP BY ALL),
a AS (SELECT p.caregiver_id, CAST(timezone('UTC', d."timestamp") AS DATE) AS day, COUNT(*) AS n
      FROM {_DOCS_SENSOR} d JOIN p ON d.patient_id = 'PAT_' || substr(p.user_id, 2)
      WHERE d.data_type = 'blood_oxygen' AND d.reading_value < 92 AND regexp_full_match(p.user_id, 'U[0-9]+')
      GROUP BY ALL),
c AS (SELECT caregiver_id FROM caregivers UNION SELECT caregiver_id FROM user_caregiver_mapping
      UNION SELECT caregiver_id FROM notification),
days AS (SELECT day FROM u UNION SELECT day FROM a)
SELECT c.caregiver_id, k.caregiver_name, k.organisation, days.day,
       (SELECT COUNT(*) FROM p WHERE p.caregiver_id = c.caregiver_id) AS patient_count,
       coalesce(u.n, 0) AS unread_count, coalesce(a.n, 0) AS alert_count
FROM c CROSS JOIN days LEFT JOIN caregivers k ON k.caregiver_id = c.caregiver_id
LEFT JOIN u ON u.caregiver_id = c.caregiver_id AND u.day = days.day
LEFT JOIN a ON a.caregiver_id = c.caregiver_id AND a.day = days.day
WHERE c.caregiver_id IS NOT NULL
"""


def _weighted_median(values: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Exact median of ``value`` per ``key``, each value counted ``weight`` times; columns key and ``median``.

    Counts per minute of waiting find the minute that holds the middle; only
    the values of that minute are then ordered, so a key with a large share of
    all rows never meets in one task.
    """
    minute = F.floor(F.col(value) / 60_000_000).alias("_minute")
    per_minute = values.groupBy(key, minute).agg(F.sum(weight).alias("_n"))
    by_key = Window.partitionBy(key)
    so_far = by_key.orderBy("_minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = per_minute.select(key, "_minute", "_n", F.sum("_n").over(so_far).alias("_end"),
                               F.sum("_n").over(by_key).alias("_total"))
    low, high = F.floor((F.col("_total") - 1) / 2), F.floor(F.col("_total") / 2)
    start = F.col("_end") - F.col("_n")
    middle = (ranked.where(((start <= low) & (low < F.col("_end"))) | ((start <= high) & (high < F.col("_end"))))
              .select(key, "_minute", start.alias("_start"), low.alias("_low"), high.alias("_high")))
    exact = values.groupBy(key, minute, value).agg(F.sum(weight).alias("_n")).join(middle, [key, "_minute"])
    inside = Window.partitionBy(key, "_minute").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exact = exact.withColumn("_end", F.col("_start") + F.sum("_n").over(inside))
    at = [F.min(F.when(F.col("_end") > F.col(rank), F.col(value))) for rank in ("_low", "_high")]
    return exact.groupBy(key).agg(((at[0] + at[1]) / 2).alias("median"))


def notification_response_time(readings: DataFrame, mappings: DataFrame, notifications: DataFrame,
                               reads: DataFrame, now: datetime | str | None = None, unique: bool = False,
                               threshold: float = LOW_SPO2_PERCENT) -> DataFrame:
    """Per caregiver: how long after a patient's low blood-oxygen alert they next opened any notification.

    Alerts from 2026 to ``now`` count; others come from wrong clocks.  Alerts
    and reads of a caregiver form one time line, and walking it backwards the
    latest read so far is the next one after an alert, so no alert is paired
    with all reads.
    """
    alerts = (_low_spo2_documents(readings, unique, threshold)
              .where(F.col("timestamp").between(F.lit(EARLIEST_VALID_TIME), F.lit(as_utc(now))))
              .groupBy("user_id", "timestamp").agg(F.count(F.lit(1)).alias("_alerts"))
              .join(_care_pairs(mappings), "user_id")
              .groupBy("caregiver_id", "timestamp").agg(F.sum("_alerts").alias("_alerts")))
    opened = (notifications.where(F.col("caregiver_id").isNotNull()).select("notification_id", "caregiver_id")
              .join(reads.where(F.col("read_time").isNotNull()), "notification_id")
              .select("caregiver_id", F.col("read_time").alias("timestamp")).distinct()
              .withColumn("_alerts", F.lit(0).cast("long")))
    line = opened.unionByName(alerts).withColumn("_back", F.timestamp_micros(-F.unix_micros("timestamp")))
    read = F.when(F.col("_alerts") == 0, F.struct("_back", "timestamp"))
    waits = (prefix_max(line, ["caregiver_id"], "_back", ["_back", "_alerts"], read, "_read", inclusive=True)
             .where(F.col("_alerts") > 0)
             .select("caregiver_id", "_alerts",
                     (F.unix_micros("_read.timestamp") - F.unix_micros("timestamp")).alias("_wait")))
    answered = F.when(F.col("_wait").isNotNull(), F.col("_alerts"))
    totals = (waits.groupBy("caregiver_id")
              .agg(F.sum("_alerts").alias("alert_count"), F.coalesce(F.sum(answered), F.lit(0)).alias("answered_count"),
                   (F.sum(answered * F.col("_wait").cast("double")) / F.sum(answered) / 1e6).alias("mean_response_s")))
    medians = _weighted_median(waits.where(F.col("_wait").isNotNull()), "caregiver_id", "_wait", "_alerts")
    return (totals.join(medians, "caregiver_id", "left")
            .select("caregiver_id", "alert_count", "answered_count", "mean_response_s",
                    (F.col("median") / 1e6).alias("median_response_s")))


NOTIFICATION_RESPONSE_TIME_SQL = f"""
WITH p AS (SELECT DISTINCT caregiver_id, user_id FROM user_caregiver_mapping WHERE caregiver_id IS NOT NULL),
a AS (SELECT p.caregiver_id, d."timestamp" AS t
      FROM {_DOCS_SENSOR} d JOIN p ON p.user_id = 'U' || substr(d.patient_id, 5)
      WHERE d.data_type = 'blood_oxygen' AND d.reading_value < 92 AND regexp_full_match(d.patient_id, 'PAT_[0-9]+')
        AND d."timestamp" BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND {_NOW_SQL}),
r AS (SELECT DISTINCT n.caregiver_id, x.read_time FROM notification n JOIN notification_read x USING (notification_id)
      WHERE x.read_time IS NOT NULL AND n.caregiver_id IS NOT NULL),
w AS (SELECT a.caregiver_id, (epoch_us(r.read_time) - epoch_us(a.t)) / 1000000.0 AS s
      FROM a ASOF LEFT JOIN r ON a.caregiver_id = r.caregiver_id AND a.t <= r.read_time)
SELECT caregiver_id, COUNT(*) AS alert_count, COUNT(s) AS answered_count, AVG(s) AS mean_response_s,
       quantile_cont(s, 0.5) AS median_response_s
FROM w GROUP BY caregiver_id
"""


def alert_delivery_audit(readings: DataFrame, mappings: DataFrame, notifications: DataFrame, reads: DataFrame,
                         unique: bool = False) -> DataFrame:
    """Which low blood-oxygen notification each of a patient's caregivers got after each episode, if any.

    A notification answers the patient's latest episode that had started when it
    was sent.  Episodes and notifications share one time line per patient, so
    nothing is paired by a range condition.
    """
    episodes = (spo2_desaturation_events(readings, unique)
                .select("start_id", "patient_id", "start_time", patient_to_user("patient_id").alias("user_id")))
    sent = notifications.where((F.lower("notification_type") == "low_spo2") & F.col("user_id").isNotNull()
                               & F.col("caregiver_id").isNotNull() & F.col("send_time").isNotNull())
    started = episodes.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("start_time").alias("_t"), F.lit(0).alias("_kind"), F.col("start_id").alias("_tie"),
        F.struct(F.col("start_time").alias("_t"), "start_id").alias("_episode"))
    line = started.unionByName(sent.select(
        "user_id", F.col("send_time").alias("_t"), F.lit(1).alias("_kind"), F.col("notification_id").alias("_tie"),
        "caregiver_id"), allowMissingColumns=True)
    line = prefix_max(line, ["user_id"], "_t", ["_t", "_kind", "_tie"], F.col("_episode"), "_latest", inclusive=True)
    first = (line.where((F.col("_kind") == 1) & F.col("_latest").isNotNull())
             .groupBy(F.col("_latest.start_id").alias("start_id"), "caregiver_id")
             .agg(F.min(F.struct(F.col("_t").alias("send_time"), F.col("_tie").alias("notification_id"))).alias("_first"))
             .select("start_id", "caregiver_id", "_first.*")
             .join(reads.select("notification_id", "read_time"), "notification_id", "left"))
    return (episodes.join(_care_pairs(mappings), "user_id", "left")
            .join(first, ["start_id", "caregiver_id"], "left")
            .select("start_id", "patient_id", "start_time", "caregiver_id", "notification_id", "send_time", "read_time"))


def doctor_spo2_alerts(readings: DataFrame, users: DataFrame, doctor_id: str = "Doc001", unique: bool = False,
                       threshold: float = LOW_SPO2_PERCENT) -> DataFrame:
    """Low blood-oxygen alert counts for one doctor's patients, with their names, most alerts first."""
    alerts = low_spo2_counts(readings, threshold, unique).withColumn("user_id", patient_to_user("patient_id"))
    patients = users.where(F.col("doctor_id") == F.lit(doctor_id)).select("user_id", "user_name")
    return (alerts.join(patients, "user_id")
            .select("patient_id", "user_id", "user_name", "alert_count", "latest_alert_time")
            .orderBy(F.desc("alert_count")))


DOCTOR_SPO2_ALERTS_SQL = f"""
SELECT a.patient_id, u.user_id, u.user_name, a.alert_count, a.latest_alert_time
FROM {_LOW_SPO2_SQL} a JOIN users u ON u.user_id = 'U' || substr(a.patient_id, 5)
WHERE regexp_full_match(a.patient_id, 'PAT_[0-9]+') AND u.doctor_id = 'Doc001'
ORDER BY a.alert_count DESC
"""


def cross_store_patient_profile(users: DataFrame, doctors: DataFrame, devices: DataFrame, readings: DataFrame,
                                unique: bool = False, threshold: float = LOW_SPO2_PERCENT) -> DataFrame:
    """One row per user: doctor's name, devices owned, latest heart-rate reading and low blood-oxygen count.

    The two telemetry facts come from one pass over the readings grouped by
    patient; every other input is reduced to one row per user before the joins.
    """
    is_hr = (F.col("data_type") == F.lit(HEART_RATE)) & F.col("reading_value").isNotNull()
    is_low = (F.col("data_type") == F.lit(BLOOD_OXYGEN)) & (F.col("reading_value") < F.lit(threshold))
    docs = readings.where(F.col("patient_id").isNotNull() & (is_hr | is_low))
    docs = one_per_id(docs.select("_id", "timestamp", "patient_id", "data_type", "reading_value"), unique)
    telemetry = (docs.groupBy("patient_id")
                 .agg(F.max_by(F.when(is_hr, F.struct("reading_value", "timestamp")),
                               F.when(is_hr, order_key("timestamp", "_id"))).alias("_hr"),
                      F.count(F.when(is_low, 1)).alias("_low")))
    device_counts = (devices.where(F.col("user_id").isNotNull())
                     .groupBy("user_id").agg(F.count(F.lit(1)).alias("_devices")))
    people = users.select("user_id", "user_name", "doctor_id").withColumn("patient_id", user_to_patient("user_id"))
    return (people
            .join(doctors.select("doctor_id", "doctor_name"), "doctor_id", "left")
            .join(device_counts, "user_id", "left")
            .join(telemetry, "patient_id", "left")
            .select("user_id", "user_name", "doctor_name",
                    F.coalesce("_devices", F.lit(0)).alias("device_count"),
                    F.col("_hr.reading_value").alias("latest_heart_rate"),
                    F.col("_hr.timestamp").alias("latest_heart_rate_time"),
                    F.coalesce("_low", F.lit(0)).alias("spo2_alert_count")))


CROSS_STORE_PATIENT_PROFILE_SQL = f"""
WITH p AS (SELECT *, CASE WHEN regexp_full_match(user_id, 'U[0-9]+') THEN 'PAT_' || substr(user_id, 2) END
                     AS patient_id FROM users),
hr AS (SELECT patient_id, arg_max(reading_value, ("timestamp", _id)) AS v, MAX("timestamp") AS t
       FROM {_DOCS_SENSOR} d WHERE data_type = 'heart_rate' AND reading_value IS NOT NULL GROUP BY 1),
lo AS (SELECT patient_id, COUNT(*) AS n FROM {_DOCS_SENSOR} d
       WHERE data_type = 'blood_oxygen' AND reading_value < 92 GROUP BY 1),
dv AS (SELECT user_id, COUNT(*) AS n FROM health_monitor_device WHERE user_id IS NOT NULL GROUP BY 1)
SELECT p.user_id, p.user_name, doc.doctor_name, coalesce(dv.n, 0) AS device_count,
       hr.v AS latest_heart_rate, hr.t AS latest_heart_rate_time, coalesce(lo.n, 0) AS spo2_alert_count
FROM p LEFT JOIN doctor doc ON p.doctor_id = doc.doctor_id
LEFT JOIN dv ON dv.user_id = p.user_id
LEFT JOIN hr ON hr.patient_id = p.patient_id
LEFT JOIN lo ON lo.patient_id = p.patient_id
"""


def patient_user_link(users: DataFrame, readings: DataFrame, unique: bool = False) -> DataFrame:
    """Each user with the telemetry patient ID built from its number and that patient's document count."""
    counts = (one_per_id(readings.where(F.col("patient_id").isNotNull()).select("_id", "patient_id"), unique)
              .groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n")))
    linked = users.select("user_id").withColumn("patient_id", format_id("PAT_", id_number("user_id", "U")))
    return (linked.join(counts, "patient_id", "left")
            .select("user_id", "patient_id", F.coalesce("_n", F.lit(0)).alias("reading_count")))


PATIENT_USER_LINK_SQL = """
WITH l AS (SELECT user_id,
                  CASE WHEN regexp_full_match(user_id, 'U[0-9]+')
                       THEN printf('PAT_%03d', CAST(substr(user_id, 2) AS BIGINT)) END AS patient_id
           FROM users),
c AS (SELECT patient_id, COUNT(DISTINCT _id) AS n FROM sensor_readings_ts GROUP BY 1)
SELECT l.user_id, l.patient_id, coalesce(c.n, 0) AS reading_count
FROM l LEFT JOIN c ON l.patient_id = c.patient_id
"""


def stale_devices(devices: DataFrame, status: DataFrame, now: datetime | str | None = None,
                  window: timedelta = HOURS_24) -> DataFrame:
    """Devices with no status document in the window, with when they were last seen (null if never).

    One aggregate (latest document per device) answers both questions: a
    device is stale exactly when its latest document is older than the bound.
    """
    last = (status.where(F.col("device_id").isNotNull())
            .groupBy("device_id").agg(F.max("timestamp").alias("last_seen")))
    recent = since("last_seen", window, now)
    return (devices.select("device_id", "user_id").join(last, "device_id", "left")
            .where(F.col("last_seen").isNull() | ~recent)
            .select("device_id", "user_id", "last_seen"))


STALE_DEVICES_SQL = f"""
SELECT d.device_id, d.user_id, (SELECT MAX("timestamp") FROM device_status_ts s WHERE s.device_id = d.device_id)
       AS last_seen
FROM health_monitor_device d
WHERE NOT EXISTS (SELECT 1 FROM device_status_ts s WHERE s.device_id = d.device_id
                  AND s."timestamp" >= {_NOW_SQL} - INTERVAL 24 HOUR)
"""


def care_hierarchy_totals(users: DataFrame, doctors: DataFrame) -> DataFrame:
    """Treemap data: patient counts per hospital, per hospital and specialty, and per doctor; no grand total.

    Patients are counted per doctor first, so the join with the doctor table
    and the rollup see one row per doctor.
    """
    per_doctor = (users.where(F.col("doctor_id").isNotNull())
                  .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_n")))
    placed = (doctors.where(F.col("hospital_affiliation").isNotNull() & F.col("doctor_specialty").isNotNull())
              .select("doctor_id", "doctor_specialty", "hospital_affiliation")
              .join(per_doctor, "doctor_id"))
    rolled = (placed.rollup("hospital_affiliation", "doctor_specialty", "doctor_id")
              .agg(F.sum("_n").alias("patient_count"),
                   F.grouping_id("hospital_affiliation", "doctor_specialty", "doctor_id").alias("_gid")))
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).otherwise(1)
    return (rolled.where(F.col("_gid") != 7)
            .select(level.cast("int").alias("level"), "hospital_affiliation", "doctor_specialty", "doctor_id",
                    F.col("patient_count").cast("long").alias("patient_count")))


CARE_HIERARCHY_TOTALS_SQL = """
WITH j AS (SELECT d.hospital_affiliation AS h, d.doctor_specialty AS s, d.doctor_id AS i
           FROM users u JOIN doctor d ON u.doctor_id = d.doctor_id
           WHERE d.hospital_affiliation IS NOT NULL AND d.doctor_specialty IS NOT NULL)
SELECT 1 AS level, h, NULL, NULL, COUNT(*) FROM j GROUP BY h
UNION ALL SELECT 2, h, s, NULL, COUNT(*) FROM j GROUP BY h, s
UNION ALL SELECT 3, h, s, i, COUNT(*) FROM j GROUP BY h, s, i
"""
