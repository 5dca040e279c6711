"""Predictive views: hypertension risk, battery depletion, offline prediction, vital-sign profiles, heart-rate forecast.

Features are built with DataFrame aggregates (one row per patient, device or
device-day, partially aggregated map-side); models come from Spark MLlib, so
training and scoring are distributed and nothing passes through the driver
but model coefficients.  Values outside plausible ranges (sensor codes such
as 0 or 255, Fahrenheit temperatures, battery -1) are left out of the
features rather than trusted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulselake.functions import (as_utc, one_per_id, order_key, since, time_window, user_to_patient, utc_date,
                                 utc_floor, utc_hour_of_day)
from pulselake.operators.episodes import cycle_hours, device_battery_cycles
from pulselake.operators.quality import EARLIEST_VALID_TIME
from pulselake.operators.telemetry import BLOOD_OXYGEN, HEART_RATE
from pulselake.session import checkpoint_dir

SEED = 7


def _in_range(c: str, low, high):
    return F.when(F.col(c).between(low, high), F.col(c))


def _frozen(features: DataFrame) -> DataFrame:
    """Checkpoint a feature table before fitting.

    Model fitting passes over its input many times; without this every pass
    would recompute the deduplication, aggregates and joins behind the
    features.  A reliable checkpoint also survives lost executors.
    """
    checkpoint_dir(features.sparkSession)
    return features.checkpoint()


def _logistic_pipeline(features: list[str]) -> Pipeline:
    imputed = [f"{c}_imp" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_prob",
                           rawPredictionCol="_raw_pred", predictionCol="_pred", regParam=0.01, maxIter=50),
    ])


def hypertension_labels(users: DataFrame) -> DataFrame:
    """1 when the medical history mentions hypertension (any case), 0 when it is non-empty without it, else null."""
    history = F.col("medical_history")
    label = (F.when(F.lower(history).contains("hypertension"), 1)
             .when(history.isNotNull() & (F.length(history) > 0), 0))
    return users.select("user_id", label.cast("int").alias("label"))


HYPERTENSION_FEATURES = ["mean_systolic", "mean_diastolic", "share_systolic_140", "share_diastolic_90",
                         "mean_heart_rate", "max_systolic"]


def hypertension_features(records: DataFrame) -> DataFrame:
    """Per patient (the record's own user_id): blood-pressure and heart-rate summaries over plausible values."""
    sys_bp = _in_range("systolic_bp", 60, 260)
    dia_bp = _in_range("diastolic_bp", 30, 160)
    return (records.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.avg(sys_bp).alias("mean_systolic"), F.avg(dia_bp).alias("mean_diastolic"),
                 F.avg(F.when(sys_bp.isNotNull(), (sys_bp >= 140).cast("double"))).alias("share_systolic_140"),
                 F.avg(F.when(dia_bp.isNotNull(), (dia_bp >= 90).cast("double"))).alias("share_diastolic_90"),
                 F.avg(_in_range("heart_rate", 20, 250)).alias("mean_heart_rate"),
                 F.max(sys_bp).cast("double").alias("max_systolic")))


def hypertension_risk_model(users: DataFrame, records: DataFrame) -> DataFrame:
    """Risk score in [0, 1] for every user with records, from a logistic model trained on labelled users.

    Labels come from the medical history only; features only from the
    user's own health records.
    """
    data = _frozen(hypertension_features(records).join(hypertension_labels(users), "user_id"))
    labelled = data.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    model = _logistic_pipeline(HYPERTENSION_FEATURES).fit(labelled)
    scored = model.transform(data.withColumn("label", F.col("label").cast("double")))
    return scored.select("user_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("_prob")[1].alias("risk_score"))


def battery_depletion_forecast(status: DataFrame, devices: DataFrame, now: datetime | str | None = None,
                               unique: bool = False) -> DataFrame:
    """Per device: last plausible battery level and time, discharge rate, and when the battery will run out.

    The rate is the total drop over the total length of the device's discharge
    cycles up to ``now``, so recharges, long silences and wrong clocks do not
    dilute it.  A device without a cycle takes the rate of its device type, and
    without one of those the fleet's.
    """
    end = as_utc(now)
    docs = status.where(F.col("device_id").isNotNull() & F.col("battery_level").between(0, 100)
                        & F.col("timestamp").between(F.lit(EARLIEST_VALID_TIME), F.lit(end)))
    docs = one_per_id(docs.select("_id", "timestamp", "device_id", "battery_level"), unique)
    last = (docs.groupBy("device_id")
            .agg(F.max_by(F.struct("battery_level", "timestamp"), order_key("timestamp", "_id")).alias("_last")))
    drained = (device_battery_cycles(docs, end, unique=True).groupBy("device_id")
               .agg(F.sum("depth").alias("_depth"), F.sum(cycle_hours()).alias("_hours")))
    owners = devices.select("device_id", "user_id", F.lower(F.trim("device_type")).alias("_type"))
    known = _frozen(last.join(drained, "device_id", "left").join(owners, "device_id", "left"))
    rate = F.sum("_depth") / F.sum("_hours")
    by_type = known.where(F.col("_type").isNotNull()).groupBy("_type").agg(rate.alias("_type_rate"))
    fleet_rate = known.agg(rate).scalar()
    rated = (known.join(by_type, "_type", "left")
             .withColumn("drain_pct_per_hour", F.coalesce(F.col("_depth") / F.col("_hours"), "_type_rate", fleet_rate))
             .withColumn("hours_remaining", F.col("_last.battery_level") / F.col("drain_pct_per_hour")))
    depletion = F.timestamp_micros(F.unix_micros("_last.timestamp") + (F.col("hours_remaining") * 3.6e9).cast("long"))
    return rated.select("device_id", "user_id", F.col("_last.battery_level").alias("last_battery_level"),
                        F.col("_last.timestamp").alias("last_report_time"), "drain_pct_per_hour", "hours_remaining",
                        depletion.alias("depletion_time"))


OFFLINE_FEATURES = ["offline_share", "online_share", "mean_battery", "min_battery", "last_offline",
                    "report_count", "offline_days", "reporting_days", "days_silent"]


def device_day_features(status: DataFrame, unique: bool = False) -> DataFrame:
    """Per device and UTC day: status shares, battery summary and whether the day ended offline."""
    docs = one_per_id(status.where(F.col("device_id").isNotNull())
                      .select("_id", "timestamp", "device_id", "battery_level", "network_status"), unique)
    status_col = F.col("network_status")
    battery = _in_range("battery_level", 0, 100)
    return (docs.groupBy("device_id", utc_date("timestamp").alias("day"))
            .agg(F.avg(F.when(status_col.isNotNull(), (status_col == "offline").cast("double"))).alias("offline_share"),
                 F.avg(F.when(status_col.isNotNull(), (status_col == "online").cast("double"))).alias("online_share"),
                 F.avg(battery).alias("mean_battery"), F.min(battery).cast("double").alias("min_battery"),
                 (F.max_by(status_col, F.when(status_col.isNotNull(), order_key("timestamp", "_id")))
                  == "offline").cast("double").alias("last_offline"),
                 F.count(F.lit(1)).cast("double").alias("report_count"),
                 F.coalesce(F.max((status_col == "offline").cast("int")), F.lit(0)).alias("any_offline")))


def device_offline_prediction(status: DataFrame, devices: DataFrame, now: datetime | str | None = None,
                              unique: bool = False) -> DataFrame:
    """Probability that each device that ever reported sends an offline report on the day after ``now``.

    ``now`` closes the last known day (midnight closes the day before), and
    every row predicts the day after it.  A device is judged on any day by its
    latest reporting day, the days since then, and how often it reported and
    was offline in the 30 days up to that one.  The logistic model learns from
    all earlier days, silent ones included.  Times before 2026 or after
    ``now`` come from wrong clocks and are left out.
    """
    end = as_utc(now)
    last_day = (end - timedelta(microseconds=1)).date()
    per_day = device_day_features(time_window(status, "timestamp", start=EARLIEST_VALID_TIME, end=end), unique)
    order = Window.partitionBy("device_id").orderBy(F.unix_date("day"))
    month = order.rangeBetween(-29, 0)
    days = _frozen(per_day.select(
        "*", F.sum("any_offline").over(month).cast("double").alias("offline_days"),
        F.count(F.lit(1)).over(month).cast("double").alias("reporting_days"),
        F.lead("day").over(order).alias("_next_day"), F.lead("any_offline").over(order).alias("_next_offline")))
    # Each reporting day stands for itself and the silent days up to the next one.
    until = F.coalesce(F.date_sub("_next_day", 1), F.lit(last_day))
    judged = (days.withColumn("_judged", F.explode(F.sequence("day", until)))
              .withColumn("days_silent", F.datediff("_judged", "day").cast("double"))
              .withColumn("label", F.when(F.date_add("_judged", 1) == F.col("_next_day"), F.col("_next_offline"))
                          .otherwise(0).cast("double")))
    model = _logistic_pipeline(OFFLINE_FEATURES).fit(_frozen(judged.where(F.col("_judged") < F.lit(last_day))))
    scored = model.transform(judged.where(F.col("_judged") == F.lit(last_day)))
    return (scored.join(devices.select("device_id", "user_id"), "device_id", "left")
            .select("device_id", "user_id", F.col("day").alias("last_report_date"),
                    F.date_add("_judged", 1).alias("prediction_date"),
                    vector_to_array("_prob")[1].alias("offline_probability"),
                    (F.col("_pred") == 1.0).alias("predicted_offline")))


PROFILE_FEATURES = ["mean_heart_rate", "sd_heart_rate", "mean_spo2", "min_spo2", "mean_systolic",
                    "mean_diastolic"]


def vitals_clustering(readings: DataFrame, records: DataFrame, users: DataFrame | None = None, k: int = 4,
                      unique: bool = False) -> DataFrame:
    """Group patients into ``k`` profiles by heart-rate, blood-oxygen and blood-pressure patterns (k-means).

    Sensor features come per telemetry patient, pressure features from the
    health records of the matching user; features are standardised and
    missing ones imputed with the median before clustering.
    """
    docs = one_per_id(readings.where(F.col("patient_id").isNotNull()
                                     & F.col("data_type").isin(HEART_RATE, BLOOD_OXYGEN))
                      .select("_id", "patient_id", "data_type", "reading_value"), unique)
    hr = F.when((F.col("data_type") == HEART_RATE) & F.col("reading_value").between(20, 250), F.col("reading_value"))
    spo2 = F.when((F.col("data_type") == BLOOD_OXYGEN) & F.col("reading_value").between(50, 100),
                  F.col("reading_value"))
    sensor = (docs.groupBy("patient_id")
              .agg(F.avg(hr).alias("mean_heart_rate"), F.stddev_pop(hr).alias("sd_heart_rate"),
                   F.avg(spo2).alias("mean_spo2"), F.min(spo2).alias("min_spo2")))
    pressure = (records.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.avg(_in_range("systolic_bp", 60, 260)).alias("mean_systolic"),
                     F.avg(_in_range("diastolic_bp", 30, 160)).alias("mean_diastolic"))
                .withColumn("patient_id", user_to_patient("user_id")))
    data = sensor.join(pressure, "patient_id", "full_outer")
    data = data.withColumn("patient_id", F.coalesce("patient_id", user_to_patient("user_id")))
    data = _frozen(data.where(F.col("patient_id").isNotNull()))
    imputed = [f"{c}_imp" for c in PROFILE_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=PROFILE_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="profile", k=k, seed=SEED),
    ])
    fitted = pipeline.fit(data)
    return (fitted.transform(data)
            .select("patient_id", "user_id", F.col("profile").cast("int").alias("profile"), *PROFILE_FEATURES))


def heart_rate_forecast(readings: DataFrame, now: datetime | str | None = None,
                        unique: bool = False) -> DataFrame:
    """Forecast each patient's hourly mean heart rate for the 24 hours from ``now``.

    Seasonal profile: for each hour of day, the mean of the patient's hourly
    means over all history before ``now``, shifted by the patient's recent level
    (last day's mean minus the overall mean); hours without history use the
    patient's overall mean.  Every patient with a plausible reading before
    ``now`` gets 24 rows.
    """
    start = as_utc(now)
    past = readings.where(F.col("timestamp") < F.lit(start))
    docs = one_per_id(past.where(F.col("patient_id").isNotNull() & (F.col("data_type") == HEART_RATE)
                                   & F.col("reading_value").between(20, 250))
                      .select("_id", "timestamp", "patient_id", "reading_value"), unique)
    hourly = (docs.groupBy("patient_id", utc_floor("timestamp", "hour").alias("hour"))
              .agg(F.avg("reading_value").alias("hr")))
    recent = since("hour", timedelta(days=1), start)
    level = (hourly.groupBy("patient_id")
             .agg(F.avg("hr").alias("_mean"), F.avg(F.when(recent, F.col("hr"))).alias("_recent")))
    profile = (hourly.groupBy("patient_id", utc_hour_of_day("hour").alias("_h"))
               .agg(F.avg("hr").alias("_profile")))
    hours = level.select("patient_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_step"))
    target = F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)) + F.col("_step") * F.lit(3_600_000_000))
    shift = F.coalesce(F.col("_recent") - F.col("_mean"), F.lit(0.0))
    return (hours.withColumn("forecast_hour", target).withColumn("_h", utc_hour_of_day("forecast_hour"))
            .join(profile, ["patient_id", "_h"], "left").join(level, "patient_id")
            .select("patient_id", "forecast_hour",
                    (F.coalesce("_profile", "_mean") + shift).alias("predicted_heart_rate")))
