"""Predictive jobs: held-out quality of the risk model, and consistency checks of the forecasts."""

from datetime import datetime, timedelta, timezone

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pulselake.operators import models
from pulselake.operators.models import heart_rate_forecast
from pulselake.plans import models as PM
from pulselake.sources import tables


def _auc(df, score="risk_score", label="label"):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(df.where(F.col(label).isNotNull()).withColumn(label, F.col(label).cast("double")))


def test_risk_score_auc_on_labelled_users(spark, sf001):
    scored = PM.hypertension_risk_model(spark, sf001)
    rows = scored.collect()
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)
    assert _auc(scored) >= 0.75


def test_risk_model_generalises_to_held_out_users(spark, sf001):
    t = tables(spark, sf001)
    users = t.users.withColumn("_fold", F.abs(F.xxhash64("user_id")) % 4)
    # Train on three folds by hiding the labels of the fourth, then score the fourth.
    hidden = users.withColumn("medical_history",
                              F.when(F.col("_fold") == 0, F.lit(None)).otherwise(F.col("medical_history")))
    scored = models.hypertension_risk_model(hidden.drop("_fold"), t.health_record)
    truth = models.hypertension_labels(users.where(F.col("_fold") == 0))
    held = scored.drop("label").join(truth, "user_id")
    assert held.where(F.col("label").isNotNull()).count() > 20
    assert _auc(held) >= 0.75


def test_depletion_time_follows_rate(spark, sf001):
    rows = PM.battery_depletion_forecast(spark, sf001).where(F.col("depletion_time").isNotNull()).collect()
    assert rows
    for r in rows[:200]:
        expected = r.last_report_time + timedelta(hours=r.last_battery_level / r.drain_pct_per_hour)
        assert abs((r.depletion_time - expected).total_seconds()) < 1


def test_depletion_ignores_recharges_silence_and_wrong_clocks(spark):
    t0 = datetime(2026, 5, 1, tzinfo=timezone.utc)
    # D1 loses 10 points in 5 hours twice, with a recharge between; D2 reported once and takes its type's rate.
    reports = [(datetime(2000, 1, 1, tzinfo=timezone.utc), "D1", 100), (t0, "D1", 90),
               (t0 + timedelta(hours=5), "D1", 80), (t0 + timedelta(hours=6), "D1", 100),
               (t0 + timedelta(hours=11), "D1", 90), (t0 + timedelta(days=9), "D1", 60), (t0, "D2", 40)]
    status = spark.createDataFrame([(str(i), *r, "online") for i, r in enumerate(reports)],
                                   "_id string, timestamp timestamp, device_id string, battery_level int, network_status string")
    devices = spark.createDataFrame([("D1", "U1", "Watch"), ("D2", "U2", "watch ")],
                                    "device_id string, user_id string, device_type string")
    rows = {r.device_id: r for r in models.battery_depletion_forecast(status, devices).collect()}
    assert (rows["D1"].drain_pct_per_hour, rows["D1"].hours_remaining) == (2.0, 30.0)
    assert (rows["D2"].drain_pct_per_hour, rows["D2"].hours_remaining) == (2.0, 20.0)


def test_offline_prediction_ranks_devices_for_the_day_after_now(spark, sf001):
    now = datetime(2026, 5, 20, tzinfo=timezone.utc)
    predicted = PM.device_offline_prediction(spark, sf001, now=now)
    out = predicted.collect()
    assert len(out) == len({r.device_id for r in out})
    assert all(0.0 <= r.offline_probability <= 1.0 for r in out)
    assert {r.prediction_date for r in out} == {now.date()}
    offline = (tables(spark, sf001).device_status_ts
               .where((F.col("network_status") == "offline") & (F.to_date("timestamp") == F.lit(now.date())))
               .select("device_id").distinct().withColumn("label", F.lit(1)))
    judged = predicted.join(offline, "device_id", "left").fillna(0, ["label"])
    assert _auc(judged, "offline_probability") > 0.6


def test_vitals_clustering_assigns_each_patient_once(spark, sf001):
    out = PM.vitals_clustering(spark, sf001).collect()
    assert len(out) == len({r.patient_id for r in out})
    assert {r.profile for r in out} <= {0, 1, 2, 3}
    assert len({r.profile for r in out}) > 1


def test_heart_rate_forecast_backtest_error(spark, sf001):
    # Back-test: forecast the last 24 hours before the default clock from the week before them.
    cut = datetime(2026, 5, 30, tzinfo=timezone.utc)
    fc = PM.heart_rate_forecast(spark, sf001, now=cut)
    rows = fc.collect()
    per_patient = {}
    for r in rows:
        per_patient.setdefault(r.patient_id, []).append(r.forecast_hour)
    assert all(len(v) == 24 for v in per_patient.values())
    readings = tables(spark, sf001).sensor_readings_ts
    actual = (readings.where((F.col("data_type") == "heart_rate") & F.col("reading_value").between(20, 250)
                             & (F.col("timestamp") >= F.lit(cut)) & (F.col("timestamp") < F.lit(cut + timedelta(days=1))))
              .dropDuplicates(["_id"])
              .groupBy("patient_id", F.date_trunc("hour", "timestamp").alias("forecast_hour"))
              .agg(F.avg("reading_value").alias("actual")))
    joined = fc.join(actual, ["patient_id", "forecast_hour"])
    err = joined.agg(F.avg(F.abs(F.col("predicted_heart_rate") - F.col("actual")))).first()[0]
    assert joined.count() > 0
    assert err < 25


def test_heart_rate_forecast_covers_patients_without_recent_readings(spark):
    old, now = datetime(2026, 3, 2, tzinfo=timezone.utc), datetime(2026, 5, 31, tzinfo=timezone.utc)
    rows = [("a", old, "PAT_1", "heart_rate", 70.0), ("b", now - timedelta(hours=1), "PAT_2", "heart_rate", 80.0)]
    readings = spark.createDataFrame(rows, "_id string, timestamp timestamp, patient_id string, data_type string, reading_value double")
    rows = heart_rate_forecast(readings, now=now).collect()
    assert len(rows) == 48 and {(r.patient_id, r.predicted_heart_rate) for r in rows} == {("PAT_1", 70.0), ("PAT_2", 80.0)}
