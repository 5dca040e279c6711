"""Chart data of the saved queries: every point the dashboard draws, ready to plot."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulselake.functions import as_utc
from pulselake.functions.expressions import MICROS_PER_DAY
from pulselake.operators.shaping import bar_series, category_share, line_series
from pulselake.plans import clinical, telemetry


def _instant(df: DataFrame, name: str) -> Column:
    """A time column as a timestamp; dates become midnight UTC in any session zone."""
    if isinstance(df.schema[name].dataType, T.DateType):
        return F.timestamp_micros(F.unix_date(name) * F.lit(MICROS_PER_DAY))
    return F.col(name).cast("timestamp")


def _points(query: str, chart: str, df: DataFrame, value: str, x: str | None = None, label: str | None = None,
            series: str | None = None, share: str | None = None) -> DataFrame:
    text = lambda name: F.col(name) if name else F.lit(None).cast("string")
    return df.select(
        F.lit(query).alias("query_name"), F.lit(chart).alias("chart_type"), text(series).alias("series"),
        (_instant(df, x) if x else F.lit(None).cast("timestamp")).alias("x_time"), text(label).alias("label"),
        F.col(value).cast("double").alias("value"), text(share).cast("double").alias("share"))


def _line(query: str, df: DataFrame, x: str, value: str, series: str | None = None) -> DataFrame:
    return _points(query, "line", line_series(df, x, value, series), value, x=x, series=series)


def _bars(query: str, df: DataFrame, label: str, value: str) -> DataFrame:
    return _points(query, "bar", bar_series(df, label, value), value, label=label)


def dashboard_chart_data(spark: SparkSession, location: str, now: datetime | str | None = None) -> DataFrame:
    """One row per point of each saved query's chart, all with the same ``now``.

    Lines have a time (and a series), bars and pie slices a label; slices also
    have their share of the whole.
    """
    now = as_utc(now)
    statuses = telemetry.network_status_distribution(spark, location)
    charts = [
        _line("daily_heart_rate", clinical.daily_heart_rate(spark, location, now=now), "record_date", "avg_heart_rate"),
        _line("minutely_heart_rate", telemetry.minutely_heart_rate(spark, location), "minute", "avg_hr"),
        _line("daily_battery", telemetry.daily_battery(spark, location), "day", "avg_battery", series="device_id"),
        _bars("hypertensive_patients", clinical.hypertensive_patients(spark, location, now=now), "user_name", "avg_systolic_bp"),
        _bars("low_battery_devices", clinical.low_battery_devices(spark, location), "device_id", "battery_level"),
        _bars("low_spo2_alerts", telemetry.low_spo2_alerts(spark, location), "patient_id", "alert_count"),
        _points("network_status_distribution", "pie", category_share(statuses, "network_status", "device_count"),
                "device_count", label="network_status", share="share"),
    ]
    return reduce(DataFrame.unionByName, charts)
