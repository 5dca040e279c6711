"""Run every saved query of a role and store each result, as the dashboard does per role.

The catalogue lists which saved queries each role sees.  A batch binds one
clock value for ``now`` and the ID parameters once, passes each query only
the parameters it takes, writes each result to a folder named after the
query (an empty result is written with its schema) and reports the stored
row count.  A query that fails is reported with a null count and the error is
logged; the other queries still run.
"""

from __future__ import annotations

import inspect
import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulselake.functions import as_utc
from pulselake.operators import clinical as clinical_ops
from pulselake.operators import telemetry as telemetry_ops
from pulselake.plans import clinical, telemetry
from pulselake.sources.sinks import new_run_folder

log = logging.getLogger(__name__)

# Saved queries shown to each role, in menu order.
CATALOGUE = {
    "patient": ["recent_vitals", "daily_heart_rate", "bound_device_status", "minutely_heart_rate",
                "latest_readings"],
    "caregiver": ["assigned_patients", "unread_notifications", "patient_device_changes", "minutely_heart_rate",
                  "daily_battery", "low_spo2_alerts", "network_status_distribution"],
    "doctor": ["doctor_patient_records", "patient_history", "hypertensive_patients", "minutely_heart_rate",
               "low_spo2_alerts", "latest_readings"],
    "technician": ["low_battery_devices", "device_status_changes", "daily_battery", "network_status_distribution"],
}

ROLES = list(CATALOGUE)


def _job(name: str):
    for plan, ops in ((clinical, clinical_ops), (telemetry, telemetry_ops)):
        if hasattr(plan, name):
            return getattr(plan, name), getattr(ops, name)
    raise KeyError(name)


def _bind(op, params: dict) -> dict:
    accepted = inspect.signature(op).parameters
    return {k: v for k, v in params.items() if k in accepted and v is not None}


def _run_one(spark: SparkSession, location: str, role: str, name: str, folder: str,
             params: dict) -> tuple[str, str, int | None]:
    job, op = _job(name)
    try:
        job(spark, location, **_bind(op, params)).write.mode("errorifexists").parquet(folder)
        return role, name, spark.read.parquet(folder).count()
    except Exception as err:  # a failing query is reported, the batch goes on
        log.warning("query %s of role %s failed: %s", name, role, err)
        return role, name, None


def run_role(spark: SparkSession, location: str, role: str, output: str, now: datetime | str | None = None,
             parallel: int = 4, **ids) -> list[tuple[str, str, int | None]]:
    """Run and store every query of ``role``; returns (role, query_name, stored row count or None).

    The queries are independent Spark jobs, submitted from ``parallel``
    threads so the scheduler can overlap them.
    """
    params = {"now": as_utc(now), **ids}
    names = CATALOGUE[role]
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_run_one, spark, location, role, name, f"{output.rstrip('/')}/{role}/{name}",
                               params) for name in names]
        return [f.result() for f in futures]


def role_query_batch(spark: SparkSession, location: str, role: str | None = None, output: str | None = None,
                     now: datetime | str | None = None, parallel: int = 4, **ids) -> DataFrame:
    """Run the saved queries of one role (or of every role) and return one row per stored result."""
    out = output or new_run_folder(spark, "role_query_batch")
    clock = as_utc(now)
    rows = []
    for r in ([role] if role else ROLES):
        rows.extend(run_role(spark, location, r, out, clock, parallel, **ids))
    return spark.createDataFrame(rows, "role string, query_name string, row_count bigint")


def _count_sql(role: str, name: str) -> str:
    sql = getattr(clinical_ops, f"{name.upper()}_SQL", None) or getattr(telemetry_ops, f"{name.upper()}_SQL")
    return f"SELECT '{role}' AS role, '{name}' AS query_name, (SELECT COUNT(*) FROM ({sql}) q) AS row_count"


ROLE_QUERY_BATCH_SQL = "\nUNION ALL\n".join(_count_sql(r, n) for r in ROLES for n in CATALOGUE[r])
