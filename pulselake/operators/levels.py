"""Level shifts: when a patient's normal heart rate changed for good.

A patient's days are cut into periods so that readings lie close to their period's
mean, at a price for each cut.  The cheapest way to cut is found by dynamic
programming over the days.  Readings are summed per patient and day first, so the
search sees one small row per day, however many readings a patient has.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from pulselake.functions import as_utc, utc_date
from pulselake.operators.quality import EARLIEST_VALID_TIME
from pulselake.operators.telemetry import heart_rate_documents

# Heart rates outside these bounds are sensor codes or faults.
PLAUSIBLE_RATE = (20, 250)
# A period has at least this many days with readings.
SHORTEST_PERIOD = 7
# The price of a cut, in variances of all the patient's readings.
CUT_PRICE = 8.0
# Patients searched side by side; bounds the memory of a batch.
_TOGETHER = 256


def plausible_heart_rates(readings: DataFrame, now: datetime | str | None = None, unique: bool = False) -> DataFrame:
    """Heart-rate documents up to ``now`` whose value and time can be right, one per ``_id``."""
    return heart_rate_documents(readings.where(
        F.col("reading_value").between(*PLAUSIBLE_RATE)
        & F.col("timestamp").between(F.lit(EARLIEST_VALID_TIME), F.lit(as_utc(now)))), unique)


def _cheapest_starts(counts: np.ndarray, totals: np.ndarray, squares: np.ndarray, days: np.ndarray, shortest: int, price: float) -> list[list[int]]:
    """For each row of days, the positions at which the periods of the cheapest way to cut start.

    Rows are padded with zeros to equal length; ``days`` has their own lengths.  Costs that
    differ by rounding only count as equal, and then fewer cuts win.
    """
    patients, longest = counts.shape
    n, s, q = (np.hstack([np.zeros((patients, 1)), np.cumsum(part, axis=1)]) for part in (counts, totals, squares))
    cut = price * np.maximum(q[:, -1] / n[:, -1] - (s[:, -1] / n[:, -1]) ** 2, 0)
    rounding = 1e-12 * q[:, -1:]
    cost, cuts = np.zeros((patients, longest + 1)), np.zeros((patients, longest + 1), dtype=int)
    last_start = np.zeros((patients, longest + 1), dtype=int)
    for end in range(shortest, longest + 1):
        starts = np.array([0, *range(shortest, end - shortest + 1)])
        inside = np.maximum(n[:, [end]] - n[:, starts], 1)
        spread = q[:, [end]] - q[:, starts] - (s[:, [end]] - s[:, starts]) ** 2 / inside
        total = cost[:, starts] + spread + np.where(starts > 0, cut[:, None], 0)
        made = np.where(total <= total.min(axis=1, keepdims=True) + rounding, cuts[:, starts] + (starts > 0), longest)
        best = made.argmin(axis=1)
        rows = np.arange(patients)
        cost[:, end], cuts[:, end], last_start[:, end] = total[rows, best], made[rows, best], starts[best]
    found = []
    for row, end in enumerate(days):
        starts = [int(last_start[row, end])]
        while starts[-1] > 0:
            starts.append(int(last_start[row, starts[-1]]))
        found.append(starts[::-1])
    return found


def _period_starts(shortest: int, price: float):
    @F.arrow_udf(ArrayType(IntegerType()))
    def period_starts(counts: pa.Array, totals: pa.Array, squares: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(counts), _TOGETHER):
            parts = [column.slice(at, _TOGETHER).to_pylist() for column in (counts, totals, squares)]
            days = np.array([len(row) for row in parts[0]])
            padded = [np.array([row + [0] * (days.max() - len(row)) for row in part], dtype=float) for part in parts]
            found += _cheapest_starts(*padded, days, shortest, price)
        return pa.array(found, pa.list_(pa.int32()))

    return period_starts


def heart_rate_level_shifts(readings: DataFrame, now: datetime | str | None = None, unique: bool = False,
                            shortest: int = SHORTEST_PERIOD, price: float = CUT_PRICE) -> DataFrame:
    """Periods in which a patient's heart rate kept one level, with the change from the period before.

    A patient with fewer than two periods' days has one period.
    """
    daily = (plausible_heart_rates(readings, now, unique).groupBy("patient_id", utc_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("reading_value").alias("total"),
                  F.sum(F.col("reading_value") * F.col("reading_value")).alias("squares")))
    patients = daily.groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("day", "n", "total", "squares"))).alias("days"))
    starts = patients.withColumn("starts", _period_starts(shortest, price)("days.n", "days.total", "days.squares"))

    def period(start, number):
        end = F.coalesce(F.get("starts", number + 1), F.size("days"))
        days = F.slice("days", start + 1, end - start)
        count = F.aggregate(days, F.lit(0).cast("bigint"), lambda total, day: total + day["n"])
        total = F.aggregate(days, F.lit(0.0), lambda total, day: total + day["total"])
        return F.struct(F.get("days.day", start).alias("start_day"), F.get("days.day", end - 1).alias("end_day"),
                        count.alias("reading_count"), (total / count).alias("mean_value"))

    periods = starts.select("patient_id", F.transform("starts", period).alias("periods"))
    return periods.select("patient_id", "periods", F.posexplode("periods").alias("number", "period")).select(
        "patient_id", "period.*",
        (F.col("period.mean_value") - F.get("periods.mean_value", F.col("number") - 1)).alias("level_change"))
