"""Column expressions shared by the analyses.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and folds to constants where it can (time
bounds become literals that reach the Parquet scan as pushed filters).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.session import DEFAULT_NOW

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_UNIT_MICROS = {"minute": MICROS_PER_MINUTE, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc(now: datetime | str | None) -> datetime:
    """Normalise a clock value to an aware UTC datetime (None means DEFAULT_NOW)."""
    if now is None:
        return DEFAULT_NOW
    if isinstance(now, str):
        now = datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def since(c: str | Column, duration: timedelta, now: datetime | str | None = None) -> Column:
    """``c >= now - duration``: inclusive lower bound, no upper bound.

    The bound is computed here and passed as a timestamp literal, so it is a
    constant Catalyst pushes into the Parquet reader's row-group filters.
    """
    return _col(c) >= F.lit(as_utc(now) - duration)


def utc_floor(c: str | Column, unit: str) -> Column:
    """Floor a timestamp to the UTC minute, hour or day, independent of the session zone."""
    step = _UNIT_MICROS[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / step) * step)


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / MICROS_PER_DAY).cast("int"))


def utc_hour_of_day(c: str | Column) -> Column:
    """Hour of day 0..23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(c)) / MICROS_PER_HOUR), 24).cast("int")


def time_bucket(c: str | Column, seconds: int) -> Column:
    """Integer index of the ``seconds``-wide UTC bucket holding a timestamp."""
    return F.floor(F.unix_micros(_col(c)) / (seconds * MICROS_PER_SECOND))


def format_id(prefix: str, number: str | Column) -> Column:
    """Prefix plus a number padded with zeros to at least three digits, never cut.

    ``format_id("PAT_", 1)`` is ``PAT_001``, ``format_id("PAT_", 8316)`` is
    ``PAT_8316``; a null number gives null instead of ``PAT_null``.
    """
    n = _col(number).cast("long")
    return F.when(n.isNotNull(), F.format_string(prefix.replace("%", "%%") + "%03d", n))


def id_number(c: str | Column, prefix: str) -> Column:
    """The integer after ``prefix`` in an ID such as ``U001``; null when it is not that shape."""
    c = _col(c)
    return F.when(c.rlike("^" + prefix + "[0-9]+$"),
                  F.substring(c, len(prefix) + 1, 1 << 20).try_cast("long"))


def patient_to_user(c: str | Column) -> Column:
    """Telemetry patient ``PAT_<digits>`` to clinical user ``U<same digits>``; other values give null."""
    c = _col(c)
    return F.when(c.rlike("^PAT_[0-9]+$"), F.concat(F.lit("U"), F.substring(c, 5, 1 << 20)))


def user_to_patient(c: str | Column) -> Column:
    """Clinical user ``U<digits>`` to telemetry patient ``PAT_<same digits>``; other values give null."""
    c = _col(c)
    return F.when(c.rlike("^U[0-9]+$"), F.concat(F.lit("PAT_"), F.substring(c, 2, 1 << 20)))


def arrival_time(id_col: str | Column = "_id") -> Column:
    """Second a document arrived: the first 8 hex digits of its ``_id``, big-endian Unix time."""
    seconds = F.conv(F.substring(_col(id_col), 1, 8), 16, 10).try_cast("long")
    return F.timestamp_seconds(seconds)


def order_key(*cols: str) -> Column:
    """A struct that orders rows by the given columns, used as a max_by/max key."""
    return F.struct(*[F.col(c) for c in cols])


def field_present(doc: str | Column, name: str) -> Column:
    """Whether a raw JSON document (text) has the top-level field ``name``, even with a null value.

    On typed tables an absent field and an explicit null both read as null;
    on raw documents the two differ, and a count of documents "having" a field
    counts the explicit nulls too.
    """
    return F.coalesce(F.array_contains(F.json_object_keys(_col(doc)), F.lit(name)), F.lit(False))


# Day columns that ingested tables derive from their time column (UTC date of
# ``timestamp``) and partition by.
DERIVED_DATE_COLUMNS = {"timestamp": ("reading_date", "status_date")}


def time_window(df, time_col: str, start=None, end=None):
    """Rows with ``start <= time_col < end`` (either bound optional, as aware datetimes).

    When ``df`` carries a day column derived from ``time_col`` (the partition
    column of ingested tables), the same bounds are applied to it too: Spark
    does not derive partition filters from a timestamp filter, and this one
    lets it skip whole days of files.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (_col(time_col) >= F.lit(as_utc(start)))
    if end is not None:
        cond = cond & (_col(time_col) < F.lit(as_utc(end)))
    for day_col in DERIVED_DATE_COLUMNS.get(time_col, ()):
        if day_col in df.columns:
            if start is not None:
                cond = cond & (F.col(day_col) >= F.lit(as_utc(start).date()))
            if end is not None:
                cond = cond & (F.col(day_col) <= F.lit(as_utc(end).date()))
    return df.where(cond)
