"""Column expressions and small DataFrame helpers used throughout the library."""

from pulselake.functions.documents import one_per_id
from pulselake.functions.expressions import (
    arrival_time,
    as_utc,
    field_present,
    format_id,
    id_number,
    order_key,
    patient_to_user,
    since,
    time_bucket,
    time_window,
    user_to_patient,
    utc_date,
    utc_floor,
    utc_hour_of_day,
)

__all__ = [
    "arrival_time", "as_utc", "field_present", "format_id", "id_number", "one_per_id", "order_key",
    "patient_to_user", "since", "time_bucket", "time_window", "user_to_patient", "utc_date",
    "utc_floor", "utc_hour_of_day",
]
