"""Column expressions shared by the jobs; all are built-in Spark functions."""

from rollcall.functions.calendar import (
    date_from_epoch_days, epoch_days, epoch_millis, month_start, sunday_week,
    timestamp_from_epoch_millis, utc_date, utc_hour_start, weekday_code)
from rollcall.functions.labels import semester_label

__all__ = [
    "date_from_epoch_days", "epoch_days", "epoch_millis", "month_start", "semester_label",
    "sunday_week", "timestamp_from_epoch_millis", "utc_date", "utc_hour_start", "weekday_code",
]
