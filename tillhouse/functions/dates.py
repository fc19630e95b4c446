"""Date helpers. Warehouse timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def start_of_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def months_apart(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def is_valid_on(day: Column) -> Column:
    """Check whether 00:00 on `day` falls between a version's `start_date` (inclusive) and `end_date` (exclusive)."""
    day_start = start_of_day(day)
    return (F.col("start_date") <= day_start) & (
        F.col("end_date").isNull() | (F.col("end_date") > day_start)
    )


def ceil_to_date(timestamp_col: str) -> Column:
    """Round a timestamp up to the first date that starts at or after it."""
    day = day_of(timestamp_col)
    return F.when(start_of_day(day) == F.col(timestamp_col), day).otherwise(
        F.date_add(day, 1)
    )


def month_starts(start_date: date, month_count: int) -> list[date]:
    """Return the first days of `month_count` consecutive months, beginning with the month of `start_date`."""
    start_index = start_date.year * 12 + start_date.month - 1
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, start_index + month_count)
    ]
