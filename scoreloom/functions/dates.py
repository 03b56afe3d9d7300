"""Features and partition keys derived from naive timestamps. No time zone conversion is applied."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.numeric import as_column, flag

SATURDAY = 5
BUSINESS_HOURS = (9, 17)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the timestamps in all tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(time: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(time and time.isoformat(sep=" ")).cast("timestamp_ntz")


def parse_time(text: Column | str, plus_seconds: Column | None = None) -> Column:
    """Parse a date or ISO timestamp and optionally add ``plus_seconds``; null if the input is invalid."""
    time = as_column(text).try_cast("timestamp_ntz")
    return (
        time if plus_seconds is None else time + F.make_dt_interval(secs=plus_seconds)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def is_weekend(time: Column | str) -> Column:
    """Return 1 on Saturday and Sunday, otherwise 0."""
    return flag(F.weekday(time) >= SATURDAY)


def is_business_hours(time: Column | str) -> Column:
    """Return 1 from 09:00 to 17:59 on any day of the week, otherwise 0."""
    return flag(F.hour(time).between(*BUSINESS_HOURS))


def calendar_columns(time: Column | str) -> dict[str, Column]:
    """Return a timestamp's calendar features keyed by name. ``day_of_week`` is 0 for Monday."""
    return {
        "hour": F.hour(time),
        "day_of_week": F.weekday(time),
        "is_weekend": is_weekend(time),
        "is_business_hours": is_business_hours(time),
    }


def date_key(time: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(time) * 10_000 + F.month(time) * 100 + F.day(time)


def date_partition_columns(time: Column | str) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` partition columns as zero-padded strings."""
    return {
        "year": F.lpad(F.year(time).cast("string"), 4, "0"),
        "month": F.lpad(F.month(time).cast("string"), 2, "0"),
        "day": F.lpad(F.day(time).cast("string"), 2, "0"),
    }


def partition_path(time: Column | str) -> Column:
    """The folder of a date, such as ``year=2025/month=03/day=07``."""
    year, month, day = date_partition_columns(time).values()
    return F.concat(F.lit("year="), year, F.lit("/month="), month, F.lit("/day="), day)
