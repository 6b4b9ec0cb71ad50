"""Date and time helpers. Time zones are explicit, so results never depend on the session or system time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
#: Timestamp format used in file and directory names.
TIMESTAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSSX"
_SECONDS_PER_DAY = 86_400


def start_of_day(day: date) -> datetime:
    """Return 00:00 UTC on ``day``."""
    return datetime.combine(day, time(), UTC)


def to_epoch_micros(dt: datetime) -> int:
    return (dt - EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime.

    Collect timestamps as ``unix_micros`` and convert them here, since collecting directly uses the system time zone.
    """
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. ``dt`` must be timezone-aware."""
    return timestamp_micros(lit(to_epoch_micros(dt)))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column) -> Column:
    return timestamp_seconds(unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def local_date(timestamp: Column | str, timezone: str) -> Column:
    return utc_date(from_utc_timestamp(timestamp, timezone))


def local_minute_of_day(timestamp: Column | str, timezone: str) -> Column:
    second_of_day = pmod(
        unix_seconds(from_utc_timestamp(timestamp, timezone)), _SECONDS_PER_DAY
    )
    return floor(second_of_day / 60).cast("int")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def truncated_time_diff(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return ``end`` minus ``start`` after truncating both to ``unit``, e.g. 10:00:59 to 10:01:00 is one minute."""
    unit_seconds = unit.total_seconds()
    return floor(unix_seconds(end) / unit_seconds) - floor(
        unix_seconds(start) / unit_seconds
    )


def next_daily_run(timestamp: Column | str, run_time: time) -> Column:
    """Return the first occurrence of the daily ``run_time`` (UTC) at or after ``timestamp``."""
    micros = unix_micros(timestamp)
    first_run = to_epoch_micros(datetime.combine(EPOCH, run_time, UTC))
    return timestamp_micros(
        micros + pmod(first_run - micros, _SECONDS_PER_DAY * 1_000_000)
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC string in ``TIMESTAMP_FORMAT``."""
    seconds = pmod(unix_seconds(timestamp), _SECONDS_PER_DAY)
    parts = [
        floor(seconds / 3600),
        floor(seconds / 60) % 60,
        seconds % 60,
        pmod(unix_micros(timestamp), 10**6),
    ]
    return format_string(
        "%sT%02d%02d%02d.%06dZ", date_format(utc_date(timestamp), "yyyyMMdd"), *parts
    )
