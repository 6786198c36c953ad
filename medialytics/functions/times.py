"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_run_timestamp(ts: datetime) -> str:
    """Format a timestamp as ``yyyyMMdd_HHmmss`` in UTC, as used in backup and snapshot names."""
    return ts.astimezone(UTC).strftime("%Y%m%d_%H%M%S")


def time_bucket_index(ts: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``ts``, counted from the Unix epoch; negative before 1970."""
    return F.call_function(
        "div", _floor_micros(ts, bucket_size), F.lit(to_micros(bucket_size))
    )


def floor_time(ts: Column | str, bucket_size: timedelta) -> Column:
    """Truncate ``ts`` to the start of its time bucket, such as its UTC minute or hour."""
    return F.timestamp_micros(_floor_micros(ts, bucket_size))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``ts``. Adding an interval instead would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def epoch_day(ts: Column | str) -> Column:
    """Return the UTC day of ``ts`` as days since the Unix epoch."""
    return time_bucket_index(ts, DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return F.date_from_unix_date(epoch_day(ts))


def local_date(ts: Column | str, zone: str) -> Column:
    """Return the calendar date of ``ts`` in the given time zone, for reports in the household's local time."""
    return utc_date(ts if zone == "UTC" else F.from_utc_timestamp(ts, zone))


def utc_hour(ts: Column | str) -> Column:
    """Return the hour of day in UTC, from 0 to 23."""
    return F.pmod(time_bucket_index(ts, HOUR), F.lit(24))


def parse_leading_timestamp(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` timestamp as UTC. Return null if it is missing or invalid."""
    ts_text = F.regexp_extract(
        F.left(text, F.lit(19)), r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", 0
    )
    return F.concat(ts_text, F.lit("Z")).try_cast("timestamp")


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", time_bucket_index(ts, SECOND), epoch).cast(
        "string"
    )


def _floor_micros(ts: Column | str, bucket_size: timedelta) -> Column:
    epoch_micros = F.unix_micros(ts)
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(bucket_size)))
