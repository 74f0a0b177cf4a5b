"""Date and time arithmetic in an explicit time zone, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = _SECONDS_PER_DAY * MICROS_PER_SECOND
_LOCAL_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def to_local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in ``zone``. Midnight belongs to the new day."""
    epoch_days = F.floor(_local_epoch_seconds(timestamp, zone) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def truncate_to_hour(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Truncate a timestamp to the local hour. An hour repeated when DST ends has two start times."""
    seconds_into_hour = F.pmod(
        _local_epoch_seconds(timestamp, zone), F.lit(SECONDS_PER_HOUR)
    )
    return F.timestamp_seconds(F.unix_seconds(timestamp) - seconds_into_hour)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.unix_seconds(F.timestamp_micros(micros_between(start, end)))


def format_local_time(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Format a timestamp as local time with its UTC offset, like ``2025-10-26 03:00:00+03:00``."""
    local_seconds = _local_epoch_seconds(timestamp, zone)
    offset = local_seconds - F.unix_seconds(timestamp)
    local_time = F.timestamp_add(
        "SECOND", local_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.format_string(
        "%s%s%02d:%02d",
        local_time.cast("string"),
        F.when(offset < 0, "-").otherwise("+"),
        F.floor(F.abs(offset) / SECONDS_PER_HOUR),
        F.floor(F.abs(offset) / 60) % 60,
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null if it is invalid."""
    with_offset = F.when(
        text.rlike(_LOCAL_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_LOCAL_DATETIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"), text)
    return with_offset.try_cast("timestamp")


def _local_epoch_seconds(timestamp: Column | str, zone: str) -> Column:
    """Return the wall-clock time in ``zone`` as seconds since local 1970-01-01 00:00:00."""
    return F.unix_seconds(
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )
