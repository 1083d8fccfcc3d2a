"""Conversions between epoch seconds, UTC timestamps and instants.

Tables store UTC as `timestamp_ntz`, while watermarks need `timestamp`. Casting between the two
would apply the session time zone, so these functions use offsets from the epoch instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, timestamp_seconds, unix_micros, when

MAX_EPOCH_SECONDS = 253_402_300_799


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def valid_epoch_seconds(seconds: Column) -> Column:
    """Null out epoch seconds outside the years 1970 to 9999, such as millisecond values."""
    return when(seconds.between(0, MAX_EPOCH_SECONDS), seconds)


def utc_from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`, or null if out of range."""
    return _epoch() + expr("INTERVAL 1 SECOND") * valid_epoch_seconds(seconds)


def seconds_from_utc(utc: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch seconds, rounding down."""
    return floor((utc - _epoch()).cast("decimal(18,6)")).cast("bigint")


def instant_from_utc(utc: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a `timestamp`."""
    return timestamp_seconds((utc - _epoch()).cast("decimal(18,6)"))


def utc_from_instant(instant: Column) -> Column:
    """Convert a `timestamp` to a UTC `timestamp_ntz`."""
    return _epoch() + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)
