"""Compact UTC timestamps (``yyyyMMddHHmmss`` and its prefixes) and epoch arithmetic.

Days, hours and minutes remain strings, because each is a prefix of the next and of the request id.
Everything else uses epoch seconds, so results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    rlike,
    rpad,
    substring,
    timestamp_add,
    translate,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Timestamp prefix lengths at month, day, hour, minute and second granularity.
MONTH_LENGTH = 6
DAY_LENGTH = 8
HOUR_LENGTH = 10
MINUTE_LENGTH = 12
SECOND_LENGTH = 14

MINUTE_SECONDS = 60
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def day_of(timestamp: Column | str) -> Column:
    """Extract the ``yyyyMMdd`` prefix of a timestamp or request id."""
    return substring(timestamp, 1, DAY_LENGTH).alias("day")


def hour_of(timestamp: Column | str) -> Column:
    """Extract the ``yyyyMMddHH`` prefix of a timestamp or request id."""
    return substring(timestamp, 1, HOUR_LENGTH).alias("hour")


def minute_of(timestamp: Column | str) -> Column:
    """Extract the ``yyyyMMddHHmm`` prefix of a timestamp or request id."""
    return substring(timestamp, 1, MINUTE_LENGTH).alias("minute")


def hour_of_day(timestamp: Column | str) -> Column:
    """Extract the ``HH`` part of a timestamp or request id."""
    return substring(timestamp, DAY_LENGTH + 1, 2).alias("hour_of_day")


def epoch_seconds(text: Column | str) -> Column:
    """Parse the ``yyyyMMddHHmmss`` prefix of ``text`` to epoch seconds; null if invalid."""
    return _parse_utc(substring(text, 1, SECOND_LENGTH))


def epoch_millis(text: Column | str) -> Column:
    """Parse ``text`` to epoch millis; null unless it is exactly a valid ``yyyyMMddHHmmssSSS``."""
    millis = substring(text, SECOND_LENGTH + 1, 3).try_cast("int")
    return when(rlike(text, lit(r"^[0-9]{17}\z")), epoch_seconds(text) * 1000 + millis)


def period_start(period: Column | str) -> Column:
    """Return the start of a day, hour or minute in epoch seconds."""
    return _parse_utc(rpad(period, SECOND_LENGTH, "0"))


def format_timestamp(seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyyMMddHHmmss``."""
    timestamp = timestamp_add(
        "SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return translate(timestamp.cast("string"), "- :", "")


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step`` using integer arithmetic."""
    return value - pmod(value, lit(step))


def _parse_utc(timestamp: Column) -> Column:
    utc_timestamp = concat(timestamp, lit("Z"))
    return unix_seconds(try_to_timestamp(utc_timestamp, lit("yyyyMMddHHmmssX")))
