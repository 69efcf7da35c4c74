"""Date and time dimension keys, and epoch time conversions.

Timestamps are ``TIMESTAMP_NTZ`` unless noted. No function depends on the session time zone,
so keys are identical on every machine, even during a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from swelter.functions.columns import ColumnOrName, as_column

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440
MICROS_PER_SECOND = 1_000_000

_TIME_KEY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:00\z"


def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date dimension key for a timestamp."""
    return as_column(timestamp).cast("date")


def time_key(timestamp: ColumnOrName) -> Column:
    """Return the time dimension key: the timestamp truncated to the minute, as ``HH:MM:00``."""
    hour, minute = (
        F.lpad(extract(timestamp).cast("string"), 2, "0")
        for extract in (F.hour, F.minute)
    )
    return F.concat(hour, F.lit(":"), minute, F.lit(":00"))


def month_label(date: ColumnOrName) -> Column:
    """Format a date as year and month, such as ``2024-2``."""
    return F.concat_ws("-", F.year(date), F.month(date))


def is_time_key(time_id: ColumnOrName = "time_id") -> Column:
    """Check whether a string is a valid time key in ``HH:MM:00`` format."""
    return F.rlike(time_id, F.lit(_TIME_KEY_PATTERN))


def keys_to_epoch_minutes(
    date_id: ColumnOrName = "date_id", time_id: ColumnOrName = "time_id"
) -> Column:
    """Convert date and time keys to epoch minutes. The time key must satisfy :func:`is_time_key`."""
    hour, minute = (F.substring(time_id, start, 2).try_cast("int") for start in (1, 4))
    return _to_epoch_minutes(date_id, hour, minute)


def timestamp_to_epoch_minutes(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch minutes, rounding down."""
    return _to_epoch_minutes(
        date_key(timestamp), F.hour(timestamp), F.minute(timestamp)
    )


def _to_epoch_minutes(date: ColumnOrName, hour: Column, minute: Column) -> Column:
    return (
        F.unix_date(date).cast("bigint") * MINUTES_PER_DAY
        + hour * MINUTES_PER_HOUR
        + minute
    )


def epoch_minutes_to_hour(epoch_minutes: ColumnOrName) -> Column:
    """Extract the hour of day (0 to 23) from epoch minutes."""
    return (F.pmod(epoch_minutes, F.lit(MINUTES_PER_DAY)) / MINUTES_PER_HOUR).cast(
        "int"
    )


def epoch_minutes_to_timestamp(epoch_minutes: ColumnOrName) -> Column:
    """Convert epoch minutes to the timestamp at the start of that minute."""
    return F.timestamp_add("MINUTE", epoch_minutes, _epoch())


def timestamp_to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds. Avoids ``timestamp_diff``, which uses the session time zone."""
    micros_in_minute = F.date_part(F.lit("SECOND"), timestamp) * MICROS_PER_SECOND
    return timestamp_to_epoch_minutes(timestamp) * (
        60 * MICROS_PER_SECOND
    ) + micros_in_minute.cast("bigint")


def epoch_micros_to_timestamp(epoch_micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_add("MICROSECOND", epoch_micros, _epoch())


def to_utc_ntz(timestamp_ltz: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return epoch_micros_to_timestamp(F.unix_micros(timestamp_ltz))


def utc_to_local(timestamp: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return (
        as_column(timestamp)
        if zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)
    )
