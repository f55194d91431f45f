"""Timestamp and calendar expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    left,
    length,
    lit,
    month,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET_TIME = rf"\A{_DATE}T{_TIME}(\.\d{{1,6}})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
_LOCAL_TIME = rf"\A{_DATE} {_TIME}\z"

# Spreadsheet date serials count days from this date; the range covers the years 1 to 9999.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_RANGE = (-693_593, 2_958_465.99999)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset. Return null if it is malformed or has no offset."""
    is_utc = text.endswith("Z")
    local_time = left(text, length(text) - when(is_utc, 1).otherwise(6))
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset = (
        when(is_utc, 0).when(substring(text, -6, 1) == "-", -minutes).otherwise(minutes)
    )
    micros = (
        unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))
        - offset * MICROS_PER_MINUTE
    )
    return when(text.rlike(_OFFSET_TIME), timestamp_micros(micros))


def parse_local_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss`` as ``timestamp_ntz``. Return null for any other input."""
    return when(text.rlike(_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def from_date_serial(serial: Column) -> Column:
    """Convert a spreadsheet date serial to ``timestamp_ntz``, rounded to the nearest second."""
    seconds = F.round(serial * 86_400).cast("long")
    timestamp = timestamp_add(
        "SECOND", seconds, lit(_SERIAL_EPOCH).cast("timestamp_ntz")
    )
    return when(serial.between(*_SERIAL_RANGE), timestamp)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def periods_between(start: Column | str, end: Column | str, days: int) -> Column:
    """Count the complete periods of ``days`` * 24 hours between ``start`` and a later ``end``."""
    return call_function(
        "div", micros_between(start, end), lit(days * MICROS_PER_DAY)
    ).cast("int")


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC day."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_DAY)))


def calendar_features(date_col: Column) -> dict[str, Column]:
    """Return the day of week (Monday is 0), month and weekend flag for a date."""
    weekday = F.weekday(date_col)
    return {
        "day_of_week": weekday,
        "month": month(date_col),
        "is_weekend": (weekday >= 5).cast("int"),
    }
