"""Time parsing and timezone-naive timestamp functions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkathlon.functions.columns import ColumnOrName, as_column
from sparkathlon.functions.numeric import band

MINUTES_PER_DAY = 1440

_CLOCK_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_PATTERN = (
    rf"(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {_CLOCK_PATTERN}:[0-5][0-9]"
)

# The days of the year on which spring, summer, autumn and winter begin.
SEASON_STARTS = (60, 152, 244, 335)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as ``timestamp_ntz``, or return null if it is invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def parse_time_of_day(text: ColumnOrName) -> Column:
    """Parse a strict ``HH:MM`` string (00:00 to 23:59) as minutes since midnight, or return null if it is invalid."""
    text = as_column(text)
    minutes = F.substring(text, 1, 2).try_cast("int") * 60 + F.substring(
        text, 4, 2
    ).try_cast("int")
    return F.when(text.rlike(rf"\A{_CLOCK_PATTERN}\z"), minutes)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "long"
    )


def seconds_since(
    timestamp: ColumnOrName, origin: str = "1970-01-01 00:00:00"
) -> Column:
    """Return the seconds from ``origin`` to ``timestamp``, rounded down."""
    return seconds_between(F.lit(origin).cast("timestamp_ntz"), timestamp)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate the timestamp to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(F.lit(0), F.hour(timestamp))


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def time_parts(timestamp: ColumnOrName) -> Column:
    """Return an array of year, month, day, day of year, hour, minute and second, or null for null input."""
    extractors = (
        F.year,
        F.month,
        F.dayofmonth,
        F.dayofyear,
        F.hour,
        F.minute,
        F.second,
    )
    return F.when(
        as_column(timestamp).isNotNull(),
        F.array(*(extract(timestamp) for extract in extractors)),
    )


def season_of_month(timestamp: ColumnOrName) -> Column:
    """Return the season index: 0 for December to February, 1 for March to May, and so on."""
    return F.floor(F.month(timestamp) % 12 / 3).cast("int")


def season_of_day(timestamp: ColumnOrName) -> Column:
    """Return the season name based on the day of the year."""
    return band(
        F.dayofyear(timestamp),
        SEASON_STARTS,
        ("winter", "spring", "summer", "autumn", "winter"),
    )


def hour_bucket(minutes: ColumnOrName) -> Column:
    """Return 'hour_N', rounding minutes up to the hour. Minutes wrap modulo one day, except that 1440 is 'hour_24'."""
    minutes = as_column(minutes)
    wrapped = F.when(minutes == MINUTES_PER_DAY, minutes).otherwise(
        F.pmod(minutes, MINUTES_PER_DAY)
    )
    return F.concat(F.lit("hour_"), F.ceil(wrapped / 60).cast("string"))
