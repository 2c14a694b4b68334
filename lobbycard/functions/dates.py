"""Strict date parsing and date/time truncation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

# The calendar has no year 0. ``\z`` is used because ``$`` would accept a trailing newline.
_DATE_PATTERN = r"\A(?!0000)([0-9]{4})-([0-9]{2})-([0-9]{2})\z"

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input.

    A plain cast is too lenient: it also accepts ``1977``, ``1977-5-2`` and trailing text.
    """
    return regexp_extract(text, _DATE_PATTERN, 0).try_cast("date")


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-dd-MM`` date, returning null for invalid input."""
    return parse_date(regexp_replace(text, _DATE_PATTERN, "$1-$3-$2"))


def truncate_to_decade(year: Column) -> Column:
    """Round the year down to a multiple of ten."""
    return year - pmod(year, 10)


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
