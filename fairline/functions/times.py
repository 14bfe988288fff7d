"""Date and timestamp parsing and arithmetic, in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

ISO_DATE = r"^\d{4}-\d\d-\d\d\z"
ISO_TIMESTAMP = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no zone. Invalid input returns null.

    The format is validated first because a plain cast also accepts ``2023`` and ``19:05``.
    """
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(ISO_TIMESTAMP), text_with_zone.try_cast("timestamp_ltz"))


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Invalid input returns null."""
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column) -> Column:
    return year(utc_date(timestamp))


def utc_midnight(date: Column) -> Column:
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return ``later - earlier`` in fractional seconds. The result can be negative."""
    return (unix_micros(later) - unix_micros(earlier)) / MICROS_PER_SECOND


def minutes_between(earlier: Column, later: Column) -> Column:
    """Return ``later - earlier`` in fractional minutes. The result can be negative."""
    return (unix_micros(later) - unix_micros(earlier)) / (60 * MICROS_PER_SECOND)
