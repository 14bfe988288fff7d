"""Normalise missing and invalid values to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
SMALL_WHOLE_NUMBER = r"^[0-9]{1,9}\z"


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Spark orders NaN above every number, so an unguarded NaN would pass ``price > 1``.
    """
    return when(F.abs(number) < float("inf"), number)


def plain_decimal(text: Column) -> Column:
    """Parse a decimal such as ``98`` or ``-0.471``; null for ``n/a``, ``0,471`` or ``1e3``."""
    return when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer; return null for any other string."""
    return when(text.rlike(SMALL_WHOLE_NUMBER), text.try_cast("int"))
