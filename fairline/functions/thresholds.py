"""Threshold comparisons at a precision of nine decimal places.

The low-order bits of a distributed mean depend on summation order. Without a tolerance, comparing
a value that lies on a threshold would be nondeterministic across runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

DECIMALS = 9
_TOLERANCE = 0.5 * 10**-DECIMALS


def at_least(value: Column, threshold: Column | float) -> Column:
    return value >= threshold - _TOLERANCE


def at_most(value: Column, threshold: Column | float) -> Column:
    return value < threshold + _TOLERANCE


def above(value: Column, threshold: Column | float) -> Column:
    return ~at_most(value, threshold)


def below(value: Column, threshold: Column | float) -> Column:
    return ~at_least(value, threshold)


def rounded(value: Column, decimals: int = DECIMALS) -> Column:
    """Round a double, matching Spark's ``round`` bit for bit.

    Spark rounds via a decimal string, which is slow. Plain arithmetic gives the same result except
    for very large values and near ties, so only those fall back to ``round``. Adding 0 normalises
    -0 to 0.
    """
    scale = 10.0**decimals
    units = rint(value * scale)
    use_fast_path = (F.abs(units) < 2.0**40) & (F.abs(value * scale - units) < 0.499)
    return when(use_fast_path, units / scale + 0.0).otherwise(F.round(value, decimals))
