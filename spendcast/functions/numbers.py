"""Numeric expressions with explicit handling of null, NaN and floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnan, lit, nanvl, rint, when
from pyspark.sql.types import DataType, DoubleType, FloatType

# Far below any currency's smallest unit, and far above the rounding error from summing prices as doubles.
SUM_TOLERANCE = 1e-9


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = number.cast("double")
    return when(is_finite(number), number)


def nan_as_null(value: Column, data_type: DataType) -> Column:
    """Replace NaN with null so that aggregates skip it. Non-floating-point types are unchanged."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    return value


def zero_if_missing(number: Column) -> Column:
    """Cast to double, replacing null and NaN with 0."""
    return coalesce(nanvl(number.cast("double"), lit(0.0)), lit(0.0))


def clip_negative(number: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(number < 0, 0.0).otherwise(number)


def round_half_even(number: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(number * scale) / scale


def exceeds_threshold(total: Column, threshold: float) -> Column:
    """Check whether a sum exceeds ``threshold``, with a tolerance so that summation order does not matter."""
    return total > threshold + SUM_TOLERANCE


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact floor division of non-negative integers."""
    return call_function("div", dividend, lit(divisor))


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Return the exact ceiling division of non-negative integers."""
    return floor_div(dividend + divisor - 1, divisor)


def zero_if_constant(number: Column, dispersion: Column) -> Column:
    """Force an aggregated variance or standard deviation to exactly 0 when ``number`` is constant.

    Merging running means across tasks can leave a rounding error such as 1e-30, which would turn
    a ratio that should be undefined into a huge number.
    """
    return when(F.min(number) == F.max(number), dispersion * 0.0).otherwise(dispersion)
