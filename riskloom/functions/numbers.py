"""Null-safe numeric expressions that avoid producing NaN, infinity or runtime errors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def finite(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column, lower: float, upper: float | None = None) -> Column:
    """Clamp a value to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    lower_clamped = F.when(value < lower, lower)
    return (
        lower_clamped if upper is None else lower_clamped.when(value > upper, upper)
    ).otherwise(value)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def floor_double(value: Column) -> Column:
    """Return the floor as a double, so that values outside the range of a long remain distinct."""
    return F.when(
        F.abs(value) < 2.0**_MANTISSA_BITS, F.floor(value).cast("double")
    ).otherwise(value)


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1).

    Unlike ``rand``, the result is independent of partitioning, row order and task retries.
    """
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS
    )
    return hash_bits / 2.0**_MANTISSA_BITS
