"""Numeric expressions that tolerate dirty data and are independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this tolerance are treated as floating-point error.
NOISE_DECIMALS = 9
NOISE = 10.0**-NOISE_DECIMALS


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def as_long(col_name: str) -> Column:
    """Cast a 32-bit column to long so that sums and differences cannot overflow."""
    return F.col(col_name).cast("long")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def clip_lower(value: Column, lower: float) -> Column:
    """Clip a value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).otherwise(value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value between ``lower`` and ``upper``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return 100 * F.try_divide(numerator, denominator)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is 0."""
    return percent(value - base, base)


def zero_if_noise(value: Column) -> Column:
    """Replace the floating-point error left by subtracting equal amounts with an exact 0."""
    return F.when(F.abs(value) < NOISE, 0.0).otherwise(value)


def round_float_noise(value: Column | str) -> Column:
    """Round off floating-point error so it cannot affect threshold checks or rounding ties."""
    return F.round(value, NOISE_DECIMALS)


def to_hundredths(col_name: str) -> Column:
    """Convert a two-decimal amount to whole hundredths, which sum exactly in any order."""
    return F.rint(F.col(col_name) * 100)


def exact_sum(col_name: str) -> Column:
    """Sum a two-decimal amount without accumulating rounding error."""
    return total(to_hundredths(col_name)) / 100


def exact_mean(col_name: str, condition: Column | None = None) -> Column:
    """Average a two-decimal amount, optionally over only the rows matching ``condition``."""
    amount = to_hundredths(col_name)
    return F.avg(amount if condition is None else F.when(condition, amount)) / 100


def varies(value: Column | str) -> Column:
    """Check whether a group's values differ. A constant's computed variance may not be exactly 0."""
    return F.min(value) < F.max(value)
