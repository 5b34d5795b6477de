"""Arithmetic on doubles that compensates for floating-point error to match exact results."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    greatest,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from fundwatch.functions.text import as_column
from fundwatch.schemas import MONEY_TOTAL
from fundwatch.vocabulary import NOT_AVAILABLE

# Absolute tolerance for comparing doubles against a threshold.
TOLERANCE = 1e-9
# Relative error that can accumulate over a few floating-point operations.
_FLOAT_EPSILON = 1e-14


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < math.inf, number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents stored as a double, so sums and differences are exact."""
    return rint(as_column(amount).cast("double") * 100)


def change_pct(new_amount: Column | str, old_amount: Column | str) -> Column:
    """Return the percentage change between two amounts, or null if the old amount is null or zero.

    Uses a single division of whole cents, so equal changes give identical doubles: 100 to 110 and
    110 to 121 are both exactly 10, and a series of such changes has a standard deviation of exactly 0.
    """
    return cents_change_pct(to_cents(new_amount), to_cents(old_amount))


def cents_change_pct(new_cents: Column, old_cents: Column) -> Column:
    """Compute `change_pct` for amounts already converted with `to_cents`."""
    return try_divide((new_cents - old_cents) * 100, old_cents)


def at_least(number: Column | str, threshold: float) -> Column:
    """Check whether the number is at or above the threshold, within floating-point tolerance."""
    return as_column(number) > threshold - TOLERANCE


def exceeds(number: Column | str, threshold: float) -> Column:
    """Check whether the number exceeds the threshold by at least the floating-point tolerance."""
    return as_column(number) >= threshold + TOLERANCE


def round_half_up(number: Column | str, decimals: int) -> Column:
    """Round a double half away from zero, normalizing negative zero.

    A tie such as 100 * 0.0056785 may evaluate to slightly less than its exact value, so the value is first
    shifted away from zero by the expected floating-point error.
    """
    scale = 10.0**decimals
    scaled = as_column(number) * scale
    correction = greatest(least(scaled * _FLOAT_EPSILON, lit(1e-3)), lit(-1e-3))
    return rint(scaled + correction) / scale + 0.0


def format_fixed(number: Column | str, decimals: int) -> Column:
    """Format the number with exactly `decimals` decimal places, or return `NOT_AVAILABLE` for null."""
    number = as_column(number)
    formatted = format_string(f"%.{decimals}f", round_half_up(number, decimals))
    return when(number.isNull(), NOT_AVAILABLE).otherwise(formatted)


def sum_counts(count: Column | str) -> Column:
    """Sum the counts in a group, returning 0 if there are none."""
    return coalesce(F.sum(count), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum the monetary amounts in a group exactly, returning 0 if there are none."""
    return sum_counts(amount).cast(MONEY_TOTAL)
