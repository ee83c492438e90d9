"""Exact arithmetic for thresholds and rankings, where floating-point error changes the result.

A discount of 0.55 must round to the 55 percent step, not 60, and a churn rate of exactly 2 must
satisfy a limit of 2.
"""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscope.model import AMOUNT

Number = int | float | str | Decimal

# Scaling by this factor makes amounts integers, which a double represents exactly up to a limit.
UNITS_PER_AMOUNT = 10_000
MAX_EXACT_UNITS = 1e15


def decimal_lit(value: Number) -> Column:
    """Create a decimal literal from a value's string form, so 0.7 is exactly seven tenths."""
    return F.lit(Decimal(str(value)))


def to_fraction(value: Number) -> Fraction:
    """Convert a value to an exact fraction via its string form."""
    return Fraction(str(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles for reporting, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def amount_ratio(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a correctly rounded double, or null if ``total`` is zero.

    Equal fractions produce the same double, so a ratio exactly at a threshold compares equal to
    it. A ratio near a threshold compares equal only if they agree to 16 digits, which requires
    amounts above a billion.
    """
    num, denom = (
        F.rint(amount.cast("double") * UNITS_PER_AMOUNT) for amount in (part, total)
    )
    is_exact = F.greatest(F.abs(num), F.abs(denom)) < MAX_EXACT_UNITS
    decimal_fallback = F.try_divide(part, total).cast("double")
    return F.when(is_exact, F.try_divide(num, denom)).otherwise(decimal_fallback)


def floor_steps(share: Column, steps: int | Fraction) -> Column:
    """Return ``floor(share * steps)`` for an ``amount_ratio``, avoiding off-by-one float errors."""
    nearest, threshold = _nearest_step(share, Fraction(steps))
    return nearest - (share < threshold).cast("int")


def ceil_steps(share: Column, steps: int | Fraction) -> Column:
    """Return ``ceil(share * steps)`` for an ``amount_ratio``, avoiding off-by-one float errors."""
    nearest, threshold = _nearest_step(share, Fraction(steps))
    return nearest + (share > threshold).cast("int")


def _nearest_step(share: Column, steps: Fraction) -> tuple[Column, Column]:
    """Return the integer nearest to ``share * steps`` and the share that yields it exactly."""
    if steps < 0:
        raise ValueError("a share cannot be negative")
    nearest = F.rint(share * float(steps))
    if steps == 0:
        return nearest, share
    return nearest, nearest * float(steps.denominator) / float(steps.numerator)


def sortable_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` to 23 decimal places, so equal fractions tie and others do not.

    Dividing a high-precision sum directly loses scale, so the remainder is divided separately.
    """
    integer_part = F.call_function("div", total, count).cast("decimal(14,0)")
    return integer_part + (total % count).cast(AMOUNT) / count


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals and round to the nearest integer using half-even rounding.

    The denominator must be positive.
    """
    rem = F.pmod(numerator, denominator)
    quotient = ((numerator - rem) / denominator).cast("decimal(32,0)")
    round_up = (2 * rem > denominator) | (
        (2 * rem == denominator) & (quotient % 2 != 0)
    )
    return quotient + round_up.cast("int")


def subtract_cost(value: Column, cost: Column) -> Column:
    """Return ``value - cost`` at scale 8. At maximum precision Spark would drop the last digit."""
    return value.cast("decimal(37,8)") - cost.cast("decimal(37,8)")
