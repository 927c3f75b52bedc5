"""Ratios, rounding and tolerance checks that handle zero denominators and are exact at boundaries."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = Column | str | int | float


def as_column(value: Value) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def to_wide_decimal(value: Value) -> Column:
    """Cast a count or amount to a decimal wide enough to multiply without losing precision."""
    return as_column(value).cast("decimal(38,6)")


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def coalesce_zero(value: Value) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def integer_divide(dividend: Value, divisor: Value) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def ratio(numerator: Value, denominator: Value) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(numerator: Value, denominator: Value, digits: int) -> Column:
    """Return the ratio of two counts or amounts, rounded half away from zero.

    Uses integer arithmetic so that exact ties always round away from zero, which rounding a
    double cannot guarantee. Returns null in the same cases as `ratio`.
    """
    num = to_wide_decimal(numerator)
    denom = to_wide_decimal(denominator)
    abs_denom = F.abs(denom)
    scaled_magnitude = F.when(
        abs_denom > 0,
        integer_divide(F.abs(num) * (2 * 10**digits) + abs_denom, abs_denom * 2),
    )
    return (
        scaled_magnitude
        * F.when((num < 0) == (denom < 0), 1).otherwise(-1)
        / float(10**digits)
    )


def rounded_pct(part: Value, total: Value, digits: int) -> Column:
    """Return `part` as a percentage of `total`, rounded as in `rounded_ratio`."""
    return rounded_ratio(to_wide_decimal(part) * 100, total, digits)


def as_fraction(value: float | Fraction) -> Fraction:
    """Convert to the nearest fraction with a bounded denominator, so that 0.1 becomes exactly 1/10."""
    return Fraction(value).limit_denominator(1_000_000)


def exceeds_tolerance(value: Value, baseline: Value, tolerance: float) -> Column:
    """Check whether `abs(value - baseline) > tolerance * abs(baseline)`, using exact arithmetic."""
    fraction = as_fraction(tolerance)
    return (
        F.abs(to_wide_decimal(value) - to_wide_decimal(baseline)) * fraction.denominator
        > F.abs(to_wide_decimal(baseline)) * fraction.numerator
    )


def ceil_share(count: Value, share: float | Fraction) -> Column:
    """Return `ceil(count * share)` for a non-negative count, using integer arithmetic."""
    fraction = as_fraction(share)
    return integer_divide(
        as_column(count).cast("bigint") * fraction.numerator
        + (fraction.denominator - 1),
        fraction.denominator,
    )
