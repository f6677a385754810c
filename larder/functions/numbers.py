"""Sums and ratios with explicit handling of nulls, division by zero and rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    greatest,
    least,
    lit,
    when,
)

from larder.functions import ColumnOrName, as_column
from larder.schema import BIGINT, DOUBLE, TOTAL


def total(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 if the group has no non-null values."""
    return coalesce(F.sum(col), lit(0))


def sum_money(col: ColumnOrName) -> Column:
    """Sum monetary amounts exactly, returning 0 if the group has no non-null values."""
    return total(col).cast(TOTAL)


def exact_mean(col: ColumnOrName) -> Column:
    """Compute the mean from the exact sum so that the result does not depend on row order."""
    return safe_divide(F.sum(col), count(col))


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return ``dividend / divisor`` as a double, or null if ``divisor`` is not positive."""
    divisor = as_column(divisor)
    return when(divisor > 0, as_column(dividend).cast(DOUBLE) / divisor.cast(DOUBLE))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def non_negative(col: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(col, lit(0))


def clamp(col: ColumnOrName, upper_bound: ColumnOrName) -> Column:
    """Clamp values to ``[0, upper_bound]``, treating null as 0."""
    return least(non_negative(col), upper_bound)


def to_wide_decimal(col: ColumnOrName) -> Column:
    """Cast a bigint to decimal to avoid overflow in sums and products."""
    return as_column(col).cast("decimal(19,0)")


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact integer quotient, discarding the remainder."""
    return call_function("div", dividend, divisor)


def rounded_ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide two integers, rounding half away from zero and returning null on overflow.

    Decimal division rounds its own result, and double rounding can go the wrong way near a tie.
    The quotient is instead truncated to ``scale + 1`` decimal places, so it is rounded only once.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    scale_factor = 10 ** (scale + 1)
    quantum = lit(Decimal(1) / scale_factor)
    result_type = f"decimal({precision},{scale})"

    bigint_ratio = (
        integer_divide(dividend.cast(BIGINT) * scale_factor, divisor) * quantum
    )
    widened = dividend.cast("decimal(26,0)")
    decimal_ratio = (
        widened - widened % (to_wide_decimal(divisor) * quantum)
    ) / to_wide_decimal(divisor)
    fits_bigint = dividend.between(-(2**62) // scale_factor, 2**62 // scale_factor)
    return when(fits_bigint, bigint_ratio.try_cast(result_type)).otherwise(
        decimal_ratio.try_cast(result_type)
    )
