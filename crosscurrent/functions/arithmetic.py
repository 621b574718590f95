"""Arithmetic expressions for metric values.

Values are summed as decimals, so totals are independent of row order, and divided as
doubles. A null operand or a zero divisor returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(numerator: Column, divisor: Column) -> Column:
    """Divide two values with up to six decimal places.

    Both are first scaled by 1e6 to integers, which doubles represent exactly up to 15 digits.
    Equal ratios such as 0.1 / 0.3 and 1 / 3 therefore produce identical doubles and compare equal.
    """
    return (
        F.try_divide(
            F.rint(numerator.cast("double") * 1e6), F.rint(divisor.cast("double") * 1e6)
        )
        + 0.0
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the unrounded percentage change from ``previous`` to ``current``."""
    return 100 * quotient(current - previous, previous)


def rounded_quotient(
    numerator: Column, divisor: Column, factor: int, decimal_places: int
) -> Column:
    """Round ``factor * numerator / divisor`` to ``decimal_places``, with ties away from zero.

    Double precision cannot distinguish an exact tie from a value very close to one, so the exact
    decimal remainder determines the rounding direction in those cases.
    """
    multiplier = factor * 10**decimal_places
    scaled = quotient(numerator, divisor) * multiplier
    remainder = F.try_mod(
        F.try_multiply(F.abs(numerator), F.lit(multiplier)), F.abs(divisor)
    )
    adjustment = F.signum(scaled) * F.when(
        remainder * 2 < F.abs(divisor), -0.25
    ).otherwise(0.25)
    adjusted = F.when(
        F.abs(scaled - F.rint(scaled)) > 0.49, scaled + adjustment
    ).otherwise(scaled)
    return F.rint(adjusted) / 10**decimal_places + 0.0


def compare_ratios(left: tuple[Column, Column], right: tuple[Column, Column]) -> Column:
    """Return the exact sign of ``left - right``. Each ratio is a numerator and a positive divisor below 1e24.

    The cross products need 60 digits, so operands are split into high and low 15-digit parts. The running
    difference is clamped to avoid overflow once lower-order terms can no longer change its sign.
    """
    base, clamp_limit = F.lit(10**15), F.lit(10**17)

    def split_high_low(value: Column) -> tuple[Column, Column]:
        scaled = (value.cast("decimal(30,6)") * 10**6).cast("decimal(30,0)")
        low = scaled % base
        return ((scaled - low) / base).cast("decimal(15,0)"), low.cast("decimal(15,0)")

    (a1, a0), (b1, b0), (c1, c0), (d1, d0) = map(split_high_low, (*left, *right))
    difference = a1 * d1 - c1 * b1
    for term in (a1 * d0 + a0 * d1 - c1 * b0 - c0 * b1, a0 * d0 - c0 * b0):
        difference = (
            F.least(F.greatest(difference, -clamp_limit), clamp_limit).cast(
                "decimal(18,0)"
            )
            * base
            + term
        )
    return F.signum(difference)


def middle_pair_sum(values: Column) -> Column:
    """Return twice the median of an array without nulls, or null if it is empty. Exact for decimals."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return F.get(sorted_values, F.shiftright(size - 1, 1)) + F.get(
        sorted_values, F.shiftright(size, 1)
    )


def array_median(values: Column) -> Column:
    """Return the median of an array of non-null doubles."""
    return middle_pair_sum(values) / 2


def correlation(x: Column, y: Column) -> Column:
    """Aggregate: Pearson correlation, or null if either column is constant. Nulls must be in the same rows."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
