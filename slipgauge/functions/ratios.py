"""Ratios of counts. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Return the ratio of two non-negative integers, rounded half up, or null if the denominator is zero.

    Rounding uses integer arithmetic. As a double, a ratio like 1001/2000 is just below the midpoint and rounds down.
    """
    scale = 10**places
    return F.expr(
        f"(({2 * scale}L * ({numerator}) + ({denominator})) div nullif(2L * ({denominator}), 0)) / {scale}D"
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage rounded to one decimal place, or null if the denominator is zero."""
    return rounded_ratio(f"100L * ({numerator})", denominator, places=1)


def fraction_or_zero(numerator: str, denominator: str) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is zero, as is conventional for classification metrics."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
