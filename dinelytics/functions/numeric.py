"""Exact averages and rounding.

Averages are computed from exact decimal sums and counts, then rounded half
away from zero once.  Spark's ``avg`` of a ``decimal(3,1)`` returns
``decimal(7,5)``, so casting it again to two decimals rounds twice
(3.6249975 -> 3.62500 -> 3.63); dividing the exact sum by the count keeps
more than twenty decimals and gives the correct 3.62.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_mean(c: Column | str, precision: int, scale: int) -> Column:
    """Mean of a decimal column's non-NULL values as ``decimal(precision,
    scale)``, rounded half away from zero once from the exact quotient; NULL
    when every value is NULL."""
    c = _col(c)
    return F.round(F.try_divide(F.sum(c), F.count(c)), scale).cast(DecimalType(precision, scale))


def share_half_up(part: Column, whole: Column, precision: int, scale: int, factor: int = 1) -> Column:
    """``factor * part / whole`` for integral ``part`` and ``whole``, rounded
    half away from zero to ``scale`` decimals; NULL when ``whole`` is 0."""
    scaled = part.cast(DecimalType(18, 0)) * F.lit(factor).cast(DecimalType(5, 0))
    return F.round(F.try_divide(scaled, whole.cast(DecimalType(18, 0))), scale).cast(
        DecimalType(precision, scale)
    )


def flag_mean(c: Column | str, precision: int, scale: int, factor: int = 1) -> Column:
    """``factor`` times the mean of an integral column over its non-NULL
    values, rounded half away from zero to ``scale`` decimals."""
    c = _col(c)
    return share_half_up(F.sum(c), F.count(c), precision, scale, factor)


def truncated_mean(c: Column | str) -> Column:
    """Mean of an integral column's non-NULL values truncated toward zero to an
    ``int``; NULL when there are none.  The division is decimal, so no float
    rounding can push a quotient across an integer."""
    c = _col(c)
    return truncated_ratio(F.sum(c), F.count(c))


def truncated_ratio(numerator: Column, denominator: Column) -> Column:
    """Integral ``numerator / denominator`` truncated toward zero to an ``int``;
    NULL when the denominator is 0 or NULL."""
    q = F.try_divide(numerator.cast(DecimalType(20, 0)), denominator.cast(DecimalType(20, 0)))
    return q.cast("long").cast("int")


def ratio_half_up(numerator: Column, denominator: Column, precision: int, scale: int) -> Column:
    """``numerator / denominator`` of two decimal values, rounded half away from
    zero to ``scale`` decimals; NULL when the denominator is 0."""
    return F.round(F.try_divide(numerator, denominator), scale).cast(DecimalType(precision, scale))


def double_half_up(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero at its decimal value and return a
    double.  Going through ``decimal(38,18)`` keeps the shortest decimal form of
    the double, so 0.0625 rounds to 0.063 rather than depending on binary
    representation."""
    c = _col(c)
    return F.round(c.cast(DecimalType(38, 18)), scale).cast("double")
