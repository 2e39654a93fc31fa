"""Exact sums and means.

A mean of doubles depends on the order in which partial sums are added, so
it changes with partitioning.  Integral columns are therefore summed as
``bigint`` (exact; an overflow raises under ANSI mode instead of wrapping) and
fractional columns with a known number of decimals are summed as decimals.
The mean is the exact sum converted once to double, divided by the count of
non-NULL values, so it is the same on every run and every cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType


def widened_product(a: str | Column, b: str | Column) -> Column:
    """``a * b`` computed in ``bigint`` so that two ``int`` factors cannot overflow."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return a.cast("bigint") * b.cast("bigint")


def _summand(c: Column, dtype: DataType | None, scale: int | None) -> Column | None:
    if scale is not None:
        # Spark widens a decimal sum by ten digits, so decimal(28, s) sums as decimal(38, s).
        return c.cast(DecimalType(28, scale))
    if dtype is None or isinstance(dtype, IntegralType) or isinstance(dtype, DecimalType):
        return c
    return None


def exact_sum(c: str | Column, dtype: DataType | None = None, scale: int | None = None) -> Column:
    """Sum that does not depend on evaluation order.

    ``scale`` declares that a fractional column holds values with at most that
    many decimals (money in cents: 2); they are then summed as decimals.
    """
    c = F.col(c) if isinstance(c, str) else c
    summand = _summand(c, dtype, scale)
    return F.sum(summand if summand is not None else c)


def exact_mean(c: str | Column, dtype: DataType | None = None, scale: int | None = None,
               window: Window | None = None) -> Column:
    """Mean of the non-NULL values of ``c`` as a double; NULL when there are none.

    With ``window`` the mean is a window expression over that window.
    Fractional columns without a declared ``scale`` fall back to Spark's
    ``avg``.
    """
    c = F.col(c) if isinstance(c, str) else c
    summand = _summand(c, dtype, scale)
    if summand is None:
        mean = F.avg(c)
        return mean.over(window) if window is not None else mean
    total = F.sum(summand)
    count = F.count(c)
    if window is not None:
        total, count = total.over(window), count.over(window)
    return F.try_divide(total.cast("double"), count.cast("double"))
