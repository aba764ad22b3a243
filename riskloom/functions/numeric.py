"""Exact numeric helpers.

Means reported to two decimals are computed from integer hundredths with integer division,
so the half-up rounding is exact (39.155 gives 39.16) and independent of partitioning or
summation order. Sums are carried as ``decimal(38,0)`` so they cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column, b: Column) -> Column:
    """SQL ``a div b``: exact integral division truncating toward zero."""
    return F.call_function("div", a, b)


def half_up_ratio_2dp(total_cents: Column, n: Column) -> Column:
    """``total_cents / n / 100`` rounded half away from zero to 2 decimals, as decimal(10,2).

    ``total_cents`` is an exact sum of hundredths; the result is NULL when ``n`` is 0 or NULL.
    """
    s = total_cents.cast("decimal(38,0)")
    cnt = n.cast("decimal(38,0)")
    magnitude = int_div(F.abs(s) * 2 + cnt, cnt * 2)
    cents = F.when(cnt > 0, F.signum(s).cast("long") * magnitude)
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(10,2)")


def sum_cents(cents: str | Column) -> Column:
    """Overflow-free sum of integer hundredths (aggregate)."""
    return F.sum(_col(cents).cast("decimal(20,0)"))


def mean_2dp(cents: str | Column) -> Column:
    """Aggregate: exact mean of non-NULL hundredths, half-up to 2 decimals; NULL when none."""
    c = _col(cents)
    return half_up_ratio_2dp(sum_cents(c), F.count(c))


def decimal_cents(value: str | Column, scale: int = 2) -> Column:
    """A decimal with ``scale`` places as exact integer units of its last place."""
    return (_col(value) * F.lit(10 ** scale)).cast("decimal(38,0)")


def mean_double(total: Column, n: Column) -> Column:
    """``total / n`` as double from exact operands; NULL on a zero or NULL count."""
    return F.when(n > 0, total.cast("double") / n.cast("double"))
