"""Exact money totals.

Revenue sums each finite amount rounded to 2 decimals as an exact decimal, so a
NaN or an infinite total cannot spoil a sum and float drift cannot appear.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def cents(c: Column) -> Column:
    """A finite double as decimal(38,2), rounded half up; NULL otherwise, also beyond 36 digits."""
    return F.when(finite(c), F.round(c, 2).try_cast("decimal(38,2)"))


def revenue_sum(c: Column) -> Column:
    """Sum of finite amounts, each rounded to cents; 0.00 when there are none.

    NULL when an amount or the sum has more than 36 digits before the point: no wrong total is given.
    """
    exact = cents(c)
    fits = F.count(F.when(finite(c), 1)) == F.count(exact)
    none = F.count(exact) == 0
    return F.when(fits, F.when(none, F.lit(0).cast("decimal(38,2)")).otherwise(F.try_sum(exact).cast("decimal(38,2)")))
