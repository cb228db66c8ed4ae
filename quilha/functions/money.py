"""Money arithmetic on decimals.

Totals are ``decimal(18,2)``; sums are kept at ``decimal(28,2)`` so a mean
computed as ``sum / count`` keeps enough scale to round correctly (averaging
with ``avg`` first rounds to six places and can land a cent off).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(28,2)"


def money_sum(value: Column | str) -> Column:
    """Sum of money values as ``decimal(28,2)``; null when every value is null."""
    return F.sum(value).cast(SUM_TYPE)


def mean_in_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded to cents, halves away from zero, as ``decimal(28,2)``."""
    return F.round(total.cast(SUM_TYPE) / count, 2).cast(SUM_TYPE)


def round_units(value: Column) -> Column:
    """Round to a whole number with halves to even, as a long."""
    return F.bround(value, 0).cast("long")
