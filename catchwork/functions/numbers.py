"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers without the floating-point conversion that `/` performs."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative `dividend` by `divisor`, rounding up."""
    return integer_divide(dividend + (divisor - 1), divisor)


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount`, optionally filtered by `where`, returning 0 instead of null when there are no values."""
    if where is not None:
        amount = F.when(where, F.col(amount) if isinstance(amount, str) else amount)
    return F.coalesce(F.sum(amount), F.lit(0))
