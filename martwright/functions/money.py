"""Money arithmetic: amounts are summed exactly as decimals, then rounded to cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(20,6)"


def exact(amount: Column) -> Column:
    """An amount as an exact decimal, for summing without float drift."""
    return amount.cast(EXACT)


def exact_sum(amount: Column) -> Column:
    """Exact decimal sum of amounts (NULL for no rows)."""
    return F.sum(exact(amount))


def cents(decimal_amount: Column) -> Column:
    """A decimal amount rounded half-up to cents, returned as a double."""
    return F.round(decimal_amount, 2).cast("double")


def cents_sum(amount: Column) -> Column:
    """Sum of amounts rounded to cents (NULL for no rows)."""
    return cents(exact_sum(amount))
