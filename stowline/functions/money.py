"""Exact decimal arithmetic for money. With doubles, 9.95 * 0.70 rounds to 6.96 instead of 6.97."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide


def apply_discount(price: Column, factor: Decimal) -> Column:
    """Multiply the price by the factor and round to the nearest cent, half away from zero."""
    return F.round(price * lit(factor), 2)


def net_value(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Return the unrounded net amount of an order line after its fractional discount."""
    return unit_price * quantity * (1 - discount)


def decimal_sum(amount: Column, scale: int = 2) -> Column:
    """Sum amounts at maximum decimal precision to avoid overflow on large row counts."""
    return F.sum(amount.cast(f"decimal(38,{scale})"))


def mean(amount: Column) -> Column:
    """Compute the mean as a double, since ``avg`` only increases a decimal's scale by four."""
    return try_divide(F.sum(amount).cast("double"), count(amount))
