"""Exact decimal arithmetic on monetary amounts and quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result types for sums of decimal(12,2) values and sums of net amounts, respectively.
MONEY_TOTAL_TYPE = "decimal(22,2)"
NET_TOTAL_TYPE = "decimal(36,4)"


def net_amount(
    price_column: str = "extended_price", discount_column: str = "discount"
) -> Column:
    """Return the discounted price as decimal(26,4), or null if either input is null."""
    return F.expr(f"CAST({price_column} * (1 - {discount_column}) AS DECIMAL(26, 4))")


def coalesce_to_zero(amount: Column, data_type: str = NET_TOTAL_TYPE) -> Column:
    """Replace a null amount with 0 and cast to ``data_type``."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def total(amount: Column | str, data_type: str = NET_TOTAL_TYPE) -> Column:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return coalesce_to_zero(F.sum(amount), data_type)
