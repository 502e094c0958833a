"""Monetary sums and ratios, using decimal arithmetic so that results are exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_to_total_type(amount: str) -> Column:
    """Cast an amount to decimal(20,2), the type used for all totals."""
    return F.expr(f"CAST({amount} AS DECIMAL(20, 2))")


def total(amount: str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return cast_to_total_type(f"sum({amount})")


def sum_or_zero(amount: str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return cast_to_total_type(f"coalesce(sum({amount}), 0)")


def ratio(numerator: str, denominator: str, per: int = 1) -> Column:
    """Return `per * numerator / denominator` rounded half away from zero to two decimals; null on division by zero."""
    return F.expr(ratio_sql(numerator, denominator, per))


def ratio_sql(numerator: str, denominator: str, per: int = 1) -> str:
    # Decimal division rounds implicitly, so truncate the quotient to thousandths to avoid double rounding.
    thousandths = f"CAST({numerator} AS DECIMAL(21, 2)) * {per * 1000} DIV CAST(nullif({denominator}, 0) AS DECIMAL(21, 2))"
    return f"CAST(({thousandths}) * 0.001 AS DECIMAL(20, 2))"


def percent(numerator: str, denominator: str) -> Column:
    return ratio(numerator, denominator, per=100)


def cost_of_goods(
    unit_cost: str = "cost_of_goods_usd", quantity: str = "quantity"
) -> Column:
    """Return the cost of an order line as decimal(10,2), or null on a null input or overflow."""
    return F.expr(f"try_cast({unit_cost} * {quantity} AS DECIMAL(10, 2))")
