"""Exact monetary arithmetic. Amounts use decimal types from ingestion through reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def line_total(quantity: Column, price: Column, discount: Column) -> Column:
    """Compute ``quantity * price * (1 - discount)``, rounded to cents (half away from zero).

    ``quantity`` must be an integer column, so that the product fits a decimal without precision
    loss and is rounded only once. The result is null if an input is null or the total overflows.
    """
    return (quantity * price * (F.lit(1).cast("decimal(1,0)") - discount)).try_cast(
        MONEY
    )


def money_sum(column: str) -> Column:
    """Sum an amount column at maximum precision to avoid overflow; 0 if every value is null."""
    return F.expr(f"coalesce(sum(cast({column} as {MONEY_SUM})), 0)")


def unit_sum(column: str) -> Column:
    """Sum an integer quantity column; 0 if every value is null."""
    return F.expr(f"coalesce(sum(cast({column} as bigint)), 0)")


def share(part: Column, total: Column) -> Column:
    """Return ``part / total`` as a double, or null unless ``total`` is positive."""
    return F.when(total > 0, part.cast("double") / total.cast("double"))
