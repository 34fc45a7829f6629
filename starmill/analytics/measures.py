"""Aggregate expressions shared across reports, so that each metric has a single definition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.functions.money import money_sum, unit_sum
from starmill.scratch import materialize


def n_sales() -> Column:
    """Count the fact rows in a group."""
    return F.count("*").alias("n_sales")


def net_units() -> Column:
    """Sum the units sold in a group, net of returns."""
    return unit_sum("quantity").alias("units")


def revenue() -> Column:
    """Sum the revenue in a group, treating null prices as 0."""
    return money_sum("total_price").alias("revenue")


def n_receipts() -> Column:
    """Count the distinct transaction numbers in a group, ignoring null and empty values."""
    return F.expr(
        "count(distinct if(transaction_no = '', null, transaction_no)) as n_receipts"
    )


def compute_totals_and_as_of_date(
    sales: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> tuple[DataFrame, Column]:
    """Return materialized totals and the warehouse's as-of date from one pass over all facts.

    The as-of date is the latest ``insert_date``, through which sales are expected to be loaded.
    """
    totals = materialize(
        sales.groupBy(*group_cols).agg(
            F.max("insert_date").alias("_latest"), *aggregates
        )
    )
    as_of_date = totals.agg(F.max("_latest")).first()[0]
    return totals.drop("_latest"), date_literal(as_of_date)
