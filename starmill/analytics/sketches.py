"""Sketch-based approximations of metrics that are expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analytics.measures import n_sales
from starmill.functions.money import MONEY
from starmill.model.star import Star
from starmill.scratch import materialize

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG_SIZE = 14

# The rank error of a quantile is at most its group's size divided by this value.
QUANTILE_ACCURACY = 10_000

# Amounts below this magnitude round-trip through a double without losing cent precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def build_buyer_sketches(star: Star) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customer IDs per sale month and category."""
    return (
        star.sales("sale_date", "category_id", "customer_id")
        .where("sale_date is not null and customer_id is not null")
        .groupBy(F.trunc("sale_date", "month").alias("month"), "category_id")
        .agg(
            n_sales(), F.hll_sketch_agg("customer_id", SKETCH_LOG_SIZE).alias("buyers")
        )
    )


def estimate_distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers at every level of the month/category cube."""
    level = "array('month_category', 'month', 'category', 'all')[int(grouping_id())]"
    return (
        sketches_df.cube("month", "category_id")
        .agg(
            F.expr(f"{level} as level"),
            F.sum("n_sales").alias("n_sales"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
        .select("level", "month", "category_id", "n_sales", "approx_customers")
    )


def line_total_quantiles(star: Star, quantiles: Mapping[str, float]) -> DataFrame:
    """Return the exact min and max and the named quantiles of line totals per category.

    Each quantile is a value that occurs in the data, but its rank is approximate.
    """
    sales_df = star.sales("category_id", "total_price").where("total_price is not null")
    estimates = F.percentile_approx(
        F.expr("double(total_price)"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    summary_df = materialize(
        sales_df.groupBy("category_id").agg(
            n_sales(),
            F.min("total_price").alias("min_total"),
            F.max("total_price").alias("max_total"),
            estimates.alias("estimates"),
        )
    )
    if summary_df.where(
        f"exists(estimates, x -> abs(x) >= {_MAX_EXACT_DOUBLE_AMOUNT})"
    ).isEmpty():
        amounts = {
            name: F.col("estimates")[i].cast(MONEY) for i, name in enumerate(quantiles)
        }
        result_df = summary_df.withColumns(amounts)
    else:
        result_df = _restore_exact_totals(summary_df, sales_df, list(quantiles))
    return result_df.select(
        "category_id", "n_sales", "min_total", *quantiles, "max_total"
    )


def _restore_exact_totals(
    summary_df: DataFrame, sales_df: DataFrame, names: list[str]
) -> DataFrame:
    """Look up the decimal total for each estimate, since doubles lose cents on large amounts."""
    join_cond = F.expr(
        "category_id <=> category and array_contains(estimates, double(total_price))"
    )
    exact_exprs = [
        f"min(if(double(total_price) = estimates[{i}], total_price, null)) as {name}"
        for i, name in enumerate(names)
    ]
    return (
        sales_df.withColumnRenamed("category_id", "category")
        .join(summary_df, join_cond)
        .groupBy("category_id", "n_sales", "min_total", "max_total")
        .agg(*map(F.expr, exact_exprs))
    )
