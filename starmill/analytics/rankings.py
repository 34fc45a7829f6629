"""Rank products, customers and salespeople by revenue.

To avoid sorting a whole category, country or month in one task, top-N rankings apply their limit
before the shuffle, and full rankings use ``running_totals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analytics.measures import n_receipts, n_sales, revenue, net_units
from starmill.functions.money import share
from starmill.model.star import Star
from starmill.operators.dedupe import top_per_key
from starmill.operators.joins import SaltingSpec, lookup
from starmill.operators.ranking import running_totals
from starmill.scratch import materialize


def top_products(star: Star, n: int) -> DataFrame:
    """Return the top ``n`` products by revenue per category, with their share of its revenue."""
    product_cols = ["product_id", "product_name", "category_name"]
    product_totals = materialize(
        star.sales("category_id", *product_cols, "quantity", "total_price")
        .where("product_id is not null")
        .groupBy("category_id", *product_cols)
        .agg(net_units(), revenue())
    )
    top_rows = top_per_key(
        product_totals,
        ["category_id"],
        [F.desc("revenue"), "product_id"],
        n,
        "position",
    )
    category_totals = product_totals.groupBy(F.expr("category_id as category")).agg(
        F.sum("revenue").alias("total")
    )
    return top_rows.join(category_totals, F.expr("category_id <=> category")).select(
        *["category_id", "position", *product_cols, "units", "revenue"],
        share(F.col("revenue"), F.col("total")).alias("revenue_share"),
    )


def top_customers(star: Star, n: int) -> DataFrame:
    """Return the top ``n`` customers per country by revenue across all their dimension versions.

    Names and country come from the current version.
    """
    totals = (
        star.sales("customer_id", "sale_date", "total_price")
        .where("customer_id is not null")
        .groupBy("customer_id")
        .agg(n_sales(), revenue(), F.max("sale_date").alias("last_sale"))
    )
    current_customers = star.customers.where("is_current").selectExpr(
        "customer_id",
        "customer_first_name as first_name",
        "customer_last_name as last_name",
        "customer_country_name as country_name",
    )
    enriched = totals.join(current_customers, "customer_id")
    top_rows = top_per_key(
        enriched, ["country_name"], [F.desc("revenue"), "customer_id"], n, "position"
    )
    return top_rows.select(
        *["country_name", "position", "customer_id", "first_name", "last_name"],
        *["n_sales", "revenue", "last_sale"],
    )


def monthly_leaderboard(star: Star) -> DataFrame:
    """Return monthly metrics and ``revenue_rank`` per salesperson; ties share a rank."""
    month_cols = ["year", "month_id"]
    totals = materialize(
        star.sales(
            *month_cols, "employee_id", "discount", "transaction_no", "total_price"
        )
        .where("year is not null and employee_id is not null")
        .groupBy(*month_cols, "employee_id")
        .agg(
            n_sales(),
            F.expr("count_if(discount > 0) as n_discounted"),
            n_receipts(),
            revenue(),
        )
    )
    tie_counts = totals.groupBy(*month_cols, "revenue").count()
    ranks = running_totals(
        tie_counts, [F.desc("revenue")], {"through": F.col("count")}, by=month_cols
    )
    ranks = ranks.selectExpr(
        *month_cols, "revenue", "int(through - count + 1) as revenue_rank"
    )
    employee_names = star.employees.where("is_current").selectExpr(
        "employee_id",
        "employee_first_name as first_name",
        "employee_last_name as last_name",
    )
    ranked = lookup(
        totals,
        ranks,
        [*month_cols, "revenue"],
        spread=SaltingSpec(totals, "employee_id"),
    )
    return ranked.join(employee_names, "employee_id").select(
        *[*month_cols, "employee_id", "first_name", "last_name"],
        *["n_sales", "n_discounted", "n_receipts", "revenue", "revenue_rank"],
    )


def classify_products_abc(
    star: Star, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Return the rank, cumulative revenue and ABC class of every product, including unsold ones.

    A product is 'A' if higher-ranked products account for less than ``a_percent`` of all positive
    revenue, 'B' if less than ``b_percent``, and 'C' otherwise. Products with zero or negative
    revenue are classified as 'none'.
    """
    product_totals = (
        star.sales("product_id", "total_price")
        .groupBy("product_id")
        .agg(n_sales(), revenue())
    )
    products = materialize(
        star.products.select("product_id")
        .join(product_totals, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(n_sales, 0) as n_sales",
            "coalesce(revenue, 0) as revenue",
        )
    )
    ranked = running_totals(
        products,
        [F.desc("revenue"), "product_id"],
        {"position": F.lit(1), "cumulative_revenue": F.col("revenue")},
    )
    positive_revenue = products.where("revenue > 0").selectExpr("sum(revenue)").scalar()
    preceding_revenue_x100 = (F.col("cumulative_revenue") - F.col("revenue")) * 100
    return ranked.withColumn(
        "abc_class",
        F.when(F.col("revenue") <= 0, "none")
        .when(preceding_revenue_x100 < positive_revenue * a_percent, "A")
        .when(preceding_revenue_x100 < positive_revenue * b_percent, "B")
        .otherwise("C"),
    )
