"""Revenue reports by time, product and geography.

Window functions run over monthly or daily aggregates, so their input size doesn't grow with the
number of fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analytics.measures import n_receipts, n_sales, revenue, net_units
from starmill.functions.money import share
from starmill.model.calendar import day_attributes
from starmill.model.star import Star
from starmill.operators.joins import lookup


def summarize(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Aggregate sales, unpriced sales, units and revenue by ``attributes``, keeping null groups."""
    sales = star.sales(*dict.fromkeys([*attributes, "quantity", "total_price"]))
    n_unpriced = F.expr("count_if(total_price is null) as n_unpriced")
    return sales.groupBy(*attributes).agg(n_sales(), n_unpriced, net_units(), revenue())


def monthly_kpis(star: Star) -> DataFrame:
    """Compute KPIs per month of sale. ``growth`` is relative to the previous calendar month."""
    prev_month_window = (
        "over (order by year * 12 + month_id range between 1 preceding and 1 preceding)"
    )
    n_customers = F.count_distinct("customer_id").alias("n_customers")
    return (
        star.sales("sale_date", "transaction_no", "customer_id", "total_price")
        .where("sale_date is not null")
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(n_sales(), n_receipts(), n_customers, revenue())
        .withColumns(day_attributes(F.col("month")))
        .select(
            "year",
            "month_id",
            "month_name",
            "n_sales",
            "n_receipts",
            "n_customers",
            "revenue",
        )
        .withColumn("revenue_per_receipt", share(F.col("revenue"), F.col("n_receipts")))
        .withColumn(
            "growth",
            share(F.col("revenue"), F.expr(f"max(revenue) {prev_month_window}")) - 1,
        )
        .selectExpr(
            "*",
            "sum(revenue) over (partition by year order by month_id) as revenue_ytd",
        )
    )


def daily_trend(star: Star) -> DataFrame:
    """Compute daily revenue from the first sale to the last, with rolling 7- and 28-day totals."""
    date_order = "order by sale_date"
    gap_end = f"coalesce(date_sub(lead(sale_date) over ({date_order}), 1), sale_date)"
    return (
        star.sales("sale_date", "total_price")
        .where("sale_date is not null")
        .groupBy("sale_date")
        .agg(n_sales(), revenue())
        # Fill date gaps by expanding each sale date through the day before the next one.
        .selectExpr("*", f"sequence(sale_date, {gap_end}) as stretch")
        .selectExpr("n_sales", "revenue", "posexplode(stretch) as (place, sale_date)")
        .withColumn("days", day_attributes(F.col("sale_date"))["days"])
        .selectExpr(
            "sale_date",
            "days",
            "if(place = 0, n_sales, 0) as n_sales",
            "if(place = 0, revenue, 0) as revenue",
        )
        .selectExpr(
            "*",
            f"sum(revenue) over ({date_order} rows 6 preceding) as revenue_7d",
            f"sum(revenue) over ({date_order} rows 27 preceding) as revenue_28d",
            f"lag(revenue, 7) over ({date_order}) as revenue_week_before",
        )
    )


def cube(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Aggregate sales by every subset of ``attributes``.

    ``rolled_up`` is a bitmask of the omitted attributes, with the first attribute as the most
    significant bit. The facts are pre-aggregated once, so the cube only expands those totals.
    """
    base_totals = (
        star.sales(*dict.fromkeys([*attributes, "quantity", "total_price"]))
        .groupBy(*attributes)
        .agg(
            n_sales(), net_units(), revenue(), F.count("quantity").alias("n_quantities")
        )
    )
    totals = base_totals.cube(*attributes).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in ("n_sales", "units", "revenue")],
        F.expr("try_divide(sum(units), sum(n_quantities)) as mean_quantity"),
    )
    return totals.select(
        "rolled_up", *attributes, "n_sales", "units", "revenue", "mean_quantity"
    )


def sales_by_geography(star: Star) -> DataFrame:
    """Aggregate sales by customer city and country at load time, with subtotals and a grand total.

    ``level`` distinguishes rollup nulls from unknown locations. Customers can move, so
    ``n_customers`` is not additive across rows.
    """
    geo_cols = {
        "customer_country_name": "country_name",
        "customer_city_name": "city_name",
    }
    level = "case grouping_id() when 0 then 'city' when 1 then 'country' else 'all' end"
    totals = (
        star.sales(*geo_cols, "customer_id", "total_price")
        .withColumnsRenamed(geo_cols)
        .groupBy(*geo_cols.values(), "customer_id")
        .agg(n_sales(), revenue())
        .rollup(*geo_cols.values())
        .agg(
            F.expr(f"{level} as level"),
            F.sum("n_sales").alias("n_sales"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # A rollup of empty input returns no rows, so add a zero row to guarantee a grand total.
    zero_total = totals.sparkSession.sql(
        "select 'all' level, 0 n_sales, 0 n_customers, 0 revenue"
    )
    return (
        totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *geo_cols.values())
        .agg(
            *[F.sum(name).alias(name) for name in ("n_sales", "n_customers", "revenue")]
        )
    )


def revenue_by_historical_and_current_country(star: Star) -> DataFrame:
    """Aggregate revenue by the customer's country at load time and their current country."""
    current_countries = star.customers.where("is_current").selectExpr(
        "customer_id", "customer_country_name as country_now"
    )
    customer_totals = (
        star.sales("customer_id", "customer_country_name", "total_price")
        .where("customer_id is not null")
        .groupBy("customer_id", F.expr("customer_country_name as country_then"))
        .agg(n_sales(), revenue())
    )
    return (
        lookup(customer_totals, current_countries, ["customer_id"])
        .groupBy("country_then", "country_now")
        .agg(
            F.count("*").alias("n_customers"),
            *[F.sum(c).alias(c) for c in ("n_sales", "revenue")],
        )
    )
