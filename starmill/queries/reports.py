"""Reports on the star schema derived from the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import (
    baskets,
    customers,
    dashboard,
    history,
    rankings,
    revenue,
    sketches,
)
from starmill.model.people import CUSTOMER
from starmill.model.star import DerivedStar
from starmill.operators.history import attribute_changes
from starmill.plans.summaries import publish_table
from starmill.queries.inputs import derived_star, scratch_warehouse, staged_tables
from starmill.schemas import CUSTOMERS, SALES


def sales_summary(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("year", "category_name"),
) -> DataFrame:
    """Aggregate sales, units and revenue by the given star schema attributes."""
    return revenue.summarize(derived_star(spark, data_dir), attributes)


def dashboard_chart_extracts(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Build the data for all dashboard charts: totals, breakdowns and the ``top`` sellers."""
    return dashboard.build_chart_data(derived_star(spark, data_dir), top)


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, receipts, customers, growth and year-to-date totals."""
    return revenue.monthly_kpis(derived_star(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for every calendar day, with rolling one-week and four-week totals."""
    return revenue.daily_trend(derived_star(spark, data_dir))


def discount_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a sales cube by year, category and discount."""
    cube = revenue.cube(
        derived_star(spark, data_dir), ["year", "category_name", "discount"]
    )
    return publish_table(scratch_warehouse(spark), "mart.discount_cube", cube)


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer city and country, with subtotals."""
    return revenue.sales_by_geography(derived_star(spark, data_dir))


def revenue_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's country at load time and by their current country."""
    return revenue.revenue_by_historical_and_current_country(
        derived_star(spark, data_dir)
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` best-selling products in each category."""
    return rankings.top_products(derived_star(spark, data_dir), n)


def top_customers_per_country(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Return the ``n`` highest-value customers in each country."""
    return rankings.top_customers(derived_star(spark, data_dir), n)


def employee_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank salespeople by revenue within each month."""
    return rankings.monthly_leaderboard(derived_star(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every product as A, B or C by cumulative revenue."""
    return rankings.classify_products_abc(derived_star(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.add_rfm_scores(
        customers.compute_rfm_measures(derived_star(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who purchase in each subsequent month."""
    return customers.retention_by_cohort(derived_star(spark, data_dir))


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to a master id shared by all records of the same person."""
    return customers.find_duplicate_customers(staged_tables(spark, data_dir)[CUSTOMERS])


def basket_pair_rules(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    return baskets.mine_association_rules(derived_star(spark, data_dir), min_baskets)


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values for every customer attribute change."""
    return attribute_changes(CUSTOMER, derived_star(spark, data_dir).customers)


def dimensions_as_of_date(
    spark: SparkSession, data_dir: str, day: str = "2022-03-29"
) -> DataFrame:
    """Return customer and employee versions as of ``day``, along with their current city."""
    return history.get_people_as_of(
        derived_star(spark, data_dir), date.fromisoformat(day)
    )


def rekey_facts_by_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to the customer and employee versions in effect on its sale date."""
    staged = staged_tables(spark, data_dir)
    star = DerivedStar(staged)
    return history.lookup_versions_at_sale(
        staged[SALES], star.customers, star.employees
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history, with the sales charged at each price."""
    return history.price_history(derived_star(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and category by rolling up stored sketches."""
    monthly_sketches = sketches.build_buyer_sketches(derived_star(spark, data_dir))
    published = publish_table(
        scratch_warehouse(spark), "mart.buyer_sketches", monthly_sketches
    )
    return sketches.estimate_distinct_buyers(published)


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of line totals per category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.line_total_quantiles(derived_star(spark, data_dir), quantiles)
