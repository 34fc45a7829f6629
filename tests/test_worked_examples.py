"""Tests for reports and data quality checks on a synthetic dataset small enough to verify by hand.

Product 1 costs 10 in the first batch and 20 from the second. Product 2 costs 5, product 3 costs 1,
and product 4 has no sales. Customer 3 is a late-arriving dimension record: a sale references it in
the first batch, but it does not arrive until the second.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from starmill.queries import checks, reports
from tests.support import collect_sorted_rows, write_tables

FIRST = date(2022, 1, 31)
SECOND = date(2022, 3, 31)
DECEMBER = date(2021, 12, 1)
JANUARY = date(2022, 1, 1)
MARCH = date(2022, 3, 1)


def make_sale_row(
    sales_id,
    customer_id,
    product_id,
    quantity,
    day,
    transaction_number,
    batch,
    discount=None,
):
    return (
        sales_id,
        None,
        customer_id,
        product_id,
        quantity,
        discount,
        None,
        day,
        transaction_number,
        batch,
    )


def make_product_row(product_id, price, batch, category=1):
    return product_id, "p", price, category, None, None, None, None, None, batch


def make_customer_row(customer_id, name, batch, city=None):
    return customer_id, name, None, None, city, None, batch


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        raw_sales=[
            make_sale_row(1, 1, 1, 2, "20211215", "a", FIRST),  # Revenue 20
            make_sale_row(2, 1, 2, 4, "20211215", "a", FIRST),  # Revenue 20
            make_sale_row(
                3, 1, 1, 10, "20220110", "b", FIRST, Decimal("0.50")
            ),  # Revenue 50
            make_sale_row(4, 2, 3, 10, "20220120", "", FIRST),  # Revenue 10
            make_sale_row(
                5, 3, 9, 1, "20220120", "c", FIRST
            ),  # No price or matching customer
            make_sale_row(1, 2, 1, 99, "20220301", "x", SECOND),  # Duplicate sales ID
            make_sale_row(6, 2, 1, 5, "20220321", "d", SECOND),  # Revenue 100
            make_sale_row(7, 3, 1, -1, "20220321", "e", SECOND),  # Revenue -20
            make_sale_row(
                8, 1, 1, 1, "", "f", SECOND, Decimal("0.50")
            ),  # Revenue 10, no sale date
        ],
        raw_products=[
            *(make_product_row(*row, FIRST) for row in [(1, "10"), (2, "5"), (3, "1")]),
            *(make_product_row(*row, SECOND) for row in [(1, "20"), (2, "5.00")]),
            make_product_row(4, "7", SECOND, category=2),
        ],
        raw_customers=[
            *(make_customer_row(*row, FIRST) for row in [(1, "Ana"), (2, "Bo")]),
            make_customer_row(1, "ANA", SECOND),
            make_customer_row(3, "Cy", SECOND, city=10),
        ],
        raw_categories=[(1, "Tools", FIRST)],
        raw_cities=[(10, "Alder", None, None, FIRST)],
    )


def test_monthly_kpis(spark, folder):
    assert collect_sorted_rows(reports.monthly_sales_kpis(spark, folder)) == [
        (2021, 12, "December", 2, 1, 1, 40, 40.0, None, 40),
        (2022, 1, "January", 3, 2, 2, 60, 30.0, 0.5, 60),
        (2022, 3, "March", 2, 2, 2, 80, 40.0, None, 140),
    ]


def test_rfm_scores(spark, folder):
    assert collect_sorted_rows(reports.customer_rfm(spark, folder)) == [
        (1, 80, 2, 90, 1, 2, 2),
        (2, 10, 2, 110, 2, 2, 4),
        (3, 10, 1, -20, 2, 1, 1),
    ]


def test_cohort_retention(spark, folder):
    assert collect_sorted_rows(reports.cohort_retention(spark, folder)) == [
        (DECEMBER, 0, 1, 1, 1.0, 40),
        (DECEMBER, 1, 1, 1, 1.0, 50),
        (JANUARY, 0, 1, 1, 1.0, 10),
        (JANUARY, 2, 1, 1, 1.0, 100),
        (MARCH, 0, 1, 1, 1.0, -20),
    ]


def test_abc_classes(spark, folder):
    # Total revenue is 190. The cumulative share is 84% before product 2 and 94.7% before product 3.
    assert collect_sorted_rows(reports.product_abc_classes(spark, folder)) == [
        (1, 5, 160, 1, 160, "A"),
        (2, 1, 20, 2, 180, "B"),
        (3, 1, 10, 3, 190, "B"),
        (4, 0, 0, 4, 190, "none"),
    ]


def test_foreign_keys(spark, folder):
    assert collect_sorted_rows(checks.check_foreign_keys(spark, folder)) == [
        ("raw_customers", "cityid", 10, 1, SECOND, SECOND, None),
        ("raw_products", "categoryid", 2, 1, SECOND, SECOND, None),
        ("raw_sales", "customerid", 3, 1, FIRST, FIRST, SECOND),
        ("raw_sales", "productid", 9, 1, FIRST, FIRST, None),
    ]


def test_dimension_audit(spark, folder):
    assert collect_sorted_rows(checks.dimension_load_audit(spark, folder)) == [
        ("dim_customer", FIRST, 2, 0, 0, 0, 2),
        ("dim_customer", SECOND, 1, 1, 0, 1, 4),
        ("dim_product", FIRST, 3, 0, 0, 0, 3),
        ("dim_product", SECOND, 1, 1, 1, 1, 4),
    ]
