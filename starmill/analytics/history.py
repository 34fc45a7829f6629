"""Point-in-time queries over slowly changing dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.analytics.measures import n_sales, revenue
from starmill.functions.money import money_sum, unit_sum
from starmill.model.calendar import DEFAULT_CALENDAR, Calendar
from starmill.model.facts import Sales
from starmill.model.people import CUSTOMER, EMPLOYEE
from starmill.model.products import build_price_periods
from starmill.model.star import Star
from starmill.operators.history import (
    VersionedDimension,
    versions_as_of,
    version_periods,
)
from starmill.schemas import OPEN_END_DATE


def get_people_as_of(star: Star, day: date) -> DataFrame:
    """Return the customer and employee versions valid on ``day``, with their current city."""
    attributes = ("first_name", "last_name", "city_name", "country_name")

    def build_snapshot(
        role: str, dimension: VersionedDimension, versions: DataFrame
    ) -> DataFrame:
        id_window = f"over (partition by {dimension.id})"
        current_city = f"max(if(is_current, {role}_city_name, null)) {id_window}"
        with_current_city = versions.selectExpr(
            "*", f"{current_city} as current_city_name"
        )
        return versions_as_of(dimension, with_current_city, day).selectExpr(
            f"'dim_{role}' as dimension",
            f"{dimension.id} as natural_id",
            *[f"{role}_{name} as {name}" for name in attributes],
            *["start_date", "end_date", "is_current", "current_city_name"],
        )

    return build_snapshot("customer", CUSTOMER, star.customers).union(
        build_snapshot("employee", EMPLOYEE, star.employees)
    )


def lookup_versions_at_sale(
    sales: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Look up the dimension versions valid on the sale date for each fact in staged ``sales``.

    The load uses the versions valid on the batch date instead; ``rekeyed`` flags any difference.
    Sales that predate a person's first version use that version. Undated sales use the batch date.
    """

    def build_periods(
        role: str, dimension: VersionedDimension, versions: DataFrame
    ) -> DataFrame:
        is_first = (
            f"row_number() over (partition by {dimension.id} order by valid_from) = 1"
        )
        return version_periods(dimension, versions).selectExpr(
            dimension.id,
            f"valid_from as {role}_start",
            f"valid_to as {role}_next",
            f"if({is_first}, date'{date.min}', valid_from) as valid_from",
            "valid_to",
        )

    facts = (
        Sales.of(sales, up_to="salesdate")
        .adding(sale_date=calendar.within(F.col("salesdate")))
        .adding(day=F.coalesce("sale_date", "batchid"))
        .with_customer(build_periods("customer", CUSTOMER, customers), "day")
        .with_employee(build_periods("employee", EMPLOYEE, employees), "day")
    )
    # The load used the same version if and only if the batch date is within its validity period.
    rekey_conditions = [
        f"batchid < {role}_start or batchid >= {role}_next"
        for role in ("customer", "employee")
    ]
    return facts.rows.selectExpr(
        "salesid as sales_id",
        "sale_date",
        "customerid as customer_id",
        "customer_start",
        "salespersonid as employee_id",
        "employee_start",
        f"coalesce({' or '.join(rekey_conditions)}, false) as rekeyed",
    )


def price_history(star: Star) -> DataFrame:
    """Return each product's price periods, with the sales count and revenue for each period."""
    product_window = "over (partition by product_id order by valid_from)"
    periods = build_price_periods(star.product_states).selectExpr(
        "product_id",
        "valid_from",
        f"coalesce(valid_to, date'{OPEN_END_DATE}') as valid_to",
        "product_price as price",
        f"lag(product_price) {product_window} as previous_price",
    )
    batch_totals = (
        star.sales("product_id", "insert_date", "total_price")
        .groupBy(F.expr("product_id as sold"), "insert_date")
        .agg(n_sales(), revenue())
    )
    join_condition = F.expr(
        "sold = product_id and insert_date >= valid_from and insert_date < valid_to"
    )
    return (
        periods.join(batch_totals, join_condition, "left")
        .groupBy(*periods.columns)
        .agg(
            unit_sum("n_sales").alias("n_sales"), money_sum("revenue").alias("revenue")
        )
    )
