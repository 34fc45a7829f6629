"""A denormalized sales view of the star schema, for reports.

A report requests the columns it needs, and only the dimensions that provide them are joined. The
same report runs on a loaded warehouse (``StoredStar``) or directly on staged data
(``DerivedStar``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.model.calendar import DEFAULT_CALENDAR, Calendar, day_attributes
from starmill.model.facts import Sales
from starmill.model.people import (
    CUSTOMER,
    EMPLOYEE,
    flatten_customers,
    flatten_employees,
)
from starmill.model.products import (
    deduplicate_categories,
    get_latest_states,
    build_price_periods,
    product_states,
)
from starmill.operators.history import (
    VersionedDimension,
    build_new_versions,
    version_periods,
)
from starmill.operators.joins import Lookup, SaltingSpec, lookup_all
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    EMPLOYEES,
    FACT_SALES_SCHEMA,
    PRODUCTS,
    SALES,
    Source,
)
from starmill.sources.tables import SourceTables


def _build_select_exprs(names: Iterable[str], **aliases: str) -> dict[str, str]:
    return {name: name for name in names} | {
        new: f"{old} as {new}" for new, old in aliases.items()
    }


# For each dimension, the columns it provides to the view, mapped to their select expressions.
_CALENDAR_EXPRS = _build_select_exprs(
    ["days", "month_id", "month_name", "year"], sale_date="date"
)
_PRODUCT_EXPRS = _build_select_exprs(
    ["product_id", "product_name", "category_id", "category_name"]
)
_CUSTOMER_EXPRS = _build_select_exprs(
    [CUSTOMER.id, *CUSTOMER.attributes], customer_start="start_date"
)
_EMPLOYEE_EXPRS = _build_select_exprs(
    [EMPLOYEE.id, *EMPLOYEE.attributes], employee_start="start_date"
)

NATURAL_KEY_COLUMNS = (
    "customer_id",
    "customer_start",
    "employee_id",
    "employee_start",
    "product_id",
)
"""Natural keys of the dimension rows that a fact references. These are stable across rebuilds."""

DASHBOARD_COLUMNS = (
    *(
        "sales_id",
        "transaction_no",
        "quantity",
        "discount",
        "total_price",
        "insert_date",
    ),
    *("sale_date", "year", "month_id", "month_name"),
    *("product_id", "product_name", "category_id", "category_name"),
    *("customer_id", "customer_first_name", "customer_last_name"),
    *("customer_city_name", "customer_country_name"),
    *("employee_id", "employee_first_name", "employee_last_name", "employee_city_name"),
)


class Star(Protocol):
    """The interface through which reports read the star schema.

    Attributes:
        products: The rows of ``dim_product``.
        product_states: Each product's state as of every batch that contained it.
        customers: The versions of ``dim_customer``.
        employees: The versions of ``dim_employee``.
    """

    products: DataFrame
    product_states: DataFrame
    customers: DataFrame
    employees: DataFrame

    def sales(self, *columns: str) -> DataFrame:
        """Return one row per fact, with the requested fact and dimension columns.

        Customer and employee columns show the version that was current when the sale was loaded.
        Product columns show current values, while ``total_price`` uses the price at load time.
        A null foreign key gives nulls in all columns of its dimension.
        """


def _requested_exprs(
    available_exprs: dict[str, str], columns: Sequence[str]
) -> list[str]:
    return [available_exprs[name] for name in columns if name in available_exprs]


def _last_staged_column(columns: Sequence[str]) -> str:
    if "transaction_no" in columns:
        return "transactionnumber"
    return "salesdate" if _requested_exprs(_CALENDAR_EXPRS, columns) else "discount"


@dataclass(frozen=True)
class StoredStar:
    """The star schema of a loaded warehouse, joined on its surrogate keys.

    ``typical_facts`` is a small sample of ``facts``, used only to detect hot keys.
    """

    facts: DataFrame
    typical_facts: DataFrame
    calendar: DataFrame
    products: DataFrame
    product_states: DataFrame
    customers: DataFrame
    employees: DataFrame

    def sales(self, *columns: str) -> DataFrame:
        """See ``Star.sales``. The four surrogate keys can also be requested."""
        lookups = [
            Lookup.on(dimension.selectExpr(join_key, *exprs), join_key)
            for join_key, dimension, available_exprs in (
                ("sk_date", self.calendar, _CALENDAR_EXPRS),
                ("sk_product", self.products, _PRODUCT_EXPRS),
                ("sk_employee", self.employees, _EMPLOYEE_EXPRS),
                ("sk_customer", self.customers, _CUSTOMER_EXPRS),
            )
            if (exprs := _requested_exprs(available_exprs, columns))
        ]
        salting = SaltingSpec(like=self.typical_facts, by="sales_id")
        return lookup_all(self.facts, lookups, salting).selectExpr(*columns)


class DerivedStar:
    """The star schema that loading the ``staged`` tables would produce, computed on demand.

    Nothing is stored and no surrogate keys are assigned: each sale looks up its attributes
    directly. This suits ad hoc reports and exploring new source data.
    """

    def __init__(
        self, staged: SourceTables, calendar: Calendar = DEFAULT_CALENDAR
    ) -> None:
        self._staged = staged
        self._calendar = calendar

    @cached_property
    def product_states(self) -> DataFrame:
        """See ``Star``."""
        return product_states(
            self._staged[PRODUCTS], deduplicate_categories(self._staged[CATEGORIES])
        )

    @cached_property
    def products(self) -> DataFrame:
        """See ``Star``."""
        return get_latest_states(self.product_states)

    @cached_property
    def customers(self) -> DataFrame:
        """See ``Star``."""
        return build_new_versions(CUSTOMER, flatten_customers(self._staged)).drop(
            "is_next"
        )

    @cached_property
    def employees(self) -> DataFrame:
        """See ``Star``."""
        return build_new_versions(EMPLOYEE, flatten_employees(self._staged)).drop(
            "is_next"
        )

    def sales(self, *columns: str) -> DataFrame:
        """See ``Star.sales``."""
        sales = Sales.of(self._staged[SALES], up_to=_last_staged_column(columns))
        if exprs := _requested_exprs(_CUSTOMER_EXPRS, columns):
            sales = sales.with_customer(self._periods(CUSTOMER, CUSTOMERS, exprs))
        if (
            exprs := _requested_exprs(_PRODUCT_EXPRS, columns)
        ) or "total_price" in columns:
            sales = sales.priced(
                self._prices([name for name in exprs if name != "product_id"])
            )
        if exprs := _requested_exprs(_EMPLOYEE_EXPRS, columns):
            sales = sales.with_employee(self._periods(EMPLOYEE, EMPLOYEES, exprs))
        if _requested_exprs(_CALENDAR_EXPRS, columns):
            sale_date = self._calendar.within(F.col("salesdate"))
            sales = sales.adding(sale_date=sale_date, **day_attributes(sale_date))
        column_mapping = {
            "salesid": "sales_id",
            "transactionnumber": "transaction_no",
            "batchid": "insert_date",
        }
        return (
            sales.rows.withColumnsRenamed(column_mapping)
            .withColumn(
                "quantity", F.col("quantity").cast(FACT_SALES_SCHEMA["quantity"])
            )
            .selectExpr(*columns)
        )

    def _periods(
        self, dimension: VersionedDimension, source: Source, exprs: list[str]
    ) -> DataFrame:
        attribute_exprs = [expr for expr in exprs if expr != dimension.id]
        if attribute_exprs:
            versions = self.customers if dimension is CUSTOMER else self.employees
            return version_periods(dimension, versions, *attribute_exprs)
        # Looking up only the id needs no version history: an id is valid from its first batch on.
        return (
            self._staged[source]
            .groupBy(F.col(source.id).alias(dimension.id))
            .agg(F.expr("min(batchid) as valid_from"), F.expr("date(null) as valid_to"))
        )

    def _prices(self, attributes: list[str]) -> DataFrame:
        needs_category = "category_name" in attributes
        states = (
            self.product_states
            if needs_category
            else product_states(self._staged[PRODUCTS])
        )
        full_window = """over (partition by product_id order by insert_date
            rows between unbounded preceding and unbounded following)"""
        latest_values = {
            name: F.expr(f"last({name}) {full_window}") for name in attributes
        }
        return build_price_periods(states.withColumns(latest_values), *attributes)
