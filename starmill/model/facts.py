"""Build the fact table from staged sales: one row per sale, with surrogate keys and a price."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import matching_labels
from starmill.functions.money import line_total
from starmill.model.calendar import Calendar
from starmill.model.people import CUSTOMER, EMPLOYEE
from starmill.model.products import current_price_periods
from starmill.operators.dedupe import deduplicate_by_key, split_duplicate_candidates
from starmill.operators.history import VersionedDimension, version_periods
from starmill.operators.joins import (
    Lookup,
    SaltingSpec,
    is_broadcastable,
    build_key_sample,
    lookup,
    lookup_all,
    lookup_as_of,
    search_as_of,
)
from starmill.schemas import FACT_SALES_SCHEMA, SALES, Schema

ROLES = ("customer", "employee", "product")

# Besides the ten fact columns, fact files store the ids that matched no dimension row at load time.
# These are null for resolved keys, and allow a later backfill without the original source data.
FACT_FILE_SCHEMA: Schema = FACT_SALES_SCHEMA | {
    f"awaited_{role}_id": "bigint" for role in ROLES
}
HAS_UNRESOLVED_KEY = " or ".join(f"awaited_{role}_id is not null" for role in ROLES)

# A batch is written in ranges of at most 2 ** 24 consecutive ids, about half a gigabyte each.
_RUN_BITS = 24


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep one row per ``salesid``, from its earliest batch. Ties go to the row that sorts first."""
    return deduplicate_by_key(sales, ["salesid"], ["batchid"])


def sales_outline(sales: DataFrame) -> DataFrame:
    """Apply ``build_key_sample`` to staged sales by ``salesid``, for the three dimension lookups."""
    return build_key_sample(
        sales, "salesid", ["customerid", "salespersonid", "productid"], "batchid"
    )


def _build_as_of_lookup(
    join_func: Callable[..., DataFrame],
    periods: DataFrame,
    row_key: str,
    period_key: str,
    day: str = "batchid",
) -> Lookup:
    return Lookup(
        periods,
        row_key,
        partial(join_func, row_key=row_key, period_key=period_key, day=day),
    )


def _customer_lookup(periods: DataFrame, day: str = "batchid") -> Lookup:
    return _build_as_of_lookup(lookup_as_of, periods, "customerid", CUSTOMER.id, day)


def _employee_lookup(periods: DataFrame, day: str = "batchid") -> Lookup:
    return _build_as_of_lookup(lookup_as_of, periods, "salespersonid", EMPLOYEE.id, day)


def historical_price_lookup(prices: DataFrame) -> Lookup:
    """Build a lookup for the ``build_price_periods`` row in effect as of a sale's batch."""
    # Customers and employees change slowly, but a price may change with every batch.
    return _build_as_of_lookup(search_as_of, prices, "productid", "product_id")


def current_price_lookup(products: DataFrame) -> Lookup:
    """Build a price lookup on the product dimension. Valid only if no later batch has updated it."""
    return _build_as_of_lookup(
        lookup_as_of, current_price_periods(products), "productid", "product_id"
    )


@dataclass(frozen=True)
class Sales:
    """Deduplicated staged sales, with chainable methods for dimension lookups.

    Attributes:
        rows: The staged columns, plus those added by lookups so far.
        staged: The rows before deduplication, which are cheap to scan for their ids.
        spread: Their row count and keys from an earlier pass, used to avoid rescanning them.
    """

    rows: DataFrame
    staged: DataFrame
    spread: SaltingSpec | None = None

    @classmethod
    def of(cls, staged: DataFrame, up_to: str = SALES.columns[-1]) -> Sales:
        """Deduplicate staged sales, keeping ``batchid`` and the columns through ``up_to``.

        Ties are broken in column order, so later columns don't affect the earlier ones. Pruning
        unused trailing columns reduces the largest shuffle without changing the result.
        """
        unused_columns = SALES.columns[SALES.columns.index(up_to) + 1 :]
        return cls(deduplicate_sales(staged.drop(*unused_columns)), staged)

    @classmethod
    def unseen(cls, staged: DataFrame, loaded: DataFrame | None = None) -> Sales:
        """Deduplicate staged sales and drop loaded ones, shuffling only duplicate candidates."""

        def deduplicate(df: DataFrame) -> Sales:
            return cls.of(df) if loaded is None else cls.of(df).without(loaded)

        if is_broadcastable(staged):
            return deduplicate(staged)
        loaded_ids = None if loaded is None else loaded.select("sales_id")
        unique_sales, candidates = split_duplicate_candidates(
            staged, "salesid", loaded_ids
        )
        return cls(unique_sales.unionByName(deduplicate(candidates).rows), staged)

    def without(self, loaded: DataFrame) -> Sales:
        """Drop the sales whose id matches a ``sales_id`` in ``loaded``."""
        # Catalyst would push an anti join below the deduplication, sending all duplicates of a hot
        # key to one task. An outer join is not pushed down and reuses the deduplication's shuffle.
        joined = self.rows.join(
            loaded.select("sales_id"), F.expr("salesid = sales_id"), "left"
        )
        return replace(self, rows=joined.where("sales_id is null").drop("sales_id"))

    def with_customer(self, periods: DataFrame, day: str = "batchid") -> Sales:
        """Add the columns of the customer version in effect on ``day``."""
        return self.with_all(_customer_lookup(periods, day))

    def with_employee(self, periods: DataFrame, day: str = "batchid") -> Sales:
        """Add the columns of the salesperson version in effect on ``day``."""
        return self.with_all(_employee_lookup(periods, day))

    def priced(self, prices: DataFrame) -> Sales:
        """Add the ``build_price_periods`` columns as of each sale's batch, and ``total_price``.

        The source system's ``totalprice`` is ignored.
        """
        return self.with_all(historical_price_lookup(prices)).totalled()

    def totalled(self) -> Sales:
        """Add ``total_price``. Requires ``product_price`` from an earlier lookup."""
        total = line_total(F.col("quantity"), F.col("product_price"), F.col("discount"))
        return self.adding(total_price=total)

    def adding(self, **columns: Column) -> Sales:
        """Add computed columns."""
        return replace(self, rows=self.rows.withColumns(columns))

    def with_all(self, *lookups: Lookup) -> Sales:
        """Add the columns of the given lookups, which share one shuffle of the sales."""
        # Salt hot keys (catch-all accounts, best sellers) when a dimension is too big to broadcast.
        salting = self.spread or SaltingSpec(like=self.staged, by="salesid")
        return replace(
            self, rows=lookup_all(self.rows, lookups, salting, as_many=self.staged)
        )


def build_facts(
    sales: Sales,
    price_lookup: Lookup,
    customers: DataFrame,
    employees: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Build ``FACT_FILE_SCHEMA`` rows from sales. ``price_lookup`` must provide ``sk_product``.

    Each sale joins to the dimension versions that were current after its own batch, regardless of
    its sale date or later dimension changes. Unmatched ids get a null surrogate key.
    """
    employee_lookup = _employee_lookup(
        version_periods(EMPLOYEE, employees, EMPLOYEE.key)
    )
    customer_lookup = _customer_lookup(
        version_periods(CUSTOMER, customers, CUSTOMER.key)
    )
    return (
        sales.with_all(price_lookup, employee_lookup, customer_lookup)
        .totalled()
        .adding(sk_date=calendar.key(F.col("salesdate")))
        .rows.selectExpr(
            "sk_date",
            "sk_customer",
            "sk_employee",
            "sk_product",
            "salesid as sales_id",
            "transactionnumber as transaction_no",
            f"cast(quantity as {FACT_SALES_SCHEMA['quantity']}) as quantity",
            "discount",
            "total_price",
            "batchid as insert_date",
            "if(sk_customer is null, customerid, null) as awaited_customer_id",
            "if(sk_employee is null, salespersonid, null) as awaited_employee_id",
            "if(sk_product is null, productid, null) as awaited_product_id",
        )
    )


def resolve_late_arriving_keys(
    facts: DataFrame,
    first_prices: DataFrame,
    customers: DataFrame,
    employees: DataFrame,
) -> DataFrame:
    """Resolve each late-arriving id to the key of its first dimension row, or null if it has none.

    A late-arriving product also backfills the price from ``first_prices`` (``product_id``,
    ``sk_product`` and the ``product_price`` after its first batch). Keys and prices resolved at
    load time are never changed. ``relinked`` lists the roles whose key changed.
    """
    first_versions = {
        "customer": _first_surrogate_keys(CUSTOMER, customers),
        "employee": _first_surrogate_keys(EMPLOYEE, employees),
        "product": first_prices.select("product_id", "sk_product", "product_price"),
    }
    salting = SaltingSpec(like=facts, by="sales_id")
    for role, dim_df in first_versions.items():
        renames = {f"{role}_id": f"awaited_{role}_id", f"sk_{role}": f"_first_{role}"}
        facts = lookup(
            facts,
            dim_df.withColumnsRenamed(renames),
            [f"awaited_{role}_id"],
            spread=salting,
        )
    key_exprs = {
        role: f"if(awaited_{role}_id is null, sk_{role}, _first_{role})"
        for role in ROLES
    }
    key_changed = {
        role: F.expr(f"not (sk_{role} <=> {key_exprs[role]})") for role in ROLES
    }
    quantity = F.col("quantity").cast("int")
    backfilled_total = line_total(quantity, F.col("product_price"), F.col("discount"))
    total = F.when(
        F.col("awaited_product_id").isNull(), F.col("total_price")
    ).otherwise(backfilled_total)
    updates = {f"sk_{role}": F.expr(key_exprs[role]) for role in ROLES}
    updates |= {"total_price": total, "relinked": matching_labels(key_changed)}
    return facts.withColumns(updates).selectExpr(*FACT_FILE_SCHEMA, "relinked")


def _first_surrogate_keys(
    dimension: VersionedDimension, versions: DataFrame
) -> DataFrame:
    # Surrogate keys increase with each batch, so an id's minimum key belongs to its first version.
    return versions.groupBy(dimension.id).agg(F.min(dimension.key).alias(dimension.key))


def repartition_for_write(facts: DataFrame, run_bits: int = _RUN_BITS) -> DataFrame:
    """Repartition facts by batch and id range to avoid writing a small file per task and batch.

    Sale ids are unique, so no group exceeds ``2 ** run_bits`` rows regardless of batch size.
    """
    with_id_range = facts.withColumn("_run", F.shiftright("sales_id", run_bits))
    return with_id_range.hint("rebalance", "insert_date", "_run").drop("_run")
