"""Jobs that build a new warehouse from the raw tables and apply corrections to it."""

from __future__ import annotations

import logging
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.model.calendar import Calendar
from starmill.model.people import CUSTOMER, EMPLOYEE, flatten_customers
from starmill.model.products import assign_new_product_keys
from starmill.model.star import DerivedStar
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.frames import local_frame, union_all
from starmill.operators.history import VersionedDimension, with_new_keys
from starmill.plans.calendar import UNCOVERED_DATES, rebuild_calendar
from starmill.plans.export import (
    control_totals,
    export_raw_tables,
    export_sales,
    profile_staging_tables,
)
from starmill.plans.offers import AppendResult, try_append_each_batch
from starmill.plans.restate import repair_keys, roll_back
from starmill.plans.staging import append_to_staging
from starmill.plans.summaries import refresh_daily_product_sales
from starmill.plans.table_load import load_dimensions, load_star, seed_dimension
from starmill.plans.warehouse import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    FACT_SALES,
    STAR_VIEW,
    Warehouse,
    set_up_warehouse,
)
from starmill.quality.warehouse import constraint_report, star_contents, table_sizes
from starmill.queries.inputs import published_facts, scratch_warehouse, staged_tables
from starmill.schemas import CATEGORIES, CITIES, COUNTRIES, PRODUCTS, SALES
from starmill.session import run_concurrently
from starmill.sources.database import DatabaseConfig
from starmill.sources.tables import read_raw_tables

log = logging.getLogger(__name__)

_APPEND_RESULT_SCHEMA = {
    "batchid": "date",
    "attempt": "int",
    "status": "string",
    "n_offered": "bigint",
    "n_clashes": "bigint",
    "oldest_clash": "date",
    "fact_rows": "bigint",
    "revenue": "decimal(38,2)",
}


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage lookups in a new warehouse, then report table sizes after a setup rerun and a reset."""
    warehouse = scratch_warehouse(spark)
    raw = read_raw_tables(spark, data_dir)
    append_to_staging(
        warehouse, {source: raw[source] for source in (CATEGORIES, CITIES, COUNTRIES)}
    )
    after_rerun = table_sizes(set_up_warehouse(spark, warehouse.location))
    after_reset = table_sizes(set_up_warehouse(spark, warehouse.location, reset=True))
    return after_rerun.withColumnRenamed("n_rows", "rows_kept").join(
        after_reset.withColumnRenamed("n_rows", "rows_after_reset"),
        ["namespace", "table_name", "column_names"],
    )


def export_staging_to_database(
    spark: SparkSession, data_dir: str, database: DatabaseConfig | None = None
) -> DataFrame:
    """Export cleaned sales twice to simulate a rerun, and return the database's control totals."""
    warehouse = scratch_warehouse(spark)
    database = database or DatabaseConfig.of_session(spark)
    sales = staged_tables(spark, data_dir)[SALES]
    export_sales(warehouse, sales, database)
    return control_totals(export_sales(warehouse, sales, database))


def stage_sources_in_database(
    spark: SparkSession, data_dir: str, database: DatabaseConfig | None = None
) -> DataFrame:
    """Export all seven sources twice to simulate a rerun, and profile the database tables."""
    warehouse = scratch_warehouse(spark)
    database = database or DatabaseConfig.of_session(spark)
    raw = read_raw_tables(spark, data_dir)
    export_raw_tables(warehouse, raw, database)
    export_raw_tables(warehouse, raw, database)
    return profile_staging_tables(spark, database)


def build_dim_time(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2000-01-01",
    end_date: str = "2100-12-31",
) -> DataFrame:
    """Rebuild and return the date dimension; out-of-range sale dates are stored and logged."""
    warehouse = scratch_warehouse(spark)
    calendar = Calendar(date.fromisoformat(start_date), date.fromisoformat(end_date))
    dim_time = rebuild_calendar(
        warehouse, calendar, staged_tables(spark, data_dir)[SALES]
    )
    if uncovered := sorted(
        str(day) for day, _ in warehouse.read(UNCOVERED_DATES).collect()
    ):
        log.warning("sale dates outside the calendar: %s", ", ".join(uncovered))
    return dim_time


def _load_dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = scratch_warehouse(spark)
    load_dimensions(warehouse, staged_tables(spark, data_dir), [name])
    return warehouse.read(name)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into the product dimension and return it."""
    return _load_dimension(spark, data_dir, DIM_PRODUCT)


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into the SCD Type 2 customer dimension and return one row per version."""
    return _load_dimension(spark, data_dir, DIM_CUSTOMER)


def load_dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches into the SCD Type 2 employee dimension and return one row per version."""
    return _load_dimension(spark, data_dir, DIM_EMPLOYEE)


def _build_loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    load_star(warehouse, staged_tables(spark, data_dir))
    return warehouse


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and return the stored facts with their dimensions' natural keys."""
    return published_facts(_build_loaded_warehouse(spark, data_dir))


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches and register a view of the facts with their dimension attributes."""
    _build_loaded_warehouse(spark, data_dir).register_star_view()
    return spark.table(STAR_VIEW)


def check_warehouse_constraints(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Audit a star schema's unique keys, foreign keys and current versions.

    Checks the existing warehouse at ``location`` if given, or a new one loaded with all batches.
    """
    warehouse = (
        Warehouse(spark, location)
        if location
        else _build_loaded_warehouse(spark, data_dir)
    )
    return constraint_report(warehouse)


def publish_checked_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append each sales batch, including redeliveries, and report each attempt's result."""
    warehouse = scratch_warehouse(spark)
    staged = staged_tables(spark, data_dir)
    load_dimensions(warehouse, staged)

    def build_result_row(batch: date, attempt: int, result: AppendResult) -> tuple:
        status, conflict_stats = "published", (0, None)
        if result.violations is not None:
            status = "refused"
            conflict_stats = result.violations.agg(
                F.count("stored_on"), F.min("stored_on")
            ).first()
        fact_totals = (result.facts.n_rows, result.facts.amount)
        return batch, attempt, status, result.n_offered, *conflict_stats, *fact_totals

    rows = [
        build_result_row(batch, attempt, result)
        for batch, group in groupby(
            try_append_each_batch(warehouse, staged[SALES]), itemgetter(0)
        )
        for attempt, (_, result) in enumerate(group, start=1)
    ]
    return local_frame(spark, rows, _APPEND_RESULT_SCHEMA)


def repair_late_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, then repair and return the facts affected by late-arriving dimensions."""
    return repair_keys(_build_loaded_warehouse(spark, data_dir))


def rollback_to_batch(
    spark: SparkSession, data_dir: str, batch: str = "2022-04-19"
) -> DataFrame:
    """Load all batches, roll back those after ``batch``, and return the remaining rows."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    roll_back(warehouse, date.fromisoformat(batch))
    return star_contents(warehouse)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gapless surrogate keys a load assigns to product, customer and employee rows."""
    staged = staged_tables(spark, data_dir)
    star = DerivedStar(staged)

    def assign_product_keys() -> DataFrame:
        keys = assign_new_product_keys(staged[PRODUCTS])
        return keys.selectExpr(
            "'dim_product'", "product_id", "first_batch", "sk_product"
        )

    def assign_scd_keys(
        name: str, dimension: VersionedDimension, versions: DataFrame
    ) -> DataFrame:
        keys = with_new_keys(dimension, versions.select(dimension.id, "start_date"))
        return keys.selectExpr(f"'{name}'", dimension.id, "start_date", dimension.key)

    dimension_keys = run_concurrently(
        spark,
        assign_product_keys,
        lambda: assign_scd_keys("dim_customer", CUSTOMER, star.customers),
        lambda: assign_scd_keys("dim_employee", EMPLOYEE, star.employees),
    )
    columns = ("dimension", "natural_id", "first_batch", "surrogate_key")
    return union_all(keys.toDF(*columns) for keys in dimension_keys)


def seed_dimension_with_defaults(
    spark: SparkSession, data_dir: str, today: str | None = "2022-12-01"
) -> DataFrame:
    """Seed the customer dimension using only each customer's latest name and address."""
    customers = flatten_customers(staged_tables(spark, data_dir)).select(
        "customer_id",
        "batchid",
        "customer_first_name",
        "customer_last_name",
        "customer_address",
    )
    latest = deduplicate_by_key(customers, ["customer_id"], [F.desc("batchid")]).drop(
        "batchid"
    )
    warehouse = scratch_warehouse(spark)
    seed_dimension(
        warehouse, DIM_CUSTOMER, latest, date.fromisoformat(today) if today else None
    )
    return warehouse.read(DIM_CUSTOMER)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all batches, aggregate the first half by day and product, then merge in the rest."""
    warehouse = _build_loaded_warehouse(spark, data_dir)
    batches = warehouse.snapshot()[FACT_SALES].days("insert_date")
    if initial_batches := batches[: len(batches) // 2]:
        refresh_daily_product_sales(warehouse, through=initial_batches[-1])
    return refresh_daily_product_sales(warehouse)
