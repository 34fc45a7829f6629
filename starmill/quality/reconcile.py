"""Reconciliation of source rows against load results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import matching_labels
from starmill.functions.money import MONEY_SUM, money_sum, unit_sum
from starmill.model.cleaning import validate_raw_rows
from starmill.model.facts import Sales, deduplicate_sales
from starmill.model.people import (
    CUSTOMER,
    EMPLOYEE,
    flatten_customers,
    flatten_employees,
)
from starmill.model.products import (
    deduplicate_categories,
    build_price_periods,
    product_states,
)
from starmill.model.star import Star
from starmill.operators.frames import union_all
from starmill.operators.history import classify_changes
from starmill.operators.joins import SaltingSpec, lookup, with_neighbouring_days
from starmill.schemas import (
    CATEGORIES,
    EMPLOYEES,
    INITIAL_HIGH_WATER_MARK,
    PRODUCTS,
    SALES,
)
from starmill.scratch import materialize
from starmill.sources.tables import SourceTables


def reconcile_batch_counts(raw_sales_df: DataFrame) -> DataFrame:
    """Break down each batch's row count into rejected, redelivered, duplicate and loaded rows.

    ``high_water_mark`` is the latest batch so far that added a fact. It lags behind the load log
    whenever a batch contains no new sales.
    """
    # Pre-aggregate by id and batch so each window partition has at most one row per batch.
    is_first = (
        "salesid is not null and batchid = min(batchid) over (partition by salesid)"
    )
    running_window = "over (order by batchid)"
    last_fact_batch = f"max(if(n_loaded > 0, batchid, null)) {running_window}"
    return (
        validate_raw_rows(raw_sales_df, SALES)
        .groupBy(F.expr("if(accepted, salesid, null) as salesid"), "batchid")
        .agg(F.count("*").alias("n"))
        .selectExpr("*", f"{is_first} as is_first")
        .groupBy("batchid")
        .agg(
            F.expr("sum(n) as n_delivered"),
            F.expr("sum(if(salesid is null, n, 0)) as n_set_aside"),
            F.expr(
                "sum(if(salesid is not null and not is_first, n, 0)) as n_redelivered"
            ),
            F.expr("sum(if(is_first, n - 1, 0)) as n_repeated"),
            F.expr("count_if(is_first) as n_loaded"),
        )
        .selectExpr(
            "*",
            f"sum(n_loaded) {running_window} as facts_so_far",
            f"coalesce({last_fact_batch}, date'{INITIAL_HIGH_WATER_MARK}') as high_water_mark",
        )
    )


def compare_pos_totals(staged: SourceTables) -> DataFrame:
    """Compare the warehouse's line totals with the reported point-of-sale totals, per batch."""
    prices_df = build_price_periods(product_states(staged[PRODUCTS]))
    facts_df = Sales.of(staged[SALES], up_to="totalprice").priced(prices_df).rows
    outcome = """case when total_price is null then 'unpriced'
        when totalprice is null then 'not_reported'
        when totalprice = total_price then 'equal'
        when totalprice > total_price then 'till_higher'
        else 'till_lower' end"""
    return facts_df.groupBy(
        F.expr("batchid as insert_date"), F.expr(f"{outcome} as outcome")
    ).agg(
        F.count("*").alias("n_sales"),
        money_sum("total_price").alias("warehouse_total"),
        money_sum("totalprice").alias("till_total"),
        F.expr(
            f"cast(max(abs(totalprice - total_price)) as {MONEY_SUM}) as largest_gap"
        ),
    )


def ignored_corrections(sales_df: DataFrame) -> DataFrame:
    """Return staged sales that a later batch resent with different values.

    The fact table is insert-only, so these corrections are never applied. The result has one row
    per sale and later batch, listing the ``changed_columns``.
    """
    value_columns = [name for name in SALES.columns if name != SALES.id]
    flags_df = sales_df.groupBy("salesid").agg(
        F.expr("min(batchid) < max(batchid) as resent")
    )
    resent_ids_df = materialize(flags_df.where("resent").select("salesid"))
    resent_df = materialize(
        lookup(sales_df, resent_ids_df, ["salesid"], "inner", SaltingSpec(sales_df))
    )
    loaded_df = deduplicate_sales(resent_df).selectExpr(
        "salesid",
        "batchid as insert_date",
        f"struct({', '.join(value_columns)}) as loaded",
    )
    change_flags = {
        name: F.expr(f"bool_or(not ({name} <=> loaded.{name}))")
        for name in value_columns
    }
    return (
        lookup(resent_df, loaded_df, ["salesid"], spread=SaltingSpec(resent_df))
        .where(
            f"batchid > insert_date and loaded != struct({', '.join(value_columns)})"
        )
        .groupBy(F.expr("salesid as sales_id"), "batchid", "insert_date")
        .agg(
            F.count("*").alias("n_rows"),
            matching_labels(change_flags).alias("changed_columns"),
        )
    )


def departed_employees(staged: SourceTables) -> DataFrame:
    """Return employees who are missing from the latest employee batch.

    A load never expires an absent employee, so their row stays current and sales still join to it.
    ``missing_since`` is the first employee batch after their last appearance, and ``n_sales_since``
    counts the facts attributed to them from that batch on.
    """
    employees_df = staged[EMPLOYEES]
    batch_ranges_df = employees_df.groupBy(F.expr("employeeid as employee_id")).agg(
        F.min("batchid").alias("first_listed"), F.max("batchid").alias("last_listed")
    )
    departed_df = (
        with_neighbouring_days(
            batch_ranges_df,
            "last_listed",
            employees_df.selectExpr("batchid as last_listed"),
        )
        .withColumnRenamed("next_day", "missing_since")
        .where("missing_since is not null")
    )
    facts_df = Sales.of(staged[SALES], up_to="salespersonid").rows
    sales_counts_df = facts_df.groupBy("salespersonid", "batchid").count()
    join_condition = F.expr("salespersonid = employee_id and batchid >= missing_since")
    return (
        departed_df.join(sales_counts_df, join_condition, "left")
        .groupBy("employee_id", "first_listed", "last_listed", "missing_since")
        .agg(unit_sum("count").alias("n_sales_since"))
    )


def arrival_lags(star: Star) -> DataFrame:
    """Summarize the lag between sale date and load date for each batch.

    A sale is late if it is dated on or before the previous batch with facts, which should have
    included it. Lag metrics exclude future-dated sales.
    """
    date_columns = ["insert_date", "sale_date"]
    daily_counts_df = materialize(
        star.sales(*date_columns).groupBy(*date_columns).count()
    )
    return (
        with_neighbouring_days(daily_counts_df, "insert_date")
        .withColumn(
            "lag", F.when(F.expr("sale_date <= insert_date"), F.datediff(*date_columns))
        )
        .groupBy("insert_date")
        .agg(
            F.expr("sum(count) as n_sales"),
            F.expr("sum(if(sale_date is null, count, 0)) as n_undated"),
            F.expr("sum(if(sale_date > insert_date, count, 0)) as n_future"),
            F.expr("sum(if(sale_date <= previous_day, count, 0)) as n_late"),
            F.expr("max(lag) as max_lag_days"),
            F.expr(
                "sum(lag * count) / sum(if(lag is null, null, count)) as mean_lag_days"
            ),
        )
    )


def dimension_churn(staged: SourceTables) -> DataFrame:
    """Count new, changed, unchanged and absent keys per dimension and batch.

    A batch that changes most keys usually indicates a missing lookup file rather than real updates.
    """
    states_df = product_states(
        staged[PRODUCTS], deduplicate_categories(staged[CATEGORIES])
    )
    dimension_inputs = {
        "dim_product": (
            states_df.withColumnRenamed("insert_date", "batchid"),
            "product_id",
            ["product_name", "product_price", "category_id", "category_name"],
        ),
        "dim_customer": (flatten_customers(staged), CUSTOMER.id, CUSTOMER.attributes),
        "dim_employee": (flatten_employees(staged), EMPLOYEE.id, EMPLOYEE.attributes),
    }
    changes_df = union_all(
        classify_changes(df, id_column, tracked_columns).selectExpr(
            f"'{name}' as dimension", "batchid", "change"
        )
        for name, (df, id_column, tracked_columns) in dimension_inputs.items()
    )
    change_types = ("new", "changed", "unchanged")
    running_window = "over (partition by dimension order by batchid)"
    return (
        changes_df.groupBy("dimension", "batchid")
        .agg(
            *[
                F.expr(f"count_if(change = '{change}') as n_{change}")
                for change in change_types
            ]
        )
        .selectExpr(
            "*",
            f"sum(n_new) {running_window} - n_new - n_changed - n_unchanged as n_absent",
            # Product changes overwrite (SCD Type 1); customer/employee changes add a row (Type 2).
            f"sum(n_new + if(dimension = 'dim_product', 0, n_changed)) {running_window} as rows_after",
        )
    )
