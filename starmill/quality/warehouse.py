"""Data quality audits for a persisted warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.money import MONEY, MONEY_SUM, money_sum
from starmill.operators.constraints import judge_keys
from starmill.operators.frames import local_frame, union_all
from starmill.plans.snapshot import Snapshot
from starmill.plans.star_steps import CONSTRAINTS, with_constraints
from starmill.plans.warehouse import (
    FACT_SALES,
    PRODUCT_STATES,
    PUBLIC_TABLES,
    Warehouse,
)


def table_sizes(warehouse: Warehouse, snapshot: Snapshot | None = None) -> DataFrame:
    """Return ``namespace``, ``table_name``, ``column_names`` and ``n_rows`` per public table."""
    snapshot = snapshot or warehouse.snapshot()

    def describe_table(name: str) -> DataFrame:
        df = warehouse.read(snapshot[name])
        namespace, table = name.split(".")
        return df.selectExpr(
            f"'{namespace}' as namespace",
            f"'{table}' as table_name",
            f"split('{','.join(df.columns)}', ',') as column_names",
            "count(*) as n_rows",
        )

    return union_all(map(describe_table, PUBLIC_TABLES))


def catalog_table_totals(spark: SparkSession) -> DataFrame:
    """Summarize each public table through the SQL catalog, where it must already be registered.

    Returns:
        The columns of ``table_sizes``, the table's ``last_batch``, and the sum of its ``amount``.
    """

    def select_audit_columns(name: str) -> DataFrame:
        df = spark.table(name)
        date_cols = {"batchid", "start_date", "insert_date"}.intersection(df.columns)
        sum_cols = {"totalprice", "price", "product_price", "total_price"}.intersection(
            df.columns
        )
        literals = [f"'{part}'" for part in (*name.split("."), ",".join(df.columns))]
        metrics = [
            f"date({min(date_cols, default='null')})",
            min(sum_cols, default="null"),
        ]
        # A zero-count placeholder row keeps empty tables in the result without affecting totals.
        placeholder = spark.sql(f"select {', '.join(literals)}, 0, null, null")
        return df.selectExpr(*literals, "1", *metrics).union(placeholder).toDF(*columns)

    columns = ("namespace", "table_name", "names", "n", "day", "amount")
    return (
        union_all(map(select_audit_columns, PUBLIC_TABLES))
        .groupBy("namespace", "table_name", "names")
        .agg(F.sum("n"), F.max("day"), money_sum("amount"))
        .withColumn("names", F.split("names", ","))
        .toDF(
            "namespace", "table_name", "column_names", "n_rows", "last_batch", "amount"
        )
    )


def constraint_report(warehouse: Warehouse) -> DataFrame:
    """Validate key constraints on the full published star schema; loads check only their writes.

    Returns:
        One row per ``constraint_name`` with ``n_keys`` (defined keys), ``n_pointers`` (referencing
        facts, or closed versions for a ``current_`` constraint), ``n_violations`` and ``passed``.
    """
    snapshot = warehouse.snapshot()
    return (
        judge_keys(
            with_constraints(warehouse, {name: snapshot[name] for name in CONSTRAINTS})
        )
        .groupBy(F.col("constraint").alias("constraint_name"))
        .agg(
            F.expr("count_if(n_defined > 0) as n_keys"),
            F.expr("sum(n_rows - n_defined) as n_pointers"),
            F.expr("count(problem) as n_violations"),
            F.expr("count(problem) = 0 as passed"),
        )
    )


def star_contents(warehouse: Warehouse, snapshot: Snapshot | None = None) -> DataFrame:
    """Return the natural key, dates and amount of every product, customer, employee and fact row.

    Surrogate keys are excluded, so two warehouses in the same state return identical rows
    regardless of how they were loaded.
    """
    star = warehouse.star(snapshot)
    null_date = "date(null)"
    null_amount = f"cast(null as {MONEY})"
    projections = {
        "dim_product": (
            star.products,
            "product_id",
            "insert_date",
            null_date,
            "product_price",
        ),
        "dim_customer": (
            star.customers,
            "customer_id",
            "start_date",
            "end_date",
            null_amount,
        ),
        "dim_employee": (
            star.employees,
            "employee_id",
            "start_date",
            "end_date",
            null_amount,
        ),
        "fact_sales": (star.facts, "sales_id", "insert_date", null_date, "total_price"),
    }
    output_columns = ("table_name", "natural_id", "from_date", "end_date", "amount")
    return union_all(
        df.selectExpr(f"'{table}'", *exprs).toDF(*output_columns)
        for table, (df, *exprs) in projections.items()
    )


_ROW_COUNTS = {
    "product_rows": "dim_product",
    "customer_rows": "dim_customer",
    "employee_rows": "dim_employee",
    "fact_rows": "fact_sales",
}


def _totals(contents: DataFrame, group_col: str) -> DataFrame:
    counts = [
        f"count_if(table_name = '{table}') as {name}"
        for name, table in _ROW_COUNTS.items()
    ]
    revenue = money_sum("if(table_name = 'fact_sales', amount, null)").alias("revenue")
    return contents.groupBy(group_col).agg(*map(F.expr, counts), revenue)


def star_totals(
    warehouse: Warehouse, snapshots: dict[int, Snapshot], label_col: str
) -> DataFrame:
    """Return row counts and revenue per snapshot, with its ``snapshots`` key in ``label_col``.

    Uses the folder statistics recorded at publish time, so no table is scanned.
    """
    rows = [
        (
            label,
            *(snap[f"dm.{t}"].n_rows for t in _ROW_COUNTS.values()),
            snap[FACT_SALES].amount,
        )
        for label, snap in snapshots.items()
    ]
    schema = {
        label_col: "int",
        **dict.fromkeys(_ROW_COUNTS, "bigint"),
        "revenue": MONEY_SUM,
    }
    return local_frame(warehouse.spark, rows, schema)


def load_history(warehouse: Warehouse) -> DataFrame:
    """Return record counts, cumulative dimension sizes and added facts for each loaded batch."""
    snapshot = warehouse.snapshot()
    # A product row holds its latest batch date, but must be counted from its first batch.
    products = (
        warehouse.read(snapshot[PRODUCT_STATES])
        .groupBy("product_id")
        .agg(F.min("insert_date").alias("from_date"))
        .selectExpr("'dim_product' as table_name", "from_date")
    )
    other_tables = star_contents(warehouse, snapshot).where(
        "table_name != 'dim_product'"
    )
    increments = _totals(
        other_tables.unionByName(products, allowMissingColumns=True), "from_date"
    )
    dim_cols = ("product_rows", "customer_rows", "employee_rows")
    return (
        warehouse.load_log(snapshot)
        .join(increments.withColumnRenamed("from_date", "batchid"), "batchid", "full")
        .selectExpr(
            "batchid",
            "n_staged",
            "n_quarantined",
            *[
                f"coalesce(sum({col}) over (order by batchid), 0) as {col}"
                for col in dim_cols
            ],
            "coalesce(fact_rows, 0) as facts_added",
            "coalesce(revenue, 0) as revenue_added",
        )
        .where("n_staged is not null")
    )
