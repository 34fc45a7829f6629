"""Streams that incrementally update small summary tables for dashboards and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmill.analytics.measures import n_sales, revenue, net_units
from starmill.functions.parsing import COMPACT_DATE
from starmill.model.cleaning import clean
from starmill.model.facts import Sales
from starmill.model.products import build_price_periods, product_states
from starmill.plans.extents import StatsColumns, read_rows_by_key, compute_missing_stats
from starmill.plans.snapshot import Snapshot, Table
from starmill.plans.summaries import Summary, merge_summary, read_summary
from starmill.plans.warehouse import Warehouse
from starmill.schemas import SALES, Schema
from starmill.streaming.sink import build_warehouse_writer

DAILY_SALES = Summary(
    "live.daily_sales",
    keys={"sale_date": "date"},
    measures={
        "n_sales": ("bigint", "sum"),
        "units": ("bigint", "sum"),
        "revenue": ("decimal(38,2)", "sum"),
        "n_batches": ("bigint", "sum"),
        "last_batch": ("date", "max"),
    },
)

# Deduplication state: sales already processed for DAILY_SALES, to prevent double counting.
COUNTED_SALES_TABLE = "live.counted_sales"
_COUNTED_SALES_SCHEMA: Schema = {
    "sales_id": "bigint",
    "sale_date": "date",
    "quantity": "int",
    "total_price": "decimal(18,2)",
    "batchid": "date",
}

_QUALITY_COUNT_COLUMNS = (
    "n_rows",
    "n_missing_id",
    "n_bad_date",
    "n_no_date",
    "n_unknown_product",
    "n_unusable",
)
SALES_QUALITY = Summary(
    "live.sales_quality",
    keys={"batchid": "date"},
    measures={name: ("bigint", "sum") for name in _QUALITY_COUNT_COLUMNS},
)


def maintain_daily_sales(
    warehouse: Warehouse, raw_sales_df: DataFrame, products_df: DataFrame
) -> DataStreamWriter:
    """Update ``DAILY_SALES`` from raw sales that arrive in complete batches, in date order.

    Sales are deduplicated and priced from the staged ``products_df`` as in a regular load. A
    late-arriving sale updates the totals for its sale date, with no limit on lateness.
    """
    price_periods = build_price_periods(product_states(products_df))

    def apply_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        counted_sales = snapshot.tables.get(
            COUNTED_SALES_TABLE, Table(_COUNTED_SALES_SCHEMA)
        )
        sales_df = clean(batch_df, SALES)
        existing_df = read_rows_by_key(
            warehouse.read, counted_sales, "sales_id", sales_df.select("salesid")
        )
        new_sales = Sales.of(sales_df, up_to="salesdate").without(existing_df)
        column_renames = {"salesid": "sales_id", "salesdate": "sale_date"}
        priced_df = new_sales.priced(price_periods).rows.withColumnsRenamed(
            column_renames
        )
        appended = warehouse.write(
            COUNTED_SALES_TABLE, priced_df.selectExpr(*_COUNTED_SALES_SCHEMA)
        )
        totals_df = (
            warehouse.read(appended)
            .where("sale_date is not null")
            .groupBy("sale_date")
            .agg(
                n_sales(),
                net_units(),
                revenue(),
                F.expr("bigint(size(collect_set(batchid))) as n_batches"),
                F.max("batchid").alias("last_batch"),
            )
        )
        draft = merge_summary(warehouse, snapshot, DAILY_SALES, totals_df)
        stats_targets = {
            COUNTED_SALES_TABLE: (
                counted_sales + appended,
                StatsColumns("sales_id", "batchid"),
            )
        }
        return draft.with_tables(compute_missing_stats(warehouse.read, stats_targets))

    return build_warehouse_writer(warehouse, "daily_sales", raw_sales_df, apply_batch)


def maintain_sales_quality(
    warehouse: Warehouse, raw_sales_df: DataFrame, raw_products_df: DataFrame
) -> DataStreamWriter:
    """Update the data quality counts in ``SALES_QUALITY`` from raw sales arriving in any order."""
    first_seen_df = raw_products_df.groupBy("productid").agg(
        F.min("batchid").alias("known_since")
    )
    sale_date = F.col("salesdate")
    is_missing_id = F.col("salesid").isNull()
    unknown_product_sql = (
        "productid is not null and (known_since is null or known_since > batchid)"
    )

    def apply_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        # Pre-aggregate to one row per product and batch so that best sellers don't skew the join.
        counts_df = (
            batch_df.withColumn("bad_date", COMPACT_DATE.is_malformed(sale_date))
            .groupBy("batchid", "productid")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(is_missing_id).alias("n_missing_id"),
                F.count_if("bad_date").alias("n_bad_date"),
                F.count_if(COMPACT_DATE.is_blank(sale_date)).alias("n_no_date"),
                F.count_if(is_missing_id | F.col("bad_date")).alias("n_unusable"),
            )
            .join(first_seen_df, "productid", "left")
            .selectExpr(
                "*", f"if({unknown_product_sql}, n_rows, 0) as n_unknown_product"
            )
        )
        return merge_summary(warehouse, snapshot, SALES_QUALITY, counts_df)

    return build_warehouse_writer(warehouse, "sales_quality", raw_sales_df, apply_batch)


def get_sales_quality_alerts(
    warehouse: Warehouse, max_unusable_ratio: float
) -> DataFrame:
    """Return per-batch counts, with ``alert`` set where the unusable ratio exceeds the limit."""
    counts_df = read_summary(warehouse, SALES_QUALITY)
    return counts_df.selectExpr(
        "*", f"n_unusable > n_rows * {max_unusable_ratio} as alert"
    )
