"""Streaming jobs that replay the source data, restarting the query between triggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.folder_load import FolderLoader
from starmill.plans.summaries import read_summary
from starmill.plans.table_load import load_dimensions
from starmill.plans.warehouse import DIM_CUSTOMER, DIM_PRODUCT
from starmill.quality.warehouse import load_history
from starmill.queries.inputs import published_facts, scratch_warehouse, staged_tables
from starmill.schemas import CUSTOMERS, PRODUCTS, SALES
from starmill.sources.tables import read_landing_lines, read_raw_tables
from starmill.streaming import loads, monitors
from starmill.streaming.replay import replay_input_root, replay_table


def stream_batch_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batch folders on arrival, quarantining invalid records, and return the load history."""
    warehouse = scratch_warehouse(spark)
    replay_input_root(
        read_landing_lines(spark, data_dir),
        lambda root: loads.watch_input_root(
            FolderLoader(warehouse, root, quarantine=True)
        ),
    )
    return load_history(warehouse)


def stream_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all product rows in arbitrary order and return the product dimension."""
    warehouse = scratch_warehouse(spark)
    lookups = staged_tables(spark, data_dir)
    replay_table(
        read_raw_tables(spark, data_dir)[PRODUCTS],
        PRODUCTS,
        lambda stream_df: loads.maintain_dimension(
            warehouse, PRODUCTS, stream_df, lookups
        ),
        whole_batches=False,
    )
    return warehouse.read(DIM_PRODUCT)


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all customer batches and return the customer dimension."""
    warehouse = scratch_warehouse(spark)
    lookups = staged_tables(spark, data_dir)
    replay_table(
        read_raw_tables(spark, data_dir)[CUSTOMERS],
        CUSTOMERS,
        lambda stream_df: loads.maintain_dimension(
            warehouse, CUSTOMERS, stream_df, lookups
        ),
    )
    return warehouse.read(DIM_CUSTOMER)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales batches against fully loaded dimensions and return the facts."""
    warehouse = scratch_warehouse(spark)
    load_dimensions(warehouse, staged_tables(spark, data_dir))
    sales = read_raw_tables(spark, data_dir)[SALES]
    replay_table(
        sales, SALES, lambda stream_df: loads.maintain_facts(warehouse, stream_df)
    )
    return published_facts(warehouse)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all sales batches and return the incrementally maintained daily totals."""
    warehouse = scratch_warehouse(spark)
    products = staged_tables(spark, data_dir)[PRODUCTS]
    replay_table(
        read_raw_tables(spark, data_dir)[SALES],
        SALES,
        lambda stream_df: monitors.maintain_daily_sales(warehouse, stream_df, products),
    )
    return read_summary(warehouse, monitors.DAILY_SALES)


def stream_quality_counts(
    spark: SparkSession, data_dir: str, max_error_rate: float = 0.005
) -> DataFrame:
    """Stream all sales rows in arbitrary order and return error counts and alerts per batch."""
    warehouse = scratch_warehouse(spark)
    raw = read_raw_tables(spark, data_dir)
    replay_table(
        raw[SALES],
        SALES,
        lambda stream_df: monitors.maintain_sales_quality(
            warehouse, stream_df, raw[PRODUCTS]
        ),
        whole_batches=False,
    )
    return monitors.get_sales_quality_alerts(warehouse, max_error_rate)
