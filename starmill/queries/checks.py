"""Data quality checks and reconciliation jobs for the source data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.quality import files, raw_tables, reconcile
from starmill.queries.inputs import (
    derived_star,
    build_landing_manifest,
    scratch_loader,
    staged_tables,
)
from starmill.schemas import SALES
from starmill.sources.tables import read_raw_tables


def validate_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every CSV record without loading it, and count errors per file, column and rule."""
    loader = scratch_loader(spark, data_dir)
    return files.count_validation_errors(
        files.validate_batches(loader.warehouse, loader.root, loader.root.batches())
    )


def audit_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each file's header."""
    return files.header_drift(build_landing_manifest(spark, data_dir))


def find_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that landed after a later batch had started arriving."""
    return files.late_files(build_landing_manifest(spark, data_dir))


def check_required_sources(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("cities", "countries", "sales"),
) -> DataFrame:
    """Check that each batch has a file for every ``required`` source."""
    return files.source_coverage(build_landing_manifest(spark, data_dir), required)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each batch, whether exact duplicates or conflicting rows."""
    return raw_tables.find_duplicate_keys(read_raw_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank values per table, batch and column."""
    return raw_tables.missing_values(read_raw_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching master data at the time their batch is loaded."""
    return raw_tables.find_orphan_keys(read_raw_tables(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are malformed or exceed the star schema's length limits."""
    return raw_tables.domain_violations(read_raw_tables(spark, data_dir))


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find customers, products and salespeople with at least ``min_share`` of the raw sales."""
    sales = read_raw_tables(spark, data_dir)[SALES]
    return raw_tables.heavy_keys(
        sales, ["customerid", "productid", "salespersonid"], min_share
    )


def reconcile_sales_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, redelivered, duplicate and loaded sales rows per batch."""
    return reconcile.reconcile_batch_counts(read_raw_tables(spark, data_dir)[SALES])


def reconcile_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare warehouse line totals with point-of-sale totals per batch."""
    return reconcile.compare_pos_totals(staged_tables(spark, data_dir))


def find_ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that were redelivered with different values."""
    return reconcile.ignored_corrections(staged_tables(spark, data_dir)[SALES])


def find_departed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees dropped from the source but still current, and their subsequent sales."""
    return reconcile.departed_employees(staged_tables(spark, data_dir))


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and the number of undated and future-dated sales per batch."""
    return reconcile.arrival_lags(derived_star(spark, data_dir))


def dimension_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, changed, unchanged and absent keys per dimension and batch."""
    return reconcile.dimension_churn(staged_tables(spark, data_dir))
