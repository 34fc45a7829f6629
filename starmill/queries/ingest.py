"""Ingestion and staging jobs for archives, batch folders, CSV records and raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.model.people import flatten_customers, flatten_employees
from starmill.operators.frames import union_all
from starmill.plans.staging import stage_batches, stage_raw_table, stage_source_files
from starmill.queries.inputs import (
    build_landing_manifest,
    scratch_input_root,
    scratch_loader,
    scratch_warehouse,
    staged_tables,
)
from starmill.schemas import (
    CUSTOMERS,
    EMPLOYEES,
    INITIAL_HIGH_WATER_MARK,
    PRODUCTS,
    SALES,
    SOURCES,
    Source,
)
from starmill.scratch import scratch_folder
from starmill.sources.archives import (
    inspect_archives,
    read_archive_lines,
    rejected_archives,
    unpack_archives,
)
from starmill.sources.csv_records import read_records
from starmill.sources.manifest import build_batch_queue
from starmill.sources.registry import parse_registry
from starmill.sources.tables import (
    SourceTables,
    read_input_archives,
    read_landing_lines,
    read_raw_tables,
)


def extract_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract input files from all archives, and list the written files and rejected archives."""
    archives = read_input_archives(spark, data_dir)
    return unpack_archives(archives, output or scratch_folder(spark, "unpacked")).drop(
        "stored_as"
    )


def scan_archive_lines(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Return the numbered lines of the input files in all valid archives.

    Rejected archives are logged and, if ``report`` is set, listed in a new Parquet folder there.
    """
    archives = read_input_archives(spark, data_dir)
    inventory = inspect_archives(archives)
    if report:
        rejected_archives(inventory).write.parquet(report)
    return read_archive_lines(archives, inventory)


def discover_batches(
    spark: SparkSession, data_dir: str, watermark: str | None = "2022-10-05"
) -> DataFrame:
    """List the batch folders and queue those after ``watermark`` (an ISO date or ``None``)."""
    files = read_landing_lines(spark, data_dir).select("path").distinct()
    return build_batch_queue(
        files, date.fromisoformat(watermark) if watermark else INITIAL_HIGH_WATER_MARK
    )


def batch_manifest(
    spark: SparkSession, data_dir: str, registry: str | None = None
) -> DataFrame:
    """Return each landed file's target table or skip reason, based on the JSON ``registry``."""
    manifest = build_landing_manifest(spark, data_dir, parse_registry(registry))
    routing_columns = ["status", "source", "table_name", "delimiter"]
    return manifest.select("path", "batchid", *routing_columns, "n_lines")


def scan_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV records of all sources, with ``fields`` as strings in schema order."""
    root = scratch_input_root(spark, data_dir)
    files = root.files(root.batches())
    return union_all(
        read_records(source, files).select(
            "path",
            "batchid",
            "source",
            F.array(*source.columns).alias("fields"),
            "surplus",
        )
        for source in SOURCES
    )


def _stage_files(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    loader = scratch_loader(spark, data_dir)
    return stage_source_files(loader.warehouse, source, loader.root)


def stage_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, cleaned records from all sales files, quarantining invalid records."""
    return _stage_files(spark, data_dir, SALES)


def stage_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, cleaned records from all product files, quarantining invalid records."""
    return _stage_files(spark, data_dir, PRODUCTS)


def stage_employee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, cleaned records from all employee files, quarantining invalid records."""
    return _stage_files(spark, data_dir, EMPLOYEES)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all batches in order and report the state of the staging tables after each batch."""
    loader = scratch_loader(spark, data_dir)
    return stage_batches(loader.warehouse, loader.root, loader.root.batches())


def _stage_table(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    raw = read_raw_tables(spark, data_dir)
    return stage_raw_table(scratch_warehouse(spark), source, raw[source])


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw sales, quarantining rows with a malformed date or missing id."""
    return _stage_table(spark, data_dir, SALES)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw products, quarantining rows with a malformed price or missing id."""
    return _stage_table(spark, data_dir, PRODUCTS)


def _stage_people(spark: SparkSession, data_dir: str, source: Source) -> SourceTables:
    people_df = _stage_table(spark, data_dir, source)
    staged = staged_tables(spark, data_dir)
    return staged.with_table(source, people_df)


def flatten_customer_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customers to geography from the same batch, quarantining rows with a missing id."""
    return flatten_customers(_stage_people(spark, data_dir, CUSTOMERS))


def flatten_employee_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join employees to geography from the same batch, quarantining invalid rows."""
    return flatten_employees(_stage_people(spark, data_dir, EMPLOYEES))
