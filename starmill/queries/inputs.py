"""Shared inputs and setup helpers for the predefined jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.model.cleaning import clean_tables
from starmill.model.star import NATURAL_KEY_COLUMNS, DerivedStar
from starmill.plans.folder_load import FolderLoader
from starmill.plans.warehouse import Warehouse, set_up_warehouse
from starmill.schemas import FACT_SALES_SCHEMA
from starmill.scratch import scratch_folder
from starmill.session import run_concurrently
from starmill.sources.input_root import InputRoot
from starmill.sources.landing import restore_input_root
from starmill.sources.manifest import summarize_files, route_files
from starmill.sources.registry import DEFAULT_REGISTRY, Registry
from starmill.sources.tables import SourceTables, read_landing_lines, read_raw_tables


def staged_tables(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read and clean the raw tables."""
    return clean_tables(read_raw_tables(spark, data_dir))


def derived_star(spark: SparkSession, data_dir: str) -> DerivedStar:
    """Derive the star schema that loading all batches of the raw tables would produce."""
    return DerivedStar(staged_tables(spark, data_dir))


def build_landing_manifest(
    spark: SparkSession, data_dir: str, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Return one row per file in the landing table, with its metadata and routing."""
    return route_files(summarize_files(read_landing_lines(spark, data_dir)), registry)


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a temporary warehouse that exists for the lifetime of the application."""
    return set_up_warehouse(spark, scratch_folder(spark, "warehouse"))


def scratch_input_root(spark: SparkSession, data_dir: str) -> InputRoot:
    """Write the landing table out as files under a temporary input root."""
    return restore_input_root(
        read_landing_lines(spark, data_dir), scratch_folder(spark, "input")
    )


def scratch_loader(
    spark: SparkSession, data_dir: str, quarantine: bool = False
) -> FolderLoader:
    """Create a loader that reads from ``scratch_input_root`` into a ``scratch_warehouse``."""
    warehouse, root = run_concurrently(
        spark,
        lambda: scratch_warehouse(spark),
        lambda: scratch_input_root(spark, data_dir),
    )
    return FolderLoader(warehouse, root, quarantine)


def published_facts(warehouse: Warehouse) -> DataFrame:
    """Return the stored facts with the natural keys and start dates of their dimension rows."""
    return warehouse.star().sales(*FACT_SALES_SCHEMA, *NATURAL_KEY_COLUMNS)
