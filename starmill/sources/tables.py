"""Readers for source data delivered as Parquet tables in a single folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from starmill.schemas import Schema, Source, to_ddl

LANDING_LINES_SCHEMA: Schema = {
    "path": "string",
    "line_no": "bigint",
    "line": "string",
    "arrived_at": "timestamp_ntz",
}
INPUT_ARCHIVES_SCHEMA: Schema = {"archive_name": "string", "content": "binary"}


class SourceTables:
    """Lazily loaded DataFrames keyed by source, e.g. ``tables[SALES]``."""

    def __init__(self, load_table: Callable[[Source], DataFrame]) -> None:
        self._open = cache(load_table)

    def __getitem__(self, source: Source) -> DataFrame:
        return self._open(source)

    def where(self, condition: Column) -> SourceTables:
        """Return a copy with every table filtered by ``condition``, usually on ``batchid``."""
        return SourceTables(lambda source: self[source].where(condition))

    def with_table(self, target_source: Source, df: DataFrame) -> SourceTables:
        """Return a copy with the table for ``target_source`` replaced by ``df``."""
        return SourceTables(
            lambda source: df if source is target_source else self[source]
        )


def _read_parquet_table(
    spark: SparkSession, folder: str, name: str, schema: Schema
) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(f"{folder}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Read the seven raw tables: uncleaned records split into columns, with a batch date."""
    return SourceTables(
        lambda source: _read_parquet_table(
            spark, folder, source.raw_table, source.raw_schema
        )
    )


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landing table, which stores an input root as one row per line of each file."""
    return _read_parquet_table(spark, folder, "landing_lines", LANDING_LINES_SCHEMA)


def read_input_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of input ZIP files, with one row per archive."""
    return _read_parquet_table(spark, folder, "input_archives", INPUT_ARCHIVES_SCHEMA)
