"""File manifest for an input root: batch discovery and routing of files to staging tables.

An input root contains one folder per batch, named ``yyyyMMdd``, with files named
``yyyyMMdd.<source>.csv`` at any depth. These functions take a DataFrame with one row per ``path``,
relative to the root.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.csv_fields import (
    BYTE_ORDER_MARK,
    strip_byte_order_mark,
    strip_carriage_return,
)
from starmill.functions.dates import date_literal
from starmill.functions.parsing import COMPACT_DATE
from starmill.schemas import INITIAL_HIGH_WATER_MARK, SOURCES
from starmill.sources.registry import DEFAULT_REGISTRY, Registry


def summarize_files(lines_df: DataFrame) -> DataFrame:
    """Summarize a table of lines as one row per file, using a single aggregation.

    Returns:
        ``path``, ``n_lines``, ``arrived_at`` (latest line arrival time), ``header`` (first
        non-empty line, or null) and ``n_records`` (number of non-empty lines after the header).
    """
    text = F.col("text")
    file_stats_df = (
        lines_df.withColumn("text", strip_carriage_return(F.col("line")))
        .groupBy("path")
        .agg(
            F.count("*").alias("n_lines"),
            F.max("arrived_at").alias("arrived_at"),
            F.min("line_no").alias("first_no"),
            F.min(F.when(text == BYTE_ORDER_MARK, F.col("line_no"))).alias(
                "lone_mark_no"
            ),
            F.count_if(text != "").alias("n_filled"),
            F.min(
                F.when(~text.isin("", BYTE_ORDER_MARK), F.struct("line_no", text))
            ).alias("top"),
        )
    )
    # A first line containing only a byte order mark also counts as empty.
    n_records = F.expr("greatest(n_filled - int(lone_mark_no <=> first_no) - 1, 0)")
    header = F.when(
        F.expr("top.line_no = first_no"), strip_byte_order_mark(F.col("top.text"))
    )
    return file_stats_df.select(
        "path",
        "n_lines",
        "arrived_at",
        header.otherwise(F.col("top.text")).alias("header"),
        n_records.alias("n_records"),
    )


def _top_level_folder(path: Column) -> Column:
    return F.when(path.contains("/"), F.substring_index(path, "/", 1))


def parse_batch_date(path: Column) -> Column:
    """Parse a path's top-level folder name as a date, returning null if it is not one."""
    return COMPACT_DATE.parse(_top_level_folder(path))


def route_files(
    files_df: DataFrame, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Add ``batchid``, ``status``, and for routed files ``source``, ``table_name``, ``delimiter``.

    ``status`` is 'routed' or a skip reason: 'no_batch' (the folder name is not a date), 'bad_name'
    (the file name doesn't start with that date or doesn't end in '.csv') or 'unknown_source'.
    """
    path = F.col("path")
    file_name = F.substring_index(path, "/", -1)
    source = F.split_part(file_name, F.lit("."), F.lit(2))
    status = (
        F.when(F.col("batchid").isNull(), "no_batch")
        .when(
            ~(
                file_name.startswith(_top_level_folder(path))
                & file_name.endswith(".csv")
            ),
            "bad_name",
        )
        .when(source.isin(list(registry)), "routed")
        .otherwise("unknown_source")
    )

    def lookup_route(attribute: str) -> Column:
        values = [getattr(route, attribute) for route in registry.values()]
        return F.map_from_arrays(F.lit(list(registry)), F.lit(values))[F.col("source")]

    return (
        files_df.withColumn("batchid", parse_batch_date(path))
        .withColumn("status", status)
        .withColumn("source", F.when(F.col("status") == "routed", source))
        .withColumns(
            {
                "table_name": lookup_route("table"),
                "delimiter": lookup_route("delimiter"),
            }
        )
    )


def expected_staging_columns() -> Column:
    """Return the array of staging column names for a routed file's ``table_name``."""
    cases = [
        f"when '{s.table}' then split('{','.join(s.columns)}', ',')" for s in SOURCES
    ]
    return F.expr(f"case table_name {' '.join(cases)} end")


def list_tables_per_batch(manifest_df: DataFrame) -> DataFrame:
    """Return each batch's distinct target staging tables, with the file count in ``n_files``."""
    routed_df = manifest_df.where("status = 'routed'")
    return routed_df.groupBy("batchid", "table_name").agg(F.count("*").alias("n_files"))


def build_batch_queue(
    files_df: DataFrame, high_water_mark: date = INITIAL_HIGH_WATER_MARK
) -> DataFrame:
    """Return one row per batch with ``n_files``, ``pending`` and ``queue_position``.

    Batches after ``high_water_mark`` are pending and are queued in date order.
    """
    batches_df = (
        files_df.groupBy(parse_batch_date(F.col("path")).alias("batchid"))
        .agg(F.count("*").alias("n_files"))
        .where("batchid is not null")
        .withColumn("pending", F.col("batchid") > date_literal(high_water_mark))
    )
    queue_position = F.row_number().over(
        Window.partitionBy("pending").orderBy("batchid")
    )
    return batches_df.withColumn(
        "queue_position", F.when(F.col("pending"), queue_position)
    )
