"""Input file checks. ``manifest_df`` is ``route_files`` applied to ``summarize_files`` output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.csv_fields import parse_header
from starmill.operators.frames import local_frame
from starmill.plans.staging import rejected_records, ingest_files
from starmill.plans.warehouse import Warehouse
from starmill.scratch import materialize
from starmill.sources.input_root import InputRoot
from starmill.sources.manifest import expected_staging_columns
from starmill.sources.registry import DEFAULT_REGISTRY, Registry

INVALID_RECORDS = "etl.faulty_records"
BATCH_VALIDATION_RESULTS = "etl.batch_verdicts"


def header_drift(
    manifest_df: DataFrame, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Detect schema drift by comparing each routed file's header with its declared columns.

    ``missing_columns`` load as nulls, ``extra_columns`` make every record in the file invalid, and
    ``reordered`` is harmless but indicates that the upstream export has changed.
    """
    delimiters = [route.delimiter for route in registry.values()]
    return (
        manifest_df.where("status = 'routed'")
        .withColumn(
            "names", parse_header(F.col("header"), F.col("delimiter"), delimiters)
        )
        .withColumn("declared", expected_staging_columns())
        .selectExpr(
            "path",
            "batchid",
            "source",
            "array_except(declared, names) as missing_columns",
            "filter(names, name -> not array_contains(declared, name)) as extra_columns",
            "array_intersect(names, declared) != array_intersect(declared, names) as reordered",
            "n_records",
        )
    )


def late_files(manifest_df: DataFrame) -> DataFrame:
    """Return routed files that arrived after a file from a later batch.

    The high-water mark may already have passed their batch, in which case an incremental load would
    never read them. ``overtaken_by`` is the latest batch that had started arriving.
    """
    columns = ["path", "batchid", "table_name", "arrived_at"]
    files_df = materialize(
        manifest_df.where("status = 'routed'").select(*columns, "n_records")
    )
    # The array has one entry per batch, so files can be compared against it without a shuffle.
    batch_starts_df = (
        files_df.groupBy("batchid")
        .agg(F.min("arrived_at").alias("began"))
        .selectExpr("collect_list(struct(batchid, began))")
    )
    latest_batch_expr = (
        "array_max(filter(beginnings, batch -> batch.began < arrived_at)).batchid"
    )
    return (
        files_df.withColumn("beginnings", batch_starts_df.scalar())
        .selectExpr(*columns, f"{latest_batch_expr} as overtaken_by", "n_records")
        .where("overtaken_by > batchid")
    )


def source_coverage(
    manifest_df: DataFrame, required_sources: Sequence[str]
) -> DataFrame:
    """Report which sources are ``present`` and which required ones are ``missing`` per batch.

    ``loses_geography`` flags batches that have customers or employees but lack cities or countries.
    Loading such a batch gives each of those people a new version with blank geography.
    """
    has_people = "arrays_overlap(tables, array('customers', 'employee'))"
    has_geography = (
        "array_contains(tables, 'cities') and array_contains(tables, 'countries')"
    )
    required_array = F.lit(sorted(required_sources)).cast("array<string>")
    return (
        manifest_df.where("batchid is not null")
        .groupBy("batchid")
        .agg(
            F.expr("sort_array(collect_set(source)) as present"),
            F.expr("collect_set(table_name) as tables"),
        )
        .withColumn("missing", F.array_except(required_array, "present"))
        .selectExpr(
            "batchid",
            "present",
            "missing",
            "size(missing) = 0 as complete",
            f"{has_people} and not ({has_geography}) as loses_geography",
        )
    )


def validate_batches(
    warehouse: Warehouse, root: InputRoot, batches: Sequence[date]
) -> DataFrame:
    """Validate the given batches without loading them and return the invalid records.

    Invalid records are saved to ``INVALID_RECORDS`` with their source file and rejection reasons.
    ``BATCH_VALIDATION_RESULTS`` stores each batch's invalid record count (``n_faulty``) and a
    ``passed`` flag that is true when the count is zero.
    """
    rejected = rejected_records(ingest_files(warehouse, root.files(batches)))
    invalid_df = warehouse.read(rejected)
    results_df = (
        local_frame(
            warehouse.spark, [(batch,) for batch in batches], {"batchid": "date"}
        )
        .join(invalid_df.groupBy("batchid").count(), "batchid", "left")
        .selectExpr(
            "batchid", "coalesce(count, 0) as n_faulty", "count is null as passed"
        )
    )
    tables = {
        INVALID_RECORDS: rejected,
        BATCH_VALIDATION_RESULTS: warehouse.write(BATCH_VALIDATION_RESULTS, results_df),
    }
    warehouse.publish(warehouse.snapshot().with_tables(tables))
    return invalid_df


def count_validation_errors(quarantined_df: DataFrame) -> DataFrame:
    """Count quarantined records per file, column and rule. A record may violate several rules."""
    return (
        quarantined_df.selectExpr("path", "batchid", "explode(faults) as fault")
        .groupBy(
            "path",
            F.expr("split_part(fault, ':', 1) as column_name"),
            F.expr("split_part(fault, ':', 2) as rule"),
            "batchid",
        )
        .agg(F.count("*").alias("n_records"))
    )
