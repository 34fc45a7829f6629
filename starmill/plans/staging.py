"""Load source data into staging tables and quarantine invalid records."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.model.cleaning import validate_raw_rows, validate_file_records
from starmill.operators.frames import conform_to_schema, local_frame, union_all
from starmill.plans.snapshot import TableUpdates, Snapshot, Table
from starmill.plans.warehouse import QUARANTINE, Warehouse, staging_name
from starmill.schemas import QUARANTINE_SCHEMA, SOURCES, Schema, Source
from starmill.session import run_concurrently
from starmill.sources.csv_records import read_records_in_passes
from starmill.sources.input_root import InputFiles, InputRoot


@dataclass(frozen=True)
class IngestResult:
    """Validated records from one source, written but not yet added to any table.

    Valid and invalid records are written together, partitioned by batch and validation status, so
    adding a batch to staging or the quarantine later is a metadata-only operation.
    """

    source: Source
    written: Table

    @property
    def accepted(self) -> Table:
        """The valid records, with the staging schema."""
        return replace(
            self.written.among("accepted", ["true"]), schema=self.source.schema
        )

    @property
    def rejected(self) -> Table:
        """The invalid records, with the quarantine schema."""
        return replace(
            self.written.among("accepted", ["false"]), schema=QUARANTINE_SCHEMA
        )

    @property
    def batches(self) -> list[date]:
        """The non-empty batches, oldest first."""
        return self.written.days("batchid")

    def as_staging(self, batch: date) -> TableUpdates:
        """Return an update that replaces the source's staging table with a single batch."""
        staging_table = replace(self.of([batch]).accepted, through=batch.isoformat())
        return {staging_name(self.source): staging_table}

    def of(self, batches: Collection[date]) -> IngestResult:
        """Return this result filtered to the given batches."""
        return IngestResult(self.source, self.written.among("batchid", batches))


def _write_validated(
    warehouse: Warehouse, source: Source, validated_df: DataFrame
) -> Table:
    return warehouse.write(staging_name(source), validated_df, ["batchid", "accepted"])


def ingest_raw_table(
    warehouse: Warehouse, source: Source, raw: DataFrame
) -> IngestResult:
    """Validate and write the rows of a raw table."""
    return IngestResult(
        source, _write_validated(warehouse, source, validate_raw_rows(raw, source))
    )


def ingest_files(
    warehouse: Warehouse, files: InputFiles, sources: Sequence[Source] = SOURCES
) -> dict[Source, IngestResult]:
    """Read, validate and write CSV files for any number of batches. Sources run concurrently."""

    def ingest_source(source: Source) -> IngestResult:
        written = Table(source.schema)
        if any(delivery.route.table == source.table for delivery in files.deliveries):
            for records in read_records_in_passes(source, files):
                written += _write_validated(
                    warehouse, source, validate_file_records(records, source)
                )
        return IngestResult(source, written)

    results = run_concurrently(
        warehouse.spark, *[partial(ingest_source, source) for source in sources]
    )
    return dict(zip(sources, results))


def rejected_records(results: Mapping[Source, IngestResult]) -> Table:
    """Combine the rejected records from all ingest results into one quarantine table."""
    return sum(
        (result.rejected for result in results.values()), Table(QUARANTINE_SCHEMA)
    )


def record_counts(
    warehouse: Warehouse, results: Mapping[Source, IngestResult], *group_by: str
) -> DataFrame:
    """Return ``n_staged`` and ``n_quarantined``, grouped by ``batchid``, ``table_name`` or both."""

    def read_validation_status(result: IngestResult) -> DataFrame:
        status_table = replace(
            result.written, schema={"accepted": "boolean", "batchid": "date"}
        )
        return warehouse.read(status_table).withColumn(
            "table_name", F.lit(result.source.table)
        )

    records = union_all(map(read_validation_status, results.values()))
    return records.groupBy(*group_by).agg(
        F.expr("count_if(accepted) as n_staged"),
        F.expr("count_if(not accepted) as n_quarantined"),
    )


def with_quarantined(snapshot: Snapshot, result: IngestResult) -> Snapshot:
    """Quarantine the rejected records, replacing any from the same source and batches."""
    quarantine = snapshot[QUARANTINE]
    superseded = quarantine.written_for(staging_name(result.source)).among(
        "batchid", result.batches
    )
    return snapshot.with_tables({QUARANTINE: quarantine - superseded + result.rejected})


def with_batch_staged(
    snapshot: Snapshot,
    results: Mapping[Source, IngestResult],
    files: InputFiles,
    batch: date,
) -> Snapshot:
    """Replace only the staging tables that have a file in the batch, even an empty one."""
    delivered_tables = {
        delivery.route.table
        for delivery in files.deliveries
        if delivery.batchid == batch
    }
    for source, result in results.items():
        if source.table in delivered_tables:
            refreshed = snapshot.with_staged(result.as_staging(batch))
            snapshot = with_quarantined(refreshed, result.of([batch]))
    return snapshot


def stage_raw_table(warehouse: Warehouse, source: Source, raw: DataFrame) -> DataFrame:
    """Replace a staging table with the cleaned rows of a raw table, and return it.

    Invalid rows are quarantined with their rejection reasons.
    """
    return _publish_staging_table(
        warehouse, ingest_raw_table(warehouse, source, raw), source.schema
    )


def stage_source_files(
    warehouse: Warehouse, source: Source, root: InputRoot
) -> DataFrame:
    """Replace a staging table with the records from its source files across all batches.

    Invalid records are quarantined. Returns the staged rows with their source file's ``path``.
    """
    result = ingest_files(warehouse, root.files(root.batches()), [source])[source]
    return _publish_staging_table(warehouse, result, source.schema | {"path": "string"})


def _publish_staging_table(
    warehouse: Warehouse, result: IngestResult, read_schema: Schema
) -> DataFrame:
    draft = warehouse.snapshot().with_tables(
        {staging_name(result.source): result.accepted}
    )
    warehouse.publish(with_quarantined(draft, result))
    return warehouse.read(replace(result.accepted, schema=read_schema))


def append_to_staging(
    warehouse: Warehouse, source_dfs: Mapping[Source, DataFrame]
) -> None:
    """Append typed rows to staging tables without validation, matching columns by name."""
    snapshot = warehouse.snapshot()

    def append_source(source: Source) -> TableUpdates:
        name = staging_name(source)
        return {
            name: snapshot[name]
            + warehouse.write(
                name, conform_to_schema(source_dfs[source], source.schema)
            )
        }

    updates = run_concurrently(
        warehouse.spark, *[partial(append_source, source) for source in source_dfs]
    )
    warehouse.publish(snapshot.with_tables(*updates))


def stage_batches(
    warehouse: Warehouse, root: InputRoot, batches: Sequence[date]
) -> DataFrame:
    """Stage batches in date order, publishing after each one without loading the star schema.

    Returns:
        One row per batch and staging table with its state after that batch: the ``held_batch``
        that last refreshed it, and that refresh's ``n_files``, ``n_rows`` and ``n_set_aside``.
    """
    files = root.files(batches)
    results = ingest_files(warehouse, files)
    file_counts = Counter()
    for delivery in files.deliveries:
        file_counts[
            delivery.route.table, delivery.batchid.isoformat()
        ] += delivery.n_files
    snapshot, status_rows = warehouse.snapshot(), []
    for batch in sorted(batches):
        snapshot = warehouse.publish(with_batch_staged(snapshot, results, files, batch))
        for source in SOURCES:
            staged_batch = snapshot[staging_name(source)].through
            status_rows.append(
                (
                    batch,
                    source.table,
                    staged_batch,
                    file_counts[source.table, staged_batch],
                )
            )
    schema = {
        "batchid": "date",
        "table_name": "string",
        "held_batch": "date",
        "n_files": "bigint",
    }
    counts = record_counts(warehouse, results, "batchid", "table_name")
    counts = counts.withColumnRenamed("batchid", "held_batch")
    return (
        local_frame(warehouse.spark, status_rows, schema)
        .join(counts, ["table_name", "held_batch"], "left")
        .selectExpr(
            *schema,
            "coalesce(n_staged, 0) as n_rows",
            "coalesce(n_quarantined, 0) as n_set_aside",
        )
    )
