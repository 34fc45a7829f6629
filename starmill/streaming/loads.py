"""Streaming loads for the star schema. The ``maintain_*`` functions return an unstarted writer.

They run the same steps as the batch loads, so the result doesn't depend on how the input is
split into micro-batches or on when a stream was restarted.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmill.plans.folder_load import FolderLoader
from starmill.plans.snapshot import Snapshot
from starmill.plans.staging import IngestResult, ingest_raw_table
from starmill.plans.star_steps import (
    append_and_validate_facts,
    validate_draft,
    merge_dimensions,
)
from starmill.plans.warehouse import (
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    QUARANTINE,
    Warehouse,
)
from starmill.schemas import CUSTOMERS, EMPLOYEES, PRODUCTS, SALES, Source
from starmill.sources.tables import SourceTables
from starmill.streaming.sink import (
    FILE_STREAM_OPTIONS,
    build_warehouse_writer,
    build_foreach_batch_writer,
    run_until_idle,
)

_DIMENSION_BY_SOURCE = {
    PRODUCTS: DIM_PRODUCT,
    CUSTOMERS: DIM_CUSTOMER,
    EMPLOYEES: DIM_EMPLOYEE,
}


def watch_input_root(loader: FolderLoader, interval_seconds: int | None = None) -> None:
    """Load batch folders as they arrive. Each folder must be complete when moved into the root.

    The stream only detects files, without reading them. History must be built in date order, so
    loading is driven by the folder listing and the high-water mark. A file stream can't detect a
    folder that is empty or contains only hidden files, so the listing is also polled while idle.

    Runs until the stream is stopped if ``interval_seconds`` is set, otherwise until all available
    batches are loaded.

    Raises:
        InvalidBatch: If a folder can't be loaded. Wrapped in Spark's exception when raised from
            within the stream.
    """
    root, load_lock = loader.root, Lock()

    def load_pending_batches(*_args: object) -> None:
        with load_lock:
            if error := loader.catch_up().refused:
                raise error

    new_files_df = (
        root.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(**FILE_STREAM_OPTIONS)
        .load(root.location)
        .select("path")
    )
    writer = build_foreach_batch_writer(
        loader.warehouse, "input_root", new_files_df, load_pending_batches
    )
    if interval_seconds is None:
        run_until_idle(writer)
        load_pending_batches()
        return
    query = writer.trigger(processingTime=f"{interval_seconds} seconds").start()
    try:
        while not query.awaitTermination(interval_seconds):
            load_pending_batches()
    finally:
        query.stop()


def maintain_dimension(
    warehouse: Warehouse, source: Source, raw_df: DataFrame, lookups: SourceTables
) -> DataStreamWriter:
    """Merge a stream of raw products, customers or employees into their dimension.

    Product rows may arrive in any order: a late row from an old batch never overwrites newer data.
    Customers and employees must arrive in complete batches and in date order, since their history
    is built from that order. ``lookups`` supplies the staged categories, cities and countries.
    """

    def merge_dimension(snapshot: Snapshot, ingest_result: IngestResult) -> Snapshot:
        staged = lookups.with_table(source, warehouse.read(ingest_result.accepted))
        draft = merge_dimensions(
            warehouse, snapshot, staged, [_DIMENSION_BY_SOURCE[source]]
        )
        return validate_draft(warehouse, snapshot, draft)

    return _build_cleaned_stream_writer(warehouse, source, raw_df, merge_dimension)


def maintain_facts(warehouse: Warehouse, raw_sales_df: DataFrame) -> DataStreamWriter:
    """Append a stream of raw sales to the fact table, dropping duplicates however late they arrive.

    Sales must arrive in complete batches and in date order, after their batch's dimensions. The
    dimensions may be further ahead: a sale still uses the versions and price as of its own batch.
    """

    def append_facts(snapshot: Snapshot, ingest_result: IngestResult) -> Snapshot:
        sales_df = warehouse.read(ingest_result.accepted)
        return append_and_validate_facts(
            warehouse, snapshot, sales_df, ingest_result.batches
        )

    return _build_cleaned_stream_writer(warehouse, SALES, raw_sales_df, append_facts)


def _build_cleaned_stream_writer(
    warehouse: Warehouse,
    source: Source,
    raw_df: DataFrame,
    load_and_validate: Callable[[Snapshot, IngestResult], Snapshot],
) -> DataStreamWriter:
    def apply_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        ingest_result = ingest_raw_table(warehouse, source, batch_df)
        draft = load_and_validate(snapshot, ingest_result)
        return draft.with_tables(
            {QUARANTINE: draft[QUARANTINE] + ingest_result.rejected}
        )

    return build_warehouse_writer(warehouse, source.table, raw_df, apply_batch)
