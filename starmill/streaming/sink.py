"""Structured Streaming sink that writes to the warehouse.

State is kept in the warehouse rather than in Spark's state store: a duplicate sale can arrive
arbitrarily late, so no watermark could bound the state. Each micro-batch commits its tables
together with its epoch ID, so a micro-batch that Spark retries after a crash is skipped if it was
already committed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starmill.plans.snapshot import Snapshot
from starmill.plans.warehouse import Warehouse
from starmill.schemas import Source, to_ddl
from starmill.scratch import scratch_scope

# By default, a file stream ignores files more than a week older than the newest one it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_raw_stream(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Stream a source's raw rows from Parquet files discovered recursively under a folder."""
    return (
        spark.readStream.schema(to_ddl(source.raw_schema))
        .options(**FILE_STREAM_OPTIONS)
        .parquet(folder)
    )


def build_foreach_batch_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that checkpoints in the warehouse, with a new checkpoint after a rollback."""
    checkpoint = (
        f"{warehouse.location}/_streams/{warehouse.snapshot().generation}/{name}"
    )
    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def build_warehouse_writer(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Snapshot, DataFrame], Snapshot],
) -> DataStreamWriter:
    """Build a writer that publishes a new snapshot exactly once per micro-batch.

    ``apply_batch`` takes the latest snapshot and the new rows, and returns the snapshot to publish.
    """

    def publish_batch(batch_df: DataFrame, epoch_id: int) -> None:
        snapshot = warehouse.snapshot()
        last_committed_epoch = snapshot.epochs.get(name, -1)
        if epoch_id < last_committed_epoch:
            raise RuntimeError(
                f"the checkpoint of stream {name} is older than the warehouse"
            )
        if epoch_id > last_committed_epoch:
            with scratch_scope():
                draft = apply_batch(snapshot, batch_df)
            warehouse.publish(replace(draft, epochs={**draft.epochs, name: epoch_id}))

    return build_foreach_batch_writer(warehouse, name, stream_df, publish_batch)


def run_until_idle(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
