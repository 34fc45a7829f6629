"""Replay stored source data through a stream, to backfill history or to test restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starmill import filesystem
from starmill.schemas import Source
from starmill.scratch import scratch_folder
from starmill.sources.input_root import InputRoot
from starmill.sources.landing import restore_input_root
from starmill.streaming.sink import read_raw_stream, run_until_idle

DEFAULT_TRIGGER_COUNT = 3


def replay_table(
    raw_df: DataFrame,
    source: Source,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    *,
    whole_batches: bool = True,
    triggers: int = DEFAULT_TRIGGER_COUNT,
) -> None:
    """Replay all rows of a raw table in chunks, restarting the stream for each chunk.

    If ``whole_batches`` is true, batches arrive complete and in date order. Otherwise, rows arrive
    in arbitrary order.
    """
    spark = raw_df.sparkSession
    folder = scratch_folder(spark, "replay")
    partition_key = (
        F.col("batchid")
        if whole_batches
        else F.pmod(F.hash(*raw_df.columns), F.lit(triggers))
    )
    partitioned_writer = raw_df.withColumn("arrival", partition_key).write.partitionBy(
        "arrival"
    )
    partitioned_writer.parquet(f"{folder}/waiting", compression="zstd")
    for watched_path in _move_folders_incrementally(spark, folder, triggers):
        run_until_idle(build_writer(read_raw_stream(spark, source, watched_path)))


def replay_input_root(
    lines_df: DataFrame,
    run_watcher: Callable[[InputRoot], None],
    triggers: int = DEFAULT_TRIGGER_COUNT,
) -> None:
    """Restore folders from a table of lines and move them into an input root in name order.

    Folders are moved intact, in chunks. ``run_watcher`` runs to completion after each chunk.
    """
    spark = lines_df.sparkSession
    folder = scratch_folder(spark, "replay")
    pending_root = restore_input_root(lines_df, f"{folder}/waiting")
    for watched_path in _move_folders_incrementally(spark, folder, triggers):
        run_watcher(pending_root.at(watched_path))


def _move_folders_incrementally(
    spark: SparkSession, folder: str, triggers: int
) -> Iterator[str]:
    """Move pending folders in chunks, yielding the destination path after each chunk."""
    pending_path = f"{folder}/waiting"
    watched_path = f"{folder}/watched"
    filesystem.make_folder(spark, watched_path)
    names = filesystem.list_names(spark, pending_path, folders_only=True)
    for chunk in batched(names, max(ceil(len(names) / triggers), 1)):
        for name in chunk:
            filesystem.move(spark, f"{pending_path}/{name}", f"{watched_path}/{name}")
        yield watched_path
