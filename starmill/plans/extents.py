"""Collect per-folder statistics and use them for data skipping."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmill.functions.money import MONEY, money_sum
from starmill.operators.frames import union_all
from starmill.plans.snapshot import TableUpdates, FolderStats, Table, table_folder
from starmill.scratch import materialize

Reader = Callable[[Table], DataFrame]

# Spark's placeholder for a null partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class StatsColumns(NamedTuple):
    """The columns used to compute a table's folder statistics."""

    key: str
    day: str
    amount: str = "null"


def compute_missing_stats(
    read: Reader, tables: Mapping[str, tuple[Table, StatsColumns]]
) -> TableUpdates:
    """Compute missing statistics in one pass over the new folders and return the updated tables."""
    pending = {
        name: table.unmeasured()
        for name, (table, _) in tables.items()
        if table.unmeasured().folders
    }
    if not pending:
        return {}

    def read_stats_columns(name: str) -> DataFrame:
        key, day, amount = tables[name][1]
        # Each path segment below the table folder is a partition column.
        partition_cols = [
            segment.partition("=")[0]
            for segment in pending[name].folders[0].split("/")[2:]
        ]
        with_partitions = replace(
            pending[name],
            schema=dict.fromkeys(partition_cols, "string") | pending[name].schema,
        )
        path_exprs = [
            f"'/{column}=', coalesce(string({column}), '{_NULL_PARTITION_VALUE}')"
            for column in partition_cols
        ]
        return read(with_partitions).selectExpr(
            f"concat('{table_folder(name)}', {', '.join(path_exprs)}) as folder",
            f"{key} as key",
            f"{day} as day",
            f"cast({amount} as {MONEY}) as amount",
        )

    stats_df = (
        union_all(map(read_stats_columns, pending))
        .groupBy("folder")
        .agg(
            F.count("*"),
            F.min("key"),
            F.max("key"),
            F.max("day").cast("string"),
            money_sum("amount").cast("string"),
        )
    )
    stats_by_folder = {
        folder: FolderStats(*values) for folder, *values in stats_df.collect()
    }

    def attach_stats(name: str) -> Table:
        new_stats = {
            folder: stats_by_folder.get(folder, FolderStats())
            for folder in pending[name].folders
        }
        return replace(tables[name][0], extents=tables[name][0].extents | new_stats)

    return {name: attach_stats(name) for name in pending}


def read_rows_by_key(
    read: Reader, table: Table, key: str, keys_df: DataFrame
) -> DataFrame:
    """Read rows whose ``key`` is in the single-column ``keys_df``. Requires folder statistics.

    Keys mostly increase, so most of a batch exceeds the stored maximum and is filtered out before
    the join. With several concurrent key sequences, however, nearly all keys pass that filter. The
    remaining keys are therefore materialized as a bitmap of 64-bit words, which Spark broadcasts if
    it is small enough, and joined only with folders whose key range contains one of them.
    """
    key_ranges = {
        folder: (stats.least_key, stats.greatest_key)
        for folder in table.folders
        if (stats := table.extents[folder]).least_key is not None
    }
    if not key_ranges:
        return read(Table(table.schema))
    # All keys between two adjacent boundaries fall in the ranges of the same folders.
    *boundaries, upper_bound = sorted(
        {bound for low, high in key_ranges.values() for bound in (low, high + 1)}
    )
    word_index = F.shiftright(key, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    observation = Observation()
    key_bitmap = materialize(
        keys_df.toDF(key)
        .where(F.col(key).between(boundaries[0], upper_bound - 1))
        .groupBy(
            word_index.alias("_word"),
            _count_not_above(boundaries, F.col(key)).alias("stretch"),
        )
        .agg(F.bit_or(bit_mask).alias("_bits"))
        .observe(observation, F.collect_set("stretch").alias("stretches"))
        .drop("stretch")
    )
    matched_intervals = sorted(observation.get["stretches"])

    def contains_requested_key(low: int, high: int) -> bool:
        first = bisect_right(boundaries, low)
        last = bisect_right(boundaries, high)
        return bisect_left(matched_intervals, first) < bisect_right(
            matched_intervals, last
        )

    pruned = Table(
        table.schema,
        [
            folder
            for folder, bounds in key_ranges.items()
            if contains_requested_key(*bounds)
        ],
    )
    join_condition = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    return read(pruned).join(key_bitmap, join_condition, "left_semi")


def _count_not_above(boundaries: list[int], value: Column) -> Column:
    """Count the sorted boundaries less than or equal to ``value``, using binary search."""
    boundary_array = F.expr(f"array({', '.join(f'{bound}L' for bound in boundaries)})")
    steps = F.lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundary_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
