"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned. Each partition computes its local values, then adds the totals of the
preceding partitions as an offset. Range boundaries are sampled, so the partitioned data is
materialized once and both steps read that copy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.frames import local_frame
from starmill.scratch import materialize

# monotonically_increasing_id holds the position within the partition in its lower 33 bits.
_ROW_NUMBER_IN_PARTITION = f"monotonically_increasing_id() % {2**33} + 1"


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers as ``output_col``, sorted by ``order_by``, which must have no ties."""
    observation = Observation()
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() as _slice",
            f"{_ROW_NUMBER_IN_PARTITION} as {output_col}",
        )
        .observe(observation, F.count("*").alias("n_rows"))
    )
    if len(partitioned.inputFiles()) <= 1:
        # The literal filter lets Catalyst detect an empty result without running a job.
        return partitioned.drop("_slice").where(F.lit(observation.get["n_rows"] > 0))
    partition_counts = partitioned.groupBy("_slice").agg(F.count("*").alias(output_col))
    return _add_partition_offsets(partitioned, partition_counts, [], [output_col])


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column for each entry of ``amounts``, ordered by ``order_by``.

    Totals reset for each ``by`` group, and a large group can span several partitions. ``order_by``
    must have no ties within a group, and neither ``by`` nor the amounts may be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    cumulative_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {name: F.sum(amount) for name, amount in amounts.items()}
    # Hash partitioning on _slice would put several ranges in one task and leave others idle.
    repartitioned = partitioned.repartitionById(
        len(partitioned.inputFiles()) + 1, "_slice"
    )
    local_totals = repartitioned.withColumns(
        {name: total.over(cumulative_window) for name, total in sums.items()}
    )
    partition_totals = partitioned.groupBy(*by, "_slice").agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    return _add_partition_offsets(local_totals, partition_totals, by, list(amounts))


def _add_partition_offsets(
    df: DataFrame,
    partition_totals: DataFrame,
    by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    # Only a partition's last group can continue into the next, so this is one row per partition.
    last_groups = (
        deduplicate_by_key(partition_totals, ["_slice"], list(map(F.desc, by)))
        if by
        else partition_totals
    )
    totals, offsets = defaultdict(int), []
    for row, next_row in pairwise(
        sorted(last_groups.collect(), key=itemgetter("_slice"))
    ):
        group = tuple(row[column] for column in by)
        for name in value_cols:
            totals[group, name] += row[name]
        offsets.append(
            (*group, next_row["_slice"], *(totals[group, name] for name in value_cols))
        )
    offset_cols = {name: f"_carried_{name}" for name in value_cols}
    schema = dict(partition_totals.withColumnsRenamed(offset_cols).dtypes)
    offsets_df = F.broadcast(local_frame(df.sparkSession, offsets, schema))
    return (
        df.join(offsets_df, [*by, "_slice"], "left")
        .withColumns(
            {
                name: F.expr(f"{name} + coalesce({offset_cols[name]}, 0)")
                for name in value_cols
            }
        )
        .drop("_slice", *offset_cols.values())
    )


def assign_keys(
    new_rows: DataFrame,
    order_by: Sequence[Column | str],
    key_col: str,
    last_key: int = 0,
) -> DataFrame:
    """Assign consecutive surrogate keys to new dimension rows, starting after ``last_key``.

    Keys follow ``order_by``, so rebuilding from the same input produces the same keys.
    """
    return number_rows(new_rows, order_by, key_col).withColumn(
        key_col, F.col(key_col) + last_key
    )
