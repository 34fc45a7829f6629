"""Joins that handle skewed keys and keys with long histories efficiently.

Lookups never force a broadcast: Spark broadcasts the table when it is small enough, and skew then
doesn't matter. Larger tables need a shuffle join, where skew is mitigated in two ways:

* Given a ``SaltingSpec``, hot keys are salted: their rows are distributed across many partitions,
  and only the few lookup rows for those keys are replicated to each.
* Adaptive query execution (AQE) splits any partition that is still too large. This requires the
  join to have its own shuffles, but the lookup side usually comes from an aggregate or window on
  the key and would reuse that shuffle. Adding a hash of the key to the join keys forces a distinct
  partitioning without changing the result.

Each such join reshuffles all rows. ``lookup_all`` lets several joins share one shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.session import broadcast_threshold, run_concurrently, shuffle_partitions

# Number of salt buckets per average-sized partition. Smaller buckets balance better when they are
# hashed to partitions.
_SALTS_PER_PARTITION = 16

# Hot keys only affect partitioning, never the result, so a 1/16 sample is enough to detect them.
_SAMPLE_PREDICATE = "shiftrightunsigned(hash({}), 28) = 0"

# Approximate ratio of in-memory size to Parquet size.
_SIZE_INFLATION_FACTOR = 4

# Periods start on different days, and there are fewer than 2 ** 22 days from year 1 to year 9999.
_BINARY_SEARCH_STEPS = 22

# Target sizes for one grid task: input rows processed, and rows held in memory per lookup table.
_ROWS_PER_CELL = 4_000_000
_ROWS_PER_SLICE = 1_500_000


@dataclass(frozen=True)
class SaltingSpec:
    """Settings for detecting and salting the hot keys of a lookup.

    Attributes:
        like: A DataFrame that is cheap to scan and has the input's key columns and distribution.
        by: A SQL expression to salt by, which must vary among rows with the same key. The default,
            a row's scan position, distinguishes even exact duplicates, but is only suitable for
            rows read directly from files.
        n_rows: Approximate input row count, if known. Lets ``lookup_all`` skip a count.
    """

    like: DataFrame
    by: str = "monotonically_increasing_id()"
    n_rows: int | None = None


def build_key_sample(
    rows: DataFrame, by: str, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Build a small DataFrame to use as ``SaltingSpec.like`` when salting by the column ``by``.

    Only rows sampled for hot key detection keep their keys. The rest collapse into one row with
    null keys per value of ``group_col``, so ``n_rows`` still sums to the exact counts.
    """
    sampled_cols = [
        F.expr(f"if({_SAMPLE_PREDICATE.format(by)}, {name}, null) as {name}")
        for name in (by, *keys)
    ]
    return rows.groupBy(group_col, *sampled_cols).agg(F.count("*").alias("n_rows"))


@dataclass(frozen=True)
class _JoinGrid:
    """A partitioning shared by joins on different keys (a hypercube join).

    Each lookup table is hash-partitioned into slices by its key, with one partition, or *cell*, per
    combination of slices. An input row goes to the single cell with the slices for all its keys.
    Hot keys are salted across all slices, so their lookup rows are replicated to every cell.

    Attributes:
        n_slices: Number of slices per lookup table, keyed by the input's join column.
        hot: Hot key hashes for each join column.
        by: See ``SaltingSpec``.
    """

    n_slices: Mapping[str, int]
    hot: Mapping[str, Sequence[int]]
    by: str

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition the rows by grid cell, adding the cell ID as ``_route``."""
        offset_exprs = []
        for axis in self.n_slices:
            key_slice = self._slice(axis, axis)
            salted_slice = self._slice(axis, self.by)
            offset_exprs.append(
                f"if({self._is_hot(axis, axis)}, {salted_slice}, {key_slice}) * {self._stride(axis)}"
            )
        routed = rows.selectExpr("*", f"{' + '.join(offset_exprs)} as _route")
        return routed.repartitionById(prod(self.n_slices.values()), "_route")

    def copied(self, table: DataFrame, key: str, axis: str) -> DataFrame:
        """Replicate lookup rows to each cell that may need them, adding its ID as ``_table_route``."""
        n_cells = prod(self.n_slices.values())
        stride = self._stride(axis)
        first_slice_cells = [
            cell for cell in range(n_cells) if cell // stride % self.n_slices[axis] == 0
        ]
        is_hot = self._is_hot(axis, key)
        cells = f"if({is_hot}, sequence(0, {n_cells - 1}), array({', '.join(map(str, first_slice_cells))}))"
        route = f"_cell + if({is_hot}, 0, {self._slice(axis, key)} * {stride}) as _table_route"
        replicated = table.selectExpr("*", f"explode({cells}) as _cell")
        routed = replicated.selectExpr("*", route).drop("_cell")
        # Slice size is bounded, so use a hash join to avoid sorting the input for each table.
        return routed.repartitionById(n_cells, "_table_route").hint("shuffle_hash")

    def _stride(self, axis: str) -> int:
        return prod(list(self.n_slices.values())[: list(self.n_slices).index(axis)])

    def _slice(self, axis: str, value: str) -> str:
        return (
            f"int(pmod(xxhash64({value}, {self._stride(axis)}), {self.n_slices[axis]}))"
        )

    def _is_hot(self, axis: str, key: str) -> str:
        hashes_sql = ", ".join(map(str, self.hot[axis]))
        return f"hash({key}) in ({hashes_sql})" if hashes_sql else "false"


@dataclass(frozen=True)
class Lookup:
    """Specification of one left join in ``lookup_all``.

    Attributes:
        table: The lookup table.
        row_key: The input's join column, which must have the same type as the table's key.
        join: The join function, called with the input rows, the table and ``spread``.
    """

    table: DataFrame
    row_key: str
    join: Callable[..., DataFrame]

    @classmethod
    def on(cls, table: DataFrame, key: str) -> Lookup:
        """Define a ``lookup`` on a join key that has the same name on both sides."""
        return cls(table, key, partial(lookup, on=[key]))


def lookup_all(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    spread: SaltingSpec,
    as_many: DataFrame | None = None,
) -> DataFrame:
    """Apply several lookups, each on a different column, sharing one shuffle of the input.

    Tables too large to broadcast are replicated across the cells of a ``_JoinGrid``. If replicating
    a table would cost more than the shuffle it saves, it is joined separately afterwards.
    ``as_many`` is a DataFrame with a similar row count, for when ``rows`` is expensive to count.
    """
    large_lookups = [spec for spec in lookups if not is_broadcastable(spec.table)]
    grid = _grid_for(rows if as_many is None else as_many, large_lookups, spread)
    grid_lookups = [
        spec for spec in large_lookups if grid and spec.row_key in grid.n_slices
    ]
    if grid:
        rows = grid.dealt(rows)
        for spec in grid_lookups:
            rows = spec.join(rows, spec.table, spread=grid)
        rows = rows.drop("_route")
    for spec in large_lookups:
        if spec not in grid_lookups:
            rows = spec.join(rows, spec.table, spread=spread)
    # Run broadcast joins last to avoid shuffling the columns they add.
    for spec in lookups:
        if spec not in large_lookups:
            rows = spec.join(rows, spec.table, spread=None)
    return rows


def _grid_for(
    rows: DataFrame, lookups: Sequence[Lookup], spread: SaltingSpec
) -> _JoinGrid | None:
    """Build a grid for the lookups that benefit from one, or return ``None`` if none do."""
    if len(lookups) < 2:
        return None
    spark = rows.sparkSession
    axes = [spec.row_key for spec in lookups]
    count_rows = rows.count if spread.n_rows is None else lambda: spread.n_rows
    n_rows, *table_sizes = run_concurrently(
        spark, count_rows, *[spec.table.count for spec in lookups]
    )
    weights = {
        spec.row_key: _estimate_row_width(spec.table) / _estimate_row_width(rows)
        for spec in lookups
    }
    n_cells = max(2 * spark.sparkContext.defaultParallelism, n_rows / _ROWS_PER_CELL)
    n_slices = _choose_grid_slices(
        n_rows, n_cells, dict(zip(axes, table_sizes)), weights
    )
    if not n_slices:
        return None

    def find_hot_hashes(axis: str) -> list[int]:
        hashes_by_salt_count = (
            _find_hot_key_hashes(spread, f"hash({axis})") if n_slices[axis] > 1 else {}
        )
        return [
            key_hash for hashes in hashes_by_salt_count.values() for key_hash in hashes
        ]

    hot_hashes = run_concurrently(
        spark, *[partial(find_hot_hashes, axis) for axis in n_slices]
    )
    return _JoinGrid(n_slices, dict(zip(n_slices, hot_hashes)), spread.by)


def _estimate_row_width(df: DataFrame) -> int:
    """Estimate relative row width, counting string columns as 3 and all others as 1."""
    return sum(3 if dtype == "string" else 1 for _, dtype in df.dtypes)


def _choose_grid_slices(
    n_rows: int,
    min_cells: float,
    table_sizes: Mapping[str, int],
    weights: Mapping[str, float],
) -> dict[str, int]:
    """Return the ``n_slices`` that minimizes shuffle cost, or an empty dict if no grid helps.

    Each subset of tables gets the smallest grid with at least ``min_cells`` cells and bounded slice
    sizes. A table's weight is the cost of replicating one of its rows relative to shuffling one
    input row. Replication multiplies with each table, so the larger they are, the fewer share a grid.
    """

    def allocate_slices(axes: Sequence[str]) -> dict[str, int]:
        n_slices = dict.fromkeys(axes, 1)

        def slice_size(axis: str) -> float:
            return max(table_sizes[axis], 1) / n_slices[axis]

        while (
            prod(n_slices.values()) < min_cells
            or max(map(slice_size, axes)) > _ROWS_PER_SLICE
        ):
            n_slices[max(axes, key=slice_size)] += 1
        return n_slices

    def estimate_savings(n_slices: Mapping[str, int]) -> float:
        n_copies = {
            axis: prod(n_slices.values()) // n - 1 for axis, n in n_slices.items()
        }
        replication_cost = sum(
            n * table_sizes[axis] * weights[axis] for axis, n in n_copies.items()
        )
        return (len(n_slices) - 1) * n_rows - replication_cost

    candidates = [
        axes
        for n in range(2, len(table_sizes) + 1)
        for axes in combinations(table_sizes, n)
    ]
    best = max(map(allocate_slices, candidates), key=estimate_savings)
    return best if estimate_savings(best) > 0 else {}


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread: SaltingSpec | _JoinGrid | None = None,
) -> DataFrame:
    """Left or inner join to a table with at most one row per key. Key types must match."""
    rows, table = _add_salt_column(rows, on, table, on, spread)
    table = table.withColumnRenamed("_table_route", "_route")
    return _drop_salt_column(rows.join(table, [*on, "_route"], how), spread)


def lookup_as_of(
    rows: DataFrame,
    periods: DataFrame,
    *,
    row_key: str,
    period_key: str,
    day: str,
    spread: SaltingSpec | _JoinGrid | None = None,
) -> DataFrame:
    """Join each row to the period valid for its key on its ``day`` (a point-in-time join).

    A period runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null if open-ended).
    The periods of a key must not overlap. Unmatched rows get nulls. Both key columns are kept, so
    ``period_key`` indicates whether a row matched.

    Each row is compared only with the periods of its own key and yields at most one output row.
    """
    rows, periods = _add_salt_column(rows, [row_key], periods, [period_key], spread)
    join_condition = F.expr(f"""{row_key} = {period_key} and _route = _table_route
        and {day} >= valid_from and ({day} < valid_to or valid_to is null)""")
    joined = rows.join(periods, join_condition, "left")
    return _drop_salt_column(
        joined.drop("valid_from", "valid_to", "_table_route"), spread
    )


def search_as_of(
    rows: DataFrame,
    periods: DataFrame,
    *,
    row_key: str,
    period_key: str,
    day: str,
    spread: SaltingSpec | _JoinGrid | None = None,
) -> DataFrame:
    """Return the same result as ``lookup_as_of``, optimized for keys with many periods.

    Each key's periods, at most one per day, are collected into a sorted array. An input row joins
    to that single array and finds its period by binary search.
    """
    payload_cols = [
        name for name in periods.columns if name not in ("valid_from", "valid_to")
    ]
    attribute_cols = [name for name in payload_cols if name != period_key]
    sorted_periods = F.sort_array(
        F.collect_list(F.struct("valid_from", "valid_to", *attribute_cols))
    )
    histories = periods.groupBy(F.col(period_key).alias("_key")).agg(
        sorted_periods.alias("_periods")
    )
    salted, histories = _add_salt_column(rows, [row_key], histories, ["_key"], spread)
    # Add this after replication so that a grid doesn't shuffle every start date twice.
    histories = histories.selectExpr("*", "_periods.valid_from as _starts")
    joined = salted.join(
        histories, F.expr(f"{row_key} = _key and _route = _table_route"), "left"
    )

    # Unroll the search, since a higher-order function would disable codegen and copy the arrays
    # for every row. Each step refines the count of periods starting on or before the row's day.
    search_steps, n_started = [], "0"
    for power in reversed(range(_BINARY_SEARCH_STEPS)):
        has_started = f"get(_starts, {n_started} | {2**power - 1}) <= {day}"
        search_steps.append(
            f"if({has_started}, {n_started} | {2**power}, {n_started}) as _begun_{power}"
        )
        n_started = f"_begun_{power}"
    latest_period = f"get(_periods, {n_started} - 1)"
    # The generator blocks predicate pushdown, where Catalyst would inline each step into the next.
    matched_period = (
        f"inline(array(if({latest_period}.valid_to <= {day}, null, {latest_period})))"
    )
    result = joined.selectExpr("*", *search_steps).selectExpr(
        *rows.columns, "_key", matched_period
    )
    matched_key = F.when(F.col("valid_from").isNotNull(), F.col("_key"))
    return result.withColumn(period_key, matched_key).select(
        *rows.columns, *payload_cols
    )


def _add_salt_column(
    rows: DataFrame,
    row_key: Sequence[str],
    table: DataFrame,
    table_key: Sequence[str],
    spread: SaltingSpec | _JoinGrid | None,
) -> tuple[DataFrame, DataFrame]:
    """Add an extra join column to both sides: the key's hash, plus a salt for hot keys.

    With a grid, the column is the cell ID, which ``rows`` already has.
    """
    if isinstance(spread, _JoinGrid):
        return rows, spread.copied(table, table_key[0], axis=row_key[0])
    route, table_route = (
        f"bigint(hash({', '.join(key)}))" for key in (row_key, table_key)
    )
    if (
        spread
        and not is_broadcastable(table)
        and (hot_hashes := _find_hot_key_hashes(spread, route))
    ):
        last_route = f"{table_route} + {_salt_count_expr(table_route, hot_hashes)} - 1"
        route = f"{route} + pmod(xxhash64({spread.by}), {_salt_count_expr(route, hot_hashes)})"
        table_route = f"explode(sequence({table_route}, {last_route}))"
    return (
        rows.selectExpr("*", f"{route} as _route"),
        table.selectExpr("*", f"{table_route} as _table_route"),
    )


def _drop_salt_column(
    joined: DataFrame, spread: SaltingSpec | _JoinGrid | None
) -> DataFrame:
    """Drop the extra join column, unless the next join in a grid needs it."""
    return joined if isinstance(spread, _JoinGrid) else joined.drop("_route")


def _find_hot_key_hashes(spread: SaltingSpec, route: str) -> dict[int, list[int]]:
    """Return key hashes that fill at least two salt buckets, by salt count (a power of two)."""
    sampled_hashes = spread.like.where(_SAMPLE_PREDICATE.format(spread.by)).selectExpr(
        f"{route} as route"
    )
    n_buckets = _SALTS_PER_PARTITION * shuffle_partitions(sampled_hashes.sparkSession)
    counts = dict(
        sampled_hashes.rollup("route")
        .count()
        .orderBy(F.desc("count"))
        .take(1 + n_buckets // 2)
    )
    total = counts.pop(None, 0)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in counts.items():
        if (n_key_buckets := min(n_buckets * count // total, count)) > 1:
            hashes_by_salt_count[1 << (n_key_buckets - 1).bit_length()].append(key_hash)
    return hashes_by_salt_count


def _salt_count_expr(route: str, hot_hashes: dict[int, list[int]]) -> str:
    cases = [
        f"when {route} in ({', '.join(map(str, hot_hashes[n]))}) then {n}"
        for n in hot_hashes
    ]
    return f"case {' '.join(cases)} else 1 end"


def with_neighbouring_days(
    rows: DataFrame, day: str, reference_df: DataFrame | None = None
) -> DataFrame:
    """Add ``previous_day`` and ``next_day``: the adjacent distinct values of ``day``, or null.

    Dates come from ``reference_df``, which defaults to ``rows``. There is at most one per calendar
    day, so they are small enough to broadcast.
    """
    days = (rows if reference_df is None else reference_df).selectExpr(
        f"sort_array(collect_set({day})) as days"
    )
    neighbours = days.selectExpr(
        "days", f"posexplode(days) as (place, {day})"
    ).selectExpr(
        day, "get(days, place - 1) as previous_day", "get(days, place + 1) as next_day"
    )
    return rows.join(F.broadcast(neighbours), day, "left")


def is_broadcastable(table: DataFrame) -> bool:
    """Estimate whether Spark will broadcast a table, based on the size of its sources.

    Sources of unknown size, such as database tables, are treated as large. The estimate only decides
    whether skew and shuffle optimizations are worthwhile; it never affects results.
    """
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return n_bytes * _SIZE_INFLATION_FACTOR <= broadcast_threshold(table.sparkSession)
