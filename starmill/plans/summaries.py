"""Incrementally maintained aggregate tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.money import MONEY_SUM
from starmill.plans.snapshot import Snapshot, Table
from starmill.plans.warehouse import DIM_TIME, FACT_SALES, Warehouse
from starmill.schemas import Schema

# Merges touching up to this many partitions skip the extra shuffle; a task may write to each one.
_FILES_PER_TASK = 32


@dataclass(frozen=True)
class Summary:
    """Definition of an aggregate table that supports incremental merges.

    Attributes:
        name: The table's name in the warehouse.
        keys: The grouping columns and their types.
        measures: Maps each measure column to its type and the aggregate function used to merge it.
        part: For a large summary, a SQL expression that derives the partition value from the first
            key. A merge rewrites only the affected partitions.
    """

    name: str
    keys: Schema
    measures: Mapping[str, tuple[str, str]]
    part: str | None = None

    @property
    def schema(self) -> Schema:
        """The key and measure columns with their types."""
        return self.keys | {name: dtype for name, (dtype, _) in self.measures.items()}

    def table(self, snapshot: Snapshot) -> Table:
        """Return the summary's table in ``snapshot``, or an empty table before the first merge."""
        return snapshot.tables.get(self.name, Table(self.schema))


def read_summary(warehouse: Warehouse, summary: Summary) -> DataFrame:
    """Read a summary from the latest published snapshot."""
    return warehouse.read(summary.table(warehouse.snapshot()))


def merge_summary(
    warehouse: Warehouse,
    snapshot: Snapshot,
    summary: Summary,
    updates_df: DataFrame,
    partition_keys_df: DataFrame | None = None,
) -> Snapshot:
    """Merge ``updates_df`` into a summary, write the result and return the unpublished snapshot.

    ``updates_df`` must have the summary's columns. For a partitioned summary, its first key column
    is scanned up front to find the affected partitions. If ``updates_df`` is expensive to compute,
    pass a ``partition_keys_df`` with the same values in that column to scan instead.
    """
    existing = summary.table(snapshot)
    keys = list(summary.keys)
    updates_df = updates_df.selectExpr(*summary.schema)
    aggs = [
        F.expr(f"{func}({name}) as {name}")
        for name, (_, func) in summary.measures.items()
    ]
    if summary.part is None:
        merged_df = warehouse.read(existing).union(updates_df).groupBy(keys).agg(*aggs)
        merged = warehouse.write(summary.name, merged_df)
    else:
        partition_keys_df = (
            updates_df if partition_keys_df is None else partition_keys_df
        )
        partitions = [
            p
            for (p,) in partition_keys_df.selectExpr(summary.part).distinct().collect()
        ]
        affected = existing.among("part", partitions)
        merged_df = warehouse.read(affected).union(updates_df).groupBy(keys).agg(*aggs)
        if len(partitions) > _FILES_PER_TASK:
            merged_df = merged_df.repartitionByRange(*keys)
        merged_df = merged_df.withColumn("part", F.expr(summary.part))
        merged = (
            existing - affected + warehouse.write(summary.name, merged_df, ["part"])
        )
    return snapshot.with_tables({summary.name: merged})


DAILY_PRODUCT_SALES = Summary(
    "mart.daily_product_sales",
    keys={"sale_date": "date", "product_id": "bigint"},
    measures={
        "n_sales": ("bigint", "sum"),
        "units": ("bigint", "sum"),
        "revenue": (MONEY_SUM, "sum"),
        "first_batch": ("date", "min"),
        "last_batch": ("date", "max"),
    },
    part="coalesce(date_format(sale_date, 'yyyy-MM'), 'undated')",
)


def _unmerged_facts(snapshot: Snapshot, through: date) -> Table:
    facts = snapshot[FACT_SALES].up_to("insert_date", through)
    if last_merged_batch := DAILY_PRODUCT_SALES.table(snapshot).through:
        facts -= facts.up_to("insert_date", date.fromisoformat(last_merged_batch))
    return facts


def unmerged_sales(
    warehouse: Warehouse, snapshot: Snapshot, through: date
) -> DataFrame:
    """Return facts up to ``through`` not yet in the daily summary, listing only their folders."""
    star = warehouse.star(
        snapshot.with_tables({FACT_SALES: _unmerged_facts(snapshot, through)})
    )
    return star.sales(
        *DAILY_PRODUCT_SALES.keys, "quantity", "total_price", "insert_date"
    )


def refresh_daily_product_sales(
    warehouse: Warehouse, through: date = date.max
) -> DataFrame:
    """Merge facts loaded since the last refresh into the daily product summary and return it.

    A late-arriving sale updates the row for its sale date, however old. The summary tracks the last
    merged batch, so the refresh is idempotent.
    """
    summary = DAILY_PRODUCT_SALES
    snapshot = warehouse.snapshot()
    facts = _unmerged_facts(snapshot, through)
    if batches := facts.days("insert_date"):
        # Project each sale to the summary schema so one aggregation both sums and merges them.
        updates_df = unmerged_sales(warehouse, snapshot, through).selectExpr(
            *summary.keys,
            "1L as n_sales",
            "coalesce(bigint(quantity), 0) as units",
            f"coalesce(cast(total_price as {MONEY_SUM}), 0) as revenue",
            "insert_date as first_batch",
            "insert_date as last_batch",
        )
        date_keys_df = warehouse.read(facts).select("sk_date").distinct()
        calendar_df = warehouse.read(snapshot[DIM_TIME]).selectExpr(
            "sk_date", "date as sale_date"
        )
        dates_df = date_keys_df.join(calendar_df, "sk_date", "left")
        merged = merge_summary(warehouse, snapshot, summary, updates_df, dates_df)[
            summary.name
        ]
        merged = replace(merged, through=batches[-1].isoformat())
        warehouse.publish(snapshot.with_tables({summary.name: merged}))
    return read_summary(warehouse, summary)


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Publish a report as a warehouse table, replacing any previous version, and return it."""
    table = warehouse.write(name, df)
    warehouse.publish(warehouse.snapshot().with_tables({name: table}))
    return warehouse.read(table)
