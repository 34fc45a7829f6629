"""A file-based warehouse of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and nothing is overwritten or deleted. A small JSON file, the
*snapshot*, lists the folders that make up each table; changes become visible to readers only when
the next snapshot is published. A job that fails before then leaves the warehouse unchanged::

    <location>/stg/sales/run=<id>/batchid=2022-10-03/accepted=true/
    <location>/dm/dim_customer/run=<id>/is_current=true/
    <location>/dm/fact_sales/run=<id>/insert_date=2022-10-03/
    <location>/_snapshots/00000007.json

Only one writer is supported at a time. A concurrent writer fails on publish instead of overwriting
the first writer's changes.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmill import filesystem
from starmill.model.calendar import DEFAULT_CALENDAR, Calendar
from starmill.model.products import PRODUCT_STATE_SCHEMA, deduplicate_product_states
from starmill.model.star import DASHBOARD_COLUMNS, StoredStar
from starmill.operators.frames import empty_frame, local_frame, union_all
from starmill.plans.catalog import Catalog
from starmill.plans.extents import StatsColumns, compute_missing_stats
from starmill.plans.snapshot import (
    TableUpdates,
    Snapshot,
    Table,
    table_folder,
    deserialize_tables,
)
from starmill.schemas import (
    CATEGORIES,
    DIM_CUSTOMER_SCHEMA,
    DIM_EMPLOYEE_SCHEMA,
    DIM_PRODUCT_SCHEMA,
    DIM_TIME_SCHEMA,
    FACT_SALES_SCHEMA,
    QUARANTINE_SCHEMA,
    SOURCES,
    Schema,
    Source,
    to_ddl,
)
from starmill.sources.tables import SourceTables

DIM_TIME = "dm.dim_time"
DIM_PRODUCT = "dm.dim_product"
DIM_CUSTOMER = "dm.dim_customer"
DIM_EMPLOYEE = "dm.dim_employee"
FACT_SALES = "dm.fact_sales"
STAR_VIEW = "sales_star"

# Internal ETL state tables.
PRODUCT_STATES = "etl.product_states"
CATEGORY_LISTS = "etl.category_lists"
QUARANTINE = "etl.quarantine"
LOADED_FILES = "etl.loaded_files"
LATE_CHANGES = {DIM_CUSTOMER: "etl.late_customers", DIM_EMPLOYEE: "etl.late_employees"}


def staging_name(source: Source) -> str:
    """Return the name of a source's staging table."""
    return f"stg.{source.table}"


PUBLIC_TABLES: dict[str, Schema] = {
    **{staging_name(source): source.schema for source in SOURCES},
    DIM_TIME: DIM_TIME_SCHEMA,
    DIM_PRODUCT: DIM_PRODUCT_SCHEMA,
    DIM_CUSTOMER: DIM_CUSTOMER_SCHEMA,
    DIM_EMPLOYEE: DIM_EMPLOYEE_SCHEMA,
    FACT_SALES: FACT_SALES_SCHEMA,
}
_ALL_TABLES = PUBLIC_TABLES | {
    PRODUCT_STATES: PRODUCT_STATE_SCHEMA,
    CATEGORY_LISTS: CATEGORIES.schema,
    QUARANTINE: QUARANTINE_SCHEMA,
}
_STATS_COLUMNS = {
    DIM_PRODUCT: StatsColumns("sk_product", "insert_date"),
    DIM_CUSTOMER: StatsColumns("sk_customer", "start_date"),
    DIM_EMPLOYEE: StatsColumns("sk_employee", "start_date"),
    FACT_SALES: StatsColumns("sales_id", "insert_date", "total_price"),
}

# Reports sample about this many fact partitions for hot keys, evenly spaced back from the latest.
_SAMPLE_FOLDER_COUNT = 8

# Facts are mostly keys and receipt numbers, which compress poorly with Spark's default codec.
_CODEC = "zstd"


class ConcurrentUpdate(Exception):
    """Another job published a snapshot while this one was running."""


class Warehouse:
    """Reads, writes and publishes the tables under one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self._snapshots = f"{self.location}/_snapshots"
        self._seen = 0
        # Written folders are immutable, so cache scans to avoid listing their files again.
        self._scan = lru_cache(maxsize=32)(self._new_scan)

    def latest_version(self) -> int:
        """Return the latest snapshot version, or 0 if the warehouse isn't set up."""
        if not self._seen and filesystem.exists(self.spark, self._snapshots):
            names = filesystem.list_names(self.spark, self._snapshots)
            versions = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._seen = max(versions, default=0)
        latest = self._seen
        while filesystem.exists(self.spark, self._snapshot_file(latest + 1)):
            latest += 1
        self._seen = latest
        return latest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the published snapshot with the given version, by default the latest."""
        version = version or self.latest_version()
        if not version:
            raise FileNotFoundError(f"no warehouse is set up at {self.location}")
        snapshot_json = filesystem.read_text(self.spark, self._snapshot_file(version))
        # Only legacy snapshots that predate folder statistics need them backfilled here.
        return self.measured(Snapshot.from_json(snapshot_json))

    def publish(self, draft: Snapshot) -> Snapshot:
        """Commit a draft snapshot as the latest version.

        Raises:
            ConcurrentUpdate: If the draft's base snapshot is no longer the latest.
        """
        published = replace(self.measured(draft), version=draft.version + 1)
        path = self._snapshot_file(published.version)
        try:
            filesystem.create_text(self.spark, path, published.to_json())
        except FileExistsError as exc:
            raise ConcurrentUpdate(
                f"{self.location} has changed since it was read"
            ) from exc
        catalog = Catalog(self.spark, self.location, list(PUBLIC_TABLES))
        if (catalog_version := catalog.shown_version()) == draft.version:
            catalog.switch(self.snapshot(catalog_version), published)
        elif catalog_version:
            catalog.show(published)
        return published

    def measured(self, draft: Snapshot) -> Snapshot:
        """Return the snapshot with statistics computed for new fact and dimension folders."""
        tables = {
            name: (draft[name], columns) for name, columns in _STATS_COLUMNS.items()
        }
        return draft.with_tables(compute_missing_stats(self.read, tables))

    def _snapshot_file(self, version: int) -> str:
        return f"{self._snapshots}/{version:08d}.json"

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> Table:
        """Store rows in a new folder of the named table. No reader sees them before publishing."""
        run_dir = f"{table_folder(name)}/run={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(
            f"{self.location}/{run_dir}", compression=_CODEC
        )
        return Table(
            dict(rows.dtypes), self._folders_below([run_dir], depth=len(partition_by))
        )

    def write_once(
        self, step_key: str, write_fn: Callable[[], TableUpdates]
    ) -> TableUpdates:
        """Return the tables written by ``write_fn``, reusing any checkpoint for ``step_key``.

        This lets a failed job resume without repeating its completed steps.
        """
        checkpoint_path = f"{self.location}/_progress/{hashlib.sha256(step_key.encode()).hexdigest()}.json"
        if not filesystem.exists(self.spark, checkpoint_path):
            written = write_fn()
            filesystem.create_text(
                self.spark, checkpoint_path, json.dumps(written, default=asdict)
            )
            return written
        restored = deserialize_tables(
            json.loads(filesystem.read_text(self.spark, checkpoint_path))
        )
        folders = [
            f"{self.location}/{folder}"
            for t in restored.values()
            for folder in t.folders
        ]
        return (
            restored
            if all(filesystem.exists(self.spark, f) for f in folders)
            else write_fn()
        )

    def read(self, table: Table | str) -> DataFrame:
        """Read a table. A table name is resolved against the latest snapshot."""
        if isinstance(table, str):
            table = self.snapshot()[table]
        if not table.folders:
            return empty_frame(self.spark, table.schema)
        columns = tuple(table.schema.items())
        return union_all(
            self._scan(base, folders, columns) for base, folders in table.scans()
        )

    def _new_scan(self, base: str, folders: Sequence[str], columns: tuple) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(dict(columns)))
        base = f"{self.location}/{base}"
        df = reader.option("basePath", base).parquet(
            *[f"{base}/{name}" for name in folders]
        )
        return df.selectExpr(*[f"`{name}`" for name, _ in columns])

    def staged(self) -> SourceTables:
        """Return the staging tables of the latest snapshot."""
        snapshot = self.snapshot()
        return SourceTables(lambda source: self.read(snapshot[staging_name(source)]))

    def star(self, snapshot: Snapshot | None = None) -> StoredStar:
        """Return the fact and dimension tables of a snapshot, by default the latest."""
        snapshot = snapshot or self.snapshot()
        facts = snapshot[FACT_SALES]
        stride = max(len(facts.folders) // _SAMPLE_FOLDER_COUNT, 1)
        return StoredStar(
            facts=self.read(facts),
            typical_facts=self.read(replace(facts, folders=facts.folders[::-stride])),
            calendar=self.read(snapshot[DIM_TIME]),
            products=self.read(snapshot[DIM_PRODUCT]),
            product_states=deduplicate_product_states(
                self.read(snapshot[PRODUCT_STATES])
            ),
            customers=self.read(snapshot[DIM_CUSTOMER]),
            employees=self.read(snapshot[DIM_EMPLOYEE]),
        )

    def load_log(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Return one row per loaded batch, with its staged and quarantined record counts."""
        loads = (snapshot or self.snapshot()).loads
        return local_frame(
            self.spark,
            [(load.batchid, load.n_staged, load.n_quarantined) for load in loads],
            {"batchid": "date", "n_staged": "bigint", "n_quarantined": "bigint"},
        )

    def unused_folders(self) -> list[str]:
        """List the run folders not needed by the latest snapshot or a rollback of it.

        These are superseded or orphaned by failed jobs. This method does not delete them. Only do
        so when no job is running or waiting to resume, and earlier snapshots are no longer needed.
        """
        snapshot = self.snapshot()
        folder_lists = [table.folders for table in snapshot.tables.values()]
        folder_lists += [
            folders
            for staged in snapshot.stagings.values()
            for folders in staged.values()
        ]
        used = {
            "/".join(folder.split("/")[:3])
            for folders in folder_lists
            for folder in folders
        }
        namespaces = [
            name for name in self._subfolders(".") if not name.startswith("_")
        ]
        runs = self._folders_below(namespaces, depth=2)
        return [
            f"{self.location}/{run}"
            for run in runs
            if "/run=" in run and run not in used
        ]

    def _folders_below(self, folders: list[str], depth: int) -> list[str]:
        for _ in range(depth):
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._subfolders(parent)
            ]
        return folders

    def _subfolders(self, folder: str) -> list[str]:
        return filesystem.list_names(
            self.spark, f"{self.location}/{folder}", folders_only=True
        )

    def register_star_view(self, snapshot: Snapshot | None = None) -> None:
        """Register the facts and their dashboard attributes as the temporary view ``STAR_VIEW``."""
        self.star(snapshot).sales(*DASHBOARD_COLUMNS).createOrReplaceTempView(STAR_VIEW)

    def serve(self) -> None:
        """Register the twelve public tables in the session catalog, e.g. as ``dm.fact_sales``.

        This replaces any other warehouse's entries. From then on, every job that uses the catalog
        updates the entries when it publishes.
        """
        Catalog(self.spark, self.location, list(PUBLIC_TABLES)).show(self.snapshot())

    def register_views(self) -> None:
        """Register the latest snapshot as temp views: ``STAR_VIEW``, ``etl_quarantine``, etc."""
        snapshot = self.snapshot()
        for name, table in snapshot.tables.items():
            self.read(table).createOrReplaceTempView(name.replace(".", "_"))
        self.register_star_view(snapshot)


def set_up_warehouse(
    spark: SparkSession,
    location: str,
    *,
    reset: bool = False,
    calendar: Calendar | None = None,
) -> Warehouse:
    """Open the warehouse at ``location``, creating its typed tables and date dimension if needed.

    Existing data is kept unless ``reset`` is set, which empties all tables but the date dimension.
    ``calendar`` only applies to a new or reset warehouse, since stored facts reference the existing
    date keys.
    """
    warehouse = Warehouse(spark, location)
    version = warehouse.latest_version()
    if version and not reset:
        return warehouse
    previous = warehouse.snapshot(version) if version else None
    if previous and calendar in (None, previous.calendar):
        calendar = previous.calendar
        dim_time = previous[DIM_TIME]
    else:
        calendar = calendar or DEFAULT_CALENDAR
        dim_time = warehouse.write(DIM_TIME, calendar.dimension(spark))
    tables = {name: Table(schema) for name, schema in _ALL_TABLES.items()} | {
        DIM_TIME: dim_time
    }
    date_range = [calendar.first.isoformat(), calendar.last.isoformat()]
    warehouse.publish(Snapshot(tables, date_range, version=version))
    return warehouse
