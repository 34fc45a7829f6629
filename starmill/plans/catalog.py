"""Register a warehouse's published tables as views in the Spark catalog.

Each view reads exactly the folders of one snapshot, so it never exposes replaced or unpublished
rows. The catalog can only update one view at a time. To switch them atomically, each view is first
redefined to select the old or new folders based on a shared view that holds the snapshot version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from starmill import filesystem
from starmill.plans.snapshot import Snapshot, Table
from starmill.session import run_concurrently

REGISTERED_SNAPSHOT = "etl.shown_snapshot"

# Dropping a namespace deletes its folder, so namespace locations are kept separate from the data.
_FOLDER = "_catalog"


@dataclass(frozen=True)
class Catalog:
    """Manages the views for the tables ``names`` of the warehouse at ``location``."""

    spark: SparkSession
    location: str
    names: Sequence[str]

    def shown_version(self) -> int | None:
        """Return the registered snapshot version, if the views exist and belong to this warehouse."""
        # A warehouse that was never registered doesn't require the catalog to be available.
        was_registered = filesystem.exists(self.spark, f"{self.location}/{_FOLDER}")
        if not (was_registered and self.spark.catalog.tableExists(REGISTERED_SNAPSHOT)):
            return None
        version, location = self.spark.table(REGISTERED_SNAPSHOT).first()
        return version if location == self.location else None

    def show(self, snapshot: Snapshot) -> None:
        """Create the namespaces if needed, and point all views at a snapshot."""
        filesystem.make_folder(self.spark, f"{self.location}/{_FOLDER}")
        for namespace in {
            name.partition(".")[0] for name in (*self.names, REGISTERED_SNAPSHOT)
        }:
            folder = _sql_string_literal(f"{self.location}/{_FOLDER}/{namespace}")
            self.spark.sql(
                f"create database if not exists {namespace} location {folder}"
            )
        self._define({name: self._rows(snapshot[name]) for name in self.names})
        self._set_version(snapshot.version)

    def switch(self, old: Snapshot, new: Snapshot) -> None:
        """Atomically switch all views from one snapshot to another."""
        changed_tables = [
            name for name in self.names if old[name].folders != new[name].folders
        ]
        is_new_version = f"(select version from {REGISTERED_SNAPSHOT}) = {new.version}"

        def build_transition_query(name: str) -> str:
            return f"""select * from ({self._rows(new[name])}) where {is_new_version}
                union all select * from ({self._rows(old[name])}) where not {is_new_version}"""

        self._define({name: build_transition_query(name) for name in changed_tables})
        self._set_version(new.version)
        self._define({name: self._rows(new[name]) for name in changed_tables})

    def _set_version(self, version: int) -> None:
        values_clause = f"values ({version}, {_sql_string_literal(self.location)}) as shown(version, location)"
        self._define({REGISTERED_SNAPSHOT: f"select * from {values_clause}"})

    def _define(self, queries: dict[str, str]) -> None:
        def create_or_alter_view(name: str) -> None:
            # Use ALTER for existing views, since replacing a view briefly drops it.
            command = "alter" if self.spark.catalog.tableExists(name) else "create"
            self.spark.sql(f"{command} view {name} as {queries[name]}")

        run_concurrently(
            self.spark, *[partial(create_or_alter_view, name) for name in queries]
        )

    def _rows(self, table: Table) -> str:
        """Build a self-contained SQL query that reads the table's files directly."""
        if not table.folders:
            null_cols = [
                f"cast(null as {dtype}) as `{name}`"
                for name, dtype in table.schema.items()
            ]
            return f"select {', '.join(null_cols)} where false"
        typed_cols = [
            f"cast(`{name}` as {dtype}) as `{name}`"
            for name, dtype in table.schema.items()
        ]

        def build_scan_query(base_path: str, folders: Sequence[str]) -> str:
            base_path = f"{self.location}/{base_path}"
            pattern = (
                f"{filesystem.escape_glob(base_path)}/{{{','.join(folders)}}}".replace(
                    "`", "``"
                )
            )
            source = f"parquet.`{pattern}` with ('basePath' = {_sql_string_literal(base_path)})"
            return f"select {', '.join(typed_cols)} from {source}"

        return " union all ".join(build_scan_query(*group) for group in table.scans())


def _sql_string_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
