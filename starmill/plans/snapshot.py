"""Point-in-time warehouse metadata that maps each table to its data folders."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from decimal import Decimal
from typing import NamedTuple
from uuid import uuid4

from starmill.model.calendar import Calendar
from starmill.schemas import INITIAL_HIGH_WATER_MARK, Schema


def table_folder(name: str) -> str:
    """Return the path of the table ``namespace.table``, relative to the warehouse root."""
    return name.replace(".", "/")


def _partition_value(folder: str, column: str) -> str:
    return dict(part.split("=", 1) for part in folder.split("/") if "=" in part)[column]


class FolderStats(NamedTuple):
    """Statistics for one folder: row count, min and max key, latest date and total amount."""

    n_rows: int = 0
    least_key: int | None = None
    greatest_key: int | None = None
    latest: str | None = None
    amount: str = "0"


@dataclass(frozen=True)
class Table:
    """Metadata for a table or a subset of its folders. ``+`` and ``-`` add and remove folders.

    Attributes:
        schema: The schema used to read the table.
        folders: The Parquet folders, relative to the warehouse root.
        through: The last processed batch as an ISO date, for tables that track it.
        extents: Per-folder statistics for star schema tables. They let later loads avoid
            scanning history, and are complete in every published snapshot.
    """

    schema: Schema
    folders: list[str] = field(default_factory=list)
    through: str | None = None
    extents: dict[str, FolderStats] = field(default_factory=dict, compare=False)

    @property
    def n_rows(self) -> int:
        """The row count, from folder statistics."""
        return sum(stats.n_rows for stats in self.extents.values())

    @property
    def last_key(self) -> int:
        """The maximum key, from folder statistics; 0 if the table is empty."""
        return max(
            (stats.greatest_key or 0 for stats in self.extents.values()), default=0
        )

    @property
    def latest(self) -> date:
        """The latest batch with rows in the table, from folder statistics."""
        dates = [
            date.fromisoformat(stats.latest)
            for stats in self.extents.values()
            if stats.latest
        ]
        return max(dates, default=date.min)

    @property
    def amount(self) -> Decimal:
        """The total amount across all rows, from folder statistics."""
        return sum(
            (Decimal(stats.amount) for stats in self.extents.values()), Decimal(0)
        )

    def __add__(self, other: Table) -> Table:
        folders = [*self.folders, *other.folders]
        return replace(self, folders=folders, extents=self.extents | other.extents)

    def __sub__(self, other: Table) -> Table:
        removed = set(other.folders)
        return self._keeping(lambda folder: folder not in removed)

    def _keeping(self, predicate: Callable[[str], bool]) -> Table:
        folders = [folder for folder in self.folders if predicate(folder)]
        folder_stats = {
            folder: self.extents[folder] for folder in folders if folder in self.extents
        }
        return replace(self, folders=folders, extents=folder_stats)

    def unmeasured(self) -> Table:
        """Select the folders that have no statistics yet."""
        return self._keeping(lambda folder: folder not in self.extents)

    def among(self, column: str, values: Iterable[str | date]) -> Table:
        """Select the partitions where ``column`` is in ``values``."""
        partition_values = set(map(str, values))
        return self._keeping(
            lambda folder: _partition_value(folder, column) in partition_values
        )

    def up_to(self, column: str, day: date) -> Table:
        """Select the partitions where the date ``column`` is on or before ``day``."""
        return self._keeping(
            lambda folder: _partition_value(folder, column) <= day.isoformat()
        )

    def written_for(self, name: str) -> Table:
        """Select the folders written under the given table name."""
        return self._keeping(lambda folder: folder.startswith(f"{table_folder(name)}/"))

    def scans(self) -> list[tuple[str, tuple[str, ...]]]:
        """Group the folders into one ``(base path, relative folders)`` pair per scan."""
        folders_by_layout = defaultdict(list)
        for folder in self.folders:
            base, _, suffix = folder.partition("/run=")
            folders_by_layout[base, suffix.count("/")].append(f"run={suffix}")
        return [
            (base, tuple(folders)) for (base, _), folders in folders_by_layout.items()
        ]

    def days(self, column: str) -> list[date]:
        """Return the distinct values of a date partition column, oldest first."""
        values = {_partition_value(folder, column) for folder in self.folders}
        return sorted(map(date.fromisoformat, values))


TableUpdates = dict[str, Table]
"""New or updated tables, keyed by table name."""


def deserialize_tables(serialized: dict[str, dict]) -> TableUpdates:
    """Build tables from decoded JSON, keyed by table name."""

    def deserialize_table(fields: dict) -> Table:
        folder_stats = {
            folder: FolderStats(*values)
            for folder, values in fields.get("extents", {}).items()
        }
        return Table(**fields | {"extents": folder_stats})

    return {name: deserialize_table(fields) for name, fields in serialized.items()}


@dataclass(frozen=True)
class Load:
    """Audit record for one batch, loaded either from files (``from_files``) or from tables."""

    batchid: str
    n_staged: int
    n_quarantined: int
    from_files: bool = False


@dataclass(frozen=True)
class Snapshot:
    """The state of the warehouse at a point in time.

    Attributes:
        tables: All tables, keyed by name.
        calendar_days: The first and last day of ``dim_time``.
        loads: The loaded batches, oldest first.
        stagings: For each staging table, its folders after every batch that refreshed it.
        skips: Date ranges skipped by an operator, with exclusive start and inclusive end.
        epochs: The last micro-batch applied by each stream.
        generation: An ID that changes on rollback, forcing streams to restart from scratch.
        repaired_through: The latest dimension batch that a key repair may have used.
        version: The published version number or, for a draft, the version of its base snapshot.
    """

    tables: Mapping[str, Table]
    calendar_days: Sequence[str]
    loads: Sequence[Load] = ()
    stagings: Mapping[str, Mapping[str, list[str]]] = field(default_factory=dict)
    skips: Sequence[Sequence[str]] = field(default_factory=list)
    epochs: Mapping[str, int] = field(default_factory=dict)
    generation: str = field(default_factory=lambda: uuid4().hex)
    repaired_through: str | None = None
    version: int = 0

    def __getitem__(self, name: str) -> Table:
        return self.tables[name]

    @property
    def batches(self) -> list[date]:
        """The dates of the loaded batches, oldest first."""
        return [date.fromisoformat(load.batchid) for load in self.loads]

    @property
    def mark(self) -> date:
        """The high-water mark: the latest loaded batch, even if it contained no sales."""
        return (
            date.fromisoformat(self.loads[-1].batchid)
            if self.loads
            else INITIAL_HIGH_WATER_MARK
        )

    @property
    def calendar(self) -> Calendar:
        """The calendar stored in ``dim_time``."""
        return Calendar(*map(date.fromisoformat, self.calendar_days))

    def with_tables(self, *updates: TableUpdates) -> Snapshot:
        """Return a copy with the given tables replaced or added."""
        updated_tables = {
            name: table for update in updates for name, table in update.items()
        }
        return replace(self, tables={**self.tables, **updated_tables})

    def with_staged(self, updates: TableUpdates) -> Snapshot:
        """Return a copy with refreshed staging tables, recording their folders for rollback."""
        stagings = {
            name: {**self.stagings.get(name, {}), table.through: table.folders}
            for name, table in updates.items()
        }
        return replace(
            self.with_tables(updates), stagings={**self.stagings, **stagings}
        )

    def with_staging_of(self, day: date) -> Snapshot:
        """Return a copy with staging tables refreshed after ``day`` restored as of that date."""
        stagings = {
            name: {
                batch: folders
                for batch, folders in history.items()
                if batch <= day.isoformat()
            }
            for name, history in self.stagings.items()
        }
        restored = {}
        for name, table in self.tables.items():
            if name.startswith("stg.") and (table.through or "") > day.isoformat():
                history = stagings.get(name, {})
                latest_batch = max(history, default=None)
                restored[name] = Table(
                    table.schema, history.get(latest_batch, []), latest_batch
                )
        return replace(self.with_tables(restored), stagings=stagings)

    def was_skipped(self, batch: date) -> bool:
        """Return whether the batch falls in a date range skipped by an operator."""
        return any(start < batch.isoformat() <= end for start, end in self.skips)

    def changes_since(self, earlier: Snapshot) -> TableUpdates:
        """Return the tables added or changed since an earlier snapshot."""
        return {
            name: t for name, t in self.tables.items() if t != earlier.tables.get(name)
        }

    def without(self, *namespaces: str) -> Snapshot:
        """Return a copy without the tables in the given namespaces."""
        remaining = {
            name: t
            for name, t in self.tables.items()
            if name.split(".")[0] not in namespaces
        }
        return replace(self, tables=remaining)

    def with_loads(self, loads: Iterable[Load]) -> Snapshot:
        """Return a copy with the given loads appended to the load history."""
        return replace(self, loads=[*self.loads, *loads])

    def to_json(self) -> str:
        """Serialize the snapshot to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        """Deserialize a snapshot from the output of ``to_json``."""
        data = json.loads(text)
        loads = [Load(**load) for load in data["loads"]]
        return cls(
            **data | {"tables": deserialize_tables(data["tables"]), "loads": loads}
        )
