"""Slowly changing dimensions that keep every version of a row (SCD Type 2).

Any number of batches can be merged in one pass, with the same result as merging them sequentially.
Window functions process at most one row per id and batch, however often the source repeats an id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.operators.frames import conform_to_schema
from starmill.operators.joins import lookup_as_of
from starmill.operators.ranking import assign_keys
from starmill.schemas import OPEN_END_DATE, VALIDITY_SCHEMA, Schema


@dataclass(frozen=True)
class VersionedDimension:
    """The definition of an SCD Type 2 dimension.

    Attributes:
        schema: Surrogate key, natural key, the tracked attributes, then the validity columns.
        days_before_next: Days between a version's end date and the next version's start date.
            With 0 the end date is exclusive; with 1 it is inclusive.
    """

    schema: Schema
    days_before_next: int

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return list(self.schema)[0]

    @property
    def id(self) -> str:
        """The natural key column."""
        return list(self.schema)[1]

    @property
    def attributes(self) -> list[str]:
        """The tracked columns. A change to any of them creates a new version."""
        return [name for name in list(self.schema)[2:] if name not in VALIDITY_SCHEMA]

    def next_start(self) -> Column:
        """Return the next version's start date, or null for a current version."""
        return F.expr(
            f"if(is_current, null, date_add(end_date, {self.days_before_next}))"
        )

    def validity(self, next_start: Column) -> dict[str, Column]:
        """Derive ``end_date`` and ``is_current`` from the next version's start date."""
        return {
            "end_date": F.coalesce(
                F.date_sub(next_start, self.days_before_next),
                date_literal(OPEN_END_DATE),
            ),
            "is_current": next_start.isNull(),
        }


def _attributes_struct(attributes: Sequence[str]) -> str:
    # Structs compare field by field with null-safe equality, as change detection requires.
    return f"struct({', '.join(attributes)})"


def classify_changes(
    incoming: DataFrame, id_column: str, attributes: Sequence[str]
) -> DataFrame:
    """Add a ``change`` column: 'new' for an id's first row, otherwise 'changed' or 'unchanged'.

    ``incoming`` has one row per id and ``batchid``; each is compared with the id's previous row.
    """
    struct_expr = _attributes_struct(attributes)
    lag_expr = f"lag({struct_expr}) over (partition by {id_column} order by batchid)"
    case_expr = f"case when _before is null then 'new' when _before = {struct_expr} then 'unchanged'"
    return (
        incoming.selectExpr("*", f"{lag_expr} as _before")
        .selectExpr("*", f"{case_expr} else 'changed' end as change")
        .drop("_before")
    )


def build_new_versions(
    dimension: VersionedDimension, incoming: DataFrame, current: DataFrame | None = None
) -> DataFrame:
    """Build the versions that ``incoming`` adds after the ``current`` ones, without surrogate keys.

    ``incoming`` has one row per id and ``batchid``. Rows that are not newer than their id's current
    version are ignored, so reapplying a batch is idempotent; see also ``find_late_changes``.
    ``is_next`` marks each id's first new version.
    """
    struct_expr = _attributes_struct(dimension.attributes)
    batch_window = f"over (partition by {dimension.id} order by batchid)"
    df = incoming.selectExpr(
        dimension.id, *dimension.attributes, "batchid", "true as _arrives"
    )
    if current is not None:
        existing = current.selectExpr(
            dimension.id, *dimension.attributes, "start_date", "false"
        )
        current_start = (
            f"max(if(_arrives, null, batchid)) over (partition by {dimension.id})"
        )
        df = df.union(existing).selectExpr("*", f"{current_start} as _since")
        df = df.where("not _arrives or _since is null or batchid > _since")
    return (
        df.selectExpr("*", f"lag({struct_expr}) {batch_window} as _before")
        .where(f"_arrives and not (_before <=> {struct_expr})")
        .selectExpr(
            "*",
            "batchid as start_date",
            f"lead(batchid) {batch_window} as _next_start",
            f"lag(batchid) {batch_window} is null as is_next",
        )
        .withColumns(dimension.validity(F.col("_next_start")))
        .selectExpr(dimension.id, *dimension.attributes, *VALIDITY_SCHEMA, "is_next")
    )


def find_late_changes(
    dimension: VersionedDimension, versions: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return late-arriving rows that differ from the stored history as of their batch date.

    A row is late if it is not newer than its id's current version, so it cannot create a new one.
    Reapplying an unchanged batch produces no late changes.
    """
    struct_expr = _attributes_struct(dimension.attributes)
    current_starts = versions.where("is_current").selectExpr(
        dimension.id, "start_date as _since"
    )
    late_rows = incoming.join(current_starts, dimension.id).where("batchid <= _since")
    periods = version_periods(dimension, versions, f"{struct_expr} as _stored")
    periods = periods.withColumnRenamed(dimension.id, "_id")
    joined = lookup_as_of(
        late_rows, periods, row_key=dimension.id, period_key="_id", day="batchid"
    )
    return joined.where(f"not (_stored <=> {struct_expr})").select(incoming.columns)


def with_new_keys(
    dimension: VersionedDimension, opened: DataFrame, last_key: int = 0
) -> DataFrame:
    """Assign surrogate keys after ``last_key`` to new versions, ordered by start date and id."""
    return assign_keys(opened, ["start_date", dimension.id], dimension.key, last_key)


def merge_versions(
    dimension: VersionedDimension, current: DataFrame, opened: DataFrame
) -> DataFrame:
    """Merge the newly ``opened`` versions into ``current``, expiring the ones they supersede.

    Previously expired versions never change, so they are neither read nor returned.
    """
    successors = opened.where("is_next").selectExpr(
        dimension.id, "start_date as _next_start"
    )
    updated_current = (
        current.join(successors, dimension.id, "left")
        .withColumns(dimension.validity(F.col("_next_start")))
        .selectExpr(*dimension.schema)
    )
    return updated_current.unionByName(opened.drop("is_next"))


def seed_versions(
    dimension: VersionedDimension,
    current: DataFrame,
    seed_rows: DataFrame,
    today: date,
    last_key: int,
) -> DataFrame:
    """Create initial versions for the ids in ``seed_rows`` that are not yet in the dimension.

    ``seed_rows`` has one row per id and may omit any other column. Omitted validity columns default
    to an open-ended version starting ``today``, and omitted attributes are null.
    """
    new_rows = seed_rows.join(current.select(dimension.id), dimension.id, "left_anti")
    defaults = {
        "start_date": date_literal(today),
        "end_date": date_literal(OPEN_END_DATE),
        "is_current": F.lit(True),
    }
    keyed = assign_keys(new_rows, [dimension.id], dimension.key, last_key)
    return conform_to_schema(keyed, dimension.schema, defaults)


def rewind_versions(
    dimension: VersionedDimension, versions: DataFrame, day: date
) -> DataFrame:
    """Roll back to the end of ``day``, dropping later versions and reopening their predecessors."""
    next_start = dimension.next_start()
    retained_next_start = F.when(next_start <= date_literal(day), next_start)
    return versions.where(F.col("start_date") <= date_literal(day)).withColumns(
        dimension.validity(retained_next_start)
    )


def version_periods(
    dimension: VersionedDimension, versions: DataFrame, *exprs: str
) -> DataFrame:
    """Convert versions to validity periods for ``lookup_as_of``, with the id and ``exprs``."""
    return versions.withColumn("valid_to", dimension.next_start()).selectExpr(
        dimension.id, "start_date as valid_from", "valid_to", *exprs
    )


def versions_as_of(
    dimension: VersionedDimension, versions: DataFrame, day: date
) -> DataFrame:
    """Return the version of each id that was valid on ``day``."""
    has_started = F.col("start_date") <= date_literal(day)
    return versions.where(
        has_started
        & (F.col("is_current") | (dimension.next_start() > date_literal(day)))
    )


def attribute_changes(dimension: VersionedDimension, versions: DataFrame) -> DataFrame:
    """Return one row per attribute change between versions, with old and new values as strings."""
    attributes = dimension.attributes
    lag_expr = f"lag({_attributes_struct(attributes)}) over (partition by {dimension.id} order by start_date)"
    stack_args = ", ".join(
        f"'{name}', string(_previous.{name}), string({name})" for name in attributes
    )
    return (
        versions.selectExpr("*", f"{lag_expr} as _previous")
        .where("_previous is not null")
        .selectExpr(
            dimension.id,
            "start_date as change_date",
            f"stack({len(attributes)}, {stack_args}) as (attribute, old_value, new_value)",
        )
        .where("not (old_value <=> new_value)")
    )
