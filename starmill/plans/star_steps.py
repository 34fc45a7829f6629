"""Star schema load steps: merge dimensions, append facts, and validate the result.

Each step writes new folders and returns an unpublished snapshot that references them. It processes
any number of batches at once, with the same result as loading them sequentially, so years of
history load in as few passes as a single day.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.model.facts import (
    ROLES,
    Sales,
    build_facts,
    repartition_for_write,
    current_price_lookup,
    historical_price_lookup,
    sales_outline,
)
from starmill.model.people import (
    CUSTOMER,
    EMPLOYEE,
    flatten_customers,
    flatten_employees,
    build_geography_lookup,
)
from starmill.model.products import (
    deduplicate_categories,
    assign_new_product_keys,
    deduplicate_product_states,
    build_price_periods,
    product_states,
    upsert_products,
    with_product_keys,
)
from starmill.operators.constraints import (
    ConstrainedTables,
    KeyConstraint,
    enforce_constraints,
    foreign_key,
    unique_key,
)
from starmill.operators.history import (
    find_late_changes,
    merge_versions,
    build_new_versions,
    with_new_keys,
)
from starmill.operators.joins import Lookup, SaltingSpec, is_broadcastable
from starmill.plans.extents import read_rows_by_key
from starmill.plans.snapshot import TableUpdates, Snapshot, Table
from starmill.plans.warehouse import (
    CATEGORY_LISTS,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_SALES,
    LATE_CHANGES,
    PRODUCT_STATES,
    Warehouse,
)
from starmill.schemas import CATEGORIES, CUSTOMERS, EMPLOYEES, PRODUCTS
from starmill.scratch import materialize, scratch_scope
from starmill.session import run_concurrently
from starmill.sources.tables import SourceTables

log = logging.getLogger(__name__)

DIMENSIONS = (DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE)
VERSIONED_DIMENSIONS = {DIM_CUSTOMER: CUSTOMER, DIM_EMPLOYEE: EMPLOYEE}
_FLATTEN_FUNCTIONS = {DIM_CUSTOMER: flatten_customers, DIM_EMPLOYEE: flatten_employees}
_DIMENSION_SOURCES = {DIM_CUSTOMER: CUSTOMERS, DIM_EMPLOYEE: EMPLOYEES}

# To avoid another shuffle, a large load lets each task write one file per batch, up to this limit.
_FILES_PER_TASK = 32

CONSTRAINTS = {
    DIM_TIME: [unique_key("sk_date")],
    DIM_PRODUCT: [unique_key("sk_product"), unique_key("product_id")],
    DIM_CUSTOMER: [
        unique_key("sk_customer"),
        KeyConstraint("current_customer", "customer_id", defines="is_current"),
    ],
    DIM_EMPLOYEE: [
        unique_key("sk_employee"),
        KeyConstraint("current_employee", "employee_id", defines="is_current"),
    ],
    FACT_SALES: [
        unique_key("sales_id"),
        *(foreign_key(f"sk_{role}") for role in ("date", *ROLES)),
    ],
}


def merge_dimensions(
    warehouse: Warehouse,
    snapshot: Snapshot,
    staged: SourceTables,
    dimensions: Sequence[str] = DIMENSIONS,
    first_batch: date = date.min,
) -> Snapshot:
    """Merge the staged rows into the given dimensions concurrently.

    A customer or employee change must be newer than the current version to create an SCD Type 2
    version. Late changes are recorded in the ``LATE_CHANGES`` tables for a backfill. Pass the
    earliest staged batch as ``first_batch`` to skip the search when no change can be late.
    """

    def merge_product_dimension() -> list[TableUpdates]:
        return (
            [_merge_products(warehouse, snapshot, staged)]
            if DIM_PRODUCT in dimensions
            else []
        )

    def merge_versioned_dimensions() -> list[TableUpdates]:
        names = [name for name in dimensions if name in VERSIONED_DIMENSIONS]
        geography = (
            materialize(build_geography_lookup(staged)) if len(names) > 1 else None
        )

        def merge_dimension(name: str) -> TableUpdates:
            # If the dimension has existing versions, incoming rows are shuffled together with them.
            incoming_df = _FLATTEN_FUNCTIONS[name](
                staged, geography, by_id=not snapshot[name].folders
            )
            late_changes = _record_late_changes(
                warehouse, snapshot, name, incoming_df, first_batch
            )
            return late_changes | _merge_people(
                warehouse, snapshot, name, incoming_df, staged
            )

        return run_concurrently(
            warehouse.spark, *[partial(merge_dimension, name) for name in names]
        )

    with scratch_scope():
        product_updates, versioned_updates = run_concurrently(
            warehouse.spark, merge_product_dimension, merge_versioned_dimensions
        )
    return snapshot.with_tables(*product_updates, *versioned_updates)


def _read_if_not_empty(warehouse: Warehouse, table: Table) -> DataFrame | None:
    return warehouse.read(table) if table.folders else None


def _merge_products(
    warehouse: Warehouse, snapshot: Snapshot, staged: SourceTables
) -> TableUpdates:
    incoming_df = staged[PRODUCTS]
    existing_df = _read_if_not_empty(warehouse, snapshot[DIM_PRODUCT])

    def write_states() -> tuple[Table, Table]:
        # A batch without categories uses the previous category list.
        category_lists = snapshot[CATEGORY_LISTS]
        if not (category_lists.folders and staged[CATEGORIES].isEmpty()):
            all_categories = warehouse.read(category_lists).unionByName(
                staged[CATEGORIES]
            )
            category_lists = warehouse.write(
                CATEGORY_LISTS, deduplicate_categories(all_categories)
            )
        states_df = product_states(incoming_df, warehouse.read(category_lists))
        return category_lists, warehouse.write(PRODUCT_STATES, states_df)

    (category_lists, states), new_keys = run_concurrently(
        warehouse.spark,
        write_states,
        lambda: assign_new_product_keys(
            incoming_df, existing_df, snapshot[DIM_PRODUCT].last_key
        ),
    )
    upserted = upsert_products(existing_df, warehouse.read(states), new_keys)
    return {
        CATEGORY_LISTS: category_lists,
        PRODUCT_STATES: snapshot[PRODUCT_STATES] + states,
        DIM_PRODUCT: warehouse.write(DIM_PRODUCT, upserted),
    }


def _merge_people(
    warehouse: Warehouse,
    snapshot: Snapshot,
    name: str,
    incoming_df: DataFrame,
    staged: SourceTables,
) -> TableUpdates:
    """Apply an SCD Type 2 merge, rewriting only the current partition if there are new versions."""
    dimension = VERSIONED_DIMENSIONS[name]
    table = snapshot[name]
    current_versions = warehouse.read(table.among("is_current", ["true"]))
    staged_ids = staged[_DIMENSION_SOURCES[name]].selectExpr(
        f"{_DIMENSION_SOURCES[name].id} as {dimension.id}"
    )
    matched_versions = (
        current_versions.join(staged_ids, dimension.id, "left_semi")
        if table.folders
        else None
    )
    new_versions = build_new_versions(dimension, incoming_df, matched_versions)
    new_versions = with_new_keys(dimension, new_versions, table.last_key)
    if table.folders and new_versions.isEmpty():
        return {}
    merged = warehouse.write(
        name, merge_versions(dimension, current_versions, new_versions), ["is_current"]
    )
    return {name: table.among("is_current", ["false"]) + merged}


def _record_late_changes(
    warehouse: Warehouse,
    snapshot: Snapshot,
    name: str,
    incoming_df: DataFrame,
    first_batch: date,
) -> TableUpdates:
    if not snapshot[name].folders or first_batch > snapshot[name].latest:
        return {}
    candidates = incoming_df.where(
        F.col("batchid") <= date_literal(snapshot[name].latest)
    )
    late_df = find_late_changes(
        VERSIONED_DIMENSIONS[name], warehouse.read(snapshot[name]), candidates
    )
    written = warehouse.write(LATE_CHANGES[name], late_df, ["batchid"])
    if not written.folders:
        return {}
    log.warning("changes came too late for %s; see %s", name, LATE_CHANGES[name])
    existing = snapshot.tables.get(LATE_CHANGES[name], written)
    return {
        LATE_CHANGES[name]: existing
        - existing.among("batchid", written.days("batchid"))
        + written
    }


def stored_facts_among(
    warehouse: Warehouse, facts: Table, sales_ids: DataFrame
) -> DataFrame:
    """Read facts with the given IDs across all history, pruning folders that cannot match."""
    return read_rows_by_key(warehouse.read, facts, "sales_id", sales_ids)


def _build_price_lookup(
    warehouse: Warehouse, start: Snapshot, snapshot: Snapshot, batches: Sequence[date]
) -> Lookup:
    products = warehouse.read(snapshot[DIM_PRODUCT])
    new_states = snapshot[PRODUCT_STATES] - start[PRODUCT_STATES]
    if start[DIM_PRODUCT].latest > batches[0]:
        states = warehouse.read(snapshot[PRODUCT_STATES])
    elif len(batches) > 1 and new_states.folders:
        initial_states = warehouse.read(start[DIM_PRODUCT]).drop("sk_product")
        states = initial_states.unionByName(warehouse.read(new_states))
    else:
        return current_price_lookup(products)
    keyed_states = with_product_keys(deduplicate_product_states(states), products)
    candidate_states = keyed_states.where(
        F.col("insert_date") <= date_literal(batches[-1])
    )
    overlaps_batches = F.col("valid_to").isNull() | (
        F.col("valid_to") > date_literal(batches[0])
    )
    return historical_price_lookup(
        build_price_periods(candidate_states, "sk_product").where(overlaps_batches)
    )


@scratch_scope()
def append_facts(
    warehouse: Warehouse,
    snapshot: Snapshot,
    sales: DataFrame,
    batches: Sequence[date],
    start: Snapshot | None = None,
    spread: SaltingSpec | None = None,
    loaded: DataFrame | None = None,
) -> Snapshot:
    """Append facts for the staged sales that have not already been loaded.

    See ``keyed_facts`` for ``batches`` and ``start``, and ``Sales`` for ``spread``. ``loaded``
    is an optional precomputed result of ``stored_facts_among`` for the staged sales IDs.
    """
    if not batches:
        return snapshot
    is_large = not is_broadcastable(sales)
    if loaded is None and snapshot[FACT_SALES].folders:
        existing_facts = stored_facts_among(
            warehouse, snapshot[FACT_SALES], sales.select("salesid")
        )
        loaded = (
            materialize(existing_facts.select("sales_id"))
            if is_large
            else existing_facts
        )
    new_sales = replace(Sales.unseen(sales, loaded), spread=spread)
    facts = keyed_facts(warehouse, snapshot, new_sales, batches, start)
    if len(batches) > (_FILES_PER_TASK if is_large else 1):
        facts = repartition_for_write(facts)
    written = warehouse.write(FACT_SALES, facts, ["insert_date"])
    return snapshot.with_tables({FACT_SALES: snapshot[FACT_SALES] + written})


def keyed_facts(
    warehouse: Warehouse,
    snapshot: Snapshot,
    sales: Sales,
    batches: Sequence[date],
    start: Snapshot | None = None,
) -> DataFrame:
    """Build facts by looking up surrogate keys and prices as of each sale's batch.

    ``batches`` lists every batch that ``sales`` may contain, oldest first. If this load merged the
    dimensions for those batches, ``start`` is the snapshot before the merge. History that ended
    before the batches is read only if the product dimension was already past the first batch.
    Only versions and prices in effect during the batches are joined to the sales.
    """
    first_date = date_literal(batches[0])
    last_date = date_literal(batches[-1])
    overlaps_batches = (F.col("start_date") <= last_date) & (
        F.col("end_date") >= first_date
    )
    return build_facts(
        sales,
        _build_price_lookup(warehouse, start or snapshot, snapshot, batches),
        warehouse.read(snapshot[DIM_CUSTOMER]).where(overlaps_batches),
        warehouse.read(snapshot[DIM_EMPLOYEE]).where(overlaps_batches),
        snapshot.calendar,
    )


def with_constraints(warehouse: Warehouse, tables: TableUpdates) -> ConstrainedTables:
    """Read the given star schema tables and pair each with its ``CONSTRAINTS``."""
    return [
        (warehouse.read(table), CONSTRAINTS[name]) for name, table in tables.items()
    ]


def new_fact_constraints(
    warehouse: Warehouse, snapshot: Snapshot, new_facts: DataFrame, clashes: DataFrame
) -> ConstrainedTables:
    """Build checks for new facts against the dimensions and existing facts with the same IDs."""
    dimensions = {name: snapshot[name] for name in (DIM_TIME, *DIMENSIONS)}
    fact_constraints = [
        (new_facts, CONSTRAINTS[FACT_SALES]),
        (clashes, [unique_key("sales_id")]),
    ]
    return [*with_constraints(warehouse, dimensions), *fact_constraints]


@scratch_scope()
def check_changes(
    warehouse: Warehouse,
    before: Snapshot,
    draft: Snapshot,
    rivals: DataFrame | None = None,
) -> None:
    """Check the changed dimensions and the newly written facts against ``CONSTRAINTS``.

    Pass ``rivals`` to avoid scanning existing facts. It must contain distinct ``sales_id`` values
    from those facts, including every ID that could collide with a new fact.

    Raises:
        ConstraintViolation: If a key is null or duplicated, a new fact's ID already exists in the
            table, a customer or employee does not have exactly one current version, or a fact
            references a missing dimension row.
    """
    new_facts = draft[FACT_SALES] - before[FACT_SALES]
    if new_facts.folders:
        new_facts_df = warehouse.read(new_facts)
        if rivals is None:
            existing_facts = draft[FACT_SALES] - new_facts
            rivals = stored_facts_among(
                warehouse, existing_facts, new_facts_df.select("sales_id")
            )
        enforce_constraints(
            new_fact_constraints(warehouse, draft, new_facts_df, rivals)
        )
    elif tables := {
        name: draft[name] for name in DIMENSIONS if draft[name] != before[name]
    }:
        enforce_constraints(with_constraints(warehouse, tables))


def validate_draft(
    warehouse: Warehouse,
    before: Snapshot,
    draft: Snapshot,
    rivals: DataFrame | None = None,
) -> Snapshot:
    """Run ``check_changes`` and return the draft with folder statistics computed concurrently."""
    _, draft_with_stats = run_concurrently(
        warehouse.spark,
        lambda: check_changes(warehouse, before, draft, rivals),
        lambda: warehouse.measured(draft),
    )
    return draft_with_stats


@scratch_scope()
def append_and_validate_facts(
    warehouse: Warehouse, snapshot: Snapshot, sales: DataFrame, batches: Sequence[date]
) -> Snapshot:
    """Run ``append_facts`` and ``validate_draft``, sharing one lookup of existing facts."""
    existing_ids = None
    if batches and snapshot[FACT_SALES].folders:
        existing_facts = stored_facts_among(
            warehouse, snapshot[FACT_SALES], sales.select("salesid")
        )
        existing_ids = materialize(existing_facts.select("sales_id").distinct())
    salting = (
        _build_salting_spec(sales) if batches and not is_broadcastable(sales) else None
    )
    draft = append_facts(
        warehouse, snapshot, sales, batches, spread=salting, loaded=existing_ids
    )
    return validate_draft(warehouse, snapshot, draft, rivals=existing_ids)


def _build_salting_spec(sales: DataFrame) -> SaltingSpec:
    """Build the salting spec for the dimension lookups in a single pass over the sales."""
    observation = Observation()
    summary = materialize(
        sales_outline(sales).observe(observation, F.sum("n_rows").alias("n_rows"))
    )
    return SaltingSpec(summary, "salesid", n_rows=observation.get["n_rows"] or 0)


def validate_and_publish(
    warehouse: Warehouse, before: Snapshot, draft: Snapshot
) -> Snapshot:
    """Publish a draft if it passes ``check_changes``."""
    return warehouse.publish(validate_draft(warehouse, before, draft))
