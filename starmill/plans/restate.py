"""Restate a loaded warehouse: roll back batches, backfill a late batch, and repair foreign keys."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.model.facts import (
    HAS_UNRESOLVED_KEY,
    FACT_FILE_SCHEMA,
    ROLES,
    repartition_for_write,
    resolve_late_arriving_keys,
)
from starmill.model.products import get_latest_states, with_product_keys
from starmill.model.star import NATURAL_KEY_COLUMNS, Star, StoredStar
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.frames import union_all
from starmill.operators.history import rewind_versions
from starmill.operators.joins import Lookup, SaltingSpec, lookup_all
from starmill.plans.snapshot import TableUpdates, Snapshot
from starmill.plans.star_steps import VERSIONED_DIMENSIONS, validate_and_publish
from starmill.plans.table_load import with_pending_loaded
from starmill.plans.warehouse import (
    CATEGORY_LISTS,
    DIM_PRODUCT,
    FACT_SALES,
    LATE_CHANGES,
    LOADED_FILES,
    PRODUCT_STATES,
    QUARANTINE,
    Warehouse,
)
from starmill.scratch import materialize
from starmill.session import run_concurrently
from starmill.sources.tables import SourceTables


def roll_back(warehouse: Warehouse, day: date) -> Snapshot:
    """Roll back every batch after ``day``, so that those batches are pending again.

    Later facts, products and dimension versions are removed, versions closed later are reopened,
    and overwritten products and staging tables are restored. Remaining rows keep their surrogate
    keys. Summaries in ``mart`` and ``live`` are dropped, and rebuilt by their next refresh.
    """
    before = warehouse.snapshot()
    draft = rewind_snapshot(warehouse, before, day)
    skips = [skip for skip in draft.skips if skip[-1] < draft.mark.isoformat()]
    return validate_and_publish(warehouse, before, replace(draft, skips=skips))


def rewind_snapshot(warehouse: Warehouse, snapshot: Snapshot, day: date) -> Snapshot:
    """Build the draft snapshot for ``roll_back``, dropping later fact partitions without a scan."""

    def is_rolled_back(batch: str | None) -> bool:
        return batch is not None and batch > day.isoformat()

    dimension_updates = run_concurrently(
        warehouse.spark,
        partial(_rewind_products, warehouse, snapshot, day),
        *[
            partial(_rewind_people, warehouse, snapshot, name, day)
            for name in VERSIONED_DIMENSIONS
        ],
    )
    batch_tables = [QUARANTINE, LOADED_FILES, *LATE_CHANGES.values()]
    pruned_tables = {
        name: snapshot[name].up_to("batchid", day)
        for name in batch_tables
        if name in snapshot.tables
    } | {FACT_SALES: snapshot[FACT_SALES].up_to("insert_date", day)}
    draft = replace(
        snapshot.with_tables(*dimension_updates, pruned_tables)
        .with_staging_of(day)
        .without("mart", "live"),
        loads=[load for load in snapshot.loads if not is_rolled_back(load.batchid)],
        epochs={},
        generation=uuid4().hex,
    )
    if is_rolled_back(snapshot.repaired_through):
        # Remaining facts may have been repaired with dimension rows that were just rolled back.
        draft, _ = _relink_facts(warehouse, draft)
    return warehouse.measured(draft)


def _rewind_people(
    warehouse: Warehouse, snapshot: Snapshot, name: str, day: date
) -> TableUpdates:
    versions = rewind_versions(
        VERSIONED_DIMENSIONS[name], warehouse.read(snapshot[name]), day
    )
    return {name: warehouse.write(name, versions, ["is_current"])}


def _rewind_products(
    warehouse: Warehouse, snapshot: Snapshot, day: date
) -> TableUpdates:
    states = warehouse.read(snapshot[PRODUCT_STATES]).where(
        F.col("insert_date") <= date_literal(day)
    )
    categories = warehouse.read(snapshot[CATEGORY_LISTS]).where(
        F.col("batchid") <= date_literal(day)
    )
    products = with_product_keys(
        get_latest_states(states), warehouse.read(snapshot[DIM_PRODUCT])
    )
    dfs_by_table = {
        DIM_PRODUCT: products,
        PRODUCT_STATES: states,
        CATEGORY_LISTS: categories,
    }
    write_tasks = [
        partial(warehouse.write, name, df) for name, df in dfs_by_table.items()
    ]
    return dict(zip(dfs_by_table, run_concurrently(warehouse.spark, *write_tasks)))


def batches_to_replay(snapshot: Snapshot, late_batch: date) -> list[date]:
    """Return the late batch and all later loaded batches. Skipped batches stay skipped."""
    return [late_batch, *(batch for batch in snapshot.batches if batch > late_batch)]


def backfill(warehouse: Warehouse, staged: SourceTables, late_batch: date) -> DataFrame:
    """Load a late-arriving batch as if all batches had been loaded in date order.

    ``staged`` must contain the late batch and all later loaded batches. Earlier facts and their
    keys are unchanged, except that key repairs that depended on those batches must be rerun.
    The result is published atomically.

    Returns:
        The added and restated facts; see ``restated_facts``.
    """
    before = warehouse.snapshot()
    batches = batches_to_replay(before, late_batch)
    replay_sources = staged.where(F.col("batchid").isin(*map(date_literal, batches)))
    start = rewind_snapshot(warehouse, before, late_batch - timedelta(days=1))
    # Nothing is restaged here, so preserve the staging tables and the quarantine.
    preserved_tables = {name: before[name] for name in (QUARANTINE, *before.stagings)}
    start = replace(start.with_tables(preserved_tables), stagings=before.stagings)
    after = validate_and_publish(
        warehouse, before, with_pending_loaded(warehouse, start, replay_sources)
    )
    return restated_facts(warehouse, before, after, late_batch)


def restated_facts(
    warehouse: Warehouse, before: Snapshot, after: Snapshot, since: date
) -> DataFrame:
    """Return facts from ``since`` on that are new ('added') or changed ('restated') in ``after``.

    A restatement may renumber surrogate keys, so foreign keys are compared by the dimension rows
    they reference. Each row has the current ``insert_date``, ``total_price``, ``customer_start``
    and ``employee_start``, with the previous values in columns prefixed with ``old_``.
    """
    new_star = warehouse.star(after)
    old_star = warehouse.star(before)
    keys = [f"sk_{role}" for role in ROLES]
    old_keys = {key: f"old_{key}" for key in keys}
    values_expr = (
        "struct(sk_date, transaction_no, quantity, discount, insert_date, total_price)"
    )

    def select_recent_facts(star: StoredStar, name: str) -> DataFrame:
        recent_facts = star.facts.where(F.col("insert_date") >= date_literal(since))
        return recent_facts.selectExpr("sales_id", *keys, f"{values_expr} as {name}")

    # Join new and old facts first, so the dimension lookups process one narrow row per pair.
    fact_pairs = (
        select_recent_facts(new_star, "now")
        .join(
            select_recent_facts(old_star, "old").withColumnsRenamed(old_keys),
            "sales_id",
            "left",
        )
        .selectExpr(
            "sales_id",
            "if(old is null, 'added', 'restated') as change",
            "now <=> old as same_values",
            "now.insert_date",
            "now.total_price",
            *keys,
            "old.insert_date as old_insert_date",
            "old.total_price as old_total_price",
            *old_keys.values(),
        )
    )
    key_lookups = [
        _key_mapping_lookup("product", old_star.products, new_star.products),
        _key_mapping_lookup(
            "employee", old_star.employees, new_star.employees, "start_date"
        ),
        _key_mapping_lookup(
            "customer", old_star.customers, new_star.customers, "start_date"
        ),
    ]
    folder_stats = after[FACT_SALES].extents.values()
    n_pairs = sum(
        stats.n_rows
        for stats in folder_stats
        if (stats.latest or "") >= since.isoformat()
    )
    salting = SaltingSpec(
        old_star.typical_facts.withColumnsRenamed(old_keys), "sales_id", n_rows=n_pairs
    )
    key_match_exprs = [
        f"if({key} is null, old_{key} is null, {key} <=> new_{key})" for key in keys
    ]
    is_unchanged = " and ".join(["same_values", *key_match_exprs])
    mapped_pairs = lookup_all(
        fact_pairs, key_lookups, salting, as_many=select_recent_facts(new_star, "now")
    )
    changed_facts = materialize(mapped_pairs.where(f"not ({is_unchanged})"))
    report_columns = ["insert_date", "total_price", "customer_start", "employee_start"]
    return replace(new_star, facts=changed_facts, typical_facts=changed_facts).sales(
        "sales_id",
        "change",
        *report_columns,
        *[f"old_{column}" for column in report_columns],
    )


def _key_mapping_lookup(
    role: str, old_dim: DataFrame, new_dim: DataFrame, *version_columns: str
) -> Lookup:
    """Build a lookup from a row's ``old_`` surrogate key to its ``new_`` key (null if removed)."""
    key = f"sk_{role}"
    join_keys = [f"{role}_id", *version_columns]
    joined = old_dim.selectExpr(*join_keys, f"{key} as old_{key}").join(
        new_dim.selectExpr(*join_keys, f"{key} as new_{key}"), join_keys, "left"
    )
    key_mapping = joined.withColumnRenamed("start_date", f"old_{role}_start")
    return Lookup.on(materialize(key_mapping.drop(f"{role}_id")), f"old_{key}")


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Resolve null foreign keys in facts whose customer, employee or product arrived late.

    Each key resolves to the first version of its dimension member, and a fact with a repaired
    product key uses that product's first price. Existing keys and prices never change, and the
    repair is idempotent. Summaries in ``mart`` become stale and are dropped until the next refresh.

    Returns:
        The repaired facts, with their resolved natural keys and the roles that were ``repaired``.
    """
    before = warehouse.snapshot()
    draft, changed_facts = _relink_facts(warehouse, before)
    after = (
        before if draft is before else validate_and_publish(warehouse, before, draft)
    )
    star = replace(
        warehouse.star(after),
        facts=changed_facts.withColumnRenamed("relinked", "repaired"),
    )
    return star.sales(
        "sales_id", "insert_date", "total_price", *NATURAL_KEY_COLUMNS, "repaired"
    )


def _relink_facts(
    warehouse: Warehouse, snapshot: Snapshot
) -> tuple[Snapshot, DataFrame]:
    """Re-resolve late-arriving dimension keys and return the draft snapshot and changed facts.

    Only facts matching ``HAS_UNRESOLVED_KEY`` are joined, and only partitions containing a changed
    fact are rewritten.
    """
    star = warehouse.star(snapshot)
    fact_table = replace(snapshot[FACT_SALES], schema=FACT_FILE_SCHEMA)
    first_states = deduplicate_by_key(
        star.product_states, ["product_id"], ["insert_date"]
    )
    first_prices = with_product_keys(first_states, star.products)
    unresolved_facts = warehouse.read(fact_table).where(HAS_UNRESOLVED_KEY)
    linked_facts = materialize(
        resolve_late_arriving_keys(
            unresolved_facts, first_prices, star.customers, star.employees
        )
    )
    changed_facts = linked_facts.where("size(relinked) > 0")
    batches = [
        batch for (batch,) in changed_facts.select("insert_date").distinct().collect()
    ]
    if not batches:
        return snapshot, changed_facts

    affected_partitions = fact_table.among("insert_date", batches)
    resolved_facts = warehouse.read(affected_partitions).where(
        f"not ({HAS_UNRESOLVED_KEY})"
    )
    relinked_facts = linked_facts.where(
        F.col("insert_date").isin(*map(date_literal, batches))
    ).drop("relinked")
    output_df = resolved_facts.unionByName(repartition_for_write(relinked_facts))
    rewritten, latest_batch = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(FACT_SALES, output_df, ["insert_date"]),
        lambda: _latest_dimension_batch(star),
    )
    draft = snapshot.with_tables(
        {FACT_SALES: snapshot[FACT_SALES] - affected_partitions + rewritten}
    )
    return replace(draft.without("mart"), repaired_through=latest_batch), changed_facts


def _latest_dimension_batch(star: Star) -> str | None:
    start_dates = [
        dim.selectExpr("start_date as day") for dim in (star.customers, star.employees)
    ]
    batch_dates = union_all(
        [*start_dates, star.products.selectExpr("insert_date as day")]
    )
    return batch_dates.selectExpr("string(max(day))").first()[0]
