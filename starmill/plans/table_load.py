"""Load the star schema from raw or staged tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.model.facts import sales_outline
from starmill.operators.frames import union_all
from starmill.operators.history import seed_versions
from starmill.operators.joins import SaltingSpec
from starmill.plans.snapshot import Load, Snapshot
from starmill.plans.staging import ingest_raw_table, with_quarantined
from starmill.plans.star_steps import (
    DIMENSIONS,
    VERSIONED_DIMENSIONS,
    append_facts,
    merge_dimensions,
    validate_and_publish,
)
from starmill.plans.warehouse import QUARANTINE, Warehouse
from starmill.schemas import CATEGORIES, SALES, SOURCES
from starmill.scratch import materialize, scratch_scope
from starmill.session import run_concurrently
from starmill.sources.tables import SourceTables


def _is_pending(snapshot: Snapshot) -> Column:
    return (
        F.col("batchid") > date_literal(snapshot.mark)
        if snapshot.loads
        else F.lit(True)
    )


def load_raw_tables(warehouse: Warehouse, raw: SourceTables) -> Snapshot:
    """Stage and load all raw batches after the high-water mark, then publish them atomically.

    Invalid rows are quarantined. Each staging table is left holding its latest batch.
    """
    base = warehouse.snapshot()
    pending = raw.where(_is_pending(base))
    tasks = [
        partial(ingest_raw_table, warehouse, source, pending[source])
        for source in SOURCES
    ]
    results = dict(zip(SOURCES, run_concurrently(warehouse.spark, *tasks)))
    non_empty_results = [result for result in results.values() if result.batches]
    if not non_empty_results:
        return base
    draft = base
    for result in non_empty_results:
        draft = with_quarantined(draft, result)
        for batch in result.batches:
            draft = draft.with_staged(result.as_staging(batch))
    staged = SourceTables(lambda source: warehouse.read(results[source].accepted))
    return validate_and_publish(
        warehouse, base, with_pending_loaded(warehouse, draft, staged)
    )


def load_star(warehouse: Warehouse, staged: SourceTables) -> Snapshot:
    """Load dimensions, then facts, for staged batches after the high-water mark and advance it."""
    base = warehouse.snapshot()
    draft = with_pending_loaded(warehouse, base, staged)
    return base if draft is base else validate_and_publish(warehouse, base, draft)


@scratch_scope()
def with_pending_loaded(
    warehouse: Warehouse, snapshot: Snapshot, staged: SourceTables
) -> Snapshot:
    """Return the unpublished ``load_star`` result, or ``snapshot`` itself if nothing is pending."""
    is_pending = _is_pending(snapshot)
    pending = staged.where(is_pending)
    # Scan the sales once for both the load log counts and lookup join planning.
    stats_df = materialize(sales_outline(pending[SALES]))
    other_dfs = [
        _select_record_counts(pending[source], "other")
        for source in SOURCES
        if source is not SALES
    ]
    quarantined_df = _select_record_counts(
        warehouse.read(snapshot[QUARANTINE]).where(is_pending), "quarantined"
    )
    counts_df = union_all(
        [_select_record_counts(stats_df, "sales", "n_rows"), *other_dfs, quarantined_df]
    )
    if snapshot.loads and counts_df.isEmpty():
        return snapshot
    predicates = ("kind = 'sales'", "kind != 'quarantined'", "kind = 'quarantined'")
    totals_df = counts_df.groupBy("batchid").agg(
        *[F.expr(f"sum(if({p}, n, 0))") for p in predicates]
    )
    first_batch = snapshot.mark + timedelta(days=1) if snapshot.loads else date.min
    merge = partial(
        merge_dimensions, warehouse, snapshot, pending, first_batch=first_batch
    )
    draft, totals = run_concurrently(warehouse.spark, merge, totals_df.collect)
    loads = {
        batch: Load(batch.isoformat(), *counts) for batch, _, *counts in sorted(totals)
    }
    salting = SaltingSpec(
        stats_df, "salesid", n_rows=sum(n_sales for _, n_sales, *_ in totals)
    )
    draft = append_facts(
        warehouse, draft, pending[SALES], list(loads), snapshot, salting
    )
    return draft.with_loads(loads.values())


def _select_record_counts(
    df: DataFrame, kind: str, count_expr: str = "1L"
) -> DataFrame:
    return df.selectExpr("batchid", f"'{kind}' as kind", f"{count_expr} as n")


def load_dimensions(
    warehouse: Warehouse,
    staged: SourceTables,
    dimensions: Sequence[str] = DIMENSIONS,
    batch: date | None = None,
) -> Snapshot:
    """Merge one staged ``batch``, or all batches by default, into the given dimensions.

    Merging an already loaded batch is a no-op. The high-water mark is not advanced.
    """
    base = warehouse.snapshot()
    if batch:
        category_history_df = staged[CATEGORIES].where(
            F.col("batchid") <= date_literal(batch)
        )
        staged = staged.where(F.col("batchid") == date_literal(batch)).with_table(
            CATEGORIES, category_history_df
        )
    draft = merge_dimensions(warehouse, base, staged, dimensions)
    return validate_and_publish(warehouse, base, draft)


def load_facts(warehouse: Warehouse, sales_df: DataFrame, batch: date) -> Snapshot:
    """Append one batch's new staged sales. The batch's dimensions must already be loaded.

    The load is idempotent. The high-water mark is not advanced.
    """
    base = warehouse.snapshot()
    draft = append_facts(
        warehouse,
        base,
        sales_df.where(F.col("batchid") == date_literal(batch)),
        [batch],
    )
    return validate_and_publish(warehouse, base, draft)


def seed_dimension(
    warehouse: Warehouse, name: str, df: DataFrame, start_date: date | None = None
) -> Snapshot:
    """Seed ``DIM_CUSTOMER`` or ``DIM_EMPLOYEE`` from a source extract that has no history.

    Omitted columns take the table's defaults: an open-ended version effective from ``start_date``,
    which defaults to today. Ids already in the dimension are skipped.
    """
    base = warehouse.snapshot()
    current_df = warehouse.read(base[name].among("is_current", ["true"]))
    with scratch_scope():
        start_date = start_date or date.today()
        seed_df = seed_versions(
            VERSIONED_DIMENSIONS[name], current_df, df, start_date, base[name].last_key
        )
        inserted = warehouse.write(name, seed_df, ["is_current"])
    return validate_and_publish(
        warehouse, base, base.with_tables({name: base[name] + inserted})
    )
