"""Append facts from any source, enforcing table-wide constraints (write-audit-publish)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmill.functions.labels import matching_labels
from starmill.functions.money import money_sum
from starmill.model.facts import FACT_FILE_SCHEMA, ROLES, Sales, repartition_for_write
from starmill.operators.constraints import (
    ConstrainedTables,
    KeyConstraint,
    judge_keys,
    keys_hold,
)
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.frames import conform_to_schema
from starmill.operators.joins import SaltingSpec, lookup
from starmill.plans.snapshot import TableUpdates, FolderStats, Snapshot, Table
from starmill.plans.star_steps import (
    DIMENSIONS,
    keyed_facts,
    new_fact_constraints,
    stored_facts_among,
)
from starmill.plans.warehouse import DIM_TIME, FACT_SALES, Warehouse
from starmill.scratch import materialize, scratch_scope
from starmill.session import run_concurrently

DRAFTS = "etl.fact_drafts"
VIOLATIONS = "etl.fact_violations"

_NO_FACTS = Table(FACT_FILE_SCHEMA)


@dataclass(frozen=True)
class AppendResult:
    """The outcome of an attempt to append facts.

    Attributes:
        n_offered: The number of rows submitted.
        facts: The stored fact table after the attempt.
        violations: ``None`` if the rows were published. Otherwise the invalid rows, each with its
            ``problems`` as "column:problem" and ``stored_on``, the date its ID was already loaded.
    """

    n_offered: int
    facts: Table
    violations: DataFrame | None = None


@dataclass(frozen=True)
class ValidatedAgainst:
    """The tables that all incoming rows have already been validated against.

    Attributes:
        dimensions: Four valid dimensions that contain every key the rows reference.
        facts: Existing facts that share no IDs with the rows.
    """

    dimensions: TableUpdates | None = None
    facts: Table = _NO_FACTS


@scratch_scope()
def try_append_facts(
    warehouse: Warehouse, draft: DataFrame, cleared: ValidatedAgainst | None = None
) -> AppendResult:
    """Append rows with the columns of ``dm.fact_sales``, or reject them all.

    The append is rejected if a ``sales_id`` is null, duplicated or already stored, an ``insert_date``
    is null, or a foreign key has no matching dimension row. Readers never see rejected rows.

    Tables in ``cleared`` are not read again. Anything that has changed since is validated.
    """
    before = warehouse.snapshot()
    cleared = cleared or ValidatedAgainst()
    staged = _write_draft(warehouse, draft)
    rows = warehouse.read(replace(staged, schema=before[FACT_SALES].schema))
    conflicts, has_conflicts = _find_key_conflicts(
        warehouse, before[FACT_SALES] - cleared.facts, rows
    )
    constraints = new_fact_constraints(warehouse, before, rows, conflicts)
    if cleared.dimensions == _dimensions(before):
        constraints = _filter_constraints(
            constraints, lambda check: check.constraint == "sales_id"
        )
    keys_valid, after = run_concurrently(
        warehouse.spark,
        lambda: not has_conflicts and keys_hold(constraints),
        lambda: warehouse.measured(
            before.with_tables({FACT_SALES: before[FACT_SALES] + staged})
        ),
    )
    new_facts = after[FACT_SALES] - before[FACT_SALES]
    # Rows with a null insert_date land in their own partition, whose statistics have no latest date.
    dates_valid = all(stats.latest for stats in new_facts.extents.values())
    if keys_valid and dates_valid:
        warehouse.publish(_invalidate_stale_summaries(after, staged))
        return AppendResult(new_facts.n_rows, after[FACT_SALES])
    violations = warehouse.write(
        VIOLATIONS, _find_violations(rows, judge_keys(constraints), conflicts)
    )
    return AppendResult(
        new_facts.n_rows, before[FACT_SALES], warehouse.read(violations)
    )


def _write_draft(warehouse: Warehouse, draft: DataFrame) -> Table:
    """Write rows to unpublished folders. For a single batch, collect statistics during the write."""
    observation = Observation()
    rows = conform_to_schema(draft, FACT_FILE_SCHEMA).observe(
        observation,
        F.count("*").alias("n_rows"),
        F.min("sales_id").alias("least_key"),
        F.max("sales_id").alias("greatest_key"),
        F.max("insert_date").cast("string").alias("latest"),
        money_sum("total_price").cast("string").alias("amount"),
    )
    staged = warehouse.write(FACT_SALES, rows, ["insert_date"])
    if len(staged.folders) != 1:
        return staged
    return replace(staged, extents={staged.folders[0]: FolderStats(**observation.get)})


def _find_key_conflicts(
    warehouse: Warehouse, facts: Table, rows: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the existing facts that share a ``sales_id`` with ``rows``, and whether there are any."""
    existing_facts = stored_facts_among(warehouse, facts, rows.select("sales_id"))
    conflicts = existing_facts.select("sales_id", "insert_date")
    if not facts.folders:
        return conflicts, False
    observation = Observation()
    conflicts = materialize(
        conflicts.observe(observation, F.count("*").alias("n_rows"))
    )
    return conflicts, observation.get["n_rows"] > 0


def _dimensions(snapshot: Snapshot) -> TableUpdates:
    return {name: snapshot[name] for name in (DIM_TIME, *DIMENSIONS)}


def _filter_constraints(
    tables: ConstrainedTables, predicate: Callable[[KeyConstraint], bool]
) -> ConstrainedTables:
    """Keep the constraints that match ``predicate``, dropping tables that have none left."""
    return [
        (df, matching)
        for df, constraints in tables
        if (matching := list(filter(predicate, constraints)))
    ]


def _check_dimension_keys(
    warehouse: Warehouse, snapshot: Snapshot, staged_facts: Table
) -> ValidatedAgainst:
    """Validate dimension keys for all batches at once. One invalid key leaves them all unvalidated."""
    rows = warehouse.read(staged_facts)
    no_conflicts = warehouse.read(_NO_FACTS)
    constraints = new_fact_constraints(warehouse, snapshot, rows, no_conflicts)
    keys_valid = keys_hold(
        _filter_constraints(constraints, lambda check: check.constraint != "sales_id")
    )
    return ValidatedAgainst(_dimensions(snapshot) if keys_valid else None)


def _invalidate_stale_summaries(snapshot: Snapshot, new_facts: Table) -> Snapshot:
    """Drop the summaries if facts arrive late, since incremental refreshes only read newer batches."""
    earliest_date = min(new_facts.days("insert_date"), default=date.max).isoformat()
    summaries = [
        table for name, table in snapshot.tables.items() if name.startswith("mart.")
    ]
    is_stale = any(earliest_date <= (table.through or "") for table in summaries)
    return snapshot.without("mart") if is_stale else snapshot


def _find_violations(
    rows: DataFrame, check_results: DataFrame, clashes: DataFrame
) -> DataFrame:
    key_violations = materialize(check_results.where("problem is not null"))
    key_cols = {"sales_id", *(f"sk_{role}" for role in ("date", *ROLES))}
    failed_keys = sorted(
        key_cols.intersection(
            key_violations.agg(F.collect_set("constraint")).first()[0]
        )
    )
    annotated = rows.withColumn("_row", F.monotonically_increasing_id())
    salting = SaltingSpec(annotated, "_row")
    for key in failed_keys:
        problems = key_violations.where(F.col("constraint") == key).selectExpr(
            f"cast(key_value as {FACT_FILE_SCHEMA[key]}) as {key}",
            f"concat('{key}:', problem) as _{key}",
        )
        annotated = lookup(annotated, problems, [key], spread=salting)
    null_checks = {
        f"{name}:null": F.col(name).isNull() for name in ("sales_id", "insert_date")
    }
    key_problems = F.array_compact(F.array([f"_{key}" for key in failed_keys]))
    all_problems = F.concat(key_problems, matching_labels(null_checks))
    # Every conflict matches an invalid row, so a broadcast would move as many rows as a shuffle.
    existing_facts = clashes.selectExpr("sales_id", "insert_date as stored_on").hint(
        "merge"
    )
    invalid_rows = annotated.select(
        *rows.columns, all_problems.alias("problems")
    ).where("size(problems) > 0")
    return lookup(invalid_rows, existing_facts, ["sales_id"]).select(
        *invalid_rows.columns, "stored_on"
    )


def try_append_each_batch(
    warehouse: Warehouse, sales: DataFrame
) -> Iterator[tuple[date, AppendResult]]:
    """Load staged sales batch by batch, relying on constraints to reject redelivered sales.

    The dimensions must already be loaded. Each batch is first attempted in full. If rejected, it is
    retried once without the violating rows, which are its redeliveries. Each sale is validated
    against the dimensions and existing facts only once, regardless of retries.
    """
    snapshot = warehouse.snapshot()
    deduplicated_sales = Sales(deduplicate_by_key(sales, ["salesid", "batchid"]), sales)
    facts = keyed_facts(warehouse, snapshot, deduplicated_sales, [date.min, date.max])
    staged_facts = warehouse.write(
        DRAFTS, repartition_for_write(facts), ["insert_date"]
    )
    validated = _check_dimension_keys(warehouse, snapshot, staged_facts)
    for batch_date in staged_facts.days("insert_date"):
        batch_df = warehouse.read(staged_facts.among("insert_date", [batch_date]))
        result = try_append_facts(warehouse, batch_df, validated)
        yield batch_date, result
        if result.violations is not None:
            # The violations include every ID that the batch shares with existing facts.
            valid_df = batch_df.join(result.violations, "sales_id", "anti")
            yield batch_date, try_append_facts(
                warehouse, valid_df, replace(validated, facts=result.facts)
            )
