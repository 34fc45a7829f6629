"""Tests that fact appends skip redundant validation while still rejecting invalid rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from starmill.operators.frames import conform_to_schema
from starmill.plans import offers
from starmill.plans.offers import try_append_each_batch, try_append_facts
from starmill.plans.snapshot import Table
from starmill.plans.warehouse import DIM_TIME, FACT_SALES
from starmill.schemas import DIM_TIME_SCHEMA, SALES
from tests.support import create_df, collect_sorted_rows

FIRST, SECOND = date(2020, 1, 1), date(2020, 1, 2)
FACT_SCHEMA = {
    "sales_id": "bigint",
    "insert_date": "date",
    "total_price": "decimal(18,2)",
}


def sales(spark, *batches):
    rows = [
        (id_, FIRST, date(2020, 1, day))
        for day, ids in enumerate(batches, 1)
        for id_ in ids
    ]
    schema = {"salesid": "bigint", "salesdate": "date", "batchid": "date"}
    return conform_to_schema(create_df(spark, schema, rows), SALES.schema)


def summarize_outcomes(attempts):
    def get_violating_ids(attempt):
        return (
            None
            if attempt.violations is None
            else collect_sorted_rows(attempt.violations, "sales_id")
        )

    return [
        (attempt.n_offered, attempt.facts.n_rows, get_violating_ids(attempt))
        for _, attempt in attempts
    ]


def test_dimensions_are_read_once_and_stored_facts_once_per_batch(
    spark, warehouse, monkeypatch
):
    checked_files, searched_row_counts = [], []

    def spy_on_check(check):
        def wrapper(tables):
            checked_files.append(
                " ".join(f for df, _ in tables for f in df.inputFiles())
            )
            return check(tables)

        return wrapper

    def search_spy(warehouse, facts, ids, search=offers.stored_facts_among):
        searched_row_counts.append(facts.n_rows)
        return search(warehouse, facts, ids)

    monkeypatch.setattr(offers, "keys_hold", spy_on_check(offers.keys_hold))
    monkeypatch.setattr(offers, "judge_keys", spy_on_check(offers.judge_keys))
    monkeypatch.setattr(offers, "stored_facts_among", search_spy)
    outcomes = summarize_outcomes(
        try_append_each_batch(warehouse, sales(spark, [1, 2, 2], [2, 3], [1]))
    )
    assert outcomes == [
        (2, 2, None),
        (2, 2, [(2,)]),
        (1, 3, None),
        (1, 3, [(1,)]),
        (0, 3, None),
    ]
    assert sum("/dim_time/" in files for files in checked_files) == 1
    assert searched_row_counts == [0, 2, 0, 3, 0]


def test_empty_input_skips_append_and_null_id_fails_both_attempts(spark, warehouse):
    assert summarize_outcomes(try_append_each_batch(warehouse, sales(spark))) == []
    assert (
        summarize_outcomes(try_append_each_batch(warehouse, sales(spark, [1, None])))
        == [(2, 0, [(None,)])] * 2
    )


def test_foreign_key_violation_rejects_only_the_affected_append(
    spark, warehouse, monkeypatch
):
    def with_unknown_product(*args, original_keyed_facts=offers.keyed_facts):
        return original_keyed_facts(*args).withColumn(
            "sk_product", F.expr("if(sales_id = 3, 9L, null)")
        )

    monkeypatch.setattr(offers, "keyed_facts", with_unknown_product)
    outcomes = summarize_outcomes(
        try_append_each_batch(warehouse, sales(spark, [1], [2, 3]))
    )
    assert outcomes == [(1, 1, None), (2, 1, [(3,)]), (1, 2, None)]


def test_tables_changed_between_attempts_are_revalidated(spark, warehouse):
    attempts = try_append_each_batch(warehouse, sales(spark, [1], [1, 2]))
    assert summarize_outcomes([next(attempts), next(attempts)]) == [
        (1, 1, None),
        (2, 1, [(1,)]),
    ]
    try_append_facts(warehouse, create_df(spark, FACT_SCHEMA, [(2, FIRST, None)]))
    warehouse.publish(
        warehouse.snapshot().with_tables({DIM_TIME: Table(DIM_TIME_SCHEMA)})
    )
    _, retry = next(attempts)
    assert collect_sorted_rows(
        retry.violations, "sales_id", "problems", "stored_on"
    ) == [(2, ["sales_id:repeated", "sk_date:undefined"], FIRST)]


def test_append_statistics_match_full_scan(spark, warehouse):
    price = Decimal("1.25")
    for rows, is_published in [
        ([(-1, FIRST, price), (5, FIRST, None)], True),
        ([(6, FIRST, None)], True),
        ([(7, FIRST, price), (8, SECOND, price)], True),
        ([(9, None, price)], False),
        ([(9, None, price), (10, SECOND, price)], False),
    ]:
        attempt = try_append_facts(warehouse, create_df(spark, FACT_SCHEMA, rows))
        assert (attempt.n_offered, attempt.violations is None) == (
            len(rows),
            is_published,
        )
    snapshot = warehouse.snapshot()
    without_stats = snapshot.with_tables(
        {FACT_SALES: replace(snapshot[FACT_SALES], extents={})}
    )
    assert (
        snapshot[FACT_SALES].extents
        == warehouse.measured(without_stats)[FACT_SALES].extents
    )
