"""Tests that each micro-batch looks up stored facts once and validates new facts against them."""

from __future__ import annotations

from datetime import date

import pytest

from starmill.model.facts import Sales
from starmill.operators import joins
from starmill.operators.constraints import ConstraintViolation
from starmill.operators.frames import conform_to_schema
from starmill.plans import star_steps
from starmill.plans.warehouse import FACT_SALES, QUARANTINE
from starmill.schemas import SALES
from starmill.streaming.loads import maintain_facts
from starmill.streaming.replay import replay_table
from tests.support import create_df, collect_sorted_rows, override_spark_conf

FIRST, SECOND, THIRD = (date(2020, 1, day) for day in (1, 2, 3))
SALE_SCHEMA = {"salesid": "bigint", "batchid": "date"}


def test_micro_batch_avoids_redundant_lookups_and_planning_scans(
    spark, warehouse, monkeypatch
):
    stored_row_counts, spreads = [], []

    def lookup_spy(
        warehouse, facts, ids, original_lookup=star_steps.stored_facts_among
    ):
        stored_row_counts.append(facts.n_rows)
        return original_lookup(warehouse, facts, ids)

    monkeypatch.setattr(star_steps, "stored_facts_among", lookup_spy)
    monkeypatch.setattr(
        joins, "_grid_for", lambda df, lookups, spread: spreads.append(spread)
    )
    rows = [
        (1, FIRST),
        (1, FIRST),
        (1, SECOND),
        (2, SECOND),
        (None, SECOND),
        (None, THIRD),
    ]
    raw_df = conform_to_schema(create_df(spark, SALE_SCHEMA, rows), SALES.raw_schema)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        replay_table(
            raw_df, SALES, lambda stream_df: maintain_facts(warehouse, stream_df)
        )
    facts = collect_sorted_rows(warehouse.read(FACT_SALES), "sales_id", "insert_date")
    assert facts == [(1, FIRST), (2, SECOND)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "batchid") == [
        (SECOND,),
        (THIRD,),
    ]
    assert stored_row_counts == [0, 1, 2]
    assert [spread.n_rows for spread in spreads] == [2, 2, 0]


def test_rejects_duplicate_sale_when_deduplication_is_bypassed(
    spark, warehouse, monkeypatch
):
    fact_df = create_df(
        spark, {"sales_id": "bigint", "insert_date": "date"}, [(1, FIRST)]
    )
    empty_snapshot = warehouse.snapshot()
    stored_facts = empty_snapshot[FACT_SALES] + warehouse.write(
        FACT_SALES, fact_df, ["insert_date"]
    )
    snapshot = warehouse.publish(empty_snapshot.with_tables({FACT_SALES: stored_facts}))
    monkeypatch.setattr(Sales, "without", lambda sales, loaded: sales)
    duplicate_df = conform_to_schema(
        create_df(spark, SALE_SCHEMA, [(1, SECOND)]), SALES.schema
    )
    with pytest.raises(ConstraintViolation, match="sales_id 1 is repeated"):
        star_steps.append_and_validate_facts(
            warehouse, snapshot, duplicate_df, [SECOND]
        )
