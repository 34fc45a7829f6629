"""Tests that sales and facts join all dimensions in one shuffle when none can be broadcast."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from starmill.model.calendar import DEFAULT_CALENDAR
from starmill.model.facts import Sales, build_facts, historical_price_lookup
from starmill.operators.dedupe import split_duplicate_candidates
from starmill.operators.frames import conform_to_schema
from starmill.operators.joins import (
    Lookup,
    SaltingSpec,
    lookup_all,
    lookup_as_of,
    search_as_of,
)
from starmill.plans.table_load import load_dimensions, load_star
from starmill.plans.warehouse import FACT_SALES
from starmill.queries.inputs import staged_tables
from starmill.schemas import SALES
from starmill.scratch import materialize
from starmill.streaming.loads import maintain_facts
from starmill.streaming.replay import replay_table
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)

DAY = "date'2022-01-01'"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def sales(spark):
    """Return two sales batches with duplicate IDs, unknown and null keys, and a hot customer key."""
    df = spark.range(20_000).selectExpr(
        "id % 19001 as salesid",
        "pmod(hash(id, 1), 44) as salespersonid",
        "case id % 4 when 0 then null when 1 then 7 else pmod(hash(id, 2), 66) end as customerid",
        "pmod(hash(id, 3), 55) as productid",
        "1 + id % 3 as quantity",
        "0 as discount",
        f"{DAY} + int(id % 2) as batchid",
    )
    return materialize(conform_to_schema(df, SALES.schema))


def count_row_shuffles(df, n_tables=3):
    return len(re.findall(r"Exchange .*_route#", get_final_plan(df))) - n_tables


def create_name_lookups(spark, n_keys):
    return {
        key: spark.range(n_keys).selectExpr(
            f"id as {key}", f"concat('{key}', id) as {key}_name"
        )
        for key in ("salespersonid", "customerid", "productid")
    }


@pytest.mark.parametrize(("n_keys", "n_shuffles"), [(40, 1), (100_000, 3)])
def test_lookups_share_shuffle_unless_replication_costs_more(
    spark, sales, n_keys, n_shuffles
):
    tables = create_name_lookups(spark, n_keys)
    expected = sales
    for key, table in tables.items():
        expected = expected.join(table, key, "left")
    lookups = [Lookup.on(table, key) for key, table in tables.items()]
    actual = lookup_all(sales, lookups, SaltingSpec(sales, "salesid"))
    assert sorted(actual.columns) == sorted(expected.columns)
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )
    assert count_row_shuffles(actual) == n_shuffles


def test_small_lookups_share_shuffle_despite_one_large_table(spark, sales):
    large_lookup = {"customerid": create_name_lookups(spark, 200_000)["customerid"]}
    tables = create_name_lookups(spark, 4000) | large_lookup
    expected = sales
    for key, table in tables.items():
        expected = expected.join(table, key, "left")
    lookups = [Lookup.on(table, key) for key, table in tables.items()]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
        actual = lookup_all(sales, lookups, SaltingSpec(sales, "salesid"))
    assert sorted(actual.columns) == sorted(expected.columns)
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )
    assert count_row_shuffles(actual) == 2


def test_rows_with_identical_join_keys_are_evenly_partitioned(spark, sales):
    tables = create_name_lookups(spark, 40)
    skewed_sales = materialize(sales.withColumns(dict.fromkeys(tables, F.expr("7L"))))
    lookups = [Lookup.on(table, key) for key, table in tables.items()]
    actual = lookup_all(skewed_sales, lookups, SaltingSpec(skewed_sales, "salesid"))
    matched_count = F.count_if(F.concat(*[f"{key}_name" for key in tables]).isNotNull())
    sizes = [
        size
        for _, size in actual.groupBy(F.spark_partition_id())
        .agg(matched_count)
        .collect()
    ]
    assert sum(sizes) == 20_000
    assert len(sizes) >= 2 * spark.sparkContext.defaultParallelism and max(
        sizes
    ) < 2 * min(sizes)


def test_splits_unique_keys_from_duplicate_candidates(spark):
    keys = [None, None, -1, -1, -2, 5, 6, 6 + 2**26, 70, 2**63 - 3]
    df = create_df(spark, {"key": "bigint"}, [(key,) for key in keys])
    unique_df, candidates_df = split_duplicate_candidates(
        df, "key", taken=spark.range(6, 8)
    )
    assert collect_sorted_rows(unique_df) == [(-2,), (5,), (70,), (2**63 - 3,)]
    assert collect_sorted_rows(candidates_df) == [
        (-1,),
        (-1,),
        (6,),
        (6 + 2**26,),
        (None,),
        (None,),
    ]


def test_surrogate_key_and_price_lookups_share_one_shuffle(spark, sales):
    def create_scd2_dimension(role):
        return spark.range(80).selectExpr(
            f"id as sk_{role}",
            f"id % 40 as {role}_id",
            f"{DAY} + int(id div 40) as start_date",
            f"if(id < 40, {DAY} + {int(role == 'customer')}, date'9999-12-31') as end_date",
            "id >= 40 as is_current",
        )

    prices = spark.range(100).selectExpr(
        "id % 50 as product_id",
        f"{DAY} + int(id div 50) as valid_from",
        f"if(id < 50, {DAY} + 1, null) as valid_to",
        "cast(id as decimal(18,2)) as product_price",
        "id % 50 + 1 as sk_product",
    )

    def create_facts(new_sales):
        dimensions = create_scd2_dimension("customer"), create_scd2_dimension(
            "employee"
        )
        return build_facts(
            new_sales, historical_price_lookup(prices), *dimensions, DEFAULT_CALENDAR
        )

    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        expected = collect_sorted_rows(create_facts(Sales.of(sales)))
    actual = create_facts(Sales.unseen(sales))
    assert len(expected) == 19_001 and collect_sorted_rows(actual) == expected
    assert count_row_shuffles(actual) == 1


def test_price_histories_are_replicated_without_redundant_keys_or_start_dates(
    spark, sales
):
    prices = spark.range(100).selectExpr(
        "id % 50 as product_id",
        f"{DAY} + int(id % 2 + id div 50) as valid_from",
        f"{DAY} + int(id % 2 + id div 50) + 1 as valid_to",
        "id as price",
    )
    join_columns = {
        "row_key": "productid",
        "period_key": "product_id",
        "day": "batchid",
    }
    names = create_name_lookups(spark, 40)["customerid"]
    price_lookup = Lookup(prices, "productid", partial(search_as_of, **join_columns))
    actual = lookup_all(
        sales,
        [price_lookup, Lookup.on(names, "customerid")],
        SaltingSpec(sales, "salesid"),
    )
    expected = lookup_as_of(sales, prices, **join_columns)
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )
    plan = get_final_plan(actual)
    assert plan.count("ShuffledHashJoin") == 2
    assert re.search(r"AS _starts#.*\n(.*AQEShuffleRead.*\n)?.*ShuffleQueryStage", plan)
    assert not re.search(r"collect_list\(struct\([^)]*product_id", plan)


@pytest.fixture
def fact_writes(warehouse, monkeypatch):
    """Record the number of full sales shuffles (lookup or rebalance) in each fact table write."""
    shuffle_counts = []
    original_write = warehouse.write

    def write_spy(name, df, *partition_by):
        if name == FACT_SALES:
            shuffle_counts.append(
                count_row_shuffles(df) + get_final_plan(df).count("REBALANCE")
            )
        return original_write(name, df, *partition_by)

    monkeypatch.setattr(warehouse, "write", write_spy)
    return shuffle_counts


def test_each_trigger_shuffles_sales_once(
    spark, warehouse, small_dir, sales, fact_writes
):
    load_dimensions(warehouse, staged_tables(spark, small_dir))
    raw_sales = conform_to_schema(sales, SALES.raw_schema)
    replay_table(
        raw_sales, SALES, lambda stream: maintain_facts(warehouse, stream), triggers=2
    )
    first_batches = sales.groupBy("salesid").agg(F.min("batchid"))
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "sales_id", "insert_date"
    ) == collect_sorted_rows(first_batches)
    assert fact_writes == [1, 1]


def test_multi_batch_load_shuffles_sales_once(
    spark, warehouse, small_dir, sales, fact_writes
):
    load_star(warehouse, staged_tables(spark, small_dir).with_table(SALES, sales))
    first_batches = sales.groupBy("salesid").agg(F.min("batchid"))
    assert collect_sorted_rows(
        warehouse.read(FACT_SALES), "sales_id", "insert_date"
    ) == collect_sorted_rows(first_batches)
    assert fact_writes == [1]
