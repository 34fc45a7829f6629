"""Tests comparing the generic operators' large-data code paths with brute-force results."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from starmill.operators.components import connected_components
from starmill.operators.constraints import (
    ConstraintViolation,
    KeyConstraint,
    enforce_constraints,
    foreign_key,
    judge_keys,
    keys_hold,
    unique_key,
)
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.frames import conform_to_schema
from starmill.operators.joins import (
    SaltingSpec,
    is_broadcastable,
    lookup,
    lookup_as_of,
    search_as_of,
)
from starmill.operators.pairs import frequent_pairs
from starmill.operators.ranking import assign_keys, running_totals
from starmill.scratch import materialize
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)

TWO_BIGINTS_SCHEMA = {"a": "bigint", "b": "bigint"}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 1 and a sixth have a null key."""
    key_expr = "case when id % 3 = 0 then 1 when id % 6 = 1 then null else id end"
    return materialize(
        spark.range(60_000, numPartitions=8).selectExpr("id", f"{key_expr} as key")
    )


def largest_partition_share(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_deduplicate_keeps_first_row_in_code_point_order_with_nulls_last(spark):
    rows = [
        (1, None),
        (1, "\U0001d49c"),
        (1, "Ａ"),
        (2, None),
        (None, "b"),
        (None, "a"),
    ]
    deduplicated = deduplicate_by_key(
        create_df(spark, {"key": "bigint", "text": "string"}, rows), ["key"]
    )
    assert collect_sorted_rows(deduplicated) == [(1, "Ａ"), (2, None), (None, "a")]


def test_hot_key_is_partially_deduplicated_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_final_plan(
        deduplicate_by_key(skewed, ["key"])
    )


def test_salting_reduces_lookup_skew_without_changing_results(spark, skewed):
    table = materialize(
        spark.range(0, 60_000, 1).selectExpr("id as key", "-id as value")
    )
    unsalted = lookup(skewed, table, ["key"])
    salted = lookup(skewed, table, ["key"], spread=SaltingSpec(skewed, "id"))
    assert collect_sorted_rows(salted) == collect_sorted_rows(unsalted)
    assert largest_partition_share(unsalted) > 1 / 3
    assert largest_partition_share(salted) < 1 / 5


def test_aqe_splits_skewed_lookup_between_aggregations_on_join_key(spark, skewed):
    key_counts = skewed.groupBy("key").count()
    totals = (
        lookup(skewed, key_counts, ["key"], "inner")
        .groupBy("key")
        .agg(F.max("id"), F.sum("count"))
    )
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with override_spark_conf(spark, small_thresholds):
        assert "skew=true" in get_final_plan(totals)


def test_salting_handles_many_hot_keys(spark):
    df = materialize(spark.range(200_000).selectExpr("id", "id % 100 as key"))
    table = materialize(spark.range(100).selectExpr("id as key"))
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "64"}):
        salted = lookup(df, table, ["key"], spread=SaltingSpec(df, "id"))
        partitions_per_key = (
            salted.select("key", F.spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert partitions_per_key.agg(F.min("count")).first()[0] > 2


def test_source_of_unknown_size_is_not_broadcastable(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert is_broadcastable(
            materialize(spark.range(9)).join(
                create_df(spark, TWO_BIGINTS_SCHEMA, [(1, 2)])
            )
        )
        assert not is_broadcastable(
            spark.sparkContext.parallelize([(1,)]).toDF("a bigint")
        )


def test_search_as_of_matches_lookup_as_of(spark, capsys):
    date_expr = "date'2020-01-01' + int({})".format
    # Key k has k two-day periods separated by gaps. The last is open-ended if k is even.
    periods = spark.range(1, 70).selectExpr(
        "id as key", "explode(sequence(0, id - 1)) as value"
    )
    periods = periods.selectExpr(
        "*",
        f"{date_expr('3 * value')} as valid_from",
        f"if(value = key - 1 and key % 2 = 0, null, {date_expr('3 * value + 2')}) as valid_to",
    )
    df = spark.range(17_000).selectExpr(
        "nullif(id % 71, 70) as wanted",
        f"{date_expr('nullif(id div 71, 230) - 2')} as day",
    )
    join_columns = {"row_key": "wanted", "period_key": "key", "day": "day"}
    actual = search_as_of(df, periods, **join_columns)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        lookup_as_of(df, periods, **join_columns)
    )
    actual = actual.where("value > 1")
    assert not re.search("Join .*valid_from", get_final_plan(actual))
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    actual.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_surrogate_keys_are_gapless_ordered_and_start_after_last_key(spark):
    rng = Random(1)
    rows = list(
        {(rng.randrange(3), rng.randrange(-(2**62), 2**62)) for _ in range(3000)}
    )
    actual = assign_keys(
        create_df(spark, TWO_BIGINTS_SCHEMA, rows), ["a", "b"], "key", last_key=40
    )
    assert collect_sorted_rows(actual) == [
        (*row, key) for key, row in enumerate(sorted(rows), start=41)
    ]


def test_running_totals_reset_per_group_across_partitions(spark):
    rng, groups = Random(2), defaultdict(list)
    for amount in rng.sample(range(-2000, 2000), 2000):
        groups[rng.choice([0, 0, 0, 0, 1, rng.randrange(2, 50)])].append(amount)
    df = create_df(
        spark,
        TWO_BIGINTS_SCHEMA,
        [(a, b) for a, amounts in groups.items() for b in amounts],
    )
    totals = running_totals(df, [F.desc("b")], {"total": F.col("b")}, by=["a"])
    ordered = {a: sorted(amounts, reverse=True) for a, amounts in groups.items()}
    expected = [
        (a, *pair)
        for a, amounts in ordered.items()
        for pair in zip(amounts, accumulate(amounts))
    ]
    assert collect_sorted_rows(totals) == sorted(expected)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = list(range(1000, 1300))
    Random(4).shuffle(chain)
    edges = [*pairwise(chain), *((900, leaf) for leaf in range(500, 700))]
    edges += [(1, 2), (2, 3), (3, 1), (3, 1), (-5, 3), (77, 77)]
    expected = {node: 1000 for node in range(1001, 1300)} | {1: -5, 2: -5, 3: -5}
    expected |= {node: 500 for node in [*range(501, 700), 900]}
    actual = connected_components(create_df(spark, TWO_BIGINTS_SCHEMA, edges), "a", "b")
    assert collect_sorted_rows(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 100), (3, 4), (5, 2), (1, 4)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, min_baskets, block_size):
    rng = Random(min_baskets)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 3, 3, 6, 25, 40])) for _ in range(25)
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = create_df(
        spark, {"basket": "bigint", "item": "bigint"}, rows + rows[:9]
    )
    assert collect_sorted_rows(
        frequent_pairs(basket_items, min_baskets, block_size)
    ) == sorted(
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_basket_with_every_item_is_counted_without_enumerating_pairs(spark):
    # Enumerating every pair in the one large basket would produce five billion rows.
    items = spark.range(100_000).selectExpr("id as item")
    basket_items = items.selectExpr(
        "explode(array(-1, item div 2, 100000 + item div 2)) as basket", "item"
    )
    actual = frequent_pairs(basket_items, min_baskets=3)
    assert collect_sorted_rows(actual, "a", "b", "n_both") == [
        (a, a + 1, 3) for a in range(0, 100_000, 2)
    ]


def test_reports_key_constraint_violations(spark):
    versions = create_df(
        spark,
        {"sk": "bigint", "id": "bigint", "is_current": "boolean"},
        [(1, 10, True), (2, 10, True), (2, 11, False), (None, 12, True)],
    )
    facts = create_df(spark, {"sk": "bigint"}, [(1,), (1,), (9,), (None,)])
    tables = [
        (versions, [unique_key("sk"), KeyConstraint("current", "id", "is_current")]),
        (facts, [foreign_key("sk")]),
    ]
    results = judge_keys(tables)
    assert collect_sorted_rows(
        results.where("problem is not null"), "constraint", "key_value", "problem"
    ) == [
        ("current", 10, "repeated"),
        ("current", 11, "undefined"),
        ("sk", 2, "repeated"),
        ("sk", 9, "undefined"),
        ("sk", None, "null"),
    ]
    with pytest.raises(ConstraintViolation, match="sk 9 is undefined"):
        enforce_constraints(tables)


@pytest.mark.parametrize(
    ("defined", "used", "holds"),
    [
        ([-1, 0, 63, 64, 2**63 - 1, -(2**63)], [-1, 63, 63, None], True),
        ([63, 63], [], False),
        ([1, None], [], False),
        ([1], [65], False),
        ([1], [2], False),
    ],
)
def test_fast_key_check_detects_all_violations(spark, defined, used, holds):
    parent_df, child_df = (
        create_df(spark, {"k": "bigint"}, [(k,) for k in keys])
        for keys in (defined, used)
    )
    assert (
        keys_hold([(parent_df, [unique_key("k")]), (child_df, [foreign_key("k")])])
        is holds
    )


def test_conform_to_schema_applies_defaults_only_to_missing_columns(spark):
    df = create_df(spark, {"b": "string"}, [("7",), (None,)])
    defaults = {"a": F.lit(1), "b": F.lit(2)}
    assert collect_sorted_rows(
        conform_to_schema(df, TWO_BIGINTS_SCHEMA | {"c": "date"}, defaults)
    ) == [
        (1, 7, None),
        (1, None, None),
    ]
    with pytest.raises(ValueError, match="no column named b"):
        conform_to_schema(df, {"a": "bigint"})
