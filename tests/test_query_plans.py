"""Tests for physical plan properties that only affect performance at scale."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.analytics.revenue import summarize
from starmill.model.cleaning import validate_file_records
from starmill.model.facts import Sales, repartition_for_write
from starmill.model.products import PRODUCT_STATE_SCHEMA, upsert_products
from starmill.model.star import DASHBOARD_COLUMNS
from starmill.operators.frames import conform_to_schema
from starmill.plans import star_steps
from starmill.plans.table_load import load_dimensions, load_star
from starmill.plans.warehouse import DIM_CUSTOMER
from starmill.queries import checks, reports
from starmill.queries.inputs import scratch_input_root, scratch_warehouse, staged_tables
from starmill.schemas import DIM_PRODUCT_SCHEMA, SALES, SOURCES
from starmill.scratch import materialize
from starmill.sources.csv_records import read_records_in_passes
from starmill.sources.tables import SourceTables
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    collect_sorted_rows,
    override_spark_conf,
)

SLOW_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"


@pytest.fixture(scope="module")
def loaded(spark, small_dir):
    warehouse = scratch_warehouse(spark)
    load_star(warehouse, staged_tables(spark, small_dir))
    return warehouse


@pytest.mark.parametrize(
    "job",
    [
        checks.check_foreign_keys,
        checks.find_late_files,
        reports.basket_pair_rules,
        reports.customer_rfm,
        reports.dashboard_chart_extracts,
        reports.product_abc_classes,
        reports.product_price_history,
        reports.rekey_facts_by_sale_date,
        reports.sales_summary,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, job):
    assert not re.search(SLOW_OPERATORS, get_final_plan(job(spark, small_dir)))


def test_report_reads_only_required_tables_and_columns(spark, small_dir):
    trend = reports.daily_revenue_trend(spark, small_dir)
    assert set(re.findall(r"raw_\w+", " ".join(trend.inputFiles()))) == {
        "raw_sales",
        "raw_products",
    }
    assert "transactionnumber" not in get_final_plan(trend)


def test_warehouse_report_joins_only_required_dimensions(loaded):
    files = " ".join(summarize(loaded.star(), ["category_name"]).inputFiles())
    assert set(re.findall(r"/dm/(\w+)/", files)) == {"fact_sales", "dim_product"}


def test_batch_filter_prunes_fact_partitions_through_lookups(spark, loaded):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        sales = loaded.star().sales("insert_date", "customer_id", "product_name")
        plan = get_final_plan(
            sales.where(F.col("insert_date") > F.lit(date(2022, 6, 1)))
        )
    assert re.search(r"PartitionFilters: \[[^\]]*insert_date#\d+ > 2022-06-01", plan)


def test_dashboard_view_shuffles_facts_once_before_joining_attributes(spark, loaded):
    star = loaded.star()
    replicated_facts = star.facts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(30)))
    )
    star = replace(
        star, facts=replicated_facts, calendar=star.calendar.where("year = 2022")
    )
    expected = collect_sorted_rows(
        star.sales(*DASHBOARD_COLUMNS).groupBy(*DASHBOARD_COLUMNS).count()
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        counts = star.sales(*DASHBOARD_COLUMNS).groupBy(*DASHBOARD_COLUMNS).count()
        assert len(re.findall(r"Exchange .*\b_route#", get_final_plan(counts))) == 1
        assert collect_sorted_rows(counts) == expected


def test_sales_are_deduplicated_before_joining_stored_ids(spark, small_dir, loaded):
    with override_spark_conf(spark, LARGE_DATA_CONF):
        stored = loaded.star().facts.where("quantity > 2")
        plan = get_final_plan(
            Sales.of(staged_tables(spark, small_dir)[SALES]).without(stored).rows
        )
    assert plan.count("Exchange hashpartitioning(salesid") == 1
    assert (
        plan.index("Join")
        < plan.index("Exchange hashpartitioning(salesid")
        < plan.index("Partial")
    )


def test_initial_load_shuffles_customers_before_joining_geography(
    spark, warehouse, monkeypatch
):
    df = materialize(
        spark.range(40, numPartitions=2).selectExpr(
            "id % 20 as customerid",
            "id % 3 as cityid",
            "string(id % 3) as cityname",
            "1 as countryid",
            "date'2022-01-01' + int(id div 20) as batchid",
        )
    )
    plans = []
    with_new_keys = star_steps.with_new_keys

    def build_staged_table(source):
        return conform_to_schema(
            df.select(*source.schema.keys() & df.columns), source.schema
        )

    def with_new_keys_spy(dimension, new_versions, last_key):
        plans.append(get_final_plan(new_versions))
        return with_new_keys(dimension, new_versions, last_key)

    monkeypatch.setattr(star_steps, "with_new_keys", with_new_keys_spy)
    load_dimensions(warehouse, SourceTables(build_staged_table), [DIM_CUSTOMER])
    actual = collect_sorted_rows(
        warehouse.read(DIM_CUSTOMER), "customer_id", "start_date", "customer_city_name"
    )
    assert actual == collect_sorted_rows(df, "customerid", "batchid", "cityname")
    assert plans[0].index("BroadcastHashJoin") < plans[0].index("Exchange")


def test_upsert_assigns_product_keys_without_extra_join(spark):
    keys = spark.range(1, 5).selectExpr("id as product_id", "id + 10 as sk_product")

    def create_products(condition, name, insert_date, schema):
        column_exprs = (
            f"'{name}' as product_name",
            f"date'{insert_date}' as insert_date",
        )
        df = conform_to_schema(
            keys.where(condition).selectExpr("*", *column_exprs), DIM_PRODUCT_SCHEMA
        )
        return df.select(*schema)

    stored = create_products("product_id < 4", "old", "2022-01-02", DIM_PRODUCT_SCHEMA)
    late_update = create_products(
        "product_id = 2", "older", "2022-01-01", PRODUCT_STATE_SCHEMA
    )
    updates = create_products(
        "product_id > 2", "new", "2022-01-03", PRODUCT_STATE_SCHEMA
    ).union(late_update)
    with override_spark_conf(spark, LARGE_DATA_CONF):
        upserted = upsert_products(stored, updates, keys.where("product_id = 4"))
        actual = collect_sorted_rows(
            upserted, "product_id", "sk_product", "product_name"
        )
        assert actual == [
            (1, 11, "old"),
            (2, 12, "old"),
            (3, 13, "new"),
            (4, 14, "new"),
        ]
        assert get_final_plan(upserted).count("Join") == 2


def test_validation_codegen_stays_below_jit_method_size_limit(spark, small_dir, capsys):
    # The JVM does not JIT-compile methods larger than 8000 bytes, which halves staging throughput.
    root = scratch_input_root(spark, small_dir)
    files = root.files(root.batches())
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        for source in SOURCES:
            records = next(read_records_in_passes(source, files))
            validate_file_records(records, source).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_csv_files_are_validated_in_one_scan_without_shuffle(spark, small_dir):
    root = scratch_input_root(spark, small_dir)
    passes = read_records_in_passes(SALES, root.files(root.batches()))
    plans = [
        get_final_plan(validate_file_records(records, SALES)) for records in passes
    ]
    assert [plan.count("FileScan text") for plan in plans] == [1]
    assert not re.search(f"{SLOW_OPERATORS}|ShuffleQueryStage", plans[0])


def test_large_batch_is_written_in_parallel_without_aqe(spark):
    facts = spark.range(4096).selectExpr(
        "id as sales_id", "date'2022-10-03' as insert_date"
    )
    with override_spark_conf(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        repartitioned = repartition_for_write(facts, run_bits=5)
        sizes = [
            size
            for _, size in repartitioned.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert repartitioned.columns == facts.columns
    assert (
        sum(sizes) == 4096
        and max(sizes) < 1024
        and all(size % 32 == 0 for size in sizes)
    )
