"""Tests that streaming matches batch results regardless of micro-batch boundaries or failures."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from starmill.plans.summaries import read_summary
from starmill.plans.warehouse import DIM_EMPLOYEE, DIM_PRODUCT, QUARANTINE
from starmill.queries.inputs import staged_tables
from starmill.queries.statements import statement
from starmill.queries.streams import stream_dim_product
from starmill.schemas import EMPLOYEES, PRODUCTS, SALES
from starmill.sources.tables import read_raw_tables
from starmill.streaming.loads import maintain_dimension, watch_input_root
from starmill.streaming.monitors import SALES_QUALITY, maintain_sales_quality
from starmill.streaming.replay import replay_table
from starmill.streaming.sink import read_raw_stream, run_until_idle
from tests.awkward import RAW_BATCHES
from tests.support import diff_results, query_tables, collect_sorted_rows


def test_out_of_order_product_stream_matches_batch_dimension(spark, awkward_dir):
    actual = stream_dim_product(spark, awkward_dir).toArrow()
    expected = query_tables(awkward_dir, statement("load_dim_product"))
    assert diff_results(actual.drop("sk_product"), expected.drop("sk_product")) == ""
    assert collect_sorted_rows(actual, "sk_product") == collect_sorted_rows(
        expected, "sk_product"
    )


def test_late_arriving_records_do_not_overwrite_newer_rows(
    spark, tmp_path, warehouse, awkward_dir
):
    raw_products = read_raw_tables(spark, awkward_dir)[PRODUCTS]
    lookups = staged_tables(spark, awkward_dir)
    input_dir = str(tmp_path / "products")

    def ingest(df):
        df.write.mode("append").parquet(input_dir)
        stream = read_raw_stream(spark, PRODUCTS, input_dir)
        run_until_idle(maintain_dimension(warehouse, PRODUCTS, stream, lookups))
        return set(collect_sorted_rows(warehouse.read(DIM_PRODUCT)))

    is_recent = F.col("batchid") > F.lit(RAW_BATCHES[3])
    assert ingest(raw_products.where(is_recent)) < ingest(
        raw_products.where(~is_recent)
    )
    assert (
        warehouse.read(QUARANTINE).count()
        == raw_products.count() - lookups[PRODUCTS].count()
    )


def test_employee_stream_matches_batch_dimension(spark, warehouse, awkward_dir):
    lookups = staged_tables(spark, awkward_dir)
    replay_table(
        read_raw_tables(spark, awkward_dir)[EMPLOYEES],
        EMPLOYEES,
        lambda stream: maintain_dimension(warehouse, EMPLOYEES, stream, lookups),
        triggers=2,
    )
    expected = query_tables(awkward_dir, statement("load_dim_employee"))
    assert diff_results(warehouse.read(DIM_EMPLOYEE).toArrow(), expected) == ""


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_micro_batch_is_counted_exactly_once_after_restart(
    spark, tmp_path, warehouse, awkward_dir, monkeypatch, published
):
    raw_tables = read_raw_tables(spark, awkward_dir)
    input_dir = str(tmp_path / "sales")
    raw_tables[SALES].write.parquet(input_dir)
    original_publish = warehouse.publish

    def failing_publish(snapshot):
        if published:
            original_publish(snapshot)
        raise RuntimeError("a crash made up for the test")

    def run_stream():
        stream = read_raw_stream(spark, SALES, input_dir)
        run_until_idle(maintain_sales_quality(warehouse, stream, raw_tables[PRODUCTS]))

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse, "publish", failing_publish)
        run_stream()
    run_stream()
    row_count = read_summary(warehouse, SALES_QUALITY).agg(F.sum("n_rows")).first()[0]
    assert row_count == raw_tables[SALES].count()
