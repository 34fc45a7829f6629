"""Tests for incrementally merging new facts into the daily product sales summary."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmill.functions.money import money_sum, unit_sum
from starmill.operators.frames import conform_to_schema
from starmill.plans.summaries import refresh_daily_product_sales
from starmill.plans.warehouse import DIM_PRODUCT, FACT_SALES
from starmill.schemas import DIM_PRODUCT_SCHEMA, FACT_SALES_SCHEMA
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("n_months", [3, 41])
def test_refresh_writes_only_the_summary_table(spark, warehouse, monkeypatch, n_months):
    products = spark.range(1, 5).selectExpr("id as sk_product", "id + 10 as product_id")
    facts = spark.range(2000, numPartitions=2).selectExpr(
        f"nullif(id % {n_months} * 31, 0) as sk_date",
        "nullif(id % 5, 0) as sk_product",
        "id as sales_id",
        "nullif(id % 7, 0) as quantity",
        "nullif(id % 5, 0) * 1.25 as total_price",
        "date'2022-01-01' + int(id % 2) as insert_date",
    )
    tables = {
        DIM_PRODUCT: warehouse.write(
            DIM_PRODUCT, conform_to_schema(products, DIM_PRODUCT_SCHEMA)
        ),
        FACT_SALES: warehouse.write(
            FACT_SALES, conform_to_schema(facts, FACT_SALES_SCHEMA), ["insert_date"]
        ),
    }
    warehouse.publish(warehouse.snapshot().with_tables(tables))
    written_paths = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    refresh_daily_product_sales(warehouse, through=date(2022, 1, 1))
    actual = refresh_daily_product_sales(warehouse)
    group_keys = ["sale_date", "product_id"]
    sales = warehouse.star().sales(
        *group_keys, "quantity", "total_price", "insert_date"
    )
    aggregates = F.count("*"), unit_sum("quantity"), money_sum("total_price")
    expected = sales.groupBy(group_keys).agg(
        *aggregates, F.min("insert_date"), F.max("insert_date")
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
    assert ["/mart/" in path for path in written_paths] == [True, True]
