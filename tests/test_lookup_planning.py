"""Tests that loads plan lookup joins from precomputed counts instead of rescanning sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from starmill.operators import joins
from starmill.operators.frames import conform_to_schema
from starmill.operators.joins import SaltingSpec
from starmill.plans.restate import backfill
from starmill.plans.table_load import load_star
from starmill.queries.inputs import staged_tables
from starmill.schemas import SALES
from tests.support import (
    LARGE_DATA_CONF,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)

FIRST, SECOND = date(2020, 1, 1), date(2020, 1, 2)


def test_key_sample_preserves_row_counts_and_hot_keys(spark):
    df = spark.range(32_000).selectExpr(
        "if(id < 10, null, id % 31000) as id",
        "case id % 5 when 0 then 7 when 1 then null else id % 1000 + 10 end as key",
        "id % 2 as batch",
    )
    key_sample = joins.build_key_sample(df, "id", ["key"], "batch")
    assert collect_sorted_rows(key_sample.groupBy("batch").sum("n_rows")) == [
        (0, 16_000),
        (1, 16_000),
    ]
    assert key_sample.count() < 2500
    assert joins.build_key_sample(df.limit(0), "id", ["key"], "batch").isEmpty()

    def find_hot_keys(sample_df):
        hot_key_hashes = joins._find_hot_key_hashes(
            SaltingSpec(sample_df, "id"), "coalesce(key, -1)"
        )
        return {key_hash for hashes in hot_key_hashes.values() for key_hash in hashes}

    assert find_hot_keys(key_sample) == find_hot_keys(df) == {7, -1}


def test_backfill_plans_lookups_without_scanning_sales(
    spark, warehouse, empty_dir, tmp_path, monkeypatch
):
    rows = [(1, FIRST), (1, FIRST), (2, FIRST), (2, SECOND), (3, SECOND)]
    sales = conform_to_schema(
        create_df(spark, {"salesid": "bigint", "batchid": "date"}, rows), SALES.schema
    )
    sales.write.parquet(source_path := str(tmp_path / "delivered"))
    staged = staged_tables(spark, empty_dir).with_table(
        SALES, spark.read.parquet(source_path)
    )
    salting_specs = []
    monkeypatch.setattr(
        joins, "_grid_for", lambda df, lookups, spec: salting_specs.append(spec)
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        load_star(warehouse, staged.where(F.col("batchid") == F.lit(SECOND)))
        changes = collect_sorted_rows(
            backfill(warehouse, staged, FIRST), "sales_id", "change"
        )
    assert changes == [(1, "added"), (2, "restated")]
    assert collect_sorted_rows(warehouse.load_log()) == [(FIRST, 3, 0), (SECOND, 2, 0)]
    scanned_files = " ".join(
        file for spec in salting_specs for file in spec.like.inputFiles()
    )
    assert source_path not in scanned_files
    assert [spec.n_rows for spec in salting_specs[:3]] == [2, 5, 3]
    assert "/fact_sales/" not in " ".join(salting_specs[-1].like.inputFiles())
