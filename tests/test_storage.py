"""Tests for the on-disk size of warehouse files."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from starmill.plans.warehouse import FACT_SALES
from tests.support import collect_sorted_rows


def n_bytes(df):
    return sum(Path(urlparse(uri).path).stat().st_size for uri in df.inputFiles())


def test_stored_facts_are_smaller_than_default_parquet(spark, warehouse, tmp_path):
    facts = spark.range(20_000, numPartitions=1).selectExpr(
        "id as sales_id",
        "pmod(xxhash64(id), 1000000) as sk_customer",
        "conv(xxhash64(id div 3), 10, 36) as transaction_no",
    )
    facts.write.parquet(str(tmp_path / "plain"))
    stored = warehouse.read(warehouse.write(FACT_SALES, facts))
    assert collect_sorted_rows(stored) == collect_sorted_rows(facts)
    assert n_bytes(stored) < 0.75 * n_bytes(spark.read.parquet(str(tmp_path / "plain")))
