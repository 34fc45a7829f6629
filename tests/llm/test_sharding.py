"""Tests that range partitioning on metadata columns gives evenly sized shards, even with skew."""

from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from starmill.llm.queries import read_table, shard_documents
from starmill.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, override_spark_conf


def get_shard_sizes(assignments_df):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = defaultdict(int)
    for shard, slot, size in collect_sorted_rows(
        assignments_df, "shard", "slot", "size"
    ):
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sizes


def test_partitions_grid_into_quadrants(spark):
    points = list(product(range(8), repeat=2))
    docs_df = create_documents_df(spark, [(8 * x + y, f"{x}{y}") for x, y in points])
    docs_df = docs_df.selectExpr(
        "*", "doc_id div 8 as x", "date'2020-01-01' + int(doc_id % 8) as y"
    )
    assignments_df = assign_shards(docs_df, ["x", "y"], target_bytes=48)
    assert collect_sorted_rows(assignments_df, "doc_id", "shard") == [
        (8 * x + y, x // 4 * 2 + y // 4) for x, y in points
    ]


def test_splits_skewed_source_and_text_but_colocates_small_groups(spark):
    rng = Random(1)
    texts = [f"{i}{'é' * rng.randrange(50)}" for i in range(700)] * 2 + [
        "hot" * 17
    ] * 700
    rows = [
        (i, t, None, rng.choice(["hot", "hot", str(i % 9)]))
        for i, t in enumerate(texts)
    ]
    with override_spark_conf(spark, LARGE_DATA_CONF):
        assignments_df = assign_shards(
            create_documents_df(spark, rows), ["source", "n_chars"], n_shards=5
        )
    sizes = get_shard_sizes(assignments_df)
    assert list(sizes) == [0, 1, 2, 3, 4]
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 5] * 5, rel=0.02
    )
    shard_counts_df = assignments_df.groupBy("text_crc32").agg(
        F.count_distinct("shard").alias("n")
    )
    assert collect_sorted_rows(shard_counts_df.where("n > 1"), "text_crc32") == [
        (zlib.crc32(b"hot" * 17),)
    ]

    reversed_assignments_df = assign_shards(
        create_documents_df(spark, rows[::-1]), ["source", "n_chars"], n_shards=5
    )
    assert collect_sorted_rows(reversed_assignments_df) == collect_sorted_rows(
        assignments_df
    )


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_long_text()]),
        (3, "x"),
        (None, "y"),
        (None, "y"),
    ]
    # Each of these pairs collides on both size and CRC-32.
    rows += [(None, "plumless"), (None, "buckeroo"), (None, None), (None, "")]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    assignments_df = assign_shards(docs_df, ["lang", "n_chars", "size"], n_shards=2)
    assert sum(get_shard_sizes(assignments_df).values()) == sum(
        len((t or "").encode()) + 1 for _, t in rows
    )
    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "doc_id", "text") == collect_sorted_rows(
        docs_df.select("doc_id", "text")
    )
    assert collect_sorted_rows(written_df, "shard", "slot") == collect_sorted_rows(
        assignments_df, "shard", "slot"
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_documents_df(spark, []), ["lang"], n_shards=2).isEmpty()


@pytest.mark.parametrize(
    "options", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}]
)
def test_rejects_missing_invalid_or_conflicting_sizing_options(spark, options):
    with pytest.raises(ValueError):
        assign_shards(create_documents_df(spark, []), ["lang"], **options)


def test_shard_documents_produces_eight_balanced_shards(spark, medium_dir):
    texts = collect_sorted_rows(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assignments_df = shard_documents(spark, medium_dir)
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in texts
    ]
    assert (
        collect_sorted_rows(assignments_df, "doc_id", "size", "text_crc32") == expected
    )
    sizes = list(get_shard_sizes(assignments_df).values())
    max_doc_size = max(size for _, size, _ in expected)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, abs=max_doc_size)
