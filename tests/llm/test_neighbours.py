"""Tests for nearest neighbour search, checked against brute-force inner product search."""

from __future__ import annotations

import pickle
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark.serializers import CloudPickleSerializer

from starmill.llm import neighbours, regions
from starmill.llm.neighbours import (
    ProjectedIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from starmill.llm.queries import read_table, search_embeddings
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def compute_recall(result_df, matrix, k):
    """Assert that the scores and rank order are correct, then return recall@k."""
    rows = collect_sorted_rows(result_df)
    n_correct = 0
    for start in range(0, len(rows), k):
        query_ids, ranks, neighbour_ids, scores = zip(*rows[start : start + k])
        exact_scores = matrix @ matrix[query_ids[0]]
        exact_scores[query_ids[0]] = -np.inf
        assert ranks == tuple(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(exact_scores[list(neighbour_ids)], rel=1e-12)
        n_correct += len(set(neighbour_ids) & set(np.argsort(-exact_scores)[:k]))
    return n_correct / len(rows)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=2e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=2e-3)


def test_recall_across_shards_and_blocks_with_varying_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    size_options = {"values_per_shard": 15_000, "values_per_block": 1000}
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), k=10, **size_options
    )
    assert result_df.count() == 1500 and compute_recall(result_df, matrix, 10) > 0.97


def test_search_terminates_early_on_clustered_vectors():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.standard_normal((100, 64)), 100, axis=0)
    matrix += 0.2 * rng.standard_normal(matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ids = np.arange(len(matrix))
    index = ProjectedIndex.build(ids, matrix, n_projections=12, seed=0)
    top_k = index.search(ids[::100], matrix[::100], 20, chi_square_quantile(0.98, 12))
    exact_neighbours = np.argsort(-matrix[::100] @ matrix.T)[:, 1:21]
    assert np.isin(top_k.hits()[1], exact_neighbours).mean() > 0.95
    assert top_k.n_verified < 0.03 * 100 * len(matrix)


def test_query_routing_prunes_most_regions_on_clustered_vectors(spark, monkeypatch):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.standard_normal((200, 32)), 30, axis=0)
    matrix += 0.1 * rng.standard_normal(matrix.shape)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    probed_fractions = []
    route_queries = neighbours._visits

    def spy_route_queries(queries_df, bounding_boxes, *args):
        probes_df = route_queries(queries_df, bounding_boxes, *args)
        probed_fractions.append(
            probes_df.count() / queries_df.count() / len(bounding_boxes)
        )
        return probes_df

    monkeypatch.setattr(neighbours, "_visits", spy_route_queries)
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), k=5, values_per_shard=4000
    )
    assert result_df.count() == 1500 and compute_recall(result_df, matrix, 5) > 0.97
    assert probed_fractions[0] < 0.15


def test_shards_oversized_regions_and_handles_negative_scores(spark, monkeypatch):
    monkeypatch.setattr(regions, "MAX_DEPTH", 1)
    rng = np.random.default_rng(4)
    matrix = np.abs(rng.standard_normal((600, 8))) * rng.lognormal(0, 1, (600, 1))
    matrix[0] *= -1
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id = 0"),
        k=10,
        confidence=0.9999,
        values_per_shard=500,
    )
    assert result_df.count() == 10 and compute_recall(result_df, matrix, 10) == 1


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = create_vectors_df(
        spark, [(i, [0.1, 0.7, -0.3]) for i in range(1000, 0, -1)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 2"), k=3, values_per_shard=1000
    )
    assert collect_sorted_rows(result_df, "rank", "vec_id") == [(1, 1), (2, 3), (3, 4)]


def test_handles_invalid_vectors_duplicate_rows_and_extra_columns(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [1.0, 1.0])]
    )
    vectors_df = with_conflicting_columns(vectors_df)
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]


def test_empty_corpus_or_query_set_returns_no_rows(spark):
    vectors_df = create_vectors_df(spark, [(1, [1.0])])
    empty_df = create_vectors_df(spark, [])
    assert (
        nearest_neighbours(vectors_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, vectors_df).isEmpty()
    )


def test_tasks_deserialize_without_starmill_installed(spark, monkeypatch):
    serialized_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def spy_dumps(serializer, task):
        serialized_tasks.append(original_dumps(serializer, task))
        return serialized_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    vectors_df = create_vectors_df(spark, [(1, [1.0]), (2, [2.0])])
    nearest_neighbours(vectors_df, vectors_df)
    unpickle_script = """import pickle, sys
sys.modules["starmill"] = None
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)"""
    assert serialized_tasks
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickle.dumps(serialized_tasks),
        check=True,
    )


def test_search_embeddings_meets_recall_target(spark, medium_dir):
    ids, matrix = zip(
        *collect_sorted_rows(
            read_table(spark, medium_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert ids == tuple(range(len(ids)))
    assert (
        compute_recall(search_embeddings(spark, medium_dir), np.array(matrix), 20)
        >= 0.95
    )
