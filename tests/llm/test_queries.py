"""Tests for the built-in jobs on tables containing only null, blank or malformed text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmill.llm import queries
from tests.llm.corpus import create_documents_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

JOBS = [
    queries.identify_languages,
    queries.score_toxicity,
    queries.find_near_duplicates,
    queries.match_fingerprints,
    queries.remove_repeated_passages,
    queries.sample_segmentations,
    queries.pack_sequences,
    queries.shard_documents,
]

# The last text is deliberately invalid UTF-8.
TEXTS = {"null": "string(null)", "blank": "' '", "malformed": "string(X'61FF20C3')"}


@pytest.fixture(scope="module", params=TEXTS)
def folder(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp(request.param)
    docs_df = create_documents_df(spark, [(1, None), (2, None)]).withColumn(
        "text", F.expr(TEXTS[request.param])
    )
    with_conflicting_columns(docs_df).coalesce(1).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = create_df(
        spark, {"doc_id": "bigint", "toxic": "int"}, [(1, 0), (2, None)]
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_result_for_every_document(spark, folder, job):
    assert set(collect_sorted_rows(job(spark, folder), "doc_id")) == {(1,), (2,)}
