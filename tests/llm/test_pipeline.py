"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmill.llm.queries import BYTE_PAIR_TOKENIZER, read_table, tokenizer_path
from starmill.scratch import materialize
from tests.llm.corpus import (
    create_documents_df,
    generate_long_text,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def write_corpus(spark, data_dir, rows, labels):
    with_conflicting_columns(create_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    schema = {"doc_id": "bigint", "toxic": "int"}
    create_df(spark, schema, labels).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the test corpus and return its directory and the expected cleaned texts by doc_id."""
    rng = Random(1)
    clean = {i: generate_sentences(rng, 12) for i in range(60)} | {
        60: generate_long_text(),
        None: generate_sentences(rng, 3),
    }
    unique_text = generate_sentences(rng, 12)
    rejected = {100: None, 101: "", 102: "12345", 103: "qqq zzz xxj"}
    toxic = {200 + i: f"{generate_sentences(rng, 12)} snollard" for i in range(15)}
    duplicates = {
        300: clean[1],
        301: f"{clean[2]} tako",
        400: f"{unique_text} {clean[3]}",
    }
    rows = [(i, text, "aa") for i, text in (clean | toxic | duplicates).items()]
    rows += [*rejected.items(), rows[0]]
    labels = [(i, 0) for i in range(50)] + [(i, 1) for i in range(200, 212)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels
    ), clean | {400: unique_text}


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, corpus):
    data_dir, expected = corpus
    docs_df, dropped_ids = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            [
                i
                for (i,) in collect_sorted_rows(
                    docs_df.select("doc_id").exceptAll(output_df[["doc_id"]])
                )
            ]
        )
        docs_df = output_df
    assert dropped_ids == [
        [100, 101, 102, 103],
        list(range(200, 215)),
        [0, 300, 301],
        [],
    ]
    remaining_rows = collect_sorted_rows(docs_df.select("doc_id", "text", "n_chars"))
    assert {i: (text, n) for i, text, n in remaining_rows} == {
        i: (t, len(t)) for i, t in expected.items()
    }


def test_packed_sequences_decode_to_cleaned_texts(spark, corpus):
    data_dir, expected = corpus
    bytes_by_doc = dict.fromkeys(expected, b"")
    packed_df = corpus_pipeline.run(spark, data_dir)
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "start", "token_ids"
    ):
        bytes_by_doc[doc_id] += token_bytes
    decode = Tokenizer.from_file(tokenizer_path(BYTE_PAIR_TOKENIZER)).decode
    assert {
        i: decode(np.frombuffer(token_bytes, "<u4")[:-1])
        for i, token_bytes in bytes_by_doc.items()
    } == expected


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
