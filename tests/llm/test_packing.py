"""Tests for sequence packing, checked against tokenizing each full text directly."""

from __future__ import annotations

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmill.llm import packing
from starmill.llm.packing import tokenize_and_chunk, pack_documents
from starmill.llm.queries import (
    BYTE_PAIR_TOKENIZER,
    pack_sequences,
    read_table,
    tokenizer_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    collect_sorted_rows,
    override_spark_conf,
)


def tokenize_texts(texts, tokenizer_name=BYTE_PAIR_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def reassemble_documents(chunks_df):
    tokens_by_doc = defaultdict(list)
    for doc_id, start, length, token_bytes in collect_sorted_rows(
        chunks_df, "doc_id", "start", "length", "token_ids"
    ):
        assert (start, 4 * length) == (len(tokens_by_doc[doc_id]), len(token_bytes))
        tokens_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    return list(tokens_by_doc.values())


def run_packing(docs_df, **options):
    return pack_documents(
        docs_df, tokenizer_path(BYTE_PAIR_TOKENIZER), end_id=1, **options
    )


@pytest.mark.parametrize("name", [BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_reassembled_chunks_match_reference_tokenization(spark, name):
    rng = Random(1)
    fragments = [*" \n\t\x1c \u0085 .'sé1ß漢🙂", "  ", "'ll", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(400)),
    ]
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, enumerate(texts)), tokenizer_path(name), end_id=1
    )
    assert reassemble_documents(chunks_df) == tokenize_texts(texts, name)


def test_packs_long_text_without_truncation(spark):
    texts = ["short", generate_long_text(), "short"]
    assert reassemble_documents(
        run_packing(create_documents_df(spark, enumerate(texts)))
    ) == tokenize_texts(texts)


def test_chunk_lengths_follow_binary_decomposition_of_token_count(spark):
    packed_df = run_packing(create_documents_df(spark, [(1, " a" * 44)]), max_length=16)
    assert collect_sorted_rows(
        packed_df, "start", "length", "bucket", "bucket_index", "doc_tokens"
    ) == [
        (0, 16, 4, 0, 45),
        (16, 16, 4, 1, 45),
        (32, 8, 3, 0, 45),
        (40, 4, 2, 0, 45),
        (44, 1, 0, 0, 45),
    ]


def test_bucket_indexes_are_contiguous_across_partitions_without_shuffle(spark):
    rng = Random(2)
    docs_df = create_documents_df(
        spark, [(i, generate_sentences(rng, rng.randrange(6))) for i in range(200)]
    )
    packed_df = run_packing(docs_df.repartition(5))
    buckets = defaultdict(list)
    for length, index in collect_sorted_rows(packed_df, "length", "bucket_index"):
        buckets[length].append(index)
    assert all(indexes == list(range(len(indexes))) for indexes in buckets.values())
    positions = collect_sorted_rows(packed_df, "sequence_id", "offset")
    assert len(set(positions)) == len(positions) and {
        offset for _, offset in positions
    } == {0}
    assert "SortMergeJoin" not in get_final_plan(packed_df)


def test_uses_shuffle_join_when_offsets_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(packing, "_MAX_BROADCAST_OFFSETS", 1)
    with override_spark_conf(spark, LARGE_DATA_CONF):
        packed_df = run_packing(
            create_documents_df(spark, enumerate([" a a"] * 20)).repartition(2)
        )
        assert "Broadcast" not in get_final_plan(packed_df)
    assert collect_sorted_rows(packed_df, "length", "bucket_index") == [
        (n, i) for n in (1, 2) for i in range(20)
    ]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, "a"), (1, None), (1, None)])
    )
    assert collect_sorted_rows(
        run_packing(docs_df), "doc_id", "length", "bucket_index"
    ) == [
        (1, 1, 0),
        (1, 1, 1),
        (None, 2, 0),
    ]


def test_empty_input_returns_no_chunks(spark):
    assert run_packing(create_documents_df(spark, [])).isEmpty()


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        run_packing(create_documents_df(spark, []), max_length=1000)


def test_manifest_contains_chunk_checksums(spark, small_dir):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            read_table(spark, small_dir, "documents"), "doc_id", "text"
        )
    )
    tokens_by_doc = dict(zip(doc_ids, tokenize_texts(texts)))
    chunks = collect_sorted_rows(
        pack_sequences(spark, small_dir), "doc_id", "start", "length", "ids_crc32"
    )
    assert sum(length for _, _, length, _ in chunks) == sum(
        map(len, tokens_by_doc.values())
    )
    for doc_id, start, length, checksum in chunks:
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
