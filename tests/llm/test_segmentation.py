"""Tests for subword segmentation sampling: distribution, reproducibility and round-trip decoding."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmill.llm.queries import (
    PIECE_MODEL,
    read_table,
    sample_segmentations,
    tokenizer_path,
)
from starmill.llm.segmentation import PieceModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel(tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))


def sampled(docs_df, model, **options):
    return docs_df.select(
        "doc_id", "text", model.sample("text", "doc_id", **options).alias("ids")
    )


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


def test_texts_round_trip_with_model_and_sentencepiece_decoders(spark, model, library):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(" ab▁\n漢🙂\U0010fffdé", k=20)) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 3000,
        " " * 100,
        generate_long_text(),
    ]
    encoded_df = sampled(create_documents_df(spark, enumerate(texts)), model)
    rows = collect_sorted_rows(encoded_df.withColumn("back", model.decode("ids")))
    assert [decoded for *_, decoded in rows] == texts
    assert [
        None if ids is None else library.decode(ids) for _, _, ids, _ in rows
    ] == texts
    assert [ids for _, _, ids, _ in rows[:2]] == [None, []]


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_samples_follow_exact_distribution(spark, model, library, alpha):
    n_samples = 40_000
    weights = {
        ids: math.exp(alpha * model.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(library, "▁cats▁go")
    }
    docs_df = spark.range(n_samples).select(
        F.col("id").alias("doc_id"), F.lit("cats go").alias("text")
    )
    observed = Counter(
        tuple(ids)
        for (ids,) in collect_sorted_rows(sampled(docs_df, model, alpha=alpha), "ids")
    )
    expected = {
        ids: n_samples * weight / sum(weights.values())
        for ids, weight in weights.items()
    }
    chi_square = sum(
        (observed[ids] - count) ** 2 / count for ids, count in expected.items()
    )
    assert observed.keys() <= weights.keys()
    assert chi_square < 2 * len(weights)


def test_sample_depends_only_on_text_key_and_seed(spark, model):
    target_text = generate_sentences(Random(2), 5)
    other_rows = [(key, generate_sentences(Random(key), 3)) for key in range(10, 60)]

    def collect_target_samples(rows, **options):
        docs_df = with_conflicting_columns(
            create_documents_df(spark, rows)
        ).repartition(3)
        return [
            row
            for row in collect_sorted_rows(sampled(docs_df, model, **options))
            if row[1] == target_text
        ]

    first, second, null_key_row = collect_target_samples(
        [(1, target_text), (2, target_text), (None, target_text)]
    )
    assert collect_target_samples(
        [*other_rows, (None, target_text), (1, target_text), (1, target_text)]
    ) == [first, first, null_key_row]
    assert first[2] != second[2]
    assert collect_target_samples([(1, target_text)], seed=1) != [first]


def test_decode_skips_control_null_and_out_of_range_ids(spark, model, library):
    cat_id = library.piece_to_id("▁cat")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids_df = spark.sql(
        f"select array(1, {cat_id}, null, -5, 99999, {invalid_byte_id}, 2) as ids"
    )
    assert collect_sorted_rows(ids_df.select(model.decode("ids"))) == [("cat�",)]


def test_empty_input_returns_no_rows(spark, model):
    assert sampled(create_documents_df(spark, []), model).collect() == []


def test_sample_segmentations_encodes_and_validates_every_document(
    spark, small_dir, library
):
    texts = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    rows = collect_sorted_rows(sample_segmentations(spark, small_dir))
    assert [(doc_id, library.decode(ids)) for doc_id, _, ids, _ in rows] == texts
    assert all(lossless and n_pieces == len(ids) for _, n_pieces, ids, lossless in rows)
