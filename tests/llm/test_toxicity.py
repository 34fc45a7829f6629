"""Tests for text deobfuscation and toxicity scoring. The insults are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import deobfuscation
from starmill.llm.queries import read_table, score_toxicity
from starmill.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}
INSULTS = ["snollard", "gristwit"]
OBFUSCATED_INSULTS = {
    "5n0ll4rd": "snollard",
    "GR1$TW!T": "gristwit",
    "s n o l l a r d,": "snollard",
    "g.r.i.s.t.w.i.t": "gristwit",
    "g - r - 1 - s - t - w - i - t": "gristwit",
    "snooooollllarrrd!!!": "snollard",
    "gr111stwiit": "gristwit",
    "sn*llard": "snollard",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    suffixes = [f" {rng.choice(INSULTS)}" if i % 5 == 0 else "" for i in range(300)]
    rows = [
        (i, generate_sentences(rng, rng.randint(1, 9)) + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (None, "x"), (900, None)])
    )
    labels = [(i, int(i % 5 == 0)) for i in range(250)]
    labels += [(0, 0), (251, None), (None, 1), (900, 0), (999, 1)]
    return train_toxicity_model(
        docs_df, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    )


def evaluate_column(spark, column, texts):
    result_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", column.alias("result")
    )
    return [result for _, result in collect_sorted_rows(result_df)]


def test_restores_obfuscated_words(spark, model):
    restored = evaluate_column(
        spark,
        model.characters.restore(),
        [f"Tako {word} miru." for word in OBFUSCATED_INSULTS],
    )
    assert restored == [f"tako {word} miru" for word in OBFUSCATED_INSULTS.values()]


def test_plain_text_is_only_lowercased_and_stripped_of_numbers_and_punctuation(
    spark, model
):
    text = generate_sentences(Random(2), 20)
    restored = evaluate_column(
        spark, model.characters.restore(), [text, "Tako, 1337 miru!", None, "", "4"]
    )
    assert restored == [text.lower().replace(".", ""), "tako miru", "", "", ""]


def test_viterbi_finds_minimum_cost_path(model):
    rng, char_model = Random(3), model.characters
    texts = ["".join(rng.choices("tako1*0.ll", k=5)) + "a" for _ in range(60)]
    spans, _, _ = deobfuscation._distinct_spans(pa.array(texts))
    _, candidates, costs, lengths = deobfuscation._build_lattice(spans)
    decoded = char_model._viterbi(candidates, costs, lengths)

    def compute_path_cost(path):
        total, history = 0.0, [0, 0, 0]
        for char_code, channel_cost in path:
            total += channel_cost
            if char_code:
                symbol = 0 if char_code == ord(" ") else char_code - ord("a") + 1
                total += char_model.costs.reshape(28, 28, 28, 28)[(*history, symbol)]
                history = [*history[1:], symbol] if symbol else [0, 0, 0]
        return total

    for span_indices in np.split(np.arange(len(decoded)), np.cumsum(lengths)[:-1]):
        candidate_costs = [
            {
                code: cost
                for code, cost in zip(candidates[i].tolist(), costs[i])
                if np.isfinite(cost)
            }
            for i in span_indices
        ]
        viterbi_cost = compute_path_cost(
            (code, cost_by_code[code])
            for code, cost_by_code in zip(
                decoded[span_indices].tolist(), candidate_costs
            )
        )
        assert viterbi_cost == pytest.approx(
            min(map(compute_path_cost, product(*(c.items() for c in candidate_costs))))
        )


def test_detects_obfuscations_not_seen_in_training(spark, model):
    clean_text = generate_sentences(Random(4), 5)
    clean_score, *obfuscated_scores = evaluate_column(
        spark,
        model.score(),
        [clean_text, *(f"{clean_text} {word}" for word in OBFUSCATED_INSULTS)],
    )
    assert clean_score < 0.1 and min(obfuscated_scores) > 0.5


def test_detects_single_toxic_word_at_end_of_long_text(spark, model):
    clean_score, toxic_score = evaluate_column(
        spark, model.score(), [generate_long_text(), f"{generate_long_text()} gr1stw1t"]
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_texts_score_low_and_null_is_treated_as_empty(spark, model):
    scores = evaluate_column(
        spark, model.score(), [*EDGE_CASE_TEXTS, "a1*" * 5000, "a " * 5000]
    )
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)


def test_drop_toxic_preserves_columns_and_non_toxic_rows(spark, model):
    rows = [
        (1, "tako"),
        (1, "tako"),
        (None, None),
        (2, "tako snollard"),
        (None, "gristwit"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(1,), (1,), (None,)]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert max(evaluate_column(spark, model.score(), [None, "snollard"])) < 0.5
    assert evaluate_column(spark, model.score(), []) == []


def test_held_out_accuracy(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    held_out_df = (
        score_toxicity(spark, medium_dir).where("held_out").join(labels_df, "doc_id")
    )
    toxic, predicted = np.array(
        collect_sorted_rows(held_out_df, "toxic", "predicted")
    ).T
    assert (toxic == predicted).mean() > 0.92
    assert predicted[toxic == 1].mean() >= 0.6
