"""Tests for language identification on synthetic languages and held-out documents."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import pytest

from starmill.llm.language import filter_by_language, train_language_filters
from starmill.llm.queries import identify_languages, read_table
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_long_text,
    generate_sentences,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def filters(spark):
    rng = Random(1)
    rows = [
        (None, generate_sentences(rng, 8, lang), lang)
        for lang in SYLLABLES
        for _ in range(30)
    ]
    mislabelled_row = (1, generate_sentences(rng, 8, "aa"), "bb")
    invalid_rows = [(2, None, "aa"), (3, "", "empty"), (4, "without a label", None)]
    docs_df = create_documents_df(
        spark, [*rows, rows[0], mislabelled_row, *invalid_rows]
    )
    return train_language_filters(with_conflicting_columns(docs_df))


def run_language_detection(spark, filters, texts):
    predictions_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", filters.identify().alias("found")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df.select("doc_id", "found.*"))
    ]


def test_identifies_language_of_unseen_texts(spark, filters):
    predictions = run_language_detection(
        spark,
        filters,
        [generate_sentences(Random(2), 1, lang).upper() for lang in SYLLABLES],
    )
    assert (
        sorted(filters.languages)
        == [lang for lang, _ in predictions]
        == list(SYLLABLES)
    )
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_text_without_letters_is_undetermined(spark, filters):
    assert (
        run_language_detection(spark, filters, [None, "", " ", "12 + 3!", "🙂 ©"])
        == [("und", 0.0)] * 5
    )


def test_tie_on_unknown_letters_resolves_to_largest_language(spark, filters):
    assert (
        run_language_detection(spark, filters, ["x", "漢字漢字"])
        == [(filters.languages[0], 0.0)] * 2
    )


def test_scores_long_text_without_truncation(spark, filters):
    ((lang, score),) = run_language_detection(
        spark,
        filters,
        [generate_sentences(Random(3), 2000, "bb") + generate_long_text()],
    )
    assert lang == "aa" and 0.8 < score < 0.95


def test_saturated_filter_false_positives_do_not_change_prediction(spark):
    rng = Random(4)
    saturating_text = "".join(rng.choices(ascii_lowercase, k=1_500_000))
    docs_df = create_documents_df(
        spark,
        [(1, saturating_text, "crowded"), (2, generate_sentences(rng, 50, "cc"), "cc")],
    )
    filters = train_language_filters(docs_df, min_share=0)
    assert filters.false_positive_rates[0] > 0.3
    unseen_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(3000))
    ((lang, score),) = run_language_detection(
        spark, filters, [f"{generate_sentences(rng, 10, 'cc')} {unseen_text}"]
    )
    assert lang == "cc" and score < 0.3


def test_supports_more_than_eight_languages(spark):
    texts = {
        f"l{i}": f"{letter * 6} " * 9 for i, letter in enumerate(ascii_lowercase[:19])
    }
    docs_df = create_documents_df(
        spark, [(None, text, lang) for lang, text in texts.items()]
    )
    predictions = run_language_detection(
        spark, train_language_filters(docs_df), texts.values()
    )
    assert [lang for lang, _ in predictions] == list(texts)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, filters):
    valid_text = generate_sentences(Random(5), 2)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
        (2, generate_sentences(Random(5), 2, "bb")),
        (3, "qqq xxxj"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, [*rows, (4, None)]))
    filtered_df = filter_by_language(docs_df, filters)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (1,),
        (1,),
        (2,),
        (None,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, filters, languages=["bb"]).select("doc_id")
    ) == [(2,)]


def test_empty_training_set_predicts_undetermined_and_keeps_texts_with_letters(spark):
    filters = train_language_filters(create_documents_df(spark, []))
    assert run_language_detection(spark, filters, ["words"]) == [("und", 0.0)]
    assert run_language_detection(spark, filters, []) == []
    assert collect_sorted_rows(
        filter_by_language(create_documents_df(spark, [(1, "a"), (2, "1")]), filters),
        "doc_id",
    ) == [(1,)]


def test_held_out_accuracy(spark, medium_dir):
    ground_truth_df = read_table(spark, medium_dir, "documents")
    held_out_df = (
        identify_languages(spark, medium_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    pairs = collect_sorted_rows(held_out_df, "lang", "lang_pred")
    assert len(pairs) > 150
    assert sum(lang == predicted for lang, predicted in pairs) / len(pairs) > 0.98
