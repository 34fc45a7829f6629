"""Tests for passage deduplication, checked against a sequential set-based implementation."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from starmill.llm.passages import deduplicate_passages
from starmill.llm.queries import read_table, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_sentences,
    with_conflicting_columns,
    generate_words,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows, override_spark_conf


def without(text, spans):
    removed_offsets = {
        offset for span in spans for offset in range(span["start"], span["end"])
    }
    return text and "".join(
        char for i, char in enumerate(text) if i not in removed_offsets
    )


def run_passage_removal(spark, texts, **options):
    """Return the deduplicated texts, asserting that the reported spans match what was removed."""
    rows = (
        deduplicate_passages(create_documents_df(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    results = [row.text for row in rows]
    assert [without(text, row.removed) for text, row in zip(texts, rows)] == results
    return results


@pytest.mark.parametrize(
    ("unit", "separator"), [("line", "\n"), ("paragraph", "\n \n")]
)
def test_keeps_only_first_occurrence_of_each_unit(spark, unit, separator):
    rng = Random(1)
    word_separators = [" ", "  ", "\t"] + ["\n"] * (unit == "paragraph")

    def generate_unit():
        words = rng.choices(["é", "É", "🙂", "b", "c."], k=rng.randint(1, 4))
        return rng.choice(word_separators).join(words)

    texts = [
        separator.join(generate_unit() for _ in range(rng.randint(1, 8)))
        for _ in range(80)
    ]
    seen, expected = set(), []
    for text in texts:
        unique_units = []
        for unit_text in text.split(separator):
            if (dedup_key := tuple(unit_text.lower().split())) not in seen:
                seen.add(dedup_key)
                unique_units.append(unit_text)
        expected.append(separator.join(unique_units))
    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert run_passage_removal(spark, texts, unit=unit, min_words=1) == expected


def test_fully_removes_duplicate_passage_embedded_in_sentence(spark):
    passage = generate_sentences(Random(2), 6)
    texts = [
        f"First {passage} own words.",
        f"Ünï cödé, {passage} and on.\nNext",
        f"End\n{passage}",
    ]
    assert run_passage_removal(spark, texts) == [
        texts[0],
        "Ünï cödé, and on.\nNext",
        "End",
    ]


def test_removes_unpunctuated_lowercase_passage_with_approximate_boundaries(spark):
    rng = Random(4)
    passage = generate_words(rng, 200)
    texts = [
        " ".join(generate_words(rng, 20) + passage + generate_words(rng, 20))
        for _ in range(2)
    ]
    first, second = run_passage_removal(spark, texts)
    assert first == texts[0] and 40 <= len(second.split()) < 80
    assert second.split()[:20] == texts[1].split()[:20]
    assert second.split()[-20:] == texts[1].split()[-20:]


def test_removes_mid_sentence_passages_at_exact_word_boundaries(spark):
    rng, texts, expected = Random(5), [], []
    for n_words in [29, 30, 31, *range(51, 61)]:
        source = " ".join(f"{' '.join(generate_words(rng, 20))}." for _ in range(5))
        passage = " ".join(source.split()[3 : 3 + n_words])
        # This excerpt comes first and must not mask the longer match with the source.
        excerpt = " ".join(source.split()[5:30])
        duplicate = f"before{n_words} {passage} after{n_words}"
        texts += [excerpt, source, duplicate]
        expected += [
            excerpt,
            source,
            duplicate if n_words < 30 else f"before{n_words} after{n_words}",
        ]
    with override_spark_conf(spark, LARGE_DATA_CONF):
        assert run_passage_removal(spark, texts) == expected


def test_removes_long_duplicate_runs_with_small_vocabulary(spark):
    # Synthetic noise with no punctuation; most texts also have no word that acts as a clause boundary.
    rng, texts, expected = Random(6), [], []
    for i in range(6):
        words = rng.choices(generate_words(rng, 3), k=150)
        texts += [" ".join(words), " ".join([f"own{i}", *words[7:142]])]
        expected += [" ".join(words), f"own{i}"]
    assert run_passage_removal(spark, [*texts, "ta ko " * 40]) == [*expected, "ta ko"]


def test_preserves_short_boilerplate(spark):
    rng = Random(3)
    footer = "All rights reserved. Read more below."
    texts = [f"{footer}\n{generate_sentences(rng, 4)}\n{footer}" for _ in range(10)]
    assert run_passage_removal(spark, texts) == texts


@pytest.mark.parametrize("unit", ["sentence", "line"])
def test_short_duplicate_document_becomes_empty(spark, unit):
    texts = [
        "Tako miru.\nSenba lodi.",
        "tako  MIRU.\nSenba lodi.\n",
        "Senba lodi.",
        "Senba lodi.",
    ]
    assert run_passage_removal(spark, texts, unit=unit) == [texts[0], "", texts[2], ""]


def test_handles_edge_case_and_long_texts(spark):
    long_text = generate_long_text()
    suffix = long_text[long_text.index(". ", len(long_text) - 600) + 2 :]
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, f"Own. {suffix}"]
    assert run_passage_removal(spark, texts) == [
        *EDGE_CASE_TEXTS,
        long_text,
        "",
        "Own.",
    ]


def test_handles_rank_ties_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, "a", None, "9"),
        (2, "a", None, "5"),
        (2, "a", None, "5"),
        (3, "a", None, "5"),
    ]
    rows += [(None, "b", None, "5"), (4, "b", None, "5"), (0, "b", None, None)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows).withColumn("age", F.expr("int(source)"))
    )
    result_df = deduplicate_passages(docs_df, min_words=1, rank="age", spans=None)
    assert result_df.schema.simpleString() == docs_df.schema.simpleString()
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == [
        *[(0, ""), (1, ""), (2, "a"), (2, "a"), (3, "")],
        *[(4, "b"), (None, "")],
    ]
    assert deduplicate_passages(docs_df).columns == docs_df.columns


def test_empty_input_returns_no_rows(spark):
    assert run_passage_removal(spark, []) == []


def test_remove_repeated_passages_reports_removed_spans(spark, small_dir):
    texts = dict(
        collect_sorted_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    rows = remove_repeated_passages(spark, small_dir).collect()
    assert 0 < sum(row.n_removed_chars > 0 for row in rows) < len(texts) / 4 < len(rows)
    for row in rows:
        assert row.text == without(texts[row.doc_id], row.removed)
        assert row.n_removed_chars == len(texts[row.doc_id]) - len(row.text)
