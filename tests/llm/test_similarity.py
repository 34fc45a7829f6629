"""Tests for MinHash fingerprints and near-duplicate clustering, checked against all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa

from starmill.llm import blocks, linking
from starmill.llm.fingerprints import (
    MinHash,
    signature_to_hex,
    signature_similarity,
    cluster_similar_documents,
)
from starmill.llm.near_duplicates import (
    required_band_count,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starmill.llm.queries import find_near_duplicates, read_table
from starmill.llm.words import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import (
    LARGE_DATA_CONF,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    override_spark_conf,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_by_brute_force(rows, threshold_pct):
    shingles_by_doc = {doc_id: shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (a, x), (b, y) in combinations(shingles_by_doc.items(), 2):
        if (
            x
            and clusters[a] is not clusters[b]
            and 100 * len(x & y) >= threshold_pct * len(x | y)
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingles_by_doc[i]), min(clusters[i]), i == min(clusters[i]))
        for i in sorted(shingles_by_doc)
    ]


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = rng.choice(["ta", "ko"])
    return edited


def generate_near_duplicate_corpus():
    """Generate copies at varying edit distances, a chain of overlapping texts, and pages sharing a template."""
    rng = Random(1)
    original = generate_words(rng, 150)
    template = generate_words(rng, 60)
    chain_words = generate_words(rng, 400)
    texts = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(150)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        template + generate_words(rng, rng.choice([1, 5, 8, 30])) for _ in range(100)
    ]
    rng.shuffle(texts)
    return [(doc_id - 100, " ".join(text)) for doc_id, text in enumerate(texts)]


def test_hashed_shingles_preserve_pairwise_union_sizes():
    rng = Random(2)
    vocabulary = [
        "a",
        "A",
        "É",
        "é",
        "a\x00",
        "12345678",
        "123456789",
        "x" * 17,
        "x" * 16,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(vocabulary, k=n % 9)) for n in range(300)),
    ]
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts), 5).split()]
    exact = list(map(shingles, texts))
    for a, b in combinations(range(len(texts)), 2):
        assert len(hashed[a] | hashed[b]) == len(exact[a] | exact[b])


def test_signature_similarity_estimates_jaccard_similarity(spark):
    rng = Random(3)
    originals = [generate_words(rng, 200) for _ in range(60)]
    pairs = [
        (i, " ".join(a), " ".join(apply_random_edits(rng, a, i)))
        for i, a in enumerate(originals)
    ]
    minhash = MinHash()
    estimates_df = create_df(
        spark, {"i": "bigint", "a": "string", "b": "string"}, pairs
    ).select("i", signature_similarity(minhash.signature("a"), minhash.signature("b")))
    exact = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for _, a, b in pairs
    ]
    errors = (
        np.array([estimate for _, estimate in collect_sorted_rows(estimates_df)])
        - exact
    )
    assert errors[0] == 0 and abs(errors.mean()) < 0.02 and np.abs(errors).max() < 0.15


def test_fingerprint_depends_only_on_full_text(spark):
    def compute_fingerprints(texts):
        docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
        return [
            row[1]
            for row in collect_sorted_rows(
                docs_df.select("doc_id", signature_to_hex(MinHash().signature()))
            )
        ]

    long_text = generate_long_text()
    suffix = " ".join(generate_words(Random(4), 100_000, "bb"))
    null_fp, empty_fp, short_fp, long_fp, extended_fp = compute_fingerprints(
        [None, "", "a b", long_text, long_text + suffix]
    )
    assert null_fp == empty_fp == "f" * 1024
    assert compute_fingerprints(["c", long_text, "A\tB"])[1:] == [long_fp, short_fp]
    assert long_fp != extended_fp and compute_fingerprints([]) == []


def test_tensored_lsh_requires_few_bands():
    assert required_band_count(0.85, 3, 1e-6) == 19
    assert required_band_count(1.0, 3, 1e-6) == 2


def test_tensored_lsh_matches_brute_force_when_buckets_span_many_blocks(
    spark, monkeypatch
):
    for module in (linking, blocks):
        monkeypatch.setattr(module, "BLOCK_WEIGHT", 16 * blocks.DOCUMENT_WEIGHT)
    monkeypatch.setattr(linking, "_CROWD", 10)
    monkeypatch.setattr(linking, "_VISITORS_PER_SITTING", 40)
    rows = generate_near_duplicate_corpus()
    with override_spark_conf(spark, LARGE_DATA_CONF):
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, rows).repartition(3), threshold=0.85
        )
    assert collect_sorted_rows(clusters_df) == cluster_by_brute_force(rows, 85)


def test_banded_lsh_matches_brute_force(spark):
    rows = generate_near_duplicate_corpus()
    assert collect_sorted_rows(
        cluster_similar_documents(create_documents_df(spark, rows))
    ) == cluster_by_brute_force(rows, 80)


def test_near_identical_copies_and_template_pages_require_few_probes(
    spark, monkeypatch
):
    rng, probe_counts = Random(5), []
    original = generate_words(rng, 300)
    template = generate_words(rng, 100)
    texts = [original + generate_words(rng, 2) for _ in range(1500)]
    # Each page has too many unique words to match even the template alone.
    texts += [template + generate_words(rng, 30) for _ in range(1500)]
    find_probes = linking._visits

    def spy_find_probes(*args):
        probe_counts.append(find_probes(*args).count())
        return find_probes(*args)

    monkeypatch.setattr(linking, "_visits", spy_find_probes)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert [i for (i,) in collect_sorted_rows(clusters_df.where("kept"), "doc_id")] == [
        0,
        *range(1500, 3000),
    ]
    assert probe_counts[0] < 30


def test_handles_threshold_boundary_edge_case_texts_null_ids_and_duplicate_rows(spark):
    shared_words = generate_words(Random(6), 24)
    long_text = generate_long_text()
    # These have 20, 17 and 14 shingles, each set a subset of the previous one.
    texts = [" ".join(shared_words[:n]) for n in (24, 21, 18)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few words",
        "few  WORDS",
        long_text,
        f"{long_text} more",
    ]
    rows = list(enumerate(texts))
    null_id_rows = [(None, texts[0]), (None, texts[0]), (None, "other")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, *rows[:4], *null_id_rows])
    )
    clusters_df = cluster_near_duplicates(docs_df, threshold=0.85)
    expected = cluster_by_brute_force(rows, 85)
    assert collect_sorted_rows(clusters_df) == expected
    assert [component for _, _, component, _ in expected[:3]] == [0, 0, 2]

    deduped_df = drop_near_duplicates(docs_df, clusters_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [(doc_id,) for doc_id, *_, is_kept in expected if is_kept]
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        *expected_ids,
        (None,),
        (None,),
    ]


def test_duplicate_id_with_different_texts_keeps_clustered_text(spark):
    docs_df = create_documents_df(spark, [(1, "one two"), (1, "a b c d e f g")])
    clusters_df = cluster_near_duplicates(docs_df)
    ((text,),) = collect_sorted_rows(drop_near_duplicates(docs_df, clusters_df), "text")
    assert collect_sorted_rows(clusters_df) == [(1, len(shingles(text)), 1, True)]


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert drop_near_duplicates(docs_df, cluster_near_duplicates(docs_df)).isEmpty()


def test_find_near_duplicates_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        find_near_duplicates(spark, small_dir)
    ) == cluster_by_brute_force(rows, 85)


def test_drop_near_duplicates_avoids_shuffling_text_when_ids_are_unique(spark):
    docs_df = create_documents_df(spark, enumerate("abcdef"))
    clusters_df = create_df(
        spark, {"doc_id": "bigint", "kept": "boolean"}, [(0, True), (4, False)]
    )
    deduped_df = drop_near_duplicates(docs_df, clusters_df)
    assert "hashpartitioning" not in get_final_plan(deduped_df)
    assert collect_sorted_rows(deduped_df, "text") == [(letter,) for letter in "abcdf"]


def test_drop_near_duplicates_handles_duplicate_and_null_ids_without_broadcast(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, "d"),
        (None, "e"),
        (None, "e"),
        (None, "f"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    clusters_df = create_df(
        spark, {"doc_id": "bigint", "kept": "boolean"}, [(1, True), (2, False)]
    )
    with override_spark_conf(spark, LARGE_DATA_CONF):
        deduped_df = drop_near_duplicates(docs_df, clusters_df)
        actual = collect_sorted_rows(deduped_df.select("doc_id", "text"))
    assert deduped_df.columns == docs_df.columns
    assert actual == [(1, "a"), (3, "d"), (None, "e"), (None, "f")]
