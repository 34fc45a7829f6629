"""Deduplicate passages by hashing paragraphs, lines or sentences.

Texts are split into units, and each unit is normalised and hashed. Digests are grouped across the
corpus; the earliest occurrence of each is kept and the rest are removed from their documents.
Adjacent duplicates are merged into one passage, and a minimum length preserves common phrases.

A passage can also start or end mid-sentence, so sliding windows of the minimum length are compared
too. Emitting every window would produce one row per word. Instead, consecutive windows with the
same anchor (the minimum-hash shingle) are grouped into an anchor span. Equal windows have equal
anchors, so individual windows are only emitted for spans that share an anchor but differ in content.

Only digests are grouped, with partial aggregation before the shuffle, so even a line shared by a
third of all documents does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.ragged import RaggedArray, prefix_sums, concat_ranges, run_starts
from starmill.llm.tasks import map_slices, sliced_udf, to_struct_array, sanitize_utf8
from starmill.llm.words import WordSpans, mix_hash, overlapping_integers
from starmill.operators.joins import SaltingSpec, lookup
from starmill.scratch import materialize, materialize_steps

Unit = Literal["paragraph", "line", "sentence"]

# Minimum number of line feeds between two words that ends each type of unit.
_LINE_FEEDS = {"paragraph": 2, "line": 1, "sentence": 1}
_SENTENCE_STOPS = list(b".!?")

# Sentences over _LONG_SENTENCE words are also hashed as clauses averaging _MEAN_CLAUSE words.
_LONG_SENTENCE = 20
_MEAN_CLAUSE = 8

# Shorter word sequences repeat by chance, so they are only matched as whole units.
_MIN_WINDOW = 12

_LAST_RANK = 2**63 - 1
_DOC_KEY_COLUMNS = ["rank", "id", "text_hash"]
_UNITS_SCHEMA = (
    "rank bigint, id bigint, text_hash bigint, "
    "digest bigint, first int, n int, again boolean, variant bigint"
)
_EDIT_SCHEMA = (
    "struct<text: string, removed: array<struct<start: bigint, end: bigint>>>"
)


def deduplicate_passages(
    docs_df: DataFrame,
    *,
    unit: Unit = "sentence",
    min_words: int = 30,
    rank: str = "doc_id",
    spans: str | None = "removed",
) -> DataFrame:
    """Remove duplicate units from the texts, keeping the earliest occurrence of each.

    Units are compared by their words, ignoring case and whitespace. Occurrences are ordered by
    ``rank`` and then document id, with nulls last, and then by position within the document. Rows
    that tie on both rank and id, such as duplicate rows, each keep their occurrence.

    All rows and columns are returned, regardless of text length. Null and empty texts are unchanged,
    and a copy of an earlier document becomes empty, however short it is. Other duplicates of fewer
    than ``min_words`` consecutive words are kept, even whole lines. Empty input returns no rows.

    Args:
        docs_df: Documents with ``doc_id``, ``text`` and the rank column.
        unit: 'paragraph' splits on blank lines and 'line' on line feeds. 'sentence' also detects
            text pasted mid-line: units additionally end at sentence-ending punctuation, an extra
            unit starts at each capitalised word, and long sentences are also matched by clause.
            It also removes any previously seen sequence of ``min_words`` words (at least 12),
            regardless of unit boundaries.
        min_words: Minimum number of consecutive duplicate words to remove. 1 removes all duplicates.
        rank: Name of an integer priority column; lower values are preferred.
        spans: Output column for the removed spans, as ``start`` and ``end`` code point offsets into
            the original text. Overwrites an existing column of that name. Pass None to omit it.
    """
    if unit not in _LINE_FEEDS:
        raise ValueError(f"unit must be one of {', '.join(_LINE_FEEDS)}")
    keyed_df = docs_df.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(rank).cast("bigint"), F.lit(_LAST_RANK)).alias("rank"),
        F.coalesce("doc_id", F.lit(_LAST_RANK)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )
    duplicates_df = materialize_steps(
        docs_df.sparkSession, lambda: _find_duplicate_units(keyed_df, unit, min_words)
    )
    # Nondeterministic so that a filter on the new text doesn't run the UDF twice, in two Python workers.
    deduplicate_udf = sliced_udf(
        lambda texts, units: _remove_duplicate_runs(texts, units, min_words),
        _EDIT_SCHEMA,
    ).asNondeterministic()
    edited_df = keyed_df.join(duplicates_df, _DOC_KEY_COLUMNS, "left").select(
        "row", deduplicate_udf(sanitize_utf8("row.text"), "units").alias("edit")
    )
    row = F.col("row").withField("text", F.col("edit.text"))
    row = row.withField(spans, F.col("edit.removed")) if spans else row
    return edited_df.select(row.alias("row")).select("row.*")


def _find_duplicate_units(keyed_df: DataFrame, unit: Unit, min_words: int) -> DataFrame:
    """Return each document's duplicate ``units`` (first word, length), if they reach ``min_words``."""
    texts = keyed_df.select(sanitize_utf8("row.text").alias("text"), *_DOC_KEY_COLUMNS)
    matches_df = _find_digest_matches(
        texts, partial(_hash_units, unit=unit, min_words=min_words)
    )
    if unit == "sentence":
        width = max(min_words, _MIN_WINDOW)
        anchor_spans_df = _find_digest_matches(
            texts, partial(_hash_anchor_spans, width=width)
        )
        ambiguous_df = texts.join(
            _group_by_document(anchor_spans_df.where("unsure")).drop("n_words"),
            _DOC_KEY_COLUMNS,
        )
        windows_df = _find_digest_matches(
            ambiguous_df, partial(_hash_windows, width=width)
        )
        matches_df = matches_df.union(anchor_spans_df.where("not unsure")).union(
            windows_df
        )
    return _group_by_document(matches_df).where(F.col("n_words") >= min_words)


def _group_by_document(units_df: DataFrame) -> DataFrame:
    return units_df.groupBy(*_DOC_KEY_COLUMNS).agg(
        F.collect_set(F.struct("first", "n")).alias("units"),
        F.sum("n").alias("n_words"),
    )


def _find_digest_matches(
    texts: DataFrame, hash_units: Callable[..., list[np.ndarray]]
) -> DataFrame:
    """Return the units whose digest occurs earlier in the corpus.

    If a digest has multiple variants, all of its units are returned and flagged as ``unsure``.
    """
    input_columns = [name for name in texts.columns if name not in _DOC_KEY_COLUMNS]

    def explode_units(*arrays: pa.Array) -> list:
        doc_indices, *columns = hash_units(*arrays[: len(input_columns)])
        return [
            *(key.take(doc_indices) for key in arrays[len(input_columns) :]),
            *columns,
        ]

    def find_matches() -> DataFrame:
        units_df = materialize(
            map_slices(
                texts.select(*input_columns, *_DOC_KEY_COLUMNS),
                explode_units,
                _UNITS_SCHEMA,
            )
        )
        duplicate_digests_df = materialize(
            units_df.groupBy("digest")
            .agg(
                F.min(F.struct("rank", "id")).alias("earliest"),
                F.count("*").alias("occurrences"),
                (F.min("variant") < F.max("variant")).alias("unsure"),
            )
            .where("occurrences > 1")
        )
        return (
            lookup(
                units_df,
                duplicate_digests_df,
                ["digest"],
                "inner",
                SaltingSpec(units_df),
            )
            .where("unsure or again or struct(rank, id) > earliest")
            .select(*_DOC_KEY_COLUMNS, "first", "n", "unsure")
        )

    return materialize_steps(texts.sparkSession, find_matches)


def _hash_units(texts: pa.Array, unit: Unit, min_words: int) -> list[np.ndarray]:
    """Hash each paragraph, line or sentence. See ``_build_unit_columns`` for the output."""
    words = WordSpans.of(pc.utf8_lower(texts))
    content = words.texts.values
    hashes = words.hashes()
    doc_indices = hashes.owners()
    word_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(content == ord("\n"))
    )
    newlines_before = np.bincount(word_after_newline, minlength=len(doc_indices) + 1)[
        :-1
    ]
    is_boundary = run_starts(doc_indices) | (newlines_before >= _LINE_FEEDS[unit])
    if unit == "sentence":
        is_boundary[1:] |= np.isin(content[words.ends[:-1] - 1], _SENTENCE_STOPS)
        is_capitalised = _word_prefixes(words) != _word_prefixes(WordSpans.of(texts))
        # Content-defined chunking: word hashes end clauses, so copies split alike without punctuation.
        is_clause_boundary = is_boundary | np.roll(hashes.values % _MEAN_CLAUSE == 0, 1)
        lengths = np.diff(np.flatnonzero(np.append(is_boundary, True)))
        in_long_sentence = np.repeat(lengths > _LONG_SENTENCE, lengths)
        unit_masks = [
            (is_boundary | is_capitalised, is_boundary),
            (is_clause_boundary & in_long_sentence, is_clause_boundary),
        ]
    else:
        unit_masks = [(is_boundary, is_boundary)]
    hashed_units = [
        _compute_unit_digests(hashes.values, *masks) for masks in unit_masks
    ]
    # Also emit each short text as one unit that meets the minimum length. Its word hashes are
    # inverted so that it can only match another whole text.
    is_short = (hashes.lengths > 0) & (hashes.lengths < min_words)
    short_hashes = hashes.take(np.flatnonzero(is_short))
    starts = hashes.offsets[:-1][is_short]
    is_text_start = run_starts(short_hashes.owners())
    hashed_units.append(
        [
            starts,
            starts + min_words,
            _compute_unit_digests(~short_hashes.values, is_text_start, is_text_start)[
                -1
            ],
        ]
    )
    return _build_unit_columns(hashes, *map(np.concatenate, zip(*hashed_units)))


def _hash_anchor_spans(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Group consecutive windows that share an anchor into spans.

    A span's digest is its anchor, and its variant is the sum of its window digests.
    """
    hashes = WordSpans.of(pc.utf8_lower(texts)).hashes()
    shingle_size = width // 3
    shingles = _window_digests(hashes.values, shingle_size)
    window_starts = concat_ranges(
        hashes.offsets[:-1], np.maximum(hashes.lengths - width + 1, 0)
    )
    anchors = _rolling_reduce(shingles, width - shingle_size + 1, np.minimum)[
        window_starts
    ]
    is_span_start = run_starts(anchors)
    # End a span at its anchor even if an equal one follows, so it never contains duplicate windows.
    is_span_start[1:] |= (np.diff(window_starts) > 1) | (
        shingles[window_starts] == anchors
    )[:-1]
    anchor_spans = RaggedArray(
        window_starts, np.flatnonzero(np.append(is_span_start, True))
    )
    variants = anchor_spans.sums(_window_digests(hashes.values, width)[window_starts])
    ends = window_starts[is_span_start] + anchor_spans.lengths + width - 1
    return _build_unit_columns(
        hashes, window_starts[is_span_start], ends, anchors[is_span_start], variants
    )


def _hash_windows(texts: pa.Array, stretches: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each window in the given anchor spans. See ``_build_unit_columns`` for the output."""
    hashes = WordSpans.of(pc.utf8_lower(texts)).hashes()
    doc_offsets = np.repeat(
        hashes.offsets[:-1], pc.list_value_length(stretches).to_numpy()
    )
    span_starts, span_lengths = (
        field.to_numpy() for field in stretches.flatten().flatten()
    )
    starts = concat_ranges(doc_offsets + span_starts, span_lengths - width + 1)
    return _build_unit_columns(
        hashes, starts, starts + width, _window_digests(hashes.values, width)[starts]
    )


def _window_digests(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the digest of each sliding window of ``width`` words."""
    return mix_hash(
        _rolling_reduce(word_hashes, width, lambda left, right: mix_hash(left) + right)
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_unit_columns(
    word_hashes: RaggedArray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: np.ndarray,
    variants: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Build the output columns, with one row per unit.

    The columns are the document index, digest, first word offset, length in words, whether the
    digest occurs earlier in the same document, and variant.
    """
    doc_indices = word_hashes.owners()[starts]
    digests = digests.view(np.int64)
    variants = np.zeros_like(digests) if variants is None else variants.view(np.int64)
    order = np.lexsort((starts, digests))
    seen_in_doc = np.zeros(len(doc_indices), bool)
    seen_in_doc[order] = ~(run_starts(digests[order]) | run_starts(doc_indices[order]))
    # Deduplicate units, since a clause can coincide with a whole sentence or its suffix.
    unique_indices = np.sort(
        order[run_starts(digests[order]) | run_starts(starts[order])]
    )
    columns = (
        doc_indices,
        digests,
        starts - word_hashes.offsets[doc_indices],
        ends - starts,
        seen_in_doc,
        variants,
    )
    return [column[unique_indices] for column in columns]


def _compute_unit_digests(
    word_hashes: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> list[np.ndarray]:
    """Return bounds and digests of the units from each ``is_start`` word to the next boundary.

    Each word is salted with its distance from the unit's end, so all suffixes are hashed in one pass.
    """
    ends = np.flatnonzero(np.append(is_boundary, True))[np.cumsum(is_boundary)]
    sums = prefix_sums(mix_hash(word_hashes, ends - np.arange(len(word_hashes))))
    starts = np.flatnonzero(is_start)
    return [starts, ends[starts], (sums[ends[starts]] - sums[starts]).view(np.int64)]


def _word_prefixes(words: WordSpans) -> np.ndarray:
    """Return the first two bytes of each word, used to detect capitalisation."""
    return overlapping_integers(words.texts.values, "<u2")[words.starts]


def _remove_duplicate_runs(
    texts: pa.Array, units: pa.Array, min_words: int
) -> pa.Array:
    """Remove runs of duplicate units spanning at least ``min_words`` words from each text."""
    has_duplicates = units.is_valid()
    words, units = WordSpans.of(texts.filter(has_duplicates)), units.filter(
        has_duplicates
    )
    unit_offsets = prefix_sums(pc.list_value_length(units).to_numpy())
    starts, lengths = (
        RaggedArray(field.to_numpy(), unit_offsets).split()
        for field in units.flatten().flatten()
    )
    cleaned_texts = []
    spans = []
    n_spans = np.zeros(len(texts), np.int64)
    for i, (row_index, content) in enumerate(
        zip(np.flatnonzero(has_duplicates), words.texts.split())
    ):
        word_slice = slice(*words.offsets[i : i + 2])
        text_offset = words.texts.offsets[i]
        # Gap k is the whitespace before word k.
        gap_starts = np.append(0, words.ends[word_slice] - text_offset)
        gap_ends = np.append(words.starts[word_slice] - text_offset, len(content))
        runs = _merge_and_filter_runs(starts[i], starts[i] + lengths[i], min_words)
        runs = [(first, min(end, len(gap_starts) - 1)) for first, end in runs]
        text, removed = _remove_word_runs(content.tobytes(), runs, gap_starts, gap_ends)
        cleaned_texts.append(text)
        spans += removed
        n_spans[row_index] = len(removed)

    start, end = np.array(spans, np.int64).reshape(-1, 2).T
    return to_struct_array(
        text=pc.replace_with_mask(
            texts, has_duplicates, pa.array(cleaned_texts, texts.type)
        ),
        removed=RaggedArray(
            to_struct_array(start=start, end=end), prefix_sums(n_spans)
        ).to_list(),
    )


def _merge_and_filter_runs(
    starts: np.ndarray, ends: np.ndarray, min_words: int
) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping word ranges and drop those shorter than ``min_words``."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    runs = zip(
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
    return [(start, end) for start, end in runs if end - start >= min_words]


def _remove_word_runs(
    content: bytes,
    runs: list[tuple[int, int]],
    gap_starts: np.ndarray,
    gap_ends: np.ndarray,
) -> tuple[str, list[tuple[int, int]]]:
    """Remove word runs from a text and return the result and the removed code point spans.

    Of the two whitespace gaps around a run, the one with more line feeds is kept. Both are removed
    if the run is at the start or end of the text.
    """
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for first, end in runs:
        newlines_before, newlines_after = (
            content.count(b"\n", gap_starts[i], gap_ends[i]) for i in (first, end)
        )
        at_edge = first == 0 or end == len(gap_starts) - 1
        start = (
            gap_starts[first]
            if at_edge or newlines_before < newlines_after
            else gap_ends[first]
        )
        stop = (
            gap_ends[end]
            if at_edge or newlines_before >= newlines_after
            else gap_starts[end]
        )
        kept_parts.append(content[byte_offset:start].decode())
        span_start = char_offset + len(kept_parts[-1])
        byte_offset = stop
        char_offset = span_start + len(content[start:stop].decode())
        spans.append((span_start, char_offset))
    return "".join(kept_parts) + content[byte_offset:].decode(), spans
