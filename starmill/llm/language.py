"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic byte 4-grams. The filters use the same hash
functions and are stored with one bit per language in every slot, so the AND of three slots is a
bitmask of all languages that contain an n-gram. A text's hits are counted per language and
corrected for the filter's false positive rate. The language with the highest corrected hit rate is
the prediction, and that rate is the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.ragged import RaggedArray, concat_ranges
from starmill.llm.tasks import (
    map_slices,
    pad_texts,
    sliced_udf,
    to_struct_array,
    sanitize_utf8,
)
from starmill.llm.words import overlapping_integers
from starmill.operators.frames import local_frame
from starmill.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Each language uses one bit per slot (128 KB in total), so a model is at most 64 MB.
MAX_LANGUAGES = 512
_SLOT_BITS = 20

# Multipliers for multiply-shift hashing. They are odd, and below 2 ** 31 to avoid overflow in SQL.
_MULTIPLIERS = (0x7FEB352D, 0x2C1B3C6D, 0x61C88647)

# An n-gram is excluded from a language if it is this many times as frequent in another. This keeps
# quotations, shared boilerplate and mislabelled documents out of the filters.
_FOREIGN_RATIO = 8


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters for a set of languages.

    Attributes:
        languages: Language names, in descending order of training text size.
        slots: Bit ``i % 8`` of ``slots[i // 8]`` is the filter for language ``i``.
        false_positive_rates: The false positive rate of each filter.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of each full text's predicted ``lang`` and its ``score`` from 0 to 1.

        Returns ``und`` with score 0 if the text is null, empty or has no letters, or if the model
        has no languages. Ties go to the language with more training text.
        """
        return sliced_udf(self._identify, "struct<lang: string, score: double>")(
            sanitize_utf8(text)
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        ngrams = _extract_ngrams(texts)
        probes = [ngrams.values * np.uint32(m) >> 32 - _SLOT_BITS for m in _MULTIPLIERS]
        hits = np.zeros((len(texts), len(self.languages)))
        for lang_idx in range(len(self.languages)):
            plane, bit = divmod(lang_idx, 8)
            if bit == 0:
                masks = np.bitwise_and.reduce(
                    [self.slots[plane].take(probe) for probe in probes]
                )
            hits[:, lang_idx] = ngrams.sums(masks >> bit & 1)
        hit_rates = hits / np.maximum(ngrams.lengths, 1)[:, None]
        corrected_rates = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )

        # The last column is "und". argmax takes the first of any tied columns, so it only selects
        # "und" when the model has no languages.
        scores = np.pad(corrected_rates.clip(0, 1), ((0, 0), (0, 1)))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        best = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang=labels.take(best), score=scores[np.arange(len(texts)), best]
        )


def train_language_filters(
    docs: DataFrame, *, min_share: float = 5e-6
) -> LanguageFilters:
    """Train the filters on all rows where both ``text`` and ``lang`` are non-null.

    Duplicate rows are counted each time, other columns are ignored, and empty input produces a
    model with no languages. An n-gram needs a relative frequency of at least ``min_share`` in a
    language to be added to its filter, which also bounds the filter's fill ratio.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages.
    """
    spark = docs.sparkSession
    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        sanitize_utf8(), "lang"
    )
    partial_counts = map_slices(
        labelled_docs, _count_ngrams, "lang string, gram bigint, n bigint"
    )
    with scratch_scope():
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        counts_by_lang = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        totals = counts_by_lang.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1)
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        lang_lookup = local_frame(
            spark,
            [(*row, lang_idx) for lang_idx, row in enumerate(totals)],
            {"lang": "string", "total": "bigint", "number": "int"},
        )
        selected_ngrams = (
            counts.join(F.broadcast(lang_lookup), "lang")
            .selectExpr("number", "gram", "n / total as share")
            .where(F.col("share") >= min_share)
            .withColumn("most", F.max("share").over(Window.partitionBy("gram")))
            .where(F.col("share") * _FOREIGN_RATIO > F.col("most"))
        )
        filters = _build_bloom_filters(selected_ngrams, len(totals))
    slots = np.zeros((-(-len(totals) // 8), 1 << _SLOT_BITS), np.uint8)
    for lang_idx, words in enumerate(filters):
        slots[lang_idx // 8] |= (
            np.unpackbits(words.view(np.uint8), bitorder="little") << lang_idx % 8
        )
    fill_ratios = np.bitwise_count(filters).sum(axis=1) / (1 << _SLOT_BITS)
    return LanguageFilters(
        tuple(row.lang for row in totals), slots, fill_ratios ** len(_MULTIPLIERS)
    )


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose ``text`` is in one of ``languages`` (by default, any trained language).

    The prediction must score at least ``min_score``. All columns are preserved. If the model has no
    languages, no prediction is possible and only texts without letters are dropped.
    """
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = filters.identify()
    allowed_langs = list(filters.languages) if languages is None else languages
    return docs.where(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def _extract_ngrams(strings: pa.Array) -> RaggedArray:
    """Extract byte 4-grams after lowercasing and collapsing runs of ASCII non-letters to a space."""
    texts = RaggedArray.of_bytes(pad_texts(pc.utf8_lower(strings), " ", " "))
    text_bytes = texts.values
    is_word_byte = (text_bytes >= 0x80) | (
        (text_bytes >= ord("a")) & (text_bytes <= ord("z"))
    )
    keep_mask = is_word_byte | np.roll(is_word_byte, 1)
    keep_mask[texts.offsets[:-1]] = True
    normalized = RaggedArray(
        np.where(is_word_byte, text_bytes, ord(" ")), texts.offsets
    ).where(keep_mask)
    tail_lengths = np.minimum(normalized.lengths, 3)
    is_ngram_start = np.ones(len(normalized.values), bool)
    is_ngram_start[
        concat_ranges(normalized.offsets[1:] - tail_lengths, tail_lengths)
    ] = False
    return RaggedArray(
        overlapping_integers(normalized.values, "<u4"), normalized.offsets
    ).where(is_ngram_start)


def _count_ngrams(texts: pa.Array, langs: pa.Array) -> list:
    ngrams = _extract_ngrams(texts)
    encoded_langs = langs.dictionary_encode()
    lang_bits = np.repeat(
        encoded_langs.indices.to_numpy().astype(np.int64) << 32, ngrams.lengths
    )
    packed_keys, counts = np.unique(lang_bits | ngrams.values, return_counts=True)
    return [
        encoded_langs.dictionary.take(packed_keys >> 32),
        packed_keys & 0xFFFFFFFF,
        counts,
    ]


def _build_bloom_filters(ngrams: DataFrame, n_languages: int) -> np.ndarray:
    """Build a Bloom filter of ``gram`` values per language ``number``, as rows of 64-bit words."""
    probes = [
        f"shiftright(gram * {m} % {2**32}, {32 - _SLOT_BITS})" for m in _MULTIPLIERS
    ]
    words = (
        ngrams.selectExpr("number", f"explode(array({', '.join(probes)})) as slot")
        .groupBy("number", F.expr("slot div 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
    )
    lang_idx, word_idx, bits = (column.to_numpy() for column in words.toArrow().columns)
    filters = np.zeros((n_languages, (1 << _SLOT_BITS) // 64), "<u8")
    filters[lang_idx, word_idx] = bits.view(np.uint64)
    return filters
