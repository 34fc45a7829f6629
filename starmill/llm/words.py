"""Word tokenisation, hashing and shingling for a slice of texts.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmill.llm.ragged import RaggedArray, prefix_sums, concat_ranges, run_starts

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray, salts: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit values with SplitMix64. Each salt gives an independent hash."""
    mixed = values + (np.atleast_1d(salts).astype(np.uint64) + 1) * _STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def overlapping_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Read an integer at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of the words in an array of texts.

    Attributes:
        texts: The texts' bytes.
        starts, ends: The start and end byte offsets of each word.
        offsets: The number of words before each text, followed by the total word count.
    """

    texts: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> WordSpans:
        """Tokenise an array of texts. A null text has no words."""
        texts = RaggedArray.of_bytes(strings)
        is_word_byte = ~is_space(texts.values)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        word_lengths = self.ends - self.starts
        n_lanes = (word_lengths + 7) // 8
        lane_offsets = 8 * concat_ranges(0, n_lanes)
        remaining_bytes = np.repeat(word_lengths, n_lanes) - lane_offsets
        lanes = overlapping_integers(self.texts.values, "<u8")[
            np.repeat(self.starts, n_lanes) + lane_offsets
        ]
        # Shift out the bytes past the end of the word.
        lanes <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        lanes_by_word = RaggedArray(lanes, prefix_sums(n_lanes))
        return RaggedArray(
            lanes_by_word.sums(mix_hash(mix_hash(lanes), remaining_bytes)), self.offsets
        )


def shingle_sets(texts: pa.Array, n_words: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``n_words`` words.

    ASCII letters are lowercased first. A shorter text yields a single shingle of all its words, and
    a text with no words yields none.
    """
    word_hashes = WordSpans.of(pc.ascii_lower(texts)).hashes()
    word_counts = word_hashes.lengths
    n_shingles = np.where(word_counts > 0, np.maximum(word_counts - n_words + 1, 1), 0)
    # Zero-pad each text so that a short one still fills a shingle.
    starts = word_hashes.offsets + n_words * np.arange(len(word_hashes) + 1)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes.values
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(n_words):
        rolling_hashes *= _STEP
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingles = RaggedArray(
        mix_hash(rolling_hashes[concat_ranges(starts[:-1], n_shingles)]),
        prefix_sums(n_shingles),
    )
    for text_shingles in shingles.split():
        text_shingles.sort()
    return shingles.where(run_starts(shingles.values) | run_starts(shingles.owners()))
