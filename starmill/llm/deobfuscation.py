"""Text deobfuscation with a noisy-channel model.

Common ways to evade a filter are homoglyph substitution ("h3ll0"), inserted separators
("h e l l o", "h.e.l.l.o") and repeated letters ("hellooo"). Each character therefore has several
candidate decodings, each with a cost: a letter, a word boundary or a deletion. The candidates form
a lattice, and the Viterbi algorithm finds the path that minimizes the channel cost plus the cost
under a character language model trained on the corpus itself.

Texts are decoded in spans, where a span is one word or a run of single characters. As a result, a
word that is only split in two by a space is not rejoined.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.ragged import RaggedArray, prefix_sums, concat_ranges, run_starts
from starmill.llm.tasks import map_slices, pad_texts, sliced_udf, sanitize_utf8
from starmill.llm.words import WordSpans

# Maps each leetspeak character to the letters it can replace. An asterisk masks any vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Channel model costs, in nats.
_HOMOGLYPH_COST = 1.5
_LITERAL_SIGN_COST = 4.0
_SPACING_COST = 0.2
_BREAK_IN_SPACING_COST = 2.5
_STRAY_SEPARATOR_COST = 5.0
_CHAR_REPETITION_COST = 0.5
_DOUBLING_COST = 7.0

# Unlike punctuation, these characters are rarely literal when adjacent to a word.
_RARELY_LITERAL = "0123456789$@"

# The model's alphabet is a word boundary, a to z (ignoring accents) and one symbol for all other
# letters. Each symbol is predicted from the previous three in the same word.
_BOUNDARY, _OTHER_LETTER, _N_SYMBOLS = 0, 27, 28
_NGRAM_ORDER = 4
_N_STATES = _N_SYMBOLS ** (_NGRAM_ORDER - 1)
_LATIN_END = 0x250

# Window size for splitting long spans, and the number of characters decoded per chunk.
_WINDOW = 64
_CHARACTERS_PER_CHUNK = 1 << 15

_SPACE, _NOTHING = ord(" "), 0


def _build_symbol_table() -> np.ndarray:
    symbols = np.full(_LATIN_END + 1, _OTHER_LETTER)
    for code in range(_LATIN_END):
        base = unicodedata.normalize("NFD", chr(code))[0]
        if base in ascii_lowercase:
            symbols[code] = 1 + ascii_lowercase.index(base)
    symbols[_SPACE] = _BOUNDARY
    return symbols


def _build_homoglyph_table() -> np.ndarray:
    table = np.zeros((128, max(map(len, HOMOGLYPHS.values()))), np.uint32)
    for glyph, letters in HOMOGLYPHS.items():
        table[ord(glyph), : len(letters)] = list(map(ord, letters))
    return table


_SYMBOL_TABLE = _build_symbol_table()
_HOMOGLYPH_TABLE = _build_homoglyph_table()


@dataclass(frozen=True)
class CharacterModel:
    """A character language model: ``costs[state, symbol]`` is a negative log probability."""

    costs: np.ndarray

    def restore(self, text: Column | str = "text") -> Column:
        """Return the most likely decoding of each full text as lowercase, single-spaced words.

        Numbers and punctuation are dropped, so a text that is null, empty or has no letters returns
        an empty string.
        """
        return F.trim(sliced_udf(self.restore_slice, "string")(sanitize_utf8(text)))

    def restore_slice(self, texts: pa.Array) -> pa.Array:
        """Apply ``restore`` to an Arrow array inside a task. Every word has a trailing space."""
        spans, span_indices, text_offsets = _distinct_spans(texts)
        decoded = _mask_non_letters(spans.values)
        positions, candidates, costs, lengths = _build_lattice(spans)
        offsets = prefix_sums(lengths)
        chunk_starts = np.flatnonzero(
            run_starts(offsets[:-1] // _CHARACTERS_PER_CHUNK)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(lengths)]):
            chunk = slice(offsets[start], offsets[end])
            decoded[positions[chunk]] = self._viterbi(
                candidates[chunk], costs[chunk], lengths[start:end]
            )
        words = RaggedArray(decoded, spans.offsets).where(decoded != _NOTHING)
        is_letter = words.values != _SPACE
        restored = _encode(words.where(is_letter | np.roll(is_letter, 1))).take(
            span_indices
        )
        return (
            RaggedArray.of_bytes(restored)
            .regroup(text_offsets)
            .to_binary()
            .cast(pa.large_string())
        )

    def _viterbi(
        self, candidates: np.ndarray, costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each character's decoding on the minimum-cost path, vectorized across windows."""
        offsets = prefix_sums(lengths)
        window = np.arange(len(lengths))
        state = np.zeros_like(window)
        cost = np.zeros(len(window))
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[window] > step)
            parent, candidate_idx = np.nonzero(
                np.isfinite(costs[offsets[window[active]] + step])
            )
            parent = active[parent]
            window, state = window[parent], state[parent]
            position = offsets[window] + step
            code = candidates[position, candidate_idx]
            symbol = _to_symbols(code)
            emits = code != _NOTHING
            cost = (
                cost[parent]
                + costs[position, candidate_idx]
                + emits * self.costs[state, symbol]
            )
            next_state = (
                (state * _N_SYMBOLS + symbol) % _N_STATES * (symbol != _BOUNDARY)
            )
            state = np.where(emits, next_state, state)

            best = _argmin_by_group(window * _N_STATES + state, cost)
            window = window[best]
            state = state[best]
            cost = cost[best]
            finished = np.flatnonzero(lengths[window] == step + 1)
            best_final = finished[_argmin_by_group(window[finished], cost[finished])]
            backpointers.append((parent[best], position[best], code[best], best_final))

        decoded = np.zeros(len(candidates), np.uint32)
        path = np.zeros(0, np.int64)
        for parent, position, code, best_final in reversed(backpointers):
            path = np.concatenate([path, best_final])
            decoded[position[path]] = code[path]
            path = parent[path]
        return decoded


def train_character_model(docs: DataFrame) -> CharacterModel:
    """Train a character 4-gram model on the ``text`` column, with Witten-Bell smoothing.

    With no training text, all symbols are equally likely. The model has a fixed size of 2.5 MB.
    """
    partial_counts = map_slices(
        docs.select(sanitize_utf8()), _count_ngrams, "gram int, n bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_SYMBOLS**_NGRAM_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape([_N_SYMBOLS] * _NGRAM_ORDER)

    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for n_summed_axes in reversed(range(_NGRAM_ORDER)):
        marginals = counts.sum(axis=tuple(range(n_summed_axes)))
        n_types = np.maximum(np.count_nonzero(marginals, axis=-1, keepdims=True), 1)
        probs = (marginals + n_types * probs) / (
            marginals.sum(axis=-1, keepdims=True) + n_types
        )
    costs = -np.log(probs).reshape(_N_STATES, _N_SYMBOLS).astype(np.float32)
    # Consecutive word boundaries cost the same as a single one.
    costs[0, _BOUNDARY] = 0
    return CharacterModel(costs)


def _count_ngrams(texts: pa.Array) -> list[np.ndarray]:
    spans, span_indices, _ = _distinct_spans(texts)
    symbols = _to_symbols(_mask_non_letters(spans.values))
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _NGRAM_ORDER):
        prev_symbols = np.roll(symbols, lag)
        in_word &= prev_symbols != _BOUNDARY
        ngrams += in_word * prev_symbols * _N_SYMBOLS**lag
    occurrences = np.repeat(np.bincount(span_indices), spans.lengths)
    counts = np.bincount(ngrams, occurrences * (ngrams > 0))
    observed_ngrams = np.flatnonzero(counts)
    return [observed_ngrams, counts[observed_ngrams]]


def _distinct_spans(texts: pa.Array) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Split texts into lowercase spans ending in whitespace, and deduplicate the spans.

    Returns the code points of the distinct spans, each original span's index into them, and the
    span offsets of each text.
    """
    words = WordSpans.of(pad_texts(pc.utf8_lower(texts), after=" "))
    text_bytes = words.texts.values
    first_char_size = 1 + np.searchsorted(
        [0xC0, 0xE0, 0xF0], text_bytes[words.starts], side="right"
    )
    tail_size = words.ends - words.starts - first_char_size
    ends_in_punct = np.isin(text_bytes[words.ends - 1], list(b".,:;!?"))
    continues_span = np.roll(tail_size == 0, 1) & (
        (tail_size == 0) | ((tail_size == 1) & ends_in_punct)
    )
    is_span_start = np.zeros(len(text_bytes), bool)
    is_span_start[words.starts[~continues_span]] = True
    spans, text_offsets = words.texts.cut(is_span_start)
    distinct, span_indices = spans.distinct()
    return _decode(distinct), span_indices, text_offsets


def _build_lattice(
    spans: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build the decoding lattice for the ambiguous spans.

    Returns their character positions, a row of candidates and a row of costs per character, and the
    lengths of the windows they are split into. An infinite cost marks an invalid candidate.
    """
    codes, span_ids = spans.values, spans.owners()
    is_letter = _is_letter(codes)
    # A span with no letters is a number or a divider rather than a word, so it has no homoglyphs.
    is_homoglyph = (_HOMOGLYPH_TABLE[:, 0] > 0).take(codes, mode="clip") & (
        spans.sums(is_letter) > 0
    )[span_ids]
    is_word_char = is_letter | is_homoglyph
    cum_counts = prefix_sums(is_word_char)
    bounds = cum_counts[spans.offsets]
    is_interior = (
        ~is_letter
        & (cum_counts[:-1] > bounds[:-1][span_ids])
        & (cum_counts[1:] < bounds[1:][span_ids])
    )
    is_repeat = is_word_char & ~run_starts(codes)

    is_ambiguous = spans.sums(is_homoglyph | is_interior | is_repeat) > 0
    positions = np.flatnonzero(is_ambiguous[span_ids])
    # In a span with no adjacent letters, a separator is more likely filler than a word boundary.
    is_spaced_out = spans.sums(is_letter & np.roll(is_letter, 1) & ~is_repeat) == 0
    is_rarely_literal = np.isin(codes[positions], list(map(ord, _RARELY_LITERAL)))
    is_filler = (
        is_spaced_out[span_ids[positions]] & is_interior[positions] & ~is_rarely_literal
    )
    separator_cost = np.where(is_filler, _SPACING_COST, _STRAY_SEPARATOR_COST)
    is_elongated = (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))[positions]
    deletion_cost = np.minimum(
        np.where(is_interior[positions], separator_cost, np.inf),
        np.where(
            is_repeat[positions],
            np.where(is_elongated, _CHAR_REPETITION_COST, _DOUBLING_COST),
            np.inf,
        ),
    )
    literal_cost = (
        _LITERAL_SIGN_COST * is_rarely_literal + _BREAK_IN_SPACING_COST * is_filler
    )
    substitutions = _HOMOGLYPH_TABLE.take(codes[positions], axis=0, mode="clip")
    candidates = np.column_stack(
        [
            _mask_non_letters(codes[positions]),
            np.zeros_like(codes[positions]),
            substitutions,
        ]
    )
    substitution_costs = np.where(substitutions, _HOMOGLYPH_COST, np.inf)
    costs = np.column_stack([literal_cost, deletion_cost, substitution_costs])
    is_window_start = concat_ranges(0, spans.lengths[is_ambiguous]) % _WINDOW == 0
    return (
        positions,
        candidates,
        costs,
        np.diff(np.flatnonzero(np.append(is_window_start, True))),
    )


def _argmin_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum-cost entry in each group, taking the first on ties."""
    order = np.lexsort((costs, groups))
    return order[run_starts(groups[order])]


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(codes.view("<U1"))


def _mask_non_letters(codes: np.ndarray) -> np.ndarray:
    return np.where(_is_letter(codes), codes, _SPACE)


def _to_symbols(codes: np.ndarray) -> np.ndarray:
    return _SYMBOL_TABLE.take(codes, mode="clip")


def _decode(strings: pa.Array) -> RaggedArray:
    utf32_bytes = (
        RaggedArray.of_bytes(strings).values.tobytes().decode().encode("utf-32-le")
    )
    lengths = pc.utf8_length(strings.cast(pa.large_string())).to_numpy()
    return RaggedArray(np.frombuffer(utf32_bytes, "<u4"), prefix_sums(lengths))


def _encode(codes: RaggedArray) -> pa.Array:
    utf8_bytes = np.frombuffer(
        codes.values.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    char_sizes = 1 + np.searchsorted([0x80, 0x800, 0x10000], codes.values, side="right")
    return RaggedArray(utf8_bytes, prefix_sums(codes.sums(char_sizes))).to_binary()
