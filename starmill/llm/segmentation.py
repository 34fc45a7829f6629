"""Sample SentencePiece segmentations and decode them losslessly.

Based on Kudo, "Subword Regularization" (2018). All segmentations of a text into vocabulary pieces
form a lattice. Forward filtering sums the weights of the paths into each position, and backward
sampling draws one piece at a time, so each path is sampled in exact proportion to its weight.

The lattice splits into independent parts wherever no piece spans two adjacent bytes, mostly between
words. The forward pass runs once per distinct part in a batch, and the backward pass is vectorised
over all occurrences. Each random number is a hash of the row's key and a position in its text, so a
row's sample is independent of other rows, partitioning and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starmill.llm.ragged import RaggedArray, prefix_sums, run_starts
from starmill.llm.tasks import pad_texts, sliced_udf, to_struct_array, sanitize_utf8
from starmill.llm.words import mix_hash, overlapping_integers, is_character_start

# The marker SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class _Lattice:
    """A segmentation lattice, with arcs grouped by end byte position.

    Attributes:
        first_arc: The index of the first arc ending at each position.
        piece, size: The id and byte length of each arc's piece.
        chance: The probability that a path uses this arc, given that it passes through the arc's end.
    """

    first_arc: np.ndarray
    piece: np.ndarray
    size: np.ndarray
    chance: np.ndarray

    def draw(self, positions: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample one incoming arc per position, given uniform random values in [0, 1)."""
        arcs = self.first_arc[positions]
        residual = uniform - self.chance[arcs]
        active = np.flatnonzero(residual >= 0)
        while len(active):
            arcs[active] += 1
            residual[active] -= self.chance[arcs[active]]
            active = active[residual[active] >= 0]
        return arcs


class PieceModel:
    """Column functions for a SentencePiece vocabulary with byte fallback.

    Texts are not normalised. The usual leading space is added, and out-of-vocabulary characters,
    including the space marker U+2581 itself, are encoded as bytes. Every text therefore round-trips,
    regardless of length. An empty text has no pieces, and null stays null.

    A unigram model weights pieces by its own probabilities. A BPE model only has merge ranks, so
    its pieces are weighted by a Zipf distribution over those ranks.
    """

    def __init__(self, model_file: str) -> None:
        """Load a model on the driver; executors don't need access to the file."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_to_id = {
            int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)
        }
        if len(byte_to_id) < 256:
            raise ValueError(
                "only a model with byte fallback can encode every text losslessly"
            )
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            i: model.id_to_piece(i).replace(_SPACE_MARK, " ").encode()
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        surfaces = vocab | {i: bytes([byte]) for byte, i in byte_to_id.items()}
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in ids], pa.large_binary()
        )
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        self.log_probabilities = _log_probabilities(model, list(vocab))
        self._edges, self._piece_at = _build_trie(vocab)
        self._spanned = np.zeros(1 << 16, bool)
        self._spanned[
            [a | b << 8 for piece in vocab.values() for a, b in pairwise(piece)]
        ] = True

    def sample(
        self,
        text: Column | str,
        key: Column | str,
        *,
        alpha: float = 0.5,
        seed: int = 0,
    ) -> Column:
        """Sample a segmentation's piece ids, weighted by its probability to the power ``alpha``.

        Sampling is independent of other rows and columns, so duplicate rows get identical samples.
        Null is a valid key. Change ``seed`` for each epoch. An ``alpha`` of 0 samples uniformly.
        """
        sample_udf = sliced_udf(
            lambda texts, seeds: self._sample(texts, seeds, alpha), "array<int>"
        )
        return sample_udf(sanitize_utf8(text), _row_seed(key, seed))

    def sample_checked(
        self,
        text: Column | str,
        key: Column | str,
        *,
        alpha: float = 0.5,
        seed: int = 0,
    ) -> Column:
        """Return the ``piece_ids`` from ``sample`` and a ``lossless`` flag from a round-trip check."""

        def sample_and_verify(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            ids = self._sample(texts, seeds, alpha)
            is_lossless = pc.equal(self._decode(ids), texts.cast(pa.large_binary()))
            return to_struct_array(piece_ids=ids, lossless=is_lossless.fill_null(True))

        return_type = "struct<piece_ids: array<int>, lossless: boolean>"
        return sliced_udf(sample_and_verify, return_type)(
            sanitize_utf8(text), _row_seed(key, seed)
        )

    def decode(self, piece_ids: Column | str) -> Column:
        """Decode piece ids to text.

        Control pieces, nulls and unknown ids are skipped; invalid UTF-8 bytes become U+FFFD.
        """
        return sanitize_utf8(
            sliced_udf(self._decode, "binary")(piece_ids).cast("string")
        )

    def _sample(self, strings: pa.Array, seeds: pa.Array, alpha: float) -> pa.Array:
        texts = RaggedArray.of_bytes(
            pc.if_else(pc.equal(strings, ""), "", pad_texts(strings, before=" "))
        )
        is_spanned = np.roll(
            self._spanned[overlapping_integers(texts.values, "<u2")], 1
        )
        parts, text_part_offsets = texts.cut(
            is_character_start(texts.values) & ~is_spanned
        )
        unique_parts, part_indices = parts.distinct()
        unique_parts = RaggedArray.of_bytes(unique_parts)
        lattice = self._filter_forward(unique_parts, alpha)

        text_indices = np.repeat(np.arange(len(texts)), np.diff(text_part_offsets))
        part_positions = parts.offsets[:-1] - texts.offsets[text_indices]
        part_seeds = mix_hash(
            seeds.to_numpy().view(np.uint64)[text_indices], part_positions
        )
        byte_offsets = parts.offsets[:-1]
        lattice_offsets = unique_parts.offsets[part_indices]
        remaining = parts.lengths
        piece_by_start = np.full(len(texts.values), -1, np.int32)
        while len(remaining):
            arcs = lattice.draw(
                lattice_offsets + remaining,
                (mix_hash(part_seeds, remaining) >> 11) * 2.0**-53,
            )
            remaining -= lattice.size[arcs]
            piece_by_start[byte_offsets + remaining] = lattice.piece[arcs]
            active = np.flatnonzero(remaining)
            byte_offsets = byte_offsets[active]
            lattice_offsets = lattice_offsets[active]
            remaining = remaining[active]
            part_seeds = part_seeds[active]
        ids = RaggedArray(piece_by_start, texts.offsets).where(piece_by_start >= 0)
        return ids.to_list(null=strings.is_null())

    def _arcs(self, parts: RaggedArray) -> list[np.ndarray]:
        """Return the start, end and id of every piece that occurs within a part."""
        content = parts.values
        is_char_start = np.append(is_character_start(content), True)
        can_extend = np.ones(len(content) + 1, bool)
        can_extend[parts.offsets] = False
        matches = []
        ends = np.flatnonzero(is_char_start[:-1])
        nodes = np.zeros(len(ends), np.int64)
        while len(ends):
            nodes = self._edges.get_indexer(nodes << 8 | content[ends]) + 1
            ends = ends + 1
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (ends[terminal] - len(matches) - 1, ends[terminal], pieces[terminal])
            )
            active = np.flatnonzero((nodes > 0) & can_extend[ends])
            ends, nodes = ends[active], nodes[active]

        char_indices = np.cumsum(is_char_start)
        has_piece = np.zeros(char_indices[-1] + 1, bool)
        # A UTF-8 character is at most four bytes long.
        for starts, ends, _ in matches[:4]:
            start_chars = char_indices[starts]
            has_piece[start_chars[char_indices[ends] == start_chars + 1]] = True
        fallback_positions = np.flatnonzero(~has_piece[char_indices[:-1]])
        matches.append(
            (
                fallback_positions,
                fallback_positions + 1,
                self._byte_ids[content[fallback_positions]],
            )
        )
        return [np.concatenate(column) for column in zip(*reversed(matches))]

    def _filter_forward(self, parts: RaggedArray, alpha: float) -> _Lattice:
        starts, ends, pieces = self._arcs(parts)
        part_starts = np.repeat(parts.offsets[:-1], parts.lengths)[starts]
        # Batch arcs by end offset within their part, as they only depend on arcs that end earlier.
        order = np.argsort((ends - part_starts) << 32 | ends, kind="stable")
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        part_starts = part_starts[order]
        is_group_start = run_starts(ends)
        group_starts = np.flatnonzero(is_group_start)
        batch_starts = np.flatnonzero(run_starts((ends - part_starts)[group_starts]))
        bounds = np.append(group_starts, len(ends))

        # Log of the total weight of all paths to each position; index 0 represents every part's start.
        log_forward = np.zeros(len(parts.values) + 1)
        sources = np.where(starts == part_starts, 0, starts)
        log_weights = alpha * self.log_probabilities[pieces]
        for low, high in pairwise([*batch_starts.tolist(), len(group_starts)]):
            arcs = slice(bounds[low], bounds[high])
            first_arcs = group_starts[low:high]
            log_weights[arcs] += log_forward[sources[arcs]]
            log_forward[ends[first_arcs]] = np.logaddexp.reduceat(
                log_weights[arcs], first_arcs - first_arcs[0]
            )

        probabilities = np.exp(log_weights - log_forward[ends])
        # The last arc in each group absorbs any rounding error.
        probabilities[np.roll(is_group_start, -1)] = np.inf
        first_arc = np.zeros(len(log_forward), np.int64)
        first_arc[ends[group_starts]] = group_starts
        return _Lattice(
            first_arc, pieces, (ends - starts).astype(np.int16), probabilities
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        pieces = RaggedArray.of_bytes(
            self._surfaces.take(pc.if_else(in_vocab, ids, None))
        )
        texts = pieces.regroup(
            prefix_sums(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        text_starts = texts.offsets[:-1][texts.lengths > 0]
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[text_starts] = texts.values[text_starts] != ord(" ")
        return pc.if_else(id_lists.is_valid(), texts.where(keep_mask).to_binary(), None)


def _row_seed(key: Column | str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("bigint"), key)


def _log_probabilities(
    model: SentencePieceProcessor, vocab_ids: list[int]
) -> np.ndarray:
    """Return the log probability of each id. Byte pieces get the same value as the rarest piece."""
    scores = np.array([model.get_score(i) for i in vocab_ids])
    is_merge_order = np.array_equal(scores, scores.round())
    if is_merge_order:
        zipf = 1 / np.arange(1, len(vocab_ids) + 1)
        scores = np.log(zipf / zipf.sum())
    log_probs = np.full(model.get_piece_size(), scores.min())
    log_probs[vocab_ids] = scores
    return log_probs


def _build_trie(vocab: dict[int, bytes]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its edges and each node's piece id (-1 if none).

    Edges are encoded as node * 256 + byte, and edge n leads to node n + 1.
    """
    children: dict[int, int] = {}
    terminal_nodes = []
    for piece in vocab.values():
        node = 0
        for byte in piece:
            node = children.setdefault(node << 8 | byte, len(children) + 1)
        terminal_nodes.append(node)
    piece_by_node = np.full(len(children) + 1, -1, np.int32)
    piece_by_node[terminal_nodes] = list(vocab)
    return pd.Index(list(children)), piece_by_node
