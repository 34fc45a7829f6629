"""Sequence packing by power-of-two decomposition.

Based on Pouransari et al., "Dataset Decomposition" (2024). A 5,000-token document is split into
chunks of 2048, 2048, 512, 256, 128 and 8 tokens. Each chunk is its own training sequence, and
sequences of equal length form a bucket from which batches are drawn. No padding is needed, no tokens
are dropped, and no sequence spans two documents.

Each task chunks the documents it reads and numbers the chunks from a per-bucket offset. Tokens are
only shuffled if there are too many tasks to broadcast those offsets.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starmill.llm.ragged import RaggedArray, prefix_sums
from starmill.llm.tasks import map_slices, sanitize_utf8
from starmill.llm.words import is_space
from starmill.scratch import materialize

_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)

# Approximate size limit of each task's word-to-tokens cache.
_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 512

# Each offset row holds three integers. With twelve buckets, this covers 170,000 tasks.
_MAX_BROADCAST_OFFSETS = 1 << 21


def pack_documents(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Convert documents into bucketed training sequences.

    See ``tokenize_and_chunk`` and ``bucket_by_length`` for the output columns.
    """
    return bucket_by_length(
        tokenize_and_chunk(docs, tokenizer_file, end_id=end_id, max_length=max_length)
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, *, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into power-of-two chunks, longest first.

    A null or empty text produces the single chunk ``[end_id]``. A long text produces as many full
    ``max_length`` chunks as fit. Rows are chunked independently, including duplicates and rows with
    a null id. Empty input produces an empty result, and other columns are ignored.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        end_id: End-of-document token id.
        max_length: Maximum chunk length. Must be a power of two.

    Returns:
        One row per chunk with ``doc_id``, ``start`` (token offset within the document), ``length``,
        ``doc_tokens`` and ``token_ids`` (little-endian uint32, readable with ``numpy.frombuffer``).
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    encoder = _create_encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    chunk_sizes = max_length >> np.arange(max_length.bit_length())

    def chunk_batch(texts: pa.Array, doc_ids: pa.Array) -> list:
        encoded = encoder.encode(texts)
        tokens = np.insert(encoded.values, encoded.offsets[1:], end_id)
        doc_tokens = encoded.lengths + 1
        chunk_counts = doc_tokens[:, None] // chunk_sizes
        chunk_counts[:, 1:] &= 1
        lengths = np.repeat(np.tile(chunk_sizes, len(texts)), chunk_counts.ravel())
        doc_indices = np.repeat(np.arange(len(texts)), chunk_counts.sum(axis=1))
        chunks = RaggedArray(tokens, prefix_sums(lengths))
        starts = chunks.offsets[:-1] - prefix_sums(doc_tokens)[doc_indices]
        return [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            chunks.to_binary(),
        ]

    return map_slices(
        docs.select(sanitize_utf8(), "doc_id"), chunk_batch, _CHUNKS_SCHEMA
    )


def bucket_by_length(pieces: DataFrame) -> DataFrame:
    """Assign each chunk to a length bucket as its own sequence.

    Adds ``bucket`` (log2 of the length), ``bucket_index`` (consecutive from 0 within the bucket, in
    input order), a unique ``sequence_id``, and the chunk's ``offset`` in its sequence, which is
    always 0. For batches of ``n`` sequences, the batch index is ``bucket_index div n``.
    """
    bucketed = materialize(
        pieces.withColumn("bucket", F.bit_count(F.col("length") - 1))
        .sortWithinPartitions("bucket", "doc_id", "start")
        .withColumns(
            {"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # One row per task and bucket, regardless of the number of chunks.
    partition_stats = bucketed.groupBy("bucket", "_task").agg(
        F.min("_row").alias("first"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(
        Window.partitionBy("bucket").orderBy("_task")
    ) - F.col("n")
    offsets = materialize(
        partition_stats.select(
            "bucket", "_task", (n_preceding - F.col("first")).alias("_shift")
        )
    )
    if offsets.count() <= _MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    bucket_index = F.col("_row") + F.col("_shift")
    return bucketed.join(offsets, ["bucket", "_task"]).select(
        *pieces.columns,
        (bucket_index * 64 + F.col("bucket")).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
        "bucket",
        bucket_index.alias("bucket_index"),
    )


class _TextEncoder:
    """Encoder that calls the tokenizer once per text."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> RaggedArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids = [
            np.array(encode([text or ""])[0].ids, "<u4") for text in texts.to_pylist()
        ]
        return RaggedArray(
            np.concatenate(token_ids), prefix_sums(np.array(list(map(len, token_ids))))
        )


class _WordEncoder(_TextEncoder):
    """Byte-level encoder that caches tokens per word and produces the same ids as ``_TextEncoder``."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._words = self._tokens = pa.array([], pa.large_binary())

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. The vocabulary uses one character per byte."""
        sizes = {i: len(token) for token, i in self._tokenizer.get_vocab().items()}
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {i: len(token.content.encode()) for i, token in added_tokens.items()}
        return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_bytes(texts)
        words, text_offsets = text_bytes.cut(_word_end_mask(text_bytes.values))
        distinct_words, inverse_indices = words.distinct()
        cache_indices = self._remember(distinct_words)
        return (
            RaggedArray.of_bytes(self._tokens, "<u4")
            .take(cache_indices)
            .take(inverse_indices)
            .regroup(text_offsets)
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Ensure the given distinct words are cached, and return their cache indices."""
        if self._words.nbytes + self._tokens.nbytes > _MEMORY_BYTES:
            self._words = self._tokens = pa.array([], pa.large_binary())
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if new_words := words.filter(cache_indices < 0):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(new_words)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._tokens = pa.concat_arrays(
                [self._tokens, self._tokenize(new_words).to_binary()]
            )
        return cache_indices

    def _tokenize(self, new_words: pa.Array) -> RaggedArray:
        """Tokenize words in concatenated batches to amortize the per-call overhead.

        Words are only concatenated at boundaries where the tokenizer will split them again.
        """
        words = RaggedArray.of_bytes(new_words)
        is_batch_start = ~_word_end_mask(words.values)[words.offsets[:-1]]
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = words.regroup(np.flatnonzero(np.append(is_batch_start, True)))
        token_ids = super().encode(batches.to_binary().cast(pa.large_string())).values
        return RaggedArray(
            token_ids,
            np.searchsorted(prefix_sums(self._token_sizes[token_ids]), words.offsets),
        )


def _create_encoder(definition: str) -> _TextEncoder:
    """Create an encoder, caching by word if the tokenizer preserves every byte and word boundary."""
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    can_cache_words = (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
    return _WordEncoder(definition) if can_cache_words else _TextEncoder(definition)


def _word_end_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes that follow a known non-whitespace character."""
    # Known non-whitespace means printable ASCII or a two-byte character from U+00C0 onward.
    is_non_space = (content > 0x20) & (content < 0x7F)
    is_non_space[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    return is_space(content) & np.roll(is_non_space, 1)
