"""MinHash fingerprints of documents.

A universal hash function approximates a random permutation of all shingles. The probability that
two texts have the same minimum hash equals their Jaccard similarity, so the fraction of matching
positions in two signatures estimates that similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.linking import BandingScheme, cluster_by_similarity
from starmill.llm.ragged import RaggedArray, run_starts
from starmill.llm.tasks import sliced_udf, to_struct_array, sanitize_utf8
from starmill.llm.words import mix_hash, shingle_sets

# Shingles are hashed in chunks small enough to fit in the CPU cache.
_SHINGLES_PER_CHUNK = 1 << 15


@dataclass(frozen=True)
class MinHash:
    """``n_hashes`` multiply-add-shift hash functions over shingles of ``shingle_words`` words.

    See ``words.shingle_sets`` for the definition of a shingle. Null, empty and blank texts all get
    the same signature, with every bit set. A signature depends only on the full text and these
    settings, not on other rows or columns, so duplicate rows get identical signatures.
    """

    n_hashes: int = 128
    shingle_words: int = 5
    seed: int = 0

    def signature(self, text: Column | str = "text") -> Column:
        """Return the signature of each full text as an array of 32-bit integers."""
        return self.signatures(only=text)["only"]

    def signatures(self, **texts: Column | str) -> Column:
        """Return a struct of signatures for several text columns, computed in one Python worker."""
        names = list(texts)

        def compute_signatures(*columns: pa.Array) -> pa.Array:
            return to_struct_array(**dict(zip(names, map(self._sign, columns))))

        return_type = f"struct<{', '.join(f'`{name}`: array<int>' for name in names)}>"
        return sliced_udf(compute_signatures, return_type)(
            *map(sanitize_utf8, texts.values())
        )

    def _sign(self, texts: pa.Array) -> pa.Array:
        min_hashes = self.least_hashes(shingle_sets(texts, self.shingle_words))
        values = (min_hashes >> 32).astype(np.uint32).view(np.int32).ravel()
        return RaggedArray(values, self.n_hashes * np.arange(len(texts) + 1)).to_list()

    def least_hashes(self, sets: RaggedArray) -> np.ndarray:
        """Return the minimum 64-bit value of each hash function, with one row per set."""
        multipliers, increments = (
            mix_hash(np.uint64(self.seed), np.arange(2 * self.n_hashes))
            .reshape(-1, 2)
            .T
        )
        min_hashes = np.full(
            (self.n_hashes, len(sets)), np.iinfo(np.uint64).max, np.uint64
        )
        set_ids = sets.owners()
        for start in range(0, len(set_ids), _SHINGLES_PER_CHUNK):
            chunk = slice(start, start + _SHINGLES_PER_CHUNK)
            shingles = sets.values[chunk]
            set_starts = np.flatnonzero(run_starts(set_ids[chunk]))
            hashes = np.empty_like(shingles)
            chunk_mins = np.empty((self.n_hashes, len(set_starts)), np.uint64)
            for row, multiplier, increment in zip(
                chunk_mins, multipliers | 1, increments
            ):
                np.multiply(shingles, multiplier, out=hashes)
                hashes += increment
                np.minimum.reduceat(hashes, set_starts, out=row)
            chunk_set_ids = set_ids[chunk][set_starts]
            min_hashes[:, chunk_set_ids] = np.minimum(
                min_hashes[:, chunk_set_ids], chunk_mins
            )
        return min_hashes.T

    def bands(self, sets: RaggedArray, band_size: int) -> np.ndarray:
        """Return one row per set, with an LSH bucket key for each band of ``band_size`` hashes.

        Different bands do not share keys.
        """
        salted_hashes = mix_hash(self.least_hashes(sets), np.arange(self.n_hashes))
        return salted_hashes.reshape(len(sets), -1, band_size).sum(axis=2)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as lowercase hexadecimal, with eight digits per hash."""
    hex_hashes = F.transform(
        signature, lambda h: F.lpad(F.hex(h.bitwiseAND(2**32 - 1)), 8, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def signature_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of matching positions in two signatures, from 0 to 1."""
    matches = F.zip_with(a, b, lambda x, y: x == y)
    return F.size(F.array_remove(matches, False)) / F.size(a)


def cluster_similar_documents(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_size: int = 5,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents by joining on MinHash LSH bands and verifying Jaccard similarity.

    The number of bands is chosen so that a pair exactly at the threshold has a false negative
    probability of ``miss_rate``. See ``linking.cluster_by_similarity`` for the output and for the
    handling of nulls and duplicate rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    band_mismatch_prob = max(1 - threshold**band_size, miss_rate)
    n_bands = math.ceil(math.log(miss_rate) / math.log(band_mismatch_prob))
    minhash = MinHash(n_bands * band_size, shingle_words)
    banding = BandingScheme(
        lambda sets: minhash.bands(sets, band_size), 1, lambda bands: bands
    )
    return cluster_by_similarity(docs, banding, threshold, shingle_words)
