"""Near-duplicate removal using MinHash with tensored banding.

Standard banding needs independent hashes for every table. Tensoring (Andoni and Indyk, 2006)
computes a few short bands and uses every pair as an LSH key, so the hash count grows with the square
root of the table count. At a threshold of 0.85, 19 bands of 3 hashes give 171 tables with 6-hash
keys from 57 hashes instead of 1,026. This also reduces shuffle volume, since keys are built only
from bands that a document shares with another, and most documents share none.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.fingerprints import MinHash
from starmill.llm.linking import BandingScheme, cluster_by_similarity
from starmill.operators.dedupe import top_per_key
from starmill.scratch import materialize


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_size: int = 3,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least ``threshold``.

    ``miss_rate`` bounds the false negative probability for a pair exactly at the threshold; more
    similar pairs are missed far less often. See ``linking.cluster_by_similarity`` for the output
    schema and the handling of nulls and duplicate rows.
    """
    minhash = MinHash(
        required_band_count(threshold, band_size, miss_rate) * band_size, shingle_words
    )
    banding = BandingScheme(
        lambda sets: minhash.bands(sets, band_size), 2, _band_pair_keys
    )
    return cluster_by_similarity(docs, banding, threshold, shingle_words)


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each cluster.

    Rows with a null id belong to no cluster, so they are only deduplicated by exact text.

    Duplicates are detected from the ids alone, and only their rows are sorted. As long as Spark can
    broadcast the ids to drop, no other text is shuffled.
    """
    # Scan twice to avoid reading the text column for rows that have an id.
    id_keys = docs.where("doc_id is not null").selectExpr(
        "doc_id as id", "true as named"
    )
    text_keys = docs.where("doc_id is null").selectExpr(
        "xxhash64(text) as id", "false as named"
    )
    join_keys = id_keys.columns
    duplicate_keys = (
        id_keys.union(text_keys)
        .groupBy(join_keys)
        .count()
        .where("count > 1")
        .select(join_keys)
    )
    keys_to_drop = clusters.where("not kept").selectExpr(
        "doc_id as id", "doc_id is not null as named"
    )
    keys_to_dedupe = materialize(
        duplicate_keys.join(keys_to_drop, join_keys, "left_anti")
    )

    keyed_rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce("doc_id", F.xxhash64("text")).alias("id"),
        F.col("doc_id").isNotNull().alias("named"),
    )
    unique_rows = keyed_rows.join(
        materialize(keys_to_drop.union(keys_to_dedupe)), join_keys, "left_anti"
    ).select("row.*")
    if keys_to_dedupe.isEmpty():
        return unique_rows
    order_by = [
        F.xxhash64("row.text"),
        F.xxhash64(F.to_json(F.col("row").dropFields("text"))),
    ]
    deduplicated = top_per_key(
        keyed_rows.join(keys_to_dedupe, join_keys, "left_semi"),
        join_keys,
        order_by,
        1,
        "choice",
    )
    return unique_rows.union(deduplicated.select("row.*"))


def required_band_count(threshold: float, band_size: int, miss_rate: float) -> int:
    """Return the fewest bands for which a pair at the threshold shares two, within ``miss_rate``."""
    if not 0 < threshold <= 1 or miss_rate <= 0:
        raise ValueError(
            "threshold must be above 0 and at most 1, and miss_rate above 0"
        )
    p_match = threshold**band_size
    return next(
        n
        for n in count(2)
        if (1 - p_match) ** (n - 1) * (1 - p_match + n * p_match) <= miss_rate
    )


def _band_pair_keys(bands: Column) -> Column:
    """Build one LSH key for each pair of bands."""

    def pair_with_preceding(band: Column, index: Column) -> Column:
        return F.transform(
            F.slice(bands, 1, index), lambda preceding: preceding.bitwiseXOR(band)
        )

    return F.flatten(F.transform(bands, pair_with_preceding))
