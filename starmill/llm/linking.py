"""Cluster similar documents from their MinHash bands without enumerating candidate pairs.

Documents that share an LSH key are candidates. A bucket may hold a third of the corpus, so its
pairs are never materialized. Instead:

1. Deduplicate documents with identical shingle sets.
2. Prune a document from its hot (high-frequency) bands if too many of its shingles are unique among
   the documents in hot bands. This exact filter removes pages that share only a template.
3. Assign each document to a leader: the member of its buckets with the highest total band
   frequency. A leader's followers form a cell, which is partitioned into blocks of bounded size.
   Each block is verified with its leader, which resolves a group of true duplicates in linear time.
4. Verify the remaining candidates exactly. A follower that wasn't linked to its leader probes the
   other blocks of its cell, and one that shares a bucket with a higher-ranked cell probes that cell.

Every comparison uses full shingle sets, and a task returns only a spanning forest of its links.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.blocks import BLOCK_WEIGHT, DOCUMENT_WEIGHT, BlockRole, link_blocks
from starmill.llm.ragged import RaggedArray
from starmill.llm.tasks import map_slices, sanitize_utf8
from starmill.llm.words import mix_hash, shingle_sets
from starmill.operators.components import connected_components
from starmill.operators.dedupe import top_per_key
from starmill.operators.joins import SaltingSpec, lookup
from starmill.scratch import materialize, materialize_steps

# A band shared by more documents than this is hot. This controls where the pruning in step 2 is
# worth its cost, but does not affect which documents are linked.
_CROWD = 64

_VISITORS_PER_SITTING = 1024

_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, bands array<bigint>"


@dataclass(frozen=True)
class BandingScheme:
    """An LSH banding scheme for candidate generation.

    Attributes:
        bands: Maps a batch of shingle sets to one row of 64-bit band hashes per set.
        bands_per_key: Number of bands combined into one LSH key.
        table_keys: Maps an array of bands to the array of all LSH keys derived from them.
    """

    bands: Callable[[RaggedArray], np.ndarray]
    bands_per_key: int
    table_keys: Callable[[Column], Column]


def cluster_by_similarity(
    docs: DataFrame, banding: BandingScheme, threshold: float, shingle_words: int
) -> DataFrame:
    """Find the connected components of candidates whose similarity is at least ``threshold``.

    Null, empty and blank texts have no shingles and are never linked. Rows with a null id are
    dropped. Duplicate ids are reduced to one row, using the text with the smallest hash. Texts are
    compared in full regardless of length, and the threshold is inclusive. Empty input produces an
    empty result, and other columns are ignored.

    Returns:
        One row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
        cluster) and ``kept`` (whether ``component_id`` equals ``doc_id``).
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)

    def build_clusters() -> DataFrame:
        sketches = materialize(_compute_sketches(docs, banding, shingle_words))
        distinct = materialize(
            top_per_key(
                sketches.where("n_shingles > 0"), ["digest"], ["doc_id"], 1, "first"
            )
        )
        candidates = materialize(
            _with_texts(_find_shared_bands(distinct, banding), docs)
        )
        unmatchable_ids = _find_unmatchable_ids(
            candidates, min_similarity, shingle_words
        )
        followers = materialize(
            _assign_blocks(_build_lsh_keys(candidates, unmatchable_ids, banding))
        )
        links = _verify_candidates(
            followers,
            candidates.select("doc_id", "text"),
            min_similarity,
            shingle_words,
        )
        roots = connected_components(links, "doc_id", "linked_to").toDF(
            "doc_id", "root"
        )
        roots_by_digest = distinct.join(roots, "doc_id", "left").selectExpr(
            "digest", "coalesce(root, doc_id) as root"
        )
        clustered = lookup(
            sketches,
            roots_by_digest,
            ["digest"],
            spread=SaltingSpec(sketches, "doc_id"),
        )
        return clustered.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) as component_id",
            "coalesce(root, doc_id) = doc_id as kept",
        )

    return materialize_steps(docs.sparkSession, build_clusters)


def _compute_sketches(
    docs: DataFrame, banding: BandingScheme, shingle_words: int
) -> DataFrame:
    """Compute the size, 128-bit digest and bands of the shingle set for each document id."""

    def sketch_batch(texts: pa.Array, ids: pa.Array, text_hashes: pa.Array) -> list:
        sets = shingle_sets(texts, shingle_words)
        digests = np.column_stack(
            [sets.sums(sets.values), sets.sums(mix_hash(sets.values))]
        )
        bands = _rows(banding.bands(sets).view(np.int64)).to_list()
        return [ids, text_hashes, sets.lengths, _rows(digests).to_binary(), bands]

    valid_docs = docs.where("doc_id is not null").select(
        sanitize_utf8(), "doc_id", F.xxhash64("text")
    )
    sketches = map_slices(valid_docs, sketch_batch, _SKETCH_SCHEMA)
    return top_per_key(sketches, ["doc_id"], ["text_hash"], 1, "first").drop("first")


def _rows(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _find_shared_bands(sketches: DataFrame, banding: BandingScheme) -> DataFrame:
    """Return documents that share enough bands to form an LSH key, along with those bands."""
    doc_bands = sketches.select("doc_id", F.explode("bands").alias("band"))
    shared_bands = doc_bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    bands_by_doc = (
        lookup(
            doc_bands, shared_bands, ["band"], "inner", SaltingSpec(doc_bands, "doc_id")
        )
        .groupBy("doc_id")
        .agg(
            F.sum("n").alias("popularity"),
            F.collect_list(F.when(F.col("n") <= _CROWD, F.col("band"))).alias("quiet"),
            F.collect_list(F.when(F.col("n") > _CROWD, F.col("band"))).alias("crowded"),
        )
        .where(F.size("quiet") + F.size("crowded") >= banding.bands_per_key)
    )
    return bands_by_doc.join(
        sketches.select("doc_id", "text_hash", "n_shingles"), "doc_id"
    )


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("found"), sanitize_utf8().alias("text")
    )
    matched = candidates.join(texts, "doc_id").where("text_hash = found")
    return top_per_key(matched, ["doc_id"], ["doc_id"], 1, "first").drop(
        "first", "found"
    )


def _find_unmatchable_ids(
    candidates: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Return the ids of hot-band documents with too many unique shingles to match any other."""

    def count_shingles(texts: pa.Array, ids: pa.Array) -> list:
        sets = shingle_sets(texts, shingle_words)
        shingles, first_indices, counts = np.unique(
            sets.values, return_index=True, return_counts=True
        )
        return [shingles.view(np.int64), counts, ids.take(sets.owners()[first_indices])]

    hot_band_docs = candidates.where("size(crowded) > 0")
    unique_counts = (
        map_slices(
            hot_band_docs.select("text", "doc_id"),
            count_shingles,
            "shingle bigint, n int, doc_id bigint",
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    below_threshold = f"(n_shingles - n_own) * {min_similarity.denominator} < n_shingles * {min_similarity.numerator}"
    return (
        unique_counts.join(hot_band_docs, "doc_id")
        .where(below_threshold)
        .select("doc_id", F.lit(True).alias("loner"))
    )


def _build_lsh_keys(
    candidates: DataFrame, unmatchable_ids: DataFrame, banding: BandingScheme
) -> DataFrame:
    """Compute each candidate's leader rank (``standing``), block ``weight`` and LSH ``keys``."""
    pruned = candidates.join(unmatchable_ids, "doc_id", "left").selectExpr(
        "doc_id",
        "struct(popularity, doc_id as id) as standing",
        f"n_shingles + {DOCUMENT_WEIGHT} as weight",
        "if(loner, quiet, concat(quiet, crowded)) as bands",
    )
    return materialize(pruned).withColumn("keys", banding.table_keys(F.col("bands")))


def _assign_blocks(keyed_docs: DataFrame) -> DataFrame:
    """Return the ``leader``, ``block`` and shared ``keys`` of each document that has a candidate."""
    doc_keys = keyed_docs.select(
        "doc_id", "standing", "weight", F.explode("keys").alias("key")
    )
    buckets = doc_keys.groupBy("key").agg(
        F.max("standing").alias("best"), F.count("*").alias("n")
    )
    followers = materialize(
        lookup(
            doc_keys,
            buckets.where("n > 1"),
            ["key"],
            "inner",
            SaltingSpec(doc_keys, "doc_id"),
        )
        .groupBy("doc_id", "weight")
        .agg(F.max("best").alias("leader"), F.collect_list("key").alias("keys"))
        .withColumn("cell", F.col("leader.id"))
    )
    n_blocks = F.least(F.ceil(F.sum("weight") / BLOCK_WEIGHT), F.count("*"))
    cells = followers.groupBy("cell").agg(n_blocks.alias("n_blocks"))
    with_block_counts = lookup(
        followers, cells, ["cell"], "inner", SaltingSpec(followers, "doc_id")
    )
    return with_block_counts.withColumn(
        "block", F.pmod(F.xxhash64("cell", "doc_id"), "n_blocks")
    )


def _verify_candidates(
    followers: DataFrame, texts: DataFrame, min_similarity: Fraction, shingle_words: int
) -> DataFrame:
    """Return enough verified links to connect every pair of similar candidates."""

    def verify_blocks(members: DataFrame, *, compare_residents: bool) -> DataFrame:
        return link_blocks(
            members.join(texts, "doc_id"),
            min_similarity,
            shingle_words,
            compare_residents,
        )

    residents = _to_block_members(followers, BlockRole.RESIDENT)
    leaders = _to_block_members(
        followers.withColumn("doc_id", F.col("cell")), BlockRole.LEADER
    ).distinct()
    local_members = residents.union(leaders).withColumn("sitting", F.lit(0))
    local_links = materialize(verify_blocks(local_members, compare_residents=True))

    # Replicate heavily probed blocks and spread the probes across the replicas to limit skew.
    probes = materialize(
        _to_block_members(_visits(followers, local_links), BlockRole.VISITOR)
    )
    block_keys = ["cell", "block"]
    replica_counts = probes.groupBy(block_keys).agg(
        F.ceil(F.count("*") / _VISITORS_PER_SITTING).alias("n")
    )
    replicas = residents.join(replica_counts, block_keys).selectExpr(
        "*", "explode(sequence(0, n - 1)) as sitting"
    )
    salted_probes = lookup(
        probes, replica_counts, block_keys, "inner", SaltingSpec(probes, "doc_id")
    )
    salted_probes = salted_probes.withColumn("sitting", F.pmod(F.hash("doc_id"), "n"))
    return local_links.union(
        verify_blocks(replicas.unionByName(salted_probes), compare_residents=False)
    )


def _to_block_members(rows: DataFrame, role: BlockRole) -> DataFrame:
    return rows.select("cell", "block", F.lit(role.value).alias("role"), "doc_id")


def _visits(followers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the blocks, other than its own, that each document must probe for missing links."""
    leader_links = links.selectExpr("doc_id", "linked_to as cell")
    unlinked = followers.where("n_blocks > 1 and doc_id != cell").join(
        leader_links, ["doc_id", "cell"], "left_anti"
    )
    doc_keys = followers.withColumn("key", F.explode("keys"))
    bucket_cells = doc_keys.selectExpr("key", "struct(leader, n_blocks) as host")
    # A bucket spans few cells: its members follow its top-ranked document or a higher-ranked one.
    multi_cell_buckets = bucket_cells.groupBy("key").agg(
        F.collect_set("host").alias("hosts")
    )
    multi_cell_buckets = multi_cell_buckets.where("size(hosts) > 1")
    cross_cell_probes = (
        lookup(
            doc_keys,
            multi_cell_buckets,
            ["key"],
            "inner",
            SaltingSpec(doc_keys, "doc_id"),
        )
        .selectExpr("doc_id", "inline(filter(hosts, host -> host.leader > leader))")
        .selectExpr("doc_id", "leader.id as cell", "n_blocks", "-1L as home")
        .distinct()
    )
    cell_probes = unlinked.selectExpr(
        "doc_id", "cell", "n_blocks", "block as home"
    ).union(cross_cell_probes)
    block_probes = cell_probes.withColumn(
        "block", F.explode(F.expr("sequence(0L, n_blocks - 1)"))
    )
    return block_probes.where("block != home")
