"""Approximate maximum inner product search using random projections and a k-d tree.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). A vector with a given norm can only reach a score if its
direction is close enough to the query's. Directions are projected onto a few Gaussian vectors, so a
squared projected distance is the true one times a chi-square variable. A query scans the leaves
nearest first and verifies candidates against the original vectors. It stops once the chi-square
test shows that anything better than its k-th result would have been found with high probability.

The tree is distributed across the cluster. Its top levels partition the rows into regions, and a
region too large for one task, such as one full of duplicates, is hash-partitioned into shards by id.
A query first searches one shard of its own region. Its k-th score then serves as a lower bound, and
it is routed only to the regions that the same test cannot prune.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from starmill.llm.ragged import concat_ranges
from starmill.llm.regions import (
    EPSILON,
    BoundingBox,
    as_matrix,
    fit_regions,
    project_vectors,
    squared_search_radius,
)
from starmill.operators.dedupe import top_per_key
from starmill.operators.frames import local_frame
from starmill.scratch import materialize, materialize_steps

_LEAF_SIZE = 64
_QUERIES_PER_CHUNK = 1024
_MAX_PENDING_HITS = 1 << 18

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double, n_values int"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    confidence: float = 0.98,
    n_projections: int = 12,
    values_per_shard: int = 1 << 20,
    values_per_block: int = 1 << 18,
    seed: int = 0,
) -> DataFrame:
    """Find each query's top ``k`` rows by inner product, or all rows if there are fewer.

    A query never matches its own id or vectors of a different dimension. Rows are skipped if their
    id is null, or their vector is null, empty, zero or has a null or non-finite component. Rows with
    the same id and dimension are deduplicated deterministically. Ties go to the smaller id. If
    either input is empty, so is the result. Other columns are ignored. Every row is indexed; only
    the region boundaries are fitted to a sample, whose limits are documented in ``regions``.

    Args:
        vectors, queries: DataFrames with ``vec_id`` and ``embedding`` columns.
        k: Number of neighbours to return per query.
        confidence: Minimum probability of finding any given true neighbour.
        n_projections: Number of tree dimensions. Higher values prune more rows before verification.
        values_per_shard, values_per_block: Approximate number of vector components per task, for
            rows and queries respectively. Larger values use more memory but shuffle fewer copies.
        seed: Random seed for the projections.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (the double-precision inner product).
    """
    if not 0 < confidence < 1 or k < 1:
        raise ValueError("confidence must lie between 0 and 1, and k must be positive")
    reach = chi_square_quantile(confidence, n_projections)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, reach, n_projections, seed)

    def find_neighbours() -> DataFrame:
        tree = fit_regions(
            _filter_valid_vectors(vectors), values_per_shard, n_projections, seed
        )
        rows = materialize(
            tree.locate(_deduplicate_vectors(_filter_valid_vectors(vectors)))
        )
        query_rows = materialize(
            tree.locate(_deduplicate_vectors(_filter_valid_vectors(queries)))
        )
        boxes, sizes = tree.measure(rows)
        n_shards = {
            region: size // values_per_shard + 1 for region, size in sizes.items()
        }

        def search_shards(probes: DataFrame, *, in_own_shard: bool) -> DataFrame:
            cogrouped = _cogroup_shards_and_queries(
                rows, probes, n_shards, values_per_block, in_own_shard
            )
            return cogrouped.applyInArrow(search, _HITS_SCHEMA)

        initial_probes = query_rows.withColumns(
            {"home": F.col("region"), "floor": F.lit(-math.inf)}
        )
        initial_hits = materialize(search_shards(initial_probes, in_own_shard=True))
        remaining_probes = _visits(
            _with_score_thresholds(query_rows, initial_hits, k),
            boxes,
            n_projections,
            reach,
        )
        hits = initial_hits.union(search_shards(remaining_probes, in_own_shard=False))
        ranked = top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    return materialize_steps(vectors.sparkSession, find_neighbours)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    return rows.where("""vec_id is not null and exists(embedding, x -> x != 0)
        and forall(embedding, x -> abs(x) < double('infinity'))""").selectExpr(
        "bigint(vec_id)", "embedding", "size(embedding) as n_values"
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    return top_per_key(rows, ["vec_id", "n_values"], ["embedding"], 1, "first").drop(
        "first"
    )


def _with_score_thresholds(asked: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """Add each query's k-th score (or -inf) as ``floor``, and rename its region to ``home``."""
    thresholds = (
        hits.groupBy(F.col("query_id").alias("vec_id"), "n_values")
        .agg(F.min("score").alias("floor"), F.count("*").alias("n"))
        .where(F.col("n") >= k)
    )
    with_thresholds = asked.join(thresholds.drop("n"), ["vec_id", "n_values"], "left")
    return materialize(
        with_thresholds.fillna({"floor": -math.inf}).withColumnRenamed("region", "home")
    )


def _visits(
    asked: DataFrame, boxes: Mapping[int, BoundingBox], n_projections: int, reach: float
) -> DataFrame:
    """Replicate each query to every ``region`` that may hold a row meeting its score threshold."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projections = as_matrix(batch["place"], n_projections + 1)
            thresholds = batch["floor"].to_numpy()
            queries = batch.drop_columns("place")
            for region, box in boxes.items():
                routed = queries.filter(
                    box.distances(projections)
                    <= box.radii(projections, thresholds, reach)
                )
                if routed.num_rows:
                    yield routed.append_column(
                        "region", np.full(routed.num_rows, region, np.int32)
                    )

    return asked.mapInArrow(
        route_queries, asked.drop("place").withColumn("region", F.lit(0)).schema
    )


def _cogroup_shards_and_queries(
    rows: DataFrame,
    probes: DataFrame,
    n_shards: Mapping[int, int],
    values_per_block: int,
    in_own_shard: bool,
) -> PandasCogroupedOps:
    """Cogroup query blocks with the shards they probe: either their own or all the others.

    A region's rows are replicated once per query block, and skipped if no query probes the region.
    """
    query_sizes = probes.groupBy("region").agg(F.sum("n_values")).collect()
    partition_counts = [
        (region, n_shards[region], size // values_per_block + 1)
        for region, size in query_sizes
        if region in n_shards
    ]
    schema = dict.fromkeys(["region", "n_shards", "n_blocks"], "int")
    partition_counts_df = F.broadcast(
        local_frame(rows.sparkSession, partition_counts, schema)
    )
    indexed = rows.join(partition_counts_df, "region").withColumns(
        {
            "shard": _hash_partition_id("n_shards"),
            "block": _explode_partition_ids("n_blocks"),
        }
    )
    queries = probes.join(partition_counts_df, "region").withColumns(
        {
            "shard": _explode_partition_ids("n_shards"),
            "block": _hash_partition_id("n_blocks"),
        }
    )
    is_own_shard = (F.col("region") == F.col("home")) & (
        F.col("shard") == _hash_partition_id("n_shards")
    )
    group_keys = ["n_values", "region", "shard", "block"]
    indexed = indexed.select(*group_keys, "vec_id", "embedding")
    queries = queries.where(is_own_shard == in_own_shard).select(
        *indexed.columns, "floor"
    )
    return indexed.groupBy(*group_keys).cogroup(queries.groupBy(*group_keys))


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    reach: float,
    n_projections: int,
    seed: int,
) -> pa.Table:
    """Search one shard for a block of queries and return the hits in ``_HITS_SCHEMA``."""
    results, n_dims = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    if shard.num_rows and block.num_rows:
        shard, n_dims = shard.sort_by("vec_id"), shard["n_values"][0].as_py()
        row_ids, query_ids = (table["vec_id"].to_numpy() for table in (shard, block))
        vectors, queries = (
            as_matrix(table["embedding"], n_dims) for table in (shard, block)
        )
        index = ProjectedIndex.build(row_ids, vectors, n_projections, seed)
        thresholds = block["floor"].to_numpy()
        for start in range(0, len(query_ids), _QUERIES_PER_CHUNK):
            chunk = slice(start, start + _QUERIES_PER_CHUNK)
            results.append(
                index.search(
                    query_ids[chunk], queries[chunk], k, reach, thresholds[chunk]
                ).hits()
            )
    hits = pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )
    return hits.append_column("n_values", [np.full(hits.num_rows, n_dims, np.int32)])


def _hash_partition_id(count_column: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), count_column).cast("int")


def _explode_partition_ids(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile for ``probability``, rounded up to a multiple of 0.001."""

    def cdf(thousandths: int) -> float:
        x = thousandths / 2000
        shape = degrees_of_freedom / 2
        exponents = (shape + n for n in range(int(4 * x) + 50))
        return sum(
            math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in exponents
        )

    grid = range(1, 1000 * (10 * degrees_of_freedom + 100))
    return (bisect_left(grid, probability, key=cdf) + 1) / 1000


class TopKTracker:
    """Tracks the top ``k`` hits for each query in a batch, and the number of pairs verified."""

    def __init__(
        self, query_ids: np.ndarray, k: int, thresholds: np.ndarray | float
    ) -> None:
        self.kth_score = np.full(len(query_ids), thresholds)
        self.n_verified = 0
        self._query_ids, self._k = query_ids, k
        self._parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._n_pending = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer hits; ``kth_score`` is updated on the next call to ``settle``."""
        self._parts.append((query_indices, ids, scores))
        self._n_pending += len(ids)
        if self._n_pending > _MAX_PENDING_HITS:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered hits, keeping only the top ``k`` per query."""
        query_indices, ids, scores = map(np.concatenate, zip(*self._parts))
        order = np.lexsort((ids, -scores, query_indices))
        ranks = concat_ranges(1, np.bincount(query_indices))
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        self.kth_score[query_indices[kth]] = scores[kth]
        self._parts, self._n_pending = [
            (query_indices[top_k], ids[top_k], scores[top_k])
        ], 0

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and scores retained by the last call to ``settle``."""
        query_indices, ids, scores = self._parts[0]
        return self._query_ids[query_indices], ids, scores


@dataclass(frozen=True)
class ProjectedIndex:
    """A k-d tree over the projected vectors of one shard.

    Attributes:
        n_projections, seed: Random projection parameters.
        leaves: The ids, vectors and projections of each leaf's rows.
        boxes: The bounding box of each leaf.
    """

    n_projections: int
    seed: int
    leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    boxes: list[BoundingBox]

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, n_projections: int, seed: int
    ) -> ProjectedIndex:
        """Index vectors by the projections of their directions."""
        projections = project_vectors(vectors, n_projections, seed)
        leaf_rows = _split_at_medians(projections[:, :-1], np.arange(len(ids)))
        leaves = [(ids[rows], vectors[rows], projections[rows]) for rows in leaf_rows]
        boxes = [
            BoundingBox(points.min(axis=0), points.max(axis=0)) for *_, points in leaves
        ]
        return cls(n_projections, seed, leaves, boxes)

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        reach: float,
        thresholds: np.ndarray | float = -np.inf,
    ) -> TopKTracker:
        """Find each query's top ``k`` hits by verifying the points within its projected search radius.

        The squared radius is ``reach`` times the squared distance at which a point would tie with
        the query's k-th best score or its score threshold.
        """
        query_points = project_vectors(queries, self.n_projections, self.seed)
        leaf_distances = np.array([box.distances(query_points) for box in self.boxes])
        leaf_ranks = leaf_distances.argsort(axis=0, kind="stable").argsort(axis=0)

        # The number of leaves considered per query doubles each round.
        top_k = TopKTracker(ids, k, thresholds)
        n_scanned = 0
        while True:
            radii = np.array(
                [box.radii(query_points, top_k.kth_score, reach) for box in self.boxes]
            )
            pending = (leaf_ranks >= n_scanned) & (leaf_distances <= radii)
            if not pending.any():
                return top_k
            to_scan = pending & (leaf_ranks <= 2 * n_scanned)
            for leaf in np.flatnonzero(to_scan.any(axis=1)):
                row_ids, vectors, points = self.leaves[leaf]
                active = np.flatnonzero(to_scan[leaf])
                cosines = (top_k.kth_score[active] / query_points[active, -1])[
                    :, None
                ] / points[:, -1]
                in_radius = _squared_distances(
                    query_points[active, :-1], points[:, :-1]
                ) <= squared_search_radius(cosines, reach)
                in_radius &= ids[active, None] != row_ids
                top_k.n_verified += np.count_nonzero(in_radius)
                has_candidates = in_radius.any(axis=1)
                active = active[has_candidates]
                in_radius = in_radius[has_candidates]
                min_scores = (
                    top_k.kth_score[active]
                    - EPSILON * query_points[active, -1] * points[:, -1].max()
                )
                query_idx, row_idx = np.nonzero(
                    in_radius & (queries[active] @ vectors.T >= min_scores[:, None])
                )
                # Matrix product rounding depends on position. Sum in order so equal vectors stay tied.
                scores = np.cumsum(
                    queries[active[query_idx]] * vectors[row_idx], axis=1
                )[:, -1]
                top_k.offer(active[query_idx], row_ids[row_idx], scores.copy())
            top_k.settle()
            n_scanned = 2 * n_scanned + 1


def _split_at_medians(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    if len(rows) <= _LEAF_SIZE:
        return [rows]
    split_axis = np.ptp(points[rows], axis=0).argmax()
    halves = np.array_split(rows[points[rows, split_axis].argsort(kind="stable")], 2)
    return [leaf for half in halves for leaf in _split_at_medians(points, half)]


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between queries and points."""
    return (
        (queries**2).sum(axis=1)[:, None]
        + (points**2).sum(axis=1)
        - 2 * queries @ points.T
    )
