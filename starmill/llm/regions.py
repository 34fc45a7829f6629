"""The top levels of a k-d tree over projected vectors, used to partition an index across a cluster.

Each vector maps to a point (the ``place`` column): the random projection of its unit vector,
followed by its norm. The tree's splits are fitted to a bounded sample of points and only affect
partitioning. Each region's bounding box is computed from all of its rows, so an unrepresentative
sample slows the search but does not reduce recall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.ragged import RaggedArray
from starmill.llm.tasks import sliced_udf, to_struct_array

# At most 16,384 regions, fitted to at most 262,144 points. One small row per region is collected.
MAX_DEPTH = 14
SAMPLE_PER_REGION = 16
_MIN_SAMPLE = 4096

# Tolerance for floating-point error in distances and dot products of unit vectors.
EPSILON = 1e-9


def project_vectors(vectors: np.ndarray, n_projections: int, seed: int) -> np.ndarray:
    """Return one row per vector: Gaussian projections of its unit vector, followed by its norm."""
    norms = np.hypot.reduce(vectors, axis=1, initial=0)
    directions = np.random.default_rng(seed).standard_normal(
        (vectors.shape[1], n_projections)
    )
    return np.column_stack([vectors / norms[:, None] @ directions, norms])


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().astype(np.float64).reshape(-1, width)


def squared_search_radius(cosines: np.ndarray, scale: float) -> np.ndarray:
    """Return a high-probability bound on squared projected distance for each cosine similarity."""
    return scale * (2 - 2 * cosines + EPSILON)


@dataclass(frozen=True)
class BoundingBox:
    """The minimum and maximum of a set of points along each axis."""

    low: np.ndarray
    high: np.ndarray

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared projected distance from each query point to the box."""
        deltas = queries - queries.clip(self.low, self.high)
        return (deltas[:, :-1] ** 2).sum(axis=1)

    def radii(
        self, queries: np.ndarray, min_scores: np.ndarray, scale: float
    ) -> np.ndarray:
        """Return each query's squared search radius for box rows that meet its minimum score."""
        min_dots = min_scores / queries[:, -1]
        return squared_search_radius(
            np.minimum(min_dots / self.low[-1], min_dots / self.high[-1]), scale
        )


@dataclass(frozen=True)
class RegionTree:
    """A full binary tree, in which node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    n_projections: int
    seed: int
    axes: np.ndarray
    cuts: np.ndarray

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add ``region`` and ``place`` columns. Each ``embedding`` must be finite and nonzero."""
        location = sliced_udf(
            self._locate, "struct<region: int, place: array<double>>"
        )("embedding")
        return rows.withColumn("found", location).select(*rows.columns, "found.*")

    def _locate(self, embeddings: pa.Array) -> pa.Array:
        widths = pc.list_value_length(embeddings).to_numpy()
        points = np.empty((len(widths), self.n_projections + 1))
        for width in np.unique(widths):
            vectors = as_matrix(embeddings.filter(widths == width), width)
            points[widths == width] = project_vectors(
                vectors, self.n_projections, self.seed
            )
        row = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        for _ in range(len(self.cuts).bit_length()):
            node = 2 * node + 1 + (points[row, self.axes[node]] > self.cuts[node])
        coords = RaggedArray(
            points.ravel(), points.shape[1] * np.arange(len(points) + 1)
        ).to_list()
        return to_struct_array(region=node - len(self.cuts), place=coords)

    def measure(
        self, located_df: DataFrame
    ) -> tuple[dict[int, BoundingBox], dict[int, int]]:
        """Compute the bounding box and total ``n_values`` of each non-empty region."""
        coords = [F.col("place")[i] for i in range(self.n_projections + 1)]
        bounds = [F.array([agg_fn(x) for x in coords]) for agg_fn in (F.min, F.max)]
        stats = located_df.groupBy("region").agg(*bounds, F.sum("n_values")).collect()
        boxes = {
            region: BoundingBox(np.array(low), np.array(high))
            for region, low, high, _ in stats
        }
        return boxes, {region: size for region, *_, size in stats}


def fit_regions(
    rows: DataFrame, values_per_region: int, n_projections: int, seed: int
) -> RegionTree:
    """Fit a k-d tree by splitting each node at the median of its highest-variance projection.

    The depth, capped at ``MAX_DEPTH``, targets an average region size below ``values_per_region``.
    ``rows`` must contain ``vec_id``, ``embedding`` and the embedding's size, ``n_values``.
    """
    n_rows, n_values = rows.agg(F.count("*"), F.sum("n_values")).first()
    depth = min(((n_values or 0) // values_per_region).bit_length(), MAX_DEPTH)
    unsplit_tree = RegionTree(n_projections, seed, np.zeros(0, np.int64), np.zeros(0))
    if depth == 0:
        return unsplit_tree
    n_sampled = max(SAMPLE_PER_REGION << depth, _MIN_SAMPLE)
    uniform_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
    sampled_df = unsplit_tree.locate(
        rows.where(uniform_hash * n_rows <= n_sampled)
    ).select("vec_id", "place")
    sample = sampled_df.orderBy(uniform_hash, "place").limit(n_sampled).toArrow()

    nodes = [as_matrix(sample["place"], n_projections + 1)[:, :-1]]
    axes = np.zeros(2**depth - 1, np.int64)
    thresholds = np.zeros(2**depth - 1)
    for level in range(depth):
        children = []
        for node, points in enumerate(nodes, start=2**level - 1):
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                thresholds[node] = np.median(points[:, axes[node]])
            right_mask = points[:, axes[node]] > thresholds[node]
            children += [points[~right_mask], points[right_mask]]
        nodes = children
    return RegionTree(n_projections, seed, axes, thresholds)
