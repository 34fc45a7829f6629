"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starmill.analytics.saved import PersistenceMixin

# Log-transform the features so that a few very large accounts don't dominate the clustering.
FEATURES = {
    "z_recency": "ln(1 + recency_days)",
    "z_frequency": "ln(1 + frequency)",
    "z_monetary": "ln(1 + greatest(double(monetary), 0))",
}

Point = list[float]


def _squared_distance(point: Point) -> str:
    return " + ".join(f"pow({name} - {x!r}D, 2)" for name, x in zip(FEATURES, point))


def _squared_distances(points: list[Point]) -> Column:
    return F.expr(f"array({', '.join(map(_squared_distance, points))})").cast(
        "array<double>"
    )


@dataclass(frozen=True)
class SegmentationModel(PersistenceMixin):
    """Fitted scaling parameters and cluster centres for assigning customers to segments.

    Attributes:
        offsets: The mean of each feature.
        scales: The reciprocal of each feature's standard deviation; 0 for a constant feature.
        centres: The cluster centres. Each customer is assigned to the nearest one.
        means: The mean of each segment's members, from which ``distance`` is measured. It is
            within the training tolerance of the centre.
    """

    offsets: Point
    scales: Point
    centres: list[Point]
    means: list[Point]

    def standardize(self, rfm_df: DataFrame) -> DataFrame:
        """Return ``customer_id`` and standardised features from ``compute_rfm_measures`` output."""
        features = zip(FEATURES.items(), self.offsets, self.scales)
        scaled_exprs = [
            f"({expr} - {mean!r}D) * {scale!r}D as {name}"
            for (name, expr), mean, scale in features
        ]
        return rfm_df.selectExpr("customer_id", *scaled_exprs)

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Return the ``standardize`` output with each customer's ``segment`` and ``distance``."""
        sq_distances = _squared_distances(self.centres)
        segment = (F.array_position(sq_distances, F.array_min(sq_distances)) - 1).cast(
            "int"
        )
        return (
            self.standardize(rfm_df)
            .withColumn("segment", segment)
            .withColumn(
                "distance", F.sqrt(F.get(_squared_distances(self.means), "segment"))
            )
        )


def fit_segmentation_model(
    rfm_df: DataFrame, k: int, seed: int = 1
) -> SegmentationModel:
    """Fit ``k`` non-empty segments, capped at the number of distinct feature vectors."""
    scaler_exprs = [
        f"array(avg({expr}), if(min({expr}) < max({expr}), 1 / stddev_pop({expr}), 0))"
        for expr in FEATURES.values()
    ]
    offsets, scales = zip(*rfm_df.selectExpr(*scaler_exprs).first())
    model = SegmentationModel(
        [offset or 0.0 for offset in offsets], list(scales), [], []
    )
    if offsets[0] is None:
        return model
    train_df = model.standardize(rfm_df).withColumn(
        "features", array_to_vector(F.array(*FEATURES))
    )
    kmeans_model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01).fit(train_df)
    centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
    while True:
        segments = _summarize_segments(
            replace(model, centres=centres, means=centres).assign(rfm_df)
        )
        centres = [centres[segment.segment] for segment in segments]
        splittable = [segment for segment in segments if segment.first != segment.last]
        if len(segments) >= k or not splittable:
            return replace(
                model, centres=centres, means=[segment.mean for segment in segments]
            )
        # K-means can leave a cluster empty, mostly on tiny inputs. Replace it by splitting the
        # cluster with the largest sum of squared distances.
        to_split = max(splittable, key=lambda segment: segment.spread)
        centres[segments.index(to_split)] = to_split.first
        centres.append(to_split.last)


def _summarize_segments(assignments_df: DataFrame) -> list[Row]:
    point = F.array(*FEATURES)
    summary_df = assignments_df.groupBy("segment").agg(
        F.array(*[F.avg(name) for name in FEATURES]).alias("mean"),
        F.sum(F.col("distance") ** 2).alias("spread"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )
    return sorted(summary_df.collect())
