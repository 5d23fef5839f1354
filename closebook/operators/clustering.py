"""Deterministic k-means whose result is independent of input order and partitioning.

Initial centres are fixed instead of sampled, and coordinates are summed as decimals so that addition is exact. Each
iteration is one aggregation, and only the centres are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = tuple[float, ...]

_EXACT_DECIMAL_TYPE = "decimal(28,18)"


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    num_clusters: int,
    tolerance: float = 0.002,
    max_iterations: int = 300,
) -> list[Centre]:
    """Fit k-means to standardised `points` and return the centres of non-empty clusters, ordered by cluster mean.

    Converges when the fraction of points that would change cluster is at most `tolerance`. Returns fewer than
    `num_clusters` centres only if there are fewer distinct points. `points` should be cheap to scan repeatedly.
    """
    spacing = 2 / max(num_clusters - 1, 1)
    centres = [(index * spacing - 1,) * len(features) for index in range(num_clusters)]
    # The previous iteration's centres, set only if `centres` holds their cluster means in the same order.
    previous_centres = None
    for _ in range(max_iterations):
        means, reassigned_fraction = _update_centres(
            points, features, centres, previous_centres or centres
        )
        if not means:
            return []
        if previous_centres and reassigned_fraction <= tolerance:
            return previous_centres
        seeds = (
            _find_farthest_point(points, features, means)
            if len(means) < num_clusters
            else []
        )
        next_centres = sorted(means + seeds)
        previous_centres = (
            centres if next_centres == means and len(means) == len(centres) else None
        )
        centres = next_centres
    raise RuntimeError(f"The clusters did not settle in {max_iterations} passes")


def nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    """Return the index of the centre nearest to each row, breaking ties by lowest index."""
    distances = _squared_distances(features, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    def squared_distance(centre: Centre) -> Column:
        deltas = [
            F.col(name) - coordinate for name, coordinate in zip(features, centre)
        ]
        return sum(delta * delta for delta in deltas)

    return F.array(*map(squared_distance, centres))


def _update_centres(
    points: DataFrame,
    features: Sequence[str],
    centres: Sequence[Centre],
    previous_centres: Sequence[Centre],
) -> tuple[list[Centre], float]:
    """Return the means of non-empty clusters and the fraction of points reassigned since `previous_centres`."""

    def clamped_mean(name: str) -> Column:
        # Clamp to the points' range so that the mean of identical points is exactly that point.
        rounded_mean = F.sum(F.col(name).cast(_EXACT_DECIMAL_TYPE)).cast(
            "double"
        ) / F.count("*")
        return F.least(F.greatest(rounded_mean, F.min(name)), F.max(name))

    assigned = points.withColumn("cluster", nearest_centre(features, centres))
    is_reassigned = F.col("cluster") != nearest_centre(features, previous_centres)
    cluster_stats = assigned.groupBy("cluster").agg(
        F.array(*map(clamped_mean, features)).alias("mean"),
        F.count("*").alias("size"),
        F.count_if(is_reassigned).alias("moved"),
    )
    clusters = sorted(cluster_stats.collect())
    num_points = sum(cluster.size for cluster in clusters)
    return [tuple(cluster.mean) for cluster in clusters], sum(
        cluster.moved / num_points for cluster in clusters
    )


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: Sequence[Centre]
) -> list[Centre]:
    """Return the point farthest from its nearest centre to seed an empty cluster, or [] if all distances are zero."""
    distance = F.array_min(_squared_distances(features, centres))
    max_distance, *point = points.agg(F.max(F.struct(distance, *features))).first()[0]
    return [tuple(point)] if max_distance > 0 else []
