"""K-means with deterministic initialization, reproducible regardless of partitioning."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildclime.operators.numbering import number_rows

Centers = list[list[float]]

# Squared distances below this are treated as rounding error between identical points.
_SAME_POINT_EPSILON = 1e-20


def k_means(
    rows: DataFrame, features: Sequence[str], key: str, k: int, tolerance: float = 0.01
) -> DataFrame:
    """Add a 0-based ``cluster_id`` and the ``distance`` to that cluster's centroid.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    Lloyd's algorithm is initialized with equal-sized groups along the first feature, so the result
    is at least as compact as that grouping. It converges once the fraction of rows that would be
    reassigned is at most ``tolerance``. Each iteration is one aggregation that returns ``k`` rows.
    """
    ranked = number_rows(rows, [features[0], key], "_rank", start=0)
    points = ranked.rows
    assignment = F.floor(F.col("_rank") * k / max(ranked.count, 1))
    means = list(
        _summarize_clusters(points, features, assignment, assignment)[0].values()
    )
    while means:
        centers = _reseed_empty_clusters(points, features, means, k)
        nearest = _nearest_center(features, centers)
        new_means, num_reassigned = _summarize_clusters(
            points, features, nearest, assignment
        )
        if (
            centers == means
            and num_reassigned <= tolerance * ranked.count
            and len(new_means) == len(means)
        ):
            break
        assignment = _nearest_center(features, [centers[idx] for idx in new_means])
        means = list(new_means.values())
    cluster_id = F.col("cluster_id")
    distance = (
        F.sqrt(F.get(_squared_distances(features, means), cluster_id))
        if means
        else F.lit(0.0)
    )
    clustered = points.withColumn("cluster_id", assignment.cast("int")).drop("_rank")
    return clustered.withColumn("distance", distance)


def _squared_distances(features: Sequence[str], centers: Centers) -> Column:
    terms = (f"pow(`{name}` - center[{i}], 2)" for i, name in enumerate(features))
    centers_sql = f"from_json('{json.dumps(centers)}', 'array<array<double>>')"
    return F.expr(f"transform({centers_sql}, center -> {' + '.join(terms)})")


def _nearest_center(features: Sequence[str], centers: Centers) -> Column:
    distances = _squared_distances(features, centers)
    return F.array_position(distances, F.array_min(distances)) - 1


def _summarize_clusters(
    points: DataFrame,
    features: Sequence[str],
    assignment: Column,
    prev_assignment: Column,
) -> tuple[dict[int, list[float]], int]:
    """Return the mean of each non-empty cluster and the total number of reassigned rows."""
    assigned = points.select(
        *features, assignment.alias("_now"), prev_assignment.alias("_before")
    )
    summary = assigned.groupBy("_now").agg(
        F.array(*map(F.avg, features)), F.count_if(F.col("_now") != F.col("_before"))
    )
    clusters = sorted(summary.collect())
    return {idx: mean for idx, mean, _ in clusters}, sum(
        reassigned for *_, reassigned in clusters
    )


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centers: Centers, k: int
) -> Centers:
    """Reseed empty clusters with the points farthest from their nearest center.

    Stops early if every point coincides with a center.
    """
    while len(centers) < k:
        sq_distance = F.array_min(_squared_distances(features, centers))
        max_sq_distance, *farthest = points.agg(
            F.max(F.struct(sq_distance, *features))
        ).first()[0]
        if max_sq_distance < _SAME_POINT_EPSILON:
            break
        centers = [*centers, farthest]
    return centers
