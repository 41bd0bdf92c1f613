"""K-means initialized from an existing cluster assignment.

MLlib's ``KMeans`` starts from random centroids, so its clusters and their IDs depend on the seed and the
row order. Initializing from a business rule keeps the IDs meaningful from month to month, and never
increases the within-cluster variance of the rule's assignment.
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    get,
    lit,
    sqrt,
    struct,
    when,
)

from viewmart.functions.values import array_literal

log = logging.getLogger(__name__)

Centroids = dict[int, list[float]]

# Squared distances below this are treated as floating-point error in the mean, not as distinct points.
_SQUARED_DISTANCE_EPSILON = 1e-18


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.01,
    max_steps: int = 100,
) -> DataFrame:
    """Run k-means and add ``cluster_id`` (0 to ``k - 1``) and the ``distance`` to that cluster's centroid.

    Starting from ``initial_assignment``, each iteration is one aggregation over ``points``, which should be
    materialized. It converges when at most a ``tolerance`` fraction of rows is closer to another centroid.
    """
    assignment = initial_assignment
    centroids, _ = _compute_centroids(points, features, assignment, before=assignment)
    if not centroids:
        return points.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})
    for step in range(max_steps):
        seeds = _reseed_empty_cluster(points, features, centroids, k)
        new_assignment = _nearest_centroid(features, seeds)
        new_centroids, reassigned_fraction = _compute_centroids(
            points, features, new_assignment, before=assignment
        )
        if (
            step > 0
            and reassigned_fraction <= tolerance
            and len(seeds) == len(centroids)
        ):
            break
        assignment = new_assignment
        centroids = new_centroids
    else:
        log.warning("Clusters were still moving after %d steps", max_steps)

    sq_distances = _squared_distances(features, centroids)
    assigned_sq_distance = coalesce(
        *[
            when(col("cluster_id") == cluster_id, sq_distance)
            for cluster_id, sq_distance in sq_distances.items()
        ]
    )
    return points.withColumn("cluster_id", assignment).withColumn(
        "distance", sqrt(assigned_sq_distance)
    )


def _compute_centroids(
    points: DataFrame, features: Sequence[str], assignment: Column, before: Column
) -> tuple[Centroids, float]:
    """Return the centroids and the fraction of rows whose ``assignment`` differs from ``before``."""
    assigned = points.select(
        *features, assignment.alias("number"), before.alias("before")
    )
    summary = assigned.groupBy("number").agg(
        array(*map(avg, features)).alias("mean"),
        count_if(col("number") != col("before")).alias("moved"),
        count("*").alias("size"),
    )
    cluster_stats = sorted(summary.collect())
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.size for row in cluster_stats)
    )
    return {row.number: row.mean for row in cluster_stats}, reassigned_fraction


def _reseed_empty_cluster(
    points: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed one empty cluster with the point farthest from its nearest centroid."""
    empty_ids = [cluster_id for cluster_id in range(k) if cluster_id not in centroids]
    if not empty_ids:
        return centroids
    min_sq_distance = array_min(
        array(*_squared_distances(features, centroids).values())
    )
    [(farthest,)] = points.agg(
        F.max(struct(min_sq_distance.alias("gap"), array(*features).alias("point")))
    ).collect()
    return (
        centroids | {empty_ids[0]: farthest.point}
        if farthest.gap > _SQUARED_DISTANCE_EPSILON
        else centroids
    )


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    sq_distances = array(*_squared_distances(features, centroids).values())
    position = array_position(sq_distances, array_min(sq_distances)).cast("int")
    return element_at(array_literal(list(centroids), "int"), position)


def _squared_distances(
    features: Sequence[str], centroids: Centroids
) -> dict[int, Column]:
    def squared_distance_to(centroid: list[float]) -> Column:
        # Unlike scalars, array literals are not inlined by codegen, so all iterations reuse the generated code.
        coordinates = array_literal(centroid, "double")
        return reduce(
            add,
            [
                F.pow(col(name) - get(coordinates, axis), 2)
                for axis, name in enumerate(features)
            ],
        )

    return {
        cluster_id: squared_distance_to(centroid)
        for cluster_id, centroid in centroids.items()
    }
