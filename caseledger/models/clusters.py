"""K-means clustering of locations with deterministic initialization.

The initial clusters are equal-sized groups ordered by median age. Unlike random initialization,
this is independent of partitioning, and the result is at least as compact as that baseline.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
)

from caseledger.models.linear import distance
from caseledger.models.profiles import FEATURES
from caseledger.operators.skew import bucket_index
from caseledger.workspace import materialize

Point = list[float]

_MAX_ITERATIONS = 500


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, tolerance: float = 0.02
) -> DataFrame:
    """Return each location's ``cluster`` and its ``distance`` to that cluster's centroid.

    Iteration stops once no centroid moves further than ``tolerance``, so no other centroid is
    closer to a location by more than twice that. There are fewer than ``num_clusters`` clusters
    only if there are too few distinct profiles.
    """
    sorted_df = profiles.orderBy(FEATURES[0], "location")
    profiles = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id()), "ordered"
    )
    row_count, distinct_count = profiles.agg(
        count("*"), count_distinct(*(F.round(name, 9) for name in FEATURES))
    ).first()
    if row_count == 0:
        return profiles.select(
            "location", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )

    initial_columns = {
        "cluster": _initial_cluster(profiles, row_count, num_clusters),
        "distance": lit(0.0),
    }
    centroids, _ = _compute_centroids(profiles.withColumns(initial_columns))
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(profiles, centroids)
        new_centroids, farthest_point = _compute_centroids(assignments)
        if len(new_centroids) < min(num_clusters, distinct_count):
            centroids = [*new_centroids, farthest_point]
        elif (
            len(new_centroids) < len(centroids)
            or max(map(math.dist, centroids, new_centroids)) > tolerance
        ):
            centroids = new_centroids
        else:
            centroid_distance = _distance_to(get(lit(new_centroids), "cluster"))
            return assignments.select(
                "location", "cluster", centroid_distance.alias("distance")
            )
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} iterations")


def _initial_cluster(profiles: DataFrame, row_count: int, num_clusters: int) -> Column:
    """Bucket profiles by ``place`` into near-equal groups, larger groups first."""
    base_size, remainder = divmod(row_count, num_clusters)
    last_ranks = [
        base_size * group + min(group, remainder) for group in range(1, num_clusters)
    ]
    boundaries = profiles.approxQuantile(
        "place", [(rank - 0.5) / row_count for rank in last_ranks], 1e-5
    )
    return bucket_index(col("place"), [int(boundary) for boundary in boundaries])


def _distance_to(centroid: Column) -> Column:
    return distance(
        map(col, FEATURES), (centroid[axis] for axis in range(len(FEATURES)))
    )


def _assign_clusters(profiles: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the ``cluster`` of each profile's nearest centroid and the ``distance`` to it."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return struct(_distance_to(centroid).alias("distance"), index.alias("cluster"))

    nearest = array_min(transform(lit(centroids), build_candidate))
    return profiles.select("*", inline(array(nearest)))


def _compute_centroids(assignments: DataFrame) -> tuple[list[Point], Point]:
    """Return the centroids of non-empty clusters and the point with the largest ``distance``."""
    # Round so that floating-point summation order does not affect the result.
    centroid = array(*(F.round(avg(name), 12) for name in FEATURES))
    farthest = F.max(struct("distance", array(*FEATURES).alias("point")))
    _, centroids, outliers = zip(
        *sorted(assignments.groupBy("cluster").agg(centroid, farthest).collect())
    )
    return list(centroids), max(outliers)["point"]
