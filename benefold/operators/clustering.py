"""K-means for large, low-dimensional datasets.

K-means is sensitive to initialization, and restarts on the full dataset are expensive. Restarts
therefore run on a fixed-size grid summary, and only the best result is refined with Lloyd's
algorithm over all points, at the cost of one partial aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    var_pop,
    width_bucket,
)

# The summary has at most GRID_STEPS ** dimensions cells, regardless of the number of points.
GRID_STEPS = 20
MAX_DIMENSIONS = 4
RESTARTS = 24
MAX_ITERATIONS = 100
# Refinement has converged once at most this fraction of the points would be reassigned.
CONVERGENCE_FRACTION = 0.005

Centres = Sequence[Sequence[float]]


def _grid_summary(points: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Return the point count and mean for each non-empty grid cell in the bounding box."""
    bounds = points.agg(
        array(*map(F.min, features)), array(*map(F.max, features))
    ).first()
    buckets = [
        width_bucket(name, lit(low), lit(high), GRID_STEPS - 1)
        for name, low, high in zip(features, *bounds)
    ]
    cells = points.groupBy(buckets).agg(
        array(count("*"), *map(avg, features)).alias("cell")
    )
    return np.array(sorted(row.cell for row in cells.select("cell").collect())).round(
        12
    )


def _run_kmeans_once(
    cells: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Run weighted k-means++ and Lloyd's algorithm on the summary; return the cost and centres."""
    weights, means = cells[:, 0], cells[:, 1:]

    def squared_distances(centres: list) -> np.ndarray:
        return ((means[:, None, :] - np.array(centres)) ** 2).sum(axis=2)

    centres, init_weights = [], weights
    while len(centres) < k and init_weights.any():
        centres.append(
            means[rng.choice(len(means), p=init_weights / init_weights.sum())].tolist()
        )
        init_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        nearest = squared_distances(centres).argmin(axis=1)
        members = (nearest == np.unique(nearest)[:, None]) * weights
        previous, centres = (
            centres,
            (members @ means / members.sum(axis=1)[:, None]).tolist(),
        )
        if centres == previous:
            break
    return weights @ squared_distances(centres).min(axis=1), centres


def _squared_distances(features: Sequence[str], centres: Centres) -> Column:
    def squared_distance_to(centre: Sequence[float]) -> Column:
        return sum(
            (F.pow(col(name) - x, 2) for name, x in zip(features, centre)), lit(0.0)
        )

    return array(*map(squared_distance_to, centres))


def _nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    distances = _squared_distances(features, centres)
    return array_position(distances, array_min(distances)) - 1


def _summarize_clusters(
    points: DataFrame,
    features: Sequence[str],
    cluster: Column,
    previous_cluster: Column | None,
) -> list[Row]:
    """Return one row per non-empty cluster, sorted by cluster; `moved` counts reassigned points."""
    point = array(*features)
    is_reassigned = (
        lit(True) if previous_cluster is None else cluster != previous_cluster
    )
    clusters = points.groupBy(cluster.alias("cluster")).agg(
        count("*").alias("size"),
        count_if(is_reassigned).alias("moved"),
        array(*map(avg, features)).alias("mean"),
        (sum(map(var_pop, features)) * count("*")).alias("cost"),
        array_distinct(array(F.min(point), F.max(point))).alias("extremes"),
    )
    return sorted(clusters.collect())


def _update_centres(clusters: Sequence[Row], k: int) -> Centres:
    """Return the cluster means as the new centres.

    With fewer than `k` clusters, the highest-cost splittable one is replaced by its two extremes.
    """
    splittable = [cluster for cluster in clusters if len(cluster.extremes) == 2]
    if len(clusters) == k or not splittable:
        return [cluster.mean for cluster in clusters]
    to_split = max(splittable, key=lambda cluster: cluster.cost)
    return [
        cluster.mean for cluster in clusters if cluster is not to_split
    ] + to_split.extremes


def k_means(
    points: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add each point's zero-based `cluster` and its `distance` from that cluster's mean.

    Produces `k` non-empty clusters, or one per distinct point if there are fewer than `k`. `points`
    is scanned several times and should be materialized.
    """
    if len(features) > MAX_DIMENSIONS:
        raise ValueError(f"the grid summary allows at most {MAX_DIMENSIONS} features")
    cells = _grid_summary(points, features)
    if not len(cells):
        return points.withColumns(
            {"cluster": lit(0).cast("bigint"), "distance": lit(0.0)}
        )
    rng = np.random.default_rng(seed)
    centres = sorted(min(_run_kmeans_once(cells, k, rng) for _ in range(RESTARTS))[1])

    # The cluster assignment for which `centres` are the exact means, if any.
    assignment = None
    for _ in range(MAX_ITERATIONS):
        nearest = _nearest_centre(features, centres)
        clusters = _summarize_clusters(points, features, nearest, assignment)
        if sum(c.moved for c in clusters) <= CONVERGENCE_FRACTION * sum(
            c.size for c in clusters
        ):
            distance = sqrt(_squared_distances(features, centres)[col("cluster")])
            return points.withColumn("cluster", assignment).withColumn(
                "distance", distance
            )
        n_previous_centres = len(centres)
        centres = _update_centres(clusters, k)
        assignment = (
            nearest if n_previous_centres == len(clusters) == len(centres) else None
        )
    raise RuntimeError(f"k-means did not settle within {MAX_ITERATIONS} iterations")
