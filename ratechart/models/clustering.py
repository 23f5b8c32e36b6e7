"""k-means clustering that is robust to initialisation.

Restarting k-means on the full dataset is expensive, and a few restarts often still end in a poor
local optimum. The rows are therefore first reduced to a fixed number of microclusters. Many
restarts run on the weighted microcluster means, and only the best is refined on the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.functions import ColumnOrName
from ratechart.models.logistic import NotConverged
from ratechart.sources.tables import empty_table, materialize

_NUM_MICROCLUSTERS = 100
_NUM_RESTARTS = 100
_ITERATIONS_PER_RESTART = 20
_PROFILES_PER_TASK = 250_000

# Refinement stops when at most this fraction of rows would be reassigned, or when the centres move
# only by rounding error, which can make identical profiles oscillate between clusters indefinitely.
_CONVERGENCE_FRACTION = 0.005
_ROUNDING_TOLERANCE = 1e-12
_MAX_REFINEMENTS = 100


def assign_clusters(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add cluster_id to a DataFrame with current_code and profile (array<double>) columns."""
    profiles = materialize(profiles)
    num_rows, num_dims = profiles.agg(F.count("*"), F.max(F.size("profile"))).first()
    if not num_rows:
        return empty_table(
            profiles.sparkSession, profiles.withColumn("cluster_id", F.lit(0)).schema
        )

    microclusters = cluster_means(
        _assign_microclusters(profiles, num_rows, num_clusters), num_dims
    ).collect()
    _, sizes, means = map(np.array, zip(*sorted(microclusters)))
    centres = _fit_initial_centres(means, sizes, num_clusters)
    prev_assignment = F.lit(-1)
    for _ in range(_MAX_REFINEMENTS):
        assignment = _nearest_centre(centres)
        num_reassigned = F.count_if(F.col("cluster_id") != prev_assignment).alias(
            "moved"
        )
        stats = cluster_means(
            profiles.withColumn("cluster_id", assignment), num_dims, num_reassigned
        ).collect()
        if sum(cluster.moved for cluster in stats) <= _CONVERGENCE_FRACTION * num_rows:
            return profiles.withColumn("cluster_id", prev_assignment)
        prev_assignment = assignment
        prev_centres = centres.copy()
        for cluster in stats:
            centres[cluster.cluster_id] = cluster.mean_profile
        if np.abs(centres - prev_centres).max() < _ROUNDING_TOLERANCE:
            return profiles.withColumn("cluster_id", assignment)
    raise NotConverged(f"the clusters have not settled in {_MAX_REFINEMENTS} passes")


def cluster_means(
    assignments: DataFrame, num_dims: int, *extra_aggs: Column
) -> DataFrame:
    """Compute each cluster's size and mean_profile, plus any extra aggregates."""
    mean = F.array(*(F.avg(F.col("profile")[dim]) for dim in range(num_dims)))
    return assignments.groupBy("cluster_id").agg(
        F.count("*").alias("size"), mean.alias("mean_profile"), *extra_aggs
    )


def with_cluster_distance(assignments: DataFrame, means: DataFrame) -> DataFrame:
    """Return each unit's cluster and distance to its mean. `means` has one row per cluster."""
    return assignments.join(F.broadcast(means), "cluster_id").select(
        "current_code",
        "cluster_id",
        F.sqrt(_squared_distance("mean_profile")).alias("distance"),
    )


def _squared_distance(centre: ColumnOrName) -> Column:
    diffs = F.zip_with("profile", centre, lambda x, y: x - y)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def _nearest_centre(centres: np.ndarray) -> Column:
    distances = F.transform(F.lit(centres.tolist()), _squared_distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _assign_microclusters(
    profiles: DataFrame, num_rows: int, num_clusters: int
) -> DataFrame:
    # Seeded sampling picks rows by position, so partition and sort by content for reproducibility.
    num_partitions = 1 + num_rows // _PROFILES_PER_TASK
    partitioned = profiles.repartition(
        num_partitions, "current_code"
    ).sortWithinPartitions("profile")
    vectors = materialize(
        partitioned.withColumn("features", array_to_vector("profile"))
    )
    # An extreme outlier can consume a whole initialisation step, so use one step per cluster. The
    # block solver fails when there are fewer distinct rows than microclusters.
    num_microclusters = max(_NUM_MICROCLUSTERS, num_clusters)
    kmeans = KMeans(
        k=num_microclusters, initSteps=num_clusters, maxIter=2, seed=0, solver="row"
    )
    return kmeans.setPredictionCol("cluster_id").fit(vectors).transform(vectors)


def _fit_initial_centres(
    means: np.ndarray, sizes: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-cost centres across restarts of weighted k-means++ on the microclusters."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((means[:, None] - centres) ** 2).sum(axis=2)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return sizes * squared_distances(centres).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(means, 1, p=sizes / sizes.sum())
        while len(centres) < num_clusters and (costs := compute_costs(centres)).any():
            centres = np.vstack([centres, rng.choice(means, p=costs / costs.sum())])
        for _ in range(_ITERATIONS_PER_RESTART):
            weights = (
                np.eye(len(centres))[squared_distances(centres).argmin(axis=1)].T
                * sizes
            )
            totals = weights.sum(axis=1, keepdims=True)
            np.divide(weights @ means, totals, out=centres, where=totals > 0)
        return centres

    # Compare costs in single precision so that rounding error cannot break ties.
    candidates = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    return min(candidates, key=lambda centres: np.float32(compute_costs(centres).sum()))
