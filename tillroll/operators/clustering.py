"""K-means clustering of profiles, iterated until the assignments converge within a given tolerance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.constants import typed_literal
from tillroll.session import run_in_parallel
from tillroll.sources.tables import store

Centers = list[list[float]]


def cluster_profiles(
    profiles: DataFrame, num_clusters: int, tolerance: float, starts: int, seed: int
) -> DataFrame:
    """Replace the ``profile`` array with ``cluster_no`` and the ``squared_distance`` to that cluster's mean.

    The best of ``starts`` k-means runs is refined until no row is closer to another cluster's mean by
    more than ``tolerance``. A stopping criterion based only on center movement does not guarantee this.
    """
    profiles = store(profiles, "profiles")
    if profiles.isEmpty():
        return profiles.drop("profile").withColumns(
            {"cluster_no": F.lit(0), "squared_distance": F.lit(0.0)}
        )
    centers = _fit_best_centers(
        profiles, num_clusters, tolerance, range(seed, seed + starts)
    )
    nearest = (F.array_position("distances", F.array_min("distances")) - 1).cast("int")
    while True:
        assigned = profiles.withColumn(
            "distances", _squared_distances_to(centers)
        ).withColumn("cluster_no", nearest)
        centers = _recompute_centers(assigned, centers)
        scored = assigned.withColumn("distances", _squared_distances_to(centers))
        scored = scored.withColumn("squared_distance", F.get("distances", "cluster_no"))
        if scored.filter(
            F.col("squared_distance") - F.array_min("distances") > tolerance
        ).isEmpty():
            return scored.drop("profile", "distances")


def _fit_best_centers(
    profiles: DataFrame, num_clusters: int, tolerance: float, seeds: Sequence[int]
) -> Centers:
    features = profiles.select(array_to_vector("profile").alias("features"))
    estimators = [
        KMeans(k=num_clusters, seed=seed, tol=tolerance, maxIter=50) for seed in seeds
    ]
    models = run_in_parallel(
        profiles.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best_model.clusterCenters()]


def _squared_distances_to(centers: Centers) -> Column:
    """Return the squared Euclidean distance from a row's profile to each center."""

    def squared_distance(center: Column) -> Column:
        diffs = F.zip_with("profile", center, lambda x, y: x - y)
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return F.transform(typed_literal(centers, "array<array<double>>"), squared_distance)


def _recompute_centers(assigned: DataFrame, centers: Centers) -> Centers:
    """Return each cluster's mean profile. Empty clusters keep their previous center."""
    mean_profile = F.array(
        *(F.avg(F.get("profile", dim)) for dim in range(len(centers[0])))
    )
    means_by_cluster = dict(assigned.groupBy("cluster_no").agg(mean_profile).collect())
    return [
        means_by_cluster.get(cluster_no, center)
        for cluster_no, center in enumerate(centers)
    ]
