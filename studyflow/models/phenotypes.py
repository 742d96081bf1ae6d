"""K-means clustering of subjects by their median blood values."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyflow.functions.expressions import ceil_div
from studyflow.models.scaling import round_fitted_value, standardize
from studyflow.operators.ordered import order_statistics
from studyflow.plans.clinical import BLOOD_VALUES
from studyflow.reports.visits import distinct_readings
from studyflow.session import run_in_parallel, materialize

# K-means can converge to a poor local optimum, so keep the best of this many seeded runs.
_KMEANS_RUNS = 3

# The partition count depends only on the row count, so session settings cannot change the result.
_MIN_PARTITIONS = 4
_POINTS_PER_PARTITION = 500_000


def build_blood_profiles(visits: DataFrame) -> DataFrame:
    """Return exact medians of the distinct readings for each subject that has all blood values."""
    median_ranks = {
        "lower": lambda n: ceil_div(n, 2),
        "upper": lambda n: ceil_div(n + 1, 2),
    }
    readings = distinct_readings(visits, ["ehb_id"], BLOOD_VALUES)
    medians = order_statistics(readings, ["ehb_id", "measure"], "reading", median_ranks)
    by_measure = medians.groupBy("ehb_id").pivot("measure", [*BLOOD_VALUES])
    return by_measure.agg(F.max(F.col("lower") / 2 + F.col("upper") / 2)).dropna()


def cluster_phenotypes(visits: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign a ``cluster`` to each row of :func:`build_blood_profiles` using k-means on z-scores.

    Clusters are numbered in centroid order, lowest prealbumin first.
    """
    profiles = materialize(build_blood_profiles(visits))
    z_scores = standardize(profiles, [F.col(name) for name in BLOOD_VALUES])
    centroids = _fit_centroids(
        profiles.select("ehb_id", F.array(*z_scores).alias("point")), num_clusters
    )
    distances = F.array(
        *(
            sum((z - x) ** 2 for z, x in zip(z_scores, centroid))
            for centroid in centroids
        )
    )
    nearest = (
        F.array_position(distances, F.array_min(distances)) - 1
        if centroids
        else F.lit(0)
    )
    return profiles.withColumn("cluster", nearest.cast("int"))


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return sorted centroids, or the distinct points if there are at most ``num_clusters``."""
    distinct_points = points.select("point").distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return sorted(row.point for row in distinct_points)
    # Seeded initialization is only reproducible if the row order is deterministic.
    num_partitions = _MIN_PARTITIONS + points.count() // _POINTS_PER_PARTITION
    sorted_points = points.repartition(num_partitions, "ehb_id").sortWithinPartitions(
        "ehb_id"
    )
    features = sorted_points.select(
        array_to_vector(F.col("point")).alias("features")
    ).persist()
    fit_jobs = {
        f"seed {seed}": partial(
            KMeans(k=num_clusters, seed=seed, initSteps=num_clusters).fit, features
        )
        for seed in range(_KMEANS_RUNS)
    }
    try:
        models = run_in_parallel(points.sparkSession, fit_jobs).values()
    finally:
        features.unpersist()
    best_model = min(
        models, key=lambda model: round_fitted_value(model.summary.trainingCost)
    )
    return sorted(
        [round_fitted_value(x) for x in centroid]
        for centroid in best_model.clusterCenters()
    )
