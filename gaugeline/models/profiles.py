"""Cluster sensors into peer groups with similar daily profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import FLOAT_TOLERANCE, is_finite, integer_divide
from gaugeline.operators.series import SERIES_KEY
from gaugeline.plans.materialize import materialize, materialize_with_metrics
from gaugeline.session import get_max_group_rows

# Number of equal-length time blocks in a daily profile. Each block contributes one mean.
BLOCKS_PER_DAY = 6
_MIN_PARTITIONS = 4


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Build each series' ``profile``: its block means, standardised to remove level and scale.

    Series with a missing block or a constant profile are dropped.
    """
    block = integer_divide(F.hour("event_timestamp"), 24 // BLOCKS_PER_DAY).alias(
        "block"
    )
    block_means = [
        F.max(F.when(F.col("block") == index, F.col("mean")))
        for index in range(BLOCKS_PER_DAY)
    ]
    standardised = F.transform(
        "means", lambda mean: (mean - F.col("centre")) / F.col("spread")
    )
    return (
        readings.filter(is_finite("metric_value"))
        .groupBy(*SERIES_KEY, block)
        .agg(F.avg("metric_value").alias("mean"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.array(*block_means).alias("means"),
            F.count("*").alias("blocks"),
            F.avg("mean").alias("centre"),
            F.stddev_pop("mean").alias("spread"),
        )
        .filter(
            (F.col("blocks") == BLOCKS_PER_DAY) & (F.col("spread") > FLOAT_TOLERANCE)
        )
        .select(*SERIES_KEY, standardised.alias("profile"))
    )


def profile_clusters(
    readings: DataFrame, clusters: int = 4, attempts: int = 3
) -> DataFrame:
    """Return each series' k-means ``cluster_id`` and its ``distance`` from the cluster centroid.

    A large distance indicates a sensor that fits no peer group. The model with the lowest training
    cost across ``attempts`` seeded runs is used.
    """
    profiles, metrics = materialize_with_metrics(
        build_daily_profiles(readings), series=F.count("*")
    )
    if not metrics["series"]:
        return profiles.select(
            *SERIES_KEY, F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )

    # K-means initialisation samples per partition, so make partitioning and row order deterministic.
    required_partitions = math.ceil(
        metrics["series"] * BLOCKS_PER_DAY / get_max_group_rows(readings.sparkSession)
    )
    num_partitions = max(required_partitions, _MIN_PARTITIONS)
    training_data = profiles.repartition(
        num_partitions, *SERIES_KEY
    ).sortWithinPartitions(*SERIES_KEY)
    training_data = materialize(
        training_data.withColumn("features", array_to_vector("profile"))
    )
    # The default solver fails if there are fewer distinct profiles than clusters.
    estimator = KMeans(
        k=clusters, maxIter=200, tol=1e-3, solver="row", predictionCol="cluster_id"
    )
    models = [estimator.setSeed(seed).fit(training_data) for seed in range(attempts)]
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / metrics["series"], 6),
    )

    predictions = best_model.transform(training_data)
    profile = F.col("profile")
    centroid = F.col("mean_profile")
    centroids = predictions.groupBy("cluster_id").agg(
        F.array(*(F.avg(profile[index]) for index in range(BLOCKS_PER_DAY))).alias(
            "mean_profile"
        )
    )
    distance = F.sqrt(
        sum((profile[index] - centroid[index]) ** 2 for index in range(BLOCKS_PER_DAY))
    )
    # Safe to broadcast: there are at most ``clusters`` centroids.
    return predictions.join(F.broadcast(centroids), "cluster_id").select(
        *SERIES_KEY, "cluster_id", distance.alias("distance")
    )
