"""Detect events whose metrics are jointly anomalous, even if each is individually normal."""

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.evaluation import with_pushdown_barrier
from gaugeline.operators.baselines import BASELINE_KEY, filter_scorable
from gaugeline.plans.materialize import materialize_lookup, materialize

_EVENT_KEY = ["device_id", "device_type", "event_timestamp"]
_METRIC_PAIR_KEY = ["device_type", "first", "second"]
# Events with any absolute z-score above this limit are scored but excluded from training.
_TRAINING_Z_SCORE_LIMIT = 4.0
# Regularisation added to each variance to keep the matrix invertible when metrics are collinear.
_RIDGE = 1e-3


def multivariate_anomalies(
    readings: DataFrame, significance: float = 0.001, min_events: int = 30
) -> DataFrame:
    """Return events that are outliers in the joint distribution of their device type's metrics.

    Every non-constant metric with at least ``min_events`` readings is included, regardless of its
    relative frequency. Each pairwise correlation is estimated from the events that have both
    metrics, if there are at least ``min_events``. Events with two or more metrics are scored by
    Mahalanobis ``distance`` over the metrics present and returned if it is above ``threshold``,
    which a normal event exceeds with probability ``significance``. ``main_metric`` contributes most
    to the distance. A small ``max_single_z`` means a univariate check would have missed the event.
    """
    events = materialize(_build_event_vectors(readings, min_events))
    models = _fit_models(events, _compute_pairwise_moments(events, min_events))
    return (
        _score_events(events.join(materialize_lookup(models), ["device_type", "names"]))
        .withColumn("metric_count", F.size("names"))
        .withColumn(
            "threshold", _distance_threshold(F.col("metric_count"), significance)
        )
        .where(F.col("distance") > F.col("threshold"))
        .select(
            *_EVENT_KEY,
            "metric_count",
            "distance",
            "threshold",
            "main_metric",
            "max_single_z"
        )
    )


def _build_event_vectors(readings: DataFrame, min_readings: int) -> DataFrame:
    """Build sorted metric ``names`` and standardised ``values`` for events with multiple metrics."""
    scaling_stats = (
        filter_scorable(readings)
        .groupBy(*BASELINE_KEY)
        .agg(
            F.avg("metric_value").alias("centre"),
            F.stddev_samp("metric_value").alias("scale"),
            (F.min("metric_value") < F.max("metric_value")).alias("varies"),
            F.count("*").alias("readings"),
        )
        .where(
            (F.col("readings") >= min_readings) & F.col("varies") & (F.col("scale") > 0)
        )
    )
    return (
        filter_scorable(readings)
        .join(materialize_lookup(scaling_stats), BASELINE_KEY)
        .groupBy(*_EVENT_KEY, "metric_name")
        .agg(
            F.avg((F.col("metric_value") - F.col("centre")) / F.col("scale")).alias(
                "value"
            )
        )
        .groupBy(*_EVENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("metric_name", "value"))).alias(
                "metrics"
            )
        )
        .where(F.size("metrics") >= 2)
        .select(*_EVENT_KEY, "metrics.metric_name", "metrics.value")
        .toDF(*_EVENT_KEY, "names", "values")
    )


def _explode_metric_pairs(df: DataFrame) -> DataFrame:
    """Explode ``names`` into all (``first``, ``second``) pairs, with indices ``i`` and ``j``."""
    df = df.select("*", F.posexplode("names").alias("i", "first"))
    return df.select("*", F.posexplode("names").alias("j", "second"))


def _compute_pairwise_moments(events: DataFrame, min_events: int) -> DataFrame:
    """Compute each pair's correlation and its first metric's mean and variance over inlier events."""
    x = F.col("values")[F.col("i")]
    y = F.col("values")[F.col("j")]
    correlation = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return (
        _explode_metric_pairs(
            events.where(
                F.forall("values", lambda z: F.abs(z) <= _TRAINING_Z_SCORE_LIMIT)
            )
        )
        .groupBy(*_METRIC_PAIR_KEY)
        .agg(
            F.count("*").alias("events"),
            F.avg(x).alias("mean"),
            F.var_samp(x).alias("variance"),
            correlation.alias("correlation"),
        )
        .where(F.col("events") >= max(min_events, 2))
    )


def _fit_models(events: DataFrame, moments: DataFrame) -> DataFrame:
    """Fit ``means``, ``deviations`` and a ``precision`` matrix per device type and metric set."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    @F.pandas_udf(
        "means array<double>, deviations array<double>, precision array<double>"
    )
    def fit(matrices: pd.Series) -> pd.DataFrame:
        models = []
        for cells in matrices:
            metric_count = round((len(cells) / 4) ** 0.5)
            counts, means, variances, correlations = np.moveaxis(
                cells.reshape(metric_count, -1, 4), 2, 0
            )
            # Take each metric's moments from its least frequent pair, which best matches these events.
            rarest_pair_idx = np.arange(metric_count), np.where(
                counts > 0, counts, np.inf
            ).argmin(axis=1)
            # Correlations estimated from different events can be slightly inconsistent, producing
            # negative eigenvalues. Use their magnitude so the inconsistency limits the precision.
            eigenvalues, eigenvectors = np.linalg.eigh(
                np.where(np.eye(metric_count), 1, correlations)
            )
            precision = eigenvectors / (np.abs(eigenvalues) + _RIDGE) @ eigenvectors.T
            stddevs = np.sqrt(variances[rarest_pair_idx] + _RIDGE**2)
            models.append((means[rarest_pair_idx], stddevs, precision.ravel()))
        return pd.DataFrame(models, columns=["means", "deviations", "precision"])

    default_moments = {"events": 0, "mean": 0.0, "variance": 1.0, "correlation": 0.0}
    cell = F.struct("i", "j", F.array(*default_moments).alias("moments"))
    return (
        _explode_metric_pairs(events.select("device_type", "names").distinct())
        .join(moments, _METRIC_PAIR_KEY, "left")
        .fillna(default_moments)
        .groupBy("device_type", "names")
        .agg(F.flatten(F.sort_array(F.collect_list(cell))["moments"]).alias("cells"))
        .select("device_type", "names", fit("cells").alias("model"))
        .select("device_type", "names", "model.*")
    )


def _score_events(events: DataFrame) -> DataFrame:
    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def distance_contribution(z_score: Column, i: Column) -> Column:
        precision_row = F.slice("precision", i * F.size("names") + 1, F.size("names"))
        return z_score * array_sum(
            F.zip_with(precision_row, "offsets", lambda a, b: a * b)
        )

    z_scores = F.transform(
        "values", lambda z, i: (z - F.col("means")[i]) / F.col("deviations")[i]
    )
    main_metric_position = F.array_position("shares", F.array_max("shares")).cast("int")
    return (
        events.withColumn("offsets", with_pushdown_barrier(z_scores))
        .withColumn(
            "shares",
            with_pushdown_barrier(F.transform("offsets", distance_contribution)),
        )
        .withColumns(
            {
                "distance": F.sqrt(F.greatest(array_sum(F.col("shares")), F.lit(0.0))),
                "main_metric": F.try_element_at("names", main_metric_position),
                "max_single_z": F.greatest(
                    F.array_max("offsets"), -F.array_min("offsets")
                ),
            }
        )
    )


def _distance_threshold(dimensions: Column, significance: float) -> Column:
    """Return the square root of a chi-squared quantile, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dimensions)
    z_critical = NormalDist().inv_cdf(1 - significance)
    return F.sqrt(dimensions * (1 - variance + z_critical * F.sqrt(variance)) ** 3)
