"""Detect degraded devices from reporting latency, noisy readings and missing metrics.

A device's self-reported status is used only as the label, never as a feature, so a faulty device
gets the same score whether it reports itself as active or degraded.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugeline.functions.numbers import is_finite
from gaugeline.functions.times import HOUR, MILLISECOND, elapsed
from gaugeline.operators.baselines import BASELINE_KEY, filter_scorable
from gaugeline.operators.reports import hour_bucket
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize,
    materialize_with_metrics,
)
from gaugeline.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, struct

HEALTHY, DEGRADED = "active", "degraded"

_EVENT_KEY = ["device_id", "event_timestamp"]
_DEVICE_HOUR_KEY = ["device_id", "hour_bucket"]
_SYMPTOM_COLUMNS = ["delay", "skipped", "deviation"]
_BASELINE_SCHEMA = struct(
    device_type=STRING,
    metric_name=STRING,
    hour=INT,
    mean_val=DOUBLE,
    stddev_val=DOUBLE,
    is_usual=BOOLEAN,
    usual_metrics=LONG,
)
_REGRESSION_SCHEMA = struct(intercept=DOUBLE, weights=ArrayType(DOUBLE))
# Values beyond these bounds indicate a late upload or a spike rather than degradation.
_MAX_DELAY_MS = 30_000
_MIN_DELAY_MS = 100
_MAX_DEVIATION = 4.0
# Degradation persists, so features aggregate a device's events over windows of +/- this many hours.
_CONTEXT_HOURS = (0, 2, 24)


@dataclass(frozen=True)
class DegradationModel:
    """Metric baselines by hour of day, and a logistic regression on the degradation features.

    Without training examples of both classes there are no weights, and every event scores 0.5.
    """

    norms: DataFrame
    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(cls, readings: DataFrame) -> "DegradationModel":
        """Fit the model on readings whose status is active or degraded."""
        baselines = materialize_lookup(
            _compute_baselines(_select_labelled_readings(readings))
        )
        # Each device-hour yields at most one example per label, regardless of its event count.
        labels = F.stack(F.lit(2), F.lit(0), "healthy", F.lit(1), "degraded")
        examples, label_stats = materialize_with_metrics(
            _build_device_hour_features(_build_event_features(readings, baselines))
            .select(labels.alias("label", "events"), "features")
            .filter(F.col("events") > 0),
            low=F.min("label"),
            high=F.max("label"),
        )
        if label_stats["low"] == label_stats["high"]:
            return cls(baselines)
        estimator = LogisticRegression(regParam=1e-3, maxIter=25, weightCol="events")
        lr_model = estimator.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
        # Round off floating-point noise from task summation order so the weights are reproducible.
        weights = tuple(
            round(float(weight), 6) for weight in lr_model.coefficients.toArray()
        )
        return cls(baselines, round(lr_model.intercept, 6), weights)

    def score(self, readings: DataFrame) -> DataFrame:
        """Return each event's self-reported ``label`` and degradation probability (``score``)."""
        events = materialize(_build_event_features(readings, self.norms))
        terms = (
            weight * F.col("features")[index]
            for index, weight in enumerate(self.weights)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
        scores = _build_device_hour_features(events).select(
            *_DEVICE_HOUR_KEY, F.round(probability, 6).alias("score")
        )
        return events.join(materialize_lookup(scores), _DEVICE_HOUR_KEY).select(
            *_EVENT_KEY, "label", "score"
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.norms.write.parquet(f"{path}/norms")
        weights = F.lit(list(self.weights)).cast(_REGRESSION_SCHEMA["weights"].dataType)
        regression_df = self.norms.sparkSession.range(1, numPartitions=1)
        regression_df = regression_df.select(F.lit(self.intercept), weights).toDF(
            *_REGRESSION_SCHEMA.names
        )
        regression_df.write.parquet(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DegradationModel":
        """Load a saved model for scoring new data."""
        intercept, weights = (
            spark.read.schema(_REGRESSION_SCHEMA).parquet(f"{path}/regression").first()
        )
        baselines = spark.read.schema(_BASELINE_SCHEMA).parquet(f"{path}/norms")
        return cls(materialize_lookup(baselines), intercept, tuple(weights))


def train_degradation_model(readings: DataFrame, model_path: str) -> None:
    """Train a degradation model and save it to a new directory."""
    DegradationModel.fit(readings).save(model_path)


def score_degradation(readings: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to score each event's probability of coming from a degraded device."""
    return DegradationModel.load(readings.sparkSession, model_path).score(readings)


def _select_labelled_readings(readings: DataFrame) -> DataFrame:
    labelled = readings.filter(F.col("status").isin(HEALTHY, DEGRADED))
    return labelled.withColumn("hour", F.hour("event_timestamp"))


def _compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute mean and stddev per device type, metric and hour, and flag the expected metrics."""
    type_hour_window = Window.partitionBy("device_type", "hour")
    return (
        filter_scorable(readings)
        .groupBy(*BASELINE_KEY, "hour")
        .agg(
            F.avg("metric_value").alias("mean_val"),
            F.stddev_samp("metric_value").alias("stddev_val"),
            F.count("*").alias("readings"),
        )
        .withColumn(
            "is_usual",
            2 * F.col("readings") >= F.max("readings").over(type_hour_window),
        )
        .withColumn("usual_metrics", F.count_if("is_usual").over(type_hour_window))
        .select(*_BASELINE_SCHEMA.names)
    )


def _build_event_features(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return one row per event with its label and features (null where not computable)."""
    delay = elapsed("event_timestamp", "processed_at", MILLISECOND)
    log_delay = F.when(
        delay.between(0, _MAX_DELAY_MS),
        F.log(F.greatest(delay, F.lit(_MIN_DELAY_MS)) / 1000),
    )
    abs_residual = F.abs(F.col("metric_value") - F.col("mean_val"))
    is_scorable = is_finite("metric_value") & (F.col("stddev_val") > 1e-9)
    abs_z_score = F.when(
        is_scorable, F.least(abs_residual / F.col("stddev_val"), F.lit(_MAX_DEVIATION))
    )
    missing_count = F.max("usual_metrics") - F.count_if("is_usual")
    return (
        _select_labelled_readings(readings)
        .join(baselines, [*BASELINE_KEY, "hour"], "left")
        .groupBy(*_EVENT_KEY)
        .agg(
            F.max((F.col("status") == DEGRADED).cast("int")).alias("label"),
            F.min(log_delay).alias("delay"),
            F.try_divide(
                F.greatest(missing_count, F.lit(0)), F.max("usual_metrics")
            ).alias("skipped"),
            F.avg(abs_z_score).alias("deviation"),
        )
        .select("*", hour_bucket())
    )


def _build_device_hour_features(events: DataFrame) -> DataFrame:
    """Return event counts by label and rolling-window ``features`` for each device and hour.

    Events are pre-aggregated by hour before windowing, to avoid skew from high-volume devices.
    """
    hourly = events.groupBy(*_DEVICE_HOUR_KEY).agg(
        F.count_if(F.col("label") == 0).alias("healthy"),
        F.count_if(F.col("label") == 1).alias("degraded"),
        *(F.sum(name).alias(f"{name}_total") for name in _SYMPTOM_COLUMNS),
        *(F.count(name).alias(f"{name}_count") for name in _SYMPTOM_COLUMNS),
    )
    device_window = Window.partitionBy("device_id").orderBy(
        F.unix_seconds("hour_bucket")
    )
    features = []
    for name, hours in product(_SYMPTOM_COLUMNS, _CONTEXT_HOURS):
        rolling_window = device_window.rangeBetween(
            -hours * HOUR.seconds, hours * HOUR.seconds
        )
        total, count = (
            F.sum(f"{name}_{suffix}").over(rolling_window)
            for suffix in ("total", "count")
        )
        # A mean shrunk toward a prior, and the shrinkage factor, so the regression learns the prior.
        features += [F.coalesce(total, F.lit(0.0)) / (count + 1), 1 / (count + 1)]
    return hourly.select(
        *_DEVICE_HOUR_KEY, "healthy", "degraded", F.array(*features).alias("features")
    )
