"""Operational metric samples derived from ingestion traffic.

When no hosting platform provides service metrics, these samples feed the same dashboards and
alarm rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.literals import literal
from gaugeline.functions.times import MILLISECOND, MINUTE, elapsed, floor_time
from gaugeline.operators import ingest
from gaugeline.presets import CONSUMER_LAG_METRIC, Deployment
from gaugeline.schemas import METRIC_SAMPLE


def intake_samples(
    requests: DataFrame, batches: DataFrame, deployment: Deployment
) -> DataFrame:
    """Build metric samples for ingestion requests, errors, invocations and consumer lag."""
    return build_request_samples(requests, deployment).unionByName(
        build_batch_samples(batches, deployment)
    )


def build_request_samples(requests: DataFrame, deployment: Deployment) -> DataFrame:
    """Build samples of request, HTTP 400 and HTTP 500 counts for each minute with traffic."""
    status = F.col("status_code")
    counts_per_minute = (
        ingest.validate_requests(requests)
        .groupBy(floor_time("received_at", MINUTE).alias("ts"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == ingest.NO_DEVICE).alias("refused"),
            F.count_if(status == ingest.STATUS_MALFORMED_BODY).alias("failed"),
            F.max("received_at").alias("received_at"),
        )
    )
    metric_exprs = {
        ("api", "Count"): F.col("requests"),
        ("api", "4XXError"): F.col("refused"),
        ("api", "5XXError"): F.col("failed"),
        ("ingestion", "Invocations"): F.col("requests"),
        ("ingestion", "Errors"): F.col("failed"),
    }
    return _unpivot_to_samples(counts_per_minute, metric_exprs, deployment)


def build_batch_samples(batches: DataFrame, deployment: Deployment) -> DataFrame:
    """Build invocation, error and consumer lag samples for each delivered batch.

    A batch counts as one error if any record is invalid. Lag is the age of its newest record.
    """
    deliveries = (
        ingest.decode_records(batches)
        .groupBy("batch_id", F.col("delivered_at").alias("ts"))
        .agg(F.count("error").alias("rejected"), F.max("arrived_at").alias("newest"))
        .withColumn("received_at", F.col("ts"))
    )
    metric_exprs = {
        ("processor", "Invocations"): F.lit(1),
        ("processor", "Errors"): F.sign("rejected"),
        ("stream", CONSUMER_LAG_METRIC): elapsed("newest", "ts", MILLISECOND),
    }
    return _unpivot_to_samples(deliveries, metric_exprs, deployment)


def _unpivot_to_samples(
    df: DataFrame, metric_exprs: dict[tuple[str, str], Column], deployment: Deployment
) -> DataFrame:
    """Unpivot each row into one sample per ``(service, metric)`` key, dropping null values."""
    samples = [
        F.struct(
            *map(literal, deployment.series(*metric_key)), "ts", value, "received_at"
        )
        for metric_key, value in metric_exprs.items()
    ]
    sample_rows = F.inline(F.array(*(sample.cast(METRIC_SAMPLE) for sample in samples)))
    return df.select(sample_rows).filter(F.col("value").isNotNull())
