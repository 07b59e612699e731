"""Default dashboard and alarm definitions for a deployment, as tables to use directly or extend."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.alarms import ABOVE, BELOW
from gaugeline.operators.metrics import P99, SUM
from gaugeline.schemas import ALARM_RULE, CHART_SERIES
from gaugeline.sources.tables import create_literal_table

CONSUMER_LAG_METRIC = "GetRecords.IteratorAgeMilliseconds"

# Operations dashboard series: chart, service, metric, statistic, period in seconds.
_CHART_SERIES = [
    ("api_requests", "api", "Count", SUM, 300),
    ("api_latency", "api", "Latency", P99, 300),
    ("api_errors", "api", "4XXError", SUM, 300),
    ("api_errors", "api", "5XXError", SUM, 300),
    ("function_invocations", "ingestion", "Invocations", SUM, 300),
    ("function_invocations", "processor", "Invocations", SUM, 300),
    ("function_errors", "ingestion", "Errors", SUM, 300),
    ("function_errors", "processor", "Errors", SUM, 300),
    ("function_duration", "ingestion", "Duration", P99, 300),
    ("function_duration", "processor", "Duration", P99, 300),
    ("stream_input", "stream", "IncomingRecords", SUM, 60),
    ("stream_lag", "stream", CONSUMER_LAG_METRIC, P99, 60),
    ("stream_throttles", "stream", "ReadProvisionedThroughputExceeded", SUM, 60),
    ("stream_throttles", "stream", "WriteProvisionedThroughputExceeded", SUM, 60),
    ("etl_bytes", "load_job", "glue.ALL.s3.filesystem.read_bytes", SUM, 300),
    ("etl_bytes", "load_job", "glue.ALL.s3.filesystem.write_bytes", SUM, 300),
    ("etl_records", "load_job", "glue.ALL.recordsRead", SUM, 300),
]


@dataclass(frozen=True)
class Deployment:
    """An environment and the resource names under which its services report metrics."""

    name: str
    api: str
    ingestion: str
    processor: str
    stream: str
    load_job: str

    @classmethod
    def named(cls, name: str) -> "Deployment":
        """Create a deployment with the default resource names for an environment, e.g. ``prod``."""
        prefixes = ["api", "ingestion", "processor", "stream", "readings-etl"]
        return cls(name, *(f"{prefix}-{name}" for prefix in prefixes))

    def series(self, service: str, metric: str) -> tuple[str, str, dict[str, str]]:
        """Return the namespace, name and dimensions of a service metric."""
        namespace, dimensions = {
            "api": ("AWS/ApiGateway", {"ApiName": self.api}),
            "ingestion": ("AWS/Lambda", {"FunctionName": self.ingestion}),
            "processor": ("AWS/Lambda", {"FunctionName": self.processor}),
            "stream": ("AWS/Kinesis", {"StreamName": self.stream}),
            "load_job": ("Glue", {"JobName": self.load_job, "JobRunId": "ALL"}),
        }[service]
        return namespace, metric, dimensions


def standard_dashboard(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Return the chart series for a deployment's API, functions, record stream and load job."""
    rows = [
        (
            series_number,
            deployment.name,
            chart,
            *deployment.series(service, metric),
            statistic,
            period,
        )
        for series_number, (chart, service, metric, statistic, period) in enumerate(
            _CHART_SERIES, 1
        )
    ]
    return create_literal_table(spark, rows, CHART_SERIES)


def standard_alarms(
    spark: SparkSession,
    deployment: Deployment,
    max_function_errors: float = 5,
    max_server_errors: float = 10,
    max_lag_ms: float = 60_000,
    min_hourly_batches: float = 1,
) -> DataFrame:
    """Return the alarm rules for a deployment's errors, consumer lag and stalls.

    Only error alarms notify on recovery, and only the stall alarm treats missing data as breaching.
    """

    def build_error_condition(threshold: float) -> tuple:
        return SUM, 300, 2, ABOVE, threshold, False, True

    # Statistic, period in seconds, periods, comparison, threshold, missing data breaches, notify OK.
    lag_condition = P99, 60, 3, ABOVE, max_lag_ms, False, False
    stall_condition = SUM, 3600, 1, BELOW, min_hourly_batches, True, False
    rules = [
        (
            "ingestion-errors",
            "ingestion",
            "Errors",
            build_error_condition(max_function_errors),
        ),
        (
            "processor-errors",
            "processor",
            "Errors",
            build_error_condition(max_function_errors),
        ),
        ("consumer-lag", "stream", CONSUMER_LAG_METRIC, lag_condition),
        ("stall", "processor", "Invocations", stall_condition),
        ("api-5xx", "api", "5XXError", build_error_condition(max_server_errors)),
    ]
    rows = [
        (f"{deployment.name}-{alarm}", *deployment.series(service, metric), *condition)
        for alarm, service, metric, condition in rules
    ]
    return create_literal_table(spark, rows, ALARM_RULE)
