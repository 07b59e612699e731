"""Read snapshots: directories containing one Parquet table, ``<name>.parquet``, per feed."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.session import configure_session

TABLES = {
    "api_requests": schemas.REQUEST,
    "stream_batches": schemas.STREAM_BATCH,
    "raw_lines": schemas.RAW_LINE,
    "raw_events": schemas.RAW_TABLE,
    "readings": schemas.PROCESSED_TABLE,
    "metric_samples": schemas.METRIC_SAMPLE,
    "function_logs": schemas.LOG_ENTRY,
    "job_events": schemas.JOB_EVENT,
    "alarm_rules": schemas.ALARM_RULE,
    "chart_series": schemas.CHART_SERIES,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a snapshot table's path, which may be a file or a (possibly partitioned) directory."""
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session and read a snapshot table with its declared schema."""
    return (
        configure_session(spark)
        .read.schema(TABLES[table_name])
        .parquet(table_path(data_dir, table_name))
    )
