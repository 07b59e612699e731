"""Readers for command inputs. The parameter name determines the table's format and schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.functions.partitions import between_days
from gaugeline.sources import raw_zone
from gaugeline.sources.storage import exists
from gaugeline.sources.tables import create_file_stream_reader

PARQUET_INPUTS = {
    "requests": schemas.REQUEST,
    "batches": schemas.STREAM_BATCH,
    "readings": schemas.PROCESSED_TABLE,
    "seed": schemas.PROCESSED_TABLE,
    "baselines": schemas.BASELINE,
    "sketches": schemas.DEVICE_SKETCH,
    "samples": schemas.METRIC_SAMPLE,
    "chart_series": schemas.CHART_SERIES,
    "rules": schemas.ALARM_RULE,
    "states": schemas.ALARM_STATE,
    "logs": schemas.LOG_ENTRY,
    "events": schemas.JOB_EVENT,
}
RAW_ZONE_READERS = {"raw": raw_zone.scan_raw_table, "lines": raw_zone.scan_raw_lines}
DATE_PARTITIONED_INPUTS = {"readings", *RAW_ZONE_READERS}


def describe_input(name: str) -> str:
    """Return help text describing the data expected at an input's path."""
    if name in RAW_ZONE_READERS:
        return "raw zone of JSON lines in year=/month=/day= folders"
    return f"Parquet table of {', '.join(PARQUET_INPUTS[name].names)}"


def read_input_table(
    spark: SparkSession, name: str, path: str, date_range: Sequence[date] = ()
) -> DataFrame:
    """Read a batch input, limited to the inclusive ``date_range`` if it is partitioned by date."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no {name} input at {path}")
    if name in RAW_ZONE_READERS:
        return RAW_ZONE_READERS[name](spark, path, *date_range)
    df = spark.read.schema(PARQUET_INPUTS[name]).parquet(path)
    return (
        df.filter(between_days(*date_range)) if name in DATE_PARTITIONED_INPUTS else df
    )


def read_input_stream(
    spark: SparkSession, name: str, path: str, max_bytes: int
) -> DataFrame:
    """Read an input directory as a file stream, limiting each micro-batch to ``max_bytes``."""
    if name in RAW_ZONE_READERS:
        return raw_zone.stream_raw_json(spark, path, max_bytes)
    return create_file_stream_reader(spark, PARQUET_INPUTS[name], max_bytes).parquet(
        path
    )
