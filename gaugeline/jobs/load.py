"""Load raw events into the processed table with a full load, a date backfill or an upsert.

When given a ``database``, each job keeps the catalog ``table`` in sync with the written files.
"""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    between_days,
    row_partition_path,
)
from gaugeline.operators import refine
from gaugeline.operators.versions import resolve_latest_versions
from gaugeline.schemas import DATE_PARTITION, PROCESSED_TABLE
from gaugeline.sources import catalog, tables
from gaugeline.sources.raw_zone import scan_raw_json

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Counts of events read, readings dropped and valid readings."""

    records_read: int = 0
    rows_dropped: int = 0
    rows_valid: int = 0


def run_etl(
    spark: SparkSession,
    source: str,
    target: str,
    database: str,
    table: str = catalog.PROCESSED_ZONE.table,
) -> LoadCounts:
    """Refine every JSON file under ``source`` into the table at ``target`` and register it.

    Date partitions with readings in the source are overwritten, so reruns are idempotent. Late
    events can belong to any date, so the source must be the entire raw zone, not just new files.
    """
    counts, written_partitions = load_events(
        scan_raw_json(spark, source), target, "overwrite"
    )
    publish_partitions(spark, target, database, table, written_partitions)
    log.info("read %d records, dropped %d readings and kept %d", *counts)
    return counts


def load_events(
    raw: DataFrame, target: str, mode: str, prefix: str = "part", resume: bool = False
) -> tuple[LoadCounts, list[str]]:
    """Refine and write raw events in one pass, and return the counts and partition paths.

    With ``resume``, an append skips rows that an earlier attempt wrote under the same ``prefix``.
    """
    # Shuffle events before exploding them into readings. Collect metrics in the write stage,
    # where Spark counts each task once even if it is retried.
    observation = Observation()
    partition_paths = F.collect_set(F.when(refine.is_valid(), F.col("folder"))).alias(
        "folders"
    )
    events = tables.rebalance_partitions(refine.prepare_events(raw))
    events = events.withColumn("folder", row_partition_path(DATE_PARTITION_COLUMNS))
    candidates = refine.explode_metrics_outer(events)
    observed = candidates.observe(
        observation, *refine.quality_aggregates(), partition_paths
    )
    readings = refine.filter_valid(observed).select(*PROCESSED_TABLE.names)
    if resume:
        unwritten = tables.filter_unwritten_rows(
            readings, target, DATE_PARTITION_COLUMNS, "parquet", prefix
        )
        readings = tables.rebalance_partitions(unwritten)
    tables.write_partitions(
        readings, target, DATE_PARTITION_COLUMNS, mode, prefix=prefix
    )
    metrics = observation.get
    written_partitions = sorted(metrics.pop("folders", []))
    return LoadCounts(**metrics), written_partitions


def store_readings(
    readings: DataFrame,
    target: str,
    mode: str = "append",
    database: str | None = None,
    table: str = catalog.PROCESSED_ZONE.table,
    gathered: bool = False,
) -> list[str]:
    """Append readings or ``overwrite`` their date partitions, and return the partition paths.

    Set ``gathered`` to skip the shuffle when the readings are already partitioned by date.
    """
    observation = Observation()
    partitioned = readings if gathered else tables.rebalance_partitions(readings)
    # Observation expressions are interpreted per row, so build the partition paths afterwards.
    dates = F.collect_set(F.concat_ws(" ", *DATE_PARTITION_COLUMNS)).alias("dates")
    tables.write_partitions(
        partitioned.observe(observation, dates), target, DATE_PARTITION_COLUMNS, mode
    )
    written_dates = observation.get.get("dates", [])
    written_partitions = sorted(
        "/".join(map("=".join, zip(DATE_PARTITION_COLUMNS, day.split())))
        for day in written_dates
    )
    if database is not None:
        publish_partitions(
            readings.sparkSession, target, database, table, written_partitions
        )
    return written_partitions


def publish_partitions(
    spark: SparkSession,
    target: str,
    database: str,
    table: str,
    written_partitions: Sequence[str],
) -> None:
    """Register the partitions just written at ``target`` in the catalog for SQL queries."""
    catalog.create_database(spark, database)
    catalog.register_table(
        spark, catalog.PROCESSED_ZONE, database, table, target, written_partitions
    )


def quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write the rejected readings of complete arrival dates, and return the quarantine table."""
    rejected = refine.get_rejected_readings(raw)
    tables.overwrite_partitions(rejected, path, DATE_PARTITION_COLUMNS)
    return tables.read_table(raw.sparkSession, path, rejected.schema)


def backfill(
    raw: DataFrame,
    target: str,
    first: date,
    last: date,
    database: str | None = None,
    table: str = catalog.PROCESSED_ZONE.table,
) -> DataFrame:
    """Rebuild the event dates from ``first`` to ``last``, and return the overwritten partitions.

    Events are included regardless of arrival date. Dates without valid readings are left unchanged.
    """
    readings = refine.refine(raw).filter(between_days(first, last))
    written_partitions = store_readings(readings, target, "overwrite", database, table)
    dates = [
        [segment.partition("=")[2] for segment in path.split("/")]
        for path in written_partitions
    ]
    return tables.create_literal_table(raw.sparkSession, dates, DATE_PARTITION)


def upsert_readings(
    raw: DataFrame,
    target: str,
    seed: DataFrame | None = None,
    database: str | None = None,
    table: str = catalog.PROCESSED_ZONE.table,
) -> DataFrame:
    """Upsert raw events into the table at ``target``, keeping each reading's latest version.

    Only the affected date partitions are read and rewritten. Pass existing readings as ``seed`` to
    initialize a new table, or to resolve versions across all dates of this one. Returns the written
    rows, read back with an ``action`` column that is not part of the declared schema.
    """
    spark = raw.sparkSession
    incoming = refine.refine(raw)
    if seed is None:
        incoming, affected_partitions = tables.get_affected_partitions(
            incoming, DATE_PARTITION_COLUMNS
        )
        seed = tables.read_partitions(
            spark, target, PROCESSED_TABLE, affected_partitions
        )
    merged = resolve_latest_versions(seed, incoming)
    written_partitions = store_readings(
        merged, target, "overwrite", database, table, gathered=True
    )
    return tables.read_partitions(spark, target, merged.schema, written_partitions)
