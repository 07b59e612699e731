"""Data lake zone, catalog and export queries. Snapshot tables are first written in the lake's layout."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    between_days,
    date_partition_values,
)
from gaugeline.jobs.audit import audit_lake
from gaugeline.jobs.maintenance import compact_raw_zone
from gaugeline.operators import raw_profile, reports
from gaugeline.plans.materialize import materialize
from gaugeline.queries import fragments as sql
from gaugeline.queries.settings import AS_OF
from gaugeline.sources import catalog, export, raw_zone
from gaugeline.sources.snapshot import load, table_path
from gaugeline.sources.storage import create_unique_dir, temporary_folder
from gaugeline.sources.tables import write_processed


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named temporary database and drop it on exit, keeping its tables' files."""
    database = f"telemetry_{uuid.uuid4().hex}"
    catalog.create_database(spark, database, create_unique_dir(spark, "database"))
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {catalog.quote_identifier(database)} CASCADE")


def restore_raw_lines(lines: DataFrame, path: str) -> None:
    """Restore archived raw lines to a raw zone, partitioned by arrival date."""
    raw_zone.write_raw(raw_zone.to_partitioned_lines(lines, "line", "landed_at"), path)


def _restore_zones(raw_events: DataFrame, readings: DataFrame, root: str) -> None:
    raw_zone.write_raw_events(raw_events, catalog.RAW_ZONE.path(root))
    write_processed(readings, catalog.PROCESSED_ZONE.path(root))


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan four arrival-date partitions of the raw zone, including malformed lines."""
    path = create_unique_dir(spark, "raw")
    restore_raw_lines(load(spark, data_dir, "raw_lines"), path)
    return raw_zone.scan_raw_table(
        spark, path, date(2025, 12, 30), date(2026, 1, 2)
    ).select(
        *DATE_PARTITION_COLUMNS,
        "device_id",
        "device_type",
        F.col("location.lat").alias("latitude"),
        F.col("location.lon").alias("longitude"),
        "location.district",
        F.col("timestamp").alias("event_time"),
        F.array_size(F.map_keys("metrics")).alias("metric_count"),
        "status",
        "processed_at",
    )


RAW_TABLE_SCAN_SQL = f"""
SELECT {sql.date_parts("landed_at")}, device_id, device_type, location.lat AS latitude,
       location.lon AS longitude, location.district AS district, timestamp AS event_time,
       cardinality(metrics)::INT AS metric_count, status, processed_at
FROM {sql.LINE_EVENTS}
WHERE trim(line) <> '' AND landed_at::DATE BETWEEN '2025-12-30' AND '2026-01-02'
"""


def raw_schema_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in raw device payloads."""
    return raw_profile.crawl_fields(load(spark, data_dir, "raw_lines"))


RAW_SCHEMA_CRAWL_SQL = f"""
WITH top AS (
    SELECT landed_at, e.key, e.value, e.type FROM {sql.LINE_DOCUMENTS}, json_each(doc) e),
fields AS (
    SELECT landed_at, key AS path, type FROM top
    UNION ALL
    SELECT landed_at, top.key || '.' || e.key, e.type
    FROM top, json_each(top.value) e WHERE top.type = 'OBJECT')
SELECT path, CASE WHEN type IN {sql.JSON_NUMERIC_TYPES} THEN 'number'
                  WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
       count(*) AS occurrences, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM fields GROUP BY ALL
"""


def flat_payload_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover readings from flat payloads, which the ETL skips."""
    return raw_profile.recover_flat_payloads(load(spark, data_dir, "raw_lines"))


FLAT_PAYLOAD_RECOVERY_SQL = f"""
WITH flat AS (
    SELECT doc, {sql.extract_json_string("device_id")} AS device_id,
           {sql.parse_timestamp(sql.extract_json_string("timestamp"))} AS event_timestamp
    FROM {sql.LINE_DOCUMENTS} WHERE coalesce(json_type(doc, '$.metrics'), 'NULL') = 'NULL')
SELECT device_id, event_timestamp, e.key AS metric_name, e.value::DOUBLE AS metric_value
FROM flat, json_each(doc) e
WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL AND e.type IN {sql.JSON_NUMERIC_TYPES}
  AND e.key NOT IN ('device_type', 'location', 'status', 'processed_at')
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data by counting events and devices per arrival date and event date."""
    return raw_profile.late_arrival_profile(load(spark, data_dir, "raw_events"))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT arrival_date, event_date, (arrival_date - event_date)::INT AS days_late,
       count(*) AS event_count, count(DISTINCT device_id) AS unique_devices
FROM (SELECT device_id, concat_ws('-', year, month, day)::DATE AS arrival_date,
             ({sql.parse_timestamp("timestamp")})::DATE AS event_date FROM raw_events)
GROUP BY ALL
"""


def raw_zone_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small files in each raw zone date partition and return before-and-after statistics."""
    lines = load(spark, data_dir, "raw_lines").withColumns(
        date_partition_values("landed_at")
    )
    return compact_raw_zone(lines, create_unique_dir(spark, "compacted"))


def lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the raw and processed zones, then audit their files, tables and row counts."""
    with temporary_folder(spark, "lake") as root, trial_database(spark) as database:
        _restore_zones(
            load(spark, data_dir, "raw_events"), load(spark, data_dir, "readings"), root
        )
        catalog.register_tables(spark, database, root)
        return materialize(audit_lake(spark, root, database))


def catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both tables, then add the current year's partitions and count rows per partition."""
    raw_events = load(spark, data_dir, "raw_events")
    readings = load(spark, data_dir, "readings")
    since_year_start = between_days(date(AS_OF.year, 1, 1))
    with temporary_folder(spark, "lake") as root, trial_database(spark) as database:
        for date_filter in (~since_year_start, since_year_start):
            _restore_zones(
                raw_events.filter(date_filter), readings.filter(date_filter), root
            )
            catalog.register_tables(spark, database, root)
        counts = (
            catalog.partition_counts(spark, database, zone.table)
            for zone in catalog.ZONES
        )
        return materialize(DataFrame.unionByName(*counts))


CATALOG_PARTITIONS_SQL = """
SELECT table_name, printf('year=%s/month=%s/day=%s', year, month, day) AS partition_path,
       count(*) AS row_count
FROM (SELECT 'telemetry_raw' AS table_name, year, month, day FROM raw_events
      UNION ALL SELECT 'telemetry_processed', year, month, day FROM readings)
GROUP BY ALL
"""


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a table with the readings' Parquet schema and return its columns from the catalog."""
    schema = spark.read.parquet(table_path(data_dir, "readings")).schema
    zone = replace(catalog.PROCESSED_ZONE, schema=schema)
    with temporary_folder(spark, "lake") as root, trial_database(spark) as database:
        catalog.register_table(spark, zone, database, zone.table, zone.path(root))
        return catalog.describe_table(spark, database, zone.table)


CATALOG_DESCRIBE_SQL = """
SELECT name AS col_name, (cid + 1)::INT AS position,
       CASE type WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(type, ' ', 1)) END AS data_type,
       name IN ('year', 'month', 'day') AS is_partition
FROM pragma_table_info('readings')
"""


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the series inventory to CSV and read it back."""
    inventory = reports.series_inventory(load(spark, data_dir, "readings"))
    path = f"{create_unique_dir(spark, 'results')}/series_inventory"
    export.export_result(inventory, path)
    return export.read_result(spark, path, inventory.schema)


RESULT_EXPORT_SQL = """
SELECT device_id, district, metric_name, count(*) AS reading_count,
       max(metric_value) AS max_value, max(event_timestamp) AS last_seen
FROM readings GROUP BY ALL
"""
