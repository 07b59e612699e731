"""ETL, maintenance and rollup queries for the readings table."""

from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.partitions import (
    DATE_PARTITION_COLUMNS,
    between_days,
    date_partition_values,
    row_partition_path,
)
from gaugeline.jobs import summaries
from gaugeline.jobs.incremental import read_run_log, run_incremental_etl
from gaugeline.jobs.load import (
    backfill,
    quarantine,
    run_etl,
    store_readings,
    upsert_readings,
)
from gaugeline.jobs.maintenance import write_deduplicated
from gaugeline.operators import refine, reports, versions
from gaugeline.plans.materialize import materialize_lookup, materialize
from gaugeline.queries import fragments as sql
from gaugeline.queries.lake import restore_raw_lines, trial_database
from gaugeline.queries.settings import AS_OF
from gaugeline.sources.catalog import (
    PROCESSED_ZONE,
    quote_identifier,
    list_registered_partitions,
)
from gaugeline.sources.raw_zone import restore_files
from gaugeline.sources.snapshot import load
from gaugeline.sources.storage import create_unique_dir, temporary_folder
from gaugeline.sources.tables import scan_processed, write_processed
from gaugeline.sources.zone_files import temporary_zone
from gaugeline.streaming.replay import split_loads

# Backfill date range (inclusive, spanning the year boundary) and scheduled ETL run times.
REBUILT_DATES = (date(2025, 12, 30), date(2026, 1, 1))
RUN_TIMES = [
    datetime(2025, 12, 30, tzinfo=UTC),
    *(datetime(2026, 1, 2, hour, tzinfo=UTC) for hour in (3, 4, 6)),
]


def refined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, parse and validate raw events and add date partition columns, without writing output."""
    return refine.refine(load(spark, data_dir, "raw_events"))


REFINED_READINGS_SQL = f"SELECT * FROM {sql.RAW_READINGS}"


def etl_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw files into the registered readings table and return the table."""
    target = create_unique_dir(spark, "readings")
    with temporary_folder(spark, "raw") as source, trial_database(spark) as database:
        restore_raw_lines(load(spark, data_dir, "raw_lines"), source)
        run_etl(spark, source, target, database)
    return scan_processed(spark, target)


def etl_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw files in three checkpointed incremental runs and return the final table."""
    target = create_unique_dir(spark, "readings")
    with temporary_folder(spark, "lake") as root, trial_database(spark) as database:
        for lines in split_loads(load(spark, data_dir, "raw_lines"), "landed_at", 3):
            restore_raw_lines(lines, f"{root}/raw")
            run_incremental_etl(
                spark, f"{root}/raw", target, f"{root}/bookmark", database
            )
    return scan_processed(spark, target)


LOADED_READINGS_SQL = f"SELECT * FROM {sql.refine_events(sql.LINE_EVENTS)}"


def etl_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay raw files over five ETL runs, preserving file boundaries, and return the run log."""
    lines = load(spark, data_dir, "raw_lines")
    completion_times = lines.groupBy("file_id").agg(
        F.max("landed_at").alias("complete_at")
    )
    file_run_index = sum(
        (F.col("complete_at") >= run_time).cast("int") for run_time in RUN_TIMES
    )
    lines = lines.join(materialize_lookup(completion_times), "file_id").withColumns(
        date_partition_values("complete_at")
    )
    with (
        temporary_zone(spark) as source,
        temporary_folder(spark, "lake") as root,
        trial_database(spark) as database,
    ):
        target = f"{root}/readings"
        checkpoint = f"{root}/bookmark"
        for run_index in range(len(RUN_TIMES) + 1):
            restore_files(lines.filter(file_run_index == run_index), source)
            run_incremental_etl(spark, source, target, checkpoint, database)
        return materialize(read_run_log(spark, checkpoint))


_RUN_NUMBER_SQL = "1 + " + " + ".join(
    f"(max(landed_at) >= '{run_time}')::INT" for run_time in RUN_TIMES
)
ETL_RUN_LOG_SQL = f"""
WITH files AS (SELECT file_id, {_RUN_NUMBER_SQL} AS run_no FROM raw_lines GROUP BY file_id),
events AS (
    SELECT run_no, file_id, trim(line) <> '' AS is_record,
           coalesce(cardinality(metrics), 0) AS entries, ({sql.parse_timestamp("timestamp")})::DATE AS date,
           CASE WHEN device_id IS NOT NULL AND date IS NOT NULL AND abs(location.lat) <= 90
                     AND abs(location.lon) <= 180 AND entries > 0
                THEN list_count(map_values(metrics)) ELSE 0 END AS kept
    FROM {sql.LINE_EVENTS} JOIN files USING (file_id))
SELECT run_no::INT AS run_no, count(DISTINCT file_id) AS files_read,
       count(*) FILTER (is_record) AS records_read,
       coalesce(sum(entries) - sum(kept), 0)::BIGINT AS rows_dropped,
       coalesce(sum(kept), 0)::BIGINT AS rows_valid,
       count(DISTINCT date) FILTER (kept > 0) AS partitions_written
FROM range(1, {len(RUN_TIMES) + 2}) runs(run_no) LEFT JOIN events USING (run_no) GROUP BY ALL
"""


def etl_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ETL's input events, dropped readings and valid readings."""
    return refine.quality_counts(load(spark, data_dir, "raw_events"))


ETL_QUALITY_COUNTS_SQL = f"""
SELECT records_read, (entries - rows_valid)::BIGINT AS rows_dropped, rows_valid
FROM (SELECT count(*) AS records_read, coalesce(sum(cardinality(metrics)), 0) AS entries,
             (SELECT count(*) FROM {sql.RAW_READINGS}) AS rows_valid
      FROM raw_events)
"""


def etl_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid rows and their rejection reasons to the quarantine table and return the table."""
    return quarantine(
        load(spark, data_dir, "raw_events"), create_unique_dir(spark, "quarantine")
    )


ETL_QUARANTINE_SQL = f"""
SELECT year, month, day, device_id, timestamp AS event_time, metric_name, metric_value,
       CASE WHEN device_id IS NULL THEN 'device_id'
            WHEN {sql.parse_timestamp("timestamp")} IS NULL THEN 'timestamp'
            WHEN metric_value IS NULL THEN 'metric_value'
            WHEN (abs(location.lat) <= 90) IS NOT TRUE THEN 'latitude'
            WHEN (abs(location.lon) <= 180) IS NOT TRUE THEN 'longitude' END AS reason
FROM (SELECT *, unnest(map_keys(metrics)) AS metric_name,
             unnest(map_values(metrics)) AS metric_value FROM raw_events)
WHERE reason IS NOT NULL
UNION ALL
SELECT year, month, day, device_id, timestamp, NULL, NULL, 'no_metrics'
FROM raw_events WHERE coalesce(cardinality(metrics), 0) = 0
"""


def etl_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``REBUILT_DATES`` range from the raw table and summarize every partition."""
    target = create_unique_dir(spark, "readings")
    write_processed(load(spark, data_dir, "readings"), target)
    raw_events = load(spark, data_dir, "raw_events")
    backfilled_partitions = backfill(raw_events, target, *REBUILT_DATES)
    return (
        reports.summarize_partitions(scan_processed(spark, target))
        .join(
            backfilled_partitions.withColumn("rebuilt", F.lit(True)),
            DATE_PARTITION_COLUMNS,
            "left",
        )
        .fillna(False, "rebuilt")
    )


ETL_BACKFILL_SQL = f"""
WITH fresh AS (
    SELECT * FROM {sql.RAW_READINGS}
    WHERE event_timestamp::DATE BETWEEN '2025-12-30' AND '2026-01-01')
SELECT year, month, day, count(*) AS record_count, count(DISTINCT device_id) AS unique_devices,
       max(event_timestamp) AS last_event, rebuilt
FROM (SELECT *, true AS rebuilt FROM fresh
      UNION ALL SELECT *, false FROM readings ANTI JOIN fresh USING (year, month, day))
GROUP BY ALL
"""


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw events into the readings table and return the merge action for each key."""
    raw_events = load(spark, data_dir, "raw_events")
    readings = load(spark, data_dir, "readings")
    merged = upsert_readings(
        raw_events, create_unique_dir(spark, "readings"), seed=readings
    )
    return merged.select(
        *versions.READING_KEY, "metric_value", "processed_at", "action"
    )


READINGS_UPSERT_SQL = f"""
SELECT device_id, metric_name, event_timestamp, metric_value, processed_at,
       CASE WHEN bool_and(is_raw) OVER same_key THEN 'inserted'
            WHEN is_raw THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT *, false AS is_raw FROM readings UNION ALL SELECT *, true FROM {sql.RAW_READINGS})
WINDOW same_key AS (PARTITION BY device_id, metric_name, event_timestamp)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY processed_at DESC NULLS LAST, is_raw DESC, metric_value DESC)
"""


def readings_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated readings and return the resulting table."""
    return write_deduplicated(
        load(spark, data_dir, "readings"), create_unique_dir(spark, "readings")
    )


READINGS_DEDUPLICATION_SQL = """
SELECT * REPLACE (min(processed_at) AS processed_at), count(*) AS copies FROM readings GROUP BY ALL
"""


def table_maintenance_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five write stages on one catalog table and query its partition statistics after each."""
    raw_events = load(spark, data_dir, "raw_events")
    readings = load(spark, data_dir, "readings")
    since_year_start = between_days(date(AS_OF.year, 1, 1))
    historical_readings = readings.filter(~since_year_start)
    recent_readings = readings.filter(since_year_start)
    partition_path = row_partition_path(DATE_PARTITION_COLUMNS).alias("partition_path")
    aggregates = [
        *reports.volume_aggregates(),
        F.max("processed_at").alias("last_processed"),
    ]
    stage_stats = []
    with (
        temporary_folder(spark, "readings") as target,
        trial_database(spark) as database,
    ):

        def read_table() -> DataFrame:
            return spark.table(quote_identifier(database, PROCESSED_ZONE.table))

        stages = {
            "loaded": lambda: store_readings(
                historical_readings, target, "append", database
            ),
            "backfilled": lambda: backfill(
                raw_events, target, *REBUILT_DATES, database
            ),
            "appended": lambda: store_readings(
                recent_readings, target, "append", database
            ),
            "deduplicated": lambda: write_deduplicated(read_table(), target, database),
            "upserted": lambda: upsert_readings(
                raw_events, target, read_table(), database
            ),
        }
        for stage, run_stage in stages.items():
            run_stage()
            partition_stats = (
                read_table().groupBy(*DATE_PARTITION_COLUMNS).agg(*aggregates)
            )
            partition_stats = partition_stats.select(partition_path, "*").drop(
                *DATE_PARTITION_COLUMNS
            )
            registered_partitions = list_registered_partitions(
                spark, database, PROCESSED_ZONE.table
            )
            summary = registered_partitions.join(
                partition_stats, "partition_path", "left"
            ).fillna(0)
            stage_stats.append(
                materialize(summary.select(F.lit(stage).alias("stage"), "*"))
            )
    return reduce(DataFrame.union, stage_stats).withColumnRenamed(
        "record_count", "row_count"
    )


TABLE_STAGES_SQL = f"""
WITH raw AS (SELECT * FROM {sql.RAW_READINGS}),
fresh AS (SELECT * FROM raw WHERE event_timestamp::DATE BETWEEN '2025-12-30' AND '2026-01-01'),
loaded AS (SELECT * FROM readings WHERE year < '2026'),
backfilled AS (FROM fresh UNION ALL FROM loaded ANTI JOIN fresh USING (year, month, day)),
appended AS (FROM backfilled UNION ALL FROM readings WHERE year >= '2026'),
deduplicated AS (SELECT * REPLACE (min(processed_at) AS processed_at) FROM appended GROUP BY ALL),
upserted AS (
    SELECT DISTINCT ON (device_id, metric_name, event_timestamp) *
    FROM (FROM deduplicated UNION ALL FROM raw) ORDER BY processed_at DESC NULLS LAST)
SELECT stage, printf('year=%s/month=%s/day=%s', year, month, day) AS partition_path,
       count(*) AS row_count, count(DISTINCT device_id) AS unique_devices,
       max(processed_at) AS last_processed
FROM (SELECT 'loaded' AS stage, * FROM loaded
      UNION ALL SELECT 'backfilled', * FROM backfilled
      UNION ALL SELECT 'appended', * FROM appended
      UNION ALL SELECT 'deduplicated', * FROM deduplicated
      UNION ALL SELECT 'upserted', * FROM upserted)
GROUP BY ALL
"""


def raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and processed readings, counting missing, matching and differing keys per event date."""
    raw_events = load(spark, data_dir, "raw_events")
    readings = load(spark, data_dir, "readings")
    return versions.reconcile(raw_events, readings)


RAW_RECONCILIATION_SQL = f"""
WITH raw AS (
    SELECT device_id, metric_name, event_timestamp, list_sort(list(DISTINCT metric_value)) AS sent
    FROM {sql.RAW_READINGS} GROUP BY ALL),
processed AS (
    SELECT device_id, metric_name, event_timestamp, list_sort(list(DISTINCT metric_value)) AS kept
    FROM readings GROUP BY ALL)
SELECT event_timestamp::DATE AS event_date, count(*) FILTER (kept IS NULL) AS only_raw,
       count(*) FILTER (sent IS NULL) AS only_processed,
       count(*) FILTER (sent = kept) AS matching, count(*) FILTER (sent <> kept) AS differing
FROM raw FULL JOIN processed USING (device_id, metric_name, event_timestamp) GROUP BY ALL
"""


def device_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings into the device registry in three batches and return the registry."""
    path = create_unique_dir(spark, "registry")
    for readings in split_loads(load(spark, data_dir, "readings"), "processed_at", 3):
        summaries.update_registry(readings, path)
    return summaries.read_registry(spark, path)


DEVICE_REGISTRY_SQL = """
SELECT device_id, min(event_timestamp) OVER (PARTITION BY device_id) AS first_seen,
       event_timestamp AS last_seen, device_type, district, status, latitude, longitude
FROM readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_timestamp DESC, processed_at DESC NULLS LAST, device_type DESC NULLS LAST,
             district DESC NULLS LAST, status DESC NULLS LAST, latitude DESC, longitude DESC)
"""


def hourly_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly rollup from the readings, then refresh it incrementally with the raw events."""
    path = create_unique_dir(spark, "rollup")
    summaries.refresh_hourly_rollup(load(spark, data_dir, "readings"), path, "history")
    summaries.refresh_hourly_rollup(
        refined_readings(spark, data_dir), path, "new-events"
    )
    return summaries.read_hourly_rollup(spark, path)


HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', event_timestamp) AS hour_bucket, district, device_type, metric_name,
       count(*) AS sample_count, avg(metric_value) AS avg_value,
       min(metric_value) AS min_value, max(metric_value) AS max_value
FROM (SELECT * FROM readings UNION ALL SELECT * FROM {sql.RAW_READINGS})
WHERE isfinite(metric_value) GROUP BY ALL
"""
