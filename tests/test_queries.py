"""Test built-in queries against reference SQL on sample data, nulls, duplicates and empty input."""

import pyarrow.parquet as pq
import pytest

from gaugeline.queries import (
    anomalies,
    devices,
    intake,
    lake,
    loads,
    models,
    monitoring,
    reports,
    spatial,
    streams,
)
from gaugeline.sources.snapshot import TABLES, table_path
from tests.support import assert_matches_sql, data_dir, edge_case_data_dir

SQL_BY_QUERY = {
    intake.request_ingestion: intake.REQUEST_INGESTION_SQL,
    intake.encode_records: intake.ENCODE_RECORDS_SQL,
    intake.decode_records: intake.DECODE_RECORDS_SQL,
    intake.batch_landing: intake.BATCH_LANDING_SQL,
    intake.shard_health: intake.SHARD_HEALTH_SQL,
    lake.raw_table_scan: lake.RAW_TABLE_SCAN_SQL,
    lake.raw_schema_crawl: lake.RAW_SCHEMA_CRAWL_SQL,
    lake.flat_payload_recovery: lake.FLAT_PAYLOAD_RECOVERY_SQL,
    lake.late_arrival_profile: lake.LATE_ARRIVAL_PROFILE_SQL,
    lake.catalog_partitions: lake.CATALOG_PARTITIONS_SQL,
    lake.catalog_describe: lake.CATALOG_DESCRIBE_SQL,
    lake.result_export: lake.RESULT_EXPORT_SQL,
    loads.refined_readings: loads.REFINED_READINGS_SQL,
    loads.etl_full_load: loads.LOADED_READINGS_SQL,
    loads.etl_incremental: loads.LOADED_READINGS_SQL,
    loads.etl_run_log: loads.ETL_RUN_LOG_SQL,
    loads.etl_quality_counts: loads.ETL_QUALITY_COUNTS_SQL,
    loads.etl_quarantine: loads.ETL_QUARANTINE_SQL,
    loads.etl_backfill: loads.ETL_BACKFILL_SQL,
    loads.readings_upsert: loads.READINGS_UPSERT_SQL,
    loads.readings_deduplication: loads.READINGS_DEDUPLICATION_SQL,
    loads.table_maintenance_cycle: loads.TABLE_STAGES_SQL,
    loads.raw_reconciliation: loads.RAW_RECONCILIATION_SQL,
    loads.device_registry_upsert: loads.DEVICE_REGISTRY_SQL,
    loads.hourly_rollup_refresh: loads.HOURLY_ROLLUP_SQL,
    reports.processed_row_count: reports.PROCESSED_ROW_COUNT_SQL,
    reports.device_summary: reports.DEVICE_SUMMARY_SQL,
    reports.device_overview: reports.DEVICE_OVERVIEW_SQL,
    reports.district_metric_stats: reports.DISTRICT_METRIC_STATS_SQL,
    reports.district_heatmap: reports.DISTRICT_HEATMAP_SQL,
    reports.raw_to_district_report: reports.RAW_TO_DISTRICT_REPORT_SQL,
    reports.top_districts: reports.TOP_DISTRICTS_SQL,
    reports.hourly_volume: reports.HOURLY_VOLUME_SQL,
    reports.bucketed_average: reports.BUCKETED_AVERAGE_SQL,
    reports.day_over_day: reports.DAY_OVER_DAY_SQL,
    reports.device_day_average: reports.DEVICE_DAY_AVERAGE_SQL,
    reports.hourly_latency: reports.HOURLY_LATENCY_SQL,
    reports.processing_health: reports.PROCESSING_HEALTH_SQL,
    reports.daily_volume: reports.DAILY_VOLUME_SQL,
    reports.missing_hours: reports.MISSING_HOURS_SQL,
    reports.district_coverage: reports.DISTRICT_COVERAGE_SQL,
    reports.heavy_hitter_devices: reports.HEAVY_HITTER_DEVICES_SQL,
    devices.stale_devices: devices.STALE_DEVICES_SQL,
    devices.device_health_report: devices.DEVICE_HEALTH_REPORT_SQL,
    devices.device_outages: devices.DEVICE_OUTAGES_SQL,
    devices.device_state_history: devices.DEVICE_STATE_HISTORY_SQL,
    devices.stuck_sensors: devices.STUCK_SENSORS_SQL,
    devices.rolling_average: devices.ROLLING_AVERAGE_SQL,
    devices.series_resample: devices.SERIES_RESAMPLE_SQL,
    devices.time_weighted_totals: devices.TIME_WEIGHTED_TOTALS_SQL,
    devices.event_wide_table: devices.EVENT_TABLE_SQL,
    devices.sensor_drift: devices.SENSOR_DRIFT_SQL,
    devices.metric_correlation: devices.METRIC_CORRELATION_SQL,
    anomalies.zscore_anomalies: anomalies.ZSCORE_ANOMALIES_SQL,
    anomalies.zscore_anomalies_year: anomalies.ZSCORE_ANOMALIES_YEAR_SQL,
    anomalies.spike_detection: anomalies.SPIKE_DETECTION_SQL,
    anomalies.seasonal_anomalies: anomalies.SEASONAL_ANOMALIES_SQL,
    anomalies.clipped_baselines: anomalies.CLIPPED_BASELINES_SQL,
    spatial.geo_grid_heatmap: spatial.GEO_GRID_HEATMAP_SQL,
    spatial.neighbour_deviation: spatial.NEIGHBOUR_DEVIATION_SQL,
    spatial.sensor_site_clusters: spatial.SENSOR_SITES_SQL,
    spatial.air_traffic_fusion: spatial.AIR_TRAFFIC_SQL,
    spatial.district_repair: spatial.DISTRICT_REPAIRS_SQL,
    spatial.anomaly_incidents: spatial.ANOMALY_INCIDENTS_SQL,
    monitoring.period_sum: monitoring.PERIOD_SUM_SQL,
    monitoring.period_percentile: monitoring.PERIOD_PERCENTILE_SQL,
    monitoring.ops_dashboard: monitoring.OPS_DASHBOARD_SQL,
    monitoring.intake_dashboard: monitoring.INTAKE_DASHBOARD_SQL,
    monitoring.log_error_counts: monitoring.LOG_ERROR_COUNTS_SQL,
    monitoring.log_write_counts: monitoring.LOG_WRITE_COUNTS_SQL,
    monitoring.threshold_alarm: monitoring.THRESHOLD_ALARM_SQL,
    monitoring.lag_alarm: monitoring.LAG_ALARM_SQL,
    monitoring.stall_alarm: monitoring.STALL_ALARM_SQL,
    monitoring.alarm_notifications: monitoring.ALARM_NOTIFICATIONS_SQL,
    monitoring.alarm_status: monitoring.ALARM_STATUS_SQL,
    monitoring.alarm_incidents: monitoring.ALARM_INCIDENTS_SQL,
    monitoring.job_failure_alerts: monitoring.JOB_FAILURE_ALERTS_SQL,
    monitoring.job_run_history: monitoring.JOB_RUN_HISTORY_SQL,
    streams.stream_landing: streams.STREAM_LANDING_SQL,
    streams.stream_backlog_drain: streams.LANDED_BATCHES_SQL,
    streams.requests_to_readings: streams.REQUESTS_TO_READINGS_SQL,
    streams.stream_deduplication: streams.FIRST_DELIVERIES_SQL,
    streams.stream_period_metrics: streams.MINUTE_METRICS_SQL,
    streams.stream_alarms: streams.ALARM_CHANGES_SQL,
    streams.stream_log_metrics: streams.LOG_METRICS_SQL,
    streams.stream_district_averages: streams.DISTRICT_AVERAGES_SQL,
    streams.stream_device_sessions: streams.DEVICE_SESSIONS_SQL,
    streams.stream_spike_alerts: streams.SPIKE_ALERTS_SQL,
    streams.stream_zscore_scoring: streams.SCORED_EVENTS_SQL,
    streams.stream_job_alerts: streams.DISTINCT_JOB_ALERTS_SQL,
}

# Queries that return rows for empty input, or whose plan depends on runtime statistics.
EMPTY_TABLE_QUERIES = [
    loads.etl_full_load,
    loads.etl_quality_counts,
    loads.etl_backfill,
    reports.processed_row_count,
    reports.missing_hours,
    reports.daily_volume,
    devices.rolling_average,
    anomalies.clipped_baselines,
    spatial.sensor_site_clusters,
    monitoring.alarm_status,
    streams.stream_alarms,
    streams.requests_to_readings,
]
MODEL_QUERIES = [
    models.district_forecast,
    models.device_profile_clusters,
    models.degraded_event_classifier,
    models.multivariate_anomalies,
    models.level_shift_detection,
]


@pytest.fixture(scope="module")
def empty_snapshot(tmp_path_factory) -> str:
    """Create a snapshot in which every table is empty except alarm_rules and chart_series."""
    snapshot_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        source_table = pq.read_table(table_path(data_dir("sf0.001"), name))
        output_table = (
            source_table
            if name in ("alarm_rules", "chart_series")
            else source_table.slice(0, 0)
        )
        pq.write_table(output_table, table_path(snapshot_dir, name))
    return snapshot_dir


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql(spark, query):
    snapshot = data_dir("sf0.01")
    assert assert_matches_sql(query(spark, snapshot), snapshot, SQL_BY_QUERY[query]) > 0


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_nulls_and_duplicates(spark, query):
    snapshot = edge_case_data_dir()
    assert_matches_sql(query(spark, snapshot), snapshot, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", EMPTY_TABLE_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_snapshot, query):
    assert_matches_sql(
        query(spark, empty_snapshot), empty_snapshot, SQL_BY_QUERY[query]
    )


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_models_return_no_rows_on_empty_tables(spark, empty_snapshot, query):
    assert query(spark, empty_snapshot).isEmpty()


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "query",
    [anomalies.zscore_anomalies, devices.sensor_drift, monitoring.alarm_notifications],
)
def test_matches_sql_with_broadcast_joins_disabled(spark, query):
    snapshot = data_dir("sf0.001")
    assert assert_matches_sql(query(spark, snapshot), snapshot, SQL_BY_QUERY[query]) > 0
