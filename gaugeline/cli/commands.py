"""Registry of CLI commands. Add a function to ``SECTIONS`` to expose it as a command."""

from collections.abc import Callable

from gaugeline import presets
from gaugeline.jobs import audit, incremental, intake, load, maintenance, summaries
from gaugeline.models import degradation, forecast, level_shifts, multivariate, profiles
from gaugeline.operators import (
    alarms,
    anomalies,
    baselines,
    coverage,
    deliveries,
    devices,
    fusion,
    job_events,
    logs,
    metrics,
    raw_profile,
    refine,
    reports,
    series,
    service_metrics,
    spatial,
    trends,
    versions,
    volumes,
)
from gaugeline.sources import catalog
from gaugeline.streaming import aggregates, alerts
from gaugeline.streaming import alarms as live_alarms
from gaugeline.streaming import intake as live_intake

SECTIONS: dict[str, list[Callable]] = {
    "intake": [
        intake.ingest_requests,
        intake.land_batches,
        deliveries.shard_health,
    ],
    "loads": [
        load.run_etl,
        incremental.run_incremental_etl,
        incremental.read_run_log,
        load.store_readings,
        load.backfill,
        load.upsert_readings,
        load.quarantine,
        refine.quality_counts,
        versions.reconcile,
        maintenance.write_deduplicated,
        maintenance.write_repaired_districts,
        maintenance.compact_raw_zone,
        maintenance.compact_loaded_dates,
    ],
    "lake": [
        catalog.register_tables,
        catalog.describe_table,
        catalog.partition_counts,
        catalog.run_sql,
        audit.audit_lake,
        raw_profile.crawl_fields,
        raw_profile.recover_flat_payloads,
        raw_profile.late_arrival_profile,
    ],
    "summary tables": [
        summaries.update_registry,
        summaries.read_registry,
        summaries.stale_in_registry,
        summaries.refresh_hourly_rollup,
        summaries.read_hourly_rollup,
        summaries.district_stats_from_rollup,
        summaries.store_device_sketches,
        volumes.active_devices,
        volumes.devices_between,
    ],
    "reports": [
        reports.processed_row_count,
        reports.device_overview,
        reports.device_summary,
        reports.district_metric_stats,
        reports.district_heatmap,
        reports.top_districts,
        reports.hourly_volume,
        reports.bucketed_average,
        reports.day_over_day,
        reports.device_day_average,
        reports.hourly_latency,
        reports.processing_health,
        reports.daily_volume,
        reports.series_inventory,
        coverage.missing_hours,
        coverage.district_coverage,
        volumes.latency_quantiles,
        volumes.heavy_hitter_devices,
        spatial.geo_grid_heatmap,
        trends.metric_correlation,
    ],
    "devices and series": [
        devices.stale_devices,
        devices.device_health_report,
        devices.device_outages,
        devices.device_state_history,
        series.rolling_average,
        series.resample,
        series.time_weighted_totals,
        versions.event_table,
        series.stuck_sensors,
        trends.sensor_drift,
        spatial.neighbour_deviation,
        spatial.sensor_sites,
        fusion.pair_nearby,
    ],
    "anomalies and models": [
        baselines.zscore_baselines,
        baselines.clipped_baselines,
        anomalies.zscore_anomalies,
        anomalies.zscore_anomalies_year,
        anomalies.seasonal_anomalies,
        anomalies.spike_detection,
        spatial.anomaly_incidents,
        multivariate.multivariate_anomalies,
        level_shifts.level_shifts,
        forecast.district_forecast,
        profiles.profile_clusters,
        degradation.train_degradation_model,
        degradation.score_degradation,
    ],
    "monitoring": [
        presets.standard_dashboard,
        presets.standard_alarms,
        service_metrics.intake_samples,
        metrics.dashboard_lines,
        metrics.period_sum,
        metrics.period_percentile,
        metrics.approx_period_percentiles,
        logs.log_error_counts,
        logs.log_write_counts,
        logs.error_templates,
        alarms.alarm_states,
        alarms.alarm_notifications,
        alarms.alarm_status,
        alarms.alarm_incidents,
        job_events.job_failure_alerts,
        job_events.job_run_history,
    ],
    "streams": [
        live_intake.land_requests,
        live_intake.land_records,
        live_intake.drain_records,
        live_intake.load_readings,
        live_intake.drop_redeliveries,
        aggregates.track_period_metrics,
        aggregates.track_log_metrics,
        aggregates.track_district_averages,
        aggregates.track_sessions,
        aggregates.read_sessions,
        alerts.alert_on_spikes,
        alerts.score_events,
        alerts.alert_on_job_failures,
        live_alarms.watch_alarms,
        live_alarms.send_heartbeat,
    ],
}


def command_name(function: Callable) -> str:
    """Return the CLI command name for a function."""
    return function.__name__.replace("_", "-")
