"""Tests for the physical plan properties that keep queries efficient on large tables."""

import re
from datetime import timedelta

import pytest

from gaugeline import schemas
from gaugeline.jobs.intake import ingest_requests, to_raw_lines
from gaugeline.jobs.load import backfill, upsert_readings
from gaugeline.jobs.maintenance import write_deduplicated
from gaugeline.operators import (
    anomalies,
    deliveries,
    ingest,
    metrics,
    refine,
    reports,
    series,
    versions,
    volumes,
)
from gaugeline.plans import slicing
from gaugeline.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from gaugeline.sources import tables
from gaugeline.sources.tables import empty_table, scan_processed, write_processed
from tests.support import (
    NOW,
    make_batch,
    column,
    list_data_files,
    write_parquet_file,
    physical_plan,
    make_raw_event,
    make_reading,
    record,
    make_request,
    make_alarm_rule,
    sample,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Return a readings table with corrupt files in all but the latest two date partitions."""
    table_dir = tmp_path_factory.mktemp("history")
    rows = [
        make_reading(at=NOW - timedelta(days=n), value=v)
        for n in (0, 1, 9, 400)
        for v in (1, 2)
    ]
    write_processed(table(spark, rows), str(table_dir))
    for file in table_dir.glob("year=202[45]/*/*/*.parquet"):
        file.write_text("damaged on purpose for this test")
    return scan_processed(spark, str(table_dir))


@pytest.fixture
def batches(spark, tmp_path):
    return spark.read.parquet(
        write_parquet_file(tmp_path, [make_batch(1, [record()])], schemas.STREAM_BATCH)
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", physical_plan(df)))


@pytest.mark.parametrize(
    "report",
    [
        reports.device_overview,
        reports.district_metric_stats,
        reports.top_districts,
        reports.hourly_volume,
        reports.bucketed_average,
        reports.day_over_day,
        reports.hourly_latency,
        reports.processing_health,
        anomalies.zscore_anomalies,
        anomalies.spike_detection,
    ],
)
def test_reports_on_recent_days_prune_older_partitions(history, report):
    report(history, NOW).collect()


def test_daily_volume_scans_only_reported_partitions(history):
    assert column(reports.daily_volume(history, days=2), "day") == ["03", "02"]
    assert column(
        reports.daily_volume(history.filter("day <> '03'"), days=1), "day"
    ) == ["02"]


def test_joins_avoid_shuffling_on_skewed_date_or_series_keys(spark, history, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    samples = table(spark, [sample(NOW, 1)], schemas.METRIC_SAMPLE)
    matched_samples = metrics.match_samples_to_monitors(
        samples, table(spark, [make_alarm_rule()], schemas.ALARM_RULE), "alarm"
    )
    for joined in (
        matched_samples,
        volumes.heavy_hitter_devices(history.filter("year = '2026'")),
    ):
        assert (
            "BroadcastHashJoin" in physical_plan(joined) and count_shuffles(joined) == 0
        )


def test_ingest_backfill_and_upsert_do_not_checkpoint(spark, tmp_path, monkeypatch):
    raw = table(spark, [make_raw_event()], schemas.RAW_TABLE)
    monkeypatch.setattr(
        type(raw), "checkpoint", lambda _: pytest.fail("stored an extra copy")
    )
    requests = table(spark, [make_request(1, '{"device_id": "a"}')], schemas.REQUEST)
    assert ingest_requests(requests, str(tmp_path / "records")).count() == 1
    assert (
        backfill(raw, str(tmp_path / "readings"), NOW.date(), NOW.date()).count() == 1
    )
    assert (
        upsert_readings(
            raw, str(tmp_path / "merged"), table(spark, [make_reading()])
        ).count()
        == 1
    )


def test_device_day_average_reads_one_partition_and_three_columns(history):
    averages = reports.device_day_average(history, NOW.date())
    read_schema = (
        "ReadSchema: struct<device_id:string,metric_name:string,metric_value:double>"
    )
    assert read_schema in physical_plan(averages)
    assert averages.count() == 1


def test_baselines_are_broadcast_only_within_size_limit(history, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(anomalies.zscore_anomalies(history, NOW))
    assert "BroadcastHashJoin" in plan and "TakeOrderedAndProject" in plan
    settings(MAX_BROADCAST_BYTES_KEY, 10)
    assert "Broadcast" not in physical_plan(anomalies.zscore_anomalies(history, NOW))


@pytest.mark.parametrize("operator", [series.rolling_average, series.stuck_sensors])
def test_unskewed_series_are_shuffled_once(history, operator):
    assert count_shuffles(operator(history.filter("year = '2026'"))) == 1


def test_stuck_sensors_sorts_once_with_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(slicing, "_MAX_TASK_ROWS", 24)
    points = [(NOW + timedelta(minutes=n), value) for n in range(6) for value in (n, 7)]
    for device_count in (4, 20):
        rows = [
            make_reading(f"d{n}", ts, value=value)
            for n in range(device_count)
            for ts, value in points
        ]
        stuck = series.stuck_sensors(table(spark, rows))
        plan = physical_plan(stuck)
        assert "Aggregate" not in plan and plan.count("Sort ") == 1
        assert stuck.rdd.getNumPartitions() == device_count // 2
        assert (
            collect_tuples(stuck, "metric_value", "point_count")
            == [(7.0, 6)] * device_count
        )


def test_deduplicate_and_upsert_shuffle_once_and_write_few_files(
    spark, tmp_path, monkeypatch
):
    def spy_write(df, *args):
        shuffle_counts.append(count_shuffles(df))
        original_write(df, *args)

    original_write = tables.write_partitions
    shuffle_counts = []
    target = str(tmp_path / "readings")
    monkeypatch.setattr(tables, "write_partitions", spy_write)
    monkeypatch.setattr(slicing, "_MAX_TASK_ROWS", 50)
    rows = [
        make_reading(f"d{n}", NOW - timedelta(days=age))
        for n in range(30)
        for age in range(3)
    ]
    deduplicated = write_deduplicated(table(spark, rows * 2), target)
    assert column(deduplicated, "copies") == [2] * 90
    assert 3 < len(list_data_files(target)) <= 6
    merged = upsert_readings(
        table(spark, [make_raw_event("new")], schemas.RAW_TABLE), target, deduplicated
    )
    assert sorted(column(merged, "action")) == ["inserted"] + ["kept"] * 90
    assert shuffle_counts == [1, 1]


def test_deduplicate_partially_aggregates_hot_keys_before_shuffle(spark, settings):
    settings(MAX_GROUP_ROWS_KEY, 5)
    deduplicated = versions.deduplicate(
        table(spark, [make_reading()] * 20 + [make_reading("other")])
    )
    assert "partial_count" in physical_plan(deduplicated).rpartition("Exchange")[2]
    assert sorted(column(deduplicated, "copies")) == [1, 20]


def test_anti_join_from_empty_table_is_optimized_away(spark, history):
    existing = empty_table(spark, schemas.PROCESSED_TABLE)
    join_condition = existing["device_id"].eqNullSafe(history["device_id"])
    assert "Join" not in physical_plan(
        existing.join(history, join_condition, "left_anti")
    )


def test_landing_parses_json_once_without_shuffle_or_python_udf(batches):
    lines = to_raw_lines(
        ingest.stamp_processed_at(ingest.decode_records(batches)), "delivered_at"
    )
    plan = physical_plan(lines)
    assert count_shuffles(lines) == 0 and "Python" not in plan
    assert plan.count("parseJson") == 1


def test_filters_on_refined_readings_do_not_reparse_timestamps(spark, tmp_path):
    raw = spark.read.parquet(
        write_parquet_file(tmp_path, [make_raw_event()], schemas.RAW_TABLE)
    )
    report = reports.district_metric_stats(refine.refine(raw), NOW)
    assert physical_plan(report).count("regexp_replace") == 1


def test_shard_health_prunes_payload_column(batches, settings):
    settings("spark.sql.maxMetadataStringLength", 1000)
    scans = re.findall(
        r"ReadSchema: (.*)", physical_plan(deliveries.shard_health(batches))
    )
    assert scans and all(
        "sequence_number" in scan and "data" not in scan for scan in scans
    )
