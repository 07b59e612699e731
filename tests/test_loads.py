"""Tests for jobs that write the readings and summary tables: reruns, late data, task failures."""

import os
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader

from gaugeline import schemas
from gaugeline.jobs import incremental, load, summaries
from gaugeline.jobs.incremental import read_run_log, run_incremental_etl
from gaugeline.jobs.maintenance import write_deduplicated
from gaugeline.operators import versions, volumes
from gaugeline.sources import storage
from gaugeline.sources.bookmark import Bookmark
from gaugeline.sources.tables import scan_processed, write_processed
from tests.support import (
    NAN,
    NOW,
    assert_same_rows,
    column,
    list_data_files,
    make_event_line,
    write_raw_file,
    minutes,
    physical_plan,
    make_raw_event,
    make_reading,
    table,
    collect_tuples,
)

DAY = timedelta(days=1)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "table")


def list_partitions(spark, database: str) -> list[str]:
    return sorted(
        column(
            spark.sql(f"SHOW PARTITIONS {database}.telemetry_processed"), "partition"
        )
    )


def test_full_load_reports_counts_registers_partitions_and_is_idempotent(
    spark, tmp_path, target, database
):
    lines = [
        make_event_line(metrics={"a": 1, "b": None}),
        make_event_line(at=NOW - 3 * DAY),
        "not JSON",
    ]
    source = write_raw_file(tmp_path / "raw", lines)
    (tmp_path / "raw/loose.json").write_text(make_event_line(metrics={}))

    for _ in range(2):
        assert load.run_etl(spark, source, target, database) == load.LoadCounts(4, 1, 2)
        assert spark.table(f"{database}.telemetry_processed").count() == 2
    assert list_partitions(spark, database) == [
        "year=2025/month=12/day=31",
        "year=2026/month=01/day=03",
    ]
    timestamp_metadata = (
        pq.read_metadata(list_data_files(target)[0]).row_group(0).column(5)
    )
    assert (timestamp_metadata.path_in_schema, timestamp_metadata.compression) == (
        "event_timestamp",
        "SNAPPY",
    )
    assert timestamp_metadata.statistics.has_min_max


def test_full_load_writes_nothing_without_valid_readings(
    spark, tmp_path, target, database
):
    source = write_raw_file(tmp_path / "raw", [make_event_line(device=None)])
    assert load.run_etl(spark, source, target, database) == load.LoadCounts(1, 1, 0)
    assert list_data_files(target) == []


def test_incremental_load_processes_each_file_exactly_once(
    spark, tmp_path, target, database
):
    def load_and_collect() -> list[tuple]:
        run_incremental_etl(spark, source, target, str(tmp_path / "bookmark"), database)
        return sorted(
            collect_tuples(
                spark.table(f"{database}.telemetry_processed"), "day", "device_id"
            )
        )

    two_days_ago = NOW - 2 * DAY
    source = write_raw_file(
        tmp_path / "raw",
        [make_event_line(device="first", at=two_days_ago)] * 2,
        two_days_ago,
    )
    assert load_and_collect() == load_and_collect() == [("01", "first")] * 2

    write_raw_file(
        tmp_path / "raw",
        [
            make_event_line(device="late", at=two_days_ago),
            make_event_line(device="new"),
        ],
    )
    assert load_and_collect() == [
        ("01", "first"),
        ("01", "first"),
        ("01", "late"),
        ("03", "new"),
    ]
    assert list_partitions(spark, database) == [
        "year=2026/month=01/day=01",
        "year=2026/month=01/day=03",
    ]


def test_incremental_load_lists_only_changed_partitions_and_ignores_file_age(
    spark, tmp_path, target, database, monkeypatch
):
    def run_load() -> load.LoadCounts:
        return run_incremental_etl(
            spark, str(raw_path), target, checkpoint, database, max_batch_files=2
        )

    def spy_unseen(self, folders):
        listed_days.append([folder[-2:] for folder in folders])
        return original_unseen(self, folders)

    raw_path = tmp_path / "the town's 100% zone"
    checkpoint = str(tmp_path / "bookmark")
    listed_days = []
    original_unseen = Bookmark.unseen
    monkeypatch.setattr(Bookmark, "unseen", spy_unseen)
    for days_ago in (0, 1, 2):
        write_raw_file(
            raw_path,
            [make_event_line(metrics={"a": 1, "b": None}), "not JSON"],
            NOW - days_ago * DAY,
        )
    assert run_load() == load.LoadCounts(6, 3, 3)
    assert run_load() == load.LoadCounts()

    existing_files = set(list_data_files(raw_path))
    write_raw_file(raw_path, [make_event_line()], NOW - DAY)
    os.utime((set(list_data_files(raw_path)) - existing_files).pop(), (1, 1))
    assert run_load() == load.LoadCounts(1, 0, 1)
    assert listed_days == [["01", "02", "03"], ["02"]]
    run_log = collect_tuples(read_run_log(spark, checkpoint))
    assert run_log == [(1, 3, 6, 3, 3, 1), (2, 0, 0, 0, 0, 0), (3, 1, 1, 0, 1, 1)]


def test_incremental_load_lists_small_files_on_executors(
    spark, tmp_path, target, database, monkeypatch
):
    def fail_on_driver_listing(*_, **__):
        pytest.fail("listed a folder outside a task")

    checkpoint = str(tmp_path / "bookmark")
    monkeypatch.setattr(storage, "folder_state", fail_on_driver_listing)
    monkeypatch.setattr(DataFrameReader, "load", fail_on_driver_listing)
    monkeypatch.setattr(DataFrameReader, "text", fail_on_driver_listing)
    for file_count in (3, 2):
        for _ in range(file_count):
            source = write_raw_file(
                tmp_path / "raw", [make_event_line(), "not JSON", " "]
            )
        run_incremental_etl(spark, source, target, checkpoint, database)
    assert collect_tuples(read_run_log(spark, checkpoint)) == [
        (1, 3, 6, 0, 3, 1),
        (2, 2, 4, 0, 2, 1),
    ]
    assert "Broadcast" not in physical_plan(
        Bookmark(spark, source, checkpoint).unseen([source])
    )


def test_retry_loads_and_logs_once_without_reading_other_partitions(
    spark, tmp_path, target, database, monkeypatch
):
    def load_and_crash(*args):
        load.load_events(*args)
        list_data_files(f"{target}/year=2026/month=01/day=02")[0].unlink()
        raise RuntimeError("a crash halfway through the commit, made up for this test")

    write_processed(table(spark, [make_reading(at=NOW - 400 * DAY)]), target)
    list_data_files(target)[0].write_text("damaged on purpose for this test")
    source = write_raw_file(
        tmp_path / "raw", [make_event_line(), make_event_line(at=NOW - DAY)] * 2
    )
    (tmp_path / "raw/loose.json").write_text(make_event_line())
    etl_args = (spark, source, target, str(tmp_path / "bookmark"), database)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made up"):
        patch.setattr(incremental, "load_events", load_and_crash)
        run_incremental_etl(*etl_args)

    assert run_incremental_etl(*etl_args) == load.LoadCounts(5, 0, 5)
    stored_df = spark.table(f"{database}.telemetry_processed").filter("year = '2026'")
    assert sorted(column(stored_df, "day")) == ["02"] * 2 + ["03"] * 3
    assert collect_tuples(read_run_log(spark, etl_args[3])) == [(1, 2, 5, 0, 5, 2)]


def test_catalog_table_is_refreshed_after_each_write_operation(
    spark, tmp_path, target, database
):
    def query_device_ids() -> list[str]:
        return sorted(
            column(spark.sql(f"FROM {database}.telemetry_processed"), "device_id")
        )

    def make_raw_df(device: str, days_ago: int):
        return table(
            spark, [make_raw_event(device, NOW - days_ago * DAY)] * 2, schemas.RAW_TABLE
        )

    load.run_etl(
        spark,
        write_raw_file(tmp_path / "a", [make_event_line(device="other")]),
        f"{target}0",
        database,
    )
    assert query_device_ids() == ["other"]
    load.run_etl(
        spark,
        write_raw_file(tmp_path / "b", [make_event_line(device="first")]),
        target,
        database,
    )
    assert query_device_ids() == ["first"] and list_data_files(f"{target}0")
    load.backfill(
        make_raw_df("filled", 0).union(make_raw_df("older", 1)),
        target,
        date.min,
        date.max,
        database,
    )
    assert query_device_ids() == ["filled", "filled", "older", "older"]
    write_deduplicated(scan_processed(spark, target), target, database)
    assert query_device_ids() == ["filled", "older"]
    load.upsert_readings(
        make_raw_df("merged", 1).union(make_raw_df("oldest", 2)),
        target,
        database=database,
    )
    assert query_device_ids() == ["filled", "merged", "older", "oldest"]


def test_backfill_overwrites_only_in_range_partitions_with_valid_readings(
    spark, target
):
    write_processed(
        table(
            spark, [make_reading("old", NOW - days_ago * DAY) for days_ago in range(3)]
        ),
        target,
    )
    unaffected_files = [
        file for file in list_data_files(target) if "day=02" not in str(file)
    ]
    events = [
        make_raw_event("new", NOW - DAY),
        make_raw_event("new", NOW),
        make_raw_event(None, NOW - 2 * DAY),
    ]

    for _ in range(2):
        raw_df = table(spark, events, schemas.RAW_TABLE)
        backfilled_partitions_df = load.backfill(
            raw_df, target, date(2026, 1, 1), date(2026, 1, 2)
        )
    assert collect_tuples(backfilled_partitions_df) == [("2026", "01", "02")]
    stored_rows = sorted(
        collect_tuples(scan_processed(spark, target), "day", "device_id")
    )
    assert stored_rows == [("01", "old"), ("02", "new"), ("03", "old")]
    assert set(unaffected_files) < set(list_data_files(target))


def test_upsert_keeps_latest_version_and_is_idempotent(spark, target):
    existing_rows = [
        make_reading("newer", processed_at=NOW + minutes(1)),
        make_reading("tied", value=9, processed_at=NOW),
        make_reading("unknown", processed_at=None),
        make_reading("other day", NOW - DAY),
    ]
    write_processed(table(spark, existing_rows), target)
    unaffected_files = list_data_files(f"{target}/year=2026/month=01/day=02")
    updates = [("newer", 2), ("tied", 2), ("unknown", 2), ("fresh", 2), ("fresh", NAN)]
    events = [
        make_raw_event(device, metrics={"temperature": v}, status="resent")
        for device, v in updates
    ]
    raw_df = table(spark, events, schemas.RAW_TABLE)

    assert dict(
        collect_tuples(load.upsert_readings(raw_df, target), "device_id", "action")
    ) == {
        "newer": "kept",
        "tied": "updated",
        "unknown": "updated",
        "fresh": "inserted",
    }
    load.upsert_readings(raw_df, target)
    assert_same_rows(
        collect_tuples(
            scan_processed(spark, target), "device_id", "metric_value", "status"
        ),
        [
            ("newer", 1.0, "active"),
            ("tied", 2.0, "resent"),
            ("unknown", 2.0, "resent"),
            ("fresh", NAN, "resent"),
            ("other day", 1.0, "active"),
        ],
    )
    assert list_data_files(f"{target}/year=2026/month=01/day=02") == unaffected_files


def test_in_place_deduplication_keeps_earliest_record(spark, target):
    duplicates = [
        make_reading(value=NAN, district=None, processed_at=ts)
        for ts in (None, NOW + DAY, NOW)
    ]
    write_processed(
        table(spark, [*duplicates, make_reading(value=2, processed_at=None)]), target
    )

    deduplicated_df = write_deduplicated(scan_processed(spark, target), target)
    assert_same_rows(
        collect_tuples(deduplicated_df, "metric_value", "processed_at", "copies"),
        [(NAN, NOW, 3), (2.0, None, 1)],
    )
    assert column(
        write_deduplicated(scan_processed(spark, target), target), "copies"
    ) == [1, 1]


def test_reconciliation_compares_sets_of_values(spark):
    values_by_device = {
        "only raw": ([1, 1], []),
        "only processed": ([], [1, 2]),
        "matching": ([1], [1, 1]),
        "matching, not a number": ([NAN], [NAN]),
        "matching, several": ([1, 2, NAN], [NAN, 2, 2, 1]),
        "differing": ([1], [1, 2]),
        "differing in between": ([1, 2, 4], [1, 3, 4]),
    }
    events, readings = [], []
    for device, (raw_values, processed_values) in values_by_device.items():
        events += [
            make_raw_event(device, metrics={"temperature": value})
            for value in raw_values
        ]
        readings += [make_reading(device, value=value) for value in processed_values]
    report_df = versions.reconcile(
        table(spark, events, schemas.RAW_TABLE), table(spark, readings)
    )
    assert collect_tuples(report_df) == [(NOW.date(), 1, 1, 3, 2)]


def test_quarantine_partitions_by_arrival_date_and_is_idempotent(spark, target):
    raw_df = table(
        spark,
        [make_raw_event(None, NOW - 9 * DAY), make_raw_event()],
        schemas.RAW_TABLE,
    )
    load.quarantine(raw_df, target)
    assert collect_tuples(load.quarantine(raw_df, target), "day", "reason") == [
        ("03", "device_id")
    ]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for this test")

    events = [make_raw_event(f"d{i:02}") for i in range(20)]
    raw_df = table(spark, events, schemas.RAW_TABLE).mapInArrow(
        fail_first_attempt, schemas.RAW_TABLE
    )
    load.upsert_readings(raw_df, target)
    stored_device_ids = sorted(column(scan_processed(spark, target), "device_id"))
    assert stored_device_ids == [event["device_id"] for event in events]


def test_registry_keeps_latest_state_regardless_of_load_order(spark, target):
    latest_rows = [make_reading(status=None, district="Moved"), make_reading("d2")]
    late_arrivals = [
        make_reading(at=NOW - DAY, processed_at=NOW + DAY),
        make_reading(processed_at=None),
    ]
    for rows in (latest_rows, late_arrivals, late_arrivals):
        summaries.update_registry(table(spark, rows), target)
    registry_df = summaries.read_registry(spark, target).orderBy("device_id")
    assert collect_tuples(
        registry_df, "first_seen", "last_seen", "district", "status"
    ) == [
        (NOW - DAY, NOW, "Moved", None),
        (NOW, NOW, "Alderwick", "active"),
    ]
    stale_dfs = [
        summaries.stale_in_registry(spark, target, NOW + minutes(n)) for n in (30, 31)
    ]
    assert [df.count() for df in stale_dfs] == [0, 2]


def test_rollup_refresh_is_idempotent_per_load(spark, target):
    first_load = [
        make_reading(value=1, district=None),
        make_reading(value=NAN, district=None),
    ]
    second_load = [make_reading(value=4, district=None)] * 2 + [
        make_reading(at=NOW - 40 * DAY, value=7)
    ]
    for load_id, rows in (
        ("first", first_load),
        ("second", second_load),
        ("second", second_load),
    ):
        summaries.refresh_hourly_rollup(table(spark, rows), target, load_id)
    rollup_df = summaries.read_hourly_rollup(spark, target).orderBy("hour_bucket")
    assert collect_tuples(
        rollup_df, "district", "sample_count", "avg_value", "min_value", "max_value"
    ) == [
        ("Alderwick", 1, 7.0, 7.0, 7.0),
        (None, 3, 3.0, 1.0, 4.0),
    ]
    list_data_files(f"{target}/month=2025-11")[0].write_text(
        "damaged on purpose for this test"
    )
    weekly_stats_df = summaries.district_stats_from_rollup(spark, target, NOW)
    assert collect_tuples(weekly_stats_df) == [
        (None, "air_station", "temperature", 3.0, 1.0, 4.0, 3)
    ]


def test_stored_sketches_count_distinct_devices_over_date_range(spark, target):
    for days_ago, devices in enumerate([["", "a", "a"], ["a", "b"], ["c"]]):
        rows = [make_reading(device, NOW - days_ago * DAY) for device in devices]
        summaries.store_device_sketches(table(spark, rows), target)
    sketches_df = summaries.read_device_sketches(spark, target)
    assert collect_tuples(
        volumes.devices_between(sketches_df, date(2026, 1, 2), date(2026, 1, 3))
    ) == [(3,)]
