"""Tests for streaming jobs covering restarts, late data and micro-batch replay after a crash."""

import json
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from gaugeline import schemas
from gaugeline.jobs.incremental import run_incremental_etl
from gaugeline.jobs.maintenance import compact_loaded_dates, write_deduplicated
from gaugeline.operators.baselines import zscore_baselines
from gaugeline.session import MAX_GROUP_ROWS_KEY
from gaugeline.sources.raw_zone import scan_raw_lines, write_raw_events
from gaugeline.sources.storage import write_note
from gaugeline.sources.tables import (
    create_file_stream_reader,
    read_table,
    scan_processed,
)
from gaugeline.streaming import aggregates, alerts, intake
from gaugeline.streaming.replay import replay, split_loads
from gaugeline.streaming.sinks import to_files, to_handler
from tests.streams import StreamHarness
from tests.support import (
    NAN,
    NOW,
    assert_same_rows,
    make_batch,
    column,
    list_data_files,
    write_parquet_file,
    make_event_line,
    make_job_event,
    write_raw_file,
    make_log_entry,
    at_minute,
    minutes,
    make_raw_event,
    make_reading,
    record,
    make_request,
    sample,
    table,
    collect_tuples,
)

DAY = timedelta(days=1)


def test_landing_skips_malformed_records_and_is_idempotent(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.STREAM_BATCH, intake.land_records)
    harness.run([make_batch(1, [record('{"n": 1}'), record("{"), None])])
    harness.run(
        [make_batch(2, [record('{"n": 1}'), record('{"n": 2}')], NOW - 30 * DAY)]
    )
    harness.repeat_last_batch()
    assert harness.run() == []

    landed = collect_tuples(scan_raw_lines(spark, harness.target), "month", "line")
    actual = sorted((month, json.loads(line)["n"]) for month, line in landed)
    assert actual == [("01", 1), ("12", 1), ("12", 2)]


def test_ignores_uncommitted_files_from_lost_executor(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.STREAM_BATCH, intake.land_records)
    harness.run([make_batch(1, [record()])])
    for task_dir in ("task_1_0001_m_000000", "_temporary/attempt_1_0001_m_000001_0"):
        write_raw_file(
            tmp_path / "target/_temporary/0" / task_dir, ['{"never": "committed"}']
        )
    assert scan_raw_lines(spark, harness.target).count() == 1
    harness.run([make_batch(2, [record()], NOW - DAY)])
    assert scan_raw_lines(spark, harness.target).count() == 2
    assert scan_raw_lines(spark, harness.target, NOW.date()).count() == 1


def test_batch_write_rejects_path_with_streaming_commit_log(spark, tmp_path):
    def start_query(batches, target, checkpoint):
        return to_files(batches, target, "parquet", [], checkpoint, None)

    harness = StreamHarness(spark, tmp_path, schemas.STREAM_BATCH, start_query)
    harness.run([make_batch(1, [record()])])
    with pytest.raises(ValueError, match="belongs to a streaming job"):
        write_raw_events(
            table(spark, [make_raw_event()], schemas.RAW_TABLE), harness.target
        )


def test_compacting_active_raw_zone_between_loads_creates_no_duplicates(
    spark, tmp_path, database
):
    def ingest_events(*devices: str, at=NOW - DAY) -> None:
        for device in devices:
            harness.run([make_batch(1, [record(make_event_line(device=device))], at)])

    def run_load() -> list[str]:
        run_incremental_etl(spark, harness.target, target, bookmark, database)
        return sorted(column(scan_processed(spark, target), "device_id"))

    harness = StreamHarness(spark, tmp_path, schemas.STREAM_BATCH, intake.land_records)
    target = str(tmp_path / "readings")
    bookmark = str(tmp_path / "bookmark")
    ingest_events("a", "b", "c")
    assert run_load() == list("abc")
    ingest_events("d", "e", at=NOW)
    report = compact_loaded_dates(spark, harness.target, bookmark, NOW.date())
    assert collect_tuples(report, "day", "files_before", "files_after") == [
        ("02", 3, 1)
    ]
    ingest_events("f")
    assert run_load() == list("abcdef") and len(list_data_files(harness.target)) == 4


def test_backlog_drain_resumes_in_order_after_crash(spark, tmp_path, monkeypatch):
    def start_query(batches, target, checkpoint):
        return intake.drain_records(
            batches, target, str(tmp_path / "log"), checkpoint, 2
        )

    def fail_on_second_chunk(spark, path, content):
        if path.endswith("done-2"):
            raise RuntimeError("a crash made up for this test")
        write_note(spark, path, content)

    harness = StreamHarness(spark, tmp_path, schemas.STREAM_BATCH, start_query)
    backlog = [
        make_batch(n, [record(), record("{")] * (n % 3), at_minute(-n))
        for n in range(1, 6)
    ]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="made up"):
        patch.setattr(intake, "write_note", fail_on_second_chunk)
        harness.run(backlog)
    harness.run([make_batch(6, None)])
    landed = read_table(spark, str(tmp_path / "log"), intake.LANDED_BATCH).drop(
        "shard_id"
    )
    expected = [(1, 3, 1), (2, 2, 2), (3, 2, 0), (4, 1, 1), (5, 1, 2), (6, 4, 0)]
    assert sorted(collect_tuples(landed)) == expected
    assert scan_raw_lines(spark, harness.target).count() == 6


def test_retrying_partial_load_appends_only_missing_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.RAW_TABLE, intake.load_readings)
    nan_event = make_raw_event(metrics={"tilt": NAN}, status=None)
    late_event = make_raw_event(at=NOW - DAY)
    harness.run([nan_event, late_event])
    initial_files = set(list_data_files(harness.target))
    harness.run([nan_event, nan_event, late_event, late_event])

    (file_to_delete,) = (
        set(list_data_files(f"{harness.target}/year=2026/month=01/day=02"))
        - initial_files
    )
    file_to_delete.unlink()
    for _ in range(2):
        harness.repeat_last_batch()
        assert (
            sorted(column(scan_processed(spark, harness.target), "day"))
            == ["02"] * 3 + ["03"] * 3
        )


def test_batch_jobs_can_maintain_the_table_between_loads(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.RAW_TABLE, intake.load_readings)
    harness.run([make_raw_event("twice")] * 2)
    write_deduplicated(scan_processed(spark, harness.target), harness.target)
    harness.run([make_raw_event("next")])
    assert sorted(column(scan_processed(spark, harness.target), "device_id")) == [
        "next",
        "twice",
    ]


def test_request_landing_adds_timestamps_and_skips_rejected_requests(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, schemas.REQUEST, intake.land_requests)
    harness.run(
        [
            make_request(1, '{"device_id": "a",\n"extra": [1]}'),
            make_request(2, "{}"),
            make_request(3, None),
        ]
    )
    timestamp = "2026-01-03T14:37:00.000000+00:00"
    assert list(
        map(json.loads, column(scan_raw_lines(spark, harness.target), "line"))
    ) == [
        {
            "device_id": "a",
            "extra": [1],
            "timestamp": timestamp,
            "processed_at": timestamp,
        }
    ]


def test_deduplicates_redeliveries_regardless_of_lateness(spark, tmp_path):
    def make_records(*sequence_numbers) -> list[dict]:
        return [
            record(number=number, key=f"at {index}")
            for index, number in enumerate(sequence_numbers)
        ]

    harness = StreamHarness(
        spark, tmp_path, schemas.STREAM_BATCH, intake.drop_redeliveries
    )
    harness.run(
        [make_batch(2, make_records("5")), make_batch(1, make_records(None, "5", "5"))]
    )
    harness.run([make_batch(3, None)])
    harness.run(
        [
            make_batch(4, make_records("5", "05"), NOW + 900 * DAY),
            make_batch(5, make_records("5"), shard="s2"),
        ]
    )
    harness.repeat_last_batch()
    first_deliveries = read_table(spark, harness.target, intake.FIRST_DELIVERY)
    assert sorted(
        collect_tuples(
            first_deliveries, "shard_id", "sequence_number", "batch_id", "partition_key"
        )
    ) == [
        ("s1", "05", 4, "at 1"),
        ("s1", "5", 1, "at 1"),
        ("s2", "5", 5, "at 0"),
    ]


def test_redelivery_lookup_reads_only_matching_key_range(spark, tmp_path, settings):
    settings(MAX_GROUP_ROWS_KEY, 4)
    harness = StreamHarness(
        spark, tmp_path, schemas.STREAM_BATCH, intake.drop_redeliveries
    )
    for batch_id in range(20):
        harness.run(
            [
                make_batch(
                    batch_id,
                    [record(number=f"{batch_id:02}{suffix}") for suffix in "ab"],
                )
            ]
        )
    index_files = list_data_files(f"{harness.checkpoint}/index/keys")
    assert [pq.read_metadata(file).num_rows for file in index_files] == [4] * 10
    for file in index_files:
        if "00a" not in pq.ParquetFile(file).read()["sequence_number"].to_pylist():
            file.write_text("damaged on purpose for this test")

    harness.run([make_batch(20, [record(number="00a"), record(number="20a")])])
    assert set(index_files) < set(list_data_files(f"{harness.checkpoint}/index/keys"))
    first_deliveries = read_table(spark, harness.target, intake.FIRST_DELIVERY)
    assert first_deliveries.count() == 41
    assert column(first_deliveries.filter("batch_id = 20"), "sequence_number") == [
        "20a"
    ]


def hourly_sample(number: int) -> dict:
    return sample(at_minute(60 * (number % 4)), number)


@pytest.mark.parametrize(
    ("job", "schema", "row"),
    [
        (aggregates.track_period_metrics, schemas.METRIC_SAMPLE, hourly_sample),
        (
            aggregates.track_sessions,
            schemas.PROCESSED_TABLE,
            lambda n: make_reading(f"d{n}"),
        ),
        (
            alerts.alert_on_spikes,
            schemas.PROCESSED_TABLE,
            lambda n: make_reading(f"d{n}"),
        ),
    ],
    ids=["metrics", "sessions", "spikes"],
)
def test_incremental_update_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, job, schema, row
):
    def list_bucket_files() -> set:
        return {
            file
            for file in list_data_files(tmp_path)
            if file.parent.name.startswith("bucket=")
        }

    harness = StreamHarness(spark, tmp_path, schema, job)
    harness.run([row(number) for number in range(20)])
    initial_files = list_bucket_files()
    harness.run([row(0)])
    unchanged_files = initial_files & list_bucket_files()
    assert len(initial_files) == len(list_bucket_files()) <= 2 * len(unchanged_files)
    for file in unchanged_files:
        file.write_text("damaged on purpose for this test")
    harness.run([row(0)])
    assert unchanged_files < list_bucket_files() and len(list_bucket_files()) == len(
        initial_files
    )


def test_late_samples_update_per_minute_aggregates(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, schemas.METRIC_SAMPLE, aggregates.track_period_metrics
    )
    harness.run(
        [
            sample(at_minute(minute), value)
            for minute, value in ((0, 7), (1, 0), (1, None), (2, 5))
        ]
    )
    harness.run([sample(at_minute(1.5), 100), sample(at_minute(1.5), 0)])
    harness.repeat_last_batch()
    result = read_table(spark, harness.target, aggregates.PERIOD_METRICS)
    assert_same_rows(
        collect_tuples(
            result, "period_start", "sample_count", "sum_value", "p99_value"
        ),
        [
            (at_minute(0), 1, 7.0, 7.0),
            (at_minute(1), 3, 100.0, 98.0),
            (at_minute(2), 1, 5.0, 5.0),
        ],
    )


def test_future_timestamp_does_not_cause_readings_to_be_dropped_as_late(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, schemas.PROCESSED_TABLE, aggregates.track_district_averages
    )
    harness.run(
        [make_reading(at=at_minute(1), district=None), make_reading(at=at_minute(1))]
    )
    harness.run([make_reading(at=at_minute(0) + 900 * DAY)])
    harness.run(
        [
            make_reading(at=at_minute(14), value=value, district=None)
            for value in (5, NAN)
        ]
    )
    harness.repeat_last_batch()
    assert_same_rows(
        collect_tuples(
            read_table(spark, harness.target, aggregates.DISTRICT_AVERAGES).drop(
                "metric_name"
            )
        ),
        [
            (at_minute(0), None, 2, 3.0, 5.0),
            (at_minute(0), "Alderwick", 1, 1.0, 1.0),
            (at_minute(0) + 900 * DAY, "Alderwick", 1, 1.0, 1.0),
        ],
    )


def test_long_running_query_updates_table_as_data_arrives(spark, tmp_path):
    def process_and_read_counts() -> list[tuple]:
        query.processAllAvailable()
        result = read_table(spark, target, aggregates.LOG_METRICS)
        return collect_tuples(result, "entry_count", "error_count")

    source = write_parquet_file(
        tmp_path / "inbox", [make_log_entry(NOW, None)], schemas.LOG_ENTRY
    )
    target = str(tmp_path / "target")
    checkpoint = str(tmp_path / "checkpoint")
    logs = create_file_stream_reader(spark, schemas.LOG_ENTRY).parquet(source)
    query = aggregates.track_log_metrics(
        logs, target, checkpoint, every=timedelta(seconds=0.1)
    )
    try:
        assert process_and_read_counts() == [(1, 0)]
        write_parquet_file(
            tmp_path / "inbox", [make_log_entry(NOW, "ERROR")], schemas.LOG_ENTRY
        )
        assert process_and_read_counts() == [(2, 1)]
    finally:
        query.stop()


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path):
    def collect_sessions() -> list[tuple]:
        return sorted(
            collect_tuples(
                aggregates.read_sessions(spark, harness.target).drop("device_id")
            )
        )

    harness = StreamHarness(
        spark, tmp_path, schemas.PROCESSED_TABLE, aggregates.track_sessions
    )
    harness.run(
        [make_reading(at=at_minute(minute)) for minute in (-50, -20, 40, 40, 70.01)]
    )
    isolated_session = (at_minute(70.01), at_minute(70.01), 1)
    assert collect_sessions() == [
        (at_minute(-50), at_minute(-20), 2),
        (at_minute(40), at_minute(40), 2),
        isolated_session,
    ]
    harness.run([make_reading(at=at_minute(10)), make_reading(at=at_minute(-30))])
    harness.repeat_last_batch()
    assert collect_sessions() == [(at_minute(-50), at_minute(40), 6), isolated_session]


@pytest.mark.usefixtures("either_size")
def test_spike_state_retains_last_ten_values_across_restarts_and_idle_batches(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, schemas.PROCESSED_TABLE, alerts.alert_on_spikes
    )
    harness.run(
        [
            make_reading(at=at_minute(n), value=v)
            for n, v in enumerate([1, 500, *[2] * 10, NAN])
        ]
    )
    harness.run([make_reading("other")])
    harness.run([make_reading(at=NOW + 90 * DAY, value=7)])
    harness.repeat_last_batch()
    spike_alerts = read_table(spark, harness.target, alerts.SPIKE_ALERT)
    assert sorted(collect_tuples(spike_alerts, "metric_value", "rolling_avg")) == [
        (7.0, 2.0),
        (500.0, 1.0),
    ]


def test_events_are_scored_against_a_fixed_baseline(spark, tmp_path):
    baselines = zscore_baselines(
        table(spark, [make_reading(value=value) for value in (-1, 0, 1)])
    )

    def start_query(raw, target, checkpoint):
        return alerts.score_events(raw, baselines, target, checkpoint)

    harness = StreamHarness(spark, tmp_path, schemas.RAW_TABLE, start_query)
    harness.run(
        [
            make_raw_event(metrics={"temperature": value, "new": 99})
            for value in (2, -2.5, NAN)
        ]
    )
    harness.run(
        [make_raw_event(device, metrics={"temperature": 9}) for device in ("d1", None)]
    )
    harness.repeat_last_batch()
    scored = read_table(spark, harness.target, alerts.SCORED_READING)
    assert sorted(column(scored, "z_score")) == [2.5, 9.0]


def test_job_failure_alerts_are_deduplicated(spark, tmp_path):
    def start_query(events, target, checkpoint):
        return alerts.alert_on_job_failures(events, "load", target, checkpoint)

    harness = StreamHarness(spark, tmp_path, schemas.JOB_EVENT, start_query)
    harness.run(
        [
            make_job_event(1, "FAILED"),
            make_job_event(1, "FAILED"),
            make_job_event(2, "RUNNING"),
        ]
    )
    harness.run([make_job_event(1, "FAILED"), make_job_event(3, "STOPPED")])
    assert sorted(
        column(read_table(spark, harness.target, alerts.JOB_ALERT), "event_id")
    ) == [1, 3]


def test_replay_delivers_rows_exactly_once_in_order_with_nulls_first(spark, tmp_path):
    times = [None, *(NOW + minutes(step // 2) for step in range(12))]
    readings = table(
        spark, [make_reading(value=n, processed_at=ts) for n, ts in enumerate(times)]
    )
    batches = [
        column(batch_df, "metric_value")
        for batch_df in split_loads(readings, "processed_at", 3)
    ]
    assert batches == [[0, 1, 2, 3, 4], [5, 6, 7, 8], [9, 10, 11, 12]]

    received_batches = []

    def collect_batch(batch_df, _):
        received_batches.append(sorted(column(batch_df, "metric_value")))

    for stream in replay(readings, "processed_at", 3):
        to_handler(stream, collect_batch, str(tmp_path), None).awaitTermination()
    assert received_batches == batches
