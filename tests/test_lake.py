"""Tests for the catalog, lake audit, exports and shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from gaugeline import schemas
from gaugeline.jobs.audit import audit_lake
from gaugeline.queries import lake
from gaugeline.sources import catalog, export, storage
from gaugeline.sources.raw_zone import scan_raw_table
from gaugeline.sources.tables import write_processed
from gaugeline.streaming.intake import land_records
from tests.streams import StreamHarness
from tests.support import (
    INF,
    NAN,
    NOW,
    assert_same_rows,
    make_batch,
    data_dir,
    list_data_files,
    make_event_line,
    write_raw_file,
    minutes,
    make_reading,
    record,
    run_sql,
    table,
    collect_tuples,
)


def test_partitions_are_visible_after_registration(spark, tmp_path, database):
    def get_partition_counts() -> list[tuple]:
        counts_df = catalog.partition_counts(spark, database, "telemetry_processed")
        return collect_tuples(counts_df, "partition_path", "row_count")

    root = str(tmp_path / "the town's lake")
    catalog.register_tables(spark, database, root)
    write_processed(
        table(spark, [make_reading()] * 2), catalog.PROCESSED_ZONE.path(root)
    )
    assert get_partition_counts() == []
    for _ in range(2):
        catalog.register_tables(spark, database, root)
        assert get_partition_counts() == [("year=2026/month=01/day=03", 2)]


def test_registers_partitions_written_by_stream(spark, tmp_path, database):
    harness = StreamHarness(spark, tmp_path, schemas.STREAM_BATCH, land_records)
    catalog.create_database(spark, database)
    for batch_count in (1, 2):
        harness.run([make_batch(batch_count, [record(make_event_line())])])
        catalog.register_table(
            spark, catalog.RAW_ZONE, database, "landed", harness.target
        )
        counts_df = catalog.partition_counts(spark, database, "landed")
        assert collect_tuples(counts_df) == [
            ("landed", "year=2026/month=01/day=03", batch_count)
        ]


def test_sql_resolves_raw_and_processed_tables_by_name(spark, tmp_path, database):
    write_raw_file(Path(catalog.RAW_ZONE.path(str(tmp_path))), [make_event_line()])
    write_processed(
        table(spark, [make_reading(value=3)]),
        catalog.PROCESSED_ZONE.path(str(tmp_path)),
    )
    query = """
        SELECT metrics['temperature'] + metric_value
        FROM telemetry_raw JOIN telemetry_processed USING (device_id, month) WHERE month = '01'"""
    assert collect_tuples(catalog.run_sql(spark, str(tmp_path), query, database)) == [
        (4.0,)
    ]
    assert spark.catalog.currentDatabase() == "default"


def test_sql_matches_raw_scan_on_malformed_lines(spark, tmp_path, database):
    # The malformed lines are synthetic test data.
    valid_line = make_event_line()
    root = str(tmp_path)
    lines = [
        valid_line,
        f"[{valid_line},{valid_line}]",
        f"{valid_line} junk",
        valid_line.replace('"', "'"),
        "",
        "{}\r{}",
    ]
    raw_path = write_raw_file(
        Path(catalog.RAW_ZONE.path(root)),
        [*lines, make_event_line(metrics={"a": "NaN"})],
    )
    sql_df = catalog.run_sql(spark, root, "FROM telemetry_raw", database)
    assert_same_rows(
        collect_tuples(sql_df), collect_tuples(scan_raw_table(spark, raw_path))
    )
    assert collect_tuples(audit_lake(spark, root, database), "row_count")[0] == (6,)
    partition_columns_df = catalog.describe_table(
        spark, database, "telemetry_raw"
    ).filter("is_partition")
    assert collect_tuples(partition_columns_df, "col_name", "position") == [
        ("year", 8),
        ("month", 9),
        ("day", 10),
    ]


def test_register_table_refuses_to_replace_managed_table(spark, tmp_path, database):
    catalog.create_database(spark, database)
    spark.range(1).write.saveAsTable(f"{database}.theirs")
    with pytest.raises(ValueError, match="no external table"):
        catalog.register_table(
            spark, catalog.PROCESSED_ZONE, database, "theirs", str(tmp_path)
        )
    assert spark.table(f"{database}.theirs").count() == 1


def test_catalog_describe_cleans_up_files_and_databases(spark):
    def list_files_and_databases() -> tuple:
        files = Path(storage.get_shared_dir(spark)).rglob("*.parquet")
        return set(files), collect_tuples(spark.sql("SHOW DATABASES"))

    initial_state = list_files_and_databases()
    assert lake.catalog_describe(spark, data_dir("sf0.001")).count() == 13
    assert list_files_and_databases() == initial_state


def test_audit_reports_missing_tables_and_data_and_counts_all_files(
    spark, tmp_path, database
):
    root = str(tmp_path)
    for _ in range(12):
        write_raw_file(Path(catalog.RAW_ZONE.path(root)), [make_event_line()] * 2)
    assert collect_tuples(audit_lake(spark, root, database)) == [
        ("raw", "telemetry_raw", False, True, 12, 0),
        ("processed", "telemetry_processed", False, False, 0, 0),
    ]
    catalog.register_tables(spark, database, root)
    assert collect_tuples(audit_lake(spark, root, database)) == [
        ("raw", "telemetry_raw", True, True, 12, 24),
        ("processed", "telemetry_processed", True, False, 0, 0),
    ]


def test_restored_lake_matches_snapshot_row_counts(spark):
    snapshot_dir = data_dir("sf0.001")
    row_counts = [
        run_sql(snapshot_dir, f"FROM {name}").num_rows
        for name in ("raw_events", "readings")
    ]
    audit_rows = collect_tuples(
        lake.lake_audit(spark, snapshot_dir), "table_exists", "has_data", "row_count"
    )
    assert audit_rows == [(True, True, count) for count in row_counts]


def test_compaction_preserves_line_and_byte_counts(spark):
    snapshot_dir = data_dir("sf0.001")
    expected = run_sql(
        snapshot_dir,
        """SELECT strftime(landed_at, '%d'), count(DISTINCT file_id), 1, count(*),
                  sum(strlen(line))::BIGINT FROM raw_lines GROUP BY 1""",
    )
    report_df = lake.raw_zone_compaction(spark, snapshot_dir).drop("year", "month")
    assert_same_rows(
        collect_tuples(report_df), list(zip(*expected.to_pydict().values()))
    )


def test_csv_export_round_trips(spark, tmp_path):
    districts = [
        None,
        "",
        " padded ",
        'a,"b"',
        '""',
        "a\nb",
        "a\r\nb",
        "back\\",
        "#1",
        "Grå",
        "null",
    ]
    values = [NAN, INF, -INF, 0.1 + 0.2, 1e-300]
    rows = [
        make_reading(
            f"d{n}", NOW + minutes(n / 7), values[n % len(values)], district=district
        )
        for n, district in enumerate(districts)
    ]
    source_df = table(spark, rows).select(
        "district", "device_id", "metric_value", "event_timestamp"
    )
    path = str(tmp_path / "result")
    export.export_result(source_df, path)

    reloaded_df = export.read_result(spark, path, source_df.schema)
    assert_same_rows(
        collect_tuples(reloaded_df), collect_tuples(source_df), tolerance=0
    )
    headers = {
        file.read_bytes().split(b"\n")[0].decode() for file in list_data_files(path)
    }
    assert headers == {",".join(source_df.columns)}


def test_temporary_folder_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with storage.temporary_folder(spark, "scratch") as path:
        assert Path(path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        (Path(path) / "file").touch()
    assert Path(path).parent.is_dir() and not Path(path).exists()


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(mock_spark)
