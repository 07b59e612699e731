"""Tests for raw zone reads, profiling and compaction. Malformed lines are synthetic test data."""

from datetime import date, timedelta

from gaugeline import schemas
from gaugeline.functions.partitions import date_partition_values
from gaugeline.jobs.maintenance import compact_raw_zone
from gaugeline.operators import raw_profile
from gaugeline.sources.raw_zone import scan_raw_lines, scan_raw_table
from tests.support import (
    NOW,
    column,
    list_data_files,
    collect_dicts,
    make_event_line,
    write_raw_file,
    make_raw_event,
    table,
    collect_tuples,
)

DAY = timedelta(days=1)


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    lines = [
        '{"device_id": 7, "status": {"a":true}, "checksum": [1], "metrics": {"a": 1, "b": null}}',
        '{"metrics": {"a": 1, "b": "12.5", "c": 2}, "location": "here", "device_id": "x"}',
        '{"metrics": [1], "location": {"lat": "1", "lon": 2, "district": 3}, "device_id": "y"}',
        '{"metrics": {"a": {"b": 1}}, "location": [{"lat": 1}], "device_id": "z", "status": null}',
    ]
    events = scan_raw_table(spark, write_raw_file(tmp_path, lines))
    assert collect_tuples(events, "device_id", "status", "location", "metrics") == [
        ("7", '{"a":true}', None, [("a", 1.0), ("b", None)]),
        ("x", None, None, None),
        ("y", None, {"lat": None, "lon": 2.0, "district": "3"}, None),
        ("z", None, None, None),
    ]


def test_malformed_lines_yield_null_rows_and_blank_lines_are_skipped(spark, tmp_path):
    valid = make_event_line()
    malformed = [
        valid[:-1],
        valid[:60],
        f"[{valid}]",
        f"{valid} x",
        f'{valid},"a":1',
        "7",
        "null",
    ]
    rows = collect_tuples(
        scan_raw_table(spark, write_raw_file(tmp_path, [*malformed, "", " \t"]))
    )
    assert rows == [(None,) * 7 + ("2026", "01", "03")] * len(malformed)


def test_date_range_prunes_partitions_across_year_boundary(spark, tmp_path):
    for age in range(6):
        raw_path = write_raw_file(
            tmp_path, [make_event_line(device=f"age {age}")], NOW - age * DAY
        )
    events = scan_raw_table(spark, raw_path, date(2025, 12, 31), date(2026, 1, 2))
    assert sorted(column(events, "device_id")) == ["age 1", "age 2", "age 3"]
    assert len(events.inputFiles()) == 3
    assert scan_raw_table(spark, raw_path, date(2026, 2, 1)).isEmpty()


def test_crawl_counts_paths_and_types_two_levels_deep(spark, tmp_path):
    lines = [
        '{"a": 1, "b": {"c": {"too_deep": 1}, "d": null}, "e": [{"f": 1}], "g": {}}',
        '{"\\u0061": 1.5, "b": "text", "b.d": null, "h": true}',
        '{"a": "cut off',
    ]
    profile = raw_profile.crawl_fields(
        scan_raw_lines(spark, write_raw_file(tmp_path, lines))
    )
    assert sorted(collect_tuples(profile, "path", "json_type", "occurrences")) == [
        ("a", "number", 2),
        ("b", "object", 1),
        ("b", "string", 1),
        ("b.c", "object", 1),
        ("b.d", "null", 2),
        ("e", "array", 1),
        ("g", "object", 1),
        ("h", "boolean", 1),
    ]


def test_recovers_top_level_numeric_fields_from_flat_payloads(spark, tmp_path):
    prefix = f'"timestamp": "{NOW.isoformat()}", "device_id"'
    lines = [
        f'{{{prefix}: "a", "t": 28, "x y": -1e2, "q": "3", "b": true, "status": 1, "n": {{"v": 1}}}}',
        f'{{{prefix}: "b", "metrics": null, "t": 1}}',
        f'{{{prefix}: "has metrics", "metrics": {{}}, "t": 1}}',
        f'{{{prefix}: 5, "t": 1}}',
        '{"device_id": "no time", "t": 1}',
    ]
    recovered = raw_profile.recover_flat_payloads(
        scan_raw_lines(spark, write_raw_file(tmp_path, lines))
    )
    assert sorted(collect_tuples(recovered)) == [
        ("a", NOW, "t", 28.0),
        ("a", NOW, "x y", -100.0),
        ("b", NOW, "t", 1.0),
    ]


def test_late_arrival_profile_includes_future_and_unparseable_timestamps(spark):
    events = [make_raw_event(at=NOW - 4 * DAY)] * 2 + [
        make_raw_event(None, NOW + DAY),
        make_raw_event(at="junk"),
    ]
    profile = raw_profile.late_arrival_profile(table(spark, events, schemas.RAW_TABLE))
    assert collect_tuples(
        profile.orderBy("days_late"), "days_late", "event_count", "unique_devices"
    ) == [
        (None, 1, 1),
        (-1, 1, 0),
        (4, 2, 1),
    ]


def test_compaction_preserves_lines_meets_target_file_size_and_is_idempotent(
    spark, tmp_path
):
    def read_sorted_lines(path) -> list[str]:
        return sorted(
            line
            for file in list_data_files(path)
            for line in file.read_bytes().splitlines()
        )

    source = tmp_path / "source"
    target = tmp_path / "target"
    for index in range(20):
        write_raw_file(source, [f"{index:03}".ljust(91, "x"), "", " {é", ""])
    write_raw_file(source, ["y" * 3000] * 4, NOW - 5 * DAY)

    for _ in range(2):
        report = compact_raw_zone(
            scan_raw_lines(spark, str(source)), str(target), file_bytes=700
        )
    older, today = collect_dicts(report.orderBy("year"))
    assert (today["files_before"], today["files_after"], today["line_count"]) == (
        20,
        3,
        80,
    )
    assert (older["files_before"], older["files_after"], older["byte_count"]) == (
        1,
        1,
        12_000,
    )
    assert read_sorted_lines(target) == read_sorted_lines(source)


def test_compaction_preserves_byte_order_mark(spark, tmp_path):
    lines_by_time = {NOW: ["\ufeffa", "\ufeffb"], NOW - 5 * DAY: ["\ufeffc", "d"]}
    rows = [
        {"file_id": 1, "landed_at": ts, "line": line}
        for ts in lines_by_time
        for line in lines_by_time[ts]
    ]
    lines = table(spark, rows, schemas.RAW_LINE).withColumns(
        date_partition_values("landed_at")
    )
    assert sorted(column(compact_raw_zone(lines, str(tmp_path)), "byte_count")) == [
        5,
        8,
    ]
    compacted_lines = column(scan_raw_lines(spark, str(tmp_path)), "line")
    assert sorted(compacted_lines) == sorted(row["line"] for row in rows)
