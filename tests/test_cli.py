"""End-to-end CLI tests, from request ingestion to report export."""

import csv
import inspect
from datetime import timedelta

import pytest

from gaugeline import schemas
from gaugeline.cli.commands import SECTIONS, command_name
from gaugeline.cli.main import main
from gaugeline.cli.options import build_parser
from tests.support import (
    NOW,
    list_data_files,
    write_parquet_file,
    make_event_line,
    write_raw_file,
    at_minute,
    make_request,
    collect_tuples,
)

COMMANDS = [command for commands in SECTIONS.values() for command in commands]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda line: main(line.replace("~", str(tmp_path)).split())


def test_commands_have_unique_names_and_list_all_options_in_help(capsys):
    parser = build_parser()
    assert len(set(map(command_name, COMMANDS))) == len(COMMANDS)
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command_name(command), "--help"])
        help_text = capsys.readouterr().out.replace("-", "_")
        parameters = inspect.signature(command).parameters.keys() - {"spark"}
        assert all(f"__{name}" in help_text for name in parameters)


def test_pipeline_ingests_requests_and_exports_csv_report(run, tmp_path, database):
    age_by_value = {
        1: timedelta(hours=1),
        3: timedelta(hours=2),
        50: timedelta(hours=4),
    }
    bodies = [
        make_event_line(at=NOW - age, metrics={"noise": value})
        for value, age in age_by_value.items()
    ]
    requests = [
        make_request(*id_and_body) for id_and_body in enumerate([*bodies, "{}"])
    ]
    write_parquet_file(tmp_path / "inbox", requests, schemas.REQUEST)

    run("land-requests --requests ~/inbox --raw-path ~/raw --checkpoint ~/landing")
    run(
        "run-incremental-etl --source ~/raw --target ~/readings --checkpoint ~/bookmark "
        f"--database {database}"
    )
    run(
        "district-heatmap --readings ~/readings --as-of 2026-01-03T14:37 --lookback 3h --csv ~/out"
    )

    (csv_file,) = list_data_files(tmp_path / "out")
    (row,) = csv.DictReader(csv_file.read_text().splitlines())
    assert (row["metric_name"], row["avg_value"], row["sample_count"]) == (
        "noise",
        "2.0",
        "2",
    )


def test_max_batch_bytes_rate_limits_stream_without_data_loss(run, tmp_path):
    for request_id in range(3):
        write_parquet_file(
            tmp_path / "inbox",
            [make_request(request_id, make_event_line())],
            schemas.REQUEST,
        )
    run(
        "land-requests --requests ~/inbox --raw-path ~/raw --checkpoint ~/job --max-batch-bytes 1"
    )
    assert len(list_data_files(tmp_path / "job/progress/commits")) == 3
    assert [
        len(file.read_text().splitlines()) for file in list_data_files(tmp_path / "raw")
    ] == [1] * 3


def test_standard_alarms_detect_stalled_processor(spark, run, tmp_path):
    write_parquet_file(tmp_path / "samples", [], schemas.METRIC_SAMPLE)
    run("standard-alarms --deployment dev --parquet ~/rules")
    run(
        "alarm-states --samples ~/samples --rules ~/rules --parquet ~/states "
        "--start 2026-01-03 --end 2026-01-03T03:00"
    )
    run("alarm-notifications --states ~/states --parquet ~/sent")
    notifications_df = spark.read.parquet(str(tmp_path / "sent"))
    assert collect_tuples(notifications_df) == [
        ("dev-stall", at_minute(0), "OK", "ALARM")
    ]


def test_dates_option_filters_partitions_and_output_defaults_to_stdout(
    run, tmp_path, capsys
):
    write_raw_file(
        tmp_path / "raw", [make_event_line()] * 3 + [make_event_line(device=None)]
    )
    write_raw_file(tmp_path / "raw", [make_event_line()], NOW - timedelta(days=1))
    run("quality-counts --raw ~/raw --dates 2026-01-03 2026-01-03")
    assert "|4|1|3|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("hourly-volume --readings ~/absent", "there is no readings input"),
        ("hourly-volume --readings ~ --lookback 7", "is no duration"),
        ("run-etl --source ~", "required: --target, --database"),
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, capsys, line, complaint):
    with pytest.raises(SystemExit, match="2"):
        run(line)
    assert complaint in capsys.readouterr().err
