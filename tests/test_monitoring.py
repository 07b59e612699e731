"""Tests for period metrics, dashboards, log filters and job events. Log entries are synthetic."""

from gaugeline import schemas
from gaugeline.operators import job_events, logs, metrics, service_metrics
from gaugeline.presets import Deployment, standard_alarms, standard_dashboard
from gaugeline.queries import monitoring
from gaugeline.sources.snapshot import load
from tests.support import (
    INF,
    NAN,
    NOW,
    SERIES,
    assert_same_rows,
    make_batch,
    column,
    data_dir,
    make_job_event,
    make_log_entry,
    at_minute,
    minutes,
    record,
    make_request,
    run_sql,
    sample,
    table,
    collect_tuples,
)


def test_period_sum_groups_series_by_normalized_dimensions(spark):
    dimension_maps = [
        {"b": "2", "a": "1"},
        {"a": "1", "b": "2"},
        {"a": None},
        {"a": ""},
        {},
        None,
    ]
    rows = [
        sample(at_minute(4.9), 1, dimensions=dimensions)
        for dimensions in dimension_maps
    ]
    rows += [
        sample(at_minute(5), value, dimensions={"A": "1"})
        for value in (3, None, NAN, INF)
    ]
    sums = metrics.period_sum(table(spark, rows, schemas.METRIC_SAMPLE))
    assert sorted(
        collect_tuples(sums, "dims", "period_start", "sample_count", "value")
    ) == [
        ("", at_minute(0), 2, 2.0),
        ("A=1", at_minute(5), 1, 3.0),
        ("a=", at_minute(0), 2, 2.0),
        ("a=1,b=2", at_minute(0), 2, 2.0),
    ]


def test_dashboard_lines_require_exact_series_match(spark):
    near_matches = [
        {"dimensions": {"fn": "a"}},
        {"dimensions": {"fn": "a", "zone": "x", "more": "1"}},
        {"dimensions": {"fn": "a,zone=x"}},
        {"namespace": "APP"},
    ]
    rows = [sample(at_minute(0), 1000, **fields) for fields in near_matches]
    rows += [
        sample(at_minute(0), 0),
        sample(at_minute(1), 100, dimensions={"zone": "x", "fn": "a"}),
    ]
    line_specs = [(1, "Sum", 60), (2, "p99", 300)]
    charts = [
        dict(SERIES, series_id=n, statistic=s, period_seconds=p)
        for n, s, p in line_specs
    ]
    lines = metrics.dashboard_lines(
        table(spark, rows, schemas.METRIC_SAMPLE),
        table(spark, charts, schemas.CHART_SERIES),
    )
    assert_same_rows(
        collect_tuples(lines, "series_id", "period_start", "sample_count", "value"),
        [
            (1, at_minute(0), 1, 0.0),
            (1, at_minute(1), 1, 100.0),
            (2, at_minute(0), 2, 99.0),
        ],
    )


def test_presets_match_snapshot_rules_and_charts(spark):
    staging = Deployment.named("staging")
    rules = load(spark, data_dir("sf0.001"), "alarm_rules").filter(
        "alarm LIKE 'staging-%'"
    )
    charts = load(spark, data_dir("sf0.001"), "chart_series").filter(
        "dashboard = 'staging'"
    )
    assert_same_rows(
        collect_tuples(standard_alarms(spark, staging)), collect_tuples(rules)
    )
    preset = standard_dashboard(spark, staging)
    assert_same_rows(
        collect_tuples(preset.drop("series_id")),
        collect_tuples(charts.drop("series_id")),
    )


def test_intake_metrics_populate_standard_dashboard(spark):
    dev = Deployment.named("dev")
    requests = [
        make_request(*pair)
        for pair in enumerate(['{"device_id": "a"}', "{}", "{}", None])
    ]
    records = [
        record(arrived=NOW - minutes(9)),
        record("[", arrived=NOW - minutes(2)),
        None,
    ]
    samples = service_metrics.intake_samples(
        table(spark, requests, schemas.REQUEST),
        table(spark, [make_batch(1, records), make_batch(2, [])], schemas.STREAM_BATCH),
        dev,
    )
    lines = metrics.dashboard_lines(samples, standard_dashboard(spark, dev)).orderBy(
        "series_id"
    )
    assert collect_tuples(lines, "chart", "value") == [
        ("api_requests", 4),
        ("api_errors", 2),
        ("api_errors", 1),
        ("function_invocations", 4),
        ("function_invocations", 2),
        ("function_errors", 1),
        ("function_errors", 1),
        ("stream_lag", 120_000),
    ]


def test_log_filters_count_each_matching_entry_once(spark):
    messages = ["ERROR ERROR", "fine\nERRORS=0", "error", None, "10 records written"]
    messages += ["ERROR 3 records written", "records  written", "Records written"]
    rows = [make_log_entry(at_minute(0.5), message) for message in messages] + [
        make_log_entry(at_minute(1), "")
    ]
    counts = logs.log_metrics(table(spark, rows, schemas.LOG_ENTRY)).drop("log_group")
    assert sorted(collect_tuples(counts)) == [
        (at_minute(0), 8, 3, 2),
        (at_minute(1), 1, 0, 0),
    ]


def test_error_entries_group_into_one_template_per_failure_type(spark):
    def make_stack_trace(depth: int, cause: str) -> str:
        frames = "".join(f"\n  in step_{n}, line {n * 7}" for n in range(depth))
        return f"[ERROR] call 4be{depth} crashed{frames}\n{cause}"

    messages_by_template = {
        "ERROR cannot read report from <*>": [
            f"ERROR cannot read report from {device}"
            for device in ("lamp-17", "AIR-2", "'a b'")
        ],
        "[ERROR] call <*> gave up after <*> ms": [
            "[ERROR] call 9fc2 gave up after 30.5 ms",
            "[ERROR] call abcdef gave up after 7 ms",
        ],
        "[ERROR] call <*> crashed | in <*>, line <*> | KeyError": [
            make_stack_trace(2, "KeyError"),
            make_stack_trace(900, "KeyError"),
        ],
        "[ERROR] call <*> crashed | in <*>, line <*> | OSError": [
            make_stack_trace(900, "OSError")
        ],
        "ERROR S3UploadFailedError in <*>": ["ERROR S3UploadFailedError in a1"],
        "ERROR Base64DecodeError in <*>": ["ERROR Base64DecodeError in b2"],
        "ERROR no key 'lat'": ["ERROR no key 'lat'"] * 2,
        "ERROR no key 'metrics'": ["ERROR no key 'metrics'"],
        '{"level":"ERROR","msg":"disk full","p99":<*>,"user":<*>}': [
            f'{{"level":"ERROR","msg":"disk full","p99":7,"user":"{x}"}}'
            for x in "klmnopqrstu"
        ],
        '{"level":"ERROR","msg":"access denied","p99":<*>,"user":<*>}': [
            '{"level":"ERROR","msg":"access denied","p99":8,"user":"z"}'
        ],
    }
    rows = [
        make_log_entry(at_minute(n), message)
        for messages in messages_by_template.values()
        for n, message in enumerate(messages)
    ]
    rows += [make_log_entry(NOW, None), make_log_entry(NOW, "no error here")]
    templates = logs.error_templates(table(spark, rows, schemas.LOG_ENTRY)).drop(
        "log_group"
    )
    assert sorted(collect_tuples(templates)) == sorted(
        (
            template,
            len(messages),
            at_minute(0),
            at_minute(len(messages) - 1),
            min(messages),
        )
        for template, messages in messages_by_template.items()
    )


def test_few_templates_cover_all_snapshot_errors(spark):
    snapshot = data_dir("sf0.01")
    error_count = run_sql(
        snapshot, "FROM function_logs WHERE message LIKE '%ERROR%'"
    ).num_rows
    counts = column(monitoring.log_error_templates(spark, snapshot), "entry_count")
    assert sum(counts) == error_count > 5 * len(counts)


def test_alerts_only_on_failures_of_specified_job(spark):
    rows = [make_job_event(1, "FAILED")] * 2 + [
        make_job_event(2, "TIMEOUT", startedOn=None)
    ]
    rows += [make_job_event(3, state) for state in ("ERROR", "failed", "SUCCEEDED")]
    rows += [
        make_job_event(4, "FAILED", jobName="other"),
        make_job_event(5, "FAILED", source="elsewhere"),
    ]
    rows += [
        {"event_id": 6, "payload": text} for text in (None, rows[0]["payload"][:-1])
    ]
    alerts = job_events.job_failure_alerts(
        table(spark, rows, schemas.JOB_EVENT), "load"
    )
    assert column(alerts, "message") == [
        "ALERT: Glue job load entered state FAILED (started: noon)",
        "ALERT: Glue job load entered state FAILED (started: noon)",
        "ALERT: Glue job load entered state TIMEOUT (started: )",
    ]


def test_job_run_history_handles_duplicate_and_out_of_order_events(spark):
    rows = [
        make_job_event(9, "FAILED", at_minute(2)),
        make_job_event(8, "SUCCEEDED", at_minute(2)),
    ]
    rows += [
        make_job_event(2, "RUNNING", at_minute(1)),
        make_job_event(1, "RUNNING", at_minute(0)),
    ] * 2
    rows += [
        make_job_event(3, "RUNNING", jobRunId="r2"),
        make_job_event(4, "RUNNING", jobRunId=None),
    ]
    runs = job_events.job_run_history(table(spark, rows, schemas.JOB_EVENT)).drop(
        "job_name"
    )
    assert sorted(collect_tuples(runs)) == [
        ("r1", at_minute(0), at_minute(2), "FAILED", 120),
        ("r2", NOW, None, None, None),
    ]
