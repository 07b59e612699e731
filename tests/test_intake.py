"""Tests for request ingestion, stream records and landing. Malformed payloads are synthetic."""

import base64
import json
from datetime import timedelta

import pytest

from gaugeline import schemas
from gaugeline.jobs.intake import ingest_requests, land_batches
from gaugeline.operators import deliveries, ingest
from tests.support import (
    NOW,
    make_batch,
    list_data_files,
    collect_dicts,
    minutes,
    record,
    make_request,
    table,
    collect_tuples,
)

ISO_TIMESTAMP = "2026-01-03T14:37:00.000000+00:00"

STATUS_BY_BODY = {
    '{"device_id": "gate-7", "temperature": 21, "humidity": 48}': 200,
    '{"device_id": "0"}': 200,
    '{"device_id": " "}': 200,
    '\n {\r\n"device_id":\t"é\\u00e9", "note": "$1 \\\\ }"\n}\n': 200,
    '{"device_id": "a", "timestamp": null}': 200,
    '{"device_id": "a", "timestamp": "junk"}': 200,
    '{"device_id": "a", "timestamp": 17}': 200,
    '{"device_id": "a", "Timestamp": "x", "inner": {"timestamp": "y"}}': 200,
    '{"device_id": "a", "n": 123456789012345678901234567890123456789012345}': 200,
    json.dumps({"device_id": "a", "note": "x" * 40_000}): 200,
    "{}": 400,
    '{"Device_Id": "a", "inner": {"device_id": "a"}}': 400,
    **{
        f'{{"device_id": {falsy_id}}}': 400
        for falsy_id in ["null", '""', "0", "0.00", "-0", "0e5", "false", "[]", "{ }"]
    },
    **{
        f'{{"device_id": {non_string_id}}}': 500
        for non_string_id in ["7", "0.5", "true", "[0]", '{"a": 1}']
    },
    None: 500,
    "": 500,
    "null": 500,
    '"text"': 500,
    '[{"device_id": "a"}]': 500,
    "{'device_id': 'a'}": 500,
    '{"device_id": "a"': 500,
    '{"device_id": "a",}': 500,
    '{"device_id": "a", "v": NaN}': 500,
    '{"device_id": "a\nb"}': 500,
    '{"device_id": "a"} trailing': 500,
    '{"device_id": "a"}{"device_id": "b"}': 500,
    '{"device_id": "a"},{"checksum": "0"}]}': 500,
}


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    """Return the responses, keyed by request body, and the published records."""
    path = str(tmp_path_factory.mktemp("records"))
    bodies = list(STATUS_BY_BODY)
    requests_df = table(
        spark,
        [make_request(*id_and_body) for id_and_body in enumerate(bodies)],
        schemas.REQUEST,
    )
    responses = {
        bodies[row["request_id"]]: row
        for row in collect_dicts(ingest_requests(requests_df, path))
    }
    return responses, collect_dicts(spark.read.parquet(path))


def test_every_request_gets_expected_response(ingested):
    responses, _ = ingested
    assert {
        body: row["status_code"] for body, row in responses.items()
    } == STATUS_BY_BODY
    assert {(row["status_code"], row["message"]) for row in responses.values()} == {
        (200, "Data ingested"),
        (400, "device_id is required"),
        (500, None),
    }


def test_preserves_payload_fields_and_adds_timestamp_only_if_missing(ingested):
    responses, _ = ingested
    for body, row in responses.items():
        if row["status_code"] == 200:
            expected = {"timestamp": ISO_TIMESTAMP} | json.loads(body)
            timestamp = expected["timestamp"]
            assert json.loads(row["payload"]) == expected
            assert row["partition_key"] == expected["device_id"]
            assert row["event_time"] == (
                timestamp if isinstance(timestamp, str) else None
            )
        else:
            assert (row["partition_key"], row["event_time"], row["payload"]) == (
                None,
                None,
                None,
            )


def test_published_records_match_accepted_payloads(ingested):
    responses, records = ingested
    published = [
        (
            row["request_id"],
            row["partition_key"],
            base64.b64decode(row["data"], validate=True),
        )
        for row in records
    ]
    accepted = [
        (row["request_id"], row["partition_key"], row["payload"].encode())
        for row in responses.values()
        if row["status_code"] == 200
    ]
    assert sorted(published) == sorted(accepted)


def test_malformed_records_are_tagged_with_error_reason(spark):
    records = [
        record('{"a": 1}'),
        None,
        record(data=None),
        record(data="@@"),
        record(b"\xff{}"),
    ]
    records += [record("{"), record("[1]")]
    decoded_df = ingest.decode_records(
        table(spark, [make_batch(1, records)], schemas.STREAM_BATCH)
    )
    assert collect_tuples(decoded_df.orderBy("position"), "body", "error") == [
        ('{"a": 1}', None),
        (None, "no data"),
        (None, "no data"),
        (None, "not base64"),
        (None, "not UTF-8"),
        (None, "not a JSON object"),
        (None, "not a JSON object"),
    ]


def test_landing_writes_one_timestamped_line_per_valid_record(spark, tmp_path):
    payloads = ['{\n"unknown": {"deep": [1]}\r\n}', '{"processed_at": null}', "{ }"]
    batches = [
        make_batch(1, [*map(record, payloads), record("oops")]),
        make_batch(2, [record(payloads[0])], NOW - timedelta(days=3)),
        make_batch(3, []),
        make_batch(4, None),
    ]
    raw_path = tmp_path / "raw"
    rejects_path = str(tmp_path / "rejects")
    report_df = land_batches(
        table(spark, batches, schemas.STREAM_BATCH), str(raw_path), rejects_path
    )

    assert sorted(collect_tuples(report_df)) == [
        (1, "2026", "01", "03", 3, 1, 2),
        (2, "2025", "12", "31", 1, 0, 1),
        (3, "2026", "01", "03", 0, 0, 0),
        (4, "2026", "01", "03", 0, 0, 0),
    ]
    (current_day_file,) = list_data_files(raw_path / "year=2026/month=01/day=03")
    assert [json.loads(line) for line in current_day_file.read_text().splitlines()] == [
        {"processed_at": ISO_TIMESTAMP} | json.loads(payload) for payload in payloads
    ]
    assert collect_tuples(
        spark.read.parquet(rejects_path), "batch_id", "data", "error"
    ) == [(1, base64.b64encode(b"oops").decode(), "not a JSON object")]


def test_shard_health_counts_redeliveries_across_hours_but_not_across_shards(spark):
    one_hour_later = NOW + minutes(60)
    batches = [
        make_batch(1, [record(number="1", key="b"), record(number="2", key="a"), None]),
        make_batch(
            2,
            [record(number="1", key=None), record(number=None, key=None)],
            one_hour_later,
        ),
        make_batch(3, [], one_hour_later),
        make_batch(4, [record(number="1"), record(number="1")], shard="s2"),
    ]
    health_df = deliveries.shard_health(table(spark, batches, schemas.STREAM_BATCH))
    assert collect_tuples(
        health_df.orderBy("shard_id", "hour_bucket").drop("hour_bucket")
    ) == [
        ("s1", 1, 3, 0, 0, "a", 1),
        ("s1", 2, 2, 1, 3_600_000, None, 0),
        ("s2", 1, 2, 1, 0, "d1", 2),
    ]
