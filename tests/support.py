"""Helpers for building test rows and comparing results. All devices and places are fictional."""

import base64
import json
import math
import os
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.sources.snapshot import TABLES, table_path

NOW = datetime(2026, 1, 3, 14, 37, tzinfo=UTC)
MIDNIGHT = datetime(2026, 1, 3, tzinfo=UTC)
NAN, INF = math.nan, math.inf
SERIES = {
    "namespace": "app",
    "metric_name": "Errors",
    "dimensions": {"fn": "a", "zone": "x"},
}


def data_dir(scale: str) -> str:
    """Return the directory of the sample snapshot for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def edge_case_data_dir() -> str:
    """Return the directory of the snapshot with nulls and duplicates, or skip if it is missing."""
    if not Path(data_dir("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no snapshot named odd")
    return data_dir("odd")


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def at_minute(offset: float) -> datetime:
    """Return the timestamp ``offset`` minutes after ``MIDNIGHT``."""
    return MIDNIGHT + minutes(offset)


def make_reading(
    device="d1", at=NOW, value=1.0, metric="temperature", **fields
) -> dict:
    """Build a row of the processed table, partitioned by event date."""
    return {
        "device_id": device,
        "device_type": "air_station",
        "latitude": 46.3,
        "longitude": -33.4,
        "district": "Alderwick",
        "event_timestamp": at,
        "metric_name": metric,
        "metric_value": float(value),
        "status": "active",
        "processed_at": at + timedelta(seconds=2),
        **date_fields(at),
        **fields,
    }


def make_raw_event(
    device="d1", at=NOW, arrived=NOW, lat=46.3, lon=-33.4, **fields
) -> dict:
    """Build a row of the raw table, partitioned by arrival date."""
    return {
        "device_id": device,
        "device_type": "air_station",
        "location": {"lat": lat, "lon": lon, "district": "Alderwick"},
        "timestamp": at.isoformat() if isinstance(at, datetime) else at,
        "metrics": {"temperature": 1.0},
        "status": "active",
        "processed_at": arrived.isoformat(),
        **date_fields(arrived),
        **fields,
    }


def make_event_line(**fields) -> str:
    """Serialize a ``make_raw_event`` row as the JSON line that a device sends."""
    event = make_raw_event(**fields)
    return json.dumps(
        {key: event[key] for key in event if key not in ("year", "month", "day")}
    )


def make_request(number: int, body: str | None, at=NOW) -> dict:
    return {"request_id": number, "received_at": at, "body": body}


def record(
    payload: str | bytes = "{}", number="1", key="d1", arrived=NOW, **fields
) -> dict:
    """Build a Kinesis record with a base64-encoded payload."""
    payload_bytes = payload.encode() if isinstance(payload, str) else payload
    metadata = {"partition_key": key, "sequence_number": number, "arrived_at": arrived}
    return {
        "kinesis": {
            **metadata,
            "data": base64.b64encode(payload_bytes).decode(),
            **fields,
        }
    }


def make_batch(number: int, records: list | None, at=NOW, shard="s1") -> dict:
    return {
        "batch_id": number,
        "shard_id": shard,
        "delivered_at": at,
        "records": records,
    }


def sample(at: datetime, value: float | None, delay=timedelta(0), **fields) -> dict:
    """Build a metric sample for the default series of ``make_alarm_rule``."""
    return {**SERIES, "ts": at, "value": value, "received_at": at + delay, **fields}


def make_alarm_rule(alarm="errors", **fields) -> dict:
    """Build an alarm rule that by default fires on a sum above 5 for two consecutive minutes."""
    return {
        "alarm": alarm,
        **SERIES,
        "statistic": "Sum",
        "period_seconds": 60,
        "evaluation_periods": 2,
        "comparison": "GreaterThanThreshold",
        "threshold": 5.0,
        "missing_breaches": False,
        "notify_ok": True,
        **fields,
    }


def make_log_entry(at: datetime, message: str | None, log_group="processor") -> dict:
    return {"log_group": log_group, "ts": at, "message": message}


def make_job_event(
    number: int, state: str, at=NOW, source="aws.glue", **detail
) -> dict:
    detail = {
        "jobName": "load",
        "jobRunId": "r1",
        "state": state,
        "startedOn": "noon",
        **detail,
    }
    payload = {
        "source": source,
        "detail-type": "Glue Job State Change",
        "detail": detail,
    }
    return {"event_id": number, "emitted_at": at, "payload": json.dumps(payload)}


def date_fields(timestamp: datetime) -> dict:
    return {
        "year": f"{timestamp:%Y}",
        "month": f"{timestamp:%m}",
        "day": f"{timestamp:%d}",
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(
    spark: SparkSession, rows: list[dict], schema=schemas.PROCESSED_TABLE
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(
    directory: Path, rows: list[dict], schema=schemas.PROCESSED_TABLE
) -> str:
    """Write a new Parquet file to a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, schema), directory / f"{uuid.uuid4().hex}.parquet"
    )
    return str(directory)


def write_raw_file(zone_dir: Path, lines: list[str], arrived=NOW) -> str:
    """Write a new JSON Lines file to its arrival date partition and return the raw zone path."""
    partition_dir = zone_dir / f"{arrived:year=%Y/month=%m/day=%d}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / f"{uuid.uuid4().hex}.json").write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )
    return str(zone_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_tuples(df, name)]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance=1e-9
) -> None:
    """Assert multiset equality, treating NaNs as equal and tolerating float summation error."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, datetime))
        ]
        timestamps = [value.timestamp() for value in row if isinstance(value, datetime)]
        floats = [value for value in row if isinstance(value, float)]
        return (
            exact_values,
            timestamps,
            [(1, 0) if math.isnan(v) else (0, float(f"{v:.9g}")) for v in floats],
        )

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(snapshot_dir: str, query: str) -> pa.Table:
    """Run DuckDB SQL over a snapshot's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(table_path(snapshot_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, snapshot_dir: str, query: str) -> int:
    """Assert that column names, types and rows match a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(snapshot_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(list(zip(*result.to_pydict().values())) for result in (actual, expected))
    )
    return actual.num_rows


def list_data_files(directory) -> list[Path]:
    """List files recursively, excluding the hidden and metadata paths that Spark ignores."""
    return sorted(
        path
        for path in Path(directory).rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(directory).parts)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
