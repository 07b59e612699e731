"""Explicit schemas for the feeds and tables. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct with the fields of ``bases`` followed by the given nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Use strings to preserve leading zeros, as in ``month=01``.
DATE_PARTITION = struct(year=STRING, month=STRING, day=STRING)

REQUEST = struct(request_id=LONG, received_at=TIMESTAMP, body=STRING)
PUBLISHED_RECORD = struct(request_id=LONG, partition_key=STRING, data=STRING)

STREAM_RECORD = struct(
    partition_key=STRING, sequence_number=STRING, arrived_at=TIMESTAMP, data=STRING
)
STREAM_BATCH = struct(
    batch_id=LONG,
    shard_id=STRING,
    delivered_at=TIMESTAMP,
    records=ArrayType(struct(kinesis=STREAM_RECORD)),
)

RAW_LINE = struct(file_id=LONG, line_no=INT, landed_at=TIMESTAMP, line=STRING)

# Event payload sent by devices. The raw table adds arrival date partition columns.
RAW_EVENT = struct(
    device_id=STRING,
    device_type=STRING,
    location=struct(lat=DOUBLE, lon=DOUBLE, district=STRING),
    timestamp=STRING,
    metrics=MapType(STRING, DOUBLE),
    status=STRING,
    processed_at=STRING,
)
RAW_TABLE = struct(RAW_EVENT, DATE_PARTITION)

# One row per event and metric. The processed table adds event date partition columns.
READING = struct(
    device_id=STRING,
    device_type=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    district=STRING,
    event_timestamp=TIMESTAMP,
    metric_name=STRING,
    metric_value=DOUBLE,
    status=STRING,
    processed_at=TIMESTAMP,
)
PROCESSED_TABLE = struct(READING, DATE_PARTITION)

BASELINE = struct(
    device_type=STRING, metric_name=STRING, mean_val=DOUBLE, stddev_val=DOUBLE
)
DEVICE_SKETCH = struct(event_date=DateType(), record_count=LONG, devices=BinaryType())

METRIC_SERIES = struct(
    namespace=STRING, metric_name=STRING, dimensions=MapType(STRING, STRING)
)
METRIC_SAMPLE = struct(METRIC_SERIES, ts=TIMESTAMP, value=DOUBLE, received_at=TIMESTAMP)
ALARM_RULE = struct(
    struct(alarm=STRING),
    METRIC_SERIES,
    statistic=STRING,
    period_seconds=INT,
    evaluation_periods=INT,
    comparison=STRING,
    threshold=DOUBLE,
    missing_breaches=BOOLEAN,
    notify_ok=BOOLEAN,
)
CHART_SERIES = struct(
    struct(series_id=LONG, dashboard=STRING, chart=STRING),
    METRIC_SERIES,
    statistic=STRING,
    period_seconds=INT,
)

# One row per alarm and period, with the running count of consecutive breaches.
ALARM_STATE = struct(
    alarm=STRING,
    period_start=TIMESTAMP,
    period_end=TIMESTAMP,
    value=DOUBLE,
    breaches=LONG,
    old_state=STRING,
    state=STRING,
    notify_ok=BOOLEAN,
)

LOG_ENTRY = struct(log_group=STRING, ts=TIMESTAMP, message=STRING)
JOB_EVENT = struct(event_id=LONG, emitted_at=TIMESTAMP, payload=STRING)
