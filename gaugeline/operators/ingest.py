"""Convert posted requests to stream records, and stream records to payloads ready to land.

``body`` holds the payload's JSON text. It is parsed once into ``document``, which all steps share
and which always reflects the original payload. Invalid payloads are flagged and never raise.
Only the final count shuffles, so every other step also supports streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import payloads
from gaugeline.functions.evaluation import with_pushdown_barrier
from gaugeline.functions.partitions import DATE_PARTITION_COLUMNS, date_partition_values
from gaugeline.functions.times import format_iso
from gaugeline.schemas import PUBLISHED_RECORD

# Response status codes and messages that devices expect.
ACCEPTED, ACCEPTED_MESSAGE = 200, "Data ingested"
NO_DEVICE = 400
NO_DEVICE_MESSAGE = "device_id is required"
STATUS_MALFORMED_BODY = 500


def with_parsed_json(df: DataFrame, json_column: str = "body") -> DataFrame:
    """Parse ``json_column`` into ``document`` unless it already exists. Non-objects become null."""
    if "document" in df.columns:
        return df
    return df.withColumn(
        "document",
        with_pushdown_barrier(payloads.parse_json_object(F.col(json_column))),
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``status_code`` and ``message``, and its ``device_id`` if accepted.

    A body must be a JSON object whose ``device_id`` is a non-empty string. A missing or blank
    id is a client error (400). Any other invalid body is treated as malformed (500).
    """
    raw_device_id = payloads.get_json_field("document", "device_id")
    status = (
        F.when(F.col("document").isNull(), STATUS_MALFORMED_BODY)
        .when(F.col("device_id").isNotNull(), ACCEPTED)
        .when(payloads.is_blank(raw_device_id), NO_DEVICE)
        .otherwise(STATUS_MALFORMED_BODY)
    )
    code = F.col("status_code")
    message = F.when(code == ACCEPTED, ACCEPTED_MESSAGE).when(
        code == NO_DEVICE, NO_DEVICE_MESSAGE
    )
    device_id = F.nullif(payloads.get_json_string("document", "device_id"), F.lit(""))
    return (
        with_parsed_json(requests)
        .withColumn("device_id", device_id)
        .withColumn("status_code", status)
        .withColumn("message", message)
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the requests that passed validation."""
    return validated.filter(F.col("device_id").isNotNull())


def default_event_time(
    df: DataFrame, default_time: Column | str = "received_at"
) -> DataFrame:
    """Add ``timestamp`` to bodies missing the key. Null or invalid values are preserved."""
    return _with_default_time(df, "timestamp", default_time)


def stamp_processed_at(
    df: DataFrame, default_time: Column | str = "delivered_at"
) -> DataFrame:
    """Add ``processed_at`` to bodies missing the key. Client-supplied values are preserved."""
    return _with_default_time(df, "processed_at", default_time)


def _with_default_time(
    df: DataFrame, key: str, default_time: Column | str
) -> DataFrame:
    """Set ``key`` to ``default_time`` in bodies missing it, and flag those rows as ``stamped``."""
    is_key_missing = (
        F.col("document").isNotNull()
        & payloads.get_json_field("document", key).isNull()
    )
    stamped_body = payloads.prepend_json_field(
        F.col("body"), key, format_iso(default_time)
    )
    return (
        with_parsed_json(df)
        .withColumn("stamped", is_key_missing)
        .withColumn(
            "body", F.when(F.col("stamped"), stamped_body).otherwise(F.col("body"))
        )
    )


def encode_records(requests: DataFrame) -> DataFrame:
    """Encode accepted requests as base64 stream records with the device id as ``partition_key``."""
    data = payloads.remove_line_breaks(F.base64(F.col("body").cast("binary")))
    return requests.select("request_id", "device_id", data).toDF(
        *PUBLISHED_RECORD.names
    )


def explode_records(batches: DataFrame) -> DataFrame:
    """Explode batches into records. An empty batch yields one row with a null ``position``."""
    batch_columns = [column for column in batches.columns if column != "records"]
    records = F.posexplode_outer("records").alias("position", "record")
    return batches.select(*batch_columns, records).select(
        *batch_columns, "position", "record.kinesis.*"
    )


def decode_records(batches: DataFrame) -> DataFrame:
    """Decode ``explode_records`` output, setting ``body`` if valid and ``error`` if invalid."""
    content = with_pushdown_barrier(F.try_to_binary("data", F.lit("base64")))
    decoded = (
        explode_records(batches)
        .withColumn("content", content)
        .withColumn("body", F.try_validate_utf8(F.col("content").cast("string")))
    )
    is_valid = F.col("document").isNotNull()
    error = (
        F.when(is_valid | F.col("position").isNull(), None)
        .when(F.col("data").isNull(), "no data")
        .when(F.col("content").isNull(), "not base64")
        .when(F.col("body").isNull(), "not UTF-8")
        .otherwise("not a JSON object")
    )
    result_columns = {"error": error, "body": F.when(is_valid, F.col("body"))}
    return with_parsed_json(decoded).withColumns(result_columns).drop("content")


def count_landed_records(records: DataFrame) -> DataFrame:
    """Return each batch's arrival date and its counts of written, rejected and stamped records."""
    return (
        records.groupBy("batch_id", "delivered_at")
        .agg(
            F.count_if(F.col("position").isNotNull() & F.col("error").isNull()).alias(
                "written"
            ),
            F.count("error").alias("rejected"),
            F.count_if("stamped").alias("stamped"),
        )
        .withColumns(date_partition_values("delivered_at"))
        .select(
            "batch_id",
            *DATE_PARTITION_COLUMNS,
            *(
                F.col(name).alias(f"records_{name}")
                for name in ("written", "rejected", "stamped")
            ),
        )
    )
