"""Batch ingestion queries for API requests, stream records and raw zone writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.jobs import intake
from gaugeline.operators import deliveries, ingest
from gaugeline.queries import fragments as sql
from gaugeline.sources.snapshot import load
from gaugeline.sources.storage import create_unique_dir


def request_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a response for each API request and publish the accepted ones as stream records."""
    requests = load(spark, data_dir, "api_requests")
    return intake.ingest_requests(requests, create_unique_dir(spark, "records"))


REQUEST_INGESTION_SQL = rf"""
WITH answered AS (
    SELECT *, CASE WHEN doc IS NULL THEN 500
                   WHEN coalesce((doc -> '$.device_id')::VARCHAR, 'null')
                        IN ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{{}}') THEN 400
                   WHEN json_type(doc, '$.device_id') = 'VARCHAR' THEN 200
                   ELSE 500 END AS status_code
    FROM (SELECT *, {sql.parse_json_object("body")} AS doc FROM api_requests)),
published AS (
    SELECT request_id, doc ->> '$.device_id' AS partition_key,
           {sql.default_time_if_missing("timestamp", sql.extract_json_string("timestamp"), "received_at")}
               AS event_time,
           CASE WHEN json_exists(doc, '$.timestamp') THEN body ELSE
               regexp_replace(body, '^\s*{{\s*', '{{"timestamp": "' || event_time || '", ')
           END AS payload
    FROM answered WHERE status_code = 200)
SELECT request_id, status_code,
       CASE status_code WHEN 200 THEN 'Data ingested'
                        WHEN 400 THEN 'device_id is required' END AS message,
       partition_key, event_time, payload
FROM answered LEFT JOIN published USING (request_id)
"""


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode accepted requests as stream records."""
    accepted = ingest.filter_accepted(
        ingest.validate_requests(load(spark, data_dir, "api_requests"))
    )
    return ingest.encode_records(ingest.default_event_time(accepted))


ENCODE_RECORDS_SQL = f"""
SELECT request_id, partition_key, to_base64(encode(payload)) AS data
FROM ({REQUEST_INGESTION_SQL}) WHERE status_code = 200
"""


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded payload or the decoding error for each delivered record."""
    records = ingest.decode_records(load(spark, data_dir, "stream_batches"))
    delivered = records.filter(F.col("position").isNotNull())
    return delivered.select("batch_id", "position", "body", "error")


DECODE_RECORDS_SQL = f"""
SELECT batch_id, position::INT AS position, CASE WHEN doc IS NOT NULL THEN text END AS body,
       CASE WHEN data IS NULL THEN 'no data' WHEN content IS NULL THEN 'not base64'
            WHEN text IS NULL THEN 'not UTF-8' WHEN doc IS NULL THEN 'not a JSON object'
       END AS error
FROM {sql.RECORD_DOCUMENTS}
"""


def batch_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write delivered batches as raw JSON partitioned by arrival date and return per-batch counts."""
    batches = load(spark, data_dir, "stream_batches")
    root = create_unique_dir(spark, "landing")
    return intake.land_batches(batches, f"{root}/raw", f"{root}/rejects")


BATCH_LANDING_SQL = f"""
SELECT b.batch_id, {sql.date_parts("b.delivered_at")}, count(doc) AS records_written,
       count(position) - count(doc) AS records_rejected,
       count(*) FILTER (NOT json_exists(doc, '$.processed_at')) AS records_stamped
FROM stream_batches b LEFT JOIN {sql.RECORD_DOCUMENTS} r USING (batch_id) GROUP BY ALL
"""


def shard_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput, redeliveries, consumer lag and the top partition key per shard and hour."""
    return deliveries.shard_health(load(spark, data_dir, "stream_batches"))


SHARD_HEALTH_SQL = f"""
WITH records AS (
    SELECT *, date_trunc('hour', delivered_at) AS hour_bucket,
           row_number() OVER (PARTITION BY shard_id, sequence_number
                              ORDER BY delivered_at, batch_id, position) AS delivery
    FROM {sql.RECORDS}),
batches AS (
    SELECT shard_id, date_trunc('hour', delivered_at) AS hour_bucket, count(*) AS batch_count
    FROM stream_batches GROUP BY ALL),
busiest AS (
    SELECT DISTINCT ON (shard_id, hour_bucket) shard_id, hour_bucket,
           partition_key AS top_key, count(*) AS n
    FROM records WHERE partition_key IS NOT NULL GROUP BY ALL ORDER BY n DESC, top_key)
SELECT shard_id, hour_bucket, batch_count, count(position) AS record_count,
       count(sequence_number) FILTER (delivery > 1) AS redelivered,
       max(date_sub('millisecond', arrived_at, delivered_at)) AS max_lag_ms,
       top_key, coalesce(n, 0) AS top_key_records
FROM batches LEFT JOIN records USING (shard_id, hour_bucket)
             LEFT JOIN busiest USING (shard_id, hour_bucket)
GROUP BY ALL
"""
