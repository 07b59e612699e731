"""Deterministic writer and matching reader for WARC 1.1 archives (one gzip member per record)."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import shards
from gaugeline.llm.workers import sanitize_text
from gaugeline.plans.materialize import materialize_lookup

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary, "
    "file string"
)

_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_ARROW_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[type_name])
    for name, type_name in map(str.split, RECORD_SCHEMA.split(","))
)
_BATCH_BYTES = 8 << 20
_VERSION = b"WARC/1.1\r\n"
_DOUBLE_CRLF = b"\r\n\r\n"
# Profile URI defined by the WARC spec for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    range_bytes: int = 32 << 20,
    compression_level: int = 4,
) -> DataFrame:
    """Write each page's ``html`` to WARC files in ``page_id`` order and return the manifest.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record, and the others become revisit records that refer to it. Each task handles about
    ``range_bytes`` of payload and rolls over to a new file at ``file_bytes`` compressed. Record ids
    and digests are derived from the content and every date is ``captured_at`` (assumed UTC if
    naive), so the same input always produces byte-identical output.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Null ids sort first. Duplicate rows are all written, and
    rows that tie for the largest id all become responses. A page is never split across files. Empty
    input produces no WARC files. Other columns are ignored.
    """
    payload = sanitize_text("html").cast("binary")
    records = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit(_PLACEHOLDER_URL)).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha1(payload).alias("digest"),
        # Add a second hash because SHA-1 collisions can be crafted.
        F.xxhash64(payload).alias("second_hash"),
    )
    originals = (
        records.filter(F.col("payload_bytes") >= revisit_bytes)
        .groupBy("digest", "second_hash")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    records = records.join(
        materialize_lookup(originals), ["digest", "second_hash"], "left"
    ).select(
        "page_id",
        "url",
        "payload_bytes",
        "digest",
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("original")).alias("original"),
    )
    captured_at_utc = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, int]]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                for row in batch[start : start + 256].to_pylist():
                    yield zlib.compress(
                        _build_page_record(date, **row), compression_level, wbits=31
                    ), 1

    def encode_header(filename: str) -> bytes:
        return zlib.compress(
            _build_warcinfo_record(date, filename), compression_level, wbits=31
        )

    sorted_records = shards.range_partition_and_sort(
        records, "page_id", F.length("payload") + 500, range_bytes
    )
    return shards.write_shards(
        sorted_records, folder, encode_records, encode_header, ".warc.gz", file_bytes
    )


def _build_warcinfo_record(date: str, filename: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: gaugeline\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload_bytes: int,
    digest: str,
    payload: bytes,
    original: dict | None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": _format_sha1(bytes.fromhex(digest)),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {payload_bytes}"
    )
    return _serialize_record(headers, http_headers.encode() + _DOUBLE_CRLF + payload)


def _serialize_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, lines.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def _make_record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _escape_header_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _format_sha1(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _compute_digest(content: bytes) -> str:
    return _format_sha1(hashlib.sha1(content).digest())


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records committed by ``write_warc``, as ``RECORD_SCHEMA`` rows.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload even for revisit
    records, whose ``payload`` is null. A record that fails digest verification raises an error.
    """
    return shards.read_shards(
        shards.read_manifest(spark, folder), folder, _decode_pages, RECORD_SCHEMA
    )


def _decode_pages(stream: pa.NativeFile, entry: dict) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for headers, block in _parse_records(stream, entry["file"]):
        if headers["WARC-Type"] in ("response", "revisit"):
            rows.append(_record_to_row(headers, block, entry["file"]))
            buffered_bytes += len(block) + 1000
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def _parse_records(
    stream: pa.NativeFile, filename: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    reader = io.BufferedReader(gzip.GzipFile(fileobj=stream, mode="rb"), 1 << 20)
    while version := reader.readline():
        headers = {}
        while line := reader.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = reader.read(int(headers["Content-Length"]))
        is_well_formed = (
            version == _VERSION and reader.read(len(_DOUBLE_CRLF)) == _DOUBLE_CRLF
        )
        if not is_well_formed or headers["WARC-Block-Digest"] != _compute_digest(block):
            raise ValueError(f"{filename} has a damaged record")
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes, filename: str) -> dict:
    http_headers, _, payload = block.partition(_DOUBLE_CRLF)
    digest = headers["WARC-Payload-Digest"]
    is_response = headers["WARC-Type"] == "response"
    if is_response and digest != _compute_digest(payload):
        raise ValueError(f"{filename} has a damaged payload")
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers.rpartition(b" ")[2])
        ),
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "payload": payload if is_response else None,
        "file": filename,
    }
