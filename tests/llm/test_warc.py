"""Tests for WARC archives and the underlying shard writer, using synthetic pages."""

import gzip
import hashlib
import re
import zlib
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugeline.llm import queries, shards
from gaugeline.llm.warc import read_warc, write_warc
from tests.llm.support import (
    PAGE,
    read_shard_files,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, collect_dicts, collect_tuples

NOON = datetime(2026, 1, 3, 12)
LARGE, SMALL = "é" * 500, "x" * 999
# Each entry is (page, expected record_type, expected refers_to).
PAGES = [
    ((1, LARGE, "http://a.example/1"), "revisit", 7),
    ((7, LARGE, "http://a.example/7"), "response", None),
    ((7, LARGE, "http://a.example/7"), "response", None),
    ((None, LARGE, None), "revisit", 7),
    ((2, SMALL, "http://a.example/ x\r\nWARC-Type: y"), "response", None),
    ((3, SMALL, ""), "response", None),
    ((0, None, None), "response", None),
    ((-4, "", "http://a.example/ü"), "response", None),
    ((5, "\r\n\r\nWARC/1.1\r\n" + generate_text(5, 300_000), None), "response", None),
    *(
        ((n, generate_text(n, 200), f"http://b.example/{n}"), "response", None)
        for n in range(10, 210)
    ),
]
SIZE_OPTIONS = {"file_bytes": 20_000, "range_bytes": 100_000}


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(
        make_df(spark, [page for page, *_ in PAGES], PAGE), "digest", "payload"
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    write_warc(pages, str(archive_dir), NOON, **SIZE_OPTIONS)
    return archive_dir


def test_pages_round_trip_as_response_and_revisit_records(spark, archive):
    expected = []
    for (page_id, html, _), record_type, refers_to in PAGES:
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (page_id, record_type, refers_to, len(payload), digest, stored_payload)
        )
    records = collect_dicts(read_warc(spark, str(archive)))
    column_names = [
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert_same_rows(
        [tuple(map(record.get, column_names)) for record in records], expected
    )

    records_by_page_id = {record["page_id"]: record for record in records}
    assert (
        records_by_page_id[1]["refers_to_record"] == records_by_page_id[7]["record_id"]
    )
    assert records_by_page_id[2]["url"] == "http://a.example/%20x%0D%0AWARC-Type:%20y"


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = dict(sorted(read_shard_files(archive).items()))
    manifest_rows = collect_tuples(
        shards.read_manifest(spark, str(archive)), "file", "n_bytes", "sha256"
    )
    assert sorted(manifest_rows) == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert len({name.split("-")[1] for name in files}) > 1
    assert sum(len(content) > 22_000 for content in files.values()) == 1
    for content in files.values():
        first_member = zlib.decompressobj(31).decompress(content)
        assert (
            first_member.count(b"WARC/1.1") == 1
            and b"WARC-Type: warcinfo" in first_member
        )
    decompressed = gzip.decompress(b"".join(files.values()))
    page_ids = list(map(int, re.findall(rb"\nPage-ID: (\S+)", decompressed)))
    assert page_ids == sorted(page_ids) and len(page_ids) == len(PAGES) - 1


@pytest.mark.usefixtures("no_broadcasts")
def test_writes_are_deterministic_and_never_overwrite(pages, archive, tmp_path):
    write_warc(pages.repartition(5), str(tmp_path), NOON, **SIZE_OPTIONS)
    assert read_shard_files(tmp_path) == read_shard_files(archive)
    with pytest.raises(FileExistsError):
        shards.write_shards(pages, str(tmp_path), iter, bytes, "", 1)


def test_failed_task_attempt_leaves_no_partial_files(spark, tmp_path):
    def encode(batches):
        for batch in batches:
            for row_id in batch["id"].to_pylist():
                if row_id == 4 and TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("a failure made up for this test")
                yield b"%d" % row_id, 1

    df = spark.range(7, numPartitions=1)
    manifest = shards.write_shards(df, str(tmp_path), encode, lambda _: b">", "", 4)
    file_names = sorted(name for (name,) in collect_tuples(manifest, "file"))
    assert [(tmp_path / name).read_bytes() for name in file_names] == [
        b">012",
        b">345",
        b">6",
    ]
    assert {path.name for path in tmp_path.iterdir()} == {*file_names, "manifest"}


def test_skewed_key_is_split_across_range_partitions(spark):
    skewed_df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id"))
    )
    partitioned_df = shards.range_partition_and_sort(
        skewed_df, "key", F.lit(99), 200_000
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(
            partitioned_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 4000


def test_empty_input_writes_no_warc_files(spark, tmp_path):
    write_warc(make_df(spark, [], PAGE), str(tmp_path), NOON)
    assert read_warc(spark, str(tmp_path)).isEmpty() and not read_shard_files(tmp_path)


def test_sample_pages_round_trip_with_matching_digests(spark):
    pages = queries.load(spark, data_dir("sf0.01"), "pages")
    expected = pages.select("page_id", F.octet_length("html"), F.sha1("html"))
    actual = queries.archived_pages(spark, data_dir("sf0.01"))
    assert_same_rows(
        collect_tuples(actual, "page_id", "payload_bytes", "payload_digest"),
        collect_tuples(expected),
    )
