"""Listing and reading raw zone files in tasks must match Spark's built-in file sources."""

import bz2
import gzip

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from gaugeline.sources import storage, zone_files
from gaugeline.sources.raw_zone import read_text_lines
from tests.support import column, collect_tuples

# The unusual file names and malformed text are synthetic test data.
FILES = {
    "day=01/plain.json": b"a\n\nb\r\nc\rd",
    "day=01/marked.json": b"\xef\xbb\xbfe\n\xef\xbb\xbff\n",
    "day=01/damaged": b"g\xff\xfe\n",
    "day=01/deeper/it's 100%20 [é] +#.json": b"h\n",
    "day=02/packed.json.gz": gzip.compress(b"i\n") + gzip.compress(b"j\n"),
    "day=02/packed [*] {1} %41.json.bz2": bz2.compress(b"k\n"),
    "day=02/empty.json": b"",
    "day=02/.draft.json": b"hidden\n",
    "day=02/copy.json._COPYING_": b"hidden\n",
    "day=02/_temporary/part.json": b"hidden\n",
}


@pytest.fixture(params=["local", "reached by Arrow", "reached by Spark alone"])
def zone(request, tmp_path, monkeypatch) -> str:
    def fake_arrow_store(*_):
        if request.param == "reached by Spark alone":
            raise pa.ArrowInvalid("an unknown scheme, made up for this test")
        return fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "zone"

    for name, content in FILES.items():
        (tmp_path / "zone" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "zone" / name).write_bytes(content)
    if request.param != "local":
        monkeypatch.setattr(storage, "arrow_store", fake_arrow_store)
    return str(tmp_path / "zone")


def test_files_and_lines_match_spark_file_sources(spark, zone):
    def collect_hex_lines(lines_df) -> list[str]:
        return sorted(column(lines_df.select(F.hex("line").alias("bytes")), "bytes"))

    relative_path = F.substring_index("_metadata.file_path", "/zone/", -1)
    expected_df = spark.read.load(zone, "binaryFile", recursiveFileLookup=True)
    files_df = zone_files.list_files(spark, zone, [f"{zone}/day=01", f"{zone}/day=02"])
    assert sorted(collect_tuples(files_df)) == sorted(
        collect_tuples(expected_df.select(relative_path, "length"))
    )
    lines = collect_hex_lines(zone_files.read_lines(files_df, zone))
    assert (
        lines == collect_hex_lines(read_text_lines(spark, [zone])) and len(lines) == 11
    )


def test_new_file_in_nested_folder_changes_folder_stats(spark, tmp_path, zone):
    folders = [f"{zone}/day=01", f"{zone}/day=02"]
    before = zone_files.get_folder_stats(spark, zone, folders)
    (tmp_path / "zone/day=01/deeper/new.json").write_text("l\n")
    after = zone_files.get_folder_stats(spark, zone, folders)
    assert [before[folder] == after[folder] for folder in folders] == [False, True]


def test_temporary_zone_is_removed_with_its_files(spark):
    with zone_files.temporary_zone(spark) as zone:
        for name in ("day=01/a b.json", "day=01/.draft"):
            storage.write_bytes(spark, f"{zone}/{name}", b"a\n")
    assert not storage.exists(spark, zone)
