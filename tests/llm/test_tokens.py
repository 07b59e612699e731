"""Tests for token counts and files against the reference tokenizer, and range coder round trips."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm import pretokens, queries, range_coder
from gaugeline.llm.token_counts import count_tokens
from gaugeline.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    read_shard_files,
    make_df,
    edge_case_documents,
    generate_text,
    token_ids,
    tokenizer,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, data_dir, collect_tuples

FRAGMENTS = [*" \n\t\r'sa1!é 　\x1c\x85²日́", "  ", "'re", "<|endoftext|>", "x" * 17]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


def encode_texts(
    encoder: pretokens.CachingEncoder, texts: list[str]
) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def encoder() -> pretokens.CachingEncoder:
    return pretokens.CachingEncoder(Path(tokenizer_path()).read_text())


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT, max_size=8))
def test_caching_encoder_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(token_ids, texts))


def test_resetting_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pretokens, "_CACHED_PIECES", 64)
    monkeypatch.setattr(pretokens, "_PIECES_PER_LOOKUP", 24)
    small_cache_encoder = pretokens.CachingEncoder(Path(tokenizer_path()).read_text())
    assert (
        encode_texts(small_cache_encoder, [generate_text(1, 500)] * 2)
        == [token_ids(generate_text(1, 500))] * 2
    )


def test_counts_tokens_in_edge_case_rows_with_small_lookup_table(spark):
    rows = [(1, "it's <|endoftext|> over  "), *edge_case_documents()]
    docs = with_conflicting_columns(make_df(spark, rows), "n_tokens", "frequent")
    counts_df = count_tokens(docs, table_size=20)
    assert counts_df.columns == docs.columns
    expected = [(doc_id, len(token_ids(text))) for doc_id, text in rows]
    assert_same_rows(collect_tuples(counts_df, "doc_id", "n_tokens"), expected)
    assert count_tokens(make_df(spark, [])).isEmpty()


def test_token_counts_are_exact_for_alternative_tokenizer(spark):
    tokenizer_name = "word_bpe_49k.json"
    texts = ["", " ", "Hello,  World's end", generate_text(1, 50)]
    counts_df = count_tokens(
        make_df(spark, list(enumerate(texts))), tokenizer_path(tokenizer_name)
    )
    expected = [
        len(tokenizer(tokenizer_name).encode(text, add_special_tokens=False))
        for text in texts
    ]
    assert column(counts_df, "n_tokens") == expected


@pytest.mark.parametrize(
    "ids",
    [
        np.array([0]),
        np.array([range_coder.MAX_IDS - 1, 0] * 3),
        np.zeros(30_000, int),
        np.random.default_rng(1).integers(range_coder.MAX_IDS, size=1025),
        np.random.default_rng(2).zipf(1.3, 300_000) % 50_000,
    ],
    ids=["one id", "extremes", "constant", "uniform", "skewed"],
)
def test_range_coder_round_trip(ids):
    assert np.array_equal(
        range_coder.decompress(range_coder.compress(ids), len(ids)), ids
    )


def test_each_context_order_improves_compression():
    def bits_per_token(ids: np.ndarray) -> float:
        return 8 * len(range_coder.compress(ids.ravel())) / ids.size

    a, b = np.random.default_rng(3).integers(16, size=(2, 100_000))
    assert bits_per_token(a + 40_000) < 4 + 0.4
    assert bits_per_token(np.column_stack([a, a + 16])) < (5 + 0) / 2 + 0.4
    assert (
        bits_per_token(np.column_stack([a, b + 16, (a ^ b) + 32]))
        < (5.6 + 5.6 + 0) / 3 + 0.4
    )


def test_token_files_store_edge_case_rows_in_order_independent_of_partitioning(
    spark, tmp_path
):
    rows = [
        (n * 7 % 40, generate_text(n, 500)) for n in range(40)
    ] + edge_case_documents()
    docs = with_conflicting_columns(make_df(spark, rows), "start", "ids", "_place")
    size_options = {"block_ids": 200_000, "file_bytes": 1, "range_bytes": 40_000}
    manifest = write_token_files(docs, str(tmp_path / "a"), **size_options)
    write_token_files(docs.repartition(3), str(tmp_path / "b"), **size_options)
    assert manifest.count() > 2 and read_shard_files(
        tmp_path / "a"
    ) == read_shard_files(tmp_path / "b")

    stored_rows = sorted(
        collect_tuples(read_token_files(spark, str(tmp_path / "a"))),
        key=lambda row: row[1],
    )
    assert [row[0] for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[1] for row in stored_rows] == [
        0,
        *np.cumsum([row[2] for row in stored_rows[:-1]]),
    ]
    expected = [
        (doc_id, np.array([*token_ids(text), 2], "<u4").tobytes())
        for doc_id, text in rows
    ]
    assert_same_rows([(row[0], row[3]) for row in stored_rows], expected)


def test_preserves_input_order_on_request_and_detects_corruption(spark, tmp_path):
    docs = make_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in (5, 3, 9, 3)]
    )
    write_token_files(docs, str(tmp_path), keep_order=True)
    assert column(
        read_token_files(spark, str(tmp_path)).orderBy("start"), "doc_id"
    ) == [5, 3, 9, 3]

    # Flip one bit to simulate file corruption.
    file_name, content = read_shard_files(tmp_path).popitem()
    (tmp_path / file_name).write_bytes(
        content[:-9] + bytes([content[-9] ^ 1]) + content[-8:]
    )
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(make_df(spark, []), str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not read_shard_files(
        tmp_path
    )


def test_sample_token_counts_and_files_match_reference_tokenizer(spark):
    snapshot_dir = data_dir("sf0.001")
    offset = 0
    expected_counts = []
    expected_index = []
    for doc in (
        pq.read_table(f"{snapshot_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = token_ids(doc["text"])
        expected_counts.append(
            (doc["doc_id"], len(doc["text"].encode()), len(ids), len(ids) > 1024)
        )
        expected_index.append(
            (
                doc["doc_id"],
                offset,
                len(ids) + 1,
                zlib.crc32(np.array([*ids, 2], "<u4")),
            )
        )
        offset += len(ids) + 1
    assert_same_rows(
        collect_tuples(queries.token_counts(spark, snapshot_dir)), expected_counts
    )
    assert_same_rows(
        collect_tuples(queries.stored_tokens(spark, snapshot_dir)), expected_index
    )
