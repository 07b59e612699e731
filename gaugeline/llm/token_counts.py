"""Compute exact token counts with a two-tier lookup, without shuffling the documents."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gaugeline.llm.pretokens import (
    PretokenHashTable,
    compute_pretoken_keys,
    broadcast_tokenizer,
    get_worker_encoder,
)
from gaugeline.llm.workers import (
    map_partitions,
    split_batches,
    sanitize_text,
    with_text_columns,
)

_SUMMARY_SCHEMA = "frequent array<struct<piece: binary, count: long>>"
_ENTRY_SCHEMA = pa.schema([("piece", pa.binary()), ("count", pa.int64())])
_MAX_FREQUENT_PRETOKEN_BYTES = 32
_SUMMARIES_PER_MERGE = 16


def count_tokens(
    docs: DataFrame, tokenizer: str | None = None, *, table_size: int = 1 << 17
) -> DataFrame:
    """Add ``n_tokens``: the number of tokens in ``text``, without adding BOS or EOS tokens.

    The first pass finds the ``table_size`` most frequent pre-tokens and broadcasts a hash table of
    their token counts (34 bytes per entry). The second pass sums the counts from that table. Misses
    fall back to a per-worker cache backed by the tokenizer. The table's contents, including how
    ties at the frequency cutoff are broken, affect only performance.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file; a special token's string in a text
    counts as that token. Null and empty texts have 0 tokens, and long texts are not truncated. All
    rows are preserved, including duplicates and rows with nulls, and empty input produces empty
    output. An existing ``n_tokens`` column is replaced.
    """
    tokenizer_config = broadcast_tokenizer(docs.sparkSession, tokenizer)
    frequent_pretokens = _find_frequent_pretokens(docs, tokenizer_config, table_size)
    table = PretokenHashTable(len(frequent_pretokens), np.uint8)
    table.add(
        compute_pretoken_keys(frequent_pretokens),
        get_worker_encoder(tokenizer_config.value).count(frequent_pretokens),
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    def count_batch_tokens(texts: pa.Array) -> pa.StructArray:
        encoder = get_worker_encoder(tokenizer_config.value)
        pretokens, bounds = encoder.split(texts)
        counts = broadcast_table.value.get(compute_pretoken_keys(pretokens)).astype(
            np.int64
        )
        misses = np.flatnonzero(counts == 0)
        counts[misses] = encoder.count(pretokens.take(misses))
        cumulative_counts = np.concatenate([[0], np.cumsum(counts)])
        return pa.StructArray.from_arrays(
            [np.diff(cumulative_counts[bounds])], ["n_tokens"]
        )

    return with_text_columns(docs, sanitize_text(), count_batch_tokens, "n_tokens long")


def _find_frequent_pretokens(
    docs: DataFrame, tokenizer_config: Broadcast, top_k: int
) -> pa.Array:
    """Find frequent pre-tokens by tree-reducing one ``top_k`` summary row per partition."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def count_pretokens(texts: pa.Array) -> pa.Table:
            counts = pc.value_counts(
                get_worker_encoder(tokenizer_config.value).split(texts)[0]
            )
            is_short = pc.less_equal(
                pc.binary_length(counts.field(0)), _MAX_FREQUENT_PRETOKEN_BYTES
            )
            return pa.table(counts.filter(is_short).flatten(), schema=_ENTRY_SCHEMA)

        yield _merge_top_counts(
            (
                count_pretokens(batch["text"])
                for batch in split_batches(batches, 4 << 20)
            ),
            top_k,
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            row.values.flatten() for batch in batches for row in batch["frequent"]
        )
        yield _merge_top_counts(
            (pa.table(columns, schema=_ENTRY_SCHEMA) for columns in entries), top_k
        )

    texts = docs.select(sanitize_text().alias("text"))
    summaries = map_partitions(texts, summarize_partition, _SUMMARY_SCHEMA)
    n_partitions = texts.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _SUMMARIES_PER_MERGE)
        summaries = map_partitions(
            summaries.repartition(n_partitions), merge_summaries, _SUMMARY_SCHEMA
        )
    pretokens = summaries.select("frequent.piece").toArrow()["piece"]
    return pc.list_flatten(pretokens).cast(pa.large_binary()).unique()


def _merge_top_counts(partial_counts: Iterable[pa.Table], top_k: int) -> pa.RecordBatch:
    summary = _ENTRY_SCHEMA.empty_table()
    for counts in partial_counts:
        groups = pa.concat_tables([summary, counts]).group_by(
            "piece", use_threads=False
        )
        summary = groups.aggregate([("count", "sum")]).rename_columns(
            _ENTRY_SCHEMA.names
        )
        if len(summary) > top_k:
            summary = summary.take(
                np.argpartition(-summary["count"].to_numpy(), top_k)[:top_k]
            )
    columns = [column.combine_chunks() for column in summary.columns]
    entries = pa.StructArray.from_arrays(columns, _ENTRY_SCHEMA.names)
    return pa.record_batch(
        {"frequent": pa.ListArray.from_arrays([0, len(entries)], entries)}
    )
