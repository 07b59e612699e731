"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Sliding windows over the benchmark's templates and literal words are hashed into a lookup table,
which is broadcast and joined with each document's windows. The matches for each item are then
verified: they must cover enough of it, and name and unit substitutions must be one-to-one.

If the benchmark is too large to broadcast, a shuffle join on the hashes is used instead, and each
document is verified against its candidate items. Both strategies give the same results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import templates, words
from gaugeline.llm.rows import join_findings, select_keyed_texts
from gaugeline.llm.template_matches import (
    LEAK_FIELDS,
    MatchSettings,
    iter_item_windows,
    find_batch_leaks,
    build_window_tables,
)
from gaugeline.llm.templates import Tokens
from gaugeline.llm.workers import map_partitions, split_batches, sanitize_text
from gaugeline.plans.materialize import materialize_lookup, materialize_with_metrics
from gaugeline.session import get_max_broadcast_bytes

_LEAKS_SCHEMA = f"doc_id long, text_key binary, leaks array<struct<{LEAK_FIELDS}>>"
# Upper bound on the size of the benchmark lookup tables, in bytes per word and per item.
_TABLE_SIZE_FACTOR = 130
_FILTER_BITS = 1 << 27


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` for benchmark items (``item_id``, ``text``) in ``text``.

    Each leak has the fields in ``LEAK_FIELDS``: the item, the code point span from the first to the
    last matched word, the matched words, the fraction of name and unit slots filled consistently,
    and whether any slot value differs from the item.

    Null and empty texts never match on either side, and long texts are searched in full. Rows with
    null or duplicate IDs are evaluated on their own text, and all are returned. An item that occurs
    several times is reported at its first occurrence. An empty benchmark flags nothing, and an
    empty corpus returns no rows. Existing ``contaminated`` and ``leaks`` columns are replaced.
    """
    flagged = join_findings(docs, _find_leaks(docs, benchmark, settings), "left")
    leaks = F.coalesce("leaks", F.array().cast(f"array<struct<{LEAK_FIELDS}>>"))
    return flagged.withColumns({"contaminated": F.size(leaks) > 0, "leaks": leaks})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` does not flag, unchanged."""
    return join_findings(
        docs, _find_leaks(docs, benchmark, settings).drop("leaks"), "left_anti"
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the ``leaks`` for each contaminated document."""
    items, metrics = materialize_with_metrics(
        benchmark.select(
            F.col("item_id").cast("long"), sanitize_text().alias("item")
        ).distinct(),
        entries=F.sum(F.regexp_count("item", F.lit(r"[\p{L}\p{M}\p{N}]+")) + 1),
    )
    can_broadcast = (
        metrics["entries"] or 0
    ) * _TABLE_SIZE_FACTOR <= get_max_broadcast_bytes(docs.sparkSession)
    matches = (_search_by_broadcast if can_broadcast else _search_by_shuffle)(
        docs, items, settings
    )
    merged_leaks = F.sort_array(F.array_distinct(F.flatten(F.collect_set("leaks"))))
    return materialize_lookup(
        matches.groupBy("doc_id", "text_key").agg(merged_leaks.alias("leaks"))
    )


def _search_by_broadcast(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(
        build_window_tables(items.toArrow(), settings)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            find_batch_leaks(batch, tables.value) for batch in split_batches(batches)
        )

    return map_partitions(select_keyed_texts(docs), search_batches, _LEAKS_SCHEMA)


def _search_by_shuffle(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Find leaks with a shuffle join, after a fixed-size bitmap filters out most document windows."""
    item_key = F.xxhash64("item").alias("item_key")
    item_windows, metrics = materialize_with_metrics(
        _compute_window_hashes(
            items.select(item_key, F.col("item").alias("text")), settings
        ),
        widths=F.collect_set("width"),
    )
    bit_index = F.pmod("hash", F.lit(_FILTER_BITS)).cast("int")
    bitmap_words = item_windows.select(bit_index.alias("bit")).groupBy(
        F.shiftright("bit", 6)
    )
    bitmap_words = bitmap_words.agg(F.expr("bit_or(shiftleft(1L, bit))")).toArrow()
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    window_filter = docs.sparkSession.sparkContext.broadcast(
        (bitmap, metrics["widths"])
    )

    texts = select_keyed_texts(docs).withColumn("key", F.xxhash64("text_key"))
    doc_windows = _compute_window_hashes(
        texts.select("key", "text"), settings, window_filter
    )
    candidate_keys = (
        doc_windows.join(item_windows, ["hash", "width"])
        .select("key", "item_key")
        .distinct()
    )
    candidate_pairs = texts.join(
        candidate_keys.join(items.select("*", item_key), "item_key"), "key"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            batch_items = pa.table(batch).group_by(["item_id", "item"]).aggregate([])
            yield find_batch_leaks(batch, build_window_tables(batch_items, settings))

    return map_partitions(candidate_pairs, verify_candidates, _LEAKS_SCHEMA)


def _compute_window_hashes(
    texts: DataFrame, settings: MatchSettings, window_filter: Broadcast | None = None
) -> DataFrame:
    """Hash the windows of keyed items, or of documents if given a ``window_filter`` (bitmap, widths)."""
    key_column = texts.columns[0]

    def iter_windows(tokens: Tokens) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if window_filter is None:
            for width, starts, hashes, anchors in iter_item_windows(tokens, settings):
                yield width, starts[anchors], hashes[anchors]
            return
        bitmap, widths = window_filter.value
        for width in widths:
            hashes = words.hash_windows(tokens.canonical, width)
            bit_index = (hashes % _FILTER_BITS).view(np.int64)
            starts = np.flatnonzero(bitmap[bit_index >> 6] >> (bit_index & 63) & 1)
            yield width, starts, hashes[starts]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for tokens in templates.tokenize(words.Utf8Buffer(batch["text"])):
                for width, starts, hashes in iter_windows(tokens):
                    keys = batch[key_column].take(tokens.spans.rows[starts])
                    columns = [keys, hashes.view(np.int64), np.full(len(hashes), width)]
                    yield pa.record_batch(columns, [key_column, "hash", "width"])

    return map_partitions(
        texts, hash_batches, f"{key_column} long, hash long, width long"
    ).distinct()
