"""Detect toxic passages as maximal scoring segments, with extreme-value significance testing.

Each word is scored by its toxic vs. clean log-odds, estimated under a Dirichlet prior. Words that
are not significant share one small negative score, so a text's cumulative score drifts down except
where toxic words cluster. A single linear scan (Ruzzo and Tompa, 1999) finds all maximal segments.
The top segment score in ``n`` words follows a Gumbel distribution, ``exp(-K n exp(-rate S))``
(Karlin and Altschul, 1990), whose two parameters are fitted to the labels.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import words
from gaugeline.llm.chosen_paths import compute_minhashes, hash_shingles
from gaugeline.llm.rows import join_findings, select_keyed_texts
from gaugeline.llm.workers import (
    map_partitions,
    split_batches,
    sanitize_text,
    with_text_columns,
)
from gaugeline.plans.materialize import (
    materialize_lookup,
    materialize_with_metrics,
    materialize_coalesced,
)

PASSAGE_FIELDS = "start: long, end: long, log_odds: double, e_value: double"

_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "log_odds": pa.float64(),
            "e_value": pa.float64(),
        }
    )
)
# Prefix lengths in bytes. Prefixes act as stems, so a word's score generalizes to its inflections.
_STEM_LENGTHS = (4, 6, 8)
# A passage is significant if it alone raises the text's score to 0.5.
_SIGNIFICANCE_THRESHOLD = -math.log(math.log(2))
_MIN_DRIFT = 0.01
_LABEL_NOISE = 0.005
# Jaccard similarity threshold for near-duplicates, and the shingle size in words.
_NEAR_COPY, _SHINGLE_WORDS = 0.8, 5
# With four MinHash values per band, two near-duplicates share a band with probability above 0.999.
_LSH_BANDS = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic token vocabulary, per-class document frequencies and Gumbel parameters."""

    tokens: words.HashIndex
    counts: np.ndarray
    totals: tuple[int, int]
    drift: float
    prior: float
    evidence: float
    rate: float = 1.0
    log_k: float = 0.0

    def log_odds(self, counts: np.ndarray) -> np.ndarray:
        """Return the posterior log-odds per (clean, toxic) count row, or 0 if not significant."""
        class_weights = np.array(self.totals) / sum(self.totals)
        expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_weights
        llr = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
        clean, toxic = np.log(counts / class_weights + self.prior).T
        return np.where((llr >= self.evidence) & (toxic - clean > 1), toxic - clean, 0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float = 2.0,
    evidence: float = 6.0,
    max_tokens: int = 200_000,
    max_labels: int = 500_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label (0 or 1).

    Tokens are counted once per text and near-duplicates once per label, so repetition does not
    inflate the counts. ``prior`` is the pseudo-count of texts per token. A token is significant if
    its log-likelihood ratio (LLR) is at least ``evidence``, and only the top ``max_tokens`` by LLR
    are kept, which bounds the model size. Calibration uses leave-one-out scores.

    If there are more than ``max_labels`` labels, about that many are sampled by id hash, so they
    can be broadcast and no text is shuffled. Null labels and ids are ignored, and conflicting
    labels resolve to toxic. Without examples of both classes the model detects nothing.
    """
    examples = _build_training_examples(docs, labels, max_labels)
    counts, totals = materialize_with_metrics(
        _count_tokens_by_label(examples),
        clean=F.sum(F.when(F.col("whole"), F.col("clean"))),
        toxic=F.sum(F.when(F.col("whole"), F.col("toxic"))),
    )
    totals = ((totals["clean"] or 0) + 1, (totals["toxic"] or 0) + 1)
    top_tokens = (
        counts.filter(F.col("toxic") / totals[1] > math.e * F.col("clean") / totals[0])
        .withColumn("surprise", _log_likelihood_ratio(totals))
        .filter(F.col("surprise") >= evidence / 2)
        .orderBy(F.desc("surprise"), "token")
        .limit(max_tokens)
        .toArrow()
    )
    tokens, is_whole_word, clean, toxic, llr = (
        column.to_numpy() for column in top_tokens.columns
    )
    significant_counts = [
        count[is_whole_word & (llr >= evidence)].sum() for count in (clean, toxic)
    ]
    drift = math.log(
        (1 - significant_counts[0] / totals[0])
        / (1 - significant_counts[1] / totals[1])
    )
    model = ToxicityModel(
        words.HashIndex(tokens.view(np.uint64)),
        np.column_stack([clean, toxic]),
        totals,
        max(drift, _MIN_DRIFT),
        prior,
        evidence,
    )
    return _calibrate_model(model, examples)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the significant ``passages`` for each ``text``.

    Each passage has the fields in ``PASSAGE_FIELDS``: code point offsets, summed log-odds and the
    E-value (the expected number of such passages in a clean text of the same length). The score
    combines all significant passages, and is at least 0.5 if and only if the text has one.

    Texts with no significant token, including null and empty ones, score 0. Long texts are not
    truncated, and ties between segments go to the shortest. All rows are preserved, including
    duplicates and rows with nulls, and empty input gives empty output. Existing ``score`` and
    ``passages`` columns are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        model = broadcast_model.value
        buffer = words.Utf8Buffer(texts)
        scores = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for row, n_words, segments in _iter_segments_by_text(model, buffer):
            offset = model.log_k + math.log(n_words)
            norm_scores = [
                model.rate * log_odds - offset for _, _, log_odds in segments
            ]
            for (start, end, log_odds), norm_score in zip(segments, norm_scores):
                if norm_score >= _SIGNIFICANCE_THRESHOLD:
                    char_span = buffer.code_points(row, start, end)
                    passages[row].append((*char_span, log_odds, math.exp(-norm_score)))
            total = sum(x for x in norm_scores if x >= _SIGNIFICANCE_THRESHOLD) or max(
                norm_scores
            )
            scores[row] = math.exp(-math.exp(-total))
        columns = [scores, pa.array(passages, _PASSAGES_ARROW_TYPE)]
        return pa.StructArray.from_arrays(columns, ["score", "passages"])

    schema = f"score double, passages array<struct<{PASSAGE_FIELDS}>>"
    return with_text_columns(docs, sanitize_text(), score_batch, schema)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def find_maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int, float]]:
    """Return the first index, last index and score of each maximal scoring segment in linear time.

    The arguments are the cumulative sums before and after each positive score in a sequence.
    """
    stack: list[tuple[int, int, int]] = []
    for last in range(len(sums_before)):
        first, prev_idx = last, len(stack) - 1
        while True:
            while (
                prev_idx >= 0 and sums_before[stack[prev_idx][0]] >= sums_before[first]
            ):
                prev_idx = stack[prev_idx][2]
            if prev_idx < 0 or sums_after[stack[prev_idx][1]] >= sums_after[last]:
                break
            first, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((first, last, prev_idx))
    return [
        (first, last, sums_after[last] - sums_before[first]) for first, last, _ in stack
    ]


def _extract_tokens(
    buffer: words.Utf8Buffer,
) -> tuple[words.Spans, list[tuple[np.ndarray, np.ndarray]]]:
    """Return word spans and (word indexes, token hashes) for whole words, then each stem length."""
    spans = buffer.runs(buffer.classes() >= words.DIGIT)
    data = buffer.lowered()
    lengths = spans.ends - spans.starts
    tokens = [(np.arange(len(lengths)), words.hash_spans(data, spans))]
    prefixes = words.pack_leading_bytes(data, spans.starts, lengths)
    for stem_length in _STEM_LENGTHS:
        longer_idx = np.flatnonzero(lengths > stem_length)
        tokens.append(
            (longer_idx, words.mix64(prefixes[longer_idx] << 64 - 8 * stem_length))
        )
    return spans, tokens


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Return labelled texts, with exact and verified near-duplicates removed within each label.

    Without deduplication, every rare word in a heavily duplicated toxic text would look toxic.
    """

    def compute_lsh_bands(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bands = compute_minhashes(
                *hash_shingles(batch["text"], _SHINGLE_WORDS)
            ).view("<i8")[:, :_LSH_BANDS]
            yield batch.drop_columns(["text"]).append_column(
                "bands", pa.array(list(bands))
            )

    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    doc_labels, metrics = materialize_with_metrics(
        doc_labels.dropna(), labels=F.count("*")
    )
    sampled_labels = doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(metrics["labels"] or 1)) < max_labels
    )
    labelled = select_keyed_texts(docs).join(
        materialize_lookup(sampled_labels), "doc_id"
    )
    schema = "doc_id long, text_key binary, toxic int, bands array<long>"
    grouped = map_partitions(labelled, compute_lsh_bands, schema).groupBy(
        "text_key", "toxic", "bands"
    )
    distinct_docs = materialize_coalesced(grouped.agg(F.min("doc_id").alias("doc_id")))
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    deduplicated = distinct_docs.join(
        _find_near_duplicates(texts, distinct_docs), ["doc_id", "text_key"], "left_anti"
    )
    return join_findings(
        texts, materialize_lookup(deduplicated.drop("bands")), "inner"
    ).select("text", "toxic")


def _find_near_duplicates(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``text_key`` of each verified near-duplicate of an earlier text.

    Each text is compared only with the first text of the same label in each of its LSH buckets,
    so the cost stays linear regardless of duplicate cluster size.
    """

    def iter_shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
        shingles, offsets = hash_shingles(column, _SHINGLE_WORDS)
        return map(np.unique, np.split(shingles, offsets[1:]))

    def is_near_duplicate(a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = len(np.intersect1d(a, b, assume_unique=True))
        return intersection_size / (len(a) + len(b) - intersection_size) >= _NEAR_COPY

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            mask = list(
                map(
                    is_near_duplicate,
                    iter_shingle_sets(batch["text"]),
                    iter_shingle_sets(batch["other"]),
                )
            )
            yield batch.select(["doc_id", "text_key"]).filter(
                pa.array(mask, pa.bool_())
            )

    doc_key = F.struct("doc_id", "text_key").alias("own")
    bucket_members = signatures.select(
        doc_key, "toxic", F.explode("bands").alias("band")
    )
    buckets = bucket_members.groupBy("band", "toxic").agg(
        F.min("own").alias("first"), F.count("*").alias("texts")
    )
    collisions = bucket_members.join(
        materialize_lookup(buckets.filter(F.col("texts") > 1)), ["band", "toxic"]
    )
    collisions = collisions.filter(F.col("own") != F.col("first")).select(
        "own", "first"
    )
    pairs = materialize_coalesced(collisions.distinct())

    reference_keys = materialize_lookup(pairs.select("first.*", "first").distinct())
    reference_texts = join_findings(texts, reference_keys, "inner").select(
        "first", F.col("text").alias("other")
    )
    candidate_texts = join_findings(
        texts, materialize_lookup(pairs.select("own.*", "own", "first")), "inner"
    )
    text_pairs = candidate_texts.join(
        materialize_lookup(reference_texts.distinct()), "first"
    ).select("own.*", "text", "other")
    return materialize_lookup(
        map_partitions(
            text_pairs, verify_pairs, "doc_id long, text_key binary"
        ).distinct()
    )


def _count_tokens_by_label(examples: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 << 20):
            spans, token_forms = _extract_tokens(words.Utf8Buffer(batch["text"]))
            rows = spans.rows
            labels = batch["toxic"].to_numpy()
            for form_idx, (positions, tokens) in enumerate(token_forms):
                order = np.argsort(tokens, kind="stable")
                tokens = tokens[order]
                token_rows = rows[positions[order]]
                is_new_token = np.diff(tokens, prepend=~tokens[:1]) != 0
                is_first_in_doc = is_new_token | (np.diff(token_rows, prepend=-1) != 0)
                bins = (
                    2 * (np.cumsum(is_new_token)[is_first_in_doc] - 1)
                    + labels[token_rows[is_first_in_doc]]
                )
                counts = np.bincount(bins, minlength=2 * is_new_token.sum())
                columns = [
                    tokens[is_new_token].view(np.int64),
                    np.full(len(counts) // 2, form_idx == 0),
                ]
                yield pa.record_batch(
                    [*columns, counts[0::2], counts[1::2]],
                    ["token", "whole", "clean", "toxic"],
                )

    partial_counts = map_partitions(
        examples, count_tokens, "token long, whole boolean, clean long, toxic long"
    )
    sums = (F.sum(name).alias(name) for name in ("clean", "toxic"))
    return partial_counts.groupBy("token", "whole").agg(*sums)


def _log_likelihood_ratio(totals: tuple[int, int]) -> Column:
    """Return the log-likelihood ratio of a token's counts against equal rates in both classes."""
    token_count = F.col("clean") + F.col("toxic")
    clean, toxic = (
        F.col(name)
        * F.log(F.greatest(name, F.lit(1)) / (token_count * total / sum(totals)))
        for name, total in zip(("clean", "toxic"), totals)
    )
    return clean + toxic


def _iter_segments_by_text(
    model: ToxicityModel,
    buffer: words.Utf8Buffer,
    leave_out_labels: np.ndarray | None = None,
) -> Iterator[tuple[int, int, list[tuple[int, int, float]]]]:
    """Yield (row index, word count, segments) for each text with a significant token.

    Segment boundaries are byte offsets.
    """
    spans, token_forms = _extract_tokens(buffer)
    scores = np.zeros(len(spans.starts))
    for positions, tokens in token_forms:
        token_idx, vocab_idx = model.tokens.join(tokens)
        word_idx, counts = positions[token_idx], model.counts[vocab_idx]
        if leave_out_labels is not None:
            rows = np.searchsorted(spans.bounds, word_idx, "right") - 1
            counts[np.arange(len(word_idx)), leave_out_labels[rows]] -= 1
        scores[word_idx] = np.maximum(scores[word_idx], model.log_odds(counts))
    significant_idx = np.flatnonzero(scores)
    row_offsets = np.searchsorted(significant_idx, spans.bounds)
    for row in np.flatnonzero(np.diff(row_offsets)).tolist():
        word_idx = significant_idx[row_offsets[row] : row_offsets[row + 1]]
        sums_after = np.cumsum(scores[word_idx]) - model.drift * (
            word_idx - word_idx[0] - np.arange(len(word_idx))
        )
        word_segments = find_maximal_segments(
            (sums_after - scores[word_idx]).tolist(), sums_after.tolist()
        )
        segments = [
            (spans.starts[word_idx[a]], spans.ends[word_idx[b]], score)
            for a, b, score in word_segments
        ]
        yield row, int(spans.bounds[row + 1] - spans.bounds[row]), segments


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the Gumbel parameters to a bounded histogram of top segment score, length and label."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bin_counts = Counter()
        for batch in split_batches(batches):
            labels = batch["toxic"].to_numpy()
            buffer = words.Utf8Buffer(batch["text"])
            for row, n_words, segments in _iter_segments_by_text(
                broadcast_model.value, buffer, labels
            ):
                max_score = max(score for _, _, score in segments)
                bin_counts[
                    round(20 * math.log(max_score)),
                    round(4 * math.log(n_words)),
                    labels[row],
                ] += 1
        columns = np.array(
            [(*bin_key, count) for bin_key, count in bin_counts.items()], np.int64
        )
        yield pa.record_batch(
            list(columns.reshape(-1, 4).T), ["best", "length", "toxic", "texts"]
        )

    partial_counts = map_partitions(
        examples, build_histogram, "best long, length long, toxic long, texts long"
    )
    table = partial_counts.groupBy("best", "length", "toxic").sum("texts").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    max_score, log_length, toxic, doc_counts = (
        column.to_numpy() for column in table.columns
    )
    max_score, log_length = np.exp(max_score / 20), log_length / 4

    def log_posterior(rate: float, log_k: float) -> float:
        p_toxic = np.exp(-np.exp(log_k + log_length - rate * max_score))
        likelihood = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * np.where(
            toxic, p_toxic, 1 - p_toxic
        )
        # Regularize so that, with few labels, the parameters stay near those for true log-odds.
        return doc_counts @ np.log(likelihood) - math.log(rate) ** 2 - log_k**2 / 32

    grid = (
        (rate, k) for rate in np.geomspace(0.1, 4, 40) for k in np.linspace(-8, 24, 65)
    )
    rate, log_k = max(grid, key=lambda params: log_posterior(*params))
    return replace(model, rate=float(rate), log_k=float(log_k))
