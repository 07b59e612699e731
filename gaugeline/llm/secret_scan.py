"""Detect credentials using regex rules and format models trained on example credentials."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeline.llm import words
from gaugeline.llm.automata import Automaton, learn_automaton
from gaugeline.llm.workers import (
    map_partitions,
    split_batches,
    sanitize_text,
    with_text_columns,
)
from gaugeline.plans.materialize import materialize_lookup, materialize_coalesced

# Maps each kind to (regex, minimum secret length). The last capture group is the secret value.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SECRET_FIELDS = (
    "kind: string, start: long, end: long, value_start: long, log_ratio: double"
)

_SECRETS_ARROW_TYPE = pa.list_(
    pa.struct(
        {"kind": pa.string()}
        | dict.fromkeys(("start", "end", "value_start"), pa.int64())
        | {"log_ratio": pa.float64()}
    )
)
# A secret value is one or more segments of these characters, separated by "." or "=".
_SECRET_CHARACTERS = words.CharacterTable(
    lambda x: x.isascii() and (x.isalnum() or x in "+/_-")
)
_MIN_SECRET_LENGTH = 12


@dataclass(frozen=True)
class FormatModel:
    """One automaton per credential kind, plus the corpus's character bigram log-probabilities."""

    automata: dict[str, Automaton]
    background: np.ndarray


def extract_rule_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of every ``RULES`` match, for use as training examples."""

    def extract_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = _iter_rule_matches(batch["text"])
            if rows := [
                {"kind": kind, "value": match.groups()[-1]}
                for _, kind, match in matches
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    return map_partitions(
        docs.select(sanitize_text().alias("text")),
        extract_values,
        "kind string, value string",
    )


def fit_formats(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    *,
    max_examples: int = 1000,
    max_characters: int = 256_000,
) -> FormatModel:
    """Fit an automaton for each ``kind`` of labelled credential on its distinct ``value``s.

    ``credentials`` defaults to ``extract_rule_credentials(docs)``. After trimming leading and
    trailing ``.`` and ``=``, a value must consist of 12 or more letters, digits and ``+/_.=-``;
    nulls are ignored. Up to ``max_examples`` values are sampled by hash, evenly across kinds, within
    a total budget of ``max_characters``. Values are never truncated. The background model is fitted
    on the candidate spans of all documents.
    """
    credentials = extract_rule_credentials(docs) if credentials is None else credentials
    value = F.btrim(F.col("value").cast("string"), F.lit(".=")).alias("value")
    is_valid = F.col("value").rlike(rf"\A[A-Za-z0-9+/_.=-]{{{_MIN_SECRET_LENGTH},}}+\z")
    labelled = credentials.select(F.col("kind").cast("string"), value)
    examples = materialize_coalesced(labelled.filter(is_valid).distinct())
    # Approximate each value's rank in a random ordering of its kind, avoiding a per-kind sort.
    approx_rank = (
        F.pmod(F.xxhash64("value"), F.lit(1 << 52)) / (1 << 52) * F.col("count")
    )
    with_counts = examples.join(
        materialize_lookup(examples.groupBy("kind").count()), "kind"
    )
    key = F.xxhash64("kind", "value")
    ranked = with_counts.select(
        approx_rank.alias("turn"),
        "kind",
        key.alias("key"),
        F.length("value").alias("size"),
    )
    candidates = ranked.orderBy("turn", "kind", "key").take(max_examples)
    sample = examples.filter(
        key.isin(_select_keys_within_budget(candidates, max_characters))
    ).collect()
    automata = {
        kind: learn_automaton([row.value for row in rows])
        for kind, rows in groupby(sorted(sample), lambda row: row.kind)
    }
    return FormatModel(automata, _fit_background_model(docs))


def scan_secrets(
    docs: DataFrame, model: FormatModel, *, min_log_ratio: float = 12.0
) -> DataFrame:
    """Scan ``text`` and add a ``secrets`` array of ``SECRET_FIELDS``, ordered by start, then kind.

    Offsets are in code points with an exclusive end; an assignment starts at its keyword. Every
    ``RULES`` match is reported with a null ``log_ratio``. In addition, each run of 12 or more
    letters, digits and ``+/_.=-`` is a candidate, as are its parts delimited by ``.`` and ``=``. A
    candidate not fully covered by rule matches is reported as ``like_<kind>`` if its log-likelihood
    under that kind's automaton exceeds the background model's by at least ``min_log_ratio`` nats.
    When candidates overlap, only the highest-scoring one is kept.

    Null and empty texts have no secrets, and long texts are not truncated. Ties between kinds are
    broken alphabetically. All rows are preserved, including duplicates and rows with nulls, and
    empty input produces empty output. An existing ``secrets`` column is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        secrets_by_row = [[] for _ in range(len(texts))]
        rule_masks = {}
        for row, kind, match in _iter_rule_matches(texts):
            secrets_by_row[row].append(
                (kind, *match.span(), match.start(match.lastindex), None)
            )
            if row not in rule_masks:
                rule_masks[row] = np.zeros(len(match.string), bool)
            rule_masks[row][match.start() : match.end()] = True
        for row, kind, start, end, log_ratio in _iter_likely_secrets(
            broadcast_model.value, texts, min_log_ratio
        ):
            if row not in rule_masks or not rule_masks[row][start:end].all():
                secrets_by_row[row].append(
                    (f"like_{kind}", start, end, start, log_ratio)
                )
        sorted_secrets = [
            sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_row
        ]
        return pa.StructArray.from_arrays(
            [pa.array(sorted_secrets, _SECRETS_ARROW_TYPE)], ["secrets"]
        )

    return with_text_columns(
        docs, sanitize_text(), scan_batch, f"secrets array<struct<{SECRET_FIELDS}>>"
    )


def _select_keys_within_budget(candidates: list[Row], char_budget: int) -> list[int]:
    """Return the keys of examples whose total length fits within ``char_budget``.

    The budget is split evenly across (kind, log2 length) buckets, so that neither long nor short
    formats dominate the sample.
    """
    chars_by_bucket, queue, keys = Counter(), [], []
    for row in candidates:
        bucket = row.kind, row.size.bit_length()
        chars_by_bucket[bucket] += row.size
        queue.append((chars_by_bucket[bucket], row.size, row.key))
    for _, size, key in sorted(queue):
        if size <= char_budget:
            char_budget -= size
            keys.append(key)
    return keys


def _iter_rule_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, (pattern, min_length) in RULES.items():
        # Prefilter rows with Arrow's regex engine, which is much faster than Python's.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match.groups()[-1]) >= min_length:
                    yield row, kind, match


def _find_candidate_spans(text: words.Utf8Buffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of candidate segments and chains of segments.

    ``.`` and ``=`` may be part of a value or delimit it, so segments are chained across dots, across
    equals signs and across both. Each chain is also considered without its first or last segment,
    which may be a preceding name or a trailing word.
    """
    starts, ends, bounds = text.runs(text.classes(_SECRET_CHARACTERS).view(bool))
    long_enough = ends - starts >= _MIN_SECRET_LENGTH
    prev_bytes = text.data[starts - 1]
    after_separator = np.setdiff1d(
        np.flatnonzero((prev_bytes == ord(".")) | (prev_bytes == ord("="))), bounds
    )
    gaps = np.array([ends[after_separator - 1], starts[after_separator]])
    dot_counts, equals_counts = (
        np.diff(np.searchsorted(np.flatnonzero(text.data == separator), gaps), axis=0)[
            0
        ]
        for separator in b".="
    )
    chains = []
    for separator_counts in (dot_counts, equals_counts, dot_counts + equals_counts):
        links = np.sort(after_separator[separator_counts == gaps[1] - gaps[0]])
        first = links[np.diff(links, prepend=-1) != 1] - 1
        last = links[np.diff(links, append=-1) != 1]
        chains += [
            (first + skip_first, last - skip_last)
            for skip_first in (0, 1)
            for skip_last in (0, 1)
        ]
    first, last = chains = np.hstack(chains)
    is_valid = (first < last) & (ends[last] - starts[first] >= _MIN_SECRET_LENGTH)
    first, last = np.unique(chains[:, is_valid], axis=1)
    return (
        np.r_[starts[long_enough], starts[first]],
        np.r_[ends[long_enough], ends[last]],
    )


def _encode_bigrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode each candidate's character bigrams as ``128 * a + b``, padding both ends with 0."""
    lengths = ends - starts
    chars = data[words.concat_ranges(starts, lengths)].astype(np.int64)
    padded = np.insert(chars, np.concatenate([[0], np.cumsum(lengths)]), 0)
    return padded[:-1] * 128 + padded[1:]


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(128 * 128, np.int64)
        for batch in split_batches(batches):
            text = words.Utf8Buffer(batch["text"])
            bigrams = _encode_bigrams(text.data, *_find_candidate_spans(text))
            counts += np.bincount(bigrams, minlength=len(counts))
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_partitions(
        docs.select(sanitize_text().alias("text")),
        count_bigrams,
        "pair long, count long",
    )
    counts = np.full((128, 128), 0.5)
    for bigram, total in partial_counts.groupBy("pair").sum("count").collect():
        counts.flat[bigram] += total
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def _iter_likely_secrets(
    model: FormatModel, texts: pa.Array, min_log_ratio: float
) -> Iterator[tuple]:
    """Yield ``(row, kind, start, end, log_ratio)`` for candidates that reach ``min_log_ratio``.

    Offsets are in code points.
    """
    text = words.Utf8Buffer(texts)
    starts, ends = _find_candidate_spans(text)
    if not (model.automata and len(starts)):
        return
    kinds = list(model.automata)
    log_likelihoods = np.array(
        [x.log_likelihood(text.data, starts, ends) for x in model.automata.values()]
    )
    background_log_probs = model.background.take(
        _encode_bigrams(text.data, starts, ends)
    )
    n_bigrams = ends - starts + 1
    log_ratios = log_likelihoods.max(axis=0) - np.add.reduceat(
        background_log_probs, np.cumsum(n_bigrams) - n_bigrams
    )
    candidates = np.flatnonzero(log_ratios >= min_log_ratio)
    covered = np.zeros(len(text.data), bool)
    for index in candidates[
        np.argsort(-log_ratios[candidates], kind="stable")
    ].tolist():
        if covered[starts[index] : ends[index]].any():
            continue
        covered[starts[index] : ends[index]] = True
        row = int(np.searchsorted(text.offsets, starts[index], "right")) - 1
        span = text.code_points(row, starts[index], ends[index])
        yield row, kinds[log_likelihoods[:, index].argmax()], *span, float(
            log_ratios[index]
        )
