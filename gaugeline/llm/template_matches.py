"""Detect benchmark leaks by hash-joining document and item token windows and verifying matches."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gaugeline.llm import templates, words
from gaugeline.llm.templates import Tokens

LEAK_FIELDS = "item_id long, start long, end long, n_words long, consistency double, reworded boolean"

_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("item_id", "start", "end", "n_words")]
        + [("consistency", pa.float64()), ("reworded", pa.bool_())]
    )
)
# A window that occurs more often than this in a benchmark is treated as a common phrase.
_COMMON_PHRASE_THRESHOLD = 8


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for reporting overlap between a document and a benchmark item as a leak."""

    window: int = 8
    # Minimum number of plain (non-placeholder) words. A template window with fewer counts only
    # within a longer match that meets the minimum. An item with fewer in total is too generic as a
    # template and is only matched verbatim.
    plain_words: int = 4
    # A leak must match this many words or this fraction of the item, whichever is smaller.
    enough_words: int = 13
    enough_share: float = 0.7
    # Items with fewer words are skipped because they are likely to be everyday phrases.
    shortest_item: int = 5
    consistency: float = 0.8


def iter_item_windows(
    items: Tokens, settings: MatchSettings
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(width, starts, hashes, is_anchor)`` for the item windows of each width.

    Every match with enough plain words contains an *anchor*: a window that meets the minimum by
    itself or, if the plain words are further apart, the window that starts at the first of them.
    """
    bounds = items.spans.bounds
    is_plain = items.types == templates.WORD
    lengths = np.diff(bounds)
    plain_cumsum = _cumulative_word_counts(items)
    is_eligible = (lengths >= settings.shortest_item) & (
        np.diff(plain_cumsum[bounds]) >= settings.plain_words
    )
    widths = np.minimum(lengths, settings.window) * is_eligible
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        starts = words.concat_ranges(
            bounds[:-1][has_width], lengths[has_width] - width + 1
        )
        is_anchor = is_plain[starts] | (
            plain_cumsum[starts + width] - plain_cumsum[starts] >= settings.plain_words
        )
        yield width, starts, words.hash_windows(items.canonical, width)[
            starts
        ], is_anchor


def build_window_tables(
    items: pa.Table, settings: MatchSettings
) -> list["WindowTable"]:
    tokenizations = templates.tokenize(words.Utf8Buffer(items["item"].combine_chunks()))
    ids = items["item_id"].to_pylist()
    return [WindowTable(tokens, ids, settings) for tokens in tokenizations]


def find_batch_leaks(
    docs: pa.RecordBatch, tables: list["WindowTable"]
) -> pa.RecordBatch:
    """Return the documents that contain leaks, with one match per benchmark item.

    A template match replaces a verbatim match if it is longer or has substituted values.
    """
    text = words.Utf8Buffer(docs["text"])
    leaks_by_row = {}
    for table, tokens in zip(tables, templates.tokenize(text)):
        for row, item, leak in table.leaks_in(text, tokens):
            best = leaks_by_row.setdefault(row, {}).setdefault(item, leak)
            if (
                leak["end"] - leak["start"] > best["end"] - best["start"]
                or leak["reworded"]
            ):
                leaks_by_row[row][item] = leak
    leaks = pa.array(
        [list(leaks.values()) for leaks in leaks_by_row.values()], _LEAKS_ARROW_TYPE
    )
    matched_docs = docs.select(["doc_id", "text_key"]).take(
        pa.array(leaks_by_row.keys(), pa.int64())
    )
    return matched_docs.append_column("leaks", leaks)


class _WindowIndex(NamedTuple):
    """Ordered item windows of one width, plus an index from join keys (``telling``) to items."""

    width: int
    firsts: np.ndarray
    hashes: np.ndarray
    telling: words.HashIndex
    items: np.ndarray


class WindowTable:
    """The build side of the hash join: benchmark item windows in verbatim or template form.

    Thousands of items may share a common phrase ("which of the following is true of"). If such
    phrases cover too little of an item to form a leak, only its other windows are used as join
    keys. Join keys must also be anchors. Neither filter causes false negatives, and verification
    uses all of an item's windows.
    """

    def __init__(self, items: Tokens, ids: list[int | None], settings: MatchSettings):
        self._ids, self._settings = ids, settings
        self._bounds = items.spans.bounds
        self._types = items.types
        self._values = items.literal
        self._plain = _cumulative_word_counts(items)
        proportional_threshold = np.ceil(settings.enough_share * np.diff(self._bounds))
        self._needed = np.minimum(settings.enough_words, proportional_threshold)
        self._tables = [
            self._indexed(*windows) for windows in iter_item_windows(items, settings)
        ]

    def leaks_in(
        self, text: words.Utf8Buffer, tokens: Tokens
    ) -> Iterator[tuple[int, int, dict]]:
        """Yield ``(row, item index, leak)`` for every benchmark item found in a document."""
        bounds = tokens.spans.bounds
        for table in self._tables:
            hashes = words.hash_windows(tokens.canonical, table.width)
            rows = np.searchsorted(bounds, table.telling.present(hashes), "right") - 1
            for row in np.unique(rows).tolist():
                doc_hashes = hashes[
                    bounds[row] : max(bounds[row + 1] - table.width + 1, 0)
                ]
                for item, leak in self._leaks_of_text(
                    table, tokens, doc_hashes, bounds[row]
                ):
                    start, end = text.code_points(row, *leak.pop("bytes"))
                    yield row, item, leak | {
                        "item_id": self._ids[item],
                        "start": start,
                        "end": end,
                    }

    def _indexed(
        self, width: int, starts: np.ndarray, hashes: np.ndarray, is_anchor: np.ndarray
    ) -> _WindowIndex:
        items = np.searchsorted(self._bounds, starts, "right") - 1
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        is_generic = (counts[inverse] > _COMMON_PHRASE_THRESHOLD) | ~is_anchor
        added_coverage = np.minimum(np.diff(starts[is_generic], prepend=-width), width)
        generic_coverage = np.bincount(
            items[is_generic], added_coverage, len(self._needed)
        )
        is_join_key = is_anchor & (
            ~is_generic | (generic_coverage >= self._needed)[items]
        )
        return _WindowIndex(
            width,
            starts,
            hashes,
            words.HashIndex(hashes[is_join_key]),
            items[is_join_key],
        )

    def _leaks_of_text(
        self, table: _WindowIndex, tokens: Tokens, doc_hashes: np.ndarray, offset: int
    ) -> Iterator[tuple[int, dict]]:
        """Verify the candidate items for one document, whose windows start at token ``offset``."""
        doc_index = words.HashIndex(doc_hashes)
        for item in np.unique(
            table.items[table.telling.join(np.unique(doc_hashes))[1]]
        ).tolist():
            windows = slice(
                *np.searchsorted(table.firsts, self._bounds[item : item + 2])
            )
            starts = table.firsts[windows]
            item_hash_index = words.HashIndex(table.hashes[windows])
            matched = np.sort(doc_index.join(np.unique(table.hashes[windows]))[1])
            # Join in overlapping chunks so a periodic item's hits do not grow with document length.
            step = 2 * (len(starts) + table.width)
            for chunk in (
                matched[i : i + 2 * step] for i in range(0, len(matched), step)
            ):
                hits, entries = item_hash_index.join(doc_hashes[chunk])
                doc_starts = offset + chunk[hits]
                if leak := self._verify(
                    tokens, item, doc_starts, starts[entries], table.width
                ):
                    yield item, leak
                    break

    def _verify(
        self,
        tokens: Tokens,
        item: int,
        doc_starts: np.ndarray,
        item_starts: np.ndarray,
        width: int,
    ) -> dict | None:
        """Return the first occurrence of an item among its hits that qualifies as a leak, if any."""
        item_length = self._bounds[item + 1] - self._bounds[item]
        min_words = self._needed[item]
        if len(doc_starts) * width < min_words:
            return None
        valid_hits = self._in_plain_match(doc_starts, item_starts, width)
        for alignment in _iter_alignments(
            doc_starts[valid_hits], item_starts[valid_hits], width, item_length
        ):
            if len(alignment) < min_words:
                continue
            item_positions = list(alignment)
            doc_positions = list(alignment.values())
            item_values = self._values[item_positions]
            doc_values = tokens.literal[doc_positions]
            # Exclude numbers from the consistency check: two may be equal by chance in one version.
            is_name_or_unit = self._types[item_positions] >= templates.NAME
            consistency = _slot_consistency(
                item_values[is_name_or_unit].tolist(),
                doc_values[is_name_or_unit].tolist(),
            )
            if consistency >= self._settings.consistency:
                return {
                    "bytes": (
                        tokens.spans.starts[min(doc_positions)],
                        tokens.spans.ends[max(doc_positions)],
                    ),
                    "n_words": len(alignment),
                    "consistency": consistency,
                    "reworded": bool((item_values != doc_values).any()),
                }
        return None

    def _in_plain_match(
        self, doc_starts: np.ndarray, item_starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return the indices of hits whose maximal contiguous match has enough plain words."""
        order = np.lexsort((item_starts, doc_starts - item_starts))
        doc_starts = doc_starts[order]
        item_starts = item_starts[order]
        run_bounds = np.flatnonzero(
            np.r_[True, (np.diff(doc_starts) != 1) | (np.diff(item_starts) != 1), True]
        )
        plain_counts = (
            self._plain[item_starts[run_bounds[1:] - 1] + width]
            - self._plain[item_starts[run_bounds[:-1]]]
        )
        return order[
            np.repeat(plain_counts >= self._settings.plain_words, np.diff(run_bounds))
        ]


def _cumulative_word_counts(tokens: Tokens) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(tokens.types == templates.WORD)]).astype(
        np.int32
    )


def _iter_alignments(
    doc_starts: np.ndarray, item_starts: np.ndarray, width: int, item_length: int
) -> Iterator[dict]:
    """Yield a mapping from item positions to document positions for each occurrence of the item.

    Hits from one occurrence have nearly the same shift; insertions and deletions change it slightly.
    A phrase repeated within the item also causes misaligned hits, so the most frequent shift wins.
    """
    order = np.argsort(doc_starts - item_starts, kind="stable")
    shifts = (doc_starts - item_starts)[order]
    for hits in np.split(
        order, 1 + np.flatnonzero(np.diff(shifts) > min(width, item_length // 2))
    ):
        shift_counts = np.unique(
            doc_starts[hits] - item_starts[hits], return_counts=True
        )[1]
        hits = hits[np.argsort(np.repeat(shift_counts, shift_counts), kind="stable")]
        pairs = zip(item_starts[hits].tolist(), doc_starts[hits].tolist())
        yield {
            item_start + i: doc_start + i
            for item_start, doc_start in pairs
            for i in range(width)
        }


def _slot_consistency(item_values: list[int], doc_values: list[int]) -> float:
    """Return the fraction of slots that fit a one-to-one mapping built greedily by pair frequency."""
    mapped_sources = set()
    mapped_targets = set()
    n_consistent = 0
    for (source, target), n_slots in Counter(
        zip(item_values, doc_values)
    ).most_common():
        if source not in mapped_sources and target not in mapped_targets:
            mapped_sources.add(source)
            mapped_targets.add(target)
            n_consistent += n_slots
    return n_consistent / len(item_values) if item_values else 1.0
