"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

import hashlib
import unicodedata
from collections.abc import Callable
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE, SYMBOL, DIGIT, LETTER, CAPITAL = range(5)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_MAX_VECTORIZED_HASH_BYTES = 64


class CharacterTable:
    """Lazily populated lookup table that memoizes a per-character function by code point."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._plus_one = np.zeros(0x110000, np.int32)
        self.ascii = bytes(
            function(chr(code_point)) for code_point in range(128)
        ) + bytes(128)

    def __getitem__(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._plus_one[code_points] == 0]
        ).tolist():
            self._plus_one[code_point] = self._function(chr(code_point)) + 1
        return self._plus_one[code_points] - 1


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return SPACE
    if category in ("Lu", "Lt"):
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(category[0], SYMBOL)


def _lowercase_same_width(character: str) -> int:
    lower = character.lower()
    is_same_width = len(lower) == 1 and len(lower.encode()) == len(character.encode())
    return ord(lower if is_same_width else character)


CHARACTER_CLASSES = CharacterTable(_classify_character)
_LOWERCASE_TABLE = CharacterTable(_lowercase_same_width)


class Spans(NamedTuple):
    """Sorted byte ranges. The spans of text ``i`` are at indexes ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """Row index of the text containing each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class Utf8Buffer:
    """Non-null texts in one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def classes(self, table: CharacterTable = CHARACTER_CLASSES) -> np.ndarray:
        """Return, for each byte, the ``table`` value of the character it belongs to."""
        classes = self._translated(table)
        for width, starts, code_points in self._wide_characters:
            char_classes = table[code_points]
            for offset in range(width):
                classes[starts + offset] = char_classes
        return classes

    def lowered(self) -> np.ndarray:
        """Return the lowercased bytes. Characters whose UTF-8 width would change are left as is."""
        data = self._translated(_LOWERCASE_TABLE)
        for width, starts, code_points in self._wide_characters:
            code_points = _LOWERCASE_TABLE[code_points]
            for offset in range(width - 1, 0, -1):
                data[starts + offset] = 0x80 | code_points & 0x3F
                code_points >>= 6
            data[starts] = (0xFF00 >> width) & 0xFF | code_points
        return data

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def code_points(self, row: int, *byte_offsets: int) -> list[int]:
        """Convert byte offsets to code point offsets relative to the start of text ``row``."""
        positions = np.array([self.offsets[row], *byte_offsets])
        positions -= np.searchsorted(self._continuations, positions)
        return (positions[1:] - positions[0]).tolist()

    def _translated(self, table: CharacterTable) -> np.ndarray:
        return np.frombuffer(bytearray(self.data.data).translate(table.ascii), np.uint8)

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    @cached_property
    def _wide_characters(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Byte offsets and code points of multibyte characters, grouped by width (2, 3 or 4)."""
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        lead_bytes = self.data[lead_offsets]
        widths = 2 + (lead_bytes >= 0xE0).astype(np.uint8) + (lead_bytes >= 0xF0)
        groups = []
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = self.data[starts].astype(np.int64) & 0x7F >> width
            for offset in range(1, width):
                code_points = code_points << 6 | self.data[starts + offset] & 0x3F
            groups.append((width, starts, code_points))
        return groups


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_A
    values = (values ^ values >> 27) * _MIX_B
    return values ^ values >> 31


def fold(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with another value. The result is order-dependent."""
    return hashes * _GOLDEN_GAMMA + values


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight bytes from each start offset into a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    strided_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_spans(data: np.ndarray, spans: Spans) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each span."""
    starts = spans.starts
    lengths = spans.ends - spans.starts
    hashes = mix64(
        fold(lengths.view(np.uint64), pack_leading_bytes(data, starts, lengths))
    )
    pending_idx = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
        if not len(pending_idx):
            break
        chunks = pack_leading_bytes(
            data, starts[pending_idx] + offset, lengths[pending_idx] - offset
        )
        hashes[pending_idx] = mix64(hashes[pending_idx] + chunks)
        pending_idx = pending_idx[lengths[pending_idx] > offset + 8]
    for index in pending_idx.tolist():
        digest = hashlib.blake2b(data[starts[index] : spans.ends[index]], digest_size=8)
        hashes[index] = int.from_bytes(digest.digest())
    return hashes


def hash_words(words: list[str]) -> np.ndarray:
    """Lowercase each word and hash it with ``hash_spans``."""
    buffer = Utf8Buffer(pa.array(words, pa.string()))
    spans = Spans(buffer.offsets[:-1], buffer.offsets[1:], np.arange(len(words) + 1))
    return hash_spans(buffer.lowered(), spans)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes, indexed by window start."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    return reduce(
        fold, (hashes[offset : offset + n_windows] for offset in range(window_size))
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


class HashIndex:
    """Sorted index of hashes, optimized for bulk lookups where most probes miss."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._shift = 64 - max(16, len(hashes).bit_length() + 3)
        self._taken = np.zeros(1 << 64 - self._shift, bool)
        self._taken[hashes >> self._shift] = True

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe indexes (ascending) and stored hash indexes of all matching pairs."""
        candidates, starts, match_counts = self._search(probes)
        return (
            np.repeat(candidates, match_counts),
            self._order[concat_ranges(starts, match_counts)],
        )

    def present(self, probes: np.ndarray) -> np.ndarray:
        """Return the distinct indexes of the probes that have a match."""
        candidates, _, match_counts = self._search(probes)
        return candidates[match_counts > 0]

    def _search(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self._taken[(probes >> self._shift).view(np.int64)])
        starts = np.searchsorted(self._sorted, probes[candidates], "left")
        return (
            candidates,
            starts,
            np.searchsorted(self._sorted, probes[candidates], "right") - starts,
        )
