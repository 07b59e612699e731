"""Exact byte-level BPE encoding that tokenizes each distinct pre-token only once.

A byte-level BPE tokenizer splits text into pre-tokens (a word with its leading space, a number, a
run of symbols) and encodes each independently. This module splits at the same boundaries with
vectorized operations and caches each pre-token's ids for as long as the worker keeps encoding.
"""

import hashlib
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gaugeline.llm import words
from gaugeline.llm.words import DIGIT, LETTER, SPACE, SYMBOL, CharacterTable, Utf8Buffer
from gaugeline.llm.workers import get_or_build_cached

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker's cache uses 50 MB for the hash table and up to 32 MB for token ids.
_CACHED_PIECES = 3 << 19
_MAX_CACHED_IDS = 1 << 23
_PIECES_PER_LOOKUP = 1 << 17
_PRETOKENS_PER_CALL = 512
# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "\u0120"


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, whose size scales with the vocabulary.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


def get_worker_encoder(tokenizer_json: str) -> "CachingEncoder":
    """Return this worker process's encoder, whose cache is reused across tasks."""
    return get_or_build_cached(tokenizer_json, CachingEncoder)


def compute_pretoken_keys(pieces: pa.Array) -> np.ndarray:
    """Return two 64-bit integers per piece: its bytes and length, or a digest if over 15 bytes."""
    text = Utf8Buffer(pieces)
    starts = text.offsets[:-1]
    lengths = np.diff(text.offsets)
    keys = np.empty((len(starts), 2), np.uint64)
    keys[:, 0] = words.pack_leading_bytes(text.data, starts, lengths)
    keys[:, 1] = lengths.view(np.uint64) << 56
    long_idx = np.flatnonzero(lengths > 8)
    keys[long_idx, 1] |= words.pack_leading_bytes(
        text.data, starts[long_idx] + 8, lengths[long_idx] - 8
    )
    digest_idx = long_idx[lengths[long_idx] > 15]
    digests = b"".join(
        hashlib.blake2b(piece, digest_size=15).digest() + b"\xff"
        for piece in pieces.take(digest_idx).to_pylist()
    )
    keys[digest_idx] = np.frombuffer(digests, "<u8").reshape(-1, 2)
    return keys


class PretokenHashTable:
    """Linear-probing hash table from pre-token keys to positive integers (max load factor 3/4)."""

    def __init__(self, capacity: int, value_type: type):
        self._bits = max((4 * capacity - 1) // 3, 1).bit_length()
        self._keys = np.zeros((1 << self._bits, 2), np.uint64)
        self._values = np.zeros(1 << self._bits, value_type)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        result = np.zeros(len(keys), self._values.dtype)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            values = self._values.take(slots, mode="wrap")
            key_diff = self._keys.take(slots, axis=0, mode="wrap") ^ keys
            result[pending] = values
            collided = np.flatnonzero(
                (key_diff[:, 0] | key_diff[:, 1] != 0) & (values != 0)
            )
            pending = pending[collided]
            slots = slots[collided] + 1
            keys = keys.take(collided, axis=0)
        return result

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. Keys must be distinct and not already in the table."""
        slots = self._home(keys)
        while len(slots):
            free = np.flatnonzero(self._values[slots] == 0)
            first = free[np.unique(slots[free], return_index=True)[1]]
            self._keys[slots[first]], self._values[slots[first]] = (
                keys[first],
                values[first],
            )
            keys, values, slots = (
                np.delete(arr, first, axis=0) for arr in (keys, values, slots)
            )
            slots = (slots + 1) % len(self._values)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            words.mix64(words.fold(keys[:, 1], keys[:, 0])) >> 64 - self._bits
        ).view(np.int64)


class CachingEncoder:
    """Tokenizer with a bounded cache and no BOS/EOS tokens, truncation or padding.

    Tokenizers other than byte-level BPE fall back to whole texts, which is still exact but slower.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._classes = (
            CharacterTable(self._class_of) if _is_byte_level(config) else None
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))).encode() or b"(?!)"
        )
        self._opens_word = None
        if self._classes and not any(" " in token for token in added_tokens):
            vocab = self._tokenizer.get_vocab()
            self._opens_word = np.zeros(max(vocab.values()) + 1, bool)
            self._opens_word[
                [idx for token, idx in vocab.items() if token[0] == _BYTE_LEVEL_SPACE]
            ] = True
        self._empty_cache()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces that encode to the same ids in isolation as in context.

        Returns a flat array of all pieces and each text's offset into that array.
        """
        text = Utf8Buffer(texts)
        cuts = np.zeros(len(text.data) + 1, bool)
        cuts[text.offsets] = True
        if self._classes:
            added_spans = self._added_tokens(text)
            cuts[[position for span in added_spans for position in span]] = True
            _mark_pretoken_boundaries(text.data, text.classes(self._classes), cuts)
            for start, end in added_spans:
                cuts[start + 1 : end] = False
        piece_offsets = np.flatnonzero(cuts)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(text.data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        )
        return pieces, np.searchsorted(piece_offsets, text.offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids and each text's offset into that array."""
        pieces, text_offsets = self.split(texts)
        ids, counts = [np.empty(0, np.int32)], [[0]]
        for starts, lengths in self._cached(pieces):
            ids.append(
                np.frombuffer(self._ids, np.int32).take(
                    words.concat_ranges(starts, lengths)
                )
            )
            counts.append(lengths)
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))[text_offsets]

    def count(self, pieces: pa.Array) -> np.ndarray:
        """Return the number of tokens in each piece."""
        counts = [lengths for _, lengths in self._cached(pieces)]
        return np.concatenate([np.empty(0, np.int64), *counts])

    def _cached(self, pieces: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the offsets and lengths of each chunk's cached ids, valid until the next chunk."""
        for chunk in _iter_chunks(pieces, _PIECES_PER_LOOKUP):
            if (
                self._entries + len(chunk) > _CACHED_PIECES
                or len(self._ids) > 4 * _MAX_CACHED_IDS
            ):
                self._empty_cache()
            keys = compute_pretoken_keys(chunk)
            packed_spans = self._places.get(keys)
            misses = np.flatnonzero(packed_spans == 0)
            if len(misses):
                self._learn(chunk.take(misses).unique())
                packed_spans[misses] = self._places.get(keys[misses])
            yield packed_spans >> 32, packed_spans & 0xFFFFFFFF

    def _learn(self, pieces: pa.Array) -> None:
        is_word = self._is_spaced_word(pieces)
        for mask, encode in (
            (is_word, self._encode_joined),
            (~is_word, self._encode_apart),
        ):
            if mask.any():
                selected = pieces.filter(mask)
                batches = _iter_chunks(selected, _PRETOKENS_PER_CALL)
                ids, lengths = map(np.concatenate, zip(*map(encode, batches)))
                starts = len(self._ids) // 4 + np.cumsum(lengths) - lengths
                self._places.add(
                    compute_pretoken_keys(selected), starts << 32 | lengths
                )
                self._ids += ids.data
        self._entries += len(pieces)

    def _is_spaced_word(self, pieces: pa.Array) -> np.ndarray:
        """Flag pieces whose only whitespace is one leading space; these are safe to concatenate."""
        if self._opens_word is None:
            return np.zeros(len(pieces), bool)
        text = Utf8Buffer(pieces)
        starts = text.offsets[:-1]
        lengths = np.diff(text.offsets)
        space_counts = np.add.reduceat(
            text.classes(self._classes) == SPACE, starts, dtype=np.int64
        )
        return (text.data[starts] == ord(" ")) & (space_counts == 1) & (lengths > 1)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and token counts for space-prefixed words, encoded as one string for speed."""
        text = Utf8Buffer(pieces).data.tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        return ids, np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))

    def _encode_apart(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pieces.cast(pa.large_string()).to_pylist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        piece_idx = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, np.int32), np.bincount(
            piece_idx, minlength=len(texts)
        )

    def _empty_cache(self) -> None:
        self._places, self._entries = PretokenHashTable(_CACHED_PIECES, np.int64), 0
        # Reserve the first id slot so that no packed span is 0, which signals a cache miss.
        self._ids = bytearray(4)

    def _added_tokens(self, text: Utf8Buffer) -> list[tuple[int, int]]:
        data = text.data.data
        offsets = text.offsets.tolist()
        return [
            match.span()
            for start, end in zip(offsets, offsets[1:])
            for match in self._added.finditer(data, start, end)
        ]

    def _class_of(self, character: str) -> int:
        """Classify a character with the tokenizer, whose Unicode version may not match Python's."""
        for probe, char_class in (("a", LETTER), ("1", DIGIT), ("!", SYMBOL)):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(probe + character))
                == 1
            ):
                return char_class
        return SPACE


def _iter_chunks(pieces: pa.Array, size: int) -> Iterator[pa.Array]:
    return (pieces[start : start + size] for start in range(0, len(pieces), size))


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _mark_pretoken_boundaries(
    data: np.ndarray, classes: np.ndarray, cuts: np.ndarray
) -> None:
    """Add unambiguous pre-token boundaries to the ``cuts`` mask in place.

    Boundaries after an apostrophe or non-ASCII whitespace are left for the tokenizer to resolve.
    """
    prev = data[:-1]
    transitions = (classes[:-1] != classes[1:]) & ~cuts[1:-1]
    after_space = classes[:-1] == SPACE
    last_space = transitions & after_space & (prev < 0x80)
    cuts[1:-1] |= transitions & ~after_space & (prev != ord("'")) | last_space & (
        prev != ord(" ")
    )
    cuts[:-2] |= last_space
