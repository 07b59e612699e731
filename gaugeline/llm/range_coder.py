"""Lossless compression of a block of token ids using context mixing and range coding.

The probability of the next id is a weighted sum of three predictions: the frequencies of all ids
seen so far (order 0), and the likely successor of the last id (order 1) and last two ids (order 2).
Weights are learned from the hit rate of predictions with the same confidence. The model is reset
for each block and rebuilt during decoding, so no model state is stored.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep and update a shared model, so every step is vectorized.
"""

import numpy as np

MAX_IDS = 1 << 19

# Avoid a power-of-two stride, which would cause CPU cache conflicts between lanes.
_IDS_PER_LANE = 1000
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONTEXT_BITS = 17
_HASH_FACTOR = 0x61C88647
# Confidence rises on a hit and drops by one on a miss; a miss at zero replaces the prediction.
_CONFIDENCE_BITS = 5
_CONFIDENCE_GAIN = 6
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_MIXER_CONTEXTS = 2 << 2 * _CONFIDENCE_BITS
_REFRESH_STEPS = 256
# Each coder's range stays between 2^30 and 2^62 and is renormalized 32 bits at a time.
_FLOOR_BITS = 30
_WORD_BITS = 32
_FULL_RANGE = 1 << _FLOOR_BITS + _WORD_BITS


class _AdaptiveMixtureModel:
    """Adaptive context-mixing model. Call ``predict``, ``interval``, then ``learn`` at each step.

    In two-row arrays, row 0 is order 1 and row 1 is order 2. Selection is branchless, using all-one
    or all-zero masks from ``x >> 31`` to keep every step in fast 32-bit arithmetic.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self._alphabet = alphabet_size
        # One slot per order-1 context and per hashed order-2 context: an id and its confidence.
        self._slots = np.zeros(alphabet_size + (1 << _CONTEXT_BITS), np.int32)
        self._contexts = np.repeat([[0], [alphabet_size]], num_lanes, axis=1)
        self._last = np.zeros(num_lanes, np.int32)
        self._id_counts = np.zeros(alphabet_size, np.int64)
        # Hit counts per mixer context: both predictions, order 2 only, order 1 only, neither.
        self._outcome_counts = np.tile([0, 1, 1, 4], _NUM_MIXER_CONTEXTS)
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's two predicted ids and their mixing weights."""
        packed = self._slots.take(self._contexts)
        self._predicted, self._confidence = (
            packed >> _CONFIDENCE_BITS,
            packed & _MAX_CONFIDENCE,
        )
        confidence_key = self._confidence[0] << _CONFIDENCE_BITS | self._confidence[1]
        self._situation = 2 * confidence_key - (
            -(self._predicted[0] ^ self._predicted[1]) >> 31
        )
        weights = self._shares.take(self._situation)
        order1_weight = weights >> _WEIGHT_BITS
        order2_weight = weights & (1 << _WEIGHT_BITS) - 1
        self._base_weight = (1 << _WEIGHT_BITS) - order1_weight - order2_weight
        self._masses = np.array([order1_weight, order2_weight]) << _FREQUENCY_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval in the cumulative distribution."""
        self._indexes = ids.astype(np.int64)
        self._errors = self._predicted - ids
        self._missed = -np.abs(self._errors) >> 31
        mass_below = self._masses & self._errors >> 31
        hit_mass = self._masses & ~self._missed
        start = (
            self._base_weight * self._starts.take(self._indexes)
            + mass_below[0]
            + mass_below[1]
        )
        return (
            start,
            self._base_weight * self._frequencies.take(self._indexes)
            + hit_mass[0]
            + hit_mass[1],
        )

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the ids whose intervals contain ``targets`` by subtracting the prediction masses."""
        if self._owners is None:
            ids = np.arange(self._alphabet, dtype=np.min_scalar_type(self._alphabet))
            self._owners = np.repeat(ids, self._frequencies)
        offsets = targets - self._base_weight * self._starts.take(self._predicted)
        swap_mask = self._predicted[1] - self._predicted[0] >> 31
        offsets[0] -= self._masses[1] & swap_mask
        offsets[1] -= self._masses[0] & ~swap_mask
        mass_below = np.minimum(offsets & ~(offsets >> 31), self._masses)
        return self._owners.take(
            (targets - mass_below[0] - mass_below[1]) // self._base_weight
        )

    def learn(self, ids: np.ndarray) -> None:
        """Update the predictions and counts, and advance each lane's contexts by one id."""
        delta = _CONFIDENCE_GAIN | self._missed
        confidence = self._confidence + delta
        headroom = _MAX_CONFIDENCE - confidence
        confidence += headroom & headroom >> 31
        evict = confidence >> 31
        packed = (
            self._predicted - (self._errors & evict) << _CONFIDENCE_BITS
            | confidence - evict
        )
        # When lanes share a context, the last write wins in both the encoder and the decoder.
        self._slots[self._contexts.ravel()] = packed.ravel()
        bigram_hash = (
            self._last * _HASH_FACTOR + ids
        ) * _HASH_FACTOR >> 32 - _CONTEXT_BITS
        self._contexts[0] = self._indexes
        self._contexts[1] = bigram_hash + (self._alphabet + (1 << _CONTEXT_BITS - 1))
        self._last = ids

        outcomes = 4 * self._situation - self._missed[0] - 2 * self._missed[1]
        np.add.at(self._outcome_counts, outcomes.astype(np.int64), 1)
        np.add.at(self._id_counts, self._indexes, 1)
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps in (1, 4, 16, 64):
            self._refresh()

    def _refresh(self) -> None:
        """Recompute order-0 frequencies and mixing weights from counts using integer arithmetic."""
        counts = self._id_counts * 256 + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - self._alphabet
        self._frequencies = (1 + counts * remaining_mass // counts.sum()).astype(
            np.int32
        )
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._owners = None
        both, order2_only, order1_only, neither = self._outcome_counts.reshape(-1, 4).T
        weights = (
            np.array([2 * order1_only + both, 2 * order2_only + both])
            << _WEIGHT_BITS - 1
        )
        weights //= both + order2_only + order1_only + neither
        self._shares = (weights[0] << _WEIGHT_BITS | weights[1]).astype(np.int32)


def compress(ids: np.ndarray) -> bytes:
    """Encode one or more ids below ``MAX_IDS`` as the alphabet size, lane lengths and lane data."""
    alphabet_size = int(ids.max()) + 1
    if ids.min() < 0 or alphabet_size > MAX_IDS:
        raise ValueError(f"token ids must be at least 0 and below {MAX_IDS}")
    num_lanes, num_steps = _lane_grid_shape(len(ids))
    grid = np.pad(
        ids.astype(np.int32, copy=False), (0, num_lanes * num_steps - len(ids))
    )
    grid = _blocked_transpose(grid.reshape(num_lanes, num_steps))
    model = _AdaptiveMixtureModel(alphabet_size, num_lanes)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    lengths = np.zeros(num_lanes, np.int16)
    emitted = []

    def emit(lane_idx: np.ndarray, words: np.ndarray) -> None:
        emitted.append((lane_idx.astype(np.int32), lengths[lane_idx], words))
        lengths[lane_idx] += 1

    for step_ids in grid:
        model.predict()
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        scale = range_size >> _TOTAL_BITS
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << _FLOOR_BITS)
        renorm_low = low[renorm_lanes]
        emit(renorm_lanes, renorm_low >> _FLOOR_BITS)
        low[renorm_lanes] = (renorm_low & (1 << _FLOOR_BITS) - 1) << _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS
    # Flush one last word, rounded up so that it falls within the final range when zero-padded.
    emit(np.arange(num_lanes), -(-low >> _FLOOR_BITS))

    words = np.zeros(lengths.sum(), np.int64)
    lane_starts = np.cumsum(lengths) - lengths
    for lane_idx, positions, values in emitted:
        words[lane_starts[lane_idx] + positions] = values
    while len(carries := np.flatnonzero(words >> _WORD_BITS)):
        words[carries] -= 1 << _WORD_BITS
        words[carries - 1] += 1
    header = alphabet_size.to_bytes(4, "little") + lengths.astype("<u2").tobytes()
    return header + words.astype("<u4").tobytes()


def decompress(payload: bytes, num_ids: int) -> np.ndarray:
    """Decode the ``num_ids`` token ids in a payload produced by ``compress``."""
    num_lanes, num_steps = _lane_grid_shape(num_ids)
    model = _AdaptiveMixtureModel(int.from_bytes(payload[:4], "little"), num_lanes)
    lane_ends = np.cumsum(np.frombuffer(payload, "<u2", num_lanes, 4), dtype=np.int64)
    words = np.frombuffer(payload, "<u4", offset=4 + 2 * num_lanes).astype(np.int64)
    # The decoder looks 30 bits ahead, so each lane is zero-padded and read at that offset.
    words = np.insert(words, lane_ends, 0)
    spare_bits = _WORD_BITS - _FLOOR_BITS
    lookahead = words[:-1] << _FLOOR_BITS | words[1:] >> spare_bits
    cursor = np.concatenate([[0], lane_ends[:-1]]) + np.arange(num_lanes)
    code = lookahead[cursor]
    range_size = np.full(num_lanes, _FULL_RANGE)
    lookahead &= (1 << _WORD_BITS) - 1

    grid = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in grid:
        model.predict()
        scale = range_size >> _TOTAL_BITS
        step_ids[:] = model.id_at((code // scale).astype(np.int32))
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << _FLOOR_BITS)
        cursor[renorm_lanes] = next_pos = cursor[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | lookahead[next_pos]
        range_size[renorm_lanes] <<= _WORD_BITS
    return _blocked_transpose(grid).ravel()[:num_ids]


def _blocked_transpose(grid: np.ndarray) -> np.ndarray:
    """Return a copy of ``grid.T``, built in blocks that fit in the CPU cache."""
    result = np.empty(grid.shape[::-1], grid.dtype)
    for start in range(0, len(grid), 64):
        result[:, start : start + 64] = grid[start : start + 64].T
    return result


def _lane_grid_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)
