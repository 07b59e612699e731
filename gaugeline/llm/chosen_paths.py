"""NumPy routines for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each set is embedded as 128 MinHash tokens, and a path is a sequence of such tokens. At each level,
the path's hash selects ``1 / threshold`` positions on average, and each set extends the path with
its token at each selected position. Two sets at the threshold therefore share one path on average
at any depth, while less similar sets diverge exponentially fast.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa

from gaugeline.llm import words

NUM_MINHASHES = 128
LEVELS_PER_PASS = 4

_POSITIONS = np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)
_PERMUTATIONS = words.mix64(_POSITIONS).astype(np.uint32) | 1
# Fraction of the false-negative budget allocated to sketch comparison.
_SKETCH_ERROR_SHARE = 0.1
_RARE_SHINGLE_THRESHOLD = 6
_MAX_MATRIX_CELLS = 1 << 22


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed shingles of ``width`` lowercase words, and each text's offset into them.

    A text with fewer words, or none, produces a single zero-padded shingle.
    """
    buffer = words.Utf8Buffer(texts)
    spans = buffer.runs(buffer.classes() != words.SPACE)
    lengths = np.diff(spans.bounds)
    padded_lengths = np.maximum(lengths, width)
    offsets = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[words.concat_ranges(offsets, lengths)] = words.hash_spans(
        buffer.lowered(), spans
    )
    counts = padded_lengths - width + 1
    shingles = words.hash_windows(padded, width)[words.concat_ranges(offsets, counts)]
    return shingles, np.cumsum(counts) - counts


def compute_minhashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 16-bit MinHash tokens per set."""
    hashes = words.mix64(shingles + 1).astype(np.uint32)
    min_hashes = np.array(
        [np.minimum.reduceat(hashes * factor, offsets) for factor in _PERMUTATIONS]
    )
    return words.mix64(words.fold(_POSITIONS, min_hashes.T.astype(np.uint64))).astype(
        "<u2", order="C"
    )


def compute_bit_sketches(tokens: np.ndarray) -> np.ndarray:
    """Pack one bit per token into two integers. At similarity J, bits match at rate (1 + J) / 2."""
    return np.packbits(tokens & 1, axis=1).view("<i8")


def extend_paths(
    paths: np.ndarray,
    set_ids: np.ndarray,
    tokens: np.ndarray,
    threshold: float,
    runs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each path by one pass in ``runs`` independent runs, and return paths and set IDs."""
    paths = words.mix64(
        words.fold(paths[:, None], np.arange(1, runs + 1, dtype=np.uint64))
    ).ravel()
    set_ids = np.repeat(set_ids, runs)
    for _ in range(LEVELS_PER_PASS):
        branch_counts = (1 / threshold + (paths >> 40) / (1 << 24)).astype(np.int64)
        branch_ids = words.concat_ranges(
            np.zeros_like(branch_counts), branch_counts
        ).view(np.uint64)
        set_ids = np.repeat(set_ids, branch_counts)
        choices = words.mix64(words.fold(np.repeat(paths, branch_counts), branch_ids))
        paths = words.mix64(
            words.fold(
                choices, tokens[set_ids, (choices % NUM_MINHASHES).view(np.int64)]
            )
        )
    return paths, set_ids


def runs_per_pass(threshold: float, recall: float) -> Iterator[int]:
    """Yield the number of runs each pass needs to achieve ``recall`` for pairs at the threshold.

    A pair's shared paths form a branching process whose generating function gives the extinction
    probability. Runs are added until that probability is low enough, regardless of depth.
    """
    agreement = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
    pmf = _binomial_pmf(threshold)
    min_branches, extra_prob = divmod(1 / threshold, 1)

    def compute_miss_probability(schedule: list[int]) -> float:
        extinction_prob = np.zeros(NUM_MINHASHES + 1)
        for runs in reversed(schedule):
            for _ in range(LEVELS_PER_PASS):
                loss_prob = 1 - agreement + agreement * extinction_prob
                extinction_prob = loss_prob**min_branches * (
                    1 - extra_prob + extra_prob * loss_prob
                )
            extinction_prob **= runs
        return pmf @ extinction_prob

    schedule = []
    for passes in count(1):
        miss_budget = (1 - recall) * (1 - _SKETCH_ERROR_SHARE) * passes / (passes + 2)
        schedule.append(
            next(
                runs
                for runs in count(1)
                if compute_miss_probability([*schedule, runs]) <= miss_budget
            )
        )
        yield schedule[-1]


def sketch_tolerance(threshold: float, recall: float) -> int:
    """Return the maximum Hamming distance allowed between the sketches of a candidate pair."""
    tail_probs = 1 - np.cumsum(_binomial_pmf((1 - threshold) / 2))
    return int(np.count_nonzero(tail_probs > (1 - recall) * _SKETCH_ERROR_SHARE))


def _binomial_pmf(p: float) -> np.ndarray:
    return np.array(
        [
            math.comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)
            for k in range(NUM_MINHASHES + 1)
        ]
    )


def iter_equal_key_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with equal keys, batched by distance. Expects sorted keys with short runs."""
    left = np.arange(len(keys))
    for distance in count(1):
        left = left[left < len(keys) - distance]
        left = left[keys[left] == keys[left + distance]]
        if not len(left):
            return
        yield left, left + distance


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Return the exact Jaccard similarity of sets ``i < j`` at ``[i, j]``, and zero elsewhere."""
    sets = [np.unique(shingles, return_counts=True)[0] for shingles in sets]
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, set_ids = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    frequencies = np.diff(np.flatnonzero(is_run_start), append=len(shingles))
    frequencies = np.repeat(frequencies, frequencies)

    # Count intersections pairwise for rare shingles, and with a matrix product for common ones.
    intersections = np.zeros((len(sets), len(sets)))
    rare = np.flatnonzero((frequencies > 1) & (frequencies <= _RARE_SHINGLE_THRESHOLD))
    for left, right in iter_equal_key_pairs(shingles[rare]):
        np.add.at(
            intersections.ravel(),
            set_ids[rare[left]] * len(sets) + set_ids[rare[right]],
            1.0,
        )
    is_common = frequencies > _RARE_SHINGLE_THRESHOLD
    set_ids = set_ids[is_common]
    columns = np.cumsum(is_run_start[is_common]) - 1
    block_width = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        incidence = np.zeros((len(sets), columns[block][-1] - start + 1), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    return np.triu(intersections / (sizes[:, None] + sizes - intersections), 1)
