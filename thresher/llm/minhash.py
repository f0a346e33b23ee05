"""Executor-side kernels for the Jaccard join: shingling, MinHash signatures, Bayesian pruning and exact similarity."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from thresher.llm.batches import counts_to_offsets, chunk_ranges, expand_ranges

# Batch sizes are chosen so that the working set fits in the CPU cache or in task memory.
SHINGLES_PER_BATCH = 2**16
PAIRS_PER_BATCH = 2**17
COLUMNS_PER_BATCH = 2**16

VALUES_PER_PRUNING_STEP = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate settings. Two texts match if their word shingle sets have Jaccard similarity >= ``threshold``.

    ``tolerance`` limits false negatives at two stages. The number of LSH bands, each of ``band_values`` MinHash values,
    is chosen so that a pair exactly at the threshold shares no band with at most that probability. A candidate pair is
    then pruned once the posterior probability that it reaches the threshold falls below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    band_values: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.band_values) > 0
        ):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < tolerance < 1, and positive sizes"
            )

    @cached_property
    def bands(self) -> int:
        miss_prob = 1 - self.threshold**self.band_values
        return (
            math.ceil(math.log(self.tolerance) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    @property
    def n_values(self) -> int:
        return self.bands * self.band_values

    @cached_property
    def looks(self) -> list[tuple[int, int]]:
        """The pruning schedule: ``(values compared so far, minimum matches to keep the pair)`` for each step."""
        ends = [
            *range(VALUES_PER_PRUNING_STEP, self.n_values, VALUES_PER_PRUNING_STEP),
            self.n_values,
        ]
        return [
            (
                n,
                next(
                    (m for m in range(n) if self.posterior(m, n) >= self.tolerance), n
                ),
            )
            for n in ends
        ]

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior: a beta tail, computed as a binomial sum."""
        if self.threshold == 1:
            return 0.0
        n = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log(1 - self.threshold)
        log_coeffs = (
            math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            for k in range(n_matches + 1)
        )
        return sum(
            math.exp(log_coeff + k * log_p + (n - k) * log_q)
            for k, log_coeff in enumerate(log_coeffs)
        )


def shingle_hashes(
    word_hashes: pa.ListArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened 64-bit shingle hashes and per-text offsets. A short or empty text yields one shingle."""
    lengths = word_hashes.value_lengths().to_numpy()
    starts = counts_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[expand_ranges(starts[:-1], lengths)] = (
        word_hashes.flatten().to_numpy().view(np.uint64)
    )
    hashes = np.zeros(starts[-1], np.uint64)
    for k in range(shingle_size):
        hashes += padded[k : k + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    counts = np.diff(starts) - shingle_size + 1
    return hashes[expand_ranges(starts[:-1], counts)], counts_to_offsets(counts)


def shingle_sets(word_hashes: pa.ListArray, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    shingles, offsets = shingle_hashes(word_hashes, shingle_size)
    sorted_shingles = map(np.sort, np.split(shingles, offsets[1:-1]))
    return [
        values[np.append(values[1:] != values[:-1], True)] for values in sorted_shingles
    ]


def minhash_signatures(
    word_hashes: pa.ListArray, similarity: SimilaritySettings
) -> np.ndarray:
    """Return one MinHash signature per text. Values are XOR-folded to 16 bits, which can only add matches."""
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            2**32, size=similarity.n_values, dtype=np.uint32
        )
        | 1
    )
    min_hashes = np.empty((similarity.n_values, len(word_hashes)), np.uint32)
    for start, end in chunk_ranges(
        counts_to_offsets(word_hashes.value_lengths().to_numpy()), SHINGLES_PER_BATCH
    ):
        shingles, offsets = shingle_hashes(
            word_hashes[start:end], similarity.shingle_words
        )
        shingles32 = shingles.astype(np.uint32)
        permuted = np.empty_like(shingles32)
        for row, multiplier in zip(min_hashes, multipliers):
            row[start:end] = np.minimum.reduceat(
                np.multiply(shingles32, multiplier, out=permuted), offsets[:-1]
            )
    return np.ascontiguousarray((min_hashes ^ (min_hashes >> 16)).T, np.uint16)


def generate_candidate_pairs(
    signatures: np.ndarray,
    band_ids: np.ndarray,
    core_ids: np.ndarray,
    partner_starts: np.ndarray,
    partner_counts: np.ndarray,
    similarity: SimilaritySettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with its range of partner rows, and yield the pairs that pass pruning in bounded batches.

    A pair that collides in several bands is emitted only for the first one. Pairs within the same core are skipped;
    ``core_ids`` is 0 for rows that are not in a core.
    """
    band_keys = np.zeros((similarity.bands, len(signatures)), np.uint64)
    for k in range(similarity.band_values):
        band_keys = (
            band_keys + signatures[:, k :: similarity.band_values].T
        ) * _HASH_MULTIPLIER

    for start, end in chunk_ranges(counts_to_offsets(partner_counts), PAIRS_PER_BATCH):
        left = np.repeat(np.arange(start, end), partner_counts[start:end])
        right = expand_ranges(partner_starts[start:end], partner_counts[start:end])
        needs_check = (core_ids[left] == 0) | (core_ids[left] != core_ids[right])
        left = left[needs_check]
        right = right[needs_check]
        for earlier_band, keys in enumerate(band_keys[: band_ids[start:end].max()]):
            no_earlier_collision = (keys[left] != keys[right]) | (
                band_ids[left] <= earlier_band
            )
            left = left[no_earlier_collision]
            right = right[no_earlier_collision]
        yield prune_pairs(signatures, left, right, similarity)


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilaritySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping each pair as soon as it is unlikely to reach the threshold."""
    start = 0
    n_matches = np.zeros(len(left), np.int64)
    for end, min_matches in similarity.looks:
        n_matches += np.count_nonzero(
            signatures[left, start:end] == signatures[right, start:end], axis=1
        )
        keep = n_matches >= min_matches
        start = end
        left = left[keep]
        right = right[keep]
        n_matches = n_matches[keep]
    return left, right


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair, using bitmaps over the elements shared by two or more sets."""
    sizes = np.array([len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    elements, set_ids = (
        elements[order],
        np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order],
    )
    is_duplicate = np.concatenate([[False], elements[1:] == elements[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    column_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    overlap = np.zeros(len(left), np.int64)
    n_columns = column_ids[-1] + 1 if len(column_ids) else 0
    for start in range(0, n_columns, COLUMNS_PER_BATCH):
        chunk = slice(*np.searchsorted(column_ids, [start, start + COLUMNS_PER_BATCH]))
        word, bit = np.divmod(column_ids[chunk] - start, 64)
        bitmaps = np.zeros((len(sets), word[-1] + 1), np.uint64)
        np.add.at(
            bitmaps.reshape(-1),
            set_ids[chunk] * bitmaps.shape[1] + word,
            np.uint64(1) << bit.astype(np.uint64),
        )
        step = PAIRS_PER_BATCH // bitmaps.shape[1]
        for offset in range(0, len(left), step):
            intersection = (
                bitmaps[left[offset : offset + step]]
                & bitmaps[right[offset : offset + step]]
            )
            overlap[offset : offset + step] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return overlap / (sizes[left] + sizes[right] - overlap)


def component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given the edges ``(left, right)``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
