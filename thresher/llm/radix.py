"""Executor-side kernels for suffix deduplication: window anchors (minimizers) and a depth-limited radix sort.

A *window* is the first ``depth`` bytes of a suffix, identified by its start offset.
"""

from collections.abc import Callable, Iterator

import numpy as np

from thresher.llm.batches import expand_ranges

DIGIT_BYTES = 8
# Anchors are computed in batches of this many windows so that the working set fits in the CPU cache.
WINDOWS_PER_BATCH = 2**15

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS = np.uint64(2**32 - 1)


def group_equal_windows(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at ``starts`` on their first ``depth`` bytes, and return the groups of equal windows.

    ``buckets`` must be non-decreasing; suffixes in different buckets are known to differ. Each pass reads the next most
    significant digit and sorts only the groups that differ in it. Singleton groups are dropped. Returns the remaining
    start offsets, grouped and in input order within each group, and a mask marking the first entry of each group.
    """
    digit_size = min(DIGIT_BYTES, 1 << depth.bit_length() - 1)
    digit_at = np.ndarray(
        max(len(data) - digit_size + 1, 0), f">u{digit_size}", data, strides=(1,)
    ).astype(f"u{digit_size}")
    is_group_start = np.ones(len(starts) + 1, bool)
    is_group_start[1:-1] = buckets[1:] != buckets[:-1]

    # The last digit may overlap the previous one, which is safe because those bytes are already equal within a group.
    for offset in [*range(0, depth - digit_size, digit_size), depth - digit_size]:
        digits = digit_at[offset:].take(starts)
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) > is_group_start[1:-1])
        if len(mismatches):
            bounds = np.flatnonzero(is_group_start)
            groups = np.searchsorted(bounds, mismatches, "right") - 1
            groups = groups[np.diff(groups, prepend=-1) > 0]
            sizes = bounds[groups + 1] - bounds[groups]
            indices = expand_ranges(bounds[groups], sizes)
            order = indices[_argsort_within_groups(sizes, digits[indices])]
            starts = starts if offset else starts.copy()
            starts[indices], digits = starts[order], digits[order]
            is_group_start[indices[1:]] |= digits[1:] != digits[:-1]
        if len(mismatches) or not offset:
            is_tied = ~(is_group_start[:-1] & is_group_start[1:])
            starts = starts[is_tied]
            is_group_start = np.append(is_group_start[:-1][is_tied], True)
    return starts, is_group_start[:-1]


def find_anchor_runs(
    data: np.ndarray, mask: np.ndarray, depth: int, choices: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield runs of consecutive windows that share an anchor, as arrays of ``(start, count, anchor, occurrences)``.

    Only windows selected by ``mask`` are included. A window's *anchor* is its minimizer: the minimum hash among its
    ``choices`` substrings of ``depth - choices + 1`` bytes. It depends only on the window's bytes, so equal windows
    have equal anchors, and adjacent windows usually do too. ``occurrences`` is the number of positions at which the
    run's anchor was selected, which exceeds one in locally repetitive text.
    """
    for offset in range(0, len(data) - depth + 1, WINDOWS_PER_BATCH):
        symbols = (
            data[offset : offset + WINDOWS_PER_BATCH + depth - 1].astype(np.uint64)
            + _HASH_MULTIPLIER
        )
        hashes = (
            _mix_hashes(
                _sliding_reduce(symbols, depth - choices + 1, _mix_hashes),
                _HASH_MULTIPLIER,
            )
            * _HASH_MULTIPLIER
        )
        indexed_hashes = (hashes & ~_LOW_32_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        anchor_positions = _sliding_reduce(indexed_hashes, choices, np.minimum).astype(
            np.int32
        )
        anchor_positions[~mask[offset : offset + len(anchor_positions)]] = -1

        bounds = np.flatnonzero(np.diff(anchor_positions, prepend=-2, append=-2))
        is_valid = anchor_positions[bounds[:-1]] >= 0
        starts = bounds[:-1][is_valid]
        ends = bounds[1:][is_valid]
        anchors = hashes[anchor_positions[starts]].view(np.int64)
        is_run_start = np.ones(len(starts) + 1, bool)
        is_run_start[1:-1] = (anchors[1:] != anchors[:-1]) | (starts[1:] != ends[:-1])
        runs = np.flatnonzero(is_run_start)
        yield offset + starts[runs[:-1]], ends[runs[1:] - 1] - starts[
            runs[:-1]
        ], anchors[runs[:-1]], np.diff(runs)


def valid_window_mask(offsets: np.ndarray, depth: int) -> np.ndarray:
    """Return, for each byte of the concatenated values, whether the window starting there fits within its value."""
    lengths = np.diff(offsets)
    n_valid = np.maximum(lengths - depth + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_valid, lengths - n_valid]).reshape(-1),
    )


def _argsort_within_groups(sizes: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``digits`` within consecutive groups of the given sizes."""
    return np.lexsort(
        (
            digits,
            np.repeat(
                np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes
            ),
        )
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling; the last two halves may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed
