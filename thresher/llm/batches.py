"""Helpers for processing a Python task's Arrow batches in chunks of bounded size."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges. A chunk may exceed ``chunk_size``, but by less than its last item."""
    chunk_starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return itertools.pairwise([*chunk_starts.tolist(), len(offsets) - 1])


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the row offsets at which the numeric ``keys`` change, including 0 and the row count."""
    is_boundary = np.zeros(batch.num_rows + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        values = batch[key].to_numpy()
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``keys`` so that no group spans two batches. Callers must bound the group sizes."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = group_offsets(combined, keys)[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = [combined.slice(last_group_start)]
    yield from pending
