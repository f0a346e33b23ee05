"""Helpers for resizing and converting the Arrow record batches that Spark passes to Python workers.

Features are passed as one array column of numeric values and one of categorical levels, which Spark converts about
twice as fast as the same values in separate columns.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in non-empty batches of ``batch_size`` rows. The last batch may be smaller."""
    pending: list[pa.RecordBatch] = []
    remaining = batch_size
    for batch in batches:
        while batch.num_rows >= remaining:
            yield pa.concat_batches([*pending, batch.slice(0, remaining)])
            batch = batch.slice(remaining)
            pending = []
            remaining = batch_size
        pending.append(batch)
        remaining -= batch.num_rows
    if remaining < batch_size:
        yield pa.concat_batches(pending)


def to_feature_matrix(numbers: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length double arrays to a matrix with one row per feature. Nulls become NaN."""
    return (
        numbers.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(max(len(numbers), 1), -1)
        .T.copy()
    )


def to_feature_columns(levels: pa.ListArray) -> list[pa.Array]:
    """Split a column of equal-length arrays into one column per feature."""
    values = levels.flatten()
    num_features = len(values) // max(len(levels), 1)
    return [values[i::num_features] for i in range(num_features)]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
