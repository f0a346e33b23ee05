"""Store a labelled table as a DataFrame of encoded row blocks, using about one byte per value."""

import itertools
import math
from collections.abc import Buffer, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import flatten_bytes, rebatch
from thresher.learner.encoding import (
    SEGMENT_COLUMN,
    Encoding,
    encode_arrays,
    hash_wide_levels,
)
from thresher.learner.trees import Codes
from thresher.operators.cells import ensure_parallelism
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.prepare import to_categorical_array, to_numerical_array
from thresher.sources.storage import materialize

# Large enough to amortize NumPy call overhead, small enough for a block's working arrays to fit in the CPU cache.
BLOCK_ROWS = 32_768
MAX_BLOCK_BYTES = 2**23
MAX_TASK_BYTES = 2**29
# Approximate per-row size of the label, the sampling hash and one cached margin.
ROW_OVERHEAD_BYTES = 16

BLOCK_SCHEMA = "segment long, labels binary, draws binary, codes array<binary>"


class Block(NamedTuple):
    """Encoded rows from one segment. ``draws`` holds the row hashes used for per-tree subsampling."""

    segment: int
    labels: np.ndarray
    draws: np.ndarray
    codes: Codes

    @classmethod
    def from_bytes(
        cls,
        segment: int,
        labels: Buffer,
        sampling_hashes: Buffer,
        codes: Iterable[Buffer],
    ) -> "Block":
        arrays = [
            np.frombuffer(buffer, f"u{len(buffer) // len(labels)}") for buffer in codes
        ]
        return cls(
            segment,
            np.frombuffer(labels, np.int8),
            np.frombuffer(sampling_hashes, np.uint32),
            arrays,
        )


class EncodedTable(NamedTuple):
    blocks: DataFrame
    encoding: Encoding
    segment_rows: Sequence[int]

    def places(self, features: Sequence[str]) -> list[int]:
        """Return the column index of each feature within a block's codes."""
        index_by_name = {
            coding.name: i for i, coding in enumerate(self.encoding.codings[0])
        }
        return [index_by_name[name] for name in features]


def encode_table(
    df: DataFrame,
    label: Label,
    features: Features,
    encoding: Encoding,
    drawn_by: Features,
    segment_rows: Sequence[int],
) -> EncodedTable:
    """Encode the labelled rows of ``df`` partition by partition and materialize the blocks to shared storage.

    A row's sampling hash is computed from its ``drawn_by`` features. It is therefore independent of partitioning and of
    which other columns are encoded, and rows with equal values for those features are always sampled together.
    """
    codings = encoding.codings
    row_bytes = [
        sum(coding.code_type.itemsize for coding in seg_codings) + ROW_OVERHEAD_BYTES
        for seg_codings in codings
    ]
    block_rows = max(1, min(BLOCK_ROWS, MAX_BLOCK_BYTES // max(row_bytes)))

    levels = to_categorical_array(df, features.categorical)
    is_wide = [
        [coding.is_wide for coding in seg_codings if coding.is_categorical]
        for seg_codings in codings
    ]
    if any(map(any, is_wide)):
        levels = hash_wide_levels(levels, F.lit(is_wide)[F.col(SEGMENT_COLUMN)])
    rows_df = ensure_parallelism(label.rows(df)).select(
        SEGMENT_COLUMN,
        label.of(df).cast("byte").alias("label"),
        F.xxhash64(
            to_numerical_array(df, drawn_by.numerical),
            to_categorical_array(df, drawn_by.categorical),
        ).alias("draw"),
        to_numerical_array(df, features.numerical).alias("numbers"),
        levels.alias("levels"),
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, chunks in itertools.groupby(
            _split_by_segment(batches), lambda chunk: chunk[SEGMENT_COLUMN][0].as_py()
        ):
            for batch in rebatch(chunks, block_rows):
                codes = encode_arrays(
                    batch["numbers"], batch["levels"], codings[segment]
                )
                yield serialize_block(
                    Block(
                        segment,
                        batch["label"].to_numpy(),
                        batch["draw"].to_numpy().astype("u4"),
                        codes,
                    )
                )

    blocks_df = (
        rows_df.sortWithinPartitions(SEGMENT_COLUMN) if len(codings) > 1 else rows_df
    ).mapInArrow(encode_partition, BLOCK_SCHEMA)
    segment_bytes = [count * size for count, size in zip(segment_rows, row_bytes)]
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sum(segment_bytes) / MAX_TASK_BYTES),
    )
    return EncodedTable(
        materialize(blocks_df).coalesce(num_partitions), encoding, segment_rows
    )


def serialize_block(block: Block) -> pa.RecordBatch:
    """Serialize a block to a single-row record batch."""
    codes = pa.array(
        [[column.tobytes() for column in block.codes]], pa.list_(pa.binary())
    )
    return pa.record_batch(
        [[block.segment], [block.labels.tobytes()], [block.draws.tobytes()], codes],
        Block._fields,
    )


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield the blocks of one partition as zero-copy views of the Arrow buffers."""
    for batch in batches:
        labels = _buffer_views(batch["labels"])
        sampling_hashes = _buffer_views(batch["draws"])
        for i, segment in enumerate(batch["segment"].to_pylist()):
            yield Block.from_bytes(
                segment,
                labels[i],
                sampling_hashes[i],
                _buffer_views(batch["codes"][i].values),
            )


def _buffer_views(values: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(values)
    return [data[start:end] for start, end in itertools.pairwise(offsets.tolist())]


def _split_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(
            np.diff(batch[SEGMENT_COLUMN].to_numpy(), prepend=-1, append=-1)
        )
        yield from (batch[start:end] for start, end in itertools.pairwise(boundaries))
