"""Exact substring deduplication (Lee et al., 2022) without building a full suffix array.

The first ``min_bytes`` bytes of a suffix determine whether its window is repeated, so suffixes are sorted only to that
depth, using an MSD radix sort. The groups that are still tied at that depth are exactly the repeated windows.

Shuffling one row per suffix would multiply the data size, so the first digit is the window's *anchor* rather than a
byte (see :func:`thresher.llm.radix.find_anchor_runs`). Equal windows have the same anchor, as do roughly a hundred
adjacent windows, which are shuffled together as one byte *segment*. Singleton buckets need no further sorting, so only
segments whose anchor occurs more than once are fetched. All later digits are actual bytes, so an anchor hash collision
cannot cause a removal.

A bucket that is too large for one task is split into chunks. Each chunk is sorted and forwards one copy of each
distinct window to the next pass under a longer, more selective anchor. This repeats until every bucket fits in a task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import to_binary_array, flatten_bytes
from thresher.llm.arrays import (
    let,
    make_range,
    merge_ranges,
    text_outside_ranges,
    total_length,
)
from thresher.llm.batches import (
    group_offsets,
    counts_to_offsets,
    chunk_ranges,
    expand_ranges,
    rebatch_by_group,
)
from thresher.llm.documents import digest, text_or_empty, join_results
from thresher.llm.radix import find_anchor_runs, group_equal_windows, valid_window_mask
from thresher.sources.storage import Store, scratch_tables, stored

# Approximate sizes, in segment bytes, of one bucket chunk and of a batch of small buckets that are sorted together.
CHUNK_BYTES = 2**21
SORT_BYTES = 2**17
TEXT_BYTES_PER_BATCH = 2**22
# Each pass divides the number of candidate anchors by this factor, which makes the anchors longer.
NARROWING_FACTOR = 16

_RUN_SCHEMA = "key binary, start int, count int, anchor bigint, occurrences int"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    The other occurrence may be in the same document (even overlapping) or in a duplicate row. All occurrences are
    removed, including the first. Substrings never cross document boundaries, and duplicates are detected in the
    original input. Returns every input row with its other columns, plus:

    * ``n_bytes``, ``n_removed`` and ``removed``: the original size, the removed size and the merged byte ranges removed.
    * ``kept_bytes``: the exact remaining bytes.
    * ``text``: the remaining bytes, without any partial characters left by the removal. Null text counts as zero bytes
      and stays null.
    """
    if not 2 <= min_bytes <= chunk_bytes // 4:
        raise ValueError("Need 2 <= min_bytes <= chunk_bytes / 4")
    key = digest(text_or_empty())
    texts = docs.select(key.alias("key"), text_or_empty().cast("binary").alias("bytes"))
    with scratch_tables() as store:
        windows = _repeated_windows(texts, min_bytes, chunk_bytes, store)
        byte_range = make_range(
            F.col("start"), F.col("start") + F.col("count") + min_bytes - 1
        )
        ranges = windows.groupBy("key").agg(F.collect_list(byte_range).alias("ranges"))
        removals = stored(ranges.withColumn("ranges", merge_ranges(F.col("ranges"))))

    def build_result_columns(removal: Column) -> dict[str, Column]:
        data = text_or_empty().cast("binary")
        removed = F.coalesce(removal["ranges"], F.array())
        fragments = text_outside_ranges(text_or_empty(), removed)
        valid_fragments = F.transform(fragments, _trim_invalid_utf8)
        return {
            "n_bytes": F.length(data).cast("bigint"),
            "n_removed": total_length(removed),
            "removed": removed,
            "kept_bytes": F.when(removal.isNull(), data).otherwise(
                F.array_join(fragments, "").cast("binary")
            ),
            "text": F.when(removal.isNull(), F.col("text")).otherwise(
                F.array_join(valid_fragments, "")
            ),
        }

    return join_results(docs, key, removals, build_result_columns)


def _repeated_windows(
    texts: DataFrame, depth: int, chunk_bytes: int, store: Store
) -> DataFrame:
    """Return ``key``, ``start`` and ``count`` for each run of consecutive repeated windows."""
    choices = 2 * depth // 3
    runs = store(
        texts.mapInArrow(partial(_find_runs, depth=depth, choices=choices), _RUN_SCHEMA)
    )
    buckets = store(_candidate_buckets(runs, depth, chunk_bytes))
    segments = _fetch_run_bytes(texts, runs.join(buckets, "anchor"), depth, store)
    results = []
    while True:
        choices = max(1, choices // NARROWING_FACTOR)
        salted = segments.withColumn(
            "chunk", F.pmod(F.xxhash64("key", "start", F.lit(len(results))), "chunks")
        )
        partitioned = salted.repartition("anchor", "chunk").sortWithinPartitions(
            "anchor", "chunk"
        )
        pass_output = store(
            partitioned.mapInArrow(
                partial(_sort_buckets, depth=depth, choices=choices),
                f"{_RUN_SCHEMA}, bytes binary",
            )
        )
        results.append(
            pass_output.filter("anchor IS NULL").select("key", "start", "count")
        )
        if buckets.filter("chunks > 1").isEmpty():
            return reduce(DataFrame.unionByName, results)
        unresolved = pass_output.filter("anchor IS NOT NULL")
        buckets = store(_candidate_buckets(unresolved, depth, chunk_bytes))
        segments = unresolved.join(buckets, "anchor").withColumn(
            "has_copies", F.lit(False)
        )


def _candidate_buckets(runs: DataFrame, depth: int, chunk_bytes: int) -> DataFrame:
    """Return the anchors that occur more than once, with the number of ``chunks`` to split each bucket into."""
    num_chunks = F.ceil(F.sum(F.col("count") + depth - 1) / chunk_bytes)
    bucket_sizes = runs.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), num_chunks.alias("chunks")
    )
    return bucket_sizes.filter("occurrences > 1").drop("occurrences")


def _fetch_run_bytes(
    texts: DataFrame, runs: DataFrame, depth: int, store: Store
) -> DataFrame:
    """Attach the ``bytes`` of each run. Duplicate texts are fetched once and flagged with ``has_copies``."""
    runs_by_key = runs.groupBy("key").agg(
        F.collect_set(F.struct("start", "count", "anchor", "chunks")).alias("runs")
    )
    unique_texts = texts.groupBy("key").agg(
        F.first("bytes").alias("bytes"), (F.count("*") > 1).alias("has_copies")
    )

    def slice_runs(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: run.withField(
                "bytes", F.substring(data, run["start"] + 1, run["count"] + depth - 1)
            ),
        )

    return unique_texts.join(store(runs_by_key), "key").select(
        "key", "has_copies", F.inline(let(F.col("bytes"), slice_runs))
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], depth: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_ranges(
            flatten_bytes(batch["bytes"])[1], TEXT_BYTES_PER_BATCH
        ):
            texts = batch[start:end].append_column(
                "start", pa.array(np.zeros(end - start, np.int32))
            )
            data, offsets = flatten_bytes(texts["bytes"])
            if runs := list(
                find_anchor_runs(
                    data, valid_window_mask(offsets, depth), depth, choices
                )
            ):
                yield _build_run_batch(texts, offsets, *map(np.concatenate, zip(*runs)))


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], depth: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows (with a null anchor) and the segments that split buckets send to the next pass."""
    for batch in rebatch_by_group(batches, ["anchor", "chunk"]):
        chunk_offsets = group_offsets(batch, ["anchor", "chunk"])
        for start, end in chunk_ranges(
            flatten_bytes(batch["bytes"])[1][chunk_offsets], SORT_BYTES
        ):
            yield from _sort_stretches(
                batch[chunk_offsets[start] : chunk_offsets[end]], depth, choices
            )


def _sort_stretches(
    segments: pa.RecordBatch, depth: int, choices: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(segments["bytes"])
    counts = segments["count"].to_numpy()
    bucket_sizes = np.diff(group_offsets(segments, ["anchor"]))
    windows = expand_ranges(offsets[:-1], counts)
    duplicates, is_group_start = group_equal_windows(
        data,
        windows,
        np.arange(len(bucket_sizes)).repeat(bucket_sizes).repeat(counts),
        depth,
    )

    is_repeated = np.zeros(len(data), bool)
    is_repeated[windows] = (
        segments["has_copies"].to_numpy(zero_copy_only=False).repeat(counts)
    )
    is_repeated[duplicates] = True
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    nulls = pa.nulls(len(starts))
    yield _build_run_batch(
        segments, offsets, starts, ends - starts, nulls, nulls
    ).append_column("bytes", nulls.cast(pa.binary()))

    is_unresolved = np.zeros(len(data), bool)
    is_unresolved[windows] = (segments["chunks"].to_numpy() > 1).repeat(counts)
    is_unresolved[duplicates[~is_group_start]] = False
    if is_unresolved.any():
        for starts, counts, anchors, occurrences in find_anchor_runs(
            data, is_unresolved, depth, choices
        ):
            lengths = counts + depth - 1
            run_batch = _build_run_batch(
                segments, offsets, starts, counts, anchors, occurrences
            )
            yield run_batch.append_column(
                "bytes",
                to_binary_array(
                    data[expand_ranges(starts, lengths)], counts_to_offsets(lengths)
                ),
            )


def _build_run_batch(
    source: pa.RecordBatch, offsets: np.ndarray, starts, counts, anchors, occurrences
) -> pa.RecordBatch:
    """Build a record batch of runs, where ``starts`` are offsets into the concatenated bytes of ``source``."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "key": source["key"].take(row_indices),
            "start": pa.array(
                source["start"].to_numpy()[row_indices] + starts - offsets[row_indices],
                pa.int32(),
            ),
            "count": pa.array(counts, pa.int32()),
            "anchor": pa.array(anchors, pa.int64()),
            "occurrences": pa.array(occurrences, pa.int32()),
        }
    )


def _trim_invalid_utf8(piece: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(piece),
        F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}")),
    )
