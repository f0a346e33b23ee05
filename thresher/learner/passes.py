"""Distributed passes over the training table. Tasks aggregate their blocks locally and emit only sums or best splits."""

import itertools
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import Row

from thresher.learner.blocks import Block
from thresher.learner.bundles import Bundle
from thresher.learner.growth import (
    SPLIT_DTYPE,
    best_split_per_leaf,
    find_one_vs_rest_splits,
)
from thresher.learner.histograms import Histogram, LevelSpec, TreeRows
from thresher.learner.shares import Share, SharedOutTable
from thresher.learner.trees import Codes, Forest
from thresher.settings import LearnerSettings

# Approximate limit on histogram cells (16 bytes each) per task. Larger passes are split into several jobs.
CELLS_PER_PASS = 2**23
# A job's histograms share one flat array, which is transferred in chunks keyed by start offset.
CELLS_PER_PIECE = 4096
# Task histograms are tree-reduced through shuffles, FAN_IN tasks at a time, until their total size fits this limit.
FETCH_BYTES = 128 * 2**20
FAN_IN = 64
# A joint histogram of several features only saves time if it has far fewer cells than the task has rows.
ROWS_PER_BUNDLE_CELL = 8


class Request(NamedTuple):
    """One model's aggregation request for a pass.

    ``columns`` holds the block column indices of the model's features, and ``place`` is the model's index within its
    segment. Its completed trees are those in ``cached`` under the key ``(segment, place)``, followed by ``recent``.
    ``drafts`` are provisional versions of any unfinished trees between those and the tree of ``level``.
    """

    segment: int
    place: int
    columns: list[int]
    cached: Broadcast | None
    recent: Forest
    level: LevelSpec
    settings: LearnerSettings
    drafts: Sequence[Forest] = ()

    def plain(self) -> tuple:
        """Convert the request to plain values, so this package's classes are not pickled with every task."""
        level = self.level._replace(tree=tuple(self.level.tree))
        trees = {"recent": tuple(self.recent), "drafts": [*map(tuple, self.drafts)]}
        return tuple(
            self._replace(level=tuple(level), settings=vars(self.settings), **trees)
        )

    @classmethod
    def from_plain(cls, values: tuple) -> "Request":
        *leading_fields, recent, (tree_idx, tree, *level), settings, drafts = values
        level = LevelSpec(tree_idx, Forest(*tree), *level)
        return cls(
            *leading_fields,
            Forest(*recent),
            level,
            LearnerSettings(**settings),
            [*map(Forest._make, drafts)],
        )

    def renumbered(self, bundles: Sequence[Bundle]) -> list[Bundle]:
        """Re-key bundles from block column indices to feature indices. Columns the model lacks get negative keys."""
        feature_by_column = {
            col_idx: feature for feature, col_idx in enumerate(self.columns)
        }
        return [
            {
                feature_by_column.get(col_idx, ~col_idx): count
                for col_idx, count in bundle.items()
            }
            for bundle in bundles
        ]

    def rows(self, block: Block, kept: np.ndarray, sample_cache: dict) -> TreeRows:
        """Build the block's ``TreeRows``, updating the margin cache ``kept`` (a tree count, then margins) in place."""
        codes = [block.codes[col_idx] for col_idx in self.columns]
        margins = kept[1:]
        target_count = self.level.tree_no - len(self.drafts)
        if (applied_count := int(kept[0])) != target_count:
            # Mark the cache invalid during the update, so that if this task fails the next one recomputes it.
            kept[0] = -1
            if not 0 <= applied_count < target_count:
                applied_count, margins[:] = 0, 0
            first_recent = target_count - self.recent.tree_count
            pending_trees = self.recent.select(
                slice(max(applied_count - first_recent, 0), None)
            )
            if applied_count < first_recent:
                cached_trees = Forest(*self.cached.value[self.segment, self.place])
                pending_trees = Forest.joined(
                    [cached_trees.select(slice(applied_count, None)), pending_trees]
                )
            margins[:] = pending_trees.margins(codes, margins)
            kept[0] = target_count
        for draft in self.drafts:
            margins = draft.margins(codes, margins)
        return TreeRows.of(
            block, codes, margins, self.level.tree_no, self.settings, sample_cache
        )


def sum_histograms(
    table: SharedOutTable, requests: Sequence[Request]
) -> list[np.ndarray]:
    """Return each request's histograms, summed over all blocks of its segment."""
    parts_by_request = defaultdict(list)
    for job in _split_into_jobs(requests):
        for request_idx, histograms in zip(job, _run_job(table, list(job.values()))):
            parts_by_request[request_idx].append(histograms)
    return [
        np.hstack([*(part[:, :-1] for part in parts), parts[0][:, -1:]])
        for parts in parts_by_request.values()
    ]


def joined(requests: Sequence[Request]) -> tuple[Request, list[np.ndarray | slice]]:
    """Merge requests over the same rows. Return the merged request and each input's cell indices in its histogram."""
    first, *others = requests
    if not others:
        return first, [slice(None)]
    columns = list(
        dict.fromkeys(col_idx for request in requests for col_idx in request.columns)
    )
    counts_per_request = [
        {request.columns[i]: count for i, count in request.level.code_counts.items()}
        for request in requests
    ]
    counts = {
        col_idx: count
        for code_counts in counts_per_request
        for col_idx, count in code_counts.items()
    }
    starts = itertools.accumulate(counts.values(), initial=0)
    cells = {
        col_idx: np.arange(start, start + count)
        for (col_idx, count), start in zip(counts.items(), starts)
    }
    feature_by_column = {col_idx: feature for feature, col_idx in enumerate(columns)}
    level = first.level._replace(
        code_counts={
            feature_by_column[col_idx]: count for col_idx, count in counts.items()
        }
    )
    cell_indices = [
        np.concatenate([*map(cells.get, code_counts), [-1]])
        for code_counts in counts_per_request
    ]
    return first._replace(columns=columns, level=level), cell_indices


def find_best_wide_splits(
    table: SharedOutTable, requests: Sequence[Request], leaf_sums: Sequence[np.ndarray]
) -> list[list]:
    """Find each request's best one-vs-rest splits on its wide (high-cardinality) features.

    Spark aggregates by leaf and level, which avoids skew across features, and each reducer returns one split per leaf.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            Share(*pickle.loads(payload))
            for batch in batches
            for payload in batch["share"].to_pylist()
        ):
            for request_idx, rows, _ in _iter_request_blocks(shard, requests):
                for feature in requests[request_idx].level.wide:
                    cells, sums = rows.level_sums(requests[request_idx].level, feature)
                    columns = [
                        np.full(len(cells), request_idx),
                        np.full(len(cells), feature),
                        cells,
                        *sums.T,
                    ]
                    yield pa.record_batch(
                        columns, ["request", "feature", "cell", "first", "second"]
                    )

    def select_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        best = defaultdict(lambda: np.empty(0, SPLIT_DTYPE))
        for batch in batches:
            request_indices, features, cells, *sums = (
                column.to_numpy() for column in batch.columns
            )
            for request_idx in np.unique(request_indices).tolist():
                request_arrays = (
                    values[request_indices == request_idx]
                    for values in (features, cells, np.column_stack(sums))
                )
                splits = find_one_vs_rest_splits(
                    *request_arrays,
                    leaf_sums[request_idx],
                    requests[request_idx].settings,
                )
                best[request_idx] = best_split_per_leaf(
                    np.concatenate([best[request_idx], splits])
                )
        yield from (
            pa.record_batch({"request": [i], "splits": [leaf_splits.tobytes()]})
            for i, leaf_splits in best.items()
        )

    def collect_splits(shards: RDD) -> list[Row]:
        shards_df = table.spark.createDataFrame(shards, "share binary")
        partial_df = shards_df.mapInArrow(
            compute_partial_sums,
            "request long, feature long, cell long, first long, second long",
        )
        totals_df = (
            partial_df.groupBy("request", "feature", "cell")
            .sum("first", "second")
            .toDF(*partial_df.columns)
        )
        return totals_df.mapInArrow(
            select_best_splits, "request long, splits binary"
        ).collect()

    splits_by_request: list[list] = [[] for _ in requests]
    if any(request.level.wide for request in requests):
        for request_idx, splits in table.run(_serialize_shard, (), collect_splits):
            splits_by_request[request_idx].append(np.frombuffer(splits, SPLIT_DTYPE))
    return splits_by_request


def _split_into_jobs(requests: Sequence[Request]) -> Iterator[dict[int, Request]]:
    """Yield jobs of requests keyed by index, splitting between features when a job would exceed ``CELLS_PER_PASS``."""
    job, num_cells = {}, 0
    for request_idx, request in enumerate(requests):
        job[request_idx] = request._replace(
            level=request.level._replace(code_counts={})
        )
        num_leaves = request.level.shape[0]
        for feature, count in request.level.code_counts.items():
            if num_cells and num_cells + num_leaves * count > CELLS_PER_PASS:
                yield job
                job = {
                    request_idx: request._replace(
                        level=request.level._replace(code_counts={})
                    )
                }
                num_cells = 0
            job[request_idx].level.code_counts[feature] = count
            num_cells += num_leaves * count
    yield job


def _run_job(table: SharedOutTable, requests: Sequence[Request]) -> list[np.ndarray]:
    cells, histograms = _allocate_histograms(requests)
    max_bundle_cells = CELLS_PER_PASS // max(
        1, sum(len(request.level.code_counts) for request in requests)
    )
    static_args = ([request.cached for request in requests],)
    dynamic_args = (
        [request._replace(cached=None).plain() for request in requests],
        max_bundle_cells,
        CELLS_PER_PIECE,
    )

    def reduce_and_collect(chunks: RDD) -> list[tuple]:
        num_partials = table.tasks
        while num_partials > 1 and num_partials * cells.nbytes > FETCH_BYTES:
            rekeyed = chunks.map(
                lambda chunk: ((chunk[0][0] // FAN_IN, chunk[0][1]), chunk[1])
            )
            chunks = rekeyed.reduceByKey(np.add, table.tasks)
            num_partials = math.ceil(num_partials / FAN_IN)
        return chunks.collect()

    if table.tasks * cells.nbytes > FETCH_BYTES:
        partial_sums = table.run(
            _compute_shard_histograms, (*static_args, *dynamic_args), reduce_and_collect
        )
    else:
        partial_sums = table.fetch(_compute_shard_histograms, static_args, dynamic_args)
    for (_, start), sums in partial_sums:
        cells[start : start + len(sums)] += sums
    return histograms


def _serialize_shard(share: Share) -> list[tuple[bytes]]:
    return [(pickle.dumps(tuple(share)),)]


def _compute_shard_histograms(
    share: Share,
    cached: Sequence[Broadcast | None],
    plain: Sequence[tuple],
    bundle_cells: int,
    piece_cells: int,
) -> list[tuple]:
    requests = [
        Request.from_plain(values)._replace(cached=broadcast)
        for broadcast, values in zip(cached, plain)
    ]
    cells, totals = _allocate_histograms(requests)
    histograms = {}
    for request_idx, request in enumerate(requests):
        if request.segment in share.rows:
            max_cells = min(
                bundle_cells, share.rows[request.segment] // ROWS_PER_BUNDLE_CELL
            )
            stored_bundles = request.renumbered(share.bundles[request.segment])
            histograms[request_idx] = Histogram(
                request.level, totals[request_idx], max_cells, stored_bundles
            )
    for request_idx, rows, stored_codes in _iter_request_blocks(share, requests):
        histograms[request_idx].add(rows, stored_codes)
    for histogram in histograms.values():
        histogram.settle()
    return [
        ((share.number, start), cells[start : start + piece_cells])
        for start in range(0, len(cells), piece_cells)
    ]


def _iter_request_blocks(
    share: Share, requests: Sequence[Request]
) -> Iterator[tuple[int, TreeRows, Codes]]:
    """Yield ``(request index, rows, joint codes)`` for each block and each request on that block's segment."""
    for block, margin_caches in share.blocks():
        stored_codes = block.codes[
            len(block.codes) - len(share.bundles[block.segment]) :
        ]
        sample_cache = {}
        for request_idx, request in enumerate(requests):
            if request.segment == block.segment:
                yield request_idx, request.rows(
                    block, margin_caches[request.place], sample_cache
                ), stored_codes


def _allocate_histograms(
    requests: Sequence[Request],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Allocate one zeroed buffer and return it with a histogram view for each request."""
    shapes = [request.level.shape for request in requests]
    ends = list(
        itertools.accumulate(num_leaves * width for num_leaves, width, _ in shapes)
    )
    cells = np.zeros((ends[-1], 2), np.int64)
    return cells, [
        part.reshape(shape) for part, shape in zip(np.split(cells, ends), shapes)
    ]
