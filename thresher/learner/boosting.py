"""Gradient boosting training loop, making at most one pass over the table per tree level.

Each pass is a Spark job shared by all models that are fitted together. Gradient statistics are summed as integers, so
the trees are bit-identical regardless of how the rows are partitioned.
"""

import hashlib
import itertools
import math
import time
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from thresher.learner.blocks import ROW_OVERHEAD_BYTES, EncodedTable
from thresher.learner.bundles import Bundle, bundle_features
from thresher.learner.drafts import SpeculativeModel, Pace, can_be_drafted
from thresher.learner.encoding import FeatureCoding
from thresher.learner.growth import GrowingModel
from thresher.learner.model import BoostedModel
from thresher.learner.passes import (
    Request,
    find_best_wide_splits,
    joined,
    sum_histograms,
)
from thresher.learner.shares import SharedOutTable
from thresher.learner.trees import Forest
from thresher.settings import LearnerSettings

# Recent trees are serialized with each task; once a model has this many, all trees are rebroadcast to the executors.
TREES_BETWEEN_CACHES = 20
# Limit on models fitted together per segment, since each one adds a cached margin to every row of that segment.
MODELS_PER_FIT = 8
# Minimum bytes that a task's models must read per pass to justify the overhead of an extra task.
MIN_READ_BYTES = 2**21
# Keeps tasks short enough for Spark's locality wait to schedule them on the executor that holds their shard.
MAX_SHARD_BYTES = 2**27
# Maximum cells in a precomputed bundle. Small shards use fewer, so bundling still pays off for several leaves at once.
STORED_BUNDLE_CELLS = 2**12
ROWS_PER_STORED_CELL = 64


class ModelPlan(NamedTuple):
    features: Sequence[str]
    settings: LearnerSettings
    segment: int = 0


class _FitSpec(NamedTuple):
    """A model plan with its features resolved to block column indices and codings."""

    segment: int
    columns: list[int]
    codings: list[FeatureCoding]
    settings: LearnerSettings


class _TreeHistory:
    """Incremental hash of a model's finished trees. Models with equal digests have applied the same updates to every row."""

    def __init__(self, columns: Sequence[int]):
        self._columns = columns
        self._hash = hashlib.sha256()
        self._trees = 0

    def digest(self, forest: Forest) -> bytes:
        for i in range(self._trees, forest.tree_count):
            self._hash.update(
                _tree_fingerprint(forest.select(slice(i, i + 1)), self._columns)
            )
        self._trees = forest.tree_count
        return self._hash.digest()


def fit_in_groups(
    table: EncodedTable, plans: Sequence[ModelPlan]
) -> Iterator[list[BoostedModel]]:
    """Yield fitted models in plan order, in groups of at most ``MODELS_PER_FIT`` models per segment."""
    group: list[ModelPlan] = []
    for plan in plans:
        if sum(other.segment == plan.segment for other in group) == MODELS_PER_FIT:
            yield fit_models(table, group)
            group = []
        group.append(plan)
    if group:
        yield fit_models(table, group)


def fit_models(table: EncodedTable, plans: Sequence[ModelPlan]) -> list[BoostedModel]:
    """Fit one model per plan. Each result is independent of the other models fitted with it."""
    specs = []
    for features, settings, segment in plans:
        selected = {
            i: coding
            for i, coding in enumerate(table.encoding.codings[segment])
            if coding.name in features
        }
        specs.append(
            _FitSpec(segment, list(selected), list(selected.values()), settings)
        )
    return [
        _build_named_model(table, spec, trees)
        for spec, trees in zip(specs, _fit_in_shared_passes(table, specs))
    ]


def _fit_in_shared_passes(
    table: EncodedTable, specs: Sequence[_FitSpec]
) -> list[Forest]:
    """Fit all models in shared passes. Tasks cache row margins but can recompute them from the blocks and finished trees.

    This keeps the lineage one step long, so losing an executor only requires recomputing its shards once.
    """
    tuner = Pace()
    models = _init_growing_models(table, specs, tuner)
    model_keys, models_per_segment = {}, Counter()
    for i in (i for i, model in enumerate(models) if model.level):
        model_keys[i] = specs[i].segment, models_per_segment[specs[i].segment]
        models_per_segment[specs[i].segment] += 1
    if not model_keys:
        return [model.finished for model in models]

    column_map = {
        column: i
        for i, column in enumerate(
            sorted({column for spec in specs for column in spec.columns})
        )
    }
    num_tasks = _task_count(table, specs)
    bundles = {
        seg: _select_stored_bundles(
            specs, seg, column_map, table.segment_rows[seg] // num_tasks
        )
        for seg in models_per_segment
    }
    shards = SharedOutTable(
        table.blocks, list(column_map), models_per_segment, bundles, num_tasks
    )
    broadcast, broadcast_counts, histories = (
        None,
        [0] * len(specs),
        [_TreeHistory(spec.columns) for spec in specs],
    )
    try:
        while active := {i: model for i, model in enumerate(models) if model.level}:
            if any(
                model.finished.tree_count - broadcast_counts[i] >= TREES_BETWEEN_CACHES
                for i, model in active.items()
            ):
                stale_broadcast, broadcast_counts = broadcast, [
                    model.finished.tree_count for model in models
                ]
                forests = {
                    model_keys[i]: tuple(model.finished.without_gains())
                    for i, model in active.items()
                }
                broadcast = shards.spark.sparkContext.broadcast(forests)
                if stale_broadcast:
                    stale_broadcast.destroy()
            start_time, requests, shards.job_seconds = time.perf_counter(), [], 0.0
            for i, model in active.items():
                recent_trees = model.finished.select(
                    slice(broadcast_counts[i], None)
                ).without_gains()
                common_args = (
                    *model_keys[i],
                    [column_map[column] for column in specs[i].columns],
                    broadcast,
                    recent_trees,
                )
                requests.append(
                    [
                        Request(*common_args, level, model.settings, drafts)
                        for level, drafts in model.wanted()
                    ]
                )
            digests = [
                histories[i].digest(model.finished) for i, model in active.items()
            ]
            keyed_requests = [
                (digest, request)
                for digest, batch in zip(digests, requests)
                for request in batch
            ]
            histograms = iter(_compute_deduplicated_histograms(shards, keyed_requests))
            for model, batch in zip(active.values(), requests):
                model.receive(*itertools.islice(histograms, len(batch)))
            leaf_sums = [model.leaf_sums for model in active.values()]
            for model, splits in zip(
                active.values(),
                find_best_wide_splits(
                    shards, [batch[0] for batch in requests], leaf_sums
                ),
            ):
                model.grow(splits)
            tuner.record(time.perf_counter() - start_time, shards.job_seconds)
    finally:
        shards.close()
        if broadcast:
            broadcast.destroy()
    return [model.finished for model in models]


def _compute_deduplicated_histograms(
    shards: SharedOutTable, keyed_requests: Sequence[tuple[bytes, Request]]
) -> list[np.ndarray]:
    """Compute histograms for (finished-tree digest, request) pairs, merging requests with the same model state.

    Models that differ in a few features grow identical trees until one of those features is used in a split. Until
    then, they share a single aggregation.
    """
    groups, histograms = defaultdict(dict), {}
    for i, (digest, request) in enumerate(keyed_requests):
        level = request.level
        fingerprints = (
            _tree_fingerprint(tree, request.columns)
            for tree in (request.level.tree, *request.drafts)
        )
        groups[
            request.segment,
            request.settings,
            digest,
            level.summed.tobytes(),
            *fingerprints,
        ][i] = request
    merged_requests, cell_indices = zip(
        *(joined(list(group.values())) for group in groups.values())
    )
    for group, group_cells, merged_histogram in zip(
        groups.values(), cell_indices, sum_histograms(shards, merged_requests)
    ):
        histograms |= {
            i: merged_histogram[:, cells] for i, cells in zip(group, group_cells)
        }
    return [histograms[i] for i in range(len(keyed_requests))]


def _tree_fingerprint(tree: Forest, columns: Sequence[int]) -> bytes:
    """Serialize a tree's splits and leaf values, independently of its model's feature indices."""
    return b"".join(
        array.tobytes()
        for array in (
            np.take(columns, tree.feature),
            tree.low,
            tree.high,
            tree.leaf_value,
        )
    )


def _init_growing_models(
    table: EncodedTable, specs: Sequence[_FitSpec], tuner: Pace
) -> list[GrowingModel]:
    """Create the models. Speculation only saves shared passes if every model supports it, so it is used for all or none."""
    model_args = [
        (spec.codings if table.segment_rows[spec.segment] else [], spec.settings)
        for spec in specs
    ]
    if all(itertools.starmap(can_be_drafted, model_args)):
        return [SpeculativeModel(*args, tuner) for args in model_args]
    return [GrowingModel(*args) for args in model_args]


def _task_count(table: EncodedTable, specs: Sequence[_FitSpec]) -> int:
    """Choose the task count: at least two, up to one per core for small shards, and a multiple of the cores beyond that."""
    read_bytes, cached_bytes = 0, {}
    for i, spec in enumerate(specs):
        item_sizes = {
            coding.name: coding.code_type.itemsize for coding in spec.codings
        } | {i: ROW_OVERHEAD_BYTES}
        column_bytes = {
            (spec.segment, name): size * table.segment_rows[spec.segment]
            for name, size in item_sizes.items()
        }
        read_bytes += sum(column_bytes.values())
        cached_bytes |= column_bytes
    num_cores = table.blocks.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(sum(cached_bytes.values()) / MAX_SHARD_BYTES / num_cores)
    return max(2, min(num_cores * num_waves, math.ceil(read_bytes / MIN_READ_BYTES)))


def _select_stored_bundles(
    specs: Sequence[_FitSpec], segment: int, column_map: dict[int, int], shard_rows: int
) -> list[Bundle]:
    """Select the bundles of a segment whose joint codes are precomputed and reused by all passes and models."""
    features = (
        pair
        for spec in specs
        if spec.segment == segment
        for pair in zip(spec.columns, spec.codings)
    )
    code_counts = {
        column_map[column]: coding.code_count
        for column, coding in features
        if not coding.is_wide
    }
    max_cells = min(STORED_BUNDLE_CELLS, shard_rows // ROWS_PER_STORED_CELL)
    return [
        bundle for bundle in bundle_features(code_counts, max_cells) if len(bundle) > 1
    ]


def _build_named_model(
    table: EncodedTable, spec: _FitSpec, trees: Forest
) -> BoostedModel:
    """Build the model, resolving the hashed levels used in its splits to their names."""
    codings = [
        (
            table.encoding.with_names(
                spec.segment, coding, trees.low[trees.feature == i].tolist()
            )
            if coding.is_wide
            else coding
        )
        for i, coding in enumerate(spec.codings)
    ]
    return BoostedModel(codings, trees, spec.segment)
