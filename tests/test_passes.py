"""Tests that the learner's per-pass optimizations take effect and do not change the fitted model."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD, SparkContext, cloudpickle

from tests.test_learner import FEATURES, LABEL, FAST_SETTINGS, assert_same_trees
from thresher.learner import boosting, growth, passes, shares
from thresher.learner.blocks import Block
from thresher.learner.boosting import ModelPlan
from thresher.learner.bundles import joint_codes
from thresher.learner.encoding import FeatureCoding
from thresher.learner.histograms import Histogram, LevelSpec, TreeRows
from thresher.learner.trees import Forest
from thresher.plans.parallel import run_concurrently
from thresher.plans.study import FeatureSubsetEvaluator

PLAN = ModelPlan(FEATURES.names, replace(FAST_SETTINGS, ntrees=4, max_depth=2))


@pytest.fixture(scope="module")
def workbench(planted) -> FeatureSubsetEvaluator:
    return FeatureSubsetEvaluator(planted[0], None, FEATURES, LABEL, FAST_SETTINGS)


def map_shards(table, func) -> list:
    return table.run(lambda shard: [func(shard)], (), lambda results: results.collect())


def fit_with_pass_hook(evaluator, monkeypatch, before_pass):
    def sum_histograms_with_hook(table, requests):
        before_pass(table, *requests)
        return passes.sum_histograms(table, requests)

    monkeypatch.setattr(boosting, "TREES_BETWEEN_CACHES", 2)
    monkeypatch.setattr(boosting, "sum_histograms", sum_histograms_with_hook)
    return evaluator.fit([PLAN])[0]


def test_shards_are_balanced_written_once_and_deleted_after_fit(workbench, monkeypatch):
    shard_stats = set()

    def record_shard_stats(table, _):
        shard_stats.update(
            map_shards(
                table,
                lambda shard: (
                    shard.folder,
                    shard.rows[0],
                    os.stat(f"{shard.folder}/rows").st_mtime_ns,
                ),
            )
        )

    fit_with_pass_hook(workbench, monkeypatch, record_shard_stats)
    shard_dirs, row_counts, _ = zip(*shard_stats)
    assert (
        len(shard_dirs) == 2
        and sum(row_counts) == workbench.train_rows
        and max(row_counts) < 1.1 * min(row_counts)
    )
    assert not any(map(os.path.exists, shard_dirs))


def test_single_feature_with_million_rows_uses_all_eight_cores(workbench, monkeypatch):
    table = workbench.encode()["train"]._replace(segment_rows=[1_000_000])
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    assert (
        boosting._task_count(
            table,
            [boosting._FitSpec(0, [0], table.encoding.codings[0][:1], FAST_SETTINGS)],
        )
        == 8
    )


def test_serialized_request_contains_no_package_code(workbench, monkeypatch):
    requests = []
    fit_with_pass_hook(
        workbench,
        monkeypatch,
        lambda _, request: requests.append(request._replace(cached=None).plain()),
    )
    assert len(requests) == 8 and not any(
        b"thresher" in cloudpickle.dumps(request) for request in requests
    )


def record_calls(monkeypatch, target, name: str) -> list:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


def test_rdd_and_collect_counts_do_not_grow_with_pass_count(workbench, monkeypatch):
    workbench.encode()
    map_calls, collect_calls = (
        record_calls(monkeypatch, RDD, name)
        for name in ("mapPartitionsWithIndex", "collect")
    )
    workbench.fit(
        [PLAN._replace(settings=replace(FAST_SETTINGS, ntrees=1, max_depth=1))]
    )
    single_pass_counts = len(map_calls), len(collect_calls)
    workbench.fit([PLAN])
    assert (len(map_calls) / 2, len(collect_calls) / 2) == single_pass_counts


def test_concurrent_fits_reuse_broadcast_code_and_isolate_histograms(
    spark, workbench, monkeypatch
):
    plans = [
        PLAN._replace(settings=replace(PLAN.settings, seed=seed)) for seed in range(3)
    ]
    expected_models = workbench.fit(plans)
    broadcasts = record_calls(monkeypatch, SparkContext, "broadcast")
    for (model,), expected in zip(
        run_concurrently(spark, (partial(workbench.fit, [plan]) for plan in plans)),
        expected_models,
    ):
        assert_same_trees(model, expected)
    assert not broadcasts


@pytest.mark.parametrize("fault", ["too long", "lost", "outdated"])
def test_failed_request_delivery_does_not_change_model(
    spark, workbench, monkeypatch, fault
):
    (expected,) = workbench.fit([PLAN])
    set_property = SparkContext.setLocalProperty
    first_values = {}

    def faulty_set_property(sc, key, value):
        set_property(
            sc,
            key,
            None if fault == "lost" else value and first_values.setdefault(key, value),
        )

    if fault == "too long":
        monkeypatch.setattr(shares, "MAX_QUESTION_BYTES", 0)
    else:
        monkeypatch.setattr(SparkContext, "setLocalProperty", faulty_set_property)
    assert_same_trees(workbench.fit([PLAN])[0], expected)
    assert spark.sparkContext.getLocalProperty(shares.REQUEST_PROPERTY) is None


@pytest.mark.parametrize("mishap", ["share out of reach", "update broken off"])
def test_fit_recovers_from_missing_or_partially_updated_shard(
    workbench, monkeypatch, mishap
):
    def inject_fault(table, request):
        if request.level.tree_no == 3 and len(request.level.summed) == 1:
            shard_dir = Path(map_shards(table, lambda shard: shard.folder)[0])
            if mishap == "share out of reach":
                shard_dir.rename(shard_dir.with_name("elsewhere"))
            else:
                # Simulate the partial write left by a task that fails while adding a tree to the margins.
                np.memmap(shard_dir / "margins", float, "r+")[:50] = -1

    (expected,) = workbench.fit([PLAN])
    assert_same_trees(
        fit_with_pass_hook(workbench, monkeypatch, inject_fault), expected
    )


@pytest.mark.parametrize(
    "counts", [{}, {0: 33}, {0: 33, 1: 2, 2: 1, 3: 300, 4: 7, 5: 256}]
)
@pytest.mark.parametrize("depth", [0, 1, 2])
def test_bundled_histograms_match_exact_per_feature_sums(counts, depth):
    rng, num_rows = np.random.default_rng(1), 2000
    codes = [
        rng.integers(count, size=num_rows).astype(np.min_scalar_type(count))
        for count in (33, 2, 1, 300, 7, 256)
    ]
    block = Block(
        0,
        rng.integers(2, size=num_rows, dtype="i1"),
        rng.integers(2**32, size=num_rows, dtype="u4"),
        codes,
    )
    tree = Forest.blank(1, depth)._replace(
        high=np.array([[15, 5, 25]])[:, : 2**depth - 1]
    )
    level = LevelSpec(
        0, tree, np.array([True, False, False, True][: 2**depth]), counts, []
    )
    # With this weight, the sums over a few blocks exceed the range of integers a double can represent exactly.
    tree_rows = TreeRows.of(
        block,
        codes,
        rng.normal(size=num_rows),
        0,
        replace(FAST_SETTINGS, scale_pos_weight=250_001),
    )

    leaves = tree.leaves(0, codes)
    expected = np.zeros(level.shape, np.int64)
    row_indices = np.flatnonzero(tree_rows.sampled & level.summed[leaves])
    offsets = np.cumsum([0, *counts.values()])
    for row, gradient_pair in zip(row_indices, tree_rows.derivatives(row_indices)):
        cells = offsets + [*(int(codes[feature][row]) for feature in counts), 0]
        expected[leaves[row] // 2, cells] += [
            int(gradient_pair.real),
            int(gradient_pair.imag),
        ]
    for bundle_cells in (0, 256, 10**6):
        histogram = Histogram(level, totals := np.zeros_like(expected), bundle_cells)
        for _ in range(9):
            histogram.add(tree_rows)
        histogram.settle()
        np.testing.assert_array_equal(totals, 9 * expected)


@pytest.mark.parametrize("depth", [0, 1, 2])
@pytest.mark.parametrize(
    "counts", [{0: 33, 1: 2, 2: 1, 3: 300, 4: 7}, {0: 33, 2: 1, 3: 300, 4: 7}]
)
def test_stored_joint_codes_give_same_histogram_as_per_feature_codes(counts, depth):
    rng = np.random.default_rng(2)
    num_rows = 2000
    stored_bundles = [{0: 33, 1: 2, 4: 7}, {3: 300, 2: 1}]
    codes = [
        rng.integers(count, size=num_rows).astype(np.min_scalar_type(count))
        for count in (33, 2, 1, 300, 7)
    ]
    block = Block(
        0,
        rng.integers(2, size=num_rows, dtype="i1"),
        rng.integers(2**32, size=num_rows, dtype="u4"),
        codes,
    )
    tree = Forest.blank(1, depth)._replace(
        high=np.array([[15, 5, 25]])[:, : 2**depth - 1]
    )
    level = LevelSpec(
        0, tree, np.array([True, False, False, True][: 2**depth]), counts, []
    )
    tree_rows, (expected, totals) = TreeRows.of(
        block, codes, rng.normal(size=num_rows), 0, FAST_SETTINGS
    ), np.zeros((2, *level.shape))

    unbundled = Histogram(level, expected, 0)
    bundled = Histogram(level, totals, 10**6, stored_bundles)
    unbundled.add(tree_rows)
    bundle_codes = [
        joint_codes((codes[feature], count) for feature, count in bundle.items())
        for bundle in stored_bundles
    ]
    bundled.add(tree_rows._replace(codes=codes[:1]), bundle_codes)
    unbundled.settle()
    bundled.settle()
    np.testing.assert_array_equal(totals, expected)


def test_stored_bundles_do_not_change_models_across_feature_subsets(
    workbench, monkeypatch
):
    plans = [
        PLAN._replace(
            features=FEATURES.names[start:], settings=replace(FAST_SETTINGS, ntrees=3)
        )
        for start in (0, 3, 6)
    ]
    monkeypatch.setattr(boosting, "ROWS_PER_STORED_CELL", 10**6)
    expected_models = workbench.fit(plans)
    monkeypatch.setattr(boosting, "ROWS_PER_STORED_CELL", 2)
    monkeypatch.setattr(passes, "ROWS_PER_BUNDLE_CELL", 1)
    # Force the code to be serialized again, otherwise tasks will not see the patched constant.
    monkeypatch.setattr(shares, "MAX_QUESTION_BYTES", 0)
    table_calls = record_calls(monkeypatch, boosting, "SharedOutTable")
    for model, expected in zip(workbench.fit(plans), expected_models):
        assert_same_trees(model, expected)
    ((*_, bundles, _),) = table_calls
    assert len(bundles[0]) > 1


def test_models_with_same_sampling_parameters_reuse_cached_row_sample():
    draws = np.random.default_rng(3).integers(2**32, size=500, dtype="u4")
    block = Block(0, np.zeros(500, "i1"), draws, [])
    sample_cache = {}
    same_sample_specs = [
        (4, FAST_SETTINGS),
        (4, replace(FAST_SETTINGS, learn_rate=0.1)),
    ]
    tree_specs = [
        *same_sample_specs,
        (5, FAST_SETTINGS),
        (4, replace(FAST_SETTINGS, seed=1)),
        (4, replace(FAST_SETTINGS, subsample=0.5)),
    ]
    masks = [
        TreeRows.of(block, [], 0.0, *spec, sample_cache).sampled for spec in tree_specs
    ]
    np.testing.assert_array_equal(
        masks, [TreeRows.of(block, [], 0.0, *spec).sampled for spec in tree_specs]
    )
    assert masks[0] is masks[1] and len(sample_cache) == 4


def test_gains_are_omitted_from_requests_but_kept_in_model(workbench, monkeypatch):
    sent_trees = []
    model = fit_with_pass_hook(
        workbench, monkeypatch, lambda _, request: sent_trees.append(request.recent)
    )
    assert any(trees.tree_count for trees in sent_trees) and not any(
        trees.gain.size for trees in sent_trees
    )
    assert model.trees.gain.shape == (4, 3) and model.trees.gain[:, 0].all()


def test_pass_lineage_excludes_shard_creation_stages(spark, workbench, monkeypatch):
    lineages = []

    def record_lineage(table, _):
        if table._answering is not None:
            lineages.append(table._answering.toDebugString().decode())

    workbench.encode()
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    fit_with_pass_hook(workbench, monkeypatch, record_lineage)
    assert len(lineages) == 7 and not any("Shuffled" in lineage for lineage in lineages)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.parametrize("seed", range(20))
def test_single_scan_of_distinct_splits_finds_best_and_breaks_ties_by_order(
    monkeypatch, seed
):
    codings = [
        FeatureCoding("gaps", [1, 2]),
        FeatureCoding("full", [1, 2]),
        FeatureCoding("kind", None, [*"abc"]),
    ]
    rng = np.random.default_rng(seed)
    settings = replace(FAST_SETTINGS, col_sample_rate_per_tree=1)
    codes = rng.integers([[0], [1], [0]], 4, size=(3, 6))
    derivatives = np.column_stack([rng.choice([-1, 1], 6), np.ones(6, int)]) * 2**24

    def sum_bins(feature: int, low: int, high: int) -> np.ndarray:
        return derivatives[(low <= codes[feature]) & (codes[feature] <= high)].sum(
            axis=0
        )

    splits = [
        (i, low, high)
        for i in range(3)
        for high in range(4)
        for low in ([high] if i == 2 else [0, 1])
    ]
    gains = [
        growth._gains(sum_bins(*split), derivatives.sum(axis=0), settings)
        for split in splits
    ]
    expected = (
        splits[np.argmax(gains)]
        if max(gains) > growth.MIN_GAIN
        else (0, 0, growth.ALL_CODES)
    )

    model = growth.GrowingModel(codings, settings)
    gain_calls = record_calls(monkeypatch, growth, "_gains")
    model.receive(
        np.array(
            [
                [
                    *(sum_bins(i, code, code) for i in range(3) for code in range(4)),
                    derivatives.sum(axis=0),
                ]
            ]
        )
    )
    model.grow()
    assert tuple(array.item() for array in model.level.tree[:3]) == expected
    assert [left.shape[1] for left, *_ in gain_calls] == [12 if codes[0].all() else 15]


def test_models_share_histograms_until_their_trees_diverge(workbench, monkeypatch):
    settings = replace(FAST_SETTINGS, ntrees=6, max_depth=2, col_sample_rate_per_tree=1)
    plans = [
        ModelPlan(["spend", extra], settings)
        for extra in ("empty", "one_level", "noise_a", "segment")
    ]
    plans = [plan._replace(features=[*plan.features, "balance"]) for plan in plans]
    calls = record_calls(monkeypatch, boosting, "sum_histograms")
    batched_models = workbench.fit(plans)
    assert len(calls[0][1]) == 1 < len(calls[-1][1]) < len(plans)
    for model, plan in zip(batched_models, plans):
        assert_same_trees(model, workbench.fit([plan])[0])
