import itertools
import math

import numpy as np
import pytest

from tests.forests import random_codes, random_forest
from tests.planted import make_synthetic_dictionary
from tests.test_passes import record_calls
from thresher.learner import shapley
from thresher.learner.boosting import ModelPlan
from thresher.learner.encoding import encode_arrays, feature_arrays
from thresher.learner.trees import Forest
from thresher.operators.labels import Label
from thresher.plans import contributions
from thresher.plans.contributions import compute_feature_contributions
from thresher.plans.study import Study
from thresher.settings import LearnerSettings


def conditional_expectation(
    trees: Forest, train_codes: np.ndarray, row: np.ndarray, coalition: tuple[int, ...]
) -> float:
    """Return the expected margin given the row's values for the features in ``coalition``.

    Splits on those features follow ``row``; other splits weight each branch by its fraction of the training rows.
    """

    def expected_node_value(tree: int, node: int, node_codes: np.ndarray) -> float:
        if node >= trees.leaves_per_tree - 1:
            return trees.leaf_value[tree, node - trees.leaves_per_tree + 1]
        feature, low, high = (array[tree, node] for array in trees[:3])
        left_mask = (low <= node_codes[feature]) & (node_codes[feature] <= high)
        left_weight = (
            float(low <= row[feature] <= high)
            if feature in coalition
            else left_mask.mean()
        )
        branches = [
            (left_weight, 2 * node + 1, left_mask),
            (1 - left_weight, 2 * node + 2, ~left_mask),
        ]
        return sum(
            weight * expected_node_value(tree, child, node_codes[:, mask])
            for weight, child, mask in branches
            if weight
        )

    return sum(
        expected_node_value(tree, 0, train_codes) for tree in range(trees.tree_count)
    )


def test_contributions_match_brute_force_shapley_values(spark, planted, tmp_path):
    settings = LearnerSettings(
        ntrees=3, max_depth=4, learn_rate=0.4, min_child_weight=20
    )
    dictionary_df = make_synthetic_dictionary(spark).filter(
        "feature IN ('SPEND', 'BALANCE', 'SEGMENT', 'NOISE_A', 'FLAT')"
    )
    train_df = planted[0].dropna(subset="y")
    study = Study.from_dictionary(train_df, None, dictionary_df, Label("y"), settings)
    rows = (
        compute_feature_contributions(
            study, planted[1], ["id"], str(tmp_path / "ranking.csv")
        )
        .orderBy("id")
        .collect()
    )
    assert len(rows) == 1500
    assert [row.base + sum(row.contributions) for row in rows] == pytest.approx(
        [row.log_odds for row in rows]
    )

    (model,) = study.workbench.fit([ModelPlan(study.enabled, settings)])
    arrow_tables = (
        df.orderBy("id").select(*feature_arrays(df, model.codings)).toArrow()
        for df in (train_df, planted[1])
    )
    train_codes, codes = (
        np.array(encode_arrays(*table.combine_chunks().to_batches()[0], model.codings))
        for table in arrow_tables
    )
    n_features = len(codes)
    subsets = [
        subset
        for size in range(n_features + 1)
        for subset in itertools.combinations(range(n_features), size)
    ]
    for row, row_codes in zip(rows[:8], codes.T):
        coalition_values = {
            subset: conditional_expectation(model.trees, train_codes, row_codes, subset)
            for subset in subsets
        }
        expected = {
            name: sum(
                (
                    coalition_values[tuple(sorted({*subset, i}))]
                    - coalition_values[subset]
                )
                / math.comb(n_features - 1, len(subset))
                / n_features
                for subset in subsets
                if i not in subset
            )
            for i, name in enumerate(model.features)
        }
        assert row.base == pytest.approx(coalition_values[()])
        assert row.contributions == pytest.approx(
            [expected[name] for name in sorted(expected)]
        )

    mean_abs_shap = dict(
        zip(study.enabled, np.abs([row.contributions for row in rows]).mean(axis=0))
    )
    assert (tmp_path / "ranking.csv").read_text().split() == [
        "feature",
        *sorted(mean_abs_shap, key=lambda name: -mean_abs_shap[name]),
    ]
    assert mean_abs_shap["flat"] == 0


@pytest.mark.parametrize("depth, portions", [(1, 1), (4, 1), (9, 64)])
def test_tree_leaves_are_processed_in_bounded_batches(monkeypatch, depth, portions):
    trees, codes = random_forest(2, depth), random_codes(seed=1)
    covers = np.array(
        [
            np.bincount(trees.leaves(tree, codes), minlength=2**depth)
            for tree in range(2)
        ]
    )
    trees = trees._replace(leaf_value=trees.leaf_value * (covers > 0))
    calls = record_calls(monkeypatch, shapley, "_path_values")
    shap_values = shapley.contributions(trees, covers, codes, codes.shape[1])
    assert len(calls) == 2 * portions
    assert shap_values.sum(axis=0) + shapley.expected_margin(
        trees, covers
    ) == pytest.approx(trees.margins(codes))

    permutations = list(itertools.permutations(range(len(codes))))
    expected = np.zeros(len(codes))
    for permutation in permutations:
        coalition_values = [
            conditional_expectation(trees, codes, codes[:, 0], permutation[:size])
            for size in range(len(codes) + 1)
        ]
        expected[list(permutation)] += np.diff(coalition_values) / len(permutations)
    assert shap_values[:, 0] == pytest.approx(expected)


def test_row_bitmasks_are_computed_once_per_tree_half(monkeypatch):
    trees = random_forest(3, depth=4)
    codes = random_codes(seed=1)
    calls = record_calls(monkeypatch, shapley, "_as_number")
    shapley.contributions(trees, np.ones((3, 16), int), codes, codes.shape[1])
    assert (
        sum(bits.shape[1] == codes.shape[1] for (bits,) in calls)
        == 2 * trees.tree_count
    )


def test_contributions_are_independent_of_batch_size(
    spark, planted, tmp_path, monkeypatch, session_setting
):
    study = Study.from_dictionary(
        planted[0],
        None,
        make_synthetic_dictionary(spark),
        Label("y"),
        LearnerSettings(ntrees=2),
    )
    expected = (
        compute_feature_contributions(
            study, planted[1], ["id"], str(tmp_path / "whole.csv")
        )
        .orderBy("id")
        .collect()
    )
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    for block_rows in (45, 400):
        monkeypatch.setattr(
            contributions, "BLOCK_CELLS", block_rows * len(study.enabled)
        )
        rebatched_df = compute_feature_contributions(
            study, planted[1], ["id"], str(tmp_path / "regrouped.csv")
        )
        assert rebatched_df.orderBy("id").collect() == expected
