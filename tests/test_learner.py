from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.planted import FEATURE_TYPES
from tests.support import pairwise_auc, stepwise_pr_auc
from thresher.learner import blocks, boosting, encoding, passes
from thresher.learner.boosting import ModelPlan
from thresher.learner.encoding import encode_arrays, feature_arrays
from thresher.learner.histograms import TreeRows
from thresher.learner.model import BoostedModel
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.vectors import SlotLayout
from thresher.plans.study import Segments, FeatureSubsetEvaluator
from thresher.settings import LearnerSettings

LABEL = Label("y")
FEATURES = Features.of(
    [name for name, kind in FEATURE_TYPES.items() if kind == "Numerical"], FEATURE_TYPES
)
FAST_SETTINGS = LearnerSettings(ntrees=8, max_depth=3, learn_rate=0.4)


@pytest.fixture(scope="module")
def workbench(planted) -> FeatureSubsetEvaluator:
    return FeatureSubsetEvaluator(*planted, FEATURES, LABEL, FAST_SETTINGS)


@pytest.fixture(scope="module")
def short_model(workbench) -> BoostedModel:
    return workbench.fit([ModelPlan(FEATURES.names, FAST_SETTINGS)])[0]


def assert_same_trees(actual: BoostedModel, expected: BoostedModel) -> None:
    for actual_array, expected_array in zip(actual.trees, expected.trees):
        np.testing.assert_array_equal(actual_array, expected_array)


def fit(df, features: Features, settings: LearnerSettings) -> BoostedModel:
    return FeatureSubsetEvaluator(df, None, features, LABEL, settings).fit(
        [ModelPlan(features.names, settings)]
    )[0]


def reference_boosting(codes, labels, codings, settings):
    """Fit boosted trees by exhaustive recursive split search, without histograms. Return the margins and gains."""
    weights = np.where(labels == 1, settings.scale_pos_weight, 1)
    margins, gains = np.zeros(len(labels)), Counter()

    def score_node(mask):
        return residuals[mask].sum() ** 2 / (hessians[mask].sum() + settings.reg_lambda)

    def grow(mask, depth):
        candidates = [
            (
                score_node(mask & left) + score_node(mask & ~left) - score_node(mask),
                coding.name,
                left,
            )
            for coding, column in zip(codings, codes)
            for code in range(coding.code_count * (depth < settings.max_depth))
            for left in (
                [column == code]
                if coding.is_categorical
                else [column <= code, (column <= code) & (column > 0)]
            )
            if min(hessians[mask & left].sum(), hessians[mask & ~left].sum())
            >= settings.min_child_weight
        ]
        gain, name, left = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None, None)
        )
        if gain <= 1e-6:
            newton_step = residuals[mask].sum() / (
                hessians[mask].sum() + settings.reg_lambda
            )
            margins[mask] += settings.learn_rate * newton_step
            return
        gains[name] += gain
        grow(mask & left, depth + 1)
        grow(mask & ~left, depth + 1)

    for _ in range(settings.ntrees):
        predicted = 1 / (1 + np.exp(-margins))
        residuals, hessians = weights * (labels - predicted), weights * predicted * (
            1 - predicted
        )
        grow(np.ones(len(labels), bool), 0)
    return margins, gains


def test_fit_matches_reference_implementation(planted, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 700)
    settings = replace(
        FAST_SETTINGS,
        ntrees=4,
        subsample=1,
        col_sample_rate_per_tree=1,
        scale_pos_weight=2,
    )
    model = fit(planted[0], FEATURES, settings)

    labelled_df = LABEL.rows(planted[0])
    batch = (
        labelled_df.select("y", *feature_arrays(labelled_df, model.codings))
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    codes = encode_arrays(batch["numbers"], batch["levels"], model.codings)
    margins, gains = reference_boosting(
        codes, batch[0].to_numpy(), model.codings, settings
    )
    np.testing.assert_allclose(model.trees.margins(codes), margins, atol=1e-5)
    assert model.feature_gains() == pytest.approx(
        {name: gains[name] for name in FEATURES.names}, rel=1e-4
    )


def test_small_table_uses_one_distributed_pass_per_tree_level(workbench, monkeypatch):
    calls = []

    def spy_sum_histograms(*args):
        calls.append(args)
        return passes.sum_histograms(*args)

    monkeypatch.setattr(boosting, "sum_histograms", spy_sum_histograms)
    workbench.fit([ModelPlan(FEATURES.names, LearnerSettings(ntrees=2, max_depth=3))])
    assert len(calls) == 6


def test_longer_fit_only_appends_trees_and_max_delta_step_is_optional(
    workbench, short_model
):
    variants = replace(FAST_SETTINGS, ntrees=100), replace(
        FAST_SETTINGS, max_delta_step=0.5
    )
    longer, bounded = workbench.fit(
        [ModelPlan(FEATURES.names, settings) for settings in variants]
    )
    assert_same_trees(longer._replace(trees=longer.trees.select(slice(8))), short_model)
    assert (
        abs(bounded.trees.leaf_value).max() == pytest.approx(0.2)
        and abs(short_model.trees.leaf_value).max() > 0.5
    )


def test_fit_is_independent_of_row_order_and_partitioning(
    planted, short_model, monkeypatch
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 250)
    repartitioned_df = planted[0].repartition(5, "segment").sortWithinPartitions("y")
    assert_same_trees(fit(repartitioned_df, FEATURES, FAST_SETTINGS), short_model)


def test_rows_are_resampled_for_each_tree(workbench):
    encoded = blocks.deserialize_blocks(
        workbench.encode()["train"].blocks.toArrow().to_batches()
    )
    samples = np.hstack(
        [
            [
                TreeRows.of(block, block.codes, 0.0, i, FAST_SETTINGS).sampled
                for i in range(400)
            ]
            for block in encoded
        ]
    )
    assert samples.mean(axis=1) == pytest.approx(0.8, abs=0.04) and samples.mean(
        axis=0
    ) == pytest.approx(0.8, abs=0.1)


def test_validation_auc_is_comparable_to_mllib(planted, workbench, short_model):
    layout = SlotLayout(planted[0], FEATURES, LABEL)
    # MLlib treats absent vector entries as zero, so fill missing numeric values with a sentinel.
    train, valid = (
        layout.assemble(df.fillna(-99, ["balance"])).cache() for df in planted
    )
    predictions = (
        GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.4).fit(train).transform(valid)
    )
    (metrics,) = workbench.measure([short_model])
    assert (
        metrics["auc_valid"]
        > BinaryClassificationEvaluator().evaluate(predictions) - 0.015
    )


def test_model_is_independent_of_other_models_in_batch(workbench, short_model):
    other_plan = ModelPlan(["spend"], replace(FAST_SETTINGS, max_depth=1, ntrees=2))
    assert_same_trees(
        workbench.fit([other_plan, ModelPlan(FEATURES.names, FAST_SETTINGS)])[1],
        short_model,
    )


def test_memory_limits_split_work_without_changing_model(
    workbench, short_model, monkeypatch
):
    for name, value in {
        "CELLS_PER_PASS": 70,
        "FETCH_BYTES": 0,
        "CELLS_PER_PIECE": 30,
        "FAN_IN": 3,
    }.items():
        monkeypatch.setattr(passes, name, value)
    (model,) = workbench.fit(
        [ModelPlan(FEATURES.names, replace(FAST_SETTINGS, ntrees=2))]
    )
    assert_same_trees(
        model, short_model._replace(trees=short_model.trees.select(slice(2)))
    )


def test_clearing_cache_before_each_pass_does_not_change_model(
    spark, workbench, short_model, monkeypatch
):
    def clear_cache_and_sum(*args):
        spark.catalog.clearCache()
        return passes.sum_histograms(*args)

    monkeypatch.setattr(boosting, "TREES_BETWEEN_CACHES", 3)
    monkeypatch.setattr(boosting, "sum_histograms", clear_cache_and_sum)
    assert_same_trees(
        workbench.fit([ModelPlan(FEATURES.names, FAST_SETTINGS)])[0], short_model
    )


def test_batched_segment_fit_matches_standalone_fit(planted, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_BETWEEN_CACHES", 3)
    evaluator = FeatureSubsetEvaluator(
        planted[0],
        None,
        FEATURES,
        LABEL,
        FAST_SETTINGS,
        segments=Segments("segment", ["", "d", "c"]),
    )
    _, model = evaluator.fit(
        [
            ModelPlan(FEATURES.names, FAST_SETTINGS, segment_index)
            for segment_index in (0, 2)
        ]
    )
    standalone_model = fit(planted[0].filter("segment = 'c'"), FEATURES, FAST_SETTINGS)
    assert model.codings == standalone_model.codings
    assert_same_trees(model, standalone_model)


def test_column_sampling_limits_features_per_tree(workbench):
    (model,) = workbench.fit(
        [
            ModelPlan(
                FEATURES.names, replace(FAST_SETTINGS, col_sample_rate_per_tree=0.2)
            )
        ]
    )
    used_features = [
        set(features[gains > 0])
        for features, gains in zip(model.trees.feature, model.trees.gain)
    ]
    assert max(map(len, used_features)) == 2 and len(set().union(*used_features)) > 2


def test_reloaded_model_reproduces_validation_metrics(
    spark, planted, workbench, short_model, tmp_path
):
    short_model.save(spark, str(tmp_path / "model.json"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model.json"))
    valid = planted[1]
    labels, scores = zip(
        *valid.filter("y IS NOT NULL").select("y", loaded.probability(valid)).collect()
    )
    (metrics,) = workbench.measure([short_model])
    assert metrics["auc_valid"] == pytest.approx(pairwise_auc(labels, scores))
    assert metrics["prauc_valid"] == pytest.approx(stepwise_pr_auc(labels, scores))
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.03)

    edge_case_df = spark.createDataFrame(
        [("never seen", "n/a"), (None, None)], "segment string, spend string"
    )
    unseen_score, null_score = (
        row[0]
        for row in edge_case_df.select(loaded.probability(edge_case_df)).collect()
    )
    assert 0 < unseen_score == null_score < 1


def test_finds_rare_level_in_high_cardinality_feature_with_listed_or_hashed_encoding(
    spark, monkeypatch, tmp_path
):
    # 6,000 levels with ten rows each, plus one rarer level that is the only predictor of the label.
    site = F.when(
        F.col("id") < 60_000, F.concat(F.lit("v"), F.col("id") % 6000)
    ).otherwise("rare")
    df = spark.range(60_008).select(
        site.alias("site"), (F.col("id") % 7).alias("noise"), "id"
    )
    df = df.withColumn(
        "y", ((F.col("site") == "rare") | (F.col("id") % 101 == 0)).cast("int")
    )
    features = Features.of(["noise"], ["site"])
    settings = replace(FAST_SETTINGS, ntrees=3, max_depth=2)
    evaluator = FeatureSubsetEvaluator(df, None, features, LABEL, settings)
    hashed_models = evaluator.fit([ModelPlan(features.names, settings)] * 2)
    assert (
        hashed_models[0].codings[1].is_wide
        and hashed_models[0].importances()[0].variable == "site.rare"
    )
    assert_same_trees(*hashed_models)

    monkeypatch.setattr(encoding, "LISTED_LEVELS", 10_000)
    listed_model = fit(df, features, settings)
    assert (
        not listed_model.codings[1].is_wide
        and listed_model.importances() == hashed_models[0].importances()
    )

    hashed_models[0].save(spark, str(tmp_path / "model.json"))
    loaded = BoostedModel.load(spark, str(tmp_path / "model.json"))
    new_df = spark.createDataFrame(
        [("rare", 1), ("v1", 1), ("unseen", 1), (None, 1)], "site string, noise int"
    )
    hashed_scores, listed_scores = zip(
        *new_df.select(loaded.log_odds(new_df), listed_model.log_odds(new_df)).collect()
    )
    assert (
        hashed_scores == listed_scores
        and hashed_scores[0] > hashed_scores[1] == hashed_scores[2]
    )


@pytest.mark.parametrize("edge_count", [0, 1, 31, 64])
def test_binning_with_few_edges_is_correct_without_binary_search(
    monkeypatch, edge_count
):
    edges = [i / 2 - 3 for i in range(edge_count)]
    values = np.array(
        [
            np.nan,
            -0.0,
            -1e308,
            1e308,
            *edges,
            *np.nextafter(edges, 99),
            *np.nextafter(edges, -99),
        ]
    )
    expected = np.where(np.isnan(values), 0, np.searchsorted(edges, values) + 1)
    monkeypatch.delattr(np, "searchsorted")
    assert (
        encoding.FeatureCoding("spend", edges).encode(values).tolist()
        == expected.tolist()
    )
