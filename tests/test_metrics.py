import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.support import assert_same_rows, pairwise_auc, stepwise_pr_auc
from thresher.operators import metrics
from thresher.operators.approximate_metrics import approx_auc_metrics
from thresher.operators.uncertainty import (
    bootstrap_auc_interval,
    compare_with_first_step,
)


@pytest.fixture(scope="module")
def cases() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    labels = (rng.random(9000) < 0.4).astype(int)
    rare_labels = (rng.random(9000) < 0.005).astype(int)
    scores = rng.normal(labels, 1)
    return {
        "smooth": (labels, scores),
        "tied": (labels, scores.round()),
        "constant": (labels, np.zeros(9000)),
        "bunched": (
            labels,
            np.where(rng.random(9000) < 0.01, 1e9, 0.5 + scores * 1e-12),
        ),
        "inverted": (labels, -scores),
        "rare": (rare_labels, rng.normal(3 * rare_labels, 1)),
        "few": (labels[:80], scores[:80]),
        "no_positives": (np.zeros(5, int), scores[:5]),
        "no_negatives": (np.ones(5, int), scores[:5]),
    }


@pytest.fixture(scope="module")
def scored(spark, cases):
    pdfs = [
        pd.DataFrame({"model": name, "label": case[0], "score": case[1]})
        for name, case in cases.items()
    ]
    return spark.createDataFrame(pd.concat(pdfs)).cache()


def test_auc_metrics_match_worked_example_with_tied_scores(spark):
    rows = [(0.9, 1), (0.8, 1), (0.8, 0), (0.4, 1), (0.3, 0), (0.1, 0)]
    rows += [(float("nan"), 1), (0.7, None), (None, 0), (0.2, 2)]
    scored_df = metrics.select_scored_rows(
        spark.createDataFrame(rows, "score double, y int"), "y"
    )
    assert_same_rows(
        metrics.compute_auc_metrics(scored_df, []).collect(), [(3, 3, 5 / 6, 61 / 72)]
    )


def test_exact_auc_metrics_match_brute_force(scored, cases):
    expected = [
        (name, pairwise_auc(*case), stepwise_pr_auc(*case))
        for name, case in cases.items()
    ]
    assert_same_rows(
        metrics.compute_auc_metrics(scored, ["model"])
        .select("model", "auc", "prauc")
        .collect(),
        expected,
    )
    assert_same_rows(
        metrics.compute_roc_auc(scored, ["model"]).select("model", "auc").collect(),
        [row[:2] for row in expected],
    )


def test_exact_auc_metrics_match_unbinned_mllib_evaluator(scored):
    # MLlib ranks -0.0 below 0.0, so give both implementations scores normalized by select_scored_rows.
    tied_df = metrics.select_scored_rows(scored.where("model = 'tied'"), "label")
    actual = metrics.compute_auc_metrics(tied_df, ["model"]).first()
    for name, value in (("areaUnderROC", actual.auc), ("areaUnderPR", actual.prauc)):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", metricName=name, numBins=0
        )
        assert value == pytest.approx(evaluator.evaluate(tied_df), abs=1e-12)


def test_approximate_auc_metrics_are_within_error_bounds(scored, cases):
    rows = approx_auc_metrics(scored, ["model"]).collect()
    assert len(rows) == len(cases)
    for row in rows:
        labels, scores = cases[row.model]
        assert (row.positives, row.negatives) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert row.auc == pytest.approx(pairwise_auc(labels, scores), abs=0.001)
        assert row.prauc == pytest.approx(stepwise_pr_auc(labels, scores), abs=0.01)


def test_bootstrap_interval_agrees_with_reference_resampling(scored, cases):
    intervals = {
        row.model: row for row in bootstrap_auc_interval(scored, ["model"]).collect()
    }
    assert intervals.keys() == cases.keys() - {"no_positives", "no_negatives"}
    assert intervals["constant"][-3:] == (0.5, 0.5, 0.5)

    rng = np.random.default_rng(1)
    for name in ("smooth", "tied", "rare", "few"):
        labels, scores = cases[name]
        resampled_aucs = []
        for indices in rng.integers(len(labels), size=(1500, len(labels))):
            ranks = pd.Series(scores[indices]).rank()[labels[indices] == 1]
            positives = labels[indices].sum()
            resampled_aucs.append(
                (ranks.mean() - (positives + 1) / 2) / (len(indices) - positives)
            )
        low_min, low_max, high_min, high_max = np.percentile(
            resampled_aucs, [0.1, 12, 88, 99.9]
        )
        assert intervals[name].auc == pytest.approx(pairwise_auc(labels, scores))
        assert (
            low_min <= intervals[name].auc_low <= low_max
            and high_min <= intervals[name].auc_high <= high_max
        )


def test_bootstrap_interval_is_independent_of_partitioning(scored, session_setting):
    expected = bootstrap_auc_interval(scored, ["model"]).collect()
    session_setting("spark.sql.shuffle.partitions", "13")
    assert sorted(
        bootstrap_auc_interval(scored.repartition(3), ["model"]).collect()
    ) == sorted(expected)


def test_paired_comparison_matches_brute_force_delong_placements(spark):
    rng = np.random.default_rng(2)
    labels = (rng.random(120) < 0.3).astype(int)
    base_scores = rng.normal(labels, 1).round(1)
    later_scores = rng.normal(labels, 2).round()
    rows = [
        (1, 2, row_id, int(labels[row_id]), float(base_scores[row_id]))
        for row_id in range(120)
    ]
    rows += [
        (1, 5, row_id, int(labels[row_id]), float(later_scores[row_id]) - offset)
        for row_id in range(100)
        for offset in (0, 9)
    ]
    rows += [(1, 6, 999, 1, 0.5)]
    scored_df = spark.createDataFrame(
        rows, "trial int, step int, id int, label int, score double"
    )

    labels = labels[:100]
    paired_scores = base_scores[:100], later_scores[:100]
    wins = [
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
        for scores in paired_scores
    ]
    placement_diffs = [(wins[1] - wins[0]).mean(axis=axis) for axis in (0, 1)]
    std_error = sum(diff.var(ddof=1) / len(diff) for diff in placement_diffs) ** 0.5
    expected = [
        (1, 5, *wins[0].shape, wins[0].mean(), wins[1].mean(), std_error),
        (1, 6, 0, 0, None, None, None),
    ]
    assert_same_rows(
        compare_with_first_step(scored_df, "trial", "step", "id").collect(), expected
    )
