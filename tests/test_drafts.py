"""Test that speculative (draft) trees reduce the number of data passes without changing the fitted models."""

from dataclasses import replace

import pytest

from tests.test_learner import FEATURES, LABEL, FAST_SETTINGS, assert_same_trees
from tests.test_passes import record_calls
from thresher.learner import boosting, drafts
from thresher.learner.boosting import ModelPlan
from thresher.plans.study import FeatureSubsetEvaluator

LOW_RATE_SETTINGS = replace(FAST_SETTINGS, ntrees=12, max_depth=4, learn_rate=0.02)


@pytest.fixture(scope="module")
def workbench(planted) -> FeatureSubsetEvaluator:
    return FeatureSubsetEvaluator(planted[0], None, FEATURES, LABEL, FAST_SETTINGS)


def fit_with_lookahead(evaluator, monkeypatch, plans, lookahead: int):
    pace = drafts.Pace()
    pace.ahead, pace.record = lookahead, lambda *timings: None
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "Pace", lambda: pace)
        patch.setattr(boosting, "TREES_BETWEEN_CACHES", 3)
        histogram_calls = record_calls(patch, boosting, "sum_histograms")
        return evaluator.fit(plans), len(histogram_calls)


def test_speculation_builds_same_trees_in_fewer_passes(workbench, monkeypatch):
    plans = [ModelPlan(FEATURES.names, LOW_RATE_SETTINGS)]
    (expected,), baseline_passes = fit_with_lookahead(workbench, monkeypatch, plans, 0)
    assert baseline_passes == 48
    for lookahead in (1, 2):
        (model,), n_passes = fit_with_lookahead(
            workbench, monkeypatch, plans, lookahead
        )
        assert_same_trees(model, expected)
        assert n_passes <= 32


def test_inaccurate_speculation_does_not_change_heterogeneous_models(
    workbench, monkeypatch
):
    plans = [
        ModelPlan(
            FEATURES.names,
            replace(FAST_SETTINGS, max_depth=4, learn_rate=1, scale_pos_weight=3),
        ),
        ModelPlan(["noise_a", "segment"], replace(FAST_SETTINGS, max_depth=2)),
        ModelPlan(["flat"], replace(FAST_SETTINGS, ntrees=1)),
        ModelPlan([], FAST_SETTINGS),
    ]
    for model, expected in zip(
        *(
            fit_with_lookahead(workbench, monkeypatch, plans, lookahead)[0]
            for lookahead in (2, 0)
        )
    ):
        assert_same_trees(model, expected)


def test_speculation_can_start_and_stop_at_any_pass(workbench, monkeypatch):
    plans = [ModelPlan(FEATURES.names, LOW_RATE_SETTINGS)]
    lookahead_schedule = iter(([2] * 5 + [0] * 7 + [1] * 4) * 3)
    (expected,), _ = fit_with_lookahead(workbench, monkeypatch, plans, 0)
    monkeypatch.setattr(
        drafts.Pace,
        "record",
        lambda pace, *timings: setattr(pace, "ahead", next(lookahead_schedule)),
    )
    assert_same_trees(workbench.fit(plans)[0], expected)


def test_speculation_is_enabled_only_while_job_overhead_dominates():
    pace, lookaheads = drafts.Pace(), []
    for pass_seconds, overhead_seconds in [(0.2, 0.02), (0.052, 0.05), (0.2, 0.02)]:
        for _ in range(drafts.PASSES_PER_DECISION):
            pace.record(pass_seconds, overhead_seconds)
        lookaheads.append(pace.ahead)
    assert lookaheads == [0, 2, 0]
