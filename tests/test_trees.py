import numpy as np
import pytest

from tests.forests import random_codes, random_forest
from tests.test_passes import record_calls
from thresher.learner.trees import Forest


@pytest.mark.parametrize("depth", [1, 4, 9])
def test_swap_effects_evaluates_each_node_twice_and_matches_full_rescoring(
    monkeypatch, depth
):
    forest = random_forest(12, depth)
    codes = random_codes(seed=1)
    replacement_codes = random_codes(seed=2)
    calls = record_calls(monkeypatch, Forest, "turns")
    effects = forest.swap_effects(codes, replacement_codes)
    assert len(calls) == 2 * forest.tree_count and sorted(effects) == [1, 2, 3]
    for feature, effect in effects.items():
        swapped = [*codes[:feature], replacement_codes[feature], *codes[feature + 1 :]]
        np.testing.assert_array_equal(
            forest.margins(codes) + effect, forest.margins(swapped)
        )
