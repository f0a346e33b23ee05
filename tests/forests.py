"""Random trees over four features. Feature 0 is referenced only by nodes that do not split."""

import numpy as np

from thresher.learner.growth import VALUE_GRID
from thresher.learner.trees import ALL_CODES, Forest


def random_codes(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(8, size=(4, 500), dtype=np.uint8)


def random_forest(num_trees: int, depth: int) -> Forest:
    rng = np.random.default_rng(depth)
    shape = (num_trees, 2**depth - 1)
    is_split = np.arange(shape[1]) % 7 != 5
    feature, low, high = (
        rng.integers(*bounds, size=shape) * is_split
        for bounds in ((1, 4), (0, 2), (2, 6))
    )
    leaf_values = rng.integers(-(2**30), 2**30, size=(num_trees, 2**depth)) * VALUE_GRID
    return Forest(
        feature, low, np.where(is_split, high, ALL_CODES), np.zeros(shape), leaf_values
    )
