"""Compute splits and leaf values from gradient and Hessian sums, using second-order boosting (Chen and Guestrin, 2016).

Trees are grown sequentially and level by level, each fitted to the residuals of all previous trees.
"""

from collections.abc import Sequence

import numpy as np

from thresher.learner.encoding import HASH_BITS, FeatureCoding
from thresher.learner.histograms import FIXED_POINT_UNIT, LevelSpec
from thresher.learner.trees import ALL_CODES, Forest
from thresher.settings import LearnerSettings

MIN_GAIN = 1e-6
# Leaf values are rounded to multiples of this, so sums are exact and identical rows score equally in any tree order.
VALUE_GRID = 2.0**-32

# A candidate split of a leaf, with the gradient and Hessian sums of its left child.
SPLIT_DTYPE = np.dtype(
    [
        ("leaf", int),
        ("gain", float),
        ("feature", int),
        ("low", int),
        ("high", int),
        ("left", int, 2),
    ]
)


class GrowingModel:
    """Training state of one model. ``level`` specifies the next histograms to compute, or is None once training ends."""

    def __init__(self, codings: Sequence[FeatureCoding], settings: LearnerSettings):
        self.codings, self.settings = codings, settings
        self.finished = Forest.blank(0, settings.max_depth)
        self.level = self._root(0) if codings else None
        self._histograms = np.empty(0)
        self._candidates = {}

    @property
    def leaf_sums(self) -> np.ndarray:
        return self._histograms[:, -1]

    def wanted(self) -> list[tuple[LevelSpec, list[Forest]]]:
        """Return the levels to aggregate next, current tree first, each with the unfinished trees it depends on."""
        return [(self.level, [])]

    def receive(self, summed: np.ndarray) -> None:
        """Store the histograms of the aggregated leaves and derive their siblings' by histogram subtraction."""
        histograms = np.empty((len(self.level.summed), *summed.shape[1:]), np.int64)
        histograms[self.level.summed] = summed
        if len(histograms) > 1:
            histograms[~self.level.summed] = self._histograms - summed
        self._histograms = histograms

    def grow(self, wide_splits: Sequence[np.ndarray] = ()) -> None:
        """Add a level to the tree, using each leaf's best split from the received histograms or ``wide_splits``."""
        self._deepen(self._best_splits(self.level, self._histograms, wide_splits))

    def _best_splits(
        self,
        level: LevelSpec,
        histograms: np.ndarray,
        wide_splits: Sequence[np.ndarray] = (),
    ) -> np.ndarray:
        candidates = self._histogram_splits(level, histograms)
        no_split = _splits(
            np.arange(len(histograms)), MIN_GAIN, -1, 0, ALL_CODES, histograms[:, -1]
        )
        best_splits = (
            np.where(candidates[0]["gain"] > MIN_GAIN, candidates[0], no_split)
            if candidates
            else no_split
        )
        return (
            best_split_per_leaf(np.concatenate([best_splits, *wide_splits]))
            if wide_splits
            else best_splits
        )

    def _deepen(self, best_splits: np.ndarray) -> None:
        children = child_sums(best_splits, self.leaf_sums)
        arrays = map(np.hstack, zip(self.level.tree, node_arrays(best_splits)))
        tree = Forest(*arrays, self._values(children.reshape(1, -1, 2)))
        if tree.leaves_per_tree < self.finished.leaves_per_tree:
            left_is_smaller = children[:, 0, 1] <= children[:, 1, 1]
            summed = np.column_stack([left_is_smaller, ~left_is_smaller]).reshape(-1)
            self.level = self.level._replace(tree=tree, summed=summed)
        else:
            self._candidates.pop(self.level.tree_no, None)
            self.finished = Forest.joined([self.finished, tree])
            next_tree_idx = self.finished.tree_count
            self.level = (
                self._root(next_tree_idx)
                if next_tree_idx < self.settings.ntrees
                else None
            )

    def _root(self, number: int) -> LevelSpec:
        num_features = len(self.codings)
        sample_size = max(
            1, round(num_features * self.settings.col_sample_rate_per_tree)
        )
        sampled = sorted(
            np.random.default_rng([number, self.settings.seed, 1])
            .permutation(num_features)[:sample_size]
            .tolist()
        )
        code_counts = {
            i: self.codings[i].code_count
            for i in sampled
            if not self.codings[i].is_wide
        }
        wide_features = [i for i in sampled if i not in code_counts]
        return LevelSpec(
            number,
            Forest.blank(1, depth=0),
            np.ones(1, bool),
            code_counts,
            wide_features,
        )

    def _histogram_splits(
        self, level: LevelSpec, histograms: np.ndarray
    ) -> list[np.ndarray]:
        """Find each leaf's best split, trying missing values on both sides. Ties go to the first candidate."""
        if not level.code_counts:
            return []
        candidates = self._candidates_of(level)
        # Skip missing-right candidates for features with no missing values, since both directions are equivalent.
        is_distinct = histograms.any(axis=0).any(axis=1)[candidates[-1]] | (
            candidates[-1] < 0
        )
        feature, low, high, start, end, _ = candidates.compress(is_distinct, axis=1)
        prefix_sums = np.zeros((2, *histograms.shape[:2]), np.int64)
        np.cumsum(
            histograms[:, :-1].transpose(2, 0, 1), axis=2, out=prefix_sums[..., 1:]
        )
        left_sums = (
            prefix_sums.take(end, axis=2) - prefix_sums.take(start, axis=2)
        ).transpose(1, 2, 0)
        gains = _gains(left_sums, histograms[:, -1:], self.settings)
        leaves = np.arange(len(histograms))
        best = gains.argmax(axis=1)
        return [
            _splits(
                leaves,
                gains[leaves, best],
                feature[best],
                low[best],
                high[best],
                left_sums[leaves, best],
            )
        ]

    def _candidates_of(self, level: LevelSpec) -> np.ndarray:
        """Return a tree's :func:`_candidates`, cached until the tree is finished."""
        if level.tree_no not in self._candidates:
            self._candidates[level.tree_no] = _candidates(
                level.code_counts, self.codings
            )
        return self._candidates[level.tree_no]

    def _values(self, leaf_sums: np.ndarray) -> np.ndarray:
        newton_steps = (
            leaf_sums[..., 0]
            * FIXED_POINT_UNIT
            / (leaf_sums[..., 1] * FIXED_POINT_UNIT + self.settings.reg_lambda)
        )
        max_step = self.settings.max_delta_step or np.inf
        return (
            np.round(
                self.settings.learn_rate
                * newton_steps.clip(-max_step, max_step)
                / VALUE_GRID
            )
            * VALUE_GRID
        )


def node_arrays(splits: np.ndarray) -> list[np.ndarray]:
    """Convert splits to the ``feature``, ``low``, ``high`` and ``gain`` node arrays of a single tree."""
    arrays = (
        splits["feature"].clip(min=0),
        splits["low"],
        splits["high"],
        splits["gain"] * (splits["feature"] >= 0),
    )
    return [array[None] for array in arrays]


def child_sums(splits: np.ndarray, leaf_sums: np.ndarray) -> np.ndarray:
    """Return the gradient and Hessian sums of the left and right children, given one split per leaf."""
    return np.stack([splits["left"], leaf_sums - splits["left"]], axis=1)


def find_one_vs_rest_splits(
    feature: int | np.ndarray,
    cells: np.ndarray,
    sums: np.ndarray,
    leaf_sums: np.ndarray,
    settings: LearnerSettings,
) -> np.ndarray:
    """Find each leaf's best one-vs-rest split among the given wide-feature cells, which must be fully aggregated."""
    leaves, codes = np.divmod(cells, 2**HASH_BITS)
    gains = _gains(sums, leaf_sums.take(leaves, axis=0), settings)
    max_gains = np.full(len(leaf_sums), MIN_GAIN)
    np.maximum.at(max_gains, leaves, gains)
    best = np.flatnonzero(gains == max_gains[leaves])
    feature = np.broadcast_to(feature, len(cells))[best]
    return best_split_per_leaf(
        _splits(
            leaves[best], gains[best], feature, codes[best], codes[best], sums[best]
        )
    )


def best_split_per_leaf(splits: np.ndarray) -> np.ndarray:
    """Return each leaf's highest-gain split. Ties go to the lowest feature index, then codes, regardless of input order."""
    ordered = splits[
        np.lexsort(
            (
                splits["low"],
                splits["high"],
                splits["feature"],
                -splits["gain"],
                splits["leaf"],
            )
        )
    ]
    return ordered[np.diff(ordered["leaf"], prepend=-1) > 0]


def _candidates(
    code_counts: dict[int, int], codings: Sequence[FeatureCoding]
) -> np.ndarray:
    """Enumerate candidate histogram splits, one per column, in the tie-breaking order of :func:`best_split_per_leaf`.

    The rows are the feature, the lowest and highest code sent left, the start and exclusive end of their cell range,
    and the missing-value cell if the split sends missing numerical values right (otherwise -1).
    """
    features, counts = np.array(list(code_counts.items())).T
    is_categorical = np.repeat([codings[i].is_categorical for i in code_counts], counts)
    feature = features.repeat(counts)
    offset = (counts.cumsum() - counts).repeat(counts)
    code = np.arange(len(offset)) - offset
    cell, missing_right = np.column_stack(
        [np.ones_like(is_categorical), ~is_categorical & (code > 0)]
    ).nonzero()
    offset, high = offset[cell], code[cell]
    low = np.where(is_categorical[cell], high, missing_right)
    return np.array(
        [
            feature[cell],
            low,
            high,
            offset + low,
            cell + 1,
            np.where(missing_right, offset, -1),
        ]
    )


def _splits(leaves: np.ndarray, *field_values: np.ndarray | float) -> np.ndarray:
    splits = np.empty(len(leaves), SPLIT_DTYPE)
    for name, values in zip(SPLIT_DTYPE.names, (leaves, *field_values)):
        splits[name] = values
    return splits


def _gains(
    left_sums: np.ndarray, parent_sums: np.ndarray, settings: LearnerSettings
) -> np.ndarray:
    def structure_score(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return (grad * FIXED_POINT_UNIT) ** 2 / (
            hess * FIXED_POINT_UNIT + settings.reg_lambda
        )

    left_grad = left_sums[..., 0]
    left_hess = left_sums[..., 1]
    parent_grad = parent_sums[..., 0]
    parent_hess = parent_sums[..., 1]
    right_sums = parent_grad - left_grad, parent_hess - left_hess
    gains = (
        structure_score(left_grad, left_hess)
        + structure_score(*right_sums)
        - structure_score(parent_grad, parent_hess)
    )
    return gains * (
        np.minimum(left_hess, right_sums[1])
        >= settings.min_child_weight / FIXED_POINT_UNIT
    )
